"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. Columns that a stage does not read pass through unchanged, regardless of name, and
empty input produces empty output. Each operator documents its handling of nulls, ties and duplicate rows. The two
stages with large intermediate tables delete them before returning, so disk usage does not accumulate for any caller.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.llm import decontamination, quality_rules
from groundstop.llm.corpus import read_table
from groundstop.llm.jaccard_join import JaccardJoin
from groundstop.llm.line_templates import LineTemplates
from groundstop.llm.near_copies import NearDuplicates
from groundstop.llm.queries import build_standard_mix
from groundstop.sources.files import write_parquet
from groundstop.storage import scratch_path, scratch_scope


def reject_poor_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible. Null and empty texts count as too short."""
    return quality_rules.filter_by_quality(docs)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring templates and passages, drop documents with no words left, and update ``n_chars``.

    Each template or passage is kept in its first document; otherwise a text with near-duplicates would be removed
    entirely. Near-duplicates keep the content they share with that document so the next stage can still detect them.
    """
    with scratch_scope(spark) as persist_result:
        cleaned_df = persist_result(
            LineTemplates(docs).cleaned(keep_first=True, spare=NearDuplicates())
        )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicates, keeping the lowest id per group. Documents with no words are always kept."""
    with scratch_scope(spark) as persist_result:
        return persist_result(JaccardJoin(docs).one_of_each_group())


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain all words of a shorter item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. ``copy_no`` numbers each document's copies."""
    return build_standard_mix(docs).documents()


STAGES = [
    ("quality_rules", reject_poor_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each stage's output is written as Parquet to the shared scratch directory and read back. The stage's remaining
    intermediate tables are then deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_parquet(stage(spark, docs, sf_dir), stage_path).rows
    return docs
