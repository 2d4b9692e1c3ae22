"""Corpus operators with their production settings, each exposed as a function of ``(spark, folder)``.

``folder`` contains the Parquet tables documents, labels, benchmark and pages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.llm import decontamination, html_extraction, quality_rules, token_counts
from groundstop.llm.corpus import read_table
from groundstop.llm.jaccard_join import JaccardJoin
from groundstop.llm.learning import is_held_out
from groundstop.llm.line_templates import LineTemplates
from groundstop.llm.mixing import SourceMix, assign_cyclic_weights
from groundstop.llm.quality_classifier import QualityClassifier
from groundstop.llm.toxicity import FactorizationMachine
from groundstop.llm.warc import WarcArchive
from groundstop.storage import scratch_path


def build_standard_mix(docs: DataFrame) -> SourceMix:
    """Build a mix with cyclic source weights (5, 2, 1), a 150% word budget and at most two copies per document."""
    return SourceMix(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), budget=1.5, max_copies=2
    )


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the segment tree used to update it incrementally."""
    return token_counts.count_tokens(
        read_table(spark, folder, "documents"), token_counts.Segmenter.load()
    ).drop("text")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words selected from each document by ``build_standard_mix``."""
    return build_standard_mix(read_table(spark, folder, "documents")).plan()


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the training split and predict the probability that each document is high quality."""
    docs = read_table(spark, folder, "documents")
    return _with_held_out(
        QualityClassifier.fit(
            docs, _read_training_labels(spark, folder, "quality")
        ).classify(docs, 0.5)
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the training split and predict the probability that each document is toxic."""
    docs = read_table(spark, folder, "documents")
    return _with_held_out(
        FactorizationMachine.fit(
            docs, _read_training_labels(spark, folder, "toxic")
        ).classify(docs, 0.7)
    )


def drop_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    return LineTemplates(read_table(spark, folder, "documents")).report()


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text from each page."""
    return html_extraction.extract_articles(read_table(spark, folder, "pages"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents by linking pairs whose 5-word shingle sets have a Jaccard similarity of at least 0.75."""
    return JaccardJoin(read_table(spark, folder, "documents")).groups()


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, compression ratios and whether it passes the quality filter."""
    return quality_rules.evaluate_quality(read_table(spark, folder, "documents"))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then look up every URL in the capture index and read its records back."""
    pages = read_table(spark, folder, "pages")
    archive = WarcArchive.write(pages, scratch_path(spark, "archive"))
    return archive.read(archive.find(pages), payloads=False)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram, and summarise the matching items."""
    matches = decontamination.find_contamination(
        *(read_table(spark, folder, name) for name in ("documents", "benchmark"))
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _read_training_labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    labels = read_table(spark, folder, "labels").where(~is_held_out("doc_id"))
    return labels.select("doc_id", F.col(label).alias("label"))


def _with_held_out(scores: DataFrame) -> DataFrame:
    return scores.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted"
    )
