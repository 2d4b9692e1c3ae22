"""Tests for the corpus pipeline, using a synthetic corpus with one test case per stage."""

import pytest

import corpus_pipeline
from groundstop.llm.near_copies import NearDuplicates
from groundstop.storage import scratch_scope
from tests.llm import texts
from tests.support import assert_rows_equal, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = " ".join(texts.words(900, 14))
CLEAN_DOCS = {n: texts.generate_prose(n) for n in range(30)}
DIRTY_DOCS = {
    **{100: None, 101: "", 102: "spam " * 80},
    **{
        110 + n: f"{texts.generate_prose(110 + n)}\nCopyright 20{n}0 by the owner"
        for n in range(6)
    },
    **{
        120: CLEAN_DOCS[0],
        121: CLEAN_DOCS[1] + " more",
        122: CLEAN_DOCS[1].upper().replace("É", "é"),
    },
    **{130: f"{texts.generate_prose(130)} {BENCHMARK_ITEM}"},
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    docs = [
        *(CLEAN_DOCS | DIRTY_DOCS).items(),
        (2, CLEAN_DOCS[2]),
        (None, texts.generate_prose(50)),
        (51, texts.generate_prose(51, 50_000)),
    ]
    rows = [
        (n, text, None, [None, "a", "b"][(n or 0) % 3], text and len(text) or None)
        for n, text in docs
    ]
    texts.with_conflicting_columns(
        texts.create_df(spark, rows, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{data_dir}/documents.parquet")
    texts.create_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return data_dir


def test_each_stage_removes_only_expected_documents(spark, tables, monkeypatch):
    outputs = []
    original_write = corpus_pipeline.write_parquet
    monkeypatch.setattr(
        corpus_pipeline,
        "write_parquet",
        lambda *args: outputs.append(original_write(*args)) or outputs[-1],
    )
    mixed_df = corpus_pipeline.run(spark, tables)
    stage_dfs = [output.rows for output in outputs]
    docs_df = spark.read.parquet(f"{tables}/documents.parquet")

    expected_ids = {row.doc_id for row in docs_df.collect()}
    for stage_df, removed_ids in zip(
        stage_dfs[:-1], [{100, 101, 102}, set(), {120, 121, 122}, {130}], strict=True
    ):
        expected_ids -= removed_ids
        assert stage_df.dtypes == docs_df.dtypes
        assert {row.doc_id for row in stage_df.collect()} == expected_ids

    rows_by_id = {row.doc_id: row for row in stage_dfs[-2].collect()}
    assert stage_dfs[-2].count() == len(rows_by_id)
    assert all(rows_by_id[n].text == text for n, text in CLEAN_DOCS.items())
    assert [rows_by_id[n].text for n in (110, 111)] == [
        DIRTY_DOCS[110],
        texts.generate_prose(111),
    ]
    assert all(
        row.n_chars == len(row.text) and row.key == "my key"
        for row in rows_by_id.values()
    )

    assert {row[:-1] for row in collect_rows(mixed_df)} <= set(
        collect_rows(stage_dfs[-2])
    )
    plan_df = (
        corpus_pipeline.build_standard_mix(stage_dfs[-2]).plan().where("copies > 0")
    )
    assert_rows_equal(
        mixed_df.groupBy("doc_id").count(), plan_df.select("doc_id", "copies")
    )


def make_paragraphs(seed: int, count: int, length: int = 60) -> list[str]:
    return [" ".join(texts.words(seed + n, length)) for n in range(count)]


def test_shared_passages_are_kept_for_near_duplicate_join_and_removed_elsewhere(spark):
    story, terms, (quote, *unique) = (
        make_paragraphs(0, 10),
        make_paragraphs(20, 12),
        make_paragraphs(40, 6),
    )
    docs = [
        story,
        [*story, unique[0]],
        [story[3], unique[1]],
        [*terms, *make_paragraphs(60, 12)],
    ]
    # These two are near-duplicates only because of the shared terms boilerplate, which is removed from both.
    docs += [[*terms, quote, unique[2]], [*terms, quote, unique[3]]]
    expected = [story, docs[1], [unique[1]], docs[3], [quote, unique[2]], [unique[3]]]
    cleaned_df = corpus_pipeline.drop_boilerplate_lines(
        spark, texts.documents(spark, map("\n".join, docs)), ""
    )
    assert_rows_equal(cleaned_df, list(enumerate(map("\n".join, expected))))


def test_large_near_duplicate_cluster_deduplicates_to_one_intact_document(spark):
    # Each variant is a near-duplicate of the original (the last document), but not of any other variant.
    original = make_paragraphs(0, 10, 30)
    variants = [
        [*original[:n], *make_paragraphs(20 + n, 1, 30), *original[n + 1 :]]
        for n in range(7)
    ]
    docs = ["\n".join(lines) for lines in [*variants, variants[3], original]]
    cleaned_df = corpus_pipeline.drop_boilerplate_lines(
        spark, texts.documents(spark, docs), ""
    )
    assert_rows_equal(
        corpus_pipeline.drop_near_duplicates(spark, cleaned_df, ""), [(0, docs[0])]
    )


@pytest.fixture
def scratch(tmp_path, configure):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    return tmp_path


def get_scratch_table_columns(spark, root) -> list[list[str]]:
    """Return the column names of each table in the scratch directories under ``root``."""
    return [
        spark.read.parquet(str(marker.parent)).columns
        for marker in root.glob("groundstop-*/*/_SUCCESS")
    ]


def test_stages_retain_only_removal_lookup_tables_on_disk(spark, scratch):
    story, (ending, unique_paragraph) = make_paragraphs(0, 10), make_paragraphs(20, 2)
    docs = [
        "\n".join(lines)
        for lines in (story, [*story, ending], [story[3], unique_paragraph])
    ]
    with scratch_scope(spark):
        cleaned_df = corpus_pipeline.drop_boilerplate_lines(
            spark, texts.documents(spark, docs), ""
        )
        assert get_scratch_table_columns(spark, scratch) == [["key", "dropped"]]
        deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, cleaned_df, "")
        assert sorted(get_scratch_table_columns(spark, scratch)) == [
            ["key"],
            ["key", "dropped"],
        ]
        assert_rows_equal(deduplicated_df, [(0, docs[0]), (2, unique_paragraph)])
    assert get_scratch_table_columns(spark, scratch) == []


def test_near_duplicate_comparison_leaves_no_shingles_on_disk(spark, scratch):
    docs_df = texts.documents(
        spark, [CLEAN_DOCS[0], CLEAN_DOCS[0] + " more", CLEAN_DOCS[1]]
    ).toDF("key", "text")
    links = NearDuplicates().links(
        texts.create_df(spark, [(1, 0), (2, 0)], "a long, b long"), docs_df
    )
    assert get_scratch_table_columns(spark, scratch) == [["a", "b"]]
    assert_rows_equal(links.rows, [(1, 0)])
