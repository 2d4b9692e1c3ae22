"""Tests for the corpus queries on sample and empty tables."""

import html
import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from groundstop.llm import queries, queries_sql
from groundstop.llm.corpus import read_table
from tests.support import assert_rows_equal

TABLES = ("documents", "labels", "benchmark", "pages")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.group_near_duplicates, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.find_benchmark_leaks, queries_sql.BENCHMARK_LEAKS),
    ],
    ids=["near duplicates", "benchmark leaks"],
)
def test_queries_match_reference_sql(spark, sample_folder, query, sql):
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_folder}/{table}.parquet'"
        )
    result_df = query(spark, sample_folder)
    expected = connection.sql(sql)
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())


@pytest.mark.parametrize(
    ("query", "label", "accuracy"),
    [(queries.score_quality, "quality", 0.97), (queries.score_toxicity, "toxic", 0.94)],
)
def test_held_out_accuracy(spark, sample_folder, query, label, accuracy):
    held_out_df = (
        query(spark, sample_folder)
        .where("held_out")
        .join(read_table(spark, sample_folder, "labels"), "doc_id")
    )
    assert (
        held_out_df.selectExpr(f"avg(int(predicted = {label}))").first()[0] >= accuracy
    )


def test_bands_keep_all_high_quality_documents_passing_base_rules(spark, sample_folder):
    labels_df = read_table(spark, sample_folder, "labels")
    evaluated_df = queries.apply_quality_rules(spark, sample_folder).join(
        labels_df, "doc_id"
    )
    assert (
        evaluated_df.where("quality = 1 AND NOT base_failed")
        .selectExpr("bool_and(kept)")
        .first()[0]
    )


def test_main_text_matches_article_element(spark, sample_folder):
    expected = []
    for page in pq.read_table(f"{sample_folder}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        expected.append(
            (
                page["page_id"],
                "\n".join(
                    " ".join(html.unescape(b).split()) for b in blocks if b.strip()
                ),
            )
        )
    assert_rows_equal(
        queries.extract_main_text(spark, sample_folder).select("page_id", "text"),
        expected,
    )


def test_empty_tables_return_empty_results(spark, sample_folder, tmp_path):
    for table in TABLES:
        pq.write_table(
            pq.read_table(f"{sample_folder}/{table}.parquet")[:0],
            tmp_path / f"{table}.parquet",
        )
    functions = inspect.getmembers(queries, inspect.isfunction)
    query_functions = [
        query
        for _, query in functions
        if list(inspect.signature(query).parameters) == ["spark", "folder"]
    ]
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda query: query(spark, str(tmp_path)).collect(),
            [corpus_pipeline.run, *query_functions],
        )
    assert list(results) == [[]] * 11
