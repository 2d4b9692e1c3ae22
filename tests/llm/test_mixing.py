"""Tests for source mixing, covering hand-computed targets and the guarantees of pivotal rounding."""

import re
from collections import Counter
from random import Random

import pytest
from pytest import approx

from groundstop.llm.mixing import SourceMix, assign_cyclic_weights, word_count
from tests.llm import texts
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def create_weights_df(spark, **weights: float):
    return texts.create_df(spark, weights.items(), "source string, weight double")


def test_word_count_splits_on_ascii_whitespace(spark):
    docs = [*texts.EDGE_CASE_TEXTS, " a  b\tc\nd ", texts.generate_prose(1, 200_000)]
    counts_df = texts.documents(spark, docs).select("doc_id", word_count("text"))
    assert_rows_equal(
        counts_df, [(n, len(texts.split(text))) for n, text in enumerate(docs)]
    )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs_df = texts.create_df(
        spark,
        [(name,) for name in (None, "é", "b", "a10", "a2", "Z", "", "b", "~")],
        "source string",
    )
    expected = zip(
        ["", "Z", "a10", "a2", "b", "~", "é", None], [5.0, 2.0, 1.0] * 3, strict=False
    )
    assert_rows_equal(assign_cyclic_weights(docs_df, (5, 2, 1)), expected)


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"a": 10, "b": 60, "c": 130, "d": 0, "unweighted": 40}
    docs_df = texts.create_df(
        spark,
        [(n, "w " * size, name) for n, (name, size) in enumerate(sizes.items())],
        DOCUMENTS_SCHEMA,
    )
    # With a 240-word budget, a is capped at 20 first. Then b would get two thirds of 220, so it is capped at 120.
    plan_df = SourceMix(
        docs_df, create_weights_df(spark, a=5.0, b=2.0, c=1.0, d=1.0), budget=1.0
    ).plan()
    expected = [
        ("a", 20.0, 2),
        ("b", 120.0, 2),
        ("c", 100.0, 1),
        ("d", 0.0, 0),
        ("unweighted", 0.0, 0),
    ]
    assert_rows_equal(plan_df.select("source", "target", "copies"), expected)


@pytest.mark.usefixtures("either_plan")
def test_sampling_meets_source_targets_without_length_bias(spark, configure):
    rng = Random(2)
    rows = [
        (n, "w " * rng.choice([1, 5, 40]), "hot" if n % 3 else f"s{n % 4}")
        for n in range(9_000)
    ]
    docs_df = texts.create_df(spark, rows, DOCUMENTS_SCHEMA)
    weights_df = create_weights_df(spark, hot=3.0, s0=1.0, s1=1.5, s2=0.1, s3=0.5)
    plan_df = SourceMix(docs_df, weights_df, budget=0.6, fan_in=16).plan()
    plan_pdf = plan_df.toPandas()
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(plan_df))
    assert plan_pdf.groupby("source")["target"].first().sum() == approx(
        0.6 * plan_pdf["size"].sum()
    )
    for _, source_group in plan_pdf.groupby("source"):
        target = source_group["target"].iloc[0]
        assert abs(source_group["taken"].sum() - target) <= 20
        assert (
            source_group["copies"] - target / source_group["size"].sum()
        ).abs().max() < 1
    hot_pdf = plan_pdf[plan_pdf["source"] == "hot"]
    for _, size_group in hot_pdf.groupby("size"):
        assert size_group["copies"].mean() == approx(
            hot_pdf["target"].iloc[0] / hot_pdf["size"].sum(), abs=0.04
        )

    configure({"spark.sql.shuffle.partitions": 3})
    assert_rows_equal(
        SourceMix(
            texts.create_df(spark, rows[::-1], DOCUMENTS_SCHEMA),
            weights_df,
            budget=0.6,
            fan_in=16,
        ).plan(),
        plan_df,
    )


def test_upsampling_replicates_full_rows_including_edge_cases(spark):
    rows = (
        [(1, "a b", None)] * 40
        + [(None, f"c {n}", None) for n in range(20)]
        + [(2, None, None), (3, "", "x")]
    )
    docs_df = texts.with_conflicting_columns(
        texts.create_df(spark, rows, DOCUMENTS_SCHEMA)
    )
    mix = SourceMix(docs_df, assign_cyclic_weights(docs_df, (1,)), budget=1.5)
    mixed_df = mix.documents()
    assert mixed_df.columns == [*docs_df.columns, "copy_no"]
    mixed_rows = collect_rows(mixed_df)
    assert Counter(row[-1] for row in mixed_rows) == {1: 60, 2: 30}
    assert {row[:-1] for row in mixed_rows} == {
        row for row in collect_rows(docs_df) if row[1]
    }
    assert mix.plan().count() == len(rows)
