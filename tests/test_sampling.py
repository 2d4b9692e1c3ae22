"""Tests for seeded sampling and for estimates based on samples and sketches."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from groundstop.errors import InvalidSetting, TooFewRowsError
from groundstop.operators import folds, sampling
from groundstop.queries import examples
from tests import rows
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture
def saved(folder) -> pd.DataFrame:
    return connect_duckdb(folder).sql("FROM saved_examples ORDER BY example_id").df()


def assert_uniform_sample(
    population: pd.DataFrame, sample_mask: np.ndarray, fraction: float
) -> None:
    """Assert that about ``fraction`` of each large stratum (by id range, airport, year, type or delay) is sampled."""
    id_bucket = np.arange(len(population)) // 300
    group_keys = [
        id_bucket * 0,
        id_bucket,
        population["origin_airport"],
        population["departure_ts"].dt.year,
        population["type"],
    ]
    for group_key in [*group_keys, population["delay_weather_min"] > 0]:
        for _, group in pd.Series(np.asarray(sample_mask)).groupby(group_key):
            if len(group) >= 100:
                assert group.sum() == approx(
                    fraction * len(group),
                    abs=4.5 * (len(group) * fraction * (1 - fraction)) ** 0.5,
                )


def test_shuffle_splits_random_permutation_into_contiguous_folds(spark, folder, saved):
    shuffled = (
        examples.shuffle_into_folds(spark, folder).toPandas().sort_values("example_id")
    )
    count = len(saved)
    assert list(shuffled["example_id"]) == list(saved["example_id"])
    assert sorted(shuffled["position"]) == list(range(count))
    assert (shuffled["fold"] == shuffled["position"] // -(-count // 4)).all()
    assert (
        abs(np.corrcoef(shuffled["position"], np.arange(count))[0, 1]) < 4 / count**0.5
    )
    for fold in range(4):
        assert_uniform_sample(saved, shuffled["fold"] == fold, 0.25)


def test_train_test_split_holds_out_twenty_percent(spark, folder, saved):
    split = (
        examples.split_train_test(spark, folder).toPandas().sort_values("example_id")
    )
    assert list(split["label"]) == list(saved["delay_weather_min"])
    assert set(split["subset"]) == {"train", "test"}
    assert_uniform_sample(saved, split["subset"] == "test", 0.2)


def test_downsampling_returns_ten_percent_of_rows_unchanged(spark, folder, saved):
    sampled_rows = collect_rows(examples.decimate_examples(spark, folder))
    assert len(sampled_rows) == len(
        set(sampled_rows)
        & set(connect_duckdb(folder).sql("FROM saved_examples").fetchall())
    )
    assert_uniform_sample(
        saved, saved["example_id"].isin([row[0] for row in sampled_rows]), 0.1
    )


def test_sampled_delay_estimate_matches_sample_statistics(spark, folder, saved):
    sampled_rows = examples.decimate_examples(spark, folder).collect()
    expected = []
    for event_type in set(saved["type"]):
        delays = np.array(
            [row.delay_weather_min for row in sampled_rows if row.type == event_type]
        )
        standard_error = (
            delays.std(ddof=1) / len(delays) ** 0.5 if len(delays) > 1 else None
        )
        mean = delays.mean() if len(delays) else None
        expected.append(
            (
                event_type,
                list(saved["type"]).count(event_type),
                len(delays),
                mean,
                standard_error,
            )
        )
    assert_rows_equal(examples.sampled_delay_estimate(spark, folder), expected)


def test_preview_samples_five_stored_rows(spark, folder, saved):
    preview_rows = collect_rows(examples.preview_examples(spark, folder))
    stored_rows = (
        connect_duckdb(folder)
        .sql("SELECT *, count(*) OVER () FROM saved_examples")
        .fetchall()
    )
    assert len(preview_rows) == len(set(preview_rows) & set(stored_rows)) == 5
    assert {row[0] for row in preview_rows} != set(saved["example_id"][:5])


def test_preview_returns_all_rows_when_fewer_than_five(spark, tmp_path):
    folder = rows.write_tables(
        tmp_path, saved_examples=[rows.example(1), rows.example(2)]
    )
    assert_rows_equal(
        examples.preview_examples(spark, folder).select("example_id", "total_examples"),
        [(1, 2), (2, 2)],
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda ids, seed: folds.with_shuffled_folds(ids, ["id"], 4, seed),
        lambda ids, seed: folds.with_folds(ids, ["id"], 7, seed),
        lambda ids, seed: sampling.sample_rows(ids, ["id"], 0.3, seed),
        lambda ids, seed: sampling.draw(ids, ["id"], 5, seed),
        lambda ids, seed: ids.where(sampling.in_training_set(["id"], 0.8, seed)),
    ],
)
def test_sampling_depends_on_seed_but_not_on_partitioning(spark, configure, draw):
    ids = spark.range(500)
    baseline = sorted(draw(ids, 5).collect())
    assert sorted(draw(ids, 6).collect()) != baseline
    configure({"spark.sql.shuffle.partitions": 3})
    assert (
        sorted(draw(ids.repartition(5).sortWithinPartitions(-ids.id), 5).collect())
        == baseline
    )


@pytest.mark.parametrize("share", [0.0, 1.0, -0.5, 2.0])
def test_fraction_not_strictly_between_zero_and_one_keeps_all_rows(spark, share):
    assert sampling.sample_rows(spark.range(50), ["id"], share, seed=1).count() == 50


def test_split_is_independent_of_sampling_with_same_seed(spark):
    sample = sampling.sample_rows(spark.range(20_000), ["id"], 0.1, seed=3)
    assert sample.where(
        sampling.in_training_set(["id"], 0.8, seed=3)
    ).count() / sample.count() == approx(0.8, abs=0.04)


@pytest.mark.parametrize("assign", [folds.with_folds, folds.with_shuffled_folds])
def test_fold_assignment_collects_bounded_rows_to_driver(
    spark, configure, monkeypatch, assign
):
    ids, collected = spark.range(60_000), []
    original_collect = type(ids).collect
    monkeypatch.setattr(
        type(ids),
        "collect",
        lambda df: collected.append(original_collect(df)) or collected[-1],
    )
    baseline_df = assign(ids, ["id"], 4, 5)
    expected = collect_rows(baseline_df)

    # Buckets this small exercise the same code path as an input of 60 billion rows.
    monkeypatch.setattr(folds, "SORTED_ROWS", 1)
    assert sorted(collect_rows(assign(ids, ["id"], 4, 5))) == sorted(expected)
    monkeypatch.setattr(folds, "SORTED_ROWS", 100)
    configure({"spark.sql.shuffle.partitions": 20_000})
    assert len(get_physical_plan(assign(ids, ["id"], 4, 5))) < 2 * len(
        get_physical_plan(baseline_df)
    )
    assert max(map(len, collected)) <= 1024


def test_fold_sizes():
    assert folds.ceil_fold_sizes(10, 4) == [3, 3, 3, 1]
    assert folds.ceil_fold_sizes(8, 4) == [2, 2, 2, 2]
    assert folds.balanced_fold_sizes(12, 5) == [3, 3, 2, 2, 2]
    for row_count in (0, 3, 5, 9):
        with pytest.raises(TooFewRowsError):
            folds.ceil_fold_sizes(row_count, 4)
    with pytest.raises(InvalidSetting):
        folds.ceil_fold_sizes(10, 1)
