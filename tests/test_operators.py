"""Tests comparing generic operators with brute-force results, sized to exercise the large-data code paths."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from groundstop.functions.numbers import floor_div
from groundstop.operators import joins, ranking
from groundstop.operators.adjacent import find_gaps, with_adjacent
from groundstop.operators.islands import with_island_start
from groundstop.operators.joins import join_in_tiles, join_lookup, measure_for_broadcast
from groundstop.operators.ranking import with_position
from groundstop.operators.timeline import join_timeline, aggregate_overlapping_spans
from tests.support import assert_rows_equal, collect_rows


def generate_ticks_by_key() -> dict[str, list[int]]:
    rng = Random(1)
    return {
        key: sorted(rng.sample(range(-300, 300), size))
        for key, size in {"a": 200, "b": 12, "c": 1}.items()
    }


def test_floor_div_rounds_down(spark):
    values = [-(10**18), -61, -60, -1, 0, 59, 60, 10**18 + 1]
    result_df = spark.createDataFrame([(value,) for value in values], "v long").select(
        "v", floor_div(F.col("v"), 60)
    )
    assert_rows_equal(result_df, [(value, value // 60) for value in values])


def test_finds_adjacent_rows_across_buckets(spark):
    ticks = generate_ticks_by_key()
    ticks_df = spark.createDataFrame(
        [(key, tick) for key in ticks for tick in ticks[key]], "key string, tick long"
    )
    result_df = with_adjacent(
        ticks_df,
        ["key"],
        "tick",
        3,
        {"before": F.col("tick")},
        {"after": F.col("tick")},
    )
    expected = [
        (key, tick, max((t for t in key_ticks if tick - 3 <= t < tick), default=None))
        + (min((t for t in key_ticks if tick < t <= tick + 3), default=None),)
        for key, key_ticks in ticks.items()
        for tick in key_ticks
    ]
    assert_rows_equal(result_df, expected)


def test_finds_gaps_across_empty_buckets(spark):
    ticks = generate_ticks_by_key()
    ticks_df = spark.createDataFrame(
        [(key, tick) for key in ticks for tick in ticks[key]], "key string, tick long"
    )
    result_df = find_gaps(
        ticks_df, ["key"], floor_div(F.col("tick"), 10), "tick", "tick"
    )
    assert_rows_equal(
        result_df,
        [
            (key, *gap)
            for key, key_ticks in ticks.items()
            for gap in pairwise([None, *key_ticks, None])
        ],
    )


@pytest.mark.parametrize("gap_min", [0, 60])
def test_islands_span_day_boundaries(spark, gap_min):
    rng, intervals = Random(2), []
    for _ in range(300):
        start = datetime(2020, 12, 1) + timedelta(hours=rng.randrange(1500))
        intervals.append(
            (
                rng.choice("ab"),
                start,
                start + timedelta(hours=rng.choice([0, 1, 2, 5] * 9 + [80])),
            )
        )
    expected, open_islands = [], {}
    for key, start, end in sorted(intervals):
        island_start, max_end = open_islands.get(key, (start, start))
        open_islands[key] = (
            start if start > max_end + timedelta(minutes=gap_min) else island_start,
            max(max_end, end),
        )
        expected.append((key, start, end, open_islands[key][0]))
    intervals_df = spark.createDataFrame(
        intervals, "key string, start timestamp_ntz, end timestamp_ntz"
    )
    assert_rows_equal(
        with_island_start(intervals_df, ["key"], "start", "end", "island", gap_min),
        expected,
    )


@pytest.mark.parametrize("is_small", [False, True])
def test_aggregates_overlapping_spans_at_every_tick(spark, is_small):
    rng = Random(3)
    starts = [rng.randrange(-100, 100) for _ in range(60)]
    spans = [
        ("a", start, start + rng.choice([-1, 0, 1, 4, 7, 40]), n, n)
        for n, start in enumerate(starts)
    ]
    spans_df = spark.createDataFrame(
        spans, "key string, since long, until long, added long, top long"
    )
    timeline_df = aggregate_overlapping_spans(
        spans_df, ["key"], {"added": F.sum, "top": F.max}, bucket=7
    )
    ticks_df = spark.range(-110, 150).withColumn("key", F.lit("a"))
    result_df = join_timeline(
        ticks_df,
        timeline_df,
        {"key": F.col("key")},
        F.col("id"),
        "merged",
        "inner",
        7,
        ["id"],
        is_small=is_small,
    )
    values_by_tick = {
        tick: [n for _, start, end, n, _ in spans if start <= tick < end]
        for tick in range(-110, 150)
    }
    assert_rows_equal(
        result_df.select("id", "merged.*"),
        [
            (tick, sum(values), max(values))
            for tick, values in values_by_tick.items()
            if values
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_rows", [2, 100])
def test_broadcast_and_salted_lookups_match_plain_join(spark, how, broadcast_rows):
    facts_df = spark.range(60_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 20, 19)) AS key"
    )
    lookup_df = spark.range(10).selectExpr("id AS key", "id * 2 AS twice")
    assert_rows_equal(
        join_lookup(facts_df, lookup_df, ["key"], ["id"], how, broadcast_rows),
        facts_df.join(lookup_df, "key", how),
    )


def test_broadcast_respects_row_and_byte_limits(spark):
    oversized_df = spark.range(0, 10, 1, 1).selectExpr(
        "repeat(string(id), 7000000) AS text"
    )
    can_broadcast = [
        measure_for_broadcast(df, max_rows=10)[1]
        for df in (spark.range(10), spark.range(11), oversized_df)
    ]
    assert can_broadcast == [True, False, False]


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_tiled_join_matches_plain_join_and_distributes_skewed_key(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    left_df = spark.range(400).selectExpr(
        "IF(id < 300, 0, id % 7) AS key", "id AS left_id"
    )
    right_df = spark.range(150).selectExpr(
        "IF(id < 100, 0, id % 9) AS key", "id AS right_id"
    )
    result_df = join_in_tiles(
        left_df, right_df, ["key"], ["left_id"], ["right_id"], side=20
    )
    assert_rows_equal(result_df, left_df.join(right_df, "key"))
    rows_per_partition = Counter(collect_rows(result_df.select(F.spark_partition_id())))
    assert max(rows_per_partition.values()) < 0.3 * rows_per_partition.total()


@pytest.mark.parametrize("fan_out", [3, ranking.FAN_OUT])
def test_positions_are_consecutive_across_partitions(
    spark, configure, monkeypatch, fan_out
):
    monkeypatch.setattr(ranking, "FAN_OUT", fan_out)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    scores_df = spark.range(1000).selectExpr(
        "id", "IF(id % 2 = 0, 7, id * 37 % 101) AS score"
    )
    ranked_df, count = with_position(scores_df, [F.desc("score"), "id"], "position")
    expected = sorted(scores_df.collect(), key=lambda row: (-row.score, row.id))
    assert count == 1000
    assert_rows_equal(
        ranked_df, [(*row, position) for position, row in enumerate(expected)]
    )
