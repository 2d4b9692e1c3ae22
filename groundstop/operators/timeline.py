"""As-of and interval joins, implemented as timeline lookups.

A timeline maps a key and a minute to the value in effect at that time. It is a DataFrame of *steps*:
key columns, an integer range ``since <= tick < until`` and a ``value``. Steps for the same key never
overlap. They are computed from the event side alone, which gives the joins three properties:

* the large side is never aggregated or windowed, and is shuffled at most once;
* every row matches at most one step, so there are no candidates to rank afterwards;
* group sizes on the event side are bounded by the time range, not by the number of events per key.

Rows are looked up at minute granularity. Event times retain microsecond precision.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundstop.functions.numbers import floor_div
from groundstop.functions.times import MICROS_PER_MINUTE, MINUTES_PER_DAY, epoch_micros
from groundstop.operators.adjacent import find_gaps, with_adjacent
from groundstop.operators.joins import salt_hot_keys

BUCKET_TICKS = 120


def _explode_buckets(width: int) -> Column:
    return F.explode(
        F.sequence(
            floor_div(F.col("since"), width), floor_div(F.col("until") - 1, width)
        )
    )


def join_timeline(
    rows: DataFrame,
    steps: DataFrame,
    keys: Mapping[str, Column],
    tick: Column | str,
    output_col: str,
    how: str = "left",
    bucket: int = BUCKET_TICKS,
    ids: Sequence[str] = (),
    like: DataFrame | None = None,
    is_small: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add the value of the step that contains each row's ``tick`` as ``output_col``.

    ``keys`` maps each key column of ``steps`` to its counterpart in ``rows``. This is an equi-join on
    key and time bucket, which spreads a hot key across buckets and compares a row with at most ``bucket``
    steps. Buckets that remain skewed, for example by heavily duplicated rows, are salted by ``ids``; see
    ``salt_hot_keys``, which also describes ``like``. Rows that are unique per key and tick need no ``ids``.
    A ``tick`` expression adds a column to the shuffle; the name of an existing column does not.

    Spark's size estimates ignore exploded rows, so the join strategy is always hinted. Pass
    ``is_small`` from ``measure_for_broadcast`` for steps that are at most one bucket long.

    AQE coalesces partitions by compressed size, so each task has more rows to sort when rows are narrow.
    Setting ``tasks`` fixes the partition count to prevent this, leaving salting as the only skew handling.
    """
    tick, join_tick = (
        (F.col(tick), F.col(tick)) if isinstance(tick, str) else (tick, F.col("_tick"))
    )
    step_key = ["_bucket", *[f"_step_{key}" for key in keys]]
    bucketed_df = steps.select(
        _explode_buckets(bucket), *keys, "since", "until", "value"
    ).toDF(*step_key, "_since", "_until", output_col)
    join_conditions = [
        floor_div(join_tick, bucket) == F.col("_bucket"),
        *[column == F.col(f"_step_{key}") for key, column in keys.items()],
        (join_tick >= F.col("_since")) & (join_tick < F.col("_until")),
    ]
    if ids and not is_small:
        rows, bucketed_df = salt_hot_keys(
            rows,
            bucketed_df,
            [floor_div(tick, bucket), *keys.values()],
            step_key,
            ids,
            like,
        )
        join_conditions.append(F.expr("_salt = _copy"))
        step_key = [*step_key, "_copy"]
    if tasks:
        bucketed_df = bucketed_df.repartition(tasks, *step_key)
    joined_df = rows.withColumn("_tick", tick).join(
        bucketed_df.hint("broadcast" if is_small else "merge"), join_conditions, how
    )
    return joined_df.drop(*step_key, "_tick", "_since", "_until", "_salt")


def _single_event_bounds(
    events: DataFrame, keys: Sequence[str], time_col: str, value: Column
) -> DataFrame:
    """Project each event as the first of its minute. The last-event columns stay null to avoid duplicating it."""
    event_micros = epoch_micros(F.col(time_col))
    minute = floor_div(event_micros, MICROS_PER_MINUTE).alias("minute")
    bounds_df = events.select(
        minute, *keys, event_micros.alias("first_at"), value.alias("first")
    )
    return bounds_df.withColumns({"last_at": F.lit(None), "last": F.lit(None)})


def _minute_ends(ends: DataFrame, minute_key: Sequence[str]) -> DataFrame:
    """Return the first and last event of each minute. Only these can be adjacent to a minute boundary."""
    return ends.groupBy(*minute_key).agg(
        F.min("first_at").alias("first_at"),
        F.max(F.coalesce("last_at", "first_at")).alias("last_at"),
        F.min("first").alias("first"),
        F.max(F.coalesce("last", "first")).alias("last"),
    )


def _minute_after(micros: Column) -> Column:
    return floor_div(micros, MICROS_PER_MINUTE) + 1


def _make_step(since: Column, until: Column, value: str) -> Column:
    return F.struct(
        since.alias("since"), until.alias("until"), F.col(value).alias("value")
    )


def nearest_steps(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: Column,
    reach: int,
    shuffle_once: bool = False,
) -> DataFrame:
    """Build a timeline of the nearest event by ``time_col`` that is strictly less than ``reach`` minutes away.

    ``value`` must sort by ``time_col`` first. Distance ties resolve to the earlier event. Among events with
    the same timestamp, later minutes get the greatest value and all other minutes get the least.
    ``shuffle_once`` trades one of the two shuffles for a second scan, which suits events read directly from files.
    """
    first_at = F.col("first_at")
    last_at = F.col("last_at")
    tolerance_micros = reach * MICROS_PER_MINUTE
    event_bounds_df = _single_event_bounds(events, keys, time_col, value)
    minute_bounds_df = with_adjacent(
        (
            event_bounds_df
            if shuffle_once
            else _minute_ends(event_bounds_df, ["minute", *keys])
        ),
        keys,
        "minute",
        reach=2 * reach,
        previous={"previous_at": last_at},
        following={"next_at": first_at},
        merge=_minute_ends if shuffle_once else None,
        # Duplicate events are identical in every column, so only sampling by row position detects their skew.
        ids=[F.monotonically_increasing_id()],
    )
    previous_midpoint = F.shiftright(F.col("previous_at") + first_at, 1)
    next_midpoint = F.shiftright(last_at + F.col("next_at"), 1)
    intervals_df = minute_bounds_df.withColumns(
        {
            "since": _minute_after(
                F.greatest(previous_midpoint, first_at - tolerance_micros)
            ),
            "until": _minute_after(
                F.least(next_midpoint, last_at + (tolerance_micros - 1))
            ),
        }
    )
    since, until = F.col("since"), F.col("until")
    split_minute = F.when(F.col("first") == F.col("last"), until).otherwise(
        F.col("minute") + 1
    )
    steps = F.array(
        _make_step(since, split_minute, "first"),
        _make_step(split_minute, until, "last"),
    )
    return intervals_df.select(*keys, F.inline(steps)).where(since < until)


def neighbour_steps(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: Column,
    opens: Column,
    closes: Column,
) -> DataFrame:
    """Build a timeline of the last event strictly ``before`` each minute and the first one at or ``after`` it.

    ``value`` must sort by ``time_col`` first. ``opens`` and ``closes`` are expressions over the keys that
    give the timeline's start and end minutes.
    """
    minute_bounds_df = _minute_ends(
        _single_event_bounds(events, keys, time_col, value), ["minute", *keys]
    ).withColumns(
        {
            bound: F.struct("minute", F.col(bound).alias("event"))
            for bound in ("first", "last")
        }
    )
    gaps_df = find_gaps(
        minute_bounds_df,
        keys,
        floor_div(F.col("minute"), MINUTES_PER_DAY),
        "first",
        "last",
    )
    return gaps_df.select(
        *keys,
        F.coalesce(F.col("before.minute") + 1, opens).alias("since"),
        F.coalesce(F.col("after.minute") + 1, closes).alias("until"),
        F.struct(
            F.col("before.event").alias("before"), F.col("after.event").alias("after")
        ).alias("value"),
    ).where(F.col("since") < F.col("until"))


def aggregate_overlapping_spans(
    spans: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Callable[[str], Column]],
    bucket: int = BUCKET_TICKS,
) -> DataFrame:
    """Build a timeline that aggregates the ``measures`` of all spans covering each tick.

    ``spans`` has the keys, ``since``, ``until`` and the measure columns; spans may overlap. Each measure
    maps to an aggregate function that can be reapplied to partial results, such as ``F.sum`` or ``F.max``.
    Spans are split at bucket boundaries and segments with equal bounds are combined before the shuffle.
    This leaves at most one segment per pair of ticks in a bucket, however many spans overlap it.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    bucket_start = F.col("bucket") * bucket
    segments_df = (
        spans.where(F.col("since") < F.col("until"))
        .withColumn("bucket", _explode_buckets(bucket))
        .groupBy(
            F.greatest("since", bucket_start).alias("since"),
            F.least("until", bucket_start + bucket).alias("until"),
            "bucket",
            *keys,
        )
        .agg(*agg_exprs)
    )
    bucket_window = Window.partitionBy("bucket", *keys)
    all_edges = F.array_union(
        F.collect_set("since").over(bucket_window),
        F.collect_set("until").over(bucket_window),
    )
    edges, edge_index = F.col("edges"), F.col("edge")
    covered_indexes = F.sequence(
        F.array_position(edges, F.col("since")),
        F.array_position(edges, F.col("until")) - 1,
    )
    return (
        segments_df.withColumn("edges", F.sort_array(all_edges))
        .withColumn("edge", F.explode(covered_indexes))
        .groupBy(
            edges[edge_index - 1].alias("since"),
            edges[edge_index].alias("until"),
            "bucket",
            *keys,
        )
        .agg(F.struct(*agg_exprs).alias("value"))
        .drop("bucket")
    )


def split_whole_days(spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split minute spans into leading and trailing partial days (in minutes) and whole days (in days).

    Aggregating the two separately avoids exploding a multi-year span into hour-scale buckets.
    """
    since, until = F.col("since"), F.col("until")
    first_day = floor_div(since + (MINUTES_PER_DAY - 1), MINUTES_PER_DAY)
    end_day = F.greatest(floor_div(until, MINUTES_PER_DAY), first_day)
    head = F.struct(since, F.least(until, first_day * MINUTES_PER_DAY).alias("until"))
    tail = F.struct((end_day * MINUTES_PER_DAY).alias("since"), until)
    other_cols = [name for name in spans.columns if name not in ("since", "until")]
    return (
        spans.select(*other_cols, F.inline(F.array(head, tail))),
        spans.withColumns({"since": first_day, "until": end_day}),
    )
