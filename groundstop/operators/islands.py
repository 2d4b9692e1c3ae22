"""Gaps-and-islands grouping of intervals that overlap directly or transitively."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundstop.functions.times import add_minutes
from groundstop.storage import materialize


def with_island_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    output_col: str,
    gap_min: int = 0,
) -> DataFrame:
    """Add the start time of each interval's island as ``output_col``.

    An interval joins an island if it starts at most ``gap_min`` minutes after the island's running maximum end.
    Keys and timestamps must not be null. Islands are first computed among intervals that start on the same
    day. One summary row per key and day then carries the open island forward, so a key's intervals stay
    partitioned by day even if they all form a single island. Merge intervals with equal start times
    beforehand to bound the size of each daily partition.
    """

    def start_if_new_island(column: str, previous_end: Column) -> Column:
        return F.when(
            previous_end.isNull()
            | (F.col(column) > add_minutes(previous_end, gap_min)),
            F.col(column),
        )

    day_window = Window.partitionBy("_day", *keys).orderBy(start_col)
    running_max_end = F.max(end_col).over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_islands = materialize(
        intervals.withColumn("_day", F.col(start_col).cast("date"))
        .withColumn("_opening", start_if_new_island(start_col, running_max_end))
        .withColumn("_opening", F.max("_opening").over(day_window)),
        "daily-islands",
    )

    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_island_start = start_if_new_island("_opening", F.col("_reach"))
    open_islands = (
        daily_islands.groupBy("_day", *keys)
        .agg(F.max(end_col).alias("_end"), F.max("_opening").alias("_opening"))
        .withColumn("_reach", F.max("_end").over(prior_days_window))
        .select(
            "_day",
            *keys,
            "_reach",
            F.max(new_island_start).over(prior_days_window).alias("_open_island")
        )
    )
    return daily_islands.join(open_islands.hint("merge"), ["_day", *keys]).select(
        *intervals.columns,
        F.coalesce(new_island_start, "_open_island").alias(output_col)
    )
