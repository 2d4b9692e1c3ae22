"""Per-key ``lag`` and ``lead`` that avoid shuffling all of a key's rows into one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundstop.functions.numbers import floor_div
from groundstop.operators.joins import has_hot_key
from groundstop.session import shuffle_partitions

# Block width as a multiple of the overlap margin. At this ratio only an eighth of the rows are replicated.
_BLOCK_TO_MARGIN_RATIO = 16

# Merges rows with equal values in the given columns. Must preserve all columns and accept its own output as input.
MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


def _merge_within_blocks(
    df: DataFrame,
    block_keys: Sequence[str],
    tick_col: str,
    merge: MergeFunction,
    ids: Sequence[Column | str],
) -> DataFrame:
    """Merge to one row per block and tick, partitioned by block."""
    merge_keys = [*block_keys, tick_col]
    is_hot = has_hot_key(df, block_keys, ids)
    preaggregated = df.where(~is_hot).unionByName(merge(df.where(is_hot), merge_keys))
    # Set the partition count explicitly: AQE would coalesce by compressed size, far below what tasks have to sort.
    return merge(
        preaggregated.repartition(shuffle_partitions(df.sparkSession), *block_keys),
        merge_keys,
    )


def with_adjacent(
    df: DataFrame,
    keys: Sequence[str],
    tick_col: str,
    reach: int,
    previous: Mapping[str, Column],
    following: Mapping[str, Column] | None = None,
    merge: MergeFunction | None = None,
    ids: Sequence[Column | str] = (),
) -> DataFrame:
    """Add values from the previous and next row per key, or null if that row is more than ``reach`` ticks away.

    ``df`` must have at most one row per key and integer ``tick_col``. Time is split into blocks, and rows near a
    boundary are replicated to the adjacent block, so a window partition never exceeds ``18 * reach`` rows.

    If rows can share a tick, pass ``merge`` to combine them using the window's shuffle. Sampling by ``ids`` detects
    hot blocks at the cost of an extra scan. These are also merged before the shuffle to avoid skewed tasks.
    """
    tick = F.col(tick_col)
    block_width = reach * _BLOCK_TO_MARGIN_RATIO
    min_tick = tick - reach if following else tick
    block_ids = F.sequence(
        floor_div(min_tick, block_width), floor_div(tick + reach, block_width)
    )
    block_window = Window.partitionBy("_block", *keys).orderBy(tick_col)

    def shift_columns(shift_fn, columns: Mapping[str, Column]) -> dict[str, Column]:
        is_in_range = F.abs(shift_fn(tick).over(block_window) - tick) <= reach
        return {
            name: F.when(is_in_range, shift_fn(column).over(block_window))
            for name, column in columns.items()
        }

    blocks_df = df.withColumn("_block", F.explode(block_ids))
    if merge:
        blocks_df = _merge_within_blocks(
            blocks_df, ["_block", *keys], tick_col, merge, ids
        )
    return (
        blocks_df.withColumns(
            shift_columns(F.lag, previous) | shift_columns(F.lead, following or {})
        )
        .where(F.col("_block") == floor_div(tick, block_width))
        .drop("_block")
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], block_id: Column, start_col: str, end_col: str
) -> DataFrame:
    """Return the keys, ``before`` and ``after`` for each gap of any width between consecutive rows of a key.

    Each input row represents the range from ``start_col`` to ``end_col``, and ranges must not
    overlap. The unbounded gaps at either end have one null bound. Gaps are found within each block
    first, then between blocks using one summary row per block.
    """
    blocks_df = df.withColumn("_block", block_id)
    block_window = Window.partitionBy("_block", *keys).orderBy(start_col)
    inner_gaps = blocks_df.select(
        *keys,
        F.lag(end_col).over(block_window).alias("before"),
        F.col(start_col).alias("after")
    )

    key_window = Window.partitionBy(*keys).orderBy("_block")
    summaries = (
        blocks_df.groupBy("_block", *keys)
        .agg(F.min(start_col).alias("after"), F.max(end_col).alias("_last"))
        .withColumns(
            {
                "before": F.lag("_last").over(key_window),
                "_next": F.lead("after").over(key_window),
            }
        )
    )
    leading_gap = F.struct("before", "after")
    trailing_gap = F.struct(
        F.col("_last").alias("before"), F.col("_next").alias("after")
    )
    boundary_gaps = F.when(
        F.col("_next").isNull(), F.array(leading_gap, trailing_gap)
    ).otherwise(F.array(leading_gap))
    return inner_gaps.where(F.col("before").isNotNull()).unionByName(
        summaries.select(*keys, F.inline(boundary_gaps))
    )
