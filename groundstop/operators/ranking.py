"""Global row numbering without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundstop.operators.joins import join_lookup
from groundstop.session import shuffle_partitions
from groundstop.storage import materialize

# Maximum number of counts collected to the driver at once or embedded in a query plan, regardless of table size.
FAN_OUT = 1024

# ``monotonically_increasing_id`` stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33


def with_partition_offset(
    rows: DataFrame, partition_col: str, num_partitions: int, output_col: str
) -> tuple[DataFrame, int]:
    """Add the number of rows in all preceding partitions as ``output_col``. Also return the total row count.

    ``partition_col`` ranges from 0 to ``num_partitions - 1``. Above ``FAN_OUT`` partitions, only totals for
    groups of partitions are collected, and the offsets are joined as a lookup table.
    """
    group_id = F.expr(f"{partition_col} DIV {-(-num_partitions // FAN_OUT)}")
    counts_df = rows.groupBy(partition_col).count()
    if num_partitions > FAN_OUT:
        counts_df = materialize(counts_df, "part-sizes")
    group_counts = dict(
        (
            counts_df.groupBy(group_id).sum("count")
            if num_partitions > FAN_OUT
            else counts_df
        ).collect()
    )
    offsets = accumulate(
        (group_counts.get(i, 0) for i in range(max(group_counts, default=0))), initial=0
    )
    group_offset = F.from_json(F.lit(str(list(offsets))), "array<long>")[group_id]
    if num_partitions <= FAN_OUT:
        return rows.withColumn(output_col, group_offset), sum(group_counts.values())
    offset_in_group = F.sum("count").over(
        Window.partitionBy(group_id).orderBy(partition_col)
    ) - F.col("count")
    offsets_df = counts_df.select(
        partition_col, (group_offset + offset_in_group).alias(output_col)
    )
    return join_lookup(rows, offsets_df, [partition_col], []), sum(
        group_counts.values()
    )


def with_position(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Add each row's 0-based position in ``order`` as ``output_col``. Also return the total row count.

    Range partitioning is balanced as long as ``order`` ends in a unique column. Partition boundaries
    come from a sample, so the sorted rows are materialized before counting the rows per partition.
    """
    sorted_df = materialize(
        rows.orderBy(*order).withColumn("_serial", F.monotonically_increasing_id()),
        "sorted",
    )
    partitioned_df = sorted_df.withColumn(
        "_partition", F.shiftright("_serial", _ROW_BITS)
    )
    offset_df, row_count = with_partition_offset(
        partitioned_df, "_partition", shuffle_partitions(rows.sparkSession), "_before"
    )
    position = F.col("_before") + F.col("_serial").bitwiseAND((1 << _ROW_BITS) - 1)
    return (
        offset_df.withColumn(output_col, position).drop(
            "_serial", "_partition", "_before"
        ),
        row_count,
    )
