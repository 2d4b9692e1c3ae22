"""Seeded random ordering and exact-size folds. As in ``sampling``, results do not depend on physical data layout."""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundstop.errors import InvalidSetting, TooFewRowsError
from groundstop.operators.ranking import FAN_OUT, with_partition_offset
from groundstop.operators.sampling import seeded_hash

# Buckets are subdivided down to this size so that a single task can easily sort one.
SORTED_ROWS = 1_000_000

_LOT_BITS = 63
_STEP_BITS = FAN_OUT.bit_length() - 1


def ceil_fold_sizes(rows: int, folds: int) -> list[int]:
    """Return ``folds`` fold sizes of ceil(rows / folds), with the last fold taking the remaining rows."""
    if folds < 2:
        raise InvalidSetting(f"Cross-validation needs at least 2 folds, not {folds}")
    size = -(-rows // folds)
    remainder = rows - size * (folds - 1)
    if remainder <= 0:
        raise TooFewRowsError(f"{rows} rows leave the last of {folds} folds empty")
    return [size] * (folds - 1) + [remainder]


def balanced_fold_sizes(rows: int, folds: int) -> list[int]:
    """Return ``folds`` fold sizes that differ by at most one row, largest first."""
    if folds < 2:
        raise InvalidSetting(f"Cross-validation needs at least 2 folds, not {folds}")
    if rows < folds:
        raise TooFewRowsError(f"{rows} rows cannot fill {folds} folds")
    return [rows // folds + (fold < rows % folds) for fold in range(folds)]


class _BucketPosition(NamedTuple):
    """A global position resolved to its bucket, the bucket's row count and the 0-based rank within it."""

    bucket: int
    rows: int
    rank: int


def _locate(bucket_sizes: Sequence[tuple[int, int]], position: int) -> _BucketPosition:
    end_offsets = list(accumulate(rows for _, rows in bucket_sizes))
    index = bisect_right(end_offsets, position)
    bucket, rows = bucket_sizes[index]
    return _BucketPosition(bucket, rows, position - end_offsets[index] + rows)


class SeededOrder:
    """A seeded random ordering of rows with unique ``ids``.

    Hashes are uniform, so their leading bits split the ordering into evenly sized buckets regardless of
    the data distribution. The constructor counts the rows in a fixed number of buckets.
    """

    def __init__(self, rows: DataFrame, ids: Sequence[str], seed: int):
        self._rows = rows
        self._order = [
            seeded_hash(ids, seed, "shuffle"),
            *[F.col(name) for name in ids],
        ]
        self._sizes = sorted(rows.groupBy(self._bucket(_STEP_BITS)).count().collect())
        self.count = sum(size for _, size in self._sizes)

    def with_position(self, output_col: str) -> DataFrame:
        """Add each row's 0-based position as ``output_col``. This shuffles the rows once."""
        bits = max(_STEP_BITS, (self.count // SORTED_ROWS).bit_length())
        bucketed = self._rows.withColumn("_bucket", self._bucket(bits))
        offset_df, _ = with_partition_offset(bucketed, "_bucket", 1 << bits, "_before")
        rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*self._order))
        return offset_df.withColumn(output_col, F.col("_before") + rank - 1).drop(
            "_bucket", "_before"
        )

    def part(self, sizes: Sequence[int]) -> Column:
        """Return each row's 0-based split index for consecutive non-empty splits of exactly these ``sizes``.

        Each pass narrows every boundary to a thousandth of its bucket. Only the final buckets are sorted, to find
        the first row of each split. Rows are compared with these boundary rows, so the assignment needs no shuffle.
        """
        bits, bounds = _STEP_BITS, [
            _locate(self._sizes, position) for position in accumulate(sizes[:-1])
        ]
        while (
            any(b.rows > SORTED_ROWS for b in bounds) and bits + _STEP_BITS <= _LOT_BITS
        ):
            sub_buckets = sorted(
                self._around(bounds, bits)
                .groupBy(self._bucket(bits + _STEP_BITS))
                .count()
                .collect()
            )
            bounds = [
                _locate(
                    [row for row in sub_buckets if row[0] >> _STEP_BITS == b.bucket],
                    b.rank,
                )
                for b in bounds
            ]
            bits += _STEP_BITS
        rank = (
            F.row_number().over(
                Window.partitionBy(self._bucket(bits)).orderBy(*self._order)
            )
            - 1
        )
        position_key = F.concat_ws(" ", self._bucket(bits), rank)
        ranked = self._around(bounds, bits).select(
            position_key.alias("_place"), *self._order
        )
        boundary_rows = ranked.where(
            F.col("_place").isin([f"{b.bucket} {b.rank}" for b in bounds])
        ).drop("_place")
        return sum(
            (
                self._not_before(row).cast("int")
                for row in sorted(boundary_rows.collect())
            ),
            F.lit(0),
        )

    def _bucket(self, bits: int) -> Column:
        return F.shiftright(self._order[0], _LOT_BITS - bits)

    def _around(self, bounds: Sequence[_BucketPosition], bits: int) -> DataFrame:
        return self._rows.where(self._bucket(bits).isin([b.bucket for b in bounds]))

    def _not_before(self, sort_key: Sequence) -> Column:
        condition = F.lit(True)
        for column, value in reversed(list(zip(self._order, sort_key, strict=True))):
            condition = (column > value) | ((column == value) & condition)
        return condition


def with_folds(rows: DataFrame, ids: Sequence[str], folds: int, seed: int) -> DataFrame:
    """Add a ``fold`` column by splitting a seeded random ordering according to ``ceil_fold_sizes``."""
    order = SeededOrder(rows, ids, seed)
    return rows.withColumn("fold", order.part(ceil_fold_sizes(order.count, folds)))


def with_shuffled_folds(
    rows: DataFrame, ids: Sequence[str], folds: int, seed: int
) -> DataFrame:
    """Add each row's ``position`` in the seeded random ordering and the same ``fold`` that ``with_folds`` assigns."""
    order = SeededOrder(rows, ids, seed)
    fold = F.call_function(
        "div", F.col("position"), F.lit(ceil_fold_sizes(order.count, folds)[0])
    )
    return order.with_position("position").withColumn("fold", fold.cast("int"))
