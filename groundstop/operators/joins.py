"""Equi-joins that choose a join strategy from measured input statistics."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundstop.functions.numbers import total
from groundstop.operators.sampling import in_sample
from groundstop.session import shuffle_partitions, create_small_dataframe
from groundstop.storage import materialize

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 64 << 20
TILE_SIDE = 2_000
_MAX_TILE_TASKS = 1 << 17

# Any key outside the top 1,000 holds under 0.1% of the rows; adaptive query execution (AQE) handles those.
HOT_KEYS = 1_000
ROWS_PER_SALT = 5_000
_SAMPLE_SHARE = 0.002
_SALTS_PER_PARTITION = 8


def in_hot_key_sample(ids: Sequence[Column | str]) -> Column:
    """Flag the rows that ``salt_hot_keys`` samples. A job that already scans them can store them for ``like``."""
    return in_sample(ids, _SAMPLE_SHARE, seed=0)


def _find_hot_keys(
    rows: DataFrame, key: Sequence[Column | str], ids: Sequence[Column | str]
) -> DataFrame:
    """Sample by ``ids`` and return each hot key's hash (``_hot``) and required salt count (``_salts``)."""
    num_salts = F.ceil(F.count("*") / (_SAMPLE_SHARE * ROWS_PER_SALT))
    return (
        rows.where(in_hot_key_sample(ids))
        .groupBy(F.xxhash64(*key).alias("_hot"))
        .agg(num_salts.alias("_salts"))
        .where("_salts > 1")
        .orderBy(F.desc("_salts"), "_hot")
        .limit(HOT_KEYS)
    )


def has_hot_key(
    rows: DataFrame, key: Sequence[Column | str], ids: Sequence[Column | str]
) -> Column:
    """Flag rows whose ``key`` is among the top ``HOT_KEYS`` hot keys. Samples eagerly so that all uses agree."""
    return F.xxhash64(*key).isin(
        [row["_hot"] for row in _find_hot_keys(rows, key, ids).collect()]
    )


def salt_hot_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    row_key: Sequence[Column | str],
    lookup_key: Sequence[Column | str],
    ids: Sequence[str],
    like: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``rows`` (``_salt``) and replicate matching ``lookup_df`` rows once per salt (``_copy``).

    Joining on the key and ``_salt = _copy`` is equivalent to the unsalted join. Hot key detection affects only
    performance, so it uses a sample by ``ids``. If ``rows`` is itself the result of a join, pass the
    pre-join DataFrame as ``like`` to avoid recomputing that join for the sample.
    """
    hot_keys_df = F.broadcast(
        _find_hot_keys(rows if like is None else like, row_key, ids)
    )
    num_salts = F.expr(
        f"least(coalesce(_salts, 1), {_SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)})"
    )

    def add_salt_column(
        df: DataFrame, key: Sequence[Column | str], output_col: str, salt_expr: Column
    ) -> DataFrame:
        joined_df = df.join(hot_keys_df, F.xxhash64(*key) == F.col("_hot"), "left")
        return joined_df.withColumn(output_col, salt_expr).drop("_hot", "_salts")

    return (
        add_salt_column(rows, row_key, "_salt", F.pmod(F.hash(*ids), num_salts)),
        add_salt_column(
            lookup_df,
            lookup_key,
            "_copy",
            F.explode(F.sequence(F.lit(0), num_salts - 1)),
        ),
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per key and size statistics collected on write."""

    rows: DataFrame
    count: int
    is_small: bool

    @classmethod
    def store(
        cls,
        rows: DataFrame,
        max_rows: int = BROADCAST_ROWS,
        max_bytes: int | None = None,
    ) -> Self:
        """Write ``rows`` to shared storage and mark them as broadcastable if they are within both size limits."""
        observation = Observation()
        max_bytes = max_bytes or BROADCAST_BYTES
        size_bytes = total(F.octet_length(F.to_json(F.struct(*rows.columns)))).alias(
            "bytes"
        )
        stored_df = materialize(
            rows.observe(observation, F.expr("count(*) AS rows"), size_bytes), "lookup"
        )
        return cls(
            stored_df,
            observation.get["rows"],
            observation.get["rows"] <= max_rows
            and observation.get["bytes"] <= max_bytes,
        )

    @classmethod
    def of_values(
        cls, spark: SparkSession, rows: Sequence[Sequence], columns: str
    ) -> Self:
        """Build a lookup from driver-side ``rows``, such as model weights. Only large inputs are materialized."""
        df = create_small_dataframe(spark, rows, StructType.fromDDL(columns))
        is_small = len(rows) <= BROADCAST_ROWS and len(repr(rows)) <= BROADCAST_BYTES
        return cls(df, len(rows), True) if is_small else cls.store(df)

    def renamed(self, *names: str) -> Self:
        return replace(self, rows=self.rows.toDF(*names))

    def join(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        ids: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``rows`` with this table while avoiding skew from hot keys.

        A small table is broadcast, so ``rows`` is not shuffled. Otherwise hot keys are salted by ``ids``,
        the columns that identify rows within a key. Pass empty ``ids`` if the keys cannot be skewed.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.rows), list(keys), how)
        if not ids:
            return rows.join(self.rows.hint("merge"), list(keys), how)
        salted_df, replicated_df = salt_hot_keys(rows, self.rows, keys, keys, ids)
        lookup_df = replicated_df.withColumnRenamed("_copy", "_salt").hint("merge")
        return salted_df.join(lookup_df, [*keys, "_salt"], how).drop("_salt")


def measure_for_broadcast(
    rows: DataFrame, max_rows: int = BROADCAST_ROWS
) -> tuple[DataFrame, bool]:
    """Materialize ``rows`` and return the result and whether it fits the broadcast row and byte limits."""
    lookup = Lookup.store(rows, max_rows)
    return lookup.rows, lookup.is_small


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    ids: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Materialize a single-use ``lookup_df`` and join it to ``rows`` with ``Lookup.join``."""
    return Lookup.store(lookup_df, max_broadcast_rows).join(rows, keys, ids, how)


def count_rows_by_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the left and right row counts for each join key."""
    combined_df = left.selectExpr(*keys, "1 AS _left", "0 AS _right").union(
        right.selectExpr(*keys, "0", "1")
    )
    return combined_df.groupBy(*keys).sum("_left", "_right")


def _find_skewed_keys(
    counts: DataFrame, keys: Sequence[str], side: int
) -> tuple[Lookup, int]:
    """Return salt counts for keys with over ``side`` rows on either side, and the join's input plus output rows."""
    is_skewed = F.greatest("_left", "_right") > side
    observation = Observation()
    total_rows = total(F.expr("_left + _right + _left * _right")).alias("work")
    salt_counts_df = (
        counts.toDF(*keys, "_left", "_right")
        .observe(observation, total_rows)
        .where(is_skewed)
        .selectExpr(
            *keys,
            *[
                f"greatest(ceil({name} / {side}), 1) AS {name}"
                for name in ("_left", "_right")
            ],
        )
    )
    return Lookup.store(salt_counts_df), observation.get["work"]


def join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ids: Sequence[str],
    right_ids: Sequence[str],
    side: int = TILE_SIDE,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many inner join that distributes the output of skewed keys across tasks.

    AQE detects skew by input size and misses keys with very large output, so rows are counted per key
    first. Each side of a key is salted into groups of about ``side`` rows, and every combination of a
    left and a right salt (a tile) becomes a separate join key. To reuse existing row counts, pass
    ``counts`` with the key columns followed by the left and right counts.
    """
    spark = left.sparkSession
    skewed_keys, total_rows = _find_skewed_keys(
        count_rows_by_key(left, right, keys) if counts is None else counts, keys, side
    )

    def assign_tiles(
        rows: DataFrame, ids: Sequence[str], salt_col: str, replica_col: str
    ) -> DataFrame:
        return (
            skewed_keys.join(rows, keys, ids, "left")
            .fillna(1, [salt_col, replica_col])
            .withColumn(salt_col, F.pmod(F.xxhash64(*ids), F.col(salt_col)))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )
        )

    join_keys = list(keys)
    if skewed_keys.count:
        left = assign_tiles(left, left_ids, "_left", "_right")
        right = assign_tiles(right, right_ids, "_right", "_left")
        join_keys += ["_left", "_right"]
    # Scale partitions with the output, which may be far larger than the input the shuffle setting was tuned for.
    min_partitions = min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )
    num_partitions = max(
        min(total_rows // TILE_SIDE**2, _MAX_TILE_TASKS), min_partitions
    )
    joined_df = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return joined_df.drop("_left", "_right")
