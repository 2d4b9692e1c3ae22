"""Deduplication and upserts that keep the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    in_key_order: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key (null-safe), plus per-key ``aggregates``.

    An aggregate replaces a column of the same name. Using an aggregation instead of a window allows
    map-side deduplication before the shuffle. With ``in_key_order``, each output partition is sorted
    by the keys, so a downstream window over them needs no extra sort.
    """
    retained_cols = [name for name in rows.columns if name not in aggregates]
    payload = F.struct(*[name for name in retained_cols if name not in keys])
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    # Spark uses sort-based aggregation for structs; a leading hash resolves most comparisons on the sort prefix.
    grouped = (
        rows.groupBy(*keys)
        if in_key_order
        else rows.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
    )
    latest_df = grouped.agg(F.max_by(payload, order).alias("_latest"), *agg_exprs)
    return latest_df.select(
        *[name if name in keys else f"_latest.{name}" for name in retained_cols],
        *aggregates,
    )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return one merged row of ``columns`` per key, with an ``action`` of kept, inserted or updated.

    A source row replaces the entire target row. Duplicates within one side resolve to the row with the
    greatest ``order_cols`` values. Each of those columns only needs to exist on one side.
    """
    is_source = F.col("_delivered")
    combined_df = target_df.withColumn("_delivered", F.lit(False)).unionByName(
        source_df.withColumn("_delivered", F.lit(True)), allowMissingColumns=True
    )
    action = (
        F.when(F.min(is_source), "inserted")
        .when(F.max(is_source), "updated")
        .otherwise("kept")
    )
    return latest_per_key(
        combined_df, keys, F.struct(is_source, *order_cols), action=action
    ).select(*columns, "action")
