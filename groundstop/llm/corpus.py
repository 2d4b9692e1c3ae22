"""Helpers for reading corpus tables and assigning the row keys used to join results back to them."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.operators.joins import Lookup

# Several lookups are in use at once, so each gets only a small fraction of the usual broadcast threshold.
LOOKUP_ROWS = 200_000
LOOKUP_BYTES = 8 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def store_lookup(rows: DataFrame) -> Lookup:
    """Materialize ``rows`` to shared storage as a lookup table, which joins broadcast only if it is small enough."""
    return Lookup.store(rows, LOOKUP_ROWS, LOOKUP_BYTES)


def doc_id_sort_key(doc_id: str, key: str) -> Column:
    """Build a sort key that orders rows by document ID, nulls last, with ``key`` as the final tie-breaker field."""
    return F.struct(
        F.isnull(doc_id).alias("unnamed"),
        F.col(doc_id).alias("doc_id"),
        F.col(key).alias("key"),
    )


@dataclass(frozen=True)
class KeyedDocuments:
    """Documents as a join ``key`` and a ``row`` struct of all their columns. Only identical rows share a key.

    The key is the ``doc_id``, or a hash of the full row if the ID is null or duplicated. It is derived
    only from the data, so it is deterministic across scans and task retries.
    """

    rows: DataFrame
    has_unique_ids: bool

    @classmethod
    def of(cls, docs_df: DataFrame) -> Self:
        """Assign join keys to ``docs_df``, scanning its IDs once for nulls and duplicates."""
        id_counts_df = docs_df.groupBy(
            F.col("doc_id").cast("long").alias("key")
        ).count()
        ambiguous_ids = store_lookup(id_counts_df.where("count > 1 OR key IS NULL"))
        keyed_df = docs_df.select(
            F.col("doc_id").cast("long").alias("key"), F.struct("*").alias("row")
        )
        if not ambiguous_ids.count:
            return cls(keyed_df, True)
        key = F.expr("if(key IS NULL OR count > 1, xxhash64(to_json(row)), key)")
        return cls(
            ambiguous_ids.join(keyed_df, ["key"], [], "left").select(
                key.alias("key"), "row"
            ),
            False,
        )

    def distinct(self) -> DataFrame:
        """Return the rows deduplicated by key."""
        return self.rows if self.has_unique_ids else self.rows.dropDuplicates(["key"])
