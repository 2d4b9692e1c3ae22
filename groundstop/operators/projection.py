"""Projections that the optimizer must not inline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive ``columns`` so that each is evaluated once per row.

    Catalyst inlines a plain projection into every filter and join condition that references it.
    Generator output is not inlined, and filters on other columns are still pushed down to the scan.
    """
    record = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(record)))
