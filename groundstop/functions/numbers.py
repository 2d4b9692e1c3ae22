"""Arithmetic and aggregate expressions with the edge-case handling that reports need."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide integers exactly, including negative values. ``value`` must lie within 2**62 of 0."""
    # Offsetting the value to make it positive evaluates it once; subtracting its remainder would evaluate it twice.
    offset = 2**62 // divisor
    return F.call_function("div", value + offset * divisor, F.lit(divisor)) - offset


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Return the sum of a group, or 0 if it has no non-null values."""
    return zero_if_null(F.sum(value))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return a group's non-null ``value_col`` with the highest ``count_col``, breaking ties by smallest value."""
    return F.min(
        F.when(F.col(value_col).isNotNull(), F.struct(-F.col(count_col), value_col))
    )[value_col]
