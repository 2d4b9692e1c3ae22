"""Split parser output into valid and malformed records.

A parser returns one row per data line, with its source position and typed fields. Malformed rows
also carry a rejection ``reason`` and the raw ``line``.
"""

from pyspark.sql import DataFrame


def select_valid(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records with their source position."""
    return parsed_df.where("reason IS NULL").drop("reason", "line")


def select_malformed(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their source position and rejection reason."""
    position_columns = parsed_df.columns[: parsed_df.columns.index("reason")]
    return parsed_df.where("reason IS NOT NULL").select(
        *position_columns, "reason", "line"
    )
