"""Assign line numbers to text files whose blocks Spark reads in parallel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundstop.functions.numbers import zero_if_null
from groundstop.operators.joins import join_lookup
from groundstop.storage import materialize

_BLOCK_KEY = ["file_name", "_block"]


def with_block_metadata(df: DataFrame) -> DataFrame:
    """Add each row's source file name and block start offset to a batch or streaming file scan."""
    # Spark percent-encodes file names but leaves plus signs unescaped.
    file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return df.selectExpr(
        f"{file_name_expr} AS file_name", "_metadata.file_block_start AS _block", "*"
    )


def with_line_numbers(df: DataFrame, output_column: str, per_file: bool) -> DataFrame:
    """Add 1-based line numbers as ``output_column``, per file or across all files in name order.

    ``df`` must come from ``with_block_metadata``. Rows are numbered within each block and offset using
    per-block row counts, so a large file stays distributed across tasks. Spark sizes blocks by the cores
    available at scan time and may split a second scan differently, so the input is scanned once and materialized.
    """
    indexed_df = materialize(
        df.withColumn("_serial", F.monotonically_increasing_id()), "lines"
    )
    # This window processes one row per block, no more than the file listing Spark holds to plan the scan.
    block_window = Window.partitionBy("file_name" if per_file else F.lit(0)).orderBy(
        *_BLOCK_KEY
    )
    preceding_rows = zero_if_null(
        F.sum("_rows").over(block_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    block_offsets = (
        indexed_df.groupBy(*_BLOCK_KEY)
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(*_BLOCK_KEY, (preceding_rows + 1 - F.col("_first")).alias("_shift"))
    )
    return (
        join_lookup(indexed_df, block_offsets, _BLOCK_KEY, ["_serial"])
        .withColumn(output_column, F.col("_serial") + F.col("_shift"))
        .drop("_block", "_serial", "_shift")
    )
