"""Reader for the raw weather feed: CSV with 14 fields per record and possibly repeated header rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop import schemas, storage
from groundstop.functions.text import (
    StationCodeRule,
    airport_code,
    are_plain_decimals,
    split_csv_line,
)
from groundstop.functions.times import event_time
from groundstop.operators.projection import with_computed_once
from groundstop.sources.files import read_parquet
from groundstop.sources.lines import with_block_metadata, with_line_numbers
from groundstop.sources.records import select_valid
from groundstop.storage import FileFormat

HEADER_MARKER = "EventId"

_COLUMNS = schemas.WEATHER_EVENTS.names
_TIMESTAMP_COLUMNS = ["start_utc", "end_utc"]
_NUMERIC_COLUMNS = ["precip_in", "lat", "lng"]


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no`` and ``line`` from a weather file, a folder of weather files or a Parquet table of lines."""
    storage.require_input(spark, path, "weather feed")
    if storage.file_format(spark, path) is FileFormat.PARQUET:
        return read_parquet(spark, path, schemas.FEED_LINES)
    blocks_df = with_block_metadata(spark.read.text(storage.literal_glob(path)))
    return with_line_numbers(blocks_df, "line_no", per_file=False).selectExpr(
        "line_no", "value AS line"
    )


def parse_feed(
    lines_df: DataFrame, code_rule: StationCodeRule = StationCodeRule.EVERY_K
) -> DataFrame:
    """Parse the feed into valid and malformed records, normalizing airport codes with ``code_rule``.

    ``reason`` is the first failed check, in order: field_count, missing_id, bad_time, bad_number.
    """
    split_df = with_computed_once(
        lines_df.where("line != ''"), fields=split_csv_line(F.col("line"))
    )
    raw_df = split_df.where(f"fields[0] != '{HEADER_MARKER}'").selectExpr(
        "line_no",
        "line",
        "size(fields) AS width",
        *[f"nullif(get(fields, {i}), '') AS {name}" for i, name in enumerate(_COLUMNS)],
    )
    parsed_df = with_computed_once(
        raw_df,
        **{f"parsed_{name}": event_time(F.col(name)) for name in _TIMESTAMP_COLUMNS},
    )
    bad_time_expr = " OR ".join(
        f"({name} IS NOT NULL AND parsed_{name} IS NULL)" for name in _TIMESTAMP_COLUMNS
    )
    reason = (
        F.when(F.col("width") != len(_COLUMNS), "field_count")
        .when(F.isnull("event_id"), "missing_id")
        .when(F.expr(bad_time_expr), "bad_time")
        .when(~are_plain_decimals(_NUMERIC_COLUMNS), "bad_number")
    )
    typed_exprs = {name: f"parsed_{name}" for name in _TIMESTAMP_COLUMNS} | {
        name: f"try_cast({name} AS DOUBLE)" for name in _NUMERIC_COLUMNS
    }
    return (
        with_computed_once(parsed_df, reason=reason)
        .selectExpr(
            "line_no",
            "reason",
            "IF(reason IS NULL, NULL, line) AS line",
            *[f"{typed_exprs.get(name, name)} AS {name}" for name in _COLUMNS],
        )
        .withColumn("airport_code", airport_code(F.col("airport_code"), code_rule))
    )


def feed_records(
    lines_df: DataFrame, code_rule: StationCodeRule = StationCodeRule.EVERY_K
) -> DataFrame:
    """Return the valid records, including duplicates and revisions. Text fields keep their raw values."""
    return select_valid(parse_feed(lines_df, code_rule))
