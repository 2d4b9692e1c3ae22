"""Reader for raw departure reports: one CSV file per airport and download.

A report has a seven-line preamble and a header with columns in any order, followed by records,
empty lines and footers. The origin airport appears only in the file name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop import schemas, storage
from groundstop.functions.text import (
    any_starts_with,
    are_plain_decimals,
    split_csv_line,
)
from groundstop.operators.joins import join_lookup
from groundstop.operators.projection import with_computed_once
from groundstop.sources.files import read_parquet
from groundstop.sources.lines import with_block_metadata, with_line_numbers
from groundstop.sources.records import select_valid
from groundstop.storage import FileFormat

REPORT_MARKER = "Detailed_Statistics_Departures"
REPORT_FILE_GLOB = f"*{REPORT_MARKER}*"
HEADER_LINE = 8
FOOTER_MARKER = " SOURCE"

# Maps each column name to its header in the report.
COLUMN_HEADERS = {
    "carrier_code": "Carrier Code",
    "flight_date": "Date (MM/DD/YYYY)",
    "flight_number": "Flight Number",
    "tail_number": "Tail Number",
    "destination_airport": "Destination Airport",
    "scheduled_departure_time": "Scheduled departure time",
    "actual_departure_time": "Actual departure time",
    "scheduled_elapsed_min": "Scheduled elapsed time (Minutes)",
    "actual_elapsed_min": "Actual elapsed time (Minutes)",
    "departure_delay_min": "Departure delay (Minutes)",
    "wheels_off_time": "Wheels-off time",
    "taxi_out_min": "Taxi-Out time (Minutes)",
    "delay_carrier_min": "Delay Carrier (Minutes)",
    "delay_weather_min": "Delay Weather (Minutes)",
    "delay_nas_min": "Delay National Aviation System (Minutes)",
    "delay_security_min": "Delay Security (Minutes)",
    "delay_late_aircraft_min": "Delay Late Aircraft Arrival (Minutes)",
}
_NUMERIC_COLUMNS = [
    name for name in COLUMN_HEADERS if schemas.FLIGHT[name].dataType == schemas.DOUBLE
]


def read_report_lines(
    spark: SparkSession, path: str, other_files: bool = False
) -> DataFrame:
    """Read ``file_name``, ``line_no`` and ``line`` from a download folder or a Parquet table of report lines.

    Non-report files in the folder are read only if ``other_files`` is set.
    """
    storage.require_input(spark, path, "departure reports")
    if storage.file_format(spark, path) is FileFormat.PARQUET:
        return read_parquet(spark, path, schemas.REPORT_LINES)
    text_df = spark.read.text(
        storage.literal_glob(path),
        pathGlobFilter="*" if other_files else REPORT_FILE_GLOB,
    )
    return to_report_lines(with_block_metadata(text_df))


def to_report_lines(blocks_df: DataFrame) -> DataFrame:
    numbered_df = with_line_numbers(blocks_df, "line_no", per_file=True)
    return numbered_df.selectExpr(
        "file_name", "CAST(line_no AS INT) AS line_no", "value AS line"
    )


def is_report() -> Column:
    return F.col("file_name").contains(REPORT_MARKER)


def _parse_header_layouts(reports_df: DataFrame) -> DataFrame:
    """Return the field count and the index of each known column (-1 if absent) for every file with a header."""
    headers = F.col("titles")
    return (
        reports_df.where(F.col("line_no") == HEADER_LINE)
        .select("file_name", split_csv_line(F.col("line")).alias("titles"))
        .select(
            "file_name",
            F.size(headers).alias("width"),
            F.transform(
                F.lit(list(COLUMN_HEADERS.values())),
                lambda header: F.array_position(headers, header) - 1,
            )
            .cast("array<int>")
            .alias("places"),
        )
    )


def classify_report_lines(lines_df: DataFrame) -> DataFrame:
    """Parse every non-empty line after the header. ``reason`` is footer, wrong_width, bad_number or null.

    Header layouts are attached with a lookup join, which avoids grouping the lines by file.
    """
    reports_df = lines_df.where(is_report())
    body_df = reports_df.where(f"line_no > {HEADER_LINE} AND line != ''")
    with_layout_df = join_lookup(
        body_df,
        _parse_header_layouts(reports_df),
        ["file_name"],
        ["file_name", "line_no"],
    )
    split_df = with_computed_once(with_layout_df, fields=split_csv_line(F.col("line")))
    raw_df = with_computed_once(
        split_df,
        **{
            name: F.expr(f"nullif(get(fields, places[{i}]), '')")
            for i, name in enumerate(COLUMN_HEADERS)
        },
    )
    reason = (
        F.when(any_starts_with(F.col("fields"), FOOTER_MARKER), "footer")
        .when(F.size("fields") != F.col("width"), "wrong_width")
        .when(~are_plain_decimals(_NUMERIC_COLUMNS), "bad_number")
    )
    return with_computed_once(raw_df, reason=reason).selectExpr(
        "file_name",
        "line_no",
        "reason",
        "IF(reason IS NULL, NULL, line) AS line",
        *[
            (
                f"try_cast({name} AS DOUBLE) AS {name}"
                if name in _NUMERIC_COLUMNS
                else name
            )
            for name in COLUMN_HEADERS
        ],
        "left(file_name, 3) AS origin_airport",
    )


def parse_reports(lines_df: DataFrame) -> DataFrame:
    """Parse the reports in ``lines_df`` into valid and malformed records, dropping footers."""
    return classify_report_lines(lines_df).where("reason IS DISTINCT FROM 'footer'")


def report_records(lines_df: DataFrame) -> DataFrame:
    """Return the valid records. Text, dates and times remain raw strings; empty fields become null."""
    return select_valid(classify_report_lines(lines_df))
