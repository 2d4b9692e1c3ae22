"""Jobs that convert raw downloads and archives to and from data exchange formats."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundstop import schemas, storage
from groundstop.functions.text import StationCodeRule
from groundstop.jobs.steps import run_with_checks, quarantine
from groundstop.operators.latest import latest_per_key
from groundstop.plans import destination, weather
from groundstop.session import run_concurrently
from groundstop.sources import archives, key_value
from groundstop.sources.files import write_csv, write_parquet
from groundstop.sources.records import select_valid, select_malformed
from groundstop.sources.reports import parse_reports, read_report_lines
from groundstop.sources.weather_feed import parse_feed, read_feed_lines

log = logging.getLogger(__name__)


def _write_download(
    parsed_df: DataFrame,
    schema: StructType,
    output: str,
    description: str,
    strict: bool,
    in_order: bool = False,
) -> DataFrame:
    write_result = write_parquet(
        parsed_df, f"{output}/parsed", records=F.isnull("reason")
    )
    valid_df = select_valid(write_result.rows)
    quarantine_malformed = partial(
        quarantine,
        select_malformed(write_result.rows),
        f"{output}/quarantine",
        f"malformed {description}",
        strict,
    )
    export_df = valid_df.orderBy("line_no") if in_order else valid_df
    export_csv = partial(
        write_csv, export_df.selectExpr(*schema.names), f"{output}/csv", header=False
    )
    run_with_checks(parsed_df.sparkSession, [quarantine_malformed], export_csv, strict)
    log.info(
        "Wrote %d %s to %s/csv", write_result.tallies["records"], description, output
    )
    return valid_df


def ingest_reports(
    spark: SparkSession, reports: str, output: str, strict: bool = False
) -> DataFrame:
    """Ingest a directory of downloaded airport reports into a single departures dataset.

    Under ``output``, writes the departures to ``csv`` (18 columns, no header), malformed records with their
    source file and line to ``quarantine``, and both to ``parsed`` as Parquet. In ``strict`` mode, a malformed
    record fails the run before any CSV is written. Returns the departures with their source file and line.
    """
    storage.require_new_output(spark, output)
    parsed_df = parse_reports(read_report_lines(spark, reports))
    return _write_download(
        parsed_df, schemas.FLIGHT, output, "departure records", strict
    )


def clean_weather(
    spark: SparkSession,
    feed: str,
    output: str,
    strip: StationCodeRule = StationCodeRule.EVERY_K,
    strict: bool = False,
) -> DataFrame:
    """Clean the raw weather feed and convert its station codes to airport codes.

    Under ``output``, writes the events to ``csv`` (14 columns, no header), malformed records to
    ``quarantine``, and both to ``parsed`` as Parquet. In ``strict`` mode, a malformed record fails the run
    before any CSV is written. Returns the events with their line number.
    """
    storage.require_new_output(spark, output)
    parsed_df = parse_feed(read_feed_lines(spark, feed), strip)
    # Line order is the tie-breaker between events, so preserve it in the output files.
    return _write_download(
        parsed_df,
        schemas.WEATHER_EVENTS,
        output,
        "weather records",
        strict,
        in_order=True,
    )


def split_weather(spark: SparkSession, events: str, output: str) -> DataFrame:
    """Write the weather archive as CSV with a header, splitting start and end into date and time columns."""
    storage.require_new_output(spark, output)
    split_df = weather.split_times(archives.read_weather_events(spark, events))
    write_csv(split_df, output, header=True)
    log.info("Wrote the weather events to %s", output)
    return split_df


def merge_destinations(
    spark: SparkSession,
    departures: str,
    events: str,
    output: str,
    compressed: bool = True,
) -> DataFrame:
    """Join departures to same-day weather events at their destination and write CSV with a header.

    Each joined row repeats both sides, so the part files are gzipped unless ``compressed`` is False.
    Returns the rows read back from ``output``.
    """
    storage.require_new_output(spark, output)
    merged_df = destination.build_merged_flights(
        *archives.read_archives(spark, departures, events)
    )
    write_csv(merged_df, output, header=True, compressed=compressed)
    log.info("Wrote the merged flights to %s", output)
    return archives.read_merged_flights(spark, output)


def merge_downloads(
    spark: SparkSession,
    reports: str,
    feed: str,
    output: str,
    strip: StationCodeRule = StationCodeRule.EVERY_K,
    strict: bool = False,
    compressed: bool = True,
) -> DataFrame:
    """Join downloaded departures to the latest version of each same-day event at their destination.

    Under ``output``, writes the joined rows to ``csv`` with a header and malformed records from both sources to
    ``quarantine``. Malformed records fail a ``strict`` run. The CSV is gzipped unless ``compressed`` is False.
    Returns the rows read back from the CSV.
    """
    storage.require_new_output(spark, output)

    def load_valid_records(
        parse: Callable[[], DataFrame], source_name: str
    ) -> DataFrame:
        parsed_df = storage.materialize(parse(), source_name)
        quarantine(
            select_malformed(parsed_df),
            f"{output}/quarantine/{source_name}",
            f"malformed records of {source_name}",
            strict,
        )
        return select_valid(parsed_df)

    flights_df, events_df = run_concurrently(
        spark,
        partial(
            load_valid_records,
            lambda: parse_reports(read_report_lines(spark, reports)),
            "departures",
        ),
        partial(
            load_valid_records,
            lambda: parse_feed(read_feed_lines(spark, feed), strip),
            "weather",
        ),
    )
    merged_df = destination.build_merged_flights(
        flights_df, latest_per_key(events_df, ["event_id"], "line_no")
    )
    write_csv(merged_df, f"{output}/csv", header=True, compressed=compressed)
    log.info("Wrote the merged flights to %s/csv", output)
    return archives.read_merged_flights(spark, f"{output}/csv")


def export_pairs(
    spark: SparkSession, data_set: str, output: str, sequence_file: bool = False
) -> DataFrame:
    """Export a dataset as text key-value pairs, either as CSV with a header or as a Hadoop SequenceFile.

    Returns the examples decoded from ``output``, each with its raw value string.
    """
    storage.require_new_output(spark, output)
    pairs_df = key_value.encode_pairs(archives.read_examples(spark, data_set))
    (key_value.write_sequence_file if sequence_file else key_value.write_pairs_csv)(
        pairs_df, output
    )
    log.info("Wrote the keys and values to %s", output)
    return archives.read_key_value_examples(spark, output)


def import_pairs(spark: SparkSession, pairs: str, output: str) -> DataFrame:
    """Convert key-value pairs from CSV or a Hadoop SequenceFile to a Parquet dataset that downstream jobs reuse."""
    storage.require_new_output(spark, output)
    examples_df = archives.read_key_value_examples(spark, pairs).withColumn(
        "example_id", F.monotonically_increasing_id()
    )
    write_result = write_parquet(examples_df, output)
    log.info("Imported %d examples to %s", write_result.count, output)
    return write_result.rows
