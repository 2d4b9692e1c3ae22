"""Jobs that keep the departures and weather archives up to date.

Each writes a new version of its table (see ``sources.tables``), which other jobs accept as their input.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.errors import MissingInputError
from groundstop.functions.text import StationCodeRule
from groundstop.jobs.steps import run_with_checks, quarantine
from groundstop.plans import weather
from groundstop.plans.departures import deduplicate_flights, upsert_reports
from groundstop.sources import archives
from groundstop.sources.files import Written, write_parquet
from groundstop.sources.records import select_valid, select_malformed
from groundstop.sources.reports import parse_reports, read_report_lines
from groundstop.sources.tables import current_version, publish
from groundstop.sources.weather_feed import parse_feed, read_feed_lines
from groundstop.storage import materialize

log = logging.getLogger(__name__)

_ACTIONS = ("kept", "inserted", "updated")


def _replace(df: DataFrame, table: str, entity_name: str) -> DataFrame:
    written = publish(df.sparkSession, table, lambda path: write_parquet(df, path))
    log.info("Wrote %d %s to %s", written.count, entity_name, written.path)
    return written.rows


def dedupe_departures(spark: SparkSession, departures: str, table: str) -> DataFrame:
    """Write the latest record for each flight to ``table``, with its version count."""
    return _replace(
        deduplicate_flights(archives.read_departures(spark, departures)),
        table,
        "flights",
    )


def list_stations(spark: SparkSession, events: str, table: str) -> DataFrame:
    """Write the list of weather stations, with time zone and location, to ``table``."""
    return _replace(
        weather.stations(archives.read_weather_events(spark, events)), table, "stations"
    )


def _target(spark: SparkSession, table: str, archive: str | None) -> str:
    target_path = current_version(spark, table) or archive
    if target_path is None:
        raise MissingInputError(
            f"{table} has no version yet; name the archive that it starts from"
        )
    return target_path


def _merge_into_table(
    parsed_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    table: str,
    strict: bool,
) -> DataFrame:
    spark = parsed_df.sparkSession
    source_df = materialize(parsed_df, "delivery")

    def quarantine_malformed() -> Written:
        malformed_df = select_malformed(source_df)
        return publish(
            spark,
            f"{table}/_quarantine",
            lambda path: quarantine(malformed_df, path, "malformed records", strict),
        )

    def write_merged() -> Written:
        action_conditions = {action: F.col("action") == action for action in _ACTIONS}
        return publish(
            spark,
            table,
            lambda path: write_parquet(
                merge_fn(select_valid(source_df)), path, **action_conditions
            ),
        )

    written = run_with_checks(spark, [quarantine_malformed], write_merged, strict)
    log.info("Merged into %s: %s", written.path, written.tallies)
    return written.rows


def upsert_departures(
    spark: SparkSession,
    reports: str,
    table: str,
    archive: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert downloaded reports into a departures table, updating existing flights and inserting new ones.

    A ``table`` with no version yet is initialized from ``archive``. Malformed records go to ``_quarantine``
    in the table directory; with ``strict`` they also abort the merge. Returns the merged rows.
    """
    target_df = archives.read_departures(spark, _target(spark, table, archive))
    parsed_df = parse_reports(read_report_lines(spark, reports))
    return _merge_into_table(
        parsed_df,
        lambda updates_df: upsert_reports(target_df, updates_df),
        table,
        strict,
    )


def upsert_weather(
    spark: SparkSession,
    feed: str,
    table: str,
    archive: str | None = None,
    strip: StationCodeRule = StationCodeRule.EVERY_K,
    strict: bool = False,
) -> DataFrame:
    """Upsert the raw weather feed into a weather table by event id, so that revisions replace existing records.

    A ``table`` with no version yet is initialized from ``archive``. Malformed records go to ``_quarantine``
    in the table directory; with ``strict`` they also abort the merge. Returns the merged rows.
    """
    target_df = archives.read_weather_events(spark, _target(spark, table, archive))
    parsed_df = parse_feed(read_feed_lines(spark, feed), strip)
    return _merge_into_table(
        parsed_df,
        lambda updates_df: weather.upsert_feed(target_df, updates_df),
        table,
        strict,
    )
