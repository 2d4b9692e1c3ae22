"""Queries that build the training dataset, plus alternative ways to join weather to departures."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from groundstop.functions.text import StationCodeRule
from groundstop.jobs import datasets, prepare
from groundstop.plans import delays, exposure, matching
from groundstop.queries.folder import Tables
from groundstop.session import run_concurrently
from groundstop.storage import scratch_path


def build_matched_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Join each departure to the weather event at its origin with the nearest start time, and save the result."""
    return (
        Tables(spark, folder)
        .run(datasets.build_dataset, "departures", "weather_events")
        .rows
    )


def build_full_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Save a dataset that also includes unmatched departures, with their weather type set to "None"."""
    return (
        Tables(spark, folder)
        .run(
            datasets.build_dataset, "departures", "weather_events", keep_unmatched=True
        )
        .rows
    )


def raw_files_to_matched_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build and save the dataset from the downloaded reports and raw weather feed in one restartable run."""
    return Tables(spark, folder).run(
        datasets.build_from_downloads, "report_lines", "weather_feed"
    )


def match_prepared_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage both downloads as headerless CSV, then run the standard dataset build on those files."""
    tables = Tables(spark, folder)
    output = scratch_path(spark, "prepared")
    run_concurrently(
        spark,
        partial(
            prepare.ingest_reports,
            spark,
            tables.path("report_lines"),
            f"{output}/departures",
        ),
        partial(
            prepare.clean_weather,
            spark,
            tables.path("weather_feed"),
            f"{output}/weather",
        ),
    )
    dataset = datasets.build_dataset(
        spark, f"{output}/departures/csv", f"{output}/weather/csv", f"{output}/matched"
    )
    return dataset.rows.drop("departure_id")


def match_with_repaired_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dataset from the downloads, stripping only the leading K so that airport join keys stay intact."""
    tables = Tables(spark, folder)
    return tables.run(
        datasets.build_from_downloads,
        "report_lines",
        "weather_feed",
        strip=StationCodeRule.LEADING_K,
    )


def backfill_matched_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the dataset into a table one year at a time, then aggregate by year and airport."""
    matched_df = Tables(spark, folder).run(
        datasets.backfill_dataset, "departures", "weather_events"
    )
    return delays.summarize_by_year_and_airport(matched_df)


def refresh_matched_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dataset, apply late-arriving and revised events from the feed, and return the changes."""
    return Tables(spark, folder).run(
        datasets.refresh_dataset, "departures", "weather_events", "weather_feed"
    )


def neighbouring_events(spark: SparkSession, folder: str) -> DataFrame:
    """Join each departure to the previous and next event by start time within its year, with no maximum gap."""
    tables = Tables(spark, folder)
    return matching.neighbours(tables.departures, tables.weather_events)


def match_across_new_year(spark: SparkSession, folder: str) -> DataFrame:
    """Match without the same-year constraint to recover pairs that span a year boundary."""
    tables = Tables(spark, folder)
    return matching.match_across_years(tables.departures, tables.weather_events)


def match_in_local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Match after converting each local departure time to UTC using its airport's time zone."""
    tables = Tables(spark, folder)
    return matching.matched_in_true_time(tables.departures, tables.weather_events)


def match_arrival_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the dataset with destination weather around the scheduled arrival time."""
    tables = Tables(spark, folder)
    return matching.matched_at_both_ends(tables.departures, tables.weather_events)


def match_active_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Join the weather active at departure time, including long storms that nearest-start matching misses."""
    tables = Tables(spark, folder)
    return exposure.active_weather(tables.departures, tables.weather_events)


def weather_before_departure(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate weather over a six-hour lookback window, excluding events that start after the departure."""
    tables = Tables(spark, folder)
    return exposure.recent_weather(tables.departures, tables.weather_events)
