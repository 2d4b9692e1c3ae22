"""Data quality checks for invalid, duplicate and silently dropped records in the downloads and archives."""

from pyspark.sql import DataFrame, SparkSession

from groundstop.jobs import checks
from groundstop.plans import downloads, matching, quality
from groundstop.queries.folder import Tables


def audit_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report each downloaded file's status and line counts to detect ignored, malformed and empty reports."""
    return Tables(spark, folder).run(checks.audit_reports, "report_lines")


def quarantine_weather_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine each malformed line of the raw weather feed with its rejection reason."""
    return Tables(spark, folder).run(checks.quarantine_feed, "weather_feed")


def validate_departures(spark: SparkSession, folder: str) -> DataFrame:
    """List the archived departures whose date, time or label is invalid for matching or training."""
    return Tables(spark, folder).run(checks.validate_departures, "departures")


def validate_weather_events(spark: SparkSession, folder: str) -> DataFrame:
    """List the archived weather events that are incomplete, invalid or duplicated."""
    return Tables(spark, folder).run(checks.validate_weather, "weather_events")


def overlapping_report_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Find downloads for the same airport and carrier whose overlapping date ranges double-count flights."""
    return downloads.find_overlapping_periods(Tables(spark, folder).report_lines)


def unexpected_weather_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count the types and severities in the archive and saved examples that do not map to a feature."""
    tables = Tables(spark, folder)
    archive_df = quality.find_unexpected_values(tables.weather_events, "airport_code")
    saved_df = quality.find_unexpected_values(tables.saved_examples, "origin_airport")
    return archive_df.selectExpr("'weather_events' AS source", "*").union(
        saved_df.selectExpr("'saved_examples'", "*")
    )


def airport_code_losses(spark: SparkSession, folder: str) -> DataFrame:
    """List the airport codes corrupted by stripping every K, and how many matches a fix would recover."""
    tables = Tables(spark, folder)
    return downloads.find_corrupted_codes(tables.weather_feed, tables.report_lines)


def airport_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which airport-year pairs have both departures and weather; matching drops all others."""
    tables = Tables(spark, folder)
    return quality.summarize_coverage(tables.departures, tables.weather_events)


def unmatched_departures(spark: SparkSession, folder: str) -> DataFrame:
    """List the departures dropped from the dataset because no weather event matched, with the reason for each."""
    tables = Tables(spark, folder)
    return matching.unmatched(tables.departures, tables.weather_events)
