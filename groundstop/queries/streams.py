"""Streaming queries. Each runs until it has processed all available files in its input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.functions.numbers import total
from groundstop.models import fitting
from groundstop.queries.folder import Tables
from groundstop.streaming import ingest, matches, models, summaries


def stream_report_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Append incoming report records exactly once, then aggregate the table by airport and carrier."""
    departures = Tables(spark, folder).run(ingest.ingest_reports, "report_lines")
    return departures.groupBy("origin_airport", "carrier_code").agg(
        F.count_distinct("file_name").alias("files"),
        F.count("*").alias("departures"),
        total("delay_weather_min").alias("total_weather_min"),
    )


def stream_weather_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the weather feed into a table holding the latest version of each event."""
    events = Tables(spark, folder).run(ingest.upsert_weather, "weather_feed")
    return events.selectExpr(
        "event_id",
        "line_no",
        "type",
        "severity",
        "start_utc",
        "end_utc",
        "precip_in",
        "airport_code",
        "versions",
    )


def stream_nearest_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match departures to their nearest weather event, allowing arbitrarily late data on both streams."""
    return Tables(spark, folder).run(
        matches.match_nearest, "departures", "weather_events"
    )


def stream_downloads_to_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the training dataset from raw reports and weather, applying event revisions."""
    return Tables(spark, folder).run(
        matches.match_downloads, "report_lines", "weather_feed"
    )


def stream_delay_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each incoming departure for which the current model predicts a delay of 15 minutes or more."""
    return Tables(spark, folder).run(
        matches.raise_alerts, "departures", "weather_events", "stored_models"
    )


def stream_hourly_airport_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate departure counts and weather delay by airport and hour."""
    return Tables(spark, folder).run(summaries.hourly_delays, "departures")


def stream_storm_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate incoming heavy and severe events and group them into storm sessions per airport."""
    return Tables(spark, folder).run(summaries.storm_sessions, "weather_events")


def stream_model_error(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor the current model's monthly error on a stream of labelled examples."""
    return Tables(spark, folder).run(
        models.monitor_error, "saved_examples", "stored_models"
    )


def stream_model_refit(spark: SparkSession, folder: str) -> DataFrame:
    """Refit a ridge model as examples arrive and return its final weights, with the intercept last."""
    model = Tables(spark, folder).run(models.refit, "saved_examples")
    return fitting.explode_coefficients(model).select("slot", "weight", "examples")
