"""Incremental hourly delay aggregates and storm sessions that handle arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop import schemas
from groundstop.functions.numbers import total
from groundstop.functions.times import hour_start
from groundstop.plans import weather
from groundstop.plans.departures import timed
from groundstop.storage import materialize
from groundstop.streaming.runner import (
    MAX_FILES_PER_TRIGGER,
    run_batches,
    read_file_stream,
)
from groundstop.streaming.tables import WeeklyPartitionedTable, epoch_week, weeks_near


def _aggregate_by_hour(metrics_df: DataFrame) -> DataFrame:
    sums = [
        total(name).alias(name) for name in ("departures", "delayed", "total_delay_min")
    ]
    return metrics_df.groupBy("origin_airport", "hour_start").agg(
        *sums, F.max("max_delay_min").alias("max_delay_min")
    )


def hourly_delays(
    spark: SparkSession,
    departures: str,
    output: str,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally aggregate departure counts and weather delays by airport and scheduled hour.

    Writes and returns the ``hours`` table under ``output``.
    """
    metrics_df = (
        timed(read_file_stream(spark, departures, schemas.DEPARTURES, files_per_batch))
        .withColumn("hour_start", hour_start(F.col("departure_ts")))
        .selectExpr(
            "origin_airport",
            "hour_start",
            "1 AS departures",
            "int(delay_weather_min > 0) AS delayed",
            "delay_weather_min AS total_delay_min",
            "delay_weather_min AS max_delay_min",
        )
    )
    hourly_table = WeeklyPartitionedTable(
        spark, f"{output}/hours", schemas.HOURLY_DELAYS, "hour_start"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(_aggregate_by_hour(batch_df), "hours")
        affected_weeks = weeks_near(updates_df, "hour_start")
        hourly_table.replace(
            batch_id,
            affected_weeks,
            _aggregate_by_hour(
                hourly_table.read(affected_weeks, before=batch_id).unionByName(
                    updates_df
                )
            ),
        )

    run_batches(metrics_df, process_batch, output, poll_seconds)
    return hourly_table.read()


def storm_sessions(
    spark: SparkSession,
    events: str,
    output: str,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Sessionize each airport's heavy and severe events, with at most an hour between consecutive start times.

    Redelivered events are deduplicated, and a late event may extend a session or merge two. Writes and
    returns the ``sessions`` table under ``output``.
    """
    severe_events_df = weather.harsh_events(
        read_file_stream(spark, events, schemas.WEATHER_EVENTS, files_per_batch)
    )
    events_table = WeeklyPartitionedTable(
        spark, f"{output}/seen", severe_events_df.schema, "start_utc"
    )
    sessions_table = WeeklyPartitionedTable(
        spark, f"{output}/sessions", schemas.STORM_SESSIONS, "first_start"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Duplicates share a start time, so only this batch's weekly partitions need to be checked.
        distinct_df = materialize(batch_df.distinct(), "delivered")
        nearby_weeks = weeks_near(distinct_df, "start_utc", weather.SESSION_GAP_MIN)
        new_events_df = materialize(
            distinct_df.join(
                events_table.read(nearby_weeks, before=batch_id),
                "event_id",
                "left_anti",
            ),
            "fresh",
        )
        # Sessions are partitioned by start week, which may be many weeks before a new event that extends them.
        session_weeks = F.sequence(epoch_week("first_start"), epoch_week("last_start"))
        nearby_sessions_df = sessions_table.read(before=batch_id).where(
            F.exists(session_weeks, lambda week: week.isin(nearby_weeks))
        )
        affected_weeks = events_table.append(batch_id, new_events_df) | weeks_near(
            nearby_sessions_df, "first_start"
        )
        combined_df = sessions_table.read(affected_weeks, before=batch_id).unionByName(
            weather.to_sessions(new_events_df)
        )
        sessions_table.replace(
            batch_id, affected_weeks, weather.merge_sessions(combined_df)
        )

    run_batches(severe_events_df, process_batch, output, poll_seconds)
    return sessions_table.read()
