"""Streaming jobs that match departures to weather events and score them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop import schemas
from groundstop.functions.text import StationCodeRule
from groundstop.models import scoring
from groundstop.operators.joins import measure_for_broadcast
from groundstop.plans import matching
from groundstop.plans.departures import id_columns, labelled, timed
from groundstop.plans.matching import EVENT_FIELDS, WINDOW_MIN
from groundstop.plans.weather import complete
from groundstop.session import run_concurrently
from groundstop.sources import archives
from groundstop.sources.tables import PartitionedTable
from groundstop.storage import materialize
from groundstop.streaming.ingest import FeedSource, ReportSource
from groundstop.streaming.runner import (
    MAX_FILES_PER_TRIGGER,
    split_batch_by_stream,
    run_batches,
    union_streams,
    read_file_stream,
)
from groundstop.streaming.tables import WeeklyPartitionedTable, weeks_near

ALERT_THRESHOLD_MIN = 15.0


def _get_departures_table(
    matches_table: WeeklyPartitionedTable, output: str
) -> WeeklyPartitionedTable:
    """Return the state table of all labelled departures ingested so far, used to recompute matches."""
    schema = schemas.without(matches_table.schema, *EVENT_FIELDS)
    return WeeklyPartitionedTable(
        matches_table.spark, f"{output}/seen/departures", schema, "departure_ts"
    )


def _rematch_weeks(
    batch_id: int,
    weeks: set[int],
    departures: WeeklyPartitionedTable,
    events: WeeklyPartitionedTable,
    matches_table: WeeklyPartitionedTable,
) -> None:
    """Recompute the matches for all departures in ``weeks``. A matching event may start in an adjacent week."""
    departures_df = departures.read(weeks)
    timeline_df = matching.nearest_events(
        events.read({week + offset for week in weeks for offset in (-1, 0, 1)})
    )
    examples_df = matching.to_examples(
        matching.attach(departures_df, timeline_df, how="inner"),
        id_columns(departures_df),
    )
    matches_table.replace(batch_id, weeks, examples_df)


def match_nearest(
    spark: SparkSession,
    departures: str,
    events: str,
    output: str,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally match each departure to its nearest weather event. Both may arrive in any order.

    A closer event that arrives late replaces the existing match, which a stream-stream join could not retract.
    Writes and returns the ``matches`` table under ``output``, which the training jobs accept as input.
    """
    matches_table = WeeklyPartitionedTable(
        spark, f"{output}/matches", schemas.MATCHED_DEPARTURES, "departure_ts"
    )
    departures_table = _get_departures_table(matches_table, output)
    departures_df = labelled(
        read_file_stream(spark, departures, schemas.DEPARTURES, files_per_batch)
    ).select(departures_table.schema.names)
    events_df = matching.select_match_columns(
        complete(
            read_file_stream(spark, events, schemas.WEATHER_EVENTS, files_per_batch)
        )
    )
    events_table = WeeklyPartitionedTable(
        spark, f"{output}/seen/events", events_df.schema, "start_utc"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_departures_df, new_events_df = split_batch_by_stream(
            materialize(batch_df, "arrivals")
        )
        departure_weeks, event_weeks, _ = run_concurrently(
            spark,
            partial(departures_table.append, batch_id, new_departures_df),
            partial(weeks_near, new_events_df, "start_utc", WINDOW_MIN),
            partial(events_table.append, batch_id, new_events_df),
        )
        _rematch_weeks(
            batch_id,
            departure_weeks | event_weeks,
            departures_table,
            events_table,
            matches_table,
        )

    run_batches(
        union_streams(departures_df, events_df), process_batch, output, poll_seconds
    )
    return matches_table.read()


def match_downloads(
    spark: SparkSession,
    reports: str,
    feed: str,
    output: str,
    strip: StationCodeRule = StationCodeRule.EVERY_K,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update the training dataset as raw reports and weather feed files arrive.

    Only the latest version of an event is used, so a revision may change or retract a match. Writes the dataset to
    ``matches`` and malformed records from both sources to ``quarantine``, under ``output``. Returns the dataset.
    """
    matches_table = WeeklyPartitionedTable(
        spark, f"{output}/matches", schemas.MATCHED_RECORDS, "departure_ts"
    )
    departures_table = _get_departures_table(matches_table, output)
    report_source = ReportSource(spark, reports, f"{output}/quarantine/departures")
    feed_source = FeedSource(
        spark, feed, f"{output}/quarantine/weather", f"{output}/seen", strip
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        report_lines_df, feed_lines_df = split_batch_by_stream(batch_df)
        departure_weeks, event_weeks = run_concurrently(
            spark,
            lambda: departures_table.append(
                batch_id, labelled(report_source.records(report_lines_df, batch_id))
            ),
            lambda: weeks_near(
                feed_source.absorb(feed_lines_df, batch_id), "start_utc", WINDOW_MIN
            ),
        )
        _rematch_weeks(
            batch_id,
            departure_weeks | event_weeks,
            departures_table,
            feed_source.events,
            matches_table,
        )

    combined_df = union_streams(
        report_source.stream(files_per_batch), feed_source.stream(files_per_batch)
    )
    run_batches(combined_df, process_batch, output, poll_seconds)
    return matches_table.read()


def raise_alerts(
    spark: SparkSession,
    departures: str,
    events: str,
    models: str,
    output: str,
    alert_min: float = ALERT_THRESHOLD_MIN,
    model_name: str = scoring.CURRENT_MODEL,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append an alert for each new departure with a predicted weather delay of at least ``alert_min`` minutes.

    Predictions depend only on the event, so the stored weather is scored once at startup and each batch is joined
    only to the time intervals that trigger an alert. Returns the ``alerts`` table under ``output``.
    """
    alerts_table = PartitionedTable(spark, f"{output}/alerts", schemas.ALERTS, "batch")
    model = scoring.find_model(archives.read_stored_models(spark, models), model_name)
    if model is None:
        # Starting the query would checkpoint files as processed without scoring them.
        return alerts_table.read()
    timeline_df = matching.nearest_events(archives.read_weather_events(spark, events))
    alert_intervals_df, is_small = measure_for_broadcast(
        scoring.with_prediction(
            timeline_df.selectExpr("* EXCEPT (value)", "value.*"),
            model,
            "predicted_delay_min",
        )
        .where(F.col("predicted_delay_min") >= alert_min)
        .selectExpr(
            "airport_code",
            "since",
            "until",
            "struct(event_id, predicted_delay_min) AS value",
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = matching.attach(
            batch_df, alert_intervals_df, how="inner", is_small=is_small
        )
        alerts_table.add(
            batch_id, alerts_df.selectExpr("departure_id", "origin_airport", "event.*")
        )

    departures_df = timed(
        read_file_stream(spark, departures, schemas.DEPARTURES, files_per_batch)
    )
    run_batches(
        departures_df.select("departure_id", "origin_airport", "departure_ts"),
        process_batch,
        output,
        poll_seconds,
    )
    return alerts_table.read()
