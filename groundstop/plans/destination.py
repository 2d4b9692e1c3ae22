"""Joins between departures and weather events at their destination airport."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop import schemas
from groundstop.operators.joins import join_in_tiles, count_rows_by_key
from groundstop.plans.departures import filter_valid_dates, id_columns
from groundstop.plans.weather import located, deduplicate_events, split_times

# Columns used to join departures to events.
JOIN_KEY = ("flight_day", "airport_code")


def key_by_destination_day(departures: DataFrame) -> DataFrame:
    """Return departures with a destination and a valid date, keyed by the ``JOIN_KEY`` columns."""
    with_destination_df = departures.where("destination_airport IS NOT NULL")
    return filter_valid_dates(with_destination_df).withColumnRenamed(
        "destination_airport", "airport_code"
    )


def key_by_start_day(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return deduplicated, joinable events with their ID, ``JOIN_KEY`` and ``columns`` from ``split_times``."""
    start_day = F.col("start_date").alias("flight_day")
    return deduplicate_events(
        split_times(located(events)), start_day, "airport_code", *columns
    )


def join_same_day_events(
    departures: DataFrame,
    events: DataFrame,
    event_cols: Sequence[str],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join each departure to every event that starts at its destination on the day of the flight.

    Pass precomputed departure and event ``counts`` per ``JOIN_KEY`` to avoid an extra scan of both inputs.
    """
    left = key_by_destination_day(departures)
    right = key_by_start_day(events, event_cols)
    if counts is None:
        # Counting ``right`` directly would shuffle all its columns just to deduplicate it.
        counts = count_rows_by_key(left, key_by_start_day(events, []), JOIN_KEY)
    return join_in_tiles(
        left, right, JOIN_KEY, id_columns(departures), ["event_id"], counts=counts
    )


def build_merged_flights(departures: DataFrame, events: DataFrame) -> DataFrame:
    """Return the same-day join with all columns from both sides. ``airport_code`` holds the destination."""
    event_cols = schemas.without(
        schemas.SPLIT_WEATHER, "event_id", "airport_code"
    ).names
    flight_cols = departures.drop("destination_airport").columns
    return join_same_day_events(departures, events, event_cols).select(
        *schemas.SPLIT_WEATHER.names, *flight_cols
    )


def summarize_airport_join(departures: DataFrame, events: DataFrame) -> DataFrame:
    """Return the row count and mean delay by event type and severity for a join on airport alone.

    That join grows quadratically with the rows per airport, so the statistics are derived from pre-aggregated inputs.
    """
    arrival_stats_df = departures.groupBy(
        F.col("destination_airport").alias("airport_code")
    ).agg(
        F.count("*").alias("flights"),
        F.count("departure_delay_min").alias("measured"),
        F.sum("departure_delay_min").alias("minutes"),
    )
    event_counts_df = events.groupBy("airport_code", "type", "severity").agg(
        F.count("*").alias("reports")
    )
    return (
        event_counts_df.join(arrival_stats_df, "airport_code")
        .groupBy("type", "severity")
        .agg(
            F.expr("sum(reports * flights) AS pairs"),
            F.count("*").alias("airports"),
            F.expr(
                "try_divide(sum(reports * minutes), sum(reports * measured)) AS mean_departure_delay_min"
            ),
        )
    )
