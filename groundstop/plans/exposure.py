"""Weather that is active at departure time or started in the preceding hours.

A departure can match many events. Events are pre-aggregated into a timeline to avoid a many-to-many
join between departures and events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.functions.features import HARSH_SEVERITIES
from groundstop.functions.numbers import zero_if_null
from groundstop.functions.times import ceil_epoch_minute, minutes_between
from groundstop.operators.joins import measure_for_broadcast
from groundstop.operators.timeline import (
    join_timeline,
    aggregate_overlapping_spans,
    split_whole_days,
)
from groundstop.plans.departures import id_columns, timed
from groundstop.plans.matching import EVENT_FIELDS, attach
from groundstop.plans.weather import located, deduplicate_events

LOOK_BACK_MIN = 360


def build_active_timelines(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build minute-level and day-level timelines of the number of active ``events`` and the ``latest`` to start.

    Days that an event fully covers go into the day-level timeline, and the remainder into the minute-level one.
    """
    valid_events = located(events).where("end_utc > start_utc")
    spans = deduplicate_events(
        valid_events, "airport_code", "start_utc", "end_utc", *EVENT_FIELDS[1:]
    ).select(
        "airport_code",
        ceil_epoch_minute(F.col("start_utc")).alias("since"),
        ceil_epoch_minute(F.col("end_utc")).alias("until"),
        F.lit(1).alias("events"),
        F.struct("start_utc", "end_utc", *EVENT_FIELDS).alias("latest"),
    )
    by_minute, by_day = (
        aggregate_overlapping_spans(
            part, ["airport_code"], {"events": F.sum, "latest": F.max}
        )
        for part in split_whole_days(spans)
    )
    return by_minute, by_day


def with_all_day_weather(
    timed_departures: DataFrame, by_day: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add ``all_day``, the ``by_day`` timeline's value on the departure date. See ``matching.attach`` for ``like``."""
    join_keys = {"airport_code": F.col("origin_airport")}
    epoch_day = F.unix_date(F.col("departure_ts").cast("date"))
    steps, is_small = measure_for_broadcast(by_day)
    ids = id_columns(timed_departures)
    return join_timeline(
        timed_departures,
        steps,
        join_keys,
        epoch_day,
        "all_day",
        ids=ids,
        like=like,
        is_small=is_small,
    )


def active_weather(departures: DataFrame, events: DataFrame) -> DataFrame:
    """Return the timed departures scheduled during an active event, regardless of when it started."""
    flights, (by_minute, by_day) = timed(departures), build_active_timelines(events)
    matches = (
        with_all_day_weather(
            attach(flights, by_minute, "part_day"), by_day, like=flights
        )
        .withColumn(
            "active_events",
            zero_if_null("part_day.events") + zero_if_null("all_day.events"),
        )
        .withColumn("active", F.greatest("part_day.latest", "all_day.latest"))
        .where("active_events > 0")
    )
    return matches.select(
        "departure_id",
        "active_events",
        *[f"active.{field}" for field in EVENT_FIELDS],
        minutes_between(F.col("active.start_utc"), F.col("departure_ts")).alias(
            "minutes_since_start"
        ),
    )


def recent_weather(
    departures: DataFrame, events: DataFrame, look_back_min: int = LOOK_BACK_MIN
) -> DataFrame:
    """Summarize the events that start at, or less than ``look_back_min`` minutes before, each departure."""
    start_minute = ceil_epoch_minute(F.col("start_utc"))
    spans = deduplicate_events(
        located(events), "airport_code", "start_utc", "severity", "precip_in"
    ).select(
        "airport_code",
        start_minute.alias("since"),
        (start_minute + look_back_min).alias("until"),
        F.lit(1).alias("events"),
        F.col("severity").isin(*HARSH_SEVERITIES).cast("int").alias("harsh"),
        "precip_in",
        "start_utc",
    )
    aggregations = {
        "events": F.sum,
        "harsh": F.sum,
        "precip_in": F.max,
        "start_utc": F.max,
    }
    timeline = aggregate_overlapping_spans(
        spans, ["airport_code"], aggregations, look_back_min
    )
    return attach(
        timed(departures), timeline, "recent", bucket_min=look_back_min
    ).select(
        "departure_id",
        zero_if_null("recent.events").alias("events"),
        zero_if_null("recent.harsh").alias("harsh_events"),
        F.col("recent.precip_in").alias("max_precip_in"),
        minutes_between(F.col("recent.start_utc"), F.col("departure_ts")).alias(
            "minutes_since_last"
        ),
    )
