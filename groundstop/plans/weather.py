"""Preparing, merging and profiling weather events."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundstop import schemas
from groundstop.functions.features import HARSH_SEVERITIES
from groundstop.functions.numbers import most_frequent, total
from groundstop.functions.times import format_clock_time, is_zone_name, minutes_between
from groundstop.operators.islands import with_island_start
from groundstop.operators.latest import upsert

# Lower bounds of the duration histogram bins, in minutes.
DURATION_BINS = (0, 15, 30, 60, 120, 240, 480, 1440)
SESSION_GAP_MIN = 60


def located(events: DataFrame) -> DataFrame:
    """Filter to events with a non-null airport and start time."""
    return events.where("airport_code IS NOT NULL AND start_utc IS NOT NULL")


def complete(events: DataFrame) -> DataFrame:
    """Filter to events eligible for matching: those with a non-null airport, start, end and precipitation."""
    return located(events).where("end_utc IS NOT NULL AND precip_in IS NOT NULL")


def starts_in_years(years: Iterable[int]) -> Column:
    """Return a filter for events that start in one of ``years``, using ``start_utc`` ranges for predicate pushdown."""
    year_start = "make_timestamp_ntz({}, 1, 1, 0, 0, 0)".format
    ranges = [
        f"start_utc >= {year_start(year)} AND start_utc < {year_start(year + 1)}"
        for year in sorted(years)
    ]
    return F.expr(" OR ".join(ranges) or "false")


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``event_id`` and ``columns`` once per event. Rows with the same id are assumed to be exact duplicates."""
    return events.select("event_id", *columns).distinct()


def split_times(events: DataFrame) -> DataFrame:
    """Split the start and end timestamps into a date and an HH:mm:ss string each."""
    split_cols = {}
    for prefix in ("start", "end"):
        timestamp = F.col(f"{prefix}_utc")
        split_cols |= {
            f"{prefix}_date": timestamp.cast("date"),
            f"{prefix}_time": format_clock_time(timestamp),
        }
    return events.withColumns(split_cols).selectExpr(*schemas.SPLIT_WEATHER.names)


def upsert_feed(events: DataFrame, feed_records: DataFrame) -> DataFrame:
    """Upsert ``feed_records`` into the archived events, returning one row per event id with the ``action`` taken."""
    return upsert(
        events, feed_records, schemas.WEATHER_EVENTS.names, ["event_id"], ["line_no"]
    )


def stations(events: DataFrame) -> DataFrame:
    """Return each station's attributes from its latest event, with counts of its events and distinct coordinates."""
    valid_events = located(events)
    attribute_cols = schemas.without(schemas.STATION, "airport_code").names
    latest = valid_events.groupBy("airport_code").agg(
        F.max_by(F.struct(*attribute_cols), F.struct("start_utc", "event_id")).alias(
            "latest"
        ),
        F.min("start_utc").alias("first_start"),
        F.max("start_utc").alias("last_start"),
    )
    counts = (
        valid_events.groupBy("airport_code", "lat", "lng")
        .agg(F.count_distinct("event_id").alias("events"))
        .groupBy("airport_code")
        .agg(F.sum("events").alias("events"), F.expr("count(lat, lng) AS positions"))
    )
    return latest.join(counts, "airport_code").select(
        "airport_code", "latest.*", "events", "first_start", "last_start", "positions"
    )


def infer_airport_timezones(events: DataFrame) -> DataFrame:
    """Return the most frequent IANA ``timezone`` among each airport's complete events, breaking ties alphabetically."""
    return (
        complete(events)
        .where(is_zone_name(events.sparkSession, "timezone"))
        .groupBy("airport_code", "timezone")
        .agg(F.count_distinct("event_id").alias("votes"))
        .groupBy("airport_code")
        .agg(most_frequent("timezone", "votes").alias("timezone"))
    )


def summarize_by_airport_year(events: DataFrame) -> DataFrame:
    """Return the event count, time range and longest gap between start times for each airport and year.

    Gaps are computed within each day and then between days, so no window partition holds more than the
    distinct start times of a day or the days of a year.
    """

    def roll_up(spans: DataFrame, period: Column, period_name: str) -> DataFrame:
        period_window = Window.partitionBy(period_name, "airport_code").orderBy(
            "first_start"
        )
        gap_min = minutes_between(
            F.lag("last_start").over(period_window), F.col("first_start")
        )
        return (
            spans.withColumn(period_name, period)
            .withColumn("longest_gap_min", F.greatest("longest_gap_min", gap_min))
            .groupBy("airport_code", period_name)
            .agg(
                F.sum("events").alias("events"),
                F.min("first_start").alias("first_start"),
                F.max("last_start").alias("last_start"),
                F.max("last_end").alias("last_end"),
                F.max("longest_gap_min").alias("longest_gap_min"),
            )
        )

    by_start_time = (
        located(events)
        .groupBy("airport_code", F.col("start_utc").alias("first_start"))
        .agg(
            F.count_distinct("event_id").alias("events"),
            F.max("end_utc").alias("last_end"),
        )
        .selectExpr(
            "*", "first_start AS last_start", "CAST(NULL AS DOUBLE) AS longest_gap_min"
        )
    )
    by_day = roll_up(by_start_time, F.col("first_start").cast("date"), "day")
    return roll_up(by_day, F.year("day"), "year")


def summarize_by_day(events: DataFrame) -> DataFrame:
    """Count ``events`` per airport and start ``day``, with the most frequent type as ``main_type``."""
    return (
        located(events)
        .groupBy("airport_code", F.col("start_utc").cast("date").alias("day"), "type")
        .agg(F.count_distinct("event_id").alias("of_type"))
        .groupBy("day", "airport_code")
        .agg(
            F.sum("of_type").alias("events"),
            most_frequent("type", "of_type").alias("main_type"),
        )
    )


def duration_histogram(events: DataFrame) -> DataFrame:
    """Count events by type and duration bin, with the cumulative share within each type."""
    valid_events = deduplicate_events(
        events.where("end_utc >= start_utc"), "type", "start_utc", "end_utc"
    )
    duration = F.col("duration")
    lower_bound = F.greatest(
        *[F.when(duration >= bound, bound) for bound in DURATION_BINS]
    )
    type_window = Window.partitionBy("type")
    cumulative_share = F.sum("events").over(type_window.orderBy("from_min")) / F.sum(
        "events"
    ).over(type_window)
    return (
        valid_events.withColumn(
            "duration", minutes_between(F.col("start_utc"), F.col("end_utc"))
        )
        .groupBy("type", lower_bound.alias("from_min"))
        .agg(F.count("*").alias("events"), F.avg(duration).alias("mean_duration_min"))
        .withColumn("cumulative_share", cumulative_share)
    )


def merge_overlapping_events(events: DataFrame) -> DataFrame:
    """Transitively merge each airport's overlapping or adjacent events into continuous intervals (spells)."""
    valid_events = located(events).where("end_utc >= start_utc")
    intervals = (
        deduplicate_events(
            valid_events, "airport_code", "type", "start_utc", "end_utc", "precip_in"
        )
        .groupBy("airport_code", "start_utc", "type")
        .agg(
            F.max("end_utc").alias("end_utc"),
            F.count("*").alias("events"),
            F.sum("precip_in").alias("precip"),
        )
    )
    return (
        with_island_start(
            intervals, ["airport_code"], "start_utc", "end_utc", "spell_start"
        )
        .groupBy("airport_code", "spell_start")
        .agg(
            F.max("end_utc").alias("spell_end"),
            F.sum("events").alias("events"),
            F.count_distinct("type").alias("types"),
            total("precip").alias("total_precip_in"),
        )
    )


def harsh_events(events: DataFrame) -> DataFrame:
    """Return the heavy and severe events that have an airport and a start time."""
    filtered = located(events).where(F.col("severity").isin(*HARSH_SEVERITIES))
    return filtered.select("event_id", "airport_code", "start_utc", "precip_in")


def to_sessions(events: DataFrame) -> DataFrame:
    """Convert each event to a single-event storm session, as input for ``merge_sessions``."""
    return events.selectExpr(
        "airport_code",
        "start_utc AS first_start",
        "start_utc AS last_start",
        "1L AS events",
        "precip_in AS max_precip_in",
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each airport's storm sessions that are at most ``SESSION_GAP_MIN`` minutes apart."""
    aggregations = [
        F.max("last_start").alias("last_start"),
        F.sum("events").alias("events"),
        F.max("max_precip_in").alias("max_precip_in"),
    ]
    distinct_starts = sessions.groupBy("airport_code", "first_start").agg(*aggregations)
    sessionized = with_island_start(
        distinct_starts,
        ["airport_code"],
        "first_start",
        "last_start",
        "opening",
        SESSION_GAP_MIN,
    )
    return sessionized.groupBy(
        "airport_code", F.col("opening").alias("first_start")
    ).agg(*aggregations)
