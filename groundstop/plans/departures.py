"""Preparing, deduplicating, indexing and profiling departures."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop import schemas
from groundstop.functions.times import flight_day, parse_scheduled_time
from groundstop.operators.latest import latest_per_key, upsert
from groundstop.operators.projection import with_computed_once
from groundstop.operators.ranking import with_position

# Natural key of a flight. Values are compared as stored, using null-safe equality.
FLIGHT_KEY = (
    "carrier_code",
    "flight_date",
    "flight_number",
    "origin_airport",
    "destination_airport",
)


def id_columns(departures: DataFrame) -> list[str]:
    """Return the row identifier columns: the ID for archives, file and line for reports, or none for aggregates."""
    return [
        name
        for name in ("departure_id", "file_name", "line_no")
        if name in departures.columns
    ]


def with_scheduled_time(departures: DataFrame) -> DataFrame:
    """Add ``departure_ts``, which is null unless both the date and the scheduled time are valid."""
    scheduled_ts = parse_scheduled_time(
        F.col("flight_date"), F.col("scheduled_departure_time")
    )
    return with_computed_once(departures, departure_ts=scheduled_ts)


def timed(departures: DataFrame) -> DataFrame:
    """Keep departures with a valid scheduled time and add it as ``departure_ts``."""
    return with_scheduled_time(departures).where("departure_ts IS NOT NULL")


def labelled(departures: DataFrame) -> DataFrame:
    """Keep departures usable as labelled examples: those with a valid scheduled time and a non-null weather delay."""
    return timed(departures.where("delay_weather_min IS NOT NULL"))


def filter_valid_dates(departures: DataFrame) -> DataFrame:
    """Keep departures with a valid date and add it as ``flight_day``."""
    parsed_df = with_computed_once(
        departures, flight_day=flight_day(F.col("flight_date"))
    )
    return parsed_df.where("flight_day IS NOT NULL")


def departs_in_years(years: Iterable[int]) -> Column:
    """Flag departures whose date ends in one of ``years``. This allows predicate pushdown and avoids date parsing."""
    return reduce(
        or_,
        (F.col("flight_date").endswith(f"/{year:04d}") for year in sorted(years)),
        F.lit(False),
    )


def filter_by_years(departures: DataFrame, years: Iterable[int]) -> DataFrame:
    return departures.where(departs_in_years(years))


def deduplicate_flights(departures: DataFrame) -> DataFrame:
    """Return the most recently ingested row for each flight, with its number of ``versions``."""
    return latest_per_key(departures, FLIGHT_KEY, "departure_id", versions=F.count("*"))


def upsert_reports(departures: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert report ``records`` into the archive, returning one row per flight with the ``action`` taken.

    Duplicate records resolve to the last line of the latest download. Records are assigned IDs above
    the archive's maximum (null on overflow), so the result can itself be used as an archive.
    """
    max_id = departures.agg(F.max("departure_id")).first()[0] or 0
    source_df = records.withColumn(
        "departure_id", F.try_add(F.lit(max_id), F.monotonically_increasing_id() + 1)
    )
    order_cols = ["file_name", "line_no", "departure_id"]
    return upsert(
        departures, source_df, schemas.DEPARTURES.names, FLIGHT_KEY, order_cols
    )


def with_row_indexes(departures: DataFrame) -> DataFrame:
    """Assign 0-based indexes to departures: ``row_index`` by ID and ``time_index`` by time, with invalid times last."""
    projected_df = with_scheduled_time(departures).select(
        "departure_id", "departure_ts"
    )
    id_indexed_df, _ = with_position(projected_df, ["departure_id"], "row_index")
    time_indexed_df, _ = with_position(
        id_indexed_df, [F.asc_nulls_last("departure_ts"), "departure_id"], "time_index"
    )
    return time_indexed_df


def summarize_by_airport_year(departures: DataFrame) -> DataFrame:
    """Return the row count, time range, earliest departure and distinct day count per origin airport and year."""
    daily_df = (
        timed(departures)
        .groupBy(F.col("departure_ts").cast("date").alias("day"), "origin_airport")
        .agg(
            F.count("*").alias("departures"),
            F.min(F.struct("departure_ts", "departure_id")).alias("first"),
            F.max("departure_ts").alias("last"),
        )
    )
    return daily_df.groupBy("origin_airport", F.year("day").alias("year")).agg(
        F.sum("departures").alias("departures"),
        F.min("first")["departure_ts"].alias("first_departure"),
        F.max("last").alias("last_departure"),
        F.min("first")["departure_id"].alias("first_departure_id"),
        F.count("*").alias("days"),
    )
