"""Weather delay propagation across subsequent flights of the same aircraft."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.functions.times import (
    MINUTES_PER_DAY,
    epoch_minute,
    epoch_minute_to_timestamp,
)
from groundstop.operators.adjacent import with_adjacent
from groundstop.operators.islands import with_island_start
from groundstop.operators.latest import latest_per_key
from groundstop.plans.departures import timed

UNKNOWN_TAIL = "UNKNOWN"


def _find_chain_links(departures: DataFrame) -> DataFrame:
    """Find flights with a late-aircraft delay that leave the previous flight's destination within a day of it.

    ``root`` is the previous flight if it had a weather delay. A link from a flight with neither delay type starts an
    unreported chain, and is kept only if the next flight would otherwise be misidentified as a root.
    """
    flights_df = timed(departures.where(F.col("tail_number") != UNKNOWN_TAIL)).select(
        "tail_number",
        "departure_ts",
        "departure_id",
        "origin_airport",
        "destination_airport",
        "delay_weather_min",
        "delay_late_aircraft_min",
    )
    # Most flights have neither delay type. They can only precede a link, so their origin airport is not needed.
    projected_df = flights_df.select(
        "tail_number",
        epoch_minute(F.col("departure_ts")).alias("minute"),
        "departure_id",
        "destination_airport",
        F.expr(
            "IF(delay_weather_min > 0 OR delay_late_aircraft_min > 0, origin_airport, NULL) AS origin_airport"
        ),
        "delay_weather_min",
        "delay_late_aircraft_min",
    )
    with_previous_df = with_adjacent(
        projected_df,
        ["tail_number"],
        "minute",
        reach=MINUTES_PER_DAY - 1,
        previous={"previous": F.struct(*projected_df.drop("tail_number").columns)},
        merge=partial(latest_per_key, order="departure_id", in_key_order=True),
        ids=["departure_id"],
    )
    candidates_df = with_previous_df.where(
        "delay_late_aircraft_min > 0 AND origin_airport = previous.destination_airport"
    )
    links_df = candidates_df.where(
        "previous.delay_weather_min > 0 OR previous.delay_late_aircraft_min > 0 OR delay_weather_min > 0"
    )
    root = F.struct(
        "previous.departure_id", "previous.origin_airport", "previous.delay_weather_min"
    )
    return links_df.select(
        "tail_number",
        epoch_minute_to_timestamp(F.col("previous.minute")).alias("previous_ts"),
        epoch_minute_to_timestamp(F.col("minute")).alias("departure_ts"),
        "departure_id",
        "delay_late_aircraft_min",
        F.when(F.col("previous.delay_weather_min") > 0, root).alias("root"),
    )


def find_knock_on_chains(departures: DataFrame) -> DataFrame:
    """Return one row per chain of knock-on delays that starts with a weather-delayed flight.

    Each link spans the time between two flights, so a chain's links are contiguous. Treating this as a
    gaps-and-islands problem finds chains of any length without iterating or sorting an aircraft's full history.
    """
    return (
        with_island_start(
            _find_chain_links(departures),
            ["tail_number"],
            "previous_ts",
            "departure_ts",
            "chain_start",
        )
        .groupBy("chain_start", "tail_number")
        .agg(
            F.min_by("root", "departure_ts").alias("root"),
            F.count("*").alias("followers"),
            F.sum("delay_late_aircraft_min").alias("knock_on_min"),
            F.max_by("departure_id", "departure_ts").alias("last_departure_id"),
        )
        .where("root.delay_weather_min > 0")
        .selectExpr(
            "root.departure_id AS root_departure_id",
            "tail_number",
            "root.origin_airport AS root_airport",
            "root.delay_weather_min AS root_weather_min",
            "followers",
            "knock_on_min",
            "last_departure_id",
        )
    )
