"""Queries that join departures to destination weather, and train and apply the tabular model on the result."""

from pyspark.sql import DataFrame, SparkSession

from groundstop import schemas
from groundstop.errors import TooFewRowsError
from groundstop.jobs import forecasts, prepare
from groundstop.models import tabular
from groundstop.plans import destination
from groundstop.queries.folder import Tables
from groundstop.session import create_small_dataframe

TAIL_NUMBER = "X00007"


def merge_destination_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Join departures to same-day destination weather events, write the result and return the main columns."""
    return (
        Tables(spark, folder)
        .run(prepare.merge_destinations, "departures", "weather_events")
        .selectExpr(
            "departure_id",
            "event_id",
            "airport_code",
            "start_date AS flight_day",
            "type",
            "severity",
            "city",
            "county",
            "state",
            "origin_airport",
            "flight_number",
            "tail_number",
            "scheduled_elapsed_min",
            "actual_elapsed_min",
            "departure_delay_min",
        )
    )


def untimed_merge_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and mean delay of the join on destination airport alone, which is too large to write."""
    tables = Tables(spark, folder)
    return destination.summarize_airport_join(tables.departures, tables.weather_events)


def encode_tabular_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all joined flights using the scaling and categories fitted on the earliest year."""
    tables = Tables(spark, folder)
    return tabular.encode_by_first_year(tables.departures, tables.weather_events)


def train_tabular_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tabular model's MAE on five folds and the test set, or no rows if there are too few flights."""
    try:
        return Tables(spark, folder).run(
            forecasts.train_tabular, "departures", "weather_events"
        )
    except TooFewRowsError:
        return create_small_dataframe(spark, [], schemas.TABULAR_ERRORS)


def tail_number_forecast(
    spark: SparkSession, folder: str, tail_number: str = TAIL_NUMBER
) -> DataFrame:
    """Predict the departure delay for every joined flight of one aircraft using the tabular model."""
    departures_path, events_path = Tables(spark, folder).paths(
        "departures", "weather_events"
    )
    return forecasts.forecast_aircraft(spark, departures_path, events_path, tail_number)


def delayed_flights_by_number(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the tabular model predicts delays for each flight number, and how many."""
    return Tables(spark, folder).run(
        forecasts.forecast_flights, "departures", "weather_events"
    )


def forecast_from_merged_files(spark: SparkSession, folder: str) -> DataFrame:
    """Train the tabular model on the joined archives and predict delays for the joined downloads."""
    input_names = "departures", "weather_events", "report_lines", "weather_feed"
    return Tables(spark, folder).run(forecasts.forecast_downloads, *input_names)
