"""Data quality checks for the archives: invalid rows, unknown weather values and coverage gaps."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.functions.features import NO_EVENT, SEVERITIES, WEATHER_TYPES
from groundstop.functions.numbers import total
from groundstop.functions.times import flight_day, is_clock_time
from groundstop.operators.joins import in_hot_key_sample
from groundstop.plans.departures import id_columns, timed
from groundstop.plans.weather import located

_ID_COLUMNS = ("departure_id", "event_id", "file_name", "line_no")
_MATCH_INPUT_COLUMNS = (
    "origin_airport",
    "flight_date",
    "scheduled_departure_time",
    "delay_weather_min",
)


def _explode_violations(rules: Mapping[str, Column]) -> Column:
    """Explode to one row per rule, holding the rule name if it is violated and null otherwise."""
    return F.explode(
        F.array(*[F.when(is_violated, name) for name, is_violated in rules.items()])
    ).alias("rule")


def _select_first_violation(
    df: DataFrame, rules: Mapping[str, Column], value_cols: Sequence[str]
) -> DataFrame:
    ids = [name for name in df.columns if name in _ID_COLUMNS]
    reason = F.coalesce(
        *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )
    return df.select(*ids, reason.alias("reason"), *value_cols).where(
        "reason IS NOT NULL"
    )


def _departure_completeness_rules() -> dict[str, Column]:
    return {
        "bad_date": flight_day(F.col("flight_date")).isNull(),
        "bad_time": ~is_clock_time(F.col("scheduled_departure_time")),
        "missing_label": F.isnull("delay_weather_min"),
    }


def _event_completeness_rules() -> dict[str, Column]:
    return {
        "missing_airport": F.isnull("airport_code"),
        "missing_start": F.isnull("start_utc"),
        "missing_end": F.isnull("end_utc"),
        "missing_precip": F.isnull("precip_in"),
    }


def select_invalid_or_sampled_departures(departures: DataFrame) -> DataFrame:
    """Select the invalid departures and the hot-key sample used by matching in a single scan."""
    predicate = reduce(
        or_,
        _departure_completeness_rules().values(),
        in_hot_key_sample(id_columns(departures)),
    )
    return departures.where(predicate).select(
        *id_columns(departures), *_MATCH_INPUT_COLUMNS
    )


def find_invalid_departures(departures: DataFrame) -> DataFrame:
    """Return the ids, ``reason`` and offending values of departures that cannot be used as examples."""
    return _select_first_violation(
        departures, _departure_completeness_rules(), _MATCH_INPUT_COLUMNS
    )


def find_invalid_events(events: DataFrame) -> DataFrame:
    """Return the ids, ``reason`` and offending values of event rows that cannot be matched."""
    value_cols = ["airport_code", "start_utc", "end_utc", "precip_in"]
    return _select_first_violation(events, _event_completeness_rules(), value_cols)


def find_departure_violations(departures: DataFrame) -> DataFrame:
    """Return one row per departure and violated ``rule``, with the offending date or time as ``bad_text``."""
    rules = _departure_completeness_rules() | {
        "negative_label": F.col("delay_weather_min") < 0
    }
    bad_text = "CASE rule WHEN 'bad_date' THEN flight_date WHEN 'bad_time' THEN scheduled_departure_time END"
    return (
        departures.select("*", _explode_violations(rules))
        .where("rule IS NOT NULL")
        .selectExpr("departure_id", "rule", "origin_airport", f"{bad_text} AS bad_text")
    )


def find_event_violations(events: DataFrame) -> DataFrame:
    """Return one row per event and violated ``rule``, with the event's row count as ``copies``."""
    rules = _event_completeness_rules() | {
        "negative_precip": F.col("precip_in") < 0,
        "ends_before_start": F.col("end_utc") < F.col("start_utc"),
        "repeated": F.col("copies") > 1,
    }
    return (
        events.groupBy("event_id", "airport_code", "start_utc", "end_utc", "precip_in")
        .agg(F.count("*").alias("copies"))
        .select("event_id", _explode_violations(rules), "airport_code", "copies")
        .where("rule IS NOT NULL")
    )


def find_unexpected_values(df: DataFrame, airport_col: str) -> DataFrame:
    """Find the types and severities that the feature encoding would silently turn into zeros."""
    field, value = F.col("field"), F.col("value")
    is_expected = F.when(field == "type", value.isin(*WEATHER_TYPES)).otherwise(
        value.isin(*SEVERITIES)
    )
    return (
        df.groupBy("type", "severity", airport_col)
        .count()
        .unpivot([airport_col, "count"], ["type", "severity"], "field", "value")
        .where(value.isNull() | ~(is_expected | (value == NO_EVENT)))
        .groupBy(field, value)
        .agg(
            F.sum("count").alias("occurrences"),
            F.count_distinct(airport_col).alias("airports"),
        )
    )


def summarize_coverage(departures: DataFrame, events: DataFrame) -> DataFrame:
    """Report whether each airport and year has departures, weather or both, and count the days with both."""

    def count_by_day(
        df: DataFrame, airport_col: str, time_col: str, count_expr: Column
    ) -> DataFrame:
        return df.groupBy(
            F.col(airport_col).alias("airport"),
            F.col(time_col).cast("date").alias("day"),
        ).agg(count_expr)

    daily_departures = count_by_day(
        timed(departures), "origin_airport", "departure_ts", F.count("*").alias("flown")
    )
    daily_events = count_by_day(
        located(events),
        "airport_code",
        "start_utc",
        F.count_distinct("event_id").alias("seen"),
    )
    status = "CASE WHEN events = 0 THEN 'departures_only' WHEN departures = 0 THEN 'weather_only' ELSE 'both' END"
    return (
        daily_departures.join(daily_events, ["airport", "day"], "full")
        .groupBy("airport", F.year("day").alias("year"))
        .agg(
            total("flown").alias("departures"),
            total("seen").alias("events"),
            F.expr("count(flown, seen) AS shared_days"),
        )
        .withColumn("status", F.expr(status))
    )
