"""DuckDB reference SQL for the queries in ``destinations``. Model fits are tested against other solvers instead."""

from groundstop.queries.shared_sql import LOCATED_EVENTS, scheduled

MERGE_DESTINATION_WEATHER = f"""
WITH {scheduled()}, {LOCATED_EVENTS}
SELECT departure_id, event_id, airport_code, flight_day, type, severity, city, county, state, origin_airport,
    flight_number, tail_number, scheduled_elapsed_min, actual_elapsed_min, departure_delay_min
FROM scheduled JOIN located ON airport_code = destination_airport AND start_utc::DATE = flight_day"""

MODEL_PAIRS = f"""
FROM ({MERGE_DESTINATION_WEATHER})
WHERE scheduled_elapsed_min IS NOT NULL AND actual_elapsed_min IS NOT NULL AND departure_delay_min IS NOT NULL"""

UNTIMED_MERGE_SUMMARY = """
SELECT type, severity, count(*) AS pairs, count(DISTINCT airport_code) AS airports,
    avg(departure_delay_min) AS mean_departure_delay_min
FROM weather_events JOIN departures ON airport_code = destination_airport GROUP BY ALL"""

ENCODE_TABULAR_FEATURES = f"""
WITH pairs AS ({MODEL_PAIRS}),
learnt AS (
    SELECT avg(scheduled_elapsed_min) AS scheduled_mean, avg(actual_elapsed_min) AS actual_mean,
        coalesce(nullif(stddev_pop(scheduled_elapsed_min), 0), 1) AS scheduled_deviation,
        coalesce(nullif(stddev_pop(actual_elapsed_min), 0), 1) AS actual_deviation,
        list(DISTINCT type ORDER BY type NULLS LAST) AS types,
        list(DISTINCT severity ORDER BY severity NULLS LAST) AS severities
    FROM pairs WHERE year(flight_day) = (SELECT min(year(flight_day)) FROM pairs)
)
SELECT departure_id, event_id, (scheduled_elapsed_min - scheduled_mean) / scheduled_deviation AS scheduled_z,
    (actual_elapsed_min - actual_mean) / actual_deviation AS actual_z,
    list_transform(types, lambda known: (known IS NOT DISTINCT FROM type)::DOUBLE) AS type_flags,
    list_transform(severities, lambda known: (known IS NOT DISTINCT FROM severity)::DOUBLE) AS severity_flags,
    departure_delay_min AS label
FROM pairs JOIN learnt ON true"""
