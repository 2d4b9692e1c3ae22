"""DuckDB reference SQL for the results of the queries in ``streams`` after all input is processed."""

from groundstop.queries.matches_sql import BUILD_MATCHED_DATASET
from groundstop.queries.shared_sql import (
    FEED_RECORDS,
    LOCATED_EVENTS,
    REPORT_RECORDS,
    WITH_WEATHER,
    nearest_match_sql,
    scheduled,
    scored_rows_sql,
)

STREAM_REPORT_INGEST = f"""
WITH {REPORT_RECORDS}
SELECT origin_airport, carrier_code, count(DISTINCT file_name) AS files, count(*) AS departures,
    coalesce(sum(delay_weather_min), 0) AS total_weather_min
FROM report_records GROUP BY ALL"""

STREAM_WEATHER_UPSERT = f"""
WITH {FEED_RECORDS}
SELECT event_id, line_no, type, severity, start_utc, end_utc, precip_in, airport_code, versions
FROM last_feed_records JOIN (SELECT event_id, count(*) AS versions FROM feed_records GROUP BY ALL) USING (event_id)"""

STREAM_NEAREST_MATCH = BUILD_MATCHED_DATASET

STREAM_DOWNLOADS_TO_DATASET = f"""
WITH {REPORT_RECORDS}, {FEED_RECORDS}, {scheduled("report_records")}
SELECT file_name, line_no, delay_weather_min, origin_airport, departure_ts, event_id, type, severity, precip_in
FROM {nearest_match_sql(events="last_feed_records", key="d.file_name, d.line_no", tie="line_no")}"""

STREAM_DELAY_ALERTS = f"""
WITH {WITH_WEATHER}
SELECT departure_id, origin_airport, event_id, prediction AS predicted_delay_min
FROM {scored_rows_sql("with_weather")} WHERE event_id IS NOT NULL AND prediction >= 15"""

STREAM_HOURLY_AIRPORT_DELAY = f"""
WITH {scheduled()}
SELECT origin_airport, date_trunc('hour', departure_ts) AS hour_start, count(*) AS departures,
    count(*) FILTER (delay_weather_min > 0) AS delayed, coalesce(sum(delay_weather_min), 0) AS total_delay_min,
    max(delay_weather_min) AS max_delay_min
FROM timed GROUP BY ALL"""

STREAM_STORM_SESSIONS = f"""
WITH {LOCATED_EVENTS},
harsh AS (
    SELECT *, lag(start_utc) OVER (PARTITION BY airport_code ORDER BY start_utc) AS previous
    FROM located WHERE severity IN ('Heavy', 'Severe')
),
numbered AS (
    SELECT *, count(*) FILTER (start_utc > previous + INTERVAL 60 MINUTE)
        OVER (PARTITION BY airport_code ORDER BY start_utc) AS session
    FROM harsh
)
SELECT airport_code, min(start_utc) AS first_start, max(start_utc) AS last_start, count(*) AS events,
    max(precip_in) AS max_precip_in
FROM numbered GROUP BY airport_code, session"""

STREAM_MODEL_ERROR = f"""
WITH errors AS (SELECT *, prediction - delay_weather_min AS error FROM {scored_rows_sql("saved_examples")})
SELECT date_trunc('month', departure_ts)::DATE AS month, count(*) AS examples, avg(error) AS bias,
    avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM errors GROUP BY ALL"""
