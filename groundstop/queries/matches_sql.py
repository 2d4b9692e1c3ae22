"""DuckDB reference SQL for the queries in ``matches``."""

from groundstop.queries.shared_sql import (
    FEED_RECORDS,
    LOCATED_EVENTS,
    MATCHED,
    REPORT_RECORDS,
    WITH_WEATHER,
    complete,
    nearest_match_sql,
    scheduled,
)

_EXAMPLE_COLUMNS = "delay_weather_min, origin_airport, departure_ts, event_id, type, severity, precip_in"

BUILD_MATCHED_DATASET = (
    f"WITH {MATCHED} SELECT departure_id, {_EXAMPLE_COLUMNS} FROM matched"
)

BUILD_FULL_DATASET = f"""
WITH {WITH_WEATHER} SELECT departure_id, {_EXAMPLE_COLUMNS} FROM with_weather WHERE delay_weather_min IS NOT NULL"""

RAW_FILES_TO_MATCHED_DATASET = f"""
WITH {REPORT_RECORDS}, {FEED_RECORDS}, {scheduled("report_records")}
SELECT file_name, line_no, {_EXAMPLE_COLUMNS}
FROM {nearest_match_sql(events="feed_records", key="d.file_name, d.line_no", tie="line_no")}"""

MATCH_PREPARED_FILES = (
    f"SELECT {_EXAMPLE_COLUMNS} FROM ({RAW_FILES_TO_MATCHED_DATASET})"
)

MATCH_WITH_REPAIRED_CODES = f"""
WITH {REPORT_RECORDS}, {FEED_RECORDS}, {scheduled("report_records")},
repaired AS (SELECT * REPLACE (regexp_replace(raw_code, '^K', '') AS airport_code) FROM feed_records)
SELECT file_name, line_no, {_EXAMPLE_COLUMNS}
FROM {nearest_match_sql(events="repaired", key="d.file_name, d.line_no", tie="line_no")}"""

BACKFILL_MATCHED_BY_YEAR = f"""
WITH {MATCHED}
SELECT year(departure_ts)::INT AS year, origin_airport, count(*) AS examples, count(DISTINCT event_id) AS events_used,
    sum(delay_weather_min) AS total_delay_min, sum(precip_in) AS total_precip_in
FROM matched GROUP BY ALL"""

REFRESH_MATCHED_DATASET = f"""
WITH {MATCHED}, {FEED_RECORDS},
revised AS (
    FROM weather_events ANTI JOIN last_feed_records USING (event_id)
    UNION ALL SELECT * EXCLUDE (line_no, raw_code) FROM last_feed_records
)
SELECT departure_id,
    CASE WHEN o.event_id IS NULL THEN 'added' WHEN n.event_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.event_id AS old_event_id, n.event_id, n.type, n.severity, n.precip_in
FROM matched o FULL JOIN {nearest_match_sql(events="revised")} n USING (departure_id)
WHERE (o.event_id, o.type, o.severity, o.precip_in) IS DISTINCT FROM (n.event_id, n.type, n.severity, n.precip_in)"""

NEIGHBOURING_EVENTS = f"""
WITH {scheduled()},
starts AS (
    SELECT airport_code, year(start_utc) AS year, start_utc,
        first(event_id ORDER BY end_utc, event_id) AS least_id, last(event_id ORDER BY end_utc, event_id) AS greatest_id
    FROM {complete()} GROUP BY ALL
)
SELECT departure_id, departure_ts, b.greatest_id AS before_event_id, b.start_utc AS before_start,
    a.least_id AS after_event_id, a.start_utc AS after_start
FROM timed
ASOF LEFT JOIN starts b
    ON b.airport_code = origin_airport AND b.year = year(departure_ts) AND departure_ts > b.start_utc
ASOF LEFT JOIN starts a
    ON a.airport_code = origin_airport AND a.year = year(departure_ts) AND departure_ts <= a.start_utc"""

MATCH_ACROSS_NEW_YEAR = f"""
WITH {scheduled()}
SELECT departure_id, {_EXAMPLE_COLUMNS}, year(start_utc) <> year(departure_ts) AS crosses_year
FROM {nearest_match_sql(same_year=False)}"""

# DuckDB also lists non-IANA three-letter time zones, and resolves ambiguous DST times to the later instant.
MATCH_IN_LOCAL_TIME = f"""
WITH {scheduled()},
names AS (
    SELECT name FROM pg_timezone_names()
    WHERE NOT regexp_full_match(name, '[A-Z]{{3}}|SystemV/.*|Factory')
        OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET')
),
zones AS (
    SELECT airport_code, timezone FROM {complete()} WHERE timezone IN (FROM names) GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY airport_code ORDER BY count(*) DESC, timezone) = 1
),
converted AS (
    SELECT labelled.*, timezone,
        timezone('UTC', timezone(timezone, departure_ts - INTERVAL 24 HOUR)) + INTERVAL 24 HOUR AS by_old_offset,
        if(timezone(timezone, timezone('UTC', by_old_offset)) = departure_ts,
           by_old_offset, timezone('UTC', timezone(timezone, departure_ts))) AS departure_utc
    FROM labelled JOIN zones ON airport_code = origin_airport
)
SELECT departure_id, delay_weather_min, origin_airport, timezone, departure_utc, event_id, type, severity, precip_in
FROM {nearest_match_sql("converted", at="departure_utc", same_year=False)}"""

MATCH_ARRIVAL_WEATHER = f"""
WITH {MATCHED},
arriving AS (
    SELECT *, CASE WHEN floor(scheduled_elapsed_min) BETWEEN 1 AND 1440
        THEN departure_ts + to_minutes(floor(scheduled_elapsed_min)::INT) END AS arrival_ts
    FROM labelled
)
SELECT departure_id, d.delay_weather_min, d.arrival_ts,
    o.event_id AS origin_event_id, o.type AS origin_type, o.severity AS origin_severity,
    o.precip_in AS origin_precip_in,
    a.event_id AS arrival_event_id, a.type AS arrival_type, a.severity AS arrival_severity,
    a.precip_in AS arrival_precip_in
FROM arriving d
LEFT JOIN matched o USING (departure_id)
LEFT JOIN {nearest_match_sql("arriving", airport="destination_airport", at="arrival_ts")} a USING (departure_id)
WHERE o.event_id IS NOT NULL OR a.event_id IS NOT NULL"""

MATCH_ACTIVE_WEATHER = f"""
WITH {scheduled()}, {LOCATED_EVENTS}
SELECT departure_id, count(*) OVER (PARTITION BY departure_id) AS active_events, event_id, type, severity, precip_in,
    (epoch_us(departure_ts) - epoch_us(start_utc)) / 60e6 AS minutes_since_start
FROM timed JOIN located ON airport_code = origin_airport AND start_utc <= departure_ts AND departure_ts < end_utc
QUALIFY row_number() OVER (PARTITION BY departure_id ORDER BY start_utc DESC, end_utc DESC, event_id DESC) = 1"""

WEATHER_BEFORE_DEPARTURE = f"""
WITH {scheduled()}, {LOCATED_EVENTS}
SELECT departure_id, count(event_id) AS events, count(*) FILTER (severity IN ('Heavy', 'Severe')) AS harsh_events,
    max(precip_in) AS max_precip_in, min(epoch_us(departure_ts) - epoch_us(start_utc)) / 60e6 AS minutes_since_last
FROM timed LEFT JOIN located
    ON airport_code = origin_airport AND start_utc <= departure_ts AND start_utc > departure_ts - INTERVAL 360 MINUTE
GROUP BY ALL"""
