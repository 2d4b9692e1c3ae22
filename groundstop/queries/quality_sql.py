"""DuckDB reference SQL for the queries in ``quality``."""

from groundstop.queries.shared_sql import (
    FEED_RECORDS,
    LOCATED_EVENTS,
    MATCHED,
    REPORT_RECORDS,
    SEVERITY_SLOT,
    TYPE_SLOT,
    complete,
    scheduled,
)

AUDIT_REPORT_FILES = f"""
WITH {REPORT_RECORDS}
SELECT file_name,
    CASE WHEN NOT contains(file_name, 'Detailed_Statistics_Departures') THEN 'ignored'
        WHEN bool_or(line_no = 8) THEN 'read' ELSE 'no_header' END AS status,
    count(*) AS lines, count(*) FILTER (kind = 'footer') AS footers,
    count(*) FILTER (kind = 'wrong_width') AS wrong_width, count(*) FILTER (kind = 'bad_number') AS bad_numbers,
    count(*) FILTER (kind = 'record') AS records
FROM report_lines LEFT JOIN report_kinds USING (file_name, line_no) GROUP BY file_name"""

QUARANTINE_WEATHER_LINES = f"WITH {FEED_RECORDS} SELECT line_no, reason, line FROM feed_faults WHERE reason IS NOT NULL"

VALIDATE_DEPARTURES = f"""
WITH {scheduled()}
SELECT departure_id, 'bad_date' AS rule, origin_airport, flight_date AS bad_text FROM scheduled
WHERE flight_day IS NULL
UNION ALL
SELECT departure_id, 'bad_time', origin_airport, scheduled_departure_time FROM departures
WHERE regexp_full_match(scheduled_departure_time, '([01][0-9]|2[0-3]):[0-5][0-9]') IS NOT TRUE
UNION ALL
SELECT departure_id, 'missing_label', origin_airport, NULL FROM departures WHERE delay_weather_min IS NULL
UNION ALL
SELECT departure_id, 'negative_label', origin_airport, NULL FROM departures WHERE delay_weather_min < 0"""

VALIDATE_WEATHER_EVENTS = """
WITH counted AS (SELECT *, count(*) AS copies FROM weather_events GROUP BY ALL),
checked AS (
    SELECT event_id, unnest([
        if(airport_code IS NULL, 'missing_airport', NULL), if(start_utc IS NULL, 'missing_start', NULL),
        if(end_utc IS NULL, 'missing_end', NULL), if(precip_in IS NULL, 'missing_precip', NULL),
        if(precip_in < 0, 'negative_precip', NULL), if(end_utc < start_utc, 'ends_before_start', NULL),
        if(copies > 1, 'repeated', NULL)]) AS rule, airport_code, copies
    FROM counted
)
FROM checked WHERE rule IS NOT NULL"""

OVERLAPPING_REPORT_PERIODS = f"""
WITH {REPORT_RECORDS}, {scheduled("report_records")},
flights AS (
    SELECT DISTINCT file_name, origin_airport, carrier_code, flight_day, flight_number, destination_airport
    FROM scheduled WHERE carrier_code IS NOT NULL AND flight_day IS NOT NULL
),
periods AS (
    SELECT file_name, origin_airport, carrier_code, min(flight_day) AS opens, max(flight_day) AS closes
    FROM flights GROUP BY ALL
),
shared AS (
    SELECT a.file_name AS file_a, b.file_name AS file_b, carrier_code, count(*) AS flights
    FROM flights a JOIN flights b USING (origin_airport, carrier_code, flight_day)
    WHERE a.flight_number IS NOT DISTINCT FROM b.flight_number
        AND a.destination_airport IS NOT DISTINCT FROM b.destination_airport
    GROUP BY ALL
),
pairs AS (
    SELECT a.file_name AS file_a, b.file_name AS file_b, carrier_code, origin_airport,
        greatest(a.opens, b.opens) AS overlap_from, least(a.closes, b.closes) AS overlap_to
    FROM periods a JOIN periods b USING (origin_airport, carrier_code)
    WHERE a.file_name < b.file_name AND overlap_from <= overlap_to
)
SELECT pairs.*, coalesce(flights, 0) AS shared_flights
FROM pairs LEFT JOIN shared USING (file_a, file_b, carrier_code)"""

UNEXPECTED_WEATHER_VALUES = f"""
WITH sources AS (
    SELECT 'weather_events' AS source, airport_code AS airport, type, severity FROM weather_events
    UNION ALL SELECT 'saved_examples', origin_airport, type, severity FROM saved_examples
),
unknown AS (
    SELECT source, 'type' AS field, type AS value, airport FROM sources WHERE {TYPE_SLOT} IS NULL
    UNION ALL SELECT source, 'severity', severity, airport FROM sources WHERE {SEVERITY_SLOT} IS NULL
)
SELECT source, field, value, count(*) AS occurrences, count(DISTINCT airport) AS airports
FROM unknown WHERE value IS DISTINCT FROM 'None' GROUP BY ALL"""

AIRPORT_CODE_LOSSES = f"""
WITH {REPORT_RECORDS}, {FEED_RECORDS}, {scheduled("report_records")},
codes AS (
    SELECT raw_code, airport_code AS stripped_code, regexp_replace(raw_code, '^K', '') AS repaired_code,
        count(*) AS events
    FROM feed_records WHERE contains(repaired_code, 'K') GROUP BY ALL
)
SELECT codes.*, count(DISTINCT (d.file_name, d.line_no)) FILTER (d.line_no IS NOT NULL) AS departures,
    count(DISTINCT (d.file_name, d.line_no)) FILTER (e.event_id IS NOT NULL) AS recovered
FROM codes
LEFT JOIN labelled d ON d.origin_airport = codes.repaired_code
LEFT JOIN {complete("feed_records")} e ON e.raw_code = codes.raw_code AND year(e.start_utc) = year(d.departure_ts)
    AND abs(epoch(e.start_utc) - epoch(d.departure_ts)) < 3600
GROUP BY ALL"""

AIRPORT_YEAR_COVERAGE = f"""
WITH {scheduled()}, {LOCATED_EVENTS},
sides AS (
    SELECT origin_airport AS airport, flight_day AS day, 1 AS flown, 0 AS seen FROM timed
    UNION ALL SELECT airport_code, start_utc::DATE, 0, 1 FROM located
),
daily AS (SELECT airport, day, sum(flown) AS flown, sum(seen) AS seen FROM sides GROUP BY ALL)
SELECT airport, year(day)::INT AS year, sum(flown)::BIGINT AS departures, sum(seen)::BIGINT AS events,
    count(*) FILTER (flown > 0 AND seen > 0) AS shared_days,
    CASE WHEN sum(seen) = 0 THEN 'departures_only' WHEN sum(flown) = 0 THEN 'weather_only' ELSE 'both' END AS status
FROM daily GROUP BY 1, 2"""

UNMATCHED_DEPARTURES = f"""
WITH {MATCHED}, usable AS {complete()}
SELECT departure_id, origin_airport, departure_ts, delay_weather_min, CASE
    WHEN NOT EXISTS (FROM usable WHERE airport_code = origin_airport) THEN 'no_station'
    WHEN NOT EXISTS (FROM usable WHERE airport_code = origin_airport AND year(start_utc) = year(departure_ts))
        THEN 'no_events_in_year'
    ELSE 'too_far' END AS reason
FROM labelled ANTI JOIN matched USING (departure_id)"""
