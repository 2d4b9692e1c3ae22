"""DuckDB reference SQL for the queries in ``reports``."""

from groundstop.queries.shared_sql import (
    LOCATED_EVENTS,
    MATCHED,
    WITH_WEATHER,
    complete,
    scheduled,
)

DEPARTURES_BY_AIRPORT_YEAR = f"""
WITH {scheduled()}
SELECT origin_airport, year(departure_ts)::INT AS year, count(*) AS departures, min(departure_ts) AS first_departure,
    max(departure_ts) AS last_departure, first(departure_id ORDER BY departure_ts, departure_id) AS first_departure_id,
    count(DISTINCT flight_day) AS days
FROM timed GROUP BY ALL"""

WEATHER_BY_AIRPORT_YEAR = f"""
WITH {LOCATED_EVENTS},
gaps AS (
    SELECT *, lag(start_utc) OVER (PARTITION BY airport_code, year(start_utc) ORDER BY start_utc) AS previous
    FROM located
)
SELECT airport_code, year(start_utc)::INT AS year, count(*) AS events, min(start_utc) AS first_start,
    max(start_utc) AS last_start, max(end_utc) AS last_end,
    max(epoch_us(start_utc) - epoch_us(previous)) / 60e6 AS longest_gap_min
FROM gaps GROUP BY ALL"""

STORM_DURATION_HISTOGRAM = """
WITH durations AS (
    SELECT DISTINCT event_id, type, (epoch_us(end_utc) - epoch_us(start_utc)) / 60e6 AS duration
    FROM weather_events WHERE end_utc >= start_utc
),
bins AS (
    SELECT type, list_max(list_filter([0, 15, 30, 60, 120, 240, 480, 1440], lambda edge: edge <= duration)) AS from_min,
        count(*) AS events, avg(duration) AS mean_duration_min
    FROM durations GROUP BY 1, 2
)
SELECT *,
    sum(events) OVER (PARTITION BY type ORDER BY from_min) / sum(events) OVER (PARTITION BY type) AS cumulative_share
FROM bins"""

WEATHER_SPELLS = f"""
WITH {LOCATED_EVENTS},
reached AS (
    SELECT *, max(end_utc) OVER (
        PARTITION BY airport_code ORDER BY start_utc, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM located WHERE end_utc >= start_utc
),
numbered AS (
    SELECT *, count(*) FILTER (start_utc > reach) OVER (PARTITION BY airport_code ORDER BY start_utc, event_id) AS spell
    FROM reached
)
SELECT airport_code, min(start_utc) AS spell_start, max(end_utc) AS spell_end, count(*) AS events,
    count(DISTINCT type) AS types, coalesce(sum(precip_in), 0) AS total_precip_in
FROM numbered GROUP BY airport_code, spell"""

MEAN_WEATHER_DELAY = """
SELECT count(*) AS departures, count(delay_weather_min) AS labelled, count(*) FILTER (delay_weather_min > 0) AS delayed,
    avg(delay_weather_min) AS mean_delay_min, stddev_pop(delay_weather_min) AS stddev_delay_min,
    max(delay_weather_min) AS max_delay_min,
    avg(delay_weather_min) FILTER (delay_weather_min > 0) AS mean_when_delayed_min
FROM departures"""

DEPARTURES_PER_EVENT = f"""
WITH {MATCHED}
SELECT event_id, origin_airport AS airport_code, type, severity, start_utc, count(*) AS departures,
    count(*) FILTER (delay_weather_min > 0) AS delayed, sum(delay_weather_min) AS total_delay_min,
    max(delay_weather_min) AS max_delay_min
FROM matched GROUP BY ALL"""

MATCH_WINDOW_SENSITIVITY = f"""
WITH {scheduled()},
distances AS (
    SELECT departure_id, delay_weather_min,
        coalesce(min(abs(epoch_us(start_utc) - epoch_us(departure_ts))) / 60e6, 480) AS gap
    FROM labelled LEFT JOIN {complete()} ON airport_code = origin_airport AND year(start_utc) = year(departure_ts)
        AND start_utc BETWEEN departure_ts - INTERVAL 480 MINUTE AND departure_ts + INTERVAL 480 MINUTE
    GROUP BY ALL
)
SELECT window_min, count(*) FILTER (gap < window_min) AS matched, count(*) FILTER (gap >= window_min) AS unmatched,
    avg(delay_weather_min) FILTER (gap < window_min) AS mean_delay_matched,
    avg(delay_weather_min) FILTER (gap >= window_min) AS mean_delay_unmatched
FROM (SELECT unnest([15, 30, 60, 120, 240, 480]) AS window_min) LEFT JOIN distances ON true
GROUP BY window_min"""

DELAY_BY_WEATHER_CLASS = f"""
WITH {MATCHED}
SELECT CASE grouping(type, severity) WHEN 0 THEN 'class' WHEN 1 THEN 'type' ELSE 'all' END AS level, type, severity,
    count(*) AS departures, avg((delay_weather_min > 0)::INT) AS delayed_share,
    avg(delay_weather_min) AS mean_delay_min, max(delay_weather_min) AS max_delay_min
FROM matched GROUP BY ROLLUP (type, severity) HAVING count(*) > 0"""

AIRPORT_WEATHER_SENSITIVITY = f"""
WITH {WITH_WEATHER}
SELECT origin_airport, count(event_id) AS matched, count(*) - count(event_id) AS unmatched,
    count(event_id) / count(*) AS match_rate,
    avg(delay_weather_min) FILTER (event_id IS NOT NULL) AS mean_delay_matched,
    avg(delay_weather_min) FILTER (event_id IS NULL) AS mean_delay_unmatched,
    mean_delay_matched - mean_delay_unmatched AS extra_delay_min
FROM with_weather WHERE delay_weather_min IS NOT NULL GROUP BY origin_airport"""

DELAY_CAUSE_BREAKDOWN = f"""
WITH {scheduled()}
SELECT carrier_code, date_trunc('month', flight_day)::DATE AS month, carrier_name, count(*) AS departures,
    coalesce(sum(delay_carrier_min), 0) AS carrier_min, coalesce(sum(delay_weather_min), 0) AS weather_min,
    coalesce(sum(delay_nas_min), 0) AS nas_min, coalesce(sum(delay_security_min), 0) AS security_min,
    coalesce(sum(delay_late_aircraft_min), 0) AS late_aircraft_min,
    weather_min / nullif(carrier_min + weather_min + nas_min + security_min + late_aircraft_min, 0) AS weather_share
FROM scheduled LEFT JOIN carriers USING (carrier_code) WHERE flight_day IS NOT NULL GROUP BY 1, 2, 3"""

CANCELLATIONS_BY_WEATHER = f"""
WITH {WITH_WEATHER}
SELECT type, severity, count(*) AS departures, count(*) - count(actual_departure_time) AS cancelled,
    cancelled / count(*) AS cancelled_share
FROM with_weather GROUP BY type, severity"""

WORST_WEATHER_DAYS = f"""
WITH {scheduled()}, {LOCATED_EVENTS},
daily AS (
    SELECT origin_airport, flight_day, sum(delay_weather_min) AS total_delay_min, count(*) AS departures
    FROM scheduled WHERE flight_day IS NOT NULL AND delay_weather_min IS NOT NULL GROUP BY ALL
),
worst AS (
    SELECT *, row_number() OVER (PARTITION BY origin_airport ORDER BY total_delay_min DESC, flight_day)::INT AS day_rank
    FROM daily WHERE total_delay_min > 0 QUALIFY day_rank <= 5
)
SELECT origin_airport, day_rank, flight_day, total_delay_min, departures,
    (SELECT count(*) FROM located WHERE airport_code = origin_airport AND start_utc::DATE = flight_day) AS events,
    (SELECT type FROM located WHERE airport_code = origin_airport AND start_utc::DATE = flight_day AND type IS NOT NULL
     GROUP BY type ORDER BY count(*) DESC, type LIMIT 1) AS main_type
FROM worst"""

KNOCK_ON_DELAY_CHAINS = f"""
WITH {scheduled()},
flights AS (
    FROM timed WHERE tail_number <> 'UNKNOWN'
    QUALIFY departure_id = max(departure_id) OVER (PARTITION BY tail_number, departure_ts)
),
linked AS (
    SELECT *, (delay_late_aircraft_min > 0 AND origin_airport = lag(destination_airport) OVER tail
        AND departure_ts < lag(departure_ts) OVER tail + INTERVAL 24 HOUR) IS TRUE AS continues
    FROM flights WINDOW tail AS (PARTITION BY tail_number ORDER BY departure_ts)
),
chained AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY tail_number ORDER BY departure_ts) AS chain FROM linked
)
SELECT first(departure_id ORDER BY departure_ts) AS root_departure_id, tail_number,
    first(origin_airport ORDER BY departure_ts) AS root_airport,
    first(delay_weather_min ORDER BY departure_ts) AS root_weather_min, count(*) - 1 AS followers,
    sum(delay_late_aircraft_min) FILTER (continues) AS knock_on_min,
    last(departure_id ORDER BY departure_ts) AS last_departure_id
FROM chained GROUP BY tail_number, chain HAVING followers > 0 AND root_weather_min > 0"""
