"""DuckDB reference SQL for the queries in ``archives``."""

from groundstop.queries.shared_sql import (
    FEED_RECORDS,
    LOCATED_EVENTS,
    REPORT_RECORDS,
    scheduled,
)

_FLIGHT_KEY = (
    "carrier_code, flight_date, flight_number, origin_airport, destination_airport"
)

INGEST_DEPARTURE_REPORTS = f"WITH {REPORT_RECORDS} FROM report_records"

CLEAN_WEATHER_FEED = (
    f"WITH {FEED_RECORDS} SELECT * EXCLUDE (raw_code) FROM feed_records"
)

SPLIT_WEATHER_TIMES = """
SELECT event_id, type, severity, start_utc::DATE AS start_date, strftime(start_utc, '%H:%M:%S') AS start_time,
    end_utc::DATE AS end_date, strftime(end_utc, '%H:%M:%S') AS end_time,
    precip_in, timezone, airport_code, lat, lng, city, county, state, zip
FROM weather_events"""

DEDUPE_DEPARTURES = f"""
SELECT *, count(*) OVER (PARTITION BY {_FLIGHT_KEY}) AS versions
FROM departures QUALIFY departure_id = max(departure_id) OVER (PARTITION BY {_FLIGHT_KEY})"""

UPSERT_DEPARTURES = f"""
WITH {REPORT_RECORDS},
sides AS (
    (SELECT * EXCLUDE (departure_id), false AS delivered FROM departures
     QUALIFY row_number() OVER (PARTITION BY {_FLIGHT_KEY} ORDER BY departure_id DESC) = 1)
    UNION ALL
    (SELECT * EXCLUDE (file_name, line_no), true FROM report_records
     QUALIFY row_number() OVER (PARTITION BY {_FLIGHT_KEY} ORDER BY file_name DESC, line_no DESC) = 1)
)
SELECT * EXCLUDE (delivered),
    CASE WHEN count(*) OVER flight = 2 THEN 'updated' WHEN delivered THEN 'inserted' ELSE 'kept' END AS action
FROM sides WINDOW flight AS (PARTITION BY {_FLIGHT_KEY}) QUALIFY delivered = max(delivered) OVER flight"""

UPSERT_WEATHER_EVENTS = f"""
WITH {FEED_RECORDS}
SELECT DISTINCT *, 'kept' AS action FROM weather_events ANTI JOIN last_feed_records USING (event_id)
UNION ALL
SELECT * EXCLUDE (line_no, raw_code), if(event_id IN (SELECT event_id FROM weather_events), 'updated', 'inserted')
FROM last_feed_records"""

STATION_DIRECTORY = f"""
WITH {LOCATED_EVENTS},
latest AS (
    FROM located QUALIFY row_number() OVER (PARTITION BY airport_code ORDER BY start_utc DESC, event_id DESC) = 1
),
counts AS (
    SELECT airport_code, count(*) AS events, min(start_utc) AS first_start, max(start_utc) AS last_start,
        count(DISTINCT (lat, lng)) FILTER (lat IS NOT NULL AND lng IS NOT NULL) AS positions
    FROM located GROUP BY ALL
)
SELECT airport_code, timezone, lat, lng, city, county, state, zip, events, first_start, last_start, positions
FROM latest JOIN counts USING (airport_code)"""

INDEX_DEPARTURES = f"""
WITH {scheduled()}
SELECT departure_id, departure_ts, row_number() OVER (ORDER BY departure_id) - 1 AS row_index,
    row_number() OVER (ORDER BY departure_ts NULLS LAST, departure_id) - 1 AS time_index
FROM scheduled"""
