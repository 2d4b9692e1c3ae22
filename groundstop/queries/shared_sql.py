"""Common table expressions that the DuckDB statements of the queries are built from.

They state each rule in the plainest way, with no regard for cost, and share no code with the library.
"""

# Turns column `line` into the list of its CSV fields.
CSV_FIELDS = """list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda f: nullif(if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f), ''))"""

DECIMAL_PATTERN = r"'-?[0-9]+(\.[0-9]+)?'"

_COLUMN_HEADERS = """[
    'Carrier Code', 'Date (MM/DD/YYYY)', 'Flight Number', 'Tail Number', 'Destination Airport',
    'Scheduled departure time', 'Actual departure time', 'Scheduled elapsed time (Minutes)',
    'Actual elapsed time (Minutes)', 'Departure delay (Minutes)', 'Wheels-off time', 'Taxi-Out time (Minutes)',
    'Delay Carrier (Minutes)', 'Delay Weather (Minutes)', 'Delay National Aviation System (Minutes)',
    'Delay Security (Minutes)', 'Delay Late Aircraft Arrival (Minutes)']"""

REPORT_RECORDS = f"""
report_fields AS (
    SELECT file_name, line_no, line, {CSV_FIELDS} AS fields
    FROM report_lines WHERE contains(file_name, 'Detailed_Statistics_Departures')
),
report_values AS (
    SELECT body.file_name, body.line_no, body.fields, len(head.fields) AS width,
        list_transform({_COLUMN_HEADERS}, lambda title: body.fields[list_position(head.fields, title)]) AS v
    FROM report_fields body JOIN report_fields head ON head.file_name = body.file_name AND head.line_no = 8
    WHERE body.line_no > 8 AND body.line <> ''
),
report_kinds AS (
    SELECT *, CASE
        WHEN len(list_filter(fields, lambda f: starts_with(f, ' SOURCE'))) > 0 THEN 'footer'
        WHEN len(fields) <> width THEN 'wrong_width'
        WHEN len(list_filter(list_select(v, [3, 8, 9, 10, 12, 13, 14, 15, 16, 17]),
                             lambda f: NOT regexp_full_match(f, {DECIMAL_PATTERN}))) > 0 THEN 'bad_number'
        ELSE 'record' END AS kind
    FROM report_values
),
report_records AS (
    SELECT file_name, line_no, v[1] AS carrier_code, v[2] AS flight_date,
        try_cast(v[3] AS DOUBLE) AS flight_number, v[4] AS tail_number, v[5] AS destination_airport,
        v[6] AS scheduled_departure_time, v[7] AS actual_departure_time,
        try_cast(v[8] AS DOUBLE) AS scheduled_elapsed_min, try_cast(v[9] AS DOUBLE) AS actual_elapsed_min,
        try_cast(v[10] AS DOUBLE) AS departure_delay_min, v[11] AS wheels_off_time,
        try_cast(v[12] AS DOUBLE) AS taxi_out_min, try_cast(v[13] AS DOUBLE) AS delay_carrier_min,
        try_cast(v[14] AS DOUBLE) AS delay_weather_min, try_cast(v[15] AS DOUBLE) AS delay_nas_min,
        try_cast(v[16] AS DOUBLE) AS delay_security_min, try_cast(v[17] AS DOUBLE) AS delay_late_aircraft_min,
        file_name[1:3] AS origin_airport
    FROM report_kinds WHERE kind = 'record'
)"""

FEED_RECORDS = f"""
feed_fields AS (SELECT line_no, line, {CSV_FIELDS} AS v FROM weather_feed WHERE line <> ''),
feed_faults AS (
    SELECT *, CASE
        WHEN len(v) <> 14 THEN 'field_count'
        WHEN v[1] IS NULL THEN 'missing_id'
        WHEN len(list_filter(v[4:5], lambda f: f IS DISTINCT FROM
                 strftime(try_strptime(f, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S'))) > 0 THEN 'bad_time'
        WHEN len(list_filter([v[6], v[9], v[10]], lambda f: NOT regexp_full_match(f, {DECIMAL_PATTERN}))) > 0
            THEN 'bad_number' END AS reason
    FROM feed_fields WHERE v[1] IS DISTINCT FROM 'EventId'
),
feed_records AS (
    SELECT line_no, v[1] AS event_id, v[2] AS type, v[3] AS severity, try_cast(v[4] AS TIMESTAMP) AS start_utc,
        try_cast(v[5] AS TIMESTAMP) AS end_utc, try_cast(v[6] AS DOUBLE) AS precip_in, v[7] AS timezone,
        nullif(replace(v[8], 'K', ''), '') AS airport_code, try_cast(v[9] AS DOUBLE) AS lat,
        try_cast(v[10] AS DOUBLE) AS lng, v[11] AS city, v[12] AS county, v[13] AS state, v[14] AS zip,
        v[8] AS raw_code
    FROM feed_faults WHERE reason IS NULL
),
last_feed_records AS (
    FROM feed_records QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY line_no DESC) = 1
)"""


def scheduled(source: str = "departures") -> str:
    """Defines `scheduled` (all rows with day and time), `timed` (valid time) and `labelled` (label too)."""
    return f"""
scheduled AS (
    SELECT *,
        CASE WHEN strftime(try_strptime(flight_date, '%m/%d/%Y'), '%m/%d/%Y') = flight_date
                AND length(flight_date) = 10
            THEN try_strptime(flight_date, '%m/%d/%Y')::DATE END AS flight_day,
        CASE WHEN regexp_full_match(scheduled_departure_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
            THEN flight_day + try_cast(scheduled_departure_time AS TIME) END AS departure_ts
    FROM {source}
),
timed AS (FROM scheduled WHERE departure_ts IS NOT NULL),
labelled AS (FROM timed WHERE delay_weather_min IS NOT NULL)"""


def complete(events: str = "weather_events") -> str:
    """A subquery of the distinct events that have a start, an end and a precipitation."""
    return f"""(
    SELECT DISTINCT * FROM {events} WHERE start_utc IS NOT NULL AND end_utc IS NOT NULL AND precip_in IS NOT NULL)"""


def nearest_match_sql(
    departures: str = "labelled",
    events: str = "weather_events",
    key: str = "d.departure_id",
    airport: str = "origin_airport",
    at: str = "departure_ts",
    same_year: bool = True,
    tie: str = "event_id",
) -> str:
    """A subquery of the matched departures, each with the columns of its nearest event."""
    return f"""(
    SELECT d.*, e.event_id, e.type, e.severity, e.precip_in, e.start_utc
    FROM {departures} d JOIN {complete(events)} e
        ON e.airport_code = d.{airport}
        AND e.start_utc > d.{at} - INTERVAL 60 MINUTE AND e.start_utc < d.{at} + INTERVAL 60 MINUTE
        AND {f"year(e.start_utc) = year(d.{at})" if same_year else "true"}
    QUALIFY row_number() OVER (
        PARTITION BY {key}
        ORDER BY abs(epoch_us(e.start_utc) - epoch_us(d.{at})), e.start_utc,
            if(e.start_utc < d.{at}, e.end_utc, NULL) DESC, if(e.start_utc < d.{at}, e.{tie}, NULL) DESC,
            e.end_utc, e.{tie}) = 1)"""


MATCHED = f"{scheduled()}, matched AS {nearest_match_sql()}"

# Every timed departure with its match, or with None, None and 0.
WITH_WEATHER = f"""{scheduled()},
with_weather AS (
    SELECT timed.*, m.event_id, if(m.event_id IS NULL, 'None', m.type) AS type,
        if(m.event_id IS NULL, 'None', m.severity) AS severity, coalesce(m.precip_in, 0) AS precip_in
    FROM timed LEFT JOIN {nearest_match_sql("timed")} m USING (departure_id)
)"""

LOCATED_EVENTS = "located AS (SELECT DISTINCT * FROM weather_events WHERE airport_code IS NOT NULL AND start_utc IS NOT NULL)"

TYPE_SLOT = "(list_position(['Cold', 'Fog', 'Hail', 'Precipitation', 'Rain', 'Snow', 'Storm'], type) - 1)"
SEVERITY_SLOT = "(list_position(['Light', 'Moderate', 'Heavy', 'Severe', 'Other', 'UNK'], severity) + 6)"

IS_FINITE_MODEL = "(isfinite(intercept) AND list_bool_and(list_transform(weights, lambda w: isfinite(w))))"
PREDICTION = f"""(intercept + coalesce(weights[{TYPE_SLOT} + 1], 0) + coalesce(weights[{SEVERITY_SLOT} + 1], 0)
    + weights[14] * precip_in)"""


def scored_rows_sql(rows: str) -> str:
    """A subquery of `rows` with the `prediction` of the current model."""
    return f"""(
    SELECT r.*, {PREDICTION} AS prediction
    FROM {rows} r JOIN stored_models ON model_name = 'current' AND {IS_FINITE_MODEL})"""
