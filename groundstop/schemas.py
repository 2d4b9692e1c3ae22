"""Explicit schemas for the data that the library reads and writes. Timestamps have no time zone."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
VECTOR = ArrayType(DOUBLE)
TEXT_ARRAY = ArrayType(TEXT)


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def combine(*structs: StructType) -> StructType:
    return StructType([field for struct in structs for field in struct])


def without(struct: StructType, *names: str) -> StructType:
    return StructType([field for field in struct if field.name not in names])


FLIGHT = schema(
    carrier_code=TEXT,
    flight_date=TEXT,
    flight_number=DOUBLE,
    tail_number=TEXT,
    destination_airport=TEXT,
    scheduled_departure_time=TEXT,
    actual_departure_time=TEXT,
    scheduled_elapsed_min=DOUBLE,
    actual_elapsed_min=DOUBLE,
    departure_delay_min=DOUBLE,
    wheels_off_time=TEXT,
    taxi_out_min=DOUBLE,
    delay_carrier_min=DOUBLE,
    delay_weather_min=DOUBLE,
    delay_nas_min=DOUBLE,
    delay_security_min=DOUBLE,
    delay_late_aircraft_min=DOUBLE,
    origin_airport=TEXT,
)
DEPARTURES = combine(schema(departure_id=LONG), FLIGHT)

STATION = schema(
    timezone=TEXT,
    airport_code=TEXT,
    lat=DOUBLE,
    lng=DOUBLE,
    city=TEXT,
    county=TEXT,
    state=TEXT,
    zip=TEXT,
)
WEATHER_EVENTS = combine(
    schema(
        event_id=TEXT,
        type=TEXT,
        severity=TEXT,
        start_utc=TIMESTAMP,
        end_utc=TIMESTAMP,
        precip_in=DOUBLE,
    ),
    STATION,
)
SPLIT_WEATHER = combine(
    schema(event_id=TEXT, type=TEXT, severity=TEXT),
    schema(
        start_date=DATE, start_time=TEXT, end_date=DATE, end_time=TEXT, precip_in=DOUBLE
    ),
    STATION,
)
MERGED_FLIGHTS = combine(SPLIT_WEATHER, without(DEPARTURES, "destination_airport"))

REJECTION = schema(reason=TEXT, line=TEXT)

REPORT_POSITION = schema(file_name=TEXT, line_no=INT)
REPORT_LINES = combine(REPORT_POSITION, schema(line=TEXT))
REPORT_RECORDS = combine(REPORT_POSITION, FLIGHT)
REPORT_REJECTS = combine(REPORT_POSITION, REJECTION)
PARSED_REPORTS = combine(REPORT_REJECTS, FLIGHT)
MERGED_RECORDS = combine(SPLIT_WEATHER, without(REPORT_RECORDS, "destination_airport"))

FEED_POSITION = schema(line_no=LONG)
FEED_LINES = combine(FEED_POSITION, schema(line=TEXT))
FEED_RECORDS = combine(FEED_POSITION, WEATHER_EVENTS)
FEED_REJECTS = combine(FEED_POSITION, REJECTION)
PARSED_FEED = combine(FEED_REJECTS, WEATHER_EVENTS)

MATCH = schema(
    delay_weather_min=DOUBLE,
    origin_airport=TEXT,
    departure_ts=TIMESTAMP,
    event_id=TEXT,
    type=TEXT,
    severity=TEXT,
    precip_in=DOUBLE,
)
MATCHED_DEPARTURES = combine(schema(departure_id=LONG), MATCH)
MATCHED_RECORDS = combine(REPORT_POSITION, MATCH)
SAVED_EXAMPLES = combine(schema(example_id=LONG), without(MATCH, "event_id"))
KEY_VALUE = schema(key=DOUBLE, value=TEXT)

MODEL_SETTING = schema(model_type=TEXT, reg_param=DOUBLE)
COEFFICIENTS = schema(intercept=DOUBLE, weights=VECTOR)
STORED_MODELS = combine(schema(model_name=TEXT), MODEL_SETTING, COEFFICIENTS)
METRICS = schema(
    explained_variance=DOUBLE, mae=DOUBLE, mse=DOUBLE, rmse=DOUBLE, r2=DOUBLE
)
FITTED_MODELS = combine(
    STORED_MODELS, schema(examples=LONG, diverged=BOOLEAN, objective=DOUBLE, mse=DOUBLE)
)
AIRPORT_MODELS = combine(
    schema(origin_airport=TEXT, examples=LONG), COEFFICIENTS, schema(rmse=DOUBLE)
)
TABULAR_MODEL = combine(
    schema(types=TEXT_ARRAY, severities=TEXT_ARRAY, means=VECTOR, deviations=VECTOR),
    COEFFICIENTS,
)
TRIALS = combine(
    MODEL_SETTING,
    schema(fold=INT, train_rows=LONG, test_rows=LONG),
    COEFFICIENTS,
    METRICS,
    schema(diverged=BOOLEAN, seconds=DOUBLE),
)
FOLD_POSITIONS = schema(example_id=LONG, position=LONG, fold=INT)
FOLD_PREDICTIONS = schema(example_id=LONG, fold=INT, label=DOUBLE, prediction=DOUBLE)
TABULAR_ERRORS = schema(evaluation=TEXT, train_rows=LONG, test_rows=LONG, mae=DOUBLE)
SWEEP_RESULTS = combine(schema(experiment=TEXT), TRIALS)
CANDIDATES = combine(
    schema(model_type=TEXT, has_intercept=BOOLEAN, reg_param=DOUBLE, objective=DOUBLE),
    COEFFICIENTS,
    schema(
        validation_mse=DOUBLE,
        test_mse=DOUBLE,
        current_mse=DOUBLE,
        chosen=BOOLEAN,
        promoted=BOOLEAN,
    ),
)
FACTOR_MODEL = schema(term=TEXT, level=TEXT_ARRAY, effect=DOUBLE)
HELD_OUT_FORECASTS = schema(
    example_id=LONG, label=DOUBLE, baseline=DOUBLE, prediction=DOUBLE
)
STORED_MODEL_METRICS = combine(
    schema(model_name=TEXT, examples=LONG, diverged=BOOLEAN), METRICS
)
CORRELATIONS = schema(slot_a=INT, slot_b=INT, correlation=DOUBLE, collinear=BOOLEAN)
RULE_COMPARISON = combine(
    schema(match_rule=TEXT, departures=LONG, matched=LONG),
    without(METRICS, "explained_variance"),
    schema(excess_mse=DOUBLE, excess_mse_error=DOUBLE, is_best=BOOLEAN),
)
IMPORTANCE = schema(left_out=TEXT, mse=DOUBLE, mse_ratio=DOUBLE)

ALERTS = schema(
    departure_id=LONG, origin_airport=TEXT, event_id=TEXT, predicted_delay_min=DOUBLE
)
HOURLY_DELAYS = combine(
    schema(origin_airport=TEXT, hour_start=TIMESTAMP),
    schema(departures=LONG, delayed=LONG, total_delay_min=DOUBLE, max_delay_min=DOUBLE),
)
STORM_SESSIONS = schema(
    airport_code=TEXT,
    first_start=TIMESTAMP,
    last_start=TIMESTAMP,
    events=LONG,
    max_precip_in=DOUBLE,
)

CARRIERS = schema(carrier_code=TEXT, carrier_name=TEXT)
