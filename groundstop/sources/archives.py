"""Readers for the archives and datasets used as job inputs.

They accept Parquet, either as plain files or as a table maintained by another job, as well as the
equivalent text interchange formats.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundstop import schemas, storage
from groundstop.errors import MissingInputError
from groundstop.sources import key_value
from groundstop.sources.files import read_csv, read_parquet, write_parquet
from groundstop.sources.prepared import parse_prepared
from groundstop.sources.records import select_valid, select_malformed
from groundstop.sources.tables import resolve_data_folders
from groundstop.storage import FileFormat

log = logging.getLogger(__name__)

QuarantineHandler = Callable[[DataFrame, str], object]


def _detect_format(spark: SparkSession, path: str, what: str) -> FileFormat:
    storage.require_input(spark, path, what)
    return storage.file_format(spark, path)


def _read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return read_parquet(spark, resolve_data_folders(spark, path), schema)


def _warn_malformed(malformed: DataFrame, what: str) -> None:
    result = write_parquet(
        malformed, storage.scratch_path(malformed.sparkSession, "malformed")
    )
    if result.count:
        log.warning(
            "Left out %d malformed lines of %s, which are listed in %s",
            result.count,
            what,
            result.path,
        )


def read_departures(
    spark: SparkSession, path: str, quarantine: QuarantineHandler = _warn_malformed
) -> DataFrame:
    """Read departures from Parquet, or from headerless 18-column CSV using the line number as the ID.

    Malformed CSV lines are passed to ``quarantine`` with their line number and rejection reason.
    """
    if _detect_format(spark, path, "departures") is FileFormat.PARQUET:
        return _read_table(spark, path, schemas.DEPARTURES)
    parsed = parse_prepared(spark, path, schemas.FLIGHT, required="origin_airport")
    quarantine(select_malformed(parsed), "departures")
    return select_valid(parsed).selectExpr(
        "line_no AS departure_id", *schemas.FLIGHT.names
    )


def read_weather_events(
    spark: SparkSession,
    path: str,
    quarantine: QuarantineHandler = _warn_malformed,
    numbered: bool = False,
) -> DataFrame:
    """Read weather events from Parquet or headerless 14-column CSV, passing malformed lines to ``quarantine``.

    If ``numbered``, events from CSV keep their ``line_no``, which matching uses as a tiebreaker.
    """
    if _detect_format(spark, path, "weather events") is FileFormat.PARQUET:
        return _read_table(spark, path, schemas.WEATHER_EVENTS)
    parsed = parse_prepared(spark, path, schemas.WEATHER_EVENTS, required="event_id")
    quarantine(select_malformed(parsed), "events")
    return select_valid(parsed).select(
        (schemas.FEED_RECORDS if numbered else schemas.WEATHER_EVENTS).names
    )


def read_archives(
    spark: SparkSession,
    departures_path: str,
    events_path: str,
    quarantine: QuarantineHandler = _warn_malformed,
) -> tuple[DataFrame, DataFrame]:
    """Read the departure and weather event archives as inputs for matching."""
    return read_departures(spark, departures_path, quarantine), read_weather_events(
        spark, events_path, quarantine, numbered=True
    )


def read_merged_flights(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV of archived or downloaded departures joined with the weather at their destination."""
    storage.require_input(spark, path, "merged flights")
    header = spark.read.text(storage.literal_glob(path)).first()
    for schema in (schemas.MERGED_FLIGHTS, schemas.MERGED_RECORDS):
        if header and header.value.split(",") == schema.names:
            return read_csv(spark, path, schema, header=True, line_breaks=True)
    raise MissingInputError(f"{path} does not begin with the header of merged flights")


def read_stored_models(spark: SparkSession, path: str) -> DataFrame:
    storage.require_input(spark, path, "stored models")
    return _read_table(spark, path, schemas.STORED_MODELS)


def read_carriers(spark: SparkSession, path: str) -> DataFrame:
    storage.require_input(spark, path, "carriers")
    return _read_table(spark, path, schemas.CARRIERS)


def read_key_value_examples(spark: SparkSession, path: str) -> DataFrame:
    """Read examples from a key-value CSV or SequenceFile, keeping the raw ``value`` column."""
    is_sequence_file = (
        _detect_format(spark, path, "keys and values") is FileFormat.SEQUENCE_FILE
    )
    read_pairs = (
        key_value.read_sequence_file if is_sequence_file else key_value.read_pairs_csv
    )
    return key_value.decode_pairs(read_pairs(spark, path))


def read_examples(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved dataset, ensuring that every row has an ``example_id``.

    Accepts the output of any matching job, or key-value pairs as CSV. SequenceFiles are deserialized row by row
    in Python, so they must be imported once instead of being decoded by every job.
    """
    match _detect_format(spark, path, "data set"):
        case FileFormat.PARQUET:
            df = spark.read.parquet(
                *map(storage.literal_glob, resolve_data_folders(spark, path))
            )
        case FileFormat.SEQUENCE_FILE:
            raise MissingInputError(
                f"{path} is a SequenceFile; the command import-pairs turns it into a data set"
            )
        case FileFormat.TEXT:
            df = read_key_value_examples(spark, path).drop("value")
    required_columns = schemas.without(schemas.SAVED_EXAMPLES, "example_id").names
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise MissingInputError(
            f"{path} is not a data set: it lacks {', '.join(missing_columns)}"
        )
    return _with_example_id(df).selectExpr("example_id", *required_columns)


def _with_example_id(df: DataFrame) -> DataFrame:
    if "example_id" in df.columns:
        return df
    if "departure_id" in df.columns:
        return df.withColumnRenamed("departure_id", "example_id")
    if {"file_name", "line_no"} <= set(df.columns):
        return df.withColumn("example_id", F.xxhash64("file_name", "line_no"))
    # These IDs depend on input partitioning, so materialize them to keep them stable downstream.
    return storage.materialize(
        df.withColumn("example_id", F.monotonically_increasing_id()), "examples"
    )
