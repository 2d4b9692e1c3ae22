"""Legacy key-value interchange format for datasets: the key is the label and the value is a serialized tuple.

A value looks like ``('ATL', '2016-01-01 04:54:00', 'Snow', None, 0.0)``. It uses Python tuple literal
syntax, but is parsed with a regex and never evaluated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop import schemas
from groundstop.functions.times import format_timestamp
from groundstop.operators.projection import with_computed_once
from groundstop.sources.files import read_csv, write_csv
from groundstop.storage import literal_glob

# Escape sequences for quoted strings. The backslash comes first to avoid double escaping.
_ESCAPES = {"\\": r"\\", "'": r"\'", "\n": r"\n", "\r": r"\r", "\0": r"\x00"}

_TEXT_PATTERN = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|None"""
_NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_TUPLE_PATTERN = rf"\A\((?:(?:{_TEXT_PATTERN}), ){{4}}{_NUMBER_PATTERN}\)\z"


def _quote(text: Column) -> Column:
    for character, escape in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return F.coalesce(F.concat(F.lit("'"), text, F.lit("'")), F.lit("None"))


def _unquote(item: Column) -> Column:
    # JSON uses the same escape sequences, except that \xNN is written as \u00NN.
    json_string = F.replace(
        F.replace(item, F.lit(r"\\"), F.lit(r"\u005c")), F.lit(r"\x"), F.lit(r"\u00")
    )
    json_array = F.concat(F.lit("["), json_string, F.lit("]"))
    unescaped = F.from_json(
        json_array, "array<string>", {"allowUnquotedControlChars": "true"}
    )[0]
    unquoted = item.substr(F.lit(2), F.length(item) - 2)
    return F.when(item.contains("\\"), unescaped).when(item != "None", unquoted)


def encode_pairs(examples: DataFrame) -> DataFrame:
    """Serialize each example to a ``key`` and ``value``, dropping IDs and fractional seconds."""
    string_columns = [
        F.col("origin_airport"),
        format_timestamp(F.col("departure_ts")),
        F.col("type"),
        F.col("severity"),
    ]
    items = F.concat_ws(
        ", ", *map(_quote, string_columns), F.col("precip_in").cast("string")
    )
    value = F.concat(F.lit("("), items, F.lit(")"))
    return examples.select(
        F.col("delay_weather_min").alias("key"), value.alias("value")
    )


def decode_pairs(pairs: DataFrame) -> DataFrame:
    """Parse each pair into typed columns, keeping the raw ``value``. A malformed value fails the job."""
    value, items = F.col("value"), F.col("items")
    parsed_items = F.when(
        value.rlike(_TUPLE_PATTERN),
        F.regexp_extract_all(value, F.lit(f"{_TEXT_PATTERN}|{_NUMBER_PATTERN}"), 0),
    )
    parse_error = F.raise_error(F.concat_ws(" ", F.lit("Not a saved example:"), value))
    return with_computed_once(pairs, items=parsed_items.otherwise(parse_error)).select(
        F.col("key").alias("delay_weather_min"),
        value,
        _unquote(items[0]).alias("origin_airport"),
        F.btrim(items[1], F.lit("'")).cast("timestamp_ntz").alias("departure_ts"),
        _unquote(items[2]).alias("type"),
        _unquote(items[3]).alias("severity"),
        items[4].cast("double").alias("precip_in"),
    )


def write_pairs_csv(pairs: DataFrame, path: str) -> None:
    write_csv(pairs, path, header=True)


def read_pairs_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, schemas.KEY_VALUE, header=True)


def write_sequence_file(pairs: DataFrame, path: str) -> None:
    """Write a Hadoop SequenceFile. Spark only supports this format through the RDD API."""
    pairs.rdd.map(tuple).saveAsNewAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        keyClass="org.apache.hadoop.io.DoubleWritable",
        valueClass="org.apache.hadoop.io.Text",
    )


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    pairs = spark.sparkContext.sequenceFile(literal_glob(path))
    return spark.createDataFrame(pairs, schemas.KEY_VALUE, verifySchema=False)
