"""Read and write Parquet and CSV with explicit schemas. Writes never overwrite existing data."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundstop.storage import literal_glob

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty field as null unless nullValue is overridden. A random sentinel avoids matching real data.
_UNUSED_SPELLING = uuid.uuid4().hex

# A multiline CSV file is read by a single task, so cap the number of rows per file.
CSV_PART_ROWS = 250_000

# When adjacent rows are repetitive, the fastest level compresses nearly as well as the default.
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


@dataclass(frozen=True)
class Written:
    """Result of a Parquet write: the output path, a DataFrame that reads it back, and the observed row counts."""

    path: str
    rows: DataFrame
    count: int
    tallies: dict[str, int]


def read_parquet(
    spark: SparkSession, paths: str | list[str], schema: StructType
) -> DataFrame:
    """Read the columns in ``schema``. Return an empty DataFrame if ``paths`` is an empty list."""
    path_list = [paths] if isinstance(paths, str) else paths
    return spark.read.schema(schema).parquet(*map(literal_glob, path_list))


def write_parquet(rows: DataFrame, path: str, **tallies: Column) -> Written:
    """Write ``rows``, counting all rows and those matching each condition in ``tallies`` in the same pass."""
    observation = Observation()
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in tallies.items()
    ]
    rows.observe(observation, F.expr("count(*) AS _rows"), *count_exprs).write.parquet(
        path
    )
    metrics = observation.get
    written_df = read_parquet(rows.sparkSession, path, rows.schema)
    return Written(
        path, written_df, metrics["_rows"], {name: metrics[name] for name in tallies}
    )


def write_csv(
    rows: DataFrame, path: str, header: bool, compressed: bool = False
) -> None:
    """Write a directory of CSV files, gzipped if ``compressed``. Nulls are empty fields; empty strings are quoted."""
    writer = rows.write.options(
        header=header,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
        **_CSV_DIALECT,
    )
    writer.options(
        maxRecordsPerFile=CSV_PART_ROWS, **(_GZIP if compressed else {})
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header: bool,
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV in the format written by ``write_csv``. Unparseable numbers and timestamps become null.

    With ``line_breaks`` a quoted field may span lines, but each file is then read by one task.
    """
    reader = spark.read.schema(schema).options(
        header=header, nullValue=_UNUSED_SPELLING, **_CSV_DIALECT
    )
    if line_breaks:
        reader = reader.options(multiLine=True, lineSep="\n")
    return reader.csv(literal_glob(path))
