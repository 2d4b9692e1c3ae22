"""Test SparkSession setup and helpers for comparing results with DuckDB output or expected rows."""

import io
import math
import os
import threading
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from groundstop import schemas
from groundstop.session import build_session

TABLES = {
    "departures": schemas.DEPARTURES,
    "weather_events": schemas.WEATHER_EVENTS,
    "report_lines": schemas.REPORT_LINES,
    "weather_feed": schemas.FEED_LINES,
    "saved_examples": schemas.SAVED_EXAMPLES,
    "stored_models": schemas.STORED_MODELS,
    "carriers": schemas.CARRIERS,
}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
}

# The tests run thousands of tiny jobs, so runtime is dominated by code compilation and first-touch page faults.
_SHORT_JOB_JVM_OPTIONS = "-Xms2g -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

_print_lock = threading.Lock()


def start_session() -> SparkSession:
    """Start a SparkSession in a time zone with daylight saving time. Results must not depend on this time zone."""
    spark_conf = {
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": _SHORT_JOB_JVM_OPTIONS,
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def paths(folder: str, *tables: str) -> list[str]:
    return [f"{folder}/{table}.parquet" for table in tables]


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(folder, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the final executed plan."""
    with _print_lock, redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*df.toArrow().to_pydict().values(), strict=True))


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [round(value, 5) for value in row if isinstance(value, float)]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b, strict=True)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def assert_rows_equal(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows, strict=False)
        if a != b and not _is_close(a, b, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(actual_rows)} rows against {len(expected_rows)} expected; first difference: {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"surplus: {actual_rows[len(expected_rows) :][:3]}, lacking: {expected_rows[len(actual_rows) :][:3]}"


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``actual`` matches the schema and rows of ``sql`` run in DuckDB on the tables in ``folder``."""
    expected = connect_duckdb(folder).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_rows_equal(actual, expected.fetchall())
