"""Check that every query with a DuckDB reference statement returns the same columns, types and rows."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from groundstop.operators import joins
from groundstop.queries.catalog import all_queries
from tests import rows
from tests.support import assert_matches_sql, connect_duckdb, get_physical_plan

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
    )
    for name, query in QUERIES.items()
}
RAW_FILE_QUERIES = [
    "ingest_departure_reports",
    "clean_weather_feed",
    "audit_report_files",
    "raw_files_to_matched_dataset",
    "stream_report_ingest",
    "stream_weather_upsert",
    "stream_downloads_to_dataset",
]
LOOKUP_QUERIES = [
    "ingest_departure_reports",
    "unmatched_departures",
    "match_in_local_time",
    "match_active_weather",
    "baseline_metrics",
    "encode_tabular_features",
    "overlapping_report_periods",
]
EXPENSIVE_OPERATORS_PATTERN = "CartesianProduct|NestedLoopJoin|EvalPython"
CASES = [
    *[
        (tables, name)
        for tables in ("sample", "awkward")
        for name, sql in SQL_STATEMENTS.items()
        if sql
    ],
    *[("text", name) for name in RAW_FILE_QUERIES],
    *[("empty", name) for name in QUERIES],
]


@pytest.fixture(scope="module")
def text_folder(tmp_path_factory, sample_folder):
    """Write the sample reports and weather feed as raw text files, and return their folder."""
    folder = tmp_path_factory.mktemp("text")
    connection = connect_duckdb(sample_folder)
    rows.write_text_files(
        folder / "report_lines",
        connection.sql("FROM report_lines").df().to_dict("records"),
    )
    feed = connection.sql("SELECT line FROM weather_feed ORDER BY line_no").fetchall()
    (folder / "weather_feed").write_bytes(
        "".join(f"{line}\n" for (line,) in feed).encode()
    )
    return str(folder)


@pytest.fixture(scope="module")
def results(request, spark, sample_folder, awkward_folder, text_folder, empty_folder):
    """Run the selected cases concurrently, since a single small query leaves most cores idle.

    The plans of Parquet and CSV writes are also checked for expensive operators.
    """
    folders = {
        "sample": sample_folder,
        "awkward": awkward_folder,
        "text": text_folder,
        "empty": empty_folder,
    }

    def run_and_validate(tables: str, name: str):
        result = QUERIES[name](spark, folders[tables])
        if SQL_STATEMENTS[name]:
            assert_matches_sql(
                result,
                SQL_STATEMENTS[name],
                sample_folder if tables == "text" else folders[tables],
            )
        else:
            assert result.isEmpty()
        return result

    def wrap_with_plan_check(write):
        def check_plan_and_write(writer: DataFrameWriter, path: str) -> None:
            assert not re.search(
                EXPENSIVE_OPERATORS_PATTERN, get_physical_plan(writer._df)
            ), f"the plan that writes {path}"
            write(writer, path)

        return check_plan_and_write

    selected_items = [
        item for item in request.session.items if item.function is test_query
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        for file_format in ("parquet", "csv"):
            patch.setattr(
                DataFrameWriter,
                file_format,
                wrap_with_plan_check(getattr(DataFrameWriter, file_format)),
            )
        return {
            item: pool.submit(run_and_validate, **item.callspec.params)
            for item in selected_items
        }


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query(request, results, tables, name):
    plan = get_physical_plan(results[request.node].result())
    assert not re.search(
        EXPENSIVE_OPERATORS_PATTERN, plan
    ), f"{name} on the {tables} tables"


@pytest.mark.parametrize("name", LOOKUP_QUERIES)
def test_query_matches_sql_when_lookups_exceed_broadcast_threshold(
    spark, awkward_folder, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_matches_sql(
        QUERIES[name](spark, awkward_folder), SQL_STATEMENTS[name], awkward_folder
    )
