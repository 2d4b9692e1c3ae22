"""Tests for reading and writing real files."""

import ast
import csv
import gzip

import pytest
from pyspark.sql import functions as F

from groundstop import schemas, storage
from groundstop.errors import MissingInputError
from groundstop.functions.text import StationCodeRule, airport_code, split_csv_line
from groundstop.jobs import prepare
from groundstop.queries import archives as archive_queries
from groundstop.queries.folder import Tables
from groundstop.sources import archives, key_value
from groundstop.sources.reports import read_report_lines
from groundstop.sources.tables import PartitionedTable, VersionedTable
from groundstop.sources.weather_feed import read_feed_lines
from tests import rows
from tests.support import assert_rows_equal, connect_duckdb, paths, collect_rows

ID_SCHEMA = schemas.schema(id=schemas.LONG)
EXPORT_SQL = """
SELECT delay_weather_min, origin_airport, date_trunc('second', departure_ts), type, severity, precip_in
FROM saved_examples"""


def test_split_csv_line_matches_python_csv_reader(spark):
    lines = [
        "a,b",
        ",",
        " a , b ",
        '"a,b",c',
        '"",""',
        '"say ""hi""",',
        '""""',
        'x,"$1\\",y',
        "é,🌩",
    ]
    split_df = spark.createDataFrame([(line,) for line in lines], "line string").select(
        "line", split_csv_line(F.col("line"))
    )
    assert dict(split_df.collect()) == dict(zip(lines, csv.reader(lines), strict=True))


def test_field_with_malformed_quotes_ends_at_next_comma(spark):
    split_df = spark.range(1).select(
        split_csv_line(F.lit('a"b,"open,c')), split_csv_line(F.lit('"a"b,c'))
    )
    assert tuple(split_df.first()) == (['a"b', '"open', "c"], ['"a"b', "c"])


def test_airport_codes(spark):
    codes = spark.createDataFrame(
        [("KATL",), ("KJFK",), ("K04V",), ("KK",), ("kOKC",)], "code string"
    )
    stripped_df = codes.select(
        *[
            airport_code(F.col("code"), rule)
            for rule in (StationCodeRule.EVERY_K, StationCodeRule.LEADING_K)
        ]
    )
    assert_rows_equal(
        stripped_df,
        [("ATL", "ATL"), ("JF", "JFK"), ("04V", "04V"), (None, "K"), ("kOC", "kOKC")],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_numbers_are_continuous_across_file_splits(
    spark, sample_folder, tmp_path, configure, line_end
):
    lines = Tables(spark, sample_folder).report_lines
    downloads_path = rows.write_text_files(
        tmp_path / "down loads [1]", [row.asDict() for row in lines.collect()], line_end
    )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 9000,
            "spark.sql.files.openCostInBytes": 100,
        }
    )
    assert_rows_equal(read_report_lines(spark, downloads_path, other_files=True), lines)


def test_report_reader_preserves_file_names_and_skips_non_report_files(spark, tmp_path):
    report = rows.report(
        "A+B 100%_Detailed_Statistics_Departures (1).csv", [rows.record(1)]
    )
    downloads_path = rows.write_text_files(tmp_path, report)
    (tmp_path / "notes.txt.gz").write_text(
        "made up for the test: this is no gzip stream"
    )
    assert_rows_equal(
        read_report_lines(spark, downloads_path),
        [tuple(row.values()) for row in report],
    )


def test_feed_lines_are_numbered_consecutively_in_file_name_order(
    spark, tmp_path, configure
):
    lines = [rows.feed_line(f"W-{number}") for number in range(300)]
    (tmp_path / "2016.csv.gz").write_bytes(
        gzip.compress("\n".join(lines[:50]).encode())
    )
    (tmp_path / "2017.csv").write_text("\n".join(lines[50:]))
    configure({"spark.sql.files.maxPartitionBytes": 3000})
    assert_rows_equal(read_feed_lines(spark, str(tmp_path)), enumerate(lines, 1))


@pytest.mark.parametrize(
    "query",
    [archive_queries.key_value_round_trip, archive_queries.sequence_file_round_trip],
)
def test_round_trip_preserves_keys_and_values(spark, folder, query):
    decoded_df = query(spark, folder)
    assert_rows_equal(
        decoded_df.drop("value"), connect_duckdb(folder).sql(EXPORT_SQL).fetchall()
    )
    for _, value, airport, timestamp, *weather in collect_rows(decoded_df):
        assert ast.literal_eval(value) == (airport, str(timestamp), *weather)


def test_decode_pairs_parses_python_tuple_repr(spark):
    texts = [
        "it's",
        "both ' and \"",
        "\\",
        "\\x41",
        "tab\t",
        "\xa0\x7f",
        "é🌩",
        "None",
        "",
        None,
        "1.5, (2)",
    ]
    tuples = [("ATL", "2016-01-01 04:54:00", text, "Light", 1e-05) for text in texts]
    decoded_df = key_value.decode_pairs(
        spark.createDataFrame([(1.0, repr(t)) for t in tuples], schemas.KEY_VALUE)
    )
    assert_rows_equal(
        decoded_df.select("type", "precip_in"), [(text, 1e-05) for text in texts]
    )


def test_decode_pairs_does_not_evaluate_stored_text(spark, tmp_path):
    # Synthetic code injection payload that would create a file if evaluated.
    payload = f"(open({str(tmp_path / 'ran')!r}, 'w').name, '2016-01-01 04:54:00', 'Snow', 'Light', 0.0)"
    with pytest.raises(Exception, match="Not a saved example"):
        key_value.decode_pairs(
            spark.createDataFrame([(1.0, payload)], schemas.KEY_VALUE)
        ).collect()
    assert not (tmp_path / "ran").exists()


@pytest.mark.parametrize("sequence_file", [False, True])
def test_exported_pairs_load_as_dataset(spark, awkward_folder, tmp_path, sequence_file):
    output_path = tmp_path / "pairs"
    prepare.export_pairs(
        spark, *paths(awkward_folder, "saved_examples"), str(output_path), sequence_file
    )
    if sequence_file:
        with pytest.raises(MissingInputError, match="import-pairs"):
            archives.read_examples(spark, str(output_path))
        prepare.import_pairs(spark, str(output_path), f"{output_path}-imported")
    loaded_df = archives.read_examples(
        spark, f"{output_path}-imported" if sequence_file else str(output_path)
    )
    assert_rows_equal(
        loaded_df.drop("example_id"),
        connect_duckdb(awkward_folder).sql(EXPORT_SQL).fetchall(),
    )
    assert loaded_df.select("example_id").distinct().count() == loaded_df.count()
    assert (
        next(output_path.glob("part-*"))
        .read_bytes()
        .startswith(b"SEQ" if sequence_file else b"key,value\n")
    )


def test_read_examples_rejects_table_with_missing_columns(spark, sample_folder):
    with pytest.raises(MissingInputError, match="lacks departure_ts, type"):
        archives.read_examples(spark, *paths(sample_folder, "departures"))


def create_failing_df(spark):
    return spark.range(0, 100, 1, 4).selectExpr(
        "IF(id = 99, raise_error('stopped'), id) AS id"
    )


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table {a}"), ID_SCHEMA)
    assert not table.exists()
    table.write(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.write(create_failing_df(spark))
    assert table.read().count() == 3
    assert (
        table.write(table.read().union(table.read())).count == table.read().count() == 6
    )


def test_partition_writes_are_idempotent_and_incomplete_partitions_are_ignored(
    spark, tmp_path
):
    table = PartitionedTable(spark, str(tmp_path), ID_SCHEMA, "year")
    table.add(10, spark.range(1))
    table.add(9, spark.range(2))
    table.add(9, spark.range(50))
    with pytest.raises(Exception, match="stopped"):
        table.add(11, create_failing_df(spark))
    assert table.finished() == [9, 10]
    assert [table.read(years).count() for years in (None, [9, 11], [])] == [3, 2, 0]


def test_scratch_data_uses_checkpoint_dir_and_scope_cleans_up_only_its_own_data(
    spark, tmp_path, configure
):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    assert storage.materialize(spark.range(5), "numbers").count() == 5
    with storage.scratch_scope(spark):
        assert storage.materialize(spark.range(2), "passing").count() == 2
    assert [path.parent.name for path in tmp_path.glob("*/*/_SUCCESS")] == ["numbers"]
