"""Tests for batch job outputs, logging, input validation and restart behaviour."""

import csv
import gzip
import logging
import re
from pathlib import Path

import pytest

from groundstop import schemas
from groundstop.errors import (
    BadRecordsError,
    InvalidSetting,
    MissingInputError,
    OutputExistsError,
    TooFewRowsError,
)
from groundstop.functions.text import StationCodeRule
from groundstop.jobs import checks, datasets, forecasts, maintain, prepare, training
from groundstop.models import validation
from groundstop.models.linear import Intercept, ModelType
from groundstop.plans import matching, weather
from groundstop.queries.folder import Tables
from groundstop.sources import archives
from groundstop.sources.tables import VersionedTable
from tests import rows
from tests.support import assert_rows_equal, paths, collect_rows

ATL, JFK = (
    f"{airport}_Detailed_Statistics_Departures.csv" for airport in ("ATL", "JFK")
)


@pytest.fixture(autouse=True)
def job_logs(caplog):
    caplog.set_level(logging.INFO, "groundstop")


@pytest.fixture
def downloads(tmp_path) -> str:
    # The truncated line and the non-numeric delay are synthetic test data.
    bad_records = [
        rows.record(2)[:30],
        rows.record(3, weather_delay="n/a"),
        rows.record(4, weather_delay=""),
    ]
    atl = rows.report(
        ATL,
        [rows.record("0139", weather_delay=7), *bad_records, "", " SOURCE: a bureau"],
    )
    ignored = rows.report("ATL_Arrivals.csv", [rows.record(6)])
    return rows.write_text_files(
        tmp_path / "downloads", atl + rows.report(JFK, [rows.record(5)]) + ignored
    )


@pytest.fixture
def feed(tmp_path) -> str:
    lines = [
        rows.feed_line("W-1"),
        rows.feed_line("W-2", code="KJFK"),
        rows.feed_line("W-3", "2016-02-30 10:00:00"),
    ]
    (tmp_path / "feed.csv").write_text("\n".join([rows.FEED_HEADER, *lines]))
    return str(tmp_path / "feed.csv")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def read_csv_lines(folder: str) -> list[str]:
    return sorted(
        line
        for part in Path(folder).glob("*.csv")
        for line in part.read_text().splitlines()
    )


def list_parquet_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def stop(*_, **__):
    raise KeyboardInterrupt


def test_ingest_writes_headerless_csv_and_quarantines_bad_records(
    spark, downloads, output
):
    prepare.ingest_reports(spark, downloads, output)
    lines = read_csv_lines(f"{output}/csv")
    assert (
        lines[0]
        == "AA,01/01/2016,139.0,N1,MIA,10:00,10:05,120.0,110.0,5.0,10:20,15.0,0.0,7.0,0.0,0.0,0.0,ATL"
    )
    assert [(len(fields), fields[-1]) for fields in csv.reader(lines)] == [
        (18, "ATL"),
        (18, "ATL"),
        (18, "JFK"),
    ]
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert_rows_equal(
        quarantine_df.drop("line"), [(ATL, 10, "wrong_width"), (ATL, 11, "bad_number")]
    )
    with pytest.raises(OutputExistsError):
        prepare.ingest_reports(spark, downloads, output)


def test_clean_weather_writes_headerless_csv_and_logs_quarantine_count(
    spark, feed, output, caplog
):
    prepare.clean_weather(spark, feed, output)
    assert read_csv_lines(f"{output}/csv") == [
        rows.feed_line("W-1", code="ATL"),
        rows.feed_line("W-2", code="JF"),
    ]
    assert_rows_equal(
        spark.read.parquet(f"{output}/quarantine").drop("line"), [(4, "bad_time")]
    )
    assert "Set aside 1 malformed weather records" in caplog.text


def test_strict_mode_fails_after_writing_quarantine(spark, downloads, feed, tmp_path):
    for name, job, source in [
        ("reports", prepare.ingest_reports, downloads),
        ("weather", prepare.clean_weather, feed),
    ]:
        with pytest.raises(BadRecordsError, match="malformed"):
            job(spark, source, str(tmp_path / name), strict=True)
        assert (tmp_path / name / "quarantine" / "_SUCCESS").exists()
        assert not (tmp_path / name / "csv").exists()
    with pytest.raises(BadRecordsError, match="Found 1 malformed"):
        checks.quarantine_feed(spark, feed, str(tmp_path / "lines"), strict=True)


def test_audit_summarises_each_file_and_writes_bad_records(spark, downloads, output):
    expected = [
        (ATL, "read", 14, 1, 1, 1, 2),
        (JFK, "read", 9, 0, 0, 0, 1),
        ("ATL_Arrivals.csv", "ignored", 9, 0, 0, 0, 0),
    ]
    assert_rows_equal(checks.audit_reports(spark, downloads, output), expected)
    assert_rows_equal(
        spark.read.parquet(output).drop("line"),
        [(ATL, 10, "wrong_width"), (ATL, 11, "bad_number")],
    )


def test_validation_reports_counts_per_rule(spark, tmp_path, caplog):
    valid_rows = [rows.departure(1, "2016-01-01 10:00")]
    invalid_rows = [
        rows.departure(
            n, "2016-01-01 10:00", flight_date="TBD", delay_weather_min=2.0 - n
        )
        for n in (2, 3)
    ]
    archive = rows.write_table(tmp_path / "sound", "departures", valid_rows)
    checks.validate_departures(spark, archive, f"{tmp_path}/none", strict=True)
    assert "Broken rules: none" in caplog.text
    archive = rows.write_table(tmp_path / "broken", "departures", invalid_rows)
    with pytest.raises(BadRecordsError, match="bad_date 2, negative_label 1"):
        checks.validate_departures(spark, archive, f"{tmp_path}/three", strict=True)


def test_split_and_merged_files_have_headers(spark, sample_folder, tmp_path):
    departures, events = paths(sample_folder, "departures", "weather_events")
    prepare.split_weather(spark, events, str(tmp_path / "split"))
    prepare.merge_destinations(spark, departures, events, str(tmp_path / "merged"))
    for pattern, opener, schema, num_columns in [
        ("split/*.csv", open, schemas.SPLIT_WEATHER, 16),
        ("merged/*.csv.gz", gzip.open, schemas.MERGED_FLIGHTS, 34),
    ]:
        with opener(next(tmp_path.glob(pattern)), "rt") as part:
            header, *records = csv.reader(part)
        assert header == schema.names
        assert {len(record) for record in records} == {num_columns}


@pytest.fixture
def stormy_day(tmp_path) -> str:
    """Write archives and downloads, each with 200 flights and 12 weather events for one destination and date."""
    start_times = {f"W-{hour}": f"2016-01-01 {hour:02d}:10:00" for hour in range(12)}
    return rows.write_tables(
        tmp_path / "stormy",
        departures=[
            rows.departure(number, "2016-01-01 10:00") for number in range(200)
        ],
        weather_events=[
            rows.event(event_id, start, airport_code="MIA")
            for event_id, start in start_times.items()
        ],
        report_lines=rows.report(ATL, map(rows.record, range(200))),
        weather_feed=rows.feed(
            [
                rows.FEED_HEADER,
                *(rows.feed_line(*event, "KMIA") for event in start_times.items()),
            ]
        ),
    )


def sum_part_file_sizes(folder: Path) -> int:
    return sum(part.stat().st_size for part in folder.glob("part-*"))


def test_merge_compression_preserves_rows_and_reduces_file_size(
    spark, stormy_day, tmp_path
):
    inputs = paths(stormy_day, "departures", "weather_events")
    compressed_df = prepare.merge_destinations(spark, *inputs, f"{tmp_path}/merged")
    uncompressed_df = prepare.merge_destinations(
        spark, *inputs, f"{tmp_path}/plain", compressed=False
    )
    assert compressed_df.count() == 200 * 12
    assert_rows_equal(compressed_df, uncompressed_df)
    assert 10 * sum_part_file_sizes(tmp_path / "merged") < sum_part_file_sizes(
        tmp_path / "plain"
    )


def test_merge_prunes_columns_when_counting_daily_events(
    spark, stormy_day, tmp_path, written_plans
):
    prepare.merge_destinations(
        spark, *paths(stormy_day, "departures", "weather_events"), f"{tmp_path}/merged"
    )
    (count_plan,) = written_plans
    assert "event_id" in count_plan
    assert "county" not in count_plan


def test_forecast_downloads_compresses_both_merged_outputs(spark, stormy_day, tmp_path):
    inputs = paths(
        stormy_day, "departures", "weather_events", "report_lines", "weather_feed"
    )
    assert (
        forecasts.forecast_downloads(spark, *inputs, f"{tmp_path}/out").count()
        == 200 * 12
    )
    for name, schema in [
        ("out/training", schemas.MERGED_FLIGHTS),
        ("out/new/csv", schemas.MERGED_RECORDS),
    ]:
        parts = [
            gzip.decompress(part.read_bytes()).decode()
            for part in (tmp_path / name).glob("part-*")
        ]
        assert {part.partition("\n")[0] for part in parts} == {",".join(schema.names)}
        assert sum(part.count("\n") - 1 for part in parts) == 200 * 12
        assert 10 * sum_part_file_sizes(tmp_path / name) < sum(map(len, parts))


def test_prepared_csv_files_are_valid_matching_and_training_inputs(
    spark, downloads, feed, tmp_path
):
    prepare.ingest_reports(spark, downloads, f"{tmp_path}/departures")
    prepare.clean_weather(
        spark, feed, f"{tmp_path}/weather", strip=StationCodeRule.LEADING_K
    )
    dataset = datasets.build_dataset(
        spark,
        f"{tmp_path}/departures/csv",
        f"{tmp_path}/weather/csv",
        f"{tmp_path}/set",
    )
    matched_df = dataset.rows.select("origin_airport", "delay_weather_min", "event_id")
    assert_rows_equal(matched_df, [("ATL", 7.0, "W-1"), ("JFK", 0.0, "W-2")])
    assert_rows_equal(
        training.explore(spark, dataset.path),
        [("type", "Snow", 5, 2), ("severity", "Light", 7, 2)],
    )


def test_build_writes_to_new_folder_and_reconciles_row_counts(
    spark, awkward_folder, output, caplog
):
    inputs = paths(awkward_folder, "departures", "weather_events")
    matched = datasets.build_dataset(spark, *inputs, output)
    full = datasets.build_dataset(spark, *inputs, output, keep_unmatched=True)
    assert matched.path != full.path and re.fullmatch(
        r".*output_\d{8}T\d{12}", matched.path
    )
    assert f"Saved {matched.count} examples to {matched.path}" in caplog.text
    loaded_df = spark.read.parquet(matched.path)
    assert loaded_df.schema == schemas.MATCHED_DEPARTURES
    tables = Tables(spark, awkward_folder)
    assert_rows_equal(
        loaded_df, matching.matched_examples(tables.departures, tables.weather_events)
    )
    assert full.tallies == {
        "matched": matched.count,
        "unmatched": full.count - matched.count,
    }
    assert (
        full.count + spark.read.parquet(f"{full.path}_quarantine/departures").count()
        == tables.departures.count()
    )
    valid_count = weather.complete(tables.weather_events).count()
    assert (
        valid_count + spark.read.parquet(f"{full.path}_quarantine/events").count()
        == tables.weather_events.count()
    )


def test_failed_strict_build_writes_only_quarantine(spark, awkward_folder, tmp_path):
    inputs = paths(awkward_folder, "departures", "weather_events")
    with pytest.raises(BadRecordsError, match="unusable"):
        datasets.build_dataset(spark, *inputs, f"{tmp_path}/set", strict=True)
    assert all(path.name.endswith("_quarantine") for path in tmp_path.iterdir())


def test_restarted_pipeline_skips_completed_stages(
    spark, downloads, feed, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(matching, "matched_records", stop)
        datasets.build_from_downloads(spark, downloads, feed, output)
    monkeypatch.setattr(prepare, "ingest_reports", stop)
    monkeypatch.setattr(prepare, "clean_weather", stop)
    expected = [
        (ATL, 9, 7.0, "ATL", rows.at("2016-01-01 10:00"), "W-1", "Snow", "Light", 0.5)
    ]
    assert_rows_equal(
        datasets.build_from_downloads(spark, downloads, feed, output), expected
    )
    files_before = list_parquet_files(output)
    assert_rows_equal(
        datasets.build_from_downloads(spark, downloads, feed, output), expected
    )
    assert list_parquet_files(output) == files_before
    assert archives.read_examples(spark, f"{output}/matched").count() == 1
    quarantine_df = spark.read.parquet(f"{output}/quarantine/*/departures")
    assert_rows_equal(
        quarantine_df.select("file_name", "line_no", "reason"),
        [(ATL, 12, "missing_label")],
    )


@pytest.mark.parametrize(
    ("upsert", "delivery", "archive"),
    [
        (maintain.upsert_departures, "report_lines", "departures"),
        (maintain.upsert_weather, "weather_feed", "weather_events"),
    ],
)
def test_upsert_is_idempotent_except_for_action(
    spark, awkward_folder, output, upsert, delivery, archive
):
    updates_path, archive_path = paths(awkward_folder, delivery, archive)
    with pytest.raises(MissingInputError, match="no version yet"):
        upsert(spark, updates_path, output)
    first_df = upsert(spark, updates_path, output, archive_path)
    with pytest.raises(BadRecordsError):
        upsert(spark, updates_path, output, strict=True)
    second_df = upsert(spark, updates_path, output, archive_path)
    assert_rows_equal(
        second_df.drop("action", "departure_id"),
        first_df.drop("action", "departure_id"),
    )
    assert set(collect_rows(first_df.select("action"))) - set(
        collect_rows(second_df.select("action"))
    ) == {("inserted",)}
    assert list_parquet_files(f"{output}/_quarantine")


def test_upserted_table_is_readable_as_archive(spark, downloads, tmp_path, output):
    flights = [rows.departure(number, "2016-01-01 10:00") for number in (8, 139)]
    archive = rows.write_table(tmp_path / "archive", "departures", flights)
    maintain.upsert_departures(spark, downloads, output, archive)
    maintain.upsert_departures(spark, downloads, output)
    ids = dict(
        archives.read_departures(spark, output)
        .select("flight_number", "departure_id")
        .collect()
    )
    assert ids.pop(8) == 8
    assert (
        set(ids) == {139, 4, 5}
        and len(set(ids.values())) == 3
        and min(ids.values()) > 139
    )


def test_upsert_preserves_rows_on_id_overflow(spark, downloads, tmp_path, output):
    archive = rows.write_table(
        tmp_path / "archive",
        "departures",
        [rows.departure(2**63 - 1, "2016-01-01 10:00")],
    )
    assert maintain.upsert_departures(spark, downloads, output, archive).count() == 4


def test_backfill_resumes_and_rebuilds_individual_year_partitions(
    spark, awkward_folder, output
):
    inputs = paths(awkward_folder, "departures", "weather_events")
    tables = Tables(spark, awkward_folder)
    expected = collect_rows(
        matching.matched_examples(tables.departures, tables.weather_events)
    )
    datasets.backfill_dataset(spark, *inputs, output)

    def backfill_and_get_written_partitions(**options) -> set[str]:
        files_before = list_parquet_files(output)
        assert_rows_equal(
            datasets.backfill_dataset(spark, *inputs, output, **options), expected
        )
        assert files_before <= list_parquet_files(output)
        return {path.parts[-3] for path in list_parquet_files(output) - files_before}

    assert backfill_and_get_written_partitions() == set()
    # Delete the _SUCCESS marker to simulate an interrupted partition write.
    next(Path(output, "year=2021").glob("*/_SUCCESS")).unlink()
    assert backfill_and_get_written_partitions() == {"year=2021"}
    assert backfill_and_get_written_partitions(rebuild=[2022]) == {"year=2022"}
    assert archives.read_examples(spark, output).count() == len(expected)


def test_refresh_matches_full_rebuild_and_is_idempotent(
    spark, awkward_folder, tmp_path, output
):
    departures, events, feed = paths(
        awkward_folder, "departures", "weather_events", "weather_feed"
    )
    datasets.backfill_dataset(spark, departures, events, output)
    changes_df = datasets.refresh_dataset(spark, departures, events, feed, output)
    assert {row.change for row in changes_df.collect()} == {
        "added",
        "removed",
        "changed",
    }
    maintain.upsert_weather(spark, feed, f"{tmp_path}/weather", events)
    rebuilt = datasets.build_dataset(
        spark, departures, f"{tmp_path}/weather", f"{tmp_path}/rebuilt"
    )
    assert_rows_equal(
        datasets.backfill_dataset(spark, departures, events, output), rebuilt.rows
    )
    files_before = list_parquet_files(output)
    assert datasets.refresh_dataset(spark, departures, events, feed, output).isEmpty()
    assert list_parquet_files(output) == files_before


def test_missing_dataset_error_includes_path(spark, output):
    with pytest.raises(MissingInputError, match=f"No data set found at {output}"):
        training.explore(spark, output)


def test_training_logs_unexpected_values_and_applies_split_and_subset(
    spark, sample_folder, caplog
):
    results = training.train(
        spark, *paths(sample_folder, "saved_examples"), split=0.5, subset=0.5, seed=1
    ).collect()
    count = Tables(spark, sample_folder).saved_examples.count()
    assert (results[0].train_rows, results[0].test_rows) == pytest.approx(
        (count / 4, count / 4), rel=0.1
    )
    assert (
        "Unexpected type None" in caplog.text and "RIDGE_REG: intercept" in caplog.text
    )


def test_generated_seed_is_logged_and_reproduces_folds(spark, awkward_folder, caplog):
    (dataset_path,) = paths(awkward_folder, "saved_examples")
    options = {"model_type": "RIDGE_REG", "folds": 3, "intercept": Intercept.NONE}
    folds_df = training.cross_validate(spark, dataset_path, **options)
    seed = int(re.search(r"Using seed (\d+)", caplog.text)[1])
    assert_rows_equal(
        training.cross_validate(spark, dataset_path, seed=seed, **options).drop(
            "seconds"
        ),
        folds_df.drop("seconds"),
    )
    assert [(row.intercept, row.seconds > 0) for row in folds_df.collect()] == [
        (0.0, True)
    ] * 3
    assert "Fold 2 took" in caplog.text


def test_cross_validation_rejects_unknown_models_and_too_few_rows(spark, tmp_path):
    dataset_path = rows.write_table(
        tmp_path / "few", "saved_examples", [rows.example(n) for n in range(3)]
    )
    with pytest.raises(InvalidSetting, match="Unknown model_type 'TREE'"):
        training.cross_validate(spark, dataset_path, model_type="TREE")
    with pytest.raises(TooFewRowsError):
        training.cross_validate(spark, dataset_path)


def test_restarted_sweep_runs_only_new_configs(
    spark, awkward_folder, output, monkeypatch
):
    (dataset_path,) = paths(awkward_folder, "saved_examples")
    assert training.sweep(spark, dataset_path, output, grid=[0.1]).count() == 3
    expanded_results = collect_rows(
        training.sweep(spark, dataset_path, output, grid=[0.1, 1])
    )
    stored_df = spark.read.parquet(output).select("model_type", "reg_param", "fold")
    assert stored_df.count() == stored_df.distinct().count() == 5 * 4
    assert training.sweep(spark, dataset_path, output, grid=[1], folds=2).count() == 3
    monkeypatch.setattr(validation, "cross_validate", stop)
    assert_rows_equal(
        training.sweep(spark, dataset_path, output, grid=[0.1, 1]), expanded_results
    )


def test_match_and_fit_reuses_matches_and_saves_model_for_scoring(
    spark, awkward_folder, tmp_path, output, monkeypatch
):
    inputs = paths(awkward_folder, "departures", "weather_events")
    training.match_and_fit(spark, *inputs, output)
    monkeypatch.setattr(matching, "matched_examples", stop)
    model = training.match_and_fit(spark, *inputs, output, reg_param=1.0).first()
    scored_df = forecasts.score_examples(
        spark, f"{output}/matched", f"{output}/models", f"{tmp_path}/scored"
    )
    assert_rows_equal(
        scored_df.selectExpr("count(*)", "avg(residual * residual)"),
        [(model.examples, model.mse)],
    )


def test_fitted_models_can_be_loaded_by_name(spark, awkward_folder, tmp_path, output):
    (dataset_path,) = paths(awkward_folder, "saved_examples")
    for model in training.fit(spark, dataset_path, output).collect():
        scored_df = forecasts.score_examples(
            spark,
            dataset_path,
            output,
            f"{tmp_path}/{model.model_name}",
            model.model_name,
        )
        assert scored_df.selectExpr("avg(residual * residual)").first()[
            0
        ] == pytest.approx(model.mse)


def test_every_unexpected_value_is_reported(spark, tmp_path, output, caplog):
    examples = [rows.example(n, type=f"Kind {n}") for n in range(30)]
    dataset_path = rows.write_table(tmp_path / "set", "saved_examples", examples)
    training.train(spark, dataset_path, seed=1)
    assert caplog.text.count("Unexpected type 'Kind ") == 30
    training.train(spark, dataset_path, seed=1, report=output)
    assert_rows_equal(
        spark.read.parquet(output).select("value"),
        [(example["type"],) for example in examples],
    )


def test_malformed_lines_in_prepared_files_are_quarantined(spark, tmp_path):
    # Synthetic test data with deliberately malformed lines.
    flights = [
        f"{rows.record(1, weather_delay='1.5E1')},ATL",
        rows.record(2),
        f"{rows.record(3)},extra,ATL",
        "",
    ]
    flights += [
        f"{rows.record(4, weather_delay=label)},ATL" for label in ("NaN", "1e999")
    ] + [f"{rows.record(5)},"]
    (tmp_path / "flights.csv").write_text("\n".join(flights))
    events = [
        rows.feed_line("W-1", code="ATL"),
        rows.feed_line("W-2", "soon"),
        "W-3,Snow",
    ]
    (tmp_path / "events.csv").write_text("\n".join(events))
    inputs = f"{tmp_path}/flights.csv", f"{tmp_path}/events.csv"
    with pytest.raises(BadRecordsError, match="Found 5 malformed departures"):
        datasets.build_dataset(spark, *inputs, f"{tmp_path}/strict", strict=True)
    dataset = datasets.build_dataset(spark, *inputs, f"{tmp_path}/set")
    assert_rows_equal(
        dataset.rows.select("departure_id", "delay_weather_min", "event_id"),
        [(1, 15.0, "W-1")],
    )
    errors = {
        2: "field_count",
        3: "field_count",
        5: "bad_number",
        6: "bad_number",
        7: "missing_origin_airport",
    }
    for name, expected in {
        "departures": errors,
        "events": {2: "bad_time", 3: "field_count"},
    }.items():
        quarantine_df = spark.read.parquet(f"{dataset.path}_quarantine/lines_of_{name}")
        assert_rows_equal(quarantine_df.select("line_no", "reason"), expected.items())


def test_all_dataset_jobs_break_event_ties_by_file_order(spark, downloads, tmp_path):
    tied_events = [
        rows.feed_line(event_id, "2016-01-01 09:50:00") for event_id in ("W-9", "W-10")
    ]
    (tmp_path / "tied.csv").write_text("\n".join(tied_events))
    prepare.ingest_reports(spark, downloads, f"{tmp_path}/departures")
    prepare.clean_weather(spark, f"{tmp_path}/tied.csv", f"{tmp_path}/weather")
    prepared_paths = f"{tmp_path}/departures/csv", f"{tmp_path}/weather/csv"
    for matched_df in (
        datasets.build_from_downloads(
            spark, downloads, f"{tmp_path}/tied.csv", f"{tmp_path}/chain"
        ),
        datasets.build_dataset(spark, *prepared_paths, f"{tmp_path}/set").rows,
        datasets.backfill_dataset(spark, *prepared_paths, f"{tmp_path}/years"),
    ):
        assert_rows_equal(matched_df.select("event_id"), [("W-10",)])


def test_pipeline_reruns_when_option_or_input_changes(
    spark, downloads, feed, output, monkeypatch
):
    assert datasets.build_from_downloads(spark, downloads, feed, output).count() == 1
    monkeypatch.setattr(prepare, "ingest_reports", stop)
    assert (
        datasets.build_from_downloads(
            spark, downloads, feed, output, StationCodeRule.LEADING_K
        ).count()
        == 2
    )
    Path(feed).write_text(rows.FEED_HEADER)
    assert (
        datasets.build_from_downloads(
            spark, downloads, feed, output, StationCodeRule.LEADING_K
        ).count()
        == 0
    )


def test_sweep_reruns_when_dataset_version_or_options_change(spark, tmp_path, output):
    table = VersionedTable(spark, f"{tmp_path}/set", schemas.SAVED_EXAMPLES)
    options = {"grid": [1e9], "model_types": [ModelType.LASSO]}
    for delay in (1.0, 100.0):
        table.write(
            rows.create_df(
                spark, "saved_examples", [rows.example(n, delay) for n in range(200)]
            )
        )
        assert_rows_equal(
            training.sweep(spark, table.path, output, **options).select("mse"),
            [(delay**2,)],
        )
    assert (
        training.sweep(
            spark, table.path, output, intercept=Intercept.FREE, subset=0.5, **options
        )
        .first()
        .mse
        == 0
    )
    subset_results_df = spark.read.parquet(output).where(
        "contains(experiment, 'subset=0.5')"
    )
    assert subset_results_df.selectExpr("sum(test_rows)").first()[0] == pytest.approx(
        100, abs=25
    )
