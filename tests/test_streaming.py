"""Streaming jobs match the batch results for any micro-batch split, including after failures and replays."""

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import count
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from groundstop import schemas, storage
from groundstop.jobs import training
from groundstop.queries import archives_sql, quality_sql, streams_sql
from groundstop.sources import archives
from groundstop.sources.tables import resolve_data_folders
from groundstop.streaming import ingest, matches, models, summaries
from groundstop.streaming.tables import WeeklyPartitionedTable
from tests import awkward, brute, rows
from tests.support import assert_matches_sql, assert_rows_equal, connect_duckdb, paths

NUM_BATCHES = 5


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def roughly(tmp_path, monkeypatch):
    """Run a streaming job over five input batches, injecting one failure before a commit and one between commits."""
    original_commit = storage.touch

    def make_failing_commit(after_commits: int) -> Callable:
        call_counter = count(1)

        def failing_commit(spark: SparkSession, marker: str) -> None:
            if after_commits:
                original_commit(spark, marker)
            if next(call_counter) >= after_commits:
                raise RuntimeError("crash")

        return failing_commit

    def run_with_failures(
        write_batch: Callable[[int], None], job: Callable[[], DataFrame]
    ) -> DataFrame:
        write_batch(0)
        job()
        for batch_index in range(1, NUM_BATCHES):
            write_batch(batch_index)
        for after_commits in (0, 1):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="crash"
            ):
                patch.setattr(storage, "touch", make_failing_commit(after_commits))
                job()
        job()
        return job()

    return run_with_failures


def stored(spark, path: str) -> DataFrame:
    """Read a table from its path the way a downstream job would."""
    return spark.read.parquet(*resolve_data_folders(spark, path))


def make_shuffled_batch_writer(
    folder: Path, *table_names: str
) -> Callable[[int], None]:
    """Return a function that writes one input batch of shuffled rows from the edge-case tables."""
    tables = awkward.tables(seed=1)

    def write_batch(batch_index: int) -> None:
        for name in table_names:
            shuffled = Random(7).sample(tables[name], len(tables[name]))
            rows.write_table(
                folder / name / f"{batch_index}.parquet",
                name,
                shuffled[batch_index::NUM_BATCHES],
            )

    return write_batch


def test_reports_are_appended_exactly_once(
    spark, sample_folder, tmp_path, output, roughly
):
    lines = (
        connect_duckdb(sample_folder).sql("FROM report_lines").df().to_dict("records")
    )
    file_names = sorted({line["file_name"] for line in lines})

    def write_batch(batch_index: int) -> None:
        batch_files = file_names[batch_index::NUM_BATCHES]
        rows.write_text_files(
            tmp_path / "in",
            [line for line in lines if line["file_name"] in batch_files],
        )

    departures = roughly(
        write_batch,
        lambda: ingest.ingest_reports(
            spark, f"{tmp_path}/in", output, files_per_batch=15
        ),
    )
    assert_matches_sql(departures, archives_sql.INGEST_DEPARTURE_REPORTS, sample_folder)
    malformed_sql = (
        f"SELECT sum(wrong_width + bad_numbers) FROM ({quality_sql.AUDIT_REPORT_FILES})"
    )
    assert [(spark.read.parquet(f"{output}/quarantine").count(),)] == connect_duckdb(
        sample_folder
    ).sql(malformed_sql).fetchall()


def test_weather_upsert(spark, awkward_folder, tmp_path, output, roughly):
    events = roughly(
        make_shuffled_batch_writer(tmp_path, "weather_feed"),
        lambda: ingest.upsert_weather(
            spark, f"{tmp_path}/weather_feed", output, files_per_batch=1
        ),
    )
    columns = (
        connect_duckdb(awkward_folder).sql(streams_sql.STREAM_WEATHER_UPSERT).columns
    )
    assert_matches_sql(
        events.select(*columns), streams_sql.STREAM_WEATHER_UPSERT, awkward_folder
    )
    assert_rows_equal(
        archives.read_weather_events(spark, f"{output}/events"),
        events.select(schemas.WEATHER_EVENTS.names),
    )
    quarantined = spark.read.parquet(f"{output}/quarantine").drop("batch", "version")
    assert_matches_sql(
        quarantined, quality_sql.QUARANTINE_WEATHER_LINES, awkward_folder
    )


def test_nearest_match(spark, awkward_folder, tmp_path, output, roughly):
    inputs = f"{tmp_path}/departures", f"{tmp_path}/weather_events"
    matched = roughly(
        make_shuffled_batch_writer(tmp_path, "departures", "weather_events"),
        lambda: matches.match_nearest(spark, *inputs, output, files_per_batch=1),
    )
    assert_matches_sql(matched, streams_sql.STREAM_NEAREST_MATCH, awkward_folder)
    assert_rows_equal(
        archives.read_examples(spark, f"{output}/matches"), matched.drop("event_id")
    )
    assert (
        sum(
            training.train(spark, f"{output}/matches")
            .select("train_rows", "test_rows")
            .first()
        )
        == matched.count()
    )


def test_late_event_replaces_match_only_if_nearer(spark, tmp_path, output):
    rows.write_table(
        tmp_path / "departures" / "0.parquet",
        "departures",
        [rows.departure(1, "2016-05-01 00:05")],
    )
    start_times = {
        "far": "2016-05-01 00:50",
        "near": "2016-04-30 23:55",
        "between": "2016-05-01 00:30",
    }
    for (event_id, start), expected_id in zip(
        start_times.items(), ["far", "near", "near"], strict=True
    ):
        rows.write_table(
            tmp_path / "events" / f"{event_id}.parquet",
            "weather_events",
            [rows.event(event_id, start)],
        )
        matched = matches.match_nearest(
            spark, f"{tmp_path}/departures", f"{tmp_path}/events", output
        )
        assert_rows_equal(
            matched.select("departure_id", "event_id"), [(1, expected_id)]
        )


def test_alerts(spark, awkward_folder, tmp_path, output, roughly):
    static_paths = paths(awkward_folder, "weather_events", "stored_models")
    alerts = roughly(
        make_shuffled_batch_writer(tmp_path, "departures"),
        lambda: matches.raise_alerts(
            spark, f"{tmp_path}/departures", *static_paths, output, files_per_batch=2
        ),
    )
    assert_matches_sql(alerts, streams_sql.STREAM_DELAY_ALERTS, awkward_folder)


def test_hourly_delays(spark, awkward_folder, tmp_path, output, roughly):
    hourly_delays = roughly(
        make_shuffled_batch_writer(tmp_path, "departures"),
        lambda: summaries.hourly_delays(
            spark, f"{tmp_path}/departures", output, files_per_batch=1
        ),
    )
    assert_matches_sql(
        hourly_delays, streams_sql.STREAM_HOURLY_AIRPORT_DELAY, awkward_folder
    )
    assert_rows_equal(stored(spark, f"{output}/hours"), hourly_delays)


def test_polling_ingests_files_until_stream_is_stopped(spark, tmp_path, output):
    def write_batch(batch_index: int) -> None:
        # Write outside the input folder, then rename, so the file appears atomically.
        staging_path = rows.write_table(
            tmp_path / "next",
            "departures",
            [rows.departure(batch_index, "2016-05-01 10:15")],
        )
        Path(staging_path).rename(tmp_path / "in" / f"{batch_index}.parquet")

    (tmp_path / "in").mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            summaries.hourly_delays, spark, f"{tmp_path}/in", output, poll_seconds=1
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                for batch_index in range(2):
                    write_batch(batch_index)
                    while (
                        query.isActive
                        and sum(p.numInputRows for p in query.recentProgress)
                        <= batch_index
                    ):
                        time.sleep(0.1)
            finally:
                query.stop()
        assert_rows_equal(
            future.result().select("hour_start", "departures"),
            [(rows.at("2016-05-01 10:00"), 2)],
        )


def test_storm_sessions(spark, awkward_folder, tmp_path, output, roughly):
    sessions = roughly(
        make_shuffled_batch_writer(tmp_path, "weather_events"),
        lambda: summaries.storm_sessions(
            spark, f"{tmp_path}/weather_events", output, files_per_batch=1
        ),
    )
    assert_matches_sql(sessions, streams_sql.STREAM_STORM_SESSIONS, awkward_folder)
    assert_rows_equal(stored(spark, f"{output}/sessions"), sessions)


def test_late_event_merges_sessions_that_started_weeks_apart(spark, tmp_path, output):
    start_times = [rows.at("2016-05-01") + timedelta(hours=n) for n in range(600)]
    events = [rows.event(str(start), start, severity="Heavy") for start in start_times]
    for batch_index, (batch, session_sizes) in enumerate(
        [(events[:550] + events[551:], [550, 49]), (events[549:552], [600])]
    ):
        rows.write_table(
            tmp_path / "in" / f"{batch_index}.parquet", "weather_events", batch
        )
        summaries.storm_sessions(spark, f"{tmp_path}/in", output)
        assert_rows_equal(
            stored(spark, f"{output}/sessions").select("events"), zip(session_sizes)
        )


def test_model_error(spark, awkward_folder, tmp_path, output, roughly):
    (models_path,) = paths(awkward_folder, "stored_models")
    monthly_errors = roughly(
        make_shuffled_batch_writer(tmp_path, "saved_examples"),
        lambda: models.monitor_error(
            spark, f"{tmp_path}/saved_examples", models_path, output, files_per_batch=2
        ),
    )
    assert_matches_sql(monthly_errors, streams_sql.STREAM_MODEL_ERROR, awkward_folder)


def test_refit_publishes_after_each_batch_and_counts_examples_once(
    spark, awkward_folder, tmp_path, output, roughly
):
    (model,) = roughly(
        make_shuffled_batch_writer(tmp_path, "saved_examples"),
        lambda: models.refit(
            spark, f"{tmp_path}/saved_examples", output, files_per_batch=1
        ),
    ).collect()
    data = brute.load(awkward_folder)
    assert (model.model_name, model.examples) == ("current", len(data.y))
    assert brute.coefficients(model) == pytest.approx(brute.ridge(data))
    assert (
        spark.read.parquet(f"{output}/models").select("examples").distinct().count()
        == NUM_BATCHES
    )


def test_builds_dataset_from_downloads(
    spark, awkward_folder, tmp_path, output, roughly
):
    conn = connect_duckdb(awkward_folder)
    lines = conn.sql("FROM report_lines").df().to_dict("records")
    file_names = sorted({line["file_name"] for line in lines})
    feed = [
        f"{line}\n"
        for (line,) in conn.sql(
            "SELECT line FROM weather_feed ORDER BY line_no"
        ).fetchall()
    ]
    (tmp_path / "feed").mkdir()

    def write_batch(batch_index: int) -> None:
        batch_files = file_names[batch_index::NUM_BATCHES]
        rows.write_text_files(
            tmp_path / "reports",
            [line for line in lines if line["file_name"] in batch_files],
        )
        feed_chunk = feed[
            len(feed)
            * batch_index
            // NUM_BATCHES : len(feed)
            * (batch_index + 1)
            // NUM_BATCHES
        ]
        (tmp_path / "feed" / f"{batch_index}.csv").write_text("".join(feed_chunk))

    inputs = f"{tmp_path}/reports", f"{tmp_path}/feed"
    matched = roughly(
        write_batch, lambda: matches.match_downloads(spark, *inputs, output)
    )
    assert_matches_sql(matched, streams_sql.STREAM_DOWNLOADS_TO_DATASET, awkward_folder)
    assert (
        archives.read_examples(spark, f"{output}/matches").count()
        == matched.count()
        > 0
    )
    malformed = conn.sql(
        f"SELECT reason, line FROM ({quality_sql.QUARANTINE_WEATHER_LINES})"
    ).fetchall()
    assert_rows_equal(
        stored(spark, f"{output}/quarantine/weather").drop("line_no"), malformed
    )


def test_update_moves_event_to_another_week_and_retracts_its_match(
    spark, tmp_path, output
):
    flights = [rows.record(1, "2016-01-01 10:00"), rows.record(2, "2016-03-01 10:00")]
    reports = rows.write_text_files(
        tmp_path / "reports", rows.report("ATL_Detailed_Statistics_Departures", flights)
    )
    (tmp_path / "feed").mkdir()
    for batch_index, (day, line_numbers) in enumerate(
        {"2016-01-01": [9], "2016-03-01": [10], "2016-06-01": []}.items()
    ):
        (tmp_path / "feed" / f"{batch_index}.csv").write_text(
            rows.feed_line("W-1", f"{day} 10:10:00")
        )
        assert_rows_equal(
            matches.match_downloads(spark, reports, f"{tmp_path}/feed", output).select(
                "line_no"
            ),
            zip(line_numbers),
        )
        assert archives.read_examples(spark, f"{output}/matches").count() == len(
            line_numbers
        )


def test_append_rewrites_only_affected_partitions_and_is_idempotent(spark, output):
    table = WeeklyPartitionedTable(
        spark, output, schemas.SAVED_EXAMPLES, "departure_ts"
    )

    def append_and_count_partitions(batch_id: int, *days: str) -> int:
        existing_paths = set(Path(output).glob("*/*"))
        records = [rows.example(batch_id, departure_ts=rows.at(day)) for day in days]
        table.append(batch_id, rows.create_df(spark, "saved_examples", records))
        return len(set(Path(output).glob("*/*")) - existing_paths)

    assert append_and_count_partitions(0, "1969-12-31", "2016-01-01", "2016-02-01") == 3
    assert [
        append_and_count_partitions(1, "2016-02-02"),
        append_and_count_partitions(1, "2016-02-02"),
    ] == [1, 0]
    assert [
        table.read().count(),
        table.read(before=1).count(),
        stored(spark, output).count(),
    ] == [4, 3, 4]
