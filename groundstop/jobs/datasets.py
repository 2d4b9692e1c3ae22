"""Jobs that build and refresh the training dataset of departures matched with weather."""

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop import schemas, storage
from groundstop.functions.text import StationCodeRule
from groundstop.jobs import prepare
from groundstop.jobs.steps import run_with_checks, quarantine, stage
from groundstop.plans import matching, quality, revisions
from groundstop.plans.departures import filter_by_years, labelled, departs_in_years
from groundstop.plans.weather import complete, starts_in_years
from groundstop.session import run_concurrently
from groundstop.sources import archives
from groundstop.sources.files import Written, read_parquet, write_parquet
from groundstop.sources.records import select_valid
from groundstop.sources.tables import PartitionedTable, fingerprint
from groundstop.sources.weather_feed import feed_records, read_feed_lines
from groundstop.storage import materialize

log = logging.getLogger(__name__)


def _build_quarantine_tasks(
    departures: DataFrame, events: DataFrame, folder: str, strict: bool
) -> list[partial]:
    invalid_dfs = {
        "departures": quality.find_invalid_departures(departures),
        "events": quality.find_invalid_events(events),
    }
    return [
        partial(quarantine, df, f"{folder}/{name}", f"unusable {name}", strict)
        for name, df in invalid_dfs.items()
    ]


def build_dataset(
    spark: SparkSession,
    departures: str,
    events: str,
    output: str,
    keep_unmatched: bool = False,
    window_min: int = matching.WINDOW_MIN,
    same_year: bool = True,
    strict: bool = False,
) -> Written:
    """Join each departure to its nearest weather event and write the training dataset.

    Writes to a new directory: ``output`` suffixed with the UTC run timestamp. Malformed CSV lines and rows without
    a valid time or number go to a sibling ``_quarantine`` directory; with ``strict`` they also fail the run. With
    ``keep_unmatched``, departures with no nearby event are kept, with type and severity set to "None".
    """
    path = f"{output.rstrip('/')}_{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    checks = []

    def add_quarantine_task(lines_df: DataFrame, name: str) -> None:
        checks.append(
            partial(
                quarantine,
                lines_df,
                f"{path}_quarantine/lines_of_{name}",
                f"malformed {name}",
                strict,
            )
        )

    departures_df, events_df = archives.read_archives(
        spark, departures, events, add_quarantine_task
    )
    screened_df = materialize(
        quality.select_invalid_or_sampled_departures(departures_df), "screened"
    )
    examples_df = matching.matched_examples(
        departures_df, events_df, keep_unmatched, window_min, same_year, screened_df
    )
    write_examples = partial(
        write_parquet,
        examples_df,
        path,
        matched=F.isnotnull("event_id"),
        unmatched=F.isnull("event_id"),
    )
    written = run_with_checks(
        spark,
        checks
        + _build_quarantine_tasks(screened_df, events_df, f"{path}_quarantine", strict),
        write_examples,
        strict,
    )
    log.info("Saved %d examples to %s: %s", written.count, path, written.tallies)
    return written


def build_from_downloads(
    spark: SparkSession,
    reports: str,
    feed: str,
    output: str,
    strip: StationCodeRule = StationCodeRule.EVERY_K,
) -> DataFrame:
    """Build the training dataset from downloaded reports and the raw weather feed in one resumable run.

    Stages write to ``departures``, ``weather``, ``quarantine`` and ``matched`` under ``output``.
    Rerunning with the same ``output`` skips stages that already completed with the same inputs and options.
    """

    def run_prepare_stage(name: str, job: Callable, input_path: str, **options) -> str:
        run_job = partial(job, spark, input_path, **options)
        return stage(
            spark, f"{output}/{name}", run_job, fingerprint(spark, input_path), options
        )

    departures_path, weather_path = run_concurrently(
        spark,
        partial(run_prepare_stage, "departures", prepare.ingest_reports, reports),
        partial(run_prepare_stage, "weather", prepare.clean_weather, feed, strip=strip),
    )
    departures_df = select_valid(
        read_parquet(spark, f"{departures_path}/parsed", schemas.PARSED_REPORTS)
    )
    events_df = select_valid(
        read_parquet(spark, f"{weather_path}/parsed", schemas.PARSED_FEED)
    )

    def write_matches(folder: str) -> None:
        written = write_parquet(
            matching.matched_records(departures_df, events_df), folder
        )
        log.info("Saved %d examples to %s", written.count, folder)

    def quarantine_invalid(folder: str) -> None:
        run_concurrently(
            spark,
            *_build_quarantine_tasks(departures_df, events_df, folder, strict=False),
        )

    matched_path, _ = run_concurrently(
        spark,
        partial(
            stage,
            spark,
            f"{output}/matched",
            write_matches,
            departures_path,
            weather_path,
        ),
        partial(
            stage,
            spark,
            f"{output}/quarantine",
            quarantine_invalid,
            departures_path,
            weather_path,
        ),
    )
    return read_parquet(spark, matched_path, schemas.MATCHED_RECORDS)


def _get_year_partitioned_table(spark: SparkSession, table: str) -> PartitionedTable:
    return PartitionedTable(spark, table, schemas.MATCHED_DEPARTURES, "year")


def _collect_years(rows: DataFrame, time: str) -> set[int]:
    return {year for (year,) in rows.select(F.year(time)).dropna().distinct().collect()}


def _stage_by_year(rows: DataFrame, time: str) -> dict[int, DataFrame]:
    """Write ``rows`` partitioned by year in one pass, so that processing a year scans only its own partition."""
    spark = rows.sparkSession
    staging_path = storage.scratch_path(rows.sparkSession, "years")
    rows.withColumn("year", F.year(time)).write.partitionBy("year").parquet(
        staging_path
    )
    partition_dirs = storage.find(spark, staging_path, "year=*")
    return {
        int(name.removeprefix("year=")): read_parquet(
            spark, f"{staging_path}/{name}", rows.schema
        )
        for name in partition_dirs
    }


def backfill_dataset(
    spark: SparkSession,
    departures: str,
    events: str,
    table: str,
    rebuild: Sequence[int] = (),
) -> DataFrame:
    """Backfill the training dataset year by year, so that an interrupted run can resume.

    Matches never cross a year boundary, so each year is a partition of ``table`` with its own completion marker.
    A run builds the incomplete years and those in ``rebuild``, scanning each archive once. Returns the full table.
    """
    departures_df, events_df = archives.read_archives(spark, departures, events)
    target_table = _get_year_partitioned_table(spark, table)
    completed_years = set(target_table.finished()) - set(rebuild)
    departures_df = labelled(
        departures_df.where(~departs_in_years(completed_years))
    ).select("departure_id", *matching.DEPARTURE_FIELDS)
    events_df = matching.select_match_columns(
        complete(events_df.where(~starts_in_years(completed_years)))
    )
    staging_tasks = partial(_stage_by_year, departures_df, "departure_ts"), partial(
        _stage_by_year, events_df, "start_utc"
    )

    def build_partition(year: int) -> None:
        timeline = matching.nearest_events(events_by_year.get(year, events_df.limit(0)))
        matches_df = matching.attach(
            departures_by_year.get(year, departures_df.limit(0)), timeline, how="inner"
        )
        written = target_table.partition(year).write(matching.to_examples(matches_df))
        log.info("Saved %d examples of %d to %s", written.count, year, written.path)

    with storage.scratch_scope(spark):
        departures_by_year, events_by_year = run_concurrently(spark, *staging_tasks)
        run_concurrently(
            spark,
            *[
                partial(build_partition, year)
                for year in sorted(
                    departures_by_year.keys() & events_by_year.keys() | set(rebuild)
                )
            ],
        )
    return target_table.read()


def refresh_dataset(
    spark: SparkSession,
    departures: str,
    events: str,
    feed: str,
    table: str,
    strip: StationCodeRule = StationCodeRule.EVERY_K,
) -> DataFrame:
    """Refresh the dataset in ``table`` with late-arriving and revised weather events from a raw ``feed``.

    ``departures`` and ``events`` are the table's source archives; missing years are backfilled from them first.
    Only the years affected by the feed are compared, and only changed partitions are rewritten. A rerun or
    resumed refresh applies only the outstanding changes. Returns the changes.
    """
    departures_df, events_df = archives.read_archives(spark, departures, events)
    target_table = _get_year_partitioned_table(spark, table)
    latest_df = revisions.get_latest_updates(
        feed_records(read_feed_lines(spark, feed), strip)
    )
    updates_df, _ = run_concurrently(
        spark,
        partial(materialize, latest_df, "delivery"),
        partial(backfill_dataset, spark, departures, events, table),
    )
    changed_events_df = revisions.get_old_and_new_events(events_df, updates_df)
    affected_years = _collect_years(changed_events_df, "start_utc")
    current_events_df = revisions.revised(events_df, updates_df).where(
        starts_in_years(affected_years)
    )
    changes_df = revisions.compute_match_changes(
        target_table.read(affected_years),
        filter_by_years(departures_df, affected_years),
        current_events_df,
        changed_events_df,
    )
    changes_df = materialize(changes_df, "changes")

    def rewrite_partition(year: int) -> None:
        year_changes_df = changes_df.where(F.year("departure_ts") == year)
        written = target_table.partition(year).write(
            revisions.apply_changes(target_table.read([year]), year_changes_df)
        )
        log.info(
            "Saved %d refreshed examples of %d to %s", written.count, year, written.path
        )

    run_concurrently(
        spark,
        *[
            partial(rewrite_partition, year)
            for year in sorted(_collect_years(changes_df, "departure_ts"))
        ],
    )
    return changes_df.drop(*matching.DEPARTURE_FIELDS)
