"""Streaming ingestion of raw departure reports and weather records.

Files must appear atomically, for example through a rename. An input folder may contain raw text files or Parquet
files of numbered lines; an empty folder is treated as text.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop import schemas, storage
from groundstop.functions.text import StationCodeRule
from groundstop.operators.joins import join_lookup
from groundstop.operators.latest import latest_per_key
from groundstop.sources.lines import with_block_metadata, with_line_numbers
from groundstop.sources.records import select_valid, select_malformed
from groundstop.sources.reports import REPORT_FILE_GLOB, to_report_lines, parse_reports
from groundstop.sources.tables import PartitionedTable
from groundstop.sources.weather_feed import parse_feed
from groundstop.storage import FileFormat, materialize
from groundstop.streaming.runner import (
    MAX_FILES_PER_TRIGGER,
    run_batches,
    read_file_stream,
)
from groundstop.streaming.tables import WeeklyPartitionedTable, weeks_near

_TEXT_LINES = schemas.schema(value=schemas.TEXT)
_VERSIONED_EVENTS = schemas.combine(
    schemas.FEED_RECORDS, schemas.schema(versions=schemas.LONG)
)


@dataclass(frozen=True)
class _DownloadSource:
    """Base class for file sources that write each batch's malformed records to the ``quarantine`` table."""

    spark: SparkSession
    folder: str
    quarantine: str

    @cached_property
    def _is_text(self) -> bool:
        storage.require_input(self.spark, self.folder, "folder to watch")
        return storage.file_format(self.spark, self.folder) is not FileFormat.PARQUET

    def _sort_out(self, parsed_df: DataFrame, batch_id: int) -> DataFrame:
        staged_df = materialize(parsed_df, "parsed")
        PartitionedTable(
            self.spark, self.quarantine, select_malformed(staged_df).schema, "batch"
        ).add(batch_id, select_malformed(staged_df))
        return select_valid(staged_df)


class ReportSource(_DownloadSource):
    def stream(self, files_per_batch: int) -> DataFrame:
        """Stream report lines. All available Parquet files form one batch, since a report may span several."""
        if not self._is_text:
            return read_file_stream(
                self.spark, self.folder, schemas.REPORT_LINES, files_per_batch=None
            )
        lines_df = read_file_stream(
            self.spark,
            self.folder,
            _TEXT_LINES,
            files_per_batch,
            "text",
            pathGlobFilter=REPORT_FILE_GLOB,
        )
        return with_block_metadata(lines_df)

    def records(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Parse a batch, quarantine its malformed records and return the valid ones."""
        return self._sort_out(
            parse_reports(to_report_lines(batch_df) if self._is_text else batch_df),
            batch_id,
        )


@dataclass(frozen=True)
class FeedSource(_DownloadSource):
    """Weather feed source that maintains an ``events`` table under ``state``.

    The table holds the record with the highest line number for each event ID. Text files are consecutive chunks of
    the feed, so line numbers continue across batches and follow file name order within a batch.
    """

    state: str
    strip: StationCodeRule

    @property
    def events(self) -> WeeklyPartitionedTable:
        return WeeklyPartitionedTable(
            self.spark, f"{self.state}/events", _VERSIONED_EVENTS, "start_utc"
        )

    def stream(self, files_per_batch: int) -> DataFrame:
        if not self._is_text:
            return read_file_stream(
                self.spark, self.folder, schemas.FEED_LINES, files_per_batch
            )
        return with_block_metadata(
            read_file_stream(
                self.spark, self.folder, _TEXT_LINES, files_per_batch, "text"
            )
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch into ``events`` and return the IDs and start times of its events and their prior versions.

        A revision may move an event to another weekly partition, so stored versions are located by scanning
        ``event_id`` and ``start_utc`` across the whole table.
        """
        updates_df = self._sort_out(
            parse_feed(self._numbered(batch_df, batch_id), self.strip), batch_id
        )
        existing_df = self.events.read(before=batch_id).select("event_id", "start_utc")
        matched_df = join_lookup(
            existing_df,
            updates_df.select("event_id").distinct(),
            ["event_id"],
            [],
            "left_semi",
        )
        affected_df = materialize(
            matched_df.union(updates_df.select("event_id", "start_utc")), "moved"
        )
        affected_weeks = weeks_near(affected_df, "start_utc")
        versions_df = self.events.read(affected_weeks, before=batch_id).unionByName(
            updates_df.withColumn("versions", F.lit(1))
        )
        self.events.replace(
            batch_id,
            affected_weeks,
            latest_per_key(
                versions_df, ["event_id"], "line_no", versions=F.sum("versions")
            ),
        )
        return affected_df

    def _numbered(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        if not self._is_text:
            return batch_df
        offsets_table = PartitionedTable(
            self.spark, f"{self.state}/last_lines", schemas.FEED_POSITION, "batch"
        )
        offset = offsets_table.read([batch_id - 1]).first()[0] if batch_id else 0
        lines_df = with_line_numbers(batch_df, "at", per_file=False).selectExpr(
            f"at + {offset} AS line_no", "value AS line"
        )
        offsets_table.add(
            batch_id, lines_df.selectExpr(f"count(*) + {offset} AS line_no")
        )
        return lines_df


def ingest_reports(
    spark: SparkSession,
    reports: str,
    output: str,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Watch a download folder and append the records of each new report exactly once.

    Writes valid records to ``departures`` and malformed ones to ``quarantine``, both under ``output``.
    Returns the departures table.
    """
    source = ReportSource(spark, reports, f"{output}/quarantine")
    departures_table = PartitionedTable(
        spark, f"{output}/departures", schemas.REPORT_RECORDS, "batch"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        departures_table.add(batch_id, source.records(batch_df, batch_id))

    run_batches(source.stream(files_per_batch), process_batch, output, poll_seconds)
    return departures_table.read()


def upsert_weather(
    spark: SparkSession,
    feed: str,
    output: str,
    strip: StationCodeRule = StationCodeRule.EVERY_K,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert the latest version of each weather event as raw feed files arrive.

    The record with the highest line number is kept, regardless of arrival order. Writes the table to ``events``
    and malformed records to ``quarantine``, both under ``output``. Returns the events table.
    """
    source = FeedSource(spark, feed, f"{output}/quarantine", output, strip)
    run_batches(source.stream(files_per_batch), source.absorb, output, poll_seconds)
    return source.events.read()
