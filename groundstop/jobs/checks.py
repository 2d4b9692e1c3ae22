"""Data quality jobs that validate downloads and archives and write out the violations."""

import logging

from pyspark.sql import DataFrame, SparkSession

from groundstop import storage
from groundstop.errors import BadRecordsError
from groundstop.jobs.steps import quarantine
from groundstop.plans import downloads, quality
from groundstop.sources import archives
from groundstop.sources.files import write_parquet
from groundstop.sources.records import select_malformed
from groundstop.sources.reports import read_report_lines
from groundstop.sources.weather_feed import parse_feed, read_feed_lines

log = logging.getLogger(__name__)


def audit_reports(spark: SparkSession, reports: str, output: str) -> DataFrame:
    """Audit every file and line in a download directory, and write the rejected lines to ``output``."""
    storage.require_new_output(spark, output)
    lines_df = read_report_lines(spark, reports, other_files=True)
    outcomes_df = storage.materialize(
        downloads.summarize_line_outcomes(lines_df), "outcomes"
    )
    quarantine(
        select_malformed(outcomes_df.where("reason != 'footer'")),
        output,
        "malformed departure records",
    )
    return downloads.audit_files(lines_df, outcomes_df)


def quarantine_feed(
    spark: SparkSession, feed: str, output: str, strict: bool = False
) -> DataFrame:
    """Write malformed lines from the raw weather feed to ``output``. With ``strict``, fail if any are found."""
    storage.require_new_output(spark, output)
    malformed_df = select_malformed(parse_feed(read_feed_lines(spark, feed)))
    return quarantine(malformed_df, output, "malformed weather records", strict).rows


def _report_violations(
    violations_df: DataFrame, output: str, strict: bool
) -> DataFrame:
    storage.require_new_output(violations_df.sparkSession, output)
    written = write_parquet(violations_df, output)
    rule_counts = ", ".join(
        f"{rule} {count:,}"
        for rule, count in sorted(written.rows.groupBy("rule").count().collect())
    )
    summary = f"Broken rules: {rule_counts or 'none'}; the rows are listed in {output}"
    if strict and written.count:
        raise BadRecordsError(summary)
    log.info(summary)
    return written.rows


def validate_departures(
    spark: SparkSession, departures: str, output: str, strict: bool = False
) -> DataFrame:
    """Report departures with an invalid date, time or label, with counts per rule. With ``strict``, fail on any."""
    violations_df = quality.find_departure_violations(
        archives.read_departures(spark, departures)
    )
    return _report_violations(violations_df, output, strict)


def validate_weather(
    spark: SparkSession, events: str, output: str, strict: bool = False
) -> DataFrame:
    """Report incomplete, invalid and duplicate events, with counts per rule. With ``strict``, fail on any."""
    violations_df = quality.find_event_violations(
        archives.read_weather_events(spark, events)
    )
    return _report_violations(violations_df, output, strict)
