"""Data quality checks for new downloads before they are loaded into the archives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.functions.numbers import floor_div, zero_if_null, total
from groundstop.functions.text import StationCodeRule, airport_code
from groundstop.operators.joins import join_in_tiles, join_lookup
from groundstop.plans.departures import filter_valid_dates, labelled
from groundstop.plans.matching import attach, nearest_starts
from groundstop.sources.reports import (
    HEADER_LINE,
    classify_report_lines,
    is_report,
    report_records,
)
from groundstop.sources.weather_feed import feed_records
from groundstop.storage import materialize

_PERIOD_BUCKET_DAYS = 7
_FILES_PER_TILE = 250


def summarize_line_outcomes(report_lines: DataFrame) -> DataFrame:
    """Summarize the lines after each header: one row per malformed line, the rest aggregated into a ``count``."""
    is_malformed = F.col("reason") != "footer"
    return (
        classify_report_lines(report_lines)
        .groupBy(
            "file_name",
            F.when(is_malformed, F.col("line_no")).alias("line_no"),
            "reason",
            F.when(is_malformed, F.col("line")).alias("line"),
        )
        .count()
    )


def audit_files(report_lines: DataFrame, line_outcomes: DataFrame) -> DataFrame:
    """Return each file's status (ignored, no_header or read) and its line counts by outcome."""
    has_header = F.bool_or(F.col("line_no") == HEADER_LINE)
    status = (
        F.when(~is_report(), "ignored").when(has_header, "read").otherwise("no_header")
    )
    files = report_lines.groupBy("file_name").agg(
        status.alias("status"), F.count("*").alias("lines")
    )
    reason_by_column = {
        "footers": "footer",
        "wrong_width": "wrong_width",
        "bad_numbers": "bad_number",
        "records": None,
    }
    reason, count = F.col("reason"), F.col("count")
    outcome_counts = line_outcomes.groupBy("file_name").agg(
        *[
            total(F.when(reason.eqNullSafe(value), count)).alias(name)
            for name, value in reason_by_column.items()
        ]
    )
    return files.join(outcome_counts, "file_name", "left").fillna(
        0, list(reason_by_column)
    )


def _find_overlapping_pairs(periods: DataFrame) -> DataFrame:
    """Find pairs of overlapping periods with a range join bucketed by week.

    One period of each pair starts inside the other, so only its start week needs to be joined.
    """
    join_keys = ["origin_airport", "carrier_code"]
    first_week, last_week = (
        floor_div(F.unix_date(day), _PERIOD_BUCKET_DAYS) for day in ("first", "last")
    )
    period = F.struct("first", "file_name", "last")
    by_week = periods.select(
        *join_keys,
        F.explode(F.sequence(first_week, last_week)).alias("week"),
        period.alias("a")
    )
    by_start_week = periods.select(
        *join_keys, first_week.alias("week"), period.alias("b")
    )
    return (
        join_in_tiles(
            by_week, by_start_week, [*join_keys, "week"], ["a"], ["b"], _FILES_PER_TILE
        )
        .where("a < b AND b.first <= a.last")
        .selectExpr(
            "least(a.file_name, b.file_name) AS file_a",
            "greatest(a.file_name, b.file_name) AS file_b",
            "carrier_code",
            "origin_airport",
            "b.first AS overlap_from",
            "least(a.last, b.last) AS overlap_to",
        )
    )


def _count_shared_flights(flight_files: DataFrame) -> DataFrame:
    """Count the flights shared by each pair of files. Every pair generated here overlaps, so it appears in the result.

    Flights listed in the same set of files are grouped by a 128-bit checksum of the file names. Each group has one
    representative flight, so files are paired once per group and a flight's files are never collected into one row.
    """
    file_set_hash = F.struct(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "file_name")) for seed in range(2)]
    )
    groups = (
        flight_files.groupBy("flight")
        .agg(file_set_hash.alias("files"), F.count("*").alias("listed"))
        .where("listed > 1")
        .groupBy("files", "flight.carrier_code")
        .agg(F.min("flight").alias("flight"), F.count("*").alias("flights"))
    )
    group_files = join_lookup(flight_files, groups, ["flight"], ["file_name"]).drop(
        "flight"
    )
    left = materialize(group_files.withColumnRenamed("file_name", "file_a"), "members")
    right = left.selectExpr("files", "carrier_code", "file_a AS file_b")
    return (
        join_in_tiles(
            left,
            right,
            ["files", "carrier_code"],
            ["file_a"],
            ["file_b"],
            _FILES_PER_TILE,
        )
        .where("file_a < file_b")
        .groupBy("file_a", "file_b", "carrier_code")
        .agg(F.sum("flights").alias("shared_flights"))
    )


def find_overlapping_periods(report_lines: DataFrame) -> DataFrame:
    """Find downloads for the same airport and carrier with overlapping periods, and count their shared flights."""
    flight_key = F.struct(
        "origin_airport",
        "carrier_code",
        "flight_day",
        "flight_number",
        "destination_airport",
    )
    records = filter_valid_dates(
        report_records(report_lines).where("carrier_code IS NOT NULL")
    )
    flight_files = materialize(
        records.select(flight_key.alias("flight"), "file_name").distinct(), "listings"
    )
    periods = flight_files.groupBy(
        "flight.origin_airport", "flight.carrier_code", "file_name"
    ).agg(
        F.min("flight.flight_day").alias("first"),
        F.max("flight.flight_day").alias("last"),
    )
    overlaps = _find_overlapping_pairs(materialize(periods, "periods"))
    shared_counts = _count_shared_flights(flight_files).hint("merge")
    return overlaps.join(
        shared_counts, ["file_a", "file_b", "carrier_code"], "left"
    ).fillna(0, ["shared_flights"])


def find_corrupted_codes(feed_lines: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Find station codes corrupted by stripping every K, and count the matches that repairing them would recover."""
    raw_code = F.col("airport_code")
    origin = F.col("origin_airport")
    repaired_code = airport_code(raw_code, StationCodeRule.LEADING_K)
    records = feed_records(feed_lines, StationCodeRule.NOTHING).where(
        repaired_code.contains("K")
    )
    events = materialize(
        records.select(raw_code, "start_utc", "end_utc", "precip_in"),
        "damaged-stations",
    )

    # A station code is the airport code with a K prefix, which is optional if the airport code does not start with K.
    code_variants = F.array_compact(
        F.array(F.concat(F.lit("K"), origin), F.when(~origin.startswith("K"), origin))
    )
    affected = labelled(
        report_records(report_lines.where("contains(left(file_name, 3), 'K')"))
    )
    candidates = (
        affected.groupBy(origin, "departure_ts")
        .count()
        .withColumn("airport_code", F.explode(code_variants))
    )
    match_counts = (
        attach(candidates, nearest_starts(events), "start", airport="airport_code")
        .groupBy(raw_code)
        .agg(
            F.sum("count").alias("departures"),
            F.expr("sum(count) FILTER (WHERE start IS NOT NULL) AS recovered"),
        )
    )
    return (
        events.groupBy(raw_code)
        .agg(F.count("*").alias("events"))
        .join(match_counts, "airport_code", "left")
        .select(
            raw_code.alias("raw_code"),
            airport_code(raw_code, StationCodeRule.EVERY_K).alias("stripped_code"),
            repaired_code.alias("repaired_code"),
            "events",
            zero_if_null("departures").alias("departures"),
            zero_if_null("recovered").alias("recovered"),
        )
    )
