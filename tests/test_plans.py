"""Tests for the physical plan properties needed to scale to large and skewed data."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.jobs import datasets
from groundstop.models import match_rules, tabular
from groundstop.operators import folds, joins, timeline
from groundstop.plans import chains, destination, downloads, exposure, matching
from groundstop.plans.departures import filter_by_years
from groundstop.queries.folder import Tables
from groundstop.sources.reports import report_records
from tests import rows as made
from tests.support import paths, get_physical_plan, collect_rows

PARTITIONS = 16
WEATHER_JOINS = [
    matching.matched_examples,
    matching.neighbours,
    exposure.active_weather,
    exposure.recent_weather,
]
MINUTE_KEYED_JOINS = [matching.matched_at_both_ends, matching.matched_in_true_time]


@pytest.fixture
def tables(spark, sample_folder) -> Tables:
    return Tables(spark, sample_folder)


@pytest.fixture
def scaled_down(configure, monkeypatch):
    """Lower the salting threshold to suit small inputs, and disable AQE so it cannot mask skew in the plans."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 250)
    configure(
        {
            "spark.sql.shuffle.partitions": PARTITIONS,
            "spark.sql.adaptive.enabled": False,
        }
    )


def create_skewed_inputs(spark, hub_minute: str) -> tuple[DataFrame, DataFrame]:
    """Create 200 days of departures and events, with half of each at one hub.

    ``hub_minute`` is a SQL expression for the minute offset of the hub's rows.
    """

    def create_base_df(row_count: int) -> DataFrame:
        minute_expr = f"IF(id % 2 = 0, {hub_minute}, pmod(hash(id), 288000))"
        return spark.range(0, row_count, 1, PARTITIONS).selectExpr(
            "id",
            "IF(id % 2 = 0, 'HUB', string(id % 7)) AS airport",
            f"TIMESTAMP_NTZ '2016-04-01' + INTERVAL 1 MINUTE * {minute_expr} AS time",
        )

    departures = create_base_df(60_000).selectExpr(
        "id AS departure_id",
        "airport AS origin_airport",
        "airport AS destination_airport",
        "date_format(time, 'MM/dd/yyyy') AS flight_date",
        "date_format(time, 'HH:mm') AS scheduled_departure_time",
        "0D AS delay_weather_min",
    )
    events = create_base_df(30_000).selectExpr(
        "string(id) AS event_id",
        "airport AS airport_code",
        "time AS start_utc",
        "time + INTERVAL 3 HOURS AS end_utc",
        "'Snow' AS type",
        "'Light' AS severity",
        "0D AS precip_in",
        *[
            f"NULL AS {name}"
            for name in ("timezone", "lat", "lng", "city", "county", "state", "zip")
        ],
    )
    return departures, events


def get_max_task_share(df: DataFrame) -> float:
    rows_per_task = Counter(
        row[0] for row in collect_rows(df.select(F.spark_partition_id(), "*"))
    )
    return max(rows_per_task.values()) / rows_per_task.total()


@pytest.mark.usefixtures("scaled_down")
@pytest.mark.parametrize("attach", WEATHER_JOINS)
@pytest.mark.parametrize(
    "hub_minute", ["pmod(hash(id), 288000)", "600"], ids=["all day", "one minute"]
)
def test_weather_joins_distribute_skewed_airport_across_tasks(
    spark, attach, hub_minute
):
    assert (
        get_max_task_share(attach(*create_skewed_inputs(spark, hub_minute)))
        < 2.5 / PARTITIONS
    )


@pytest.mark.usefixtures("scaled_down")
@pytest.mark.parametrize("hub_events", [0, 3])
def test_same_day_join_distributes_skewed_destination_across_tasks(spark, hub_events):
    departures, events = create_skewed_inputs(spark, hub_minute="600")
    filtered_events = events.where(
        f"airport_code != 'HUB' OR int(event_id) < {2 * hub_events}"
    )
    assert (
        get_max_task_share(
            destination.join_same_day_events(departures, filtered_events, [])
        )
        < 3 / PARTITIONS
    )


def test_matching_reads_five_departure_columns_and_shuffles_them_once(tables):
    plan = get_physical_plan(
        matching.matched_examples(tables.departures, tables.weather_events)
    )
    departure_side, scan_columns = re.search(
        r"(.*?)FileScan parquet \[(departure_id.*?)\]", plan, re.DOTALL
    ).groups()
    assert departure_side.count("Exchange") == 1
    assert len(scan_columns.split(",")) == 5
    # The only other scans detect hot keys, once for each side of the join, and read at most five columns.
    other_scans = re.findall(r"FileScan parquet \[(departure_id.*?)\]", plan)[1:]
    assert (
        len(other_scans)
        == plan.count(f"TakeOrderedAndProject(limit={joins.HOT_KEYS}")
        == 2
    )
    assert all(len(columns.split(",")) <= 5 for columns in other_scans)


@pytest.mark.parametrize(
    "attach", [matching.matched_examples, matching.neighbours, exposure.recent_weather]
)
def test_only_bounded_hot_key_list_is_broadcast(tables, attach):
    plan = get_physical_plan(attach(tables.departures, tables.weather_events))
    broadcast_inputs = re.findall(r"BroadcastExchange.*\n[ :+-]*(\w+\W\w+=?\w*)", plan)
    assert set(broadcast_inputs) == {f"TakeOrderedAndProject(limit={joins.HOT_KEYS}"}


def test_backfill_year_filter_is_pushed_down(tables):
    assert "StringEndsWith(flight_date,/2021)" in get_physical_plan(
        filter_by_years(tables.departures, [2021])
    )


def test_report_parsing_and_fold_assignment_do_not_shuffle(tables):
    folds_df = folds.with_folds(tables.saved_examples, ["example_id"], 4, seed=5)
    for df in (report_records(tables.report_lines), folds_df):
        assert not re.search(r"\bExchange", get_physical_plan(df))


def test_build_dataset_scans_departures_twice(
    spark, sample_folder, tmp_path, configure, written_plans
):
    configure({"spark.sql.maxMetadataStringLength": 5_000})
    departures_path, events_path = paths(sample_folder, "departures", "weather_events")
    datasets.build_dataset(spark, departures_path, events_path, f"{tmp_path}/set")
    assert "".join(written_plans).count(departures_path) == 2


def test_multi_year_backfill_scans_each_archive_once(
    spark, tmp_path, configure, written_plans
):
    configure({"spark.sql.maxMetadataStringLength": 5_000})
    times = [f"{year}-06-01 10:00" for year in range(2016, 2020)]
    flights = [made.departure(n, time) for n, time in enumerate(times)]
    events = [made.event(t, t) for t in times]
    folder = made.write_tables(tmp_path, departures=flights, weather_events=events)
    input_paths = paths(folder, "departures", "weather_events")
    assert (
        datasets.backfill_dataset(spark, *input_paths, f"{tmp_path}/table").count() == 4
    )
    assert ["".join(written_plans).count(path) for path in input_paths] == [1, 1]
    datasets.backfill_dataset(spark, *input_paths, f"{tmp_path}/table", rebuild=[2016])
    assert re.search(
        r"PushedFilters: .*LessThan\(start_utc,2017-01-01T00:00\)",
        "".join(written_plans),
    )


def test_overlapping_file_pairs_are_distributed_across_tasks(spark, monkeypatch):
    names = [f"ATL_{n}_Detailed_Statistics_Departures" for n in range(1_100)]
    lines = made.create_df(
        spark,
        "report_lines",
        [line for name in names for line in made.report(name, [made.record(1)])],
    )
    joined_dfs = []
    original_join = downloads.join_in_tiles
    monkeypatch.setattr(
        downloads,
        "join_in_tiles",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    pair_count = len(names) * (len(names) - 1) // 2
    assert downloads.find_overlapping_periods(lines).selectExpr(
        "count(*)", "sum(shared_flights)"
    ).first() == (pair_count, pair_count)
    for joined_df in joined_dfs:
        rows_per_task = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert max(rows_per_task) < 0.4 * sum(rows_per_task)
    assert len(joined_dfs) == 2


def test_single_aircraft_query_filters_events_before_shuffling(
    tables, configure, written_plans
):
    configure({"spark.sql.maxMetadataStringLength": 5_000})
    pairs = tabular.SameDayPairs(tables.departures, tables.weather_events).of_aircraft(
        "X00007", ["city"]
    )
    [event_scan_plan] = [
        plan
        for plan in [*written_plans, get_physical_plan(pairs)]
        if "weather_events.parquet" in plan
    ]
    assert not re.search(r"\bExchange", event_scan_plan)


def test_delay_chains_shuffle_and_sort_flights_once(tables):
    plan = get_physical_plan(chains._find_chain_links(tables.departures))
    assert plan.count("Exchange") == plan.count("Sort [") == 1


@pytest.mark.usefixtures("scaled_down")
def test_revisions_of_one_flight_do_not_skew_deduplication(spark, monkeypatch):
    departures, _ = create_skewed_inputs(spark, hub_minute="600")
    tail_number_expr = (
        "IF(origin_airport = 'HUB', 'N1', string(departure_id % 101)) AS tail_number"
    )
    input_dfs, original_fn = [], chains.latest_per_key
    monkeypatch.setattr(
        chains,
        "latest_per_key",
        lambda df, *args, **kwargs: input_dfs.append(df)
        or original_fn(df, *args, **kwargs),
    )
    chains._find_chain_links(
        departures.selectExpr("*", tail_number_expr, "0D AS delay_late_aircraft_min")
    )
    assert get_max_task_share(input_dfs[-1]) < 2.5 / PARTITIONS


def collect_shuffle_stats(df: DataFrame) -> list[tuple[str, int]]:
    """Execute ``df`` and return the schema and row count of each shuffle. AQE must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    shuffle_stats = []
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange":
            shuffle_stats.append(
                (
                    node.schema().catalogString(),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
    return shuffle_stats


@pytest.mark.usefixtures("scaled_down")
@pytest.mark.parametrize("match", MINUTE_KEYED_JOINS)
def test_matching_shuffles_only_required_stations_and_columns(spark, match):
    flights = [made.departure(1, "2016-05-01 10:00")]
    codes = ["ATL", *map(str, range(100))]
    events = [
        made.event(code, "2016-05-01 10:00", airport_code=code, timezone="UTC")
        for code in codes
    ]
    shuffle_stats = collect_shuffle_stats(
        match(
            made.create_df(spark, "departures", flights),
            made.create_df(spark, "weather_events", events),
        )
    )
    assert max(count for _, count in shuffle_stats) <= 2
    assert sum("end_utc" in schema for schema, _ in shuffle_stats) == 1
    assert not any(
        re.search("timestamp|timezone", schema)
        for schema, _ in shuffle_stats
        if "departure_id" in schema
    )


@pytest.mark.usefixtures("scaled_down")
@pytest.mark.parametrize("match", MINUTE_KEYED_JOINS)
def test_skewed_minute_and_duplicate_events_are_distributed_across_tasks(
    spark, monkeypatch, match
):
    departures, events = create_skewed_inputs(spark, hub_minute="600")
    event_id = F.expr("IF(airport_code = 'HUB', 'copy', event_id)")
    input_dfs, original_fn = [], timeline._minute_ends
    monkeypatch.setattr(
        timeline,
        "_minute_ends",
        lambda df, key: input_dfs.append(df) or original_fn(df, key),
    )
    matches = match(
        departures.withColumn("scheduled_elapsed_min", F.lit(30.0)),
        events.withColumns({"event_id": event_id, "timezone": F.lit("UTC")}),
    )
    assert sum("copy" in row for row in collect_rows(matches)) == 30_000
    assert get_max_task_share(matches) < 2.5 / PARTITIONS
    assert get_max_task_share(input_dfs[-1].select("minute")) < 2.5 / PARTITIONS


@pytest.mark.parametrize("match", MINUTE_KEYED_JOINS)
def test_narrow_rows_are_not_coalesced_into_fewer_partitions(tables, configure, match):
    configure({"spark.sql.shuffle.partitions": PARTITIONS})
    assert (
        get_max_task_share(match(tables.departures, tables.weather_events))
        < 2.5 / PARTITIONS
    )


def test_all_match_rules_share_one_sort_merge_join(tables):
    assert (
        get_physical_plan(
            match_rules._join_events_for_all_rules(
                tables.departures, tables.weather_events
            )
        ).count("SortMergeJoin")
        == 1
    )
