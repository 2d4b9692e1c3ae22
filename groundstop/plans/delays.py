"""Weather delay reports by event, weather type, airport, carrier and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundstop.functions.numbers import zero_if_null, total
from groundstop.functions.times import minutes_between, month_start
from groundstop.plans import matching, weather
from groundstop.plans.departures import filter_valid_dates, labelled, timed

LABEL = "delay_weather_min"
CANDIDATE_WINDOWS_MIN = (15, 30, 60, 120, 240, 480)
CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")

# Quantile rank error is at most 1 / accuracy; an HLL sketch with 2**14 buckets has about 0.8% relative error.
_QUANTILE_ACCURACY = 2_000
_SKETCH_BITS = 14


def _is_delayed() -> Column:
    return F.col(LABEL) > 0


def summarize_labels(departures: DataFrame) -> DataFrame:
    """Summarize weather delay frequency and duration in one row. Null labels are not treated as 0."""
    return departures.agg(
        F.count("*").alias("departures"),
        F.count(LABEL).alias("labelled"),
        F.count_if(_is_delayed()).alias("delayed"),
        F.avg(LABEL).alias("mean_delay_min"),
        F.stddev_pop(LABEL).alias("stddev_delay_min"),
        F.max(LABEL).alias("max_delay_min"),
        F.avg(F.when(_is_delayed(), F.col(LABEL))).alias("mean_when_delayed_min"),
    )


def _aggregate_by_minute(departures: DataFrame) -> DataFrame:
    """Pre-aggregate labelled departures by airport and minute.

    Departures in a group match the same event, so reports can join the aggregates instead, whose
    row count per airport is bounded by the time range.
    """
    return (
        labelled(departures)
        .groupBy("origin_airport", "departure_ts")
        .agg(
            F.count("*").alias("departures"),
            F.count_if(_is_delayed()).alias("delayed"),
            F.sum(LABEL).alias("total_delay_min"),
            F.max(LABEL).alias("max_delay_min"),
        )
    )


def _delay_aggregates() -> list[Column]:
    sums = [
        F.sum(name).alias(name) for name in ("departures", "delayed", "total_delay_min")
    ]
    return [*sums, F.max("max_delay_min").alias("max_delay_min")]


def _match_minute_aggregates(departures: DataFrame, events: DataFrame) -> DataFrame:
    return matching.attach(
        _aggregate_by_minute(departures), matching.nearest_events(events), how="inner"
    ).select("*", "event.*")


def summarize_by_event(departures: DataFrame, events: DataFrame) -> DataFrame:
    """Return departure counts and delay statistics for each matched event."""
    event_cols = [
        "event_id",
        F.col("origin_airport").alias("airport_code"),
        "type",
        "severity",
        "start_utc",
    ]
    return (
        _match_minute_aggregates(departures, events)
        .groupBy(*event_cols)
        .agg(*_delay_aggregates())
    )


def summarize_by_year_and_airport(examples: DataFrame) -> DataFrame:
    """Summarize row count, distinct events, delay and precipitation of matched examples by year and origin airport."""
    return examples.groupBy(F.year("departure_ts").alias("year"), "origin_airport").agg(
        F.count("*").alias("examples"),
        F.count_distinct("event_id").alias("events_used"),
        F.sum(LABEL).alias("total_delay_min"),
        F.sum("precip_in").alias("total_precip_in"),
    )


def summarize_by_weather_class(departures: DataFrame, events: DataFrame) -> DataFrame:
    """Roll up delays by matched event type and severity. ``level`` identifies type subtotals and the grand total."""
    level = (
        F.when(F.grouping("type") == 1, "all")
        .when(F.grouping("severity") == 1, "type")
        .otherwise("class")
    )
    return (
        _match_minute_aggregates(departures, events)
        .rollup("type", "severity")
        .agg(level.alias("level"), *_delay_aggregates())
        .selectExpr(
            "level",
            "type",
            "severity",
            "departures",
            "delayed / departures AS delayed_share",
            "total_delay_min / departures AS mean_delay_min",
            "max_delay_min",
        )
    )


def _match_status_aggregates(matched: Column) -> list[Column]:
    conditions = {"matched": matched, "unmatched": ~matched}
    counts = {
        name: total(F.when(condition, F.col("departures")))
        for name, condition in conditions.items()
    }
    delay_totals = {
        name: F.sum(F.when(condition, F.col("total_delay_min")))
        for name, condition in conditions.items()
    }
    means = [
        F.try_divide(delay_totals[name], counts[name]).alias(f"mean_delay_{name}")
        for name in conditions
    ]
    return [*(count.alias(name) for name, count in counts.items()), *means]


def airport_sensitivity(departures: DataFrame, events: DataFrame) -> DataFrame:
    """Compare the mean delay of departures with and without a matching event at each airport."""
    joined_df = matching.attach(
        _aggregate_by_minute(departures), matching.nearest_starts(events), "start"
    )
    return (
        joined_df.groupBy("origin_airport")
        .agg(*_match_status_aggregates(F.col("start").isNotNull()))
        .selectExpr(
            "origin_airport",
            "matched",
            "unmatched",
            "matched / (matched + unmatched) AS match_rate",
            "mean_delay_matched",
            "mean_delay_unmatched",
            "mean_delay_matched - mean_delay_unmatched AS extra_delay_min",
        )
    )


def window_sensitivity(
    departures: DataFrame,
    events: DataFrame,
    windows_min: Sequence[int] = CANDIDATE_WINDOWS_MIN,
) -> DataFrame:
    """Summarize matched and unmatched departures per window size, using a single join with the largest window."""
    max_window_min = max(windows_min)
    timeline = matching.nearest_starts(events, max_window_min)
    joined_df = matching.attach(
        _aggregate_by_minute(departures), timeline, "start", bucket_min=max_window_min
    )
    distance = F.coalesce(
        F.abs(minutes_between(F.col("start"), F.col("departure_ts"))),
        F.lit(max_window_min),
    )
    window_stats = [
        F.struct(
            F.lit(window).alias("window_min"),
            *_match_status_aggregates(F.col("distance") < window),
        )
        for window in windows_min
    ]
    summary_df = joined_df.withColumn("distance", distance).agg(
        F.array(*window_stats).alias("windows")
    )
    return summary_df.select(F.inline("windows"))


def cancellation_rates(departures: DataFrame, events: DataFrame) -> DataFrame:
    """Return the cancellation rate by matched event type and severity."""
    minute_counts_df = (
        timed(departures)
        .groupBy("origin_airport", "departure_ts")
        .agg(
            F.count("*").alias("departures"),
            F.count_if(F.isnull("actual_departure_time")).alias("cancelled"),
        )
    )
    return (
        matching.with_weather(minute_counts_df, events)
        .groupBy("type", "severity")
        .agg(
            F.sum("departures").alias("departures"),
            F.sum("cancelled").alias("cancelled"),
        )
        .withColumn("cancelled_share", F.col("cancelled") / F.col("departures"))
    )


def cause_breakdown(departures: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return delay minutes by cause for each carrier and month, with the share attributed to weather."""
    delay_cols = [f"{cause}_min" for cause in CAUSES]
    monthly_df = (
        filter_valid_dates(departures)
        .groupBy("carrier_code", month_start(F.col("flight_day")).alias("month"))
        .agg(
            F.count("*").alias("departures"),
            *[total(f"delay_{name}").alias(name) for name in delay_cols],
        )
    )
    return monthly_df.join(carriers, "carrier_code", "left").selectExpr(
        "carrier_code",
        "month",
        "carrier_name",
        "departures",
        *delay_cols,
        f"try_divide(weather_min, {' + '.join(delay_cols)}) AS weather_share",
    )


def rank_worst_days(
    departures: DataFrame, events: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each airport's ``top_n`` days by total weather delay, with the weather reported on those days."""
    rank_window = Window.partitionBy("origin_airport").orderBy(
        F.desc("total_delay_min"), "flight_day"
    )
    worst_days_df = (
        filter_valid_dates(departures.where(F.col(LABEL).isNotNull()))
        .groupBy("origin_airport", "flight_day")
        .agg(F.sum(LABEL).alias("total_delay_min"), F.count("*").alias("departures"))
        .where("total_delay_min > 0")
        .withColumn("day_rank", F.row_number().over(rank_window))
        .where(F.col("day_rank") <= top_n)
    )
    daily_weather_df = weather.summarize_by_day(events).withColumnsRenamed(
        {"airport_code": "origin_airport", "day": "flight_day"}
    )
    return worst_days_df.join(
        daily_weather_df, ["origin_airport", "flight_day"], "left"
    ).select(
        "origin_airport",
        "day_rank",
        "flight_day",
        "total_delay_min",
        "departures",
        zero_if_null("events").alias("events"),
        "main_type",
    )


def estimate_delay_quantiles(departures: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each airport's weather delays using mergeable sketches."""
    quantiles = F.percentile_approx(LABEL, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        departures.where(_is_delayed())
        .groupBy("origin_airport")
        .agg(
            F.count("*").alias("delayed"),
            *[
                quantiles[i].alias(name)
                for i, name in enumerate(["p50_min", "p90_min", "p99_min"])
            ],
            F.max(LABEL).alias("max_min"),
        )
    )


def estimate_distinct_delayed(departures: DataFrame) -> DataFrame:
    """Estimate distinct delayed aircraft and flight numbers per airport. The grand total row has a null airport."""

    def build_hll_sketch(*columns: str) -> Column:
        all_non_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
        return F.hll_sketch_agg(
            F.when(all_non_null, F.xxhash64(*columns)), _SKETCH_BITS
        )

    airport_sketches_df = (
        departures.where(_is_delayed())
        .groupBy("origin_airport")
        .agg(
            F.count("*").alias("delayed"),
            build_hll_sketch("tail_number").alias("aircraft"),
            build_hll_sketch("carrier_code", "flight_number").alias("flight_numbers"),
        )
    )
    return airport_sketches_df.rollup("origin_airport").agg(
        F.sum("delayed").alias("delayed"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("aircraft", "flight_numbers")
        ],
    )
