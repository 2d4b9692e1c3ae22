"""Compare weather matching rules by the cross-validated error of the resulting delay models."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched
from statistics import fmean, stdev

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop import schemas
from groundstop.functions.times import epoch_minute
from groundstop.models import validation
from groundstop.models.encoding import build_weather_encoding
from groundstop.models.linear import RIDGE
from groundstop.operators.folds import with_folds
from groundstop.operators.timeline import join_timeline
from groundstop.plans import exposure, matching
from groundstop.plans.departures import labelled
from groundstop.session import create_small_dataframe
from groundstop.sources.files import write_parquet
from groundstop.storage import scratch_path, scratch_scope

# The event roles that supply the features for each rule's model.
RULES = {
    "as_stored": ("origin",),
    "true_local_time": ("utc",),
    "in_progress": ("active",),
    "with_arrival": ("origin", "arrival"),
}
# The lookup for each event role: (timeline name, airport column, timestamp column).
_JOIN_PROBES = {
    "origin": ("same_year", "origin_airport", "departure_ts"),
    "arrival": ("same_year", "destination_airport", "arrival_ts"),
    "utc": ("any_year", "origin_airport", "departure_utc"),
    "active": ("in_progress", "origin_airport", "departure_ts"),
}
_FEATURES = ("type", "severity", "precip_in")


def _join_events_for_all_rules(departures: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per labelled departure with the matched event for each role.

    Narrow probe rows are stacked so that a single join covers all roles.
    """
    by_minute, by_day = exposure.build_active_timelines(events)
    timelines = {
        "same_year": matching.nearest_events(events),
        "any_year": matching.nearest_events(events, same_year=False),
        "in_progress": by_minute.withColumn("value", F.col("value.latest")),
    }
    tagged = [
        timeline.withColumn("timeline", F.lit(name))
        for name, timeline in timelines.items()
    ]
    flights = matching.with_arrival_time(
        matching.with_utc_time(labelled(departures), events, how="left")
    )
    stack_args = ", ".join(
        f"'{role}', '{name}', {airport}, {ts}"
        for role, (name, airport, ts) in _JOIN_PROBES.items()
    )
    probes = exposure.with_all_day_weather(flights, by_day).selectExpr(
        "departure_id",
        "delay_weather_min",
        "all_day",
        f"stack({len(_JOIN_PROBES)}, {stack_args}) AS (role, name, airport, at)",
    )
    probes = probes.withColumn(
        "all_day", F.expr("IF(role = 'active', all_day.latest, NULL)")
    ).dropna(subset="at")
    join_keys = {"timeline": F.col("name"), "airport_code": F.col("airport")}
    minute = epoch_minute(F.col("at"))
    joined = join_timeline(
        probes,
        reduce(DataFrame.unionByName, tagged),
        join_keys,
        minute,
        "event",
        ids=["departure_id"],
    )
    joined = joined.withColumn("event", F.greatest("event", "all_day")).where(
        "role = 'origin' OR event IS NOT NULL"
    )
    features = f"IF(event IS NULL, NULL, struct({', '.join(f'event.{name}' for name in _FEATURES)}))"
    pivot_cols = [
        F.expr(f"max({features}) FILTER (WHERE role = '{role}') AS {role}")
        for role in _JOIN_PROBES
    ]
    return joined.groupBy("departure_id", "delay_weather_min").agg(*pivot_cols)


def _unpivot_rules(df: DataFrame, num_folds: int) -> DataFrame:
    """Unpivot to one example per departure and rule, offsetting fold IDs so they are unique across rules.

    The second event is null for single-event rules.
    """
    stack_args = [
        f"{rule_index * num_folds} + fold, {first}, {rest[0] if rest else f'IF(false, {first}, NULL)'}"
        for rule_index, (first, *rest) in enumerate(RULES.values())
    ]
    stacked = df.selectExpr(
        "delay_weather_min",
        f"stack({len(RULES)}, {', '.join(stack_args)}) AS (fold, a, b)",
    )
    features = [
        f"{event}.{name} AS {event}_{name}" for event in "ab" for name in _FEATURES
    ]
    return stacked.selectExpr("delay_weather_min", "fold", *features).fillna(
        0.0, ["a_precip_in", "b_precip_in"]
    )


def _mean_over_folds(trials: Sequence[validation.Trial], metric: str) -> float | None:
    values = [
        value
        for trial in trials
        if (value := getattr(trial.metrics, metric)) is not None
    ]
    return fmean(values) if values else None


def compare_rules(
    departures: DataFrame, events: DataFrame, num_folds: int, seed: int
) -> DataFrame:
    """Cross-validate the ridge model for each matching rule and flag the rule with the lowest MSE.

    All rules are evaluated on the same departures and folds, so none benefits from matching only
    easy departures. Unmatched departures are treated as having no weather.
    ``excess_mse`` is a rule's MSE minus the best rule's. Its standard error is computed from paired
    per-fold differences; an excess below about three standard errors may be due to chance.
    """
    spark = departures.sparkSession
    has_match = {rule: F.coalesce(*roles).isNotNull() for rule, roles in RULES.items()}

    def is_training_fold(fold: int, test_fold: int) -> bool:
        return fold != test_fold and fold // num_folds == test_fold // num_folds

    with scratch_scope(spark):
        staged = write_parquet(
            _join_events_for_all_rules(departures, events),
            scratch_path(spark, "rules"),
            **has_match,
        )
        stacked = _unpivot_rules(
            with_folds(staged.rows, ["departure_id"], num_folds, seed), num_folds
        )
        cv_results = validation.cross_validate(
            stacked, [RIDGE], build_weather_encoding("a_", "b_"), is_training_fold
        )
    trials = dict(zip(RULES, batched(cv_results, num_folds), strict=True))
    best_rule = min(RULES, key=lambda rule: _mean_over_folds(trials[rule], "mse"))

    rows = []
    for rule in RULES:
        metrics = [
            _mean_over_folds(trials[rule], name)
            for name in ("mae", "mse", "rmse", "r2")
        ]
        excess = [
            trial.metrics.mse - best.metrics.mse
            for trial, best in zip(trials[rule], trials[best_rule], strict=True)
        ]
        excess_stats = (fmean(excess), stdev(excess) / num_folds**0.5)
        rows.append(
            (
                rule,
                staged.count,
                staged.tallies[rule],
                *metrics,
                *excess_stats,
                rule == best_rule,
            )
        )
    return create_small_dataframe(spark, rows, schemas.RULE_COMPARISON)
