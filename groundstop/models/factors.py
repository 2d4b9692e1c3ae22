"""A multiplicative model of weather delay, with factors for weather, airport and time.

The same storm can cause a ten-minute delay at one airport in the morning and thirty at another at night, so effects
are multiplicative rather than additive. Fitting is stagewise: starting from the mean delay, each term scales the
prediction for each of its levels according to that level's residuals. Effects are shrunk using Buhlmann-Straub
credibility, based on within-level and between-level variance, so rare levels get small adjustments and terms with
no explanatory power are dropped. The model is a table, fitted with aggregations and applied with joins, so terms
can have any cardinality.
"""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from groundstop import schemas
from groundstop.models.encoding import WEATHER_ENCODING
from groundstop.models.moments import cell_moments
from groundstop.operators.joins import Lookup, join_lookup
from groundstop.session import create_small_dataframe
from groundstop.storage import materialize

# Input features and their SQL expressions. Precipitation is bucketed on a log2 scale.
INPUTS = {
    "type": "type",
    "severity": "severity",
    "origin_airport": "origin_airport",
    "hour": "hour(departure_ts)",
    "month": "month(departure_ts)",
    "wetness": "IF(precip_in > 0, floor(log2(precip_in)), NULL)",
}
# Model terms in the order they are applied (coarse to fine), with the expressions that define their levels.
TERMS = {
    "weather class": ("type", "severity"),
    "airport": ("origin_airport",),
    "part of day": ("hour DIV 4",),
    "precipitation": ("wetness",),
    "hour": ("hour",),
    "month": ("month",),
    "type at airport": ("origin_airport", "type"),
}

_START, _FLOOR = "start", "floor"
# Minimum adjustment per unit of effect, as a fraction of the label's RMS, so predictions near 0 can still change.
_FLOOR_FRACTION = 0.01
# Keep a term only if its between-level variation exceeds the expected noise by this many standard deviations.
_SIGNIFICANCE_THRESHOLD = 3


def _with_inputs(examples: DataFrame) -> DataFrame:
    return examples.withColumns({name: F.expr(expr) for name, expr in INPUTS.items()})


def _with_level(df: DataFrame, term: str) -> DataFrame:
    # Wrapping the join key in an array makes the join null-safe.
    return df.withColumn(
        "level", F.array(*[F.expr(expr).cast("string") for expr in TERMS[term]])
    )


def _apply_effects(
    df: DataFrame, term: str, effects: Lookup, floor: float, id_cols: list[str]
) -> DataFrame:
    joined = effects.join(_with_level(df, term), ["level"], id_cols, "left")
    adjustment = F.coalesce("effect", F.lit(0.0)) * (F.abs("prediction") + floor)
    return joined.withColumn("prediction", F.col("prediction") + adjustment).drop(
        "level", "effect"
    )


def aggregate_training_cells(examples: DataFrame) -> DataFrame:
    """Compute the row count (``rows``) and the label's ``mean`` and ``variance`` for each combination of inputs."""
    cells = cell_moments(_with_inputs(examples), list(INPUTS), [WEATHER_ENCODING.label])
    return materialize(cells.toDF(*INPUTS, "rows", "mean", "variance"), "cells")


def fit(cells: DataFrame) -> DataFrame:
    """Fit the model table (term, level, effect) to the output of ``aggregate_training_cells``, which must not be empty."""
    mean_exprs = [
        f"sum(rows * ({expr})) / sum(rows)"
        for expr in ("mean", "mean * mean + variance")
    ]
    mean, mean_square = cells.selectExpr(*mean_exprs).first()
    floor = _FLOOR_FRACTION * mean_square**0.5 or 1.0
    parts = [
        create_small_dataframe(
            cells.sparkSession,
            [(_START, [], mean), (_FLOOR, [], floor)],
            schemas.FACTOR_MODEL,
        )
    ]
    predictions = cells.withColumn("prediction", F.lit(mean))
    for term in TERMS:
        if effects := _estimate_effects(
            _with_level(predictions, term).withColumn(
                "scale", F.abs("prediction") + floor
            )
        ):
            parts.append(effects.rows.select(F.lit(term), "level", "effect"))
            predictions = _apply_effects(
                predictions, term, effects, floor, list(INPUTS)
            )
    return reduce(DataFrame.union, parts)


def _estimate_effects(cells: DataFrame) -> Lookup | None:
    """Estimate each level's shrunk residual per unit of ``scale``. Return None if the term is not significant."""
    by_level = cells.withColumn("miss", F.expr("mean - prediction")).groupBy("level")
    observation = Observation()
    sum_exprs = {
        "exposure": "scale",
        "excess": "miss",
        "misses": "variance + miss * miss",
        "products": "miss * scale",
        "scales": "scale * scale",
    }
    level_sums = by_level.agg(
        *[F.expr(f"sum(rows * ({expr})) AS {name}") for name, expr in sum_exprs.items()]
    )
    total_exprs = (
        "count(*) AS levels",
        "sum(exposure) AS exposure",
        "sum(excess * rate) AS between",
        "sum(misses - 2 * rate * products + rate * rate * scales) AS within",
        "sum(exposure - scales / exposure) AS freedom",
    )
    observed = level_sums.withColumn("rate", F.expr("excess / exposure")).observe(
        observation, *map(F.expr, total_exprs)
    )
    level_stats = materialize(observed, "levels")
    totals = observation.get
    if totals["freedom"] <= 1e-9 * totals["exposure"]:
        return None
    noise = max(totals["within"], 0) / totals["freedom"]
    signal = totals["between"] - totals["levels"] * noise
    if signal <= _SIGNIFICANCE_THRESHOLD * noise * (2 * totals["levels"]) ** 0.5:
        return None
    effect = F.col("excess") / (F.col("exposure") + noise * totals["exposure"] / signal)
    return Lookup.store(level_stats.select("level", effect.alias("effect")))


def with_prediction(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``prediction`` column using a stored ``model``. Levels not seen in training have no effect."""
    model_terms = dict(model.groupBy("term").agg(F.min("effect")).collect())
    predictions = _with_inputs(examples).withColumn(
        "prediction", F.lit(model_terms[_START])
    )
    for term in (term for term in TERMS if term in model_terms):
        effects = Lookup.store(model.where(F.col("term") == term).drop("term"))
        predictions = _apply_effects(
            predictions, term, effects, model_terms[_FLOOR], ["example_id"]
        )
    return predictions.select(*examples.columns, "prediction")


def with_class_mean(examples: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``baseline``: the mean training label by type and severity, or the global mean for unseen combinations."""
    mean_expr = F.expr("sum(rows * mean) / sum(rows) AS baseline")
    class_means = _with_level(cells, "weather class").groupBy("level").agg(mean_expr)
    joined = join_lookup(
        _with_level(examples, "weather class"),
        class_means,
        ["level"],
        ["example_id"],
        "left",
    )
    return joined.drop("level").fillna(cells.agg(mean_expr).first()[0], "baseline")
