"""Score data with stored models and evaluate model and baseline errors."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop import schemas
from groundstop.functions.times import month_start
from groundstop.models.encoding import WEATHER_ENCODING
from groundstop.models.fitting import weather_moments
from groundstop.models.linear import LinearModel
from groundstop.models.metrics import Metrics, mean_errors
from groundstop.operators.joins import join_lookup
from groundstop.operators.ranking import with_position
from groundstop.plans.departures import timed
from groundstop.plans.matching import with_weather
from groundstop.session import run_concurrently, create_small_dataframe

log = logging.getLogger(__name__)

CURRENT_MODEL = "current"


def find_model(
    stored_models: DataFrame, name: str = CURRENT_MODEL
) -> LinearModel | None:
    """Look up a stored model by name. Return None if it is missing or has non-finite coefficients."""
    row = stored_models.where(F.col("model_name") == name).first()
    model = LinearModel(WEATHER_ENCODING, row.intercept, row.weights) if row else None
    if model is None or model.diverged:
        log.warning("No finite stored model is named %s, so nothing is predicted", name)
        return None
    return model


def with_prediction(
    df: DataFrame, model: LinearModel | None, output_col: str = "prediction"
) -> DataFrame:
    """Add the model's prediction without rounding or clipping at 0. Return an empty DataFrame if ``model`` is None."""
    if model is None:
        return df.where("false").withColumn(output_col, F.lit(None).cast("double"))
    return df.withColumn(output_col, model.prediction())


def scored_examples(examples: DataFrame, model: LinearModel | None) -> DataFrame:
    """Return the prediction, label and residual (label - prediction) for each example."""
    return with_prediction(examples, model).selectExpr(
        "example_id",
        "prediction",
        f"{WEATHER_ENCODING.label} AS label",
        f"{WEATHER_ENCODING.label} - prediction AS residual",
    )


def forecasts(
    departures: DataFrame, events: DataFrame, model: LinearModel | None
) -> DataFrame:
    """Predict the weather delay for each departure with a timestamp. Unmatched departures get all-zero features."""
    predictions = with_prediction(
        with_weather(timed(departures), events), model, "predicted_delay_min"
    )
    return predictions.select("departure_id", "event_id", "predicted_delay_min")


def stored_model_metrics(examples: DataFrame, stored_models: DataFrame) -> DataFrame:
    """Evaluate every stored model on all examples, using two concurrent passes."""
    spark = examples.sparkSession
    model_rows = stored_models.collect()
    models = [
        LinearModel(WEATHER_ENCODING, row.intercept, row.weights) for row in model_rows
    ]
    compute_errors = partial(
        mean_errors, examples, F.lit(0), [(0, model) for model in models]
    )
    moments, model_errors = run_concurrently(
        spark, partial(weather_moments, examples), compute_errors
    )
    results = [
        (
            row.model_name,
            moments.count if moments else 0,
            model.diverged,
            *Metrics.of(model, moments, errors),
        )
        for row, model, errors in zip(model_rows, models, model_errors, strict=True)
    ]
    return create_small_dataframe(spark, results, schemas.STORED_MODEL_METRICS)


def baseline_metrics(examples: DataFrame) -> DataFrame:
    """Evaluate three baseline predictors: zero, the global mean and the weather class mean.

    Each MSE is computed as the next one plus a squared term, so zero >= mean >= class_mean holds exactly.
    """
    # Wrapping the join key in a struct makes the join null-safe.
    labels = examples.selectExpr(
        "example_id",
        "struct(type, severity) AS class",
        f"{WEATHER_ENCODING.label} AS label",
    )
    global_mean, label_varies = labels.selectExpr(
        "avg(label)", "min(label) < max(label)"
    ).first()
    class_means = labels.groupBy("class").agg(F.avg("label").alias("class_mean"))
    errors = (
        join_lookup(labels, class_means, ["class"], ["example_id"])
        .withColumn("mean", F.lit(global_mean).cast("double"))
        .selectExpr(
            "avg(abs(label)) AS off_zero",
            "avg(abs(label - mean)) AS off_mean",
            "avg(abs(label - class_mean)) AS off_class",
            "avg(pow(label - class_mean, 2)) AS in_class",
            "avg(pow(class_mean - mean, 2)) AS by_class",
            "max(mean * mean) AS by_mean",
        )
    )
    baselines = errors.where("in_class IS NOT NULL").selectExpr(
        "in_class + by_class AS variance",
        """stack(3,
            'zero', by_mean, off_zero, in_class + by_class + by_mean,
            'mean', 0D, off_mean, in_class + by_class,
            'class_mean', by_class, off_class, in_class
        ) AS (baseline, explained_variance, mae, mse)""",
    )
    r2 = f"IF({bool(label_varies)}, 1 - try_divide(mse, variance), NULL) AS r2"
    return baselines.selectExpr(
        "baseline", "explained_variance", "mae", "mse", "sqrt(mse) AS rmse", r2
    )


def _error() -> Column:
    return F.col("prediction") - F.col(WEATHER_ENCODING.label)


def _error_measures() -> list[Column]:
    error = _error()
    return [
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    ]


def residuals_by_airport(examples: DataFrame, model: LinearModel | None) -> DataFrame:
    """Compute bias, MAE and RMSE per airport and year, along with the example with the largest absolute error."""
    worst_example_id = F.min(F.struct(-F.abs(_error()), "example_id"))["example_id"]
    return (
        with_prediction(examples, model)
        .groupBy("origin_airport", F.year("departure_ts").alias("year"))
        .agg(
            F.count("*").alias("examples"),
            F.avg(WEATHER_ENCODING.label).alias("mean_label"),
            F.avg("prediction").alias("mean_prediction"),
            *_error_measures(),
            worst_example_id.alias("worst_example_id"),
        )
    )


def monthly_error(examples: DataFrame, model: LinearModel | None) -> DataFrame:
    """Compute bias, MAE and RMSE per month. ``examples`` may be a streaming DataFrame."""
    return (
        with_prediction(examples, model)
        .groupBy(month_start(F.col("departure_ts")).alias("month"))
        .agg(F.count("*").alias("examples"), *_error_measures())
    )


def calibration(examples: DataFrame, model: LinearModel | None) -> DataFrame:
    """Compare predicted and observed delay by prediction decile, numbered from lowest to highest."""
    scored = scored_examples(examples, model).drop("residual")
    ranked, count = with_position(
        scored, [F.round("prediction", 8), "example_id"], "position"
    )
    return ranked.groupBy(
        F.expr(f"int(10 * position DIV {max(count, 1)}) AS decile")
    ).agg(
        F.count("*").alias("examples"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg("label").alias("mean_label"),
        F.expr("count_if(label > 0) / count(*) AS delayed_share"),
    )
