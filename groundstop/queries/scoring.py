"""Queries that apply and evaluate the stored models. Predictions require a current model with finite weights."""

from pyspark.sql import DataFrame, SparkSession

from groundstop.jobs import forecasts
from groundstop.models import scoring
from groundstop.queries.folder import Tables


def score_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current model's prediction for every saved example, alongside its label."""
    return Tables(spark, folder).run(
        forecasts.score_examples, "saved_examples", "stored_models"
    )


def score_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current model's predicted weather delay for every archived departure."""
    return Tables(spark, folder).run(
        forecasts.score_departures, "departures", "weather_events", "stored_models"
    )


def stored_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the five regression metrics for every stored model over all saved examples."""
    tables = Tables(spark, folder)
    return scoring.stored_model_metrics(tables.saved_examples, tables.stored_models)


def baseline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute metrics for the baseline predictors: zero, the global mean and the per-class mean."""
    return scoring.baseline_metrics(Tables(spark, folder).saved_examples)


def residuals_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the current model's bias and error by airport and year."""
    tables = Tables(spark, folder)
    return scoring.residuals_by_airport(tables.saved_examples, tables.current_model())


def prediction_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Check calibration by comparing predicted and observed delays per decile."""
    tables = Tables(spark, folder)
    return scoring.calibration(tables.saved_examples, tables.current_model())
