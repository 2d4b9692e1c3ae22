"""Jobs that predict delays, with a stored weather model or with the tabular model."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from groundstop import schemas, storage
from groundstop.jobs import prepare
from groundstop.models import factors, scoring, tabular, validation
from groundstop.models.linear import LinearModel
from groundstop.models.scoring import CURRENT_MODEL
from groundstop.session import run_concurrently
from groundstop.sources import archives
from groundstop.sources.files import read_parquet, write_parquet
from groundstop.sources.tables import VersionedTable

log = logging.getLogger(__name__)

TABULAR_FOLDS = 5
TABULAR_SEED = 42


def _write_predictions(predictions: DataFrame, output: str) -> DataFrame:
    written = write_parquet(predictions, output)
    log.info("Wrote %d predictions to %s", written.count, output)
    return written.rows


def score_examples(
    spark: SparkSession,
    data_set: str,
    models: str,
    output: str,
    model_name: str = CURRENT_MODEL,
) -> DataFrame:
    """Score every example in a dataset with a stored model, and write the predictions with their labels."""
    storage.require_new_output(spark, output)
    model = scoring.find_model(archives.read_stored_models(spark, models), model_name)
    return _write_predictions(
        scoring.scored_examples(archives.read_examples(spark, data_set), model), output
    )


def score_nonlinear(
    spark: SparkSession, data_set: str, model: str, output: str
) -> DataFrame:
    """Score every example in a dataset with a ``model`` from ``train_nonlinear``, and write the predictions."""
    storage.require_new_output(spark, output)
    storage.require_input(spark, model, "model")
    model_df = read_parquet(spark, model, schemas.FACTOR_MODEL)
    predictions_df = factors.with_prediction(
        archives.read_examples(spark, data_set), model_df
    )
    return _write_predictions(
        predictions_df.selectExpr(
            "example_id", "prediction", "delay_weather_min AS label"
        ),
        output,
    )


def score_departures(
    spark: SparkSession,
    departures: str,
    events: str,
    models: str,
    output: str,
    model_name: str = CURRENT_MODEL,
) -> DataFrame:
    """Match every departure with its weather and write a stored model's forecast of its weather delay."""
    storage.require_new_output(spark, output)
    model = scoring.find_model(archives.read_stored_models(spark, models), model_name)
    departures_df, events_df = archives.read_archives(spark, departures, events)
    return _write_predictions(
        scoring.forecasts(departures_df, events_df, model), output
    )


def _save_tabular(
    spark: SparkSession, model: LinearModel | None, table: str
) -> DataFrame:
    written = VersionedTable(spark, table, schemas.TABULAR_MODEL).write(
        tabular.model_to_dataframe(spark, model)
    )
    log.info("Saved the tabular model to %s", written.path)
    return written.rows


def _load_tabular(spark: SparkSession, table: str) -> LinearModel | None:
    row = VersionedTable(spark, table, schemas.TABULAR_MODEL).read().first()
    return row and tabular.model_from_row(row)


def _validate_tabular(
    pairs_df: DataFrame, table: str, folds: int, seed: int
) -> DataFrame:
    with storage.scratch_scope(spark := pairs_df.sparkSession):
        trials = tabular.validate(pairs_df, folds, seed)
    _save_tabular(spark, trials[-1].model, table)
    evaluation_expr = (
        f"IF(fold = {folds}, 'test', concat('fold_', fold + 1)) AS evaluation"
    )
    return validation.trials_to_dataframe(spark, trials).selectExpr(
        evaluation_expr, "train_rows", "test_rows", "mae"
    )


def train_tabular(
    spark: SparkSession,
    departures: str,
    events: str,
    table: str,
    folds: int = TABULAR_FOLDS,
    seed: int = TABULAR_SEED,
) -> DataFrame:
    """Train a departure delay model on destination weather and elapsed times, and save it to ``table``.

    Returns the mean absolute error for each fold and for the final 20% holdout test set.
    """
    pairs_df = tabular.build_model_pairs(
        *archives.read_archives(spark, departures, events)
    )
    return _validate_tabular(pairs_df, table, folds, seed)


def train_merged(
    spark: SparkSession,
    merged: str,
    table: str,
    folds: int = TABULAR_FOLDS,
    seed: int = TABULAR_SEED,
) -> DataFrame:
    """Validate and save the tabular model as ``train_tabular`` does, from a merged file instead of the archives."""
    return _validate_tabular(
        archives.read_merged_flights(spark, merged), table, folds, seed
    )


def fit_merged(spark: SparkSession, merged: str, table: str) -> DataFrame:
    """Fit the tabular model on all pairs in a merged file, and save it to ``table`` with its scaling and categories."""
    return _save_tabular(
        spark, tabular.fit(archives.read_merged_flights(spark, merged)), table
    )


def forecast_merged(
    spark: SparkSession,
    merged: str,
    model: str,
    output: str,
    tail_number: str | None = None,
) -> DataFrame:
    """Write a saved tabular ``model``'s forecast for every pair in a merged file, optionally for one aircraft only.

    Pairs need both elapsed times but no label. ``unseen_category`` flags a type or severity not seen in training.
    """
    storage.require_new_output(spark, output)
    pairs_df = archives.read_merged_flights(spark, merged)
    if tail_number is not None:
        pairs_df = pairs_df.where(pairs_df.tail_number == tail_number)
    predictions_df = tabular.forecast_pairs(
        pairs_df, _load_tabular(spark, model), ["tail_number", "unseen_category"]
    )
    return _write_predictions(predictions_df, output)


def forecast_aircraft(
    spark: SparkSession,
    departures: str,
    events: str,
    tail_number: str,
    model: str | None = None,
) -> DataFrame:
    """Predict the departure delay of one aircraft's flights for each weather event at their destination.

    ``model`` is a table written by ``train_tabular``. If omitted, a model is fitted on all flights.
    """
    pairs = tabular.SameDayPairs(*archives.read_archives(spark, departures, events))
    forecast_df = tabular.aircraft_forecast(
        pairs, _load_tabular(spark, model) if model else pairs.fit(), tail_number
    )
    written = write_parquet(forecast_df, storage.scratch_path(spark, "forecast"))
    if not written.count:
        log.warning("There is no data for the aircraft %s", tail_number)
    return written.rows


def forecast_flights(
    spark: SparkSession,
    departures: str,
    events: str,
    output: str,
    model: str | None = None,
) -> DataFrame:
    """Write the flights that the tabular model predicts will be delayed, and return a summary by flight number.

    ``model`` is a table written by ``train_tabular``. If omitted, a model is fitted on all flights.
    """
    storage.require_new_output(spark, output)
    pairs = tabular.SameDayPairs(*archives.read_archives(spark, departures, events))
    summary_path = storage.scratch_path(spark, "flights")
    with storage.scratch_scope(spark):
        predictions_df = tabular.forecast_pairs(
            pairs.rows(), _load_tabular(spark, model) if model else pairs.fit()
        )
        forecasts_df = storage.materialize(predictions_df, "forecasts")
        write_summary = partial(
            write_parquet, tabular.delays_by_flight_number(forecasts_df), summary_path
        )
        write_delayed = partial(
            _write_predictions, forecasts_df.where("predicted_delay_min > 0"), output
        )
        return run_concurrently(spark, write_summary, write_delayed)[0].rows


def forecast_downloads(
    spark: SparkSession,
    departures: str,
    events: str,
    reports: str,
    feed: str,
    output: str,
) -> DataFrame:
    """Forecast newly downloaded flights with a tabular model trained on the archives, staging both as merged files.

    Under ``output``, merged files go to ``training`` and ``new``, the model to ``model`` and results to ``forecasts``.
    """
    storage.require_new_output(spark, output)

    def train_model() -> None:
        prepare.merge_destinations(spark, departures, events, f"{output}/training")
        fit_merged(spark, f"{output}/training", f"{output}/model")

    run_concurrently(
        spark,
        train_model,
        partial(prepare.merge_downloads, spark, reports, feed, f"{output}/new"),
    )
    return forecast_merged(
        spark, f"{output}/new/csv", f"{output}/model", f"{output}/forecasts"
    )
