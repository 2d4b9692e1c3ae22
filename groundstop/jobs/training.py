"""Jobs that explore a saved dataset and use it to train and validate weather delay models."""

import logging
from collections.abc import Sequence
from dataclasses import astuple
from functools import partial
from itertools import batched, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop import schemas, storage
from groundstop.errors import InvalidSetting
from groundstop.jobs.steps import stage
from groundstop.models import factors, fitting, selection, validation
from groundstop.models.linear import (
    ITERATIONS,
    PENALTY,
    Intercept,
    ModelType,
    FitConfig,
    Solver,
)
from groundstop.models.metrics import regression_metrics
from groundstop.models.scoring import CURRENT_MODEL, find_model
from groundstop.operators import sampling
from groundstop.operators.folds import with_folds
from groundstop.operators.sampling import RANDOM_SEED_SENTINEL
from groundstop.plans import matching, quality
from groundstop.plans.examples import ID_COLUMNS, sample_with_total, value_counts
from groundstop.session import run_concurrently, create_small_dataframe
from groundstop.sources import archives
from groundstop.sources.files import read_parquet, write_parquet
from groundstop.sources.tables import PartitionedTable, VersionedTable, fingerprint

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
TRAIN_FRACTION = 0.8
FOLDS = 4
FOLD_SEED = 5
PENALTY_GRID = (0.0001, 0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0, 10000.0)

_SETTINGS_PER_PASS = 32


def explore(spark: SparkSession, data_set: str) -> DataFrame:
    """List every weather type and severity in a dataset, with its feature index and example count."""
    return value_counts(archives.read_examples(spark, data_set))


def _load_examples(
    spark: SparkSession, data_set: str, subset: float, seed: int
) -> tuple[DataFrame, int]:
    seed = sampling.resolve_seed(seed)
    log.info("Using seed %d", seed)
    return (
        sampling.sample_rows(
            archives.read_examples(spark, data_set), ID_COLUMNS, subset, seed
        ),
        seed,
    )


def preview(
    spark: SparkSession,
    data_set: str,
    count: int = PREVIEW_ROWS,
    seed: int = RANDOM_SEED_SENTINEL,
) -> DataFrame:
    """Return a random sample of ``count`` examples along with the dataset's total row count."""
    examples_df, seed = _load_examples(spark, data_set, subset=1.0, seed=seed)
    return sample_with_total(examples_df, count, seed)


def _report_unexpected(examples: DataFrame, report: str | None) -> None:
    unexpected_df = quality.find_unexpected_values(examples, "origin_airport")
    write_result = write_parquet(
        unexpected_df,
        report or storage.scratch_path(examples.sparkSession, "unexpected"),
    )
    log.info(
        "%d unexpected types and severities set no feature; they are listed in %s",
        write_result.count,
        write_result.path,
    )
    if report is None and log.isEnabledFor(logging.INFO):
        for row in write_result.rows.toLocalIterator():
            log.info(
                "Unexpected %s %r in %d examples", row.field, row.value, row.occurrences
            )


def train(
    spark: SparkSession,
    data_set: str,
    split: float = TRAIN_FRACTION,
    reg_param: float = PENALTY,
    iterations: int = ITERATIONS,
    solver: Solver = Solver.EXACT,
    subset: float = 1.0,
    seed: int = RANDOM_SEED_SENTINEL,
    report: str | None = None,
) -> DataFrame:
    """Train linear, lasso and ridge models on a random ``split`` fraction of a dataset and test on the rest.

    A ``subset`` below 1 first downsamples the dataset to that fraction. Unexpected types and severities are written
    to the ``report`` table if given, and logged otherwise. Returns each model's weights and metrics.
    """
    if report:
        storage.require_new_output(spark, report)
    configs = [
        FitConfig(model_type, reg_param, solver, iterations=iterations)
        for model_type in ModelType
    ]
    examples_df, seed = _load_examples(spark, data_set, subset, seed)
    run_holdout = partial(validation.hold_out, examples_df, configs, split, seed)
    trials, _ = run_concurrently(
        spark, run_holdout, partial(_report_unexpected, examples_df, report)
    )
    for trial in trials:
        name = trial.setting.model_type
        model = trial.model
        log.info(
            "%s: intercept %s, weights %s, %s",
            name,
            model.intercept,
            model.weights,
            trial.metrics,
        )
    return validation.trials_to_dataframe(spark, trials).drop("fold", "seconds")


def cross_validate(
    spark: SparkSession,
    data_set: str,
    model_type: ModelType = ModelType.LINEAR,
    folds: int = FOLDS,
    reg_param: float = PENALTY,
    iterations: int = ITERATIONS,
    solver: Solver = Solver.EXACT,
    intercept: Intercept = Intercept.PENALISED,
    subset: float = 1.0,
    seed: int = RANDOM_SEED_SENTINEL,
) -> DataFrame:
    """Cross-validate one model type on seeded random folds of a dataset.

    The same seed produces the same folds; -1 generates a random seed and logs it. A ``subset`` below 1 first
    downsamples the dataset to that fraction. Returns each fold's weights, metrics and duration.
    """
    config = FitConfig(model_type, reg_param, solver, intercept, iterations)
    examples_df, seed = _load_examples(spark, data_set, subset, seed)
    trials = validation.cross_validate(
        with_folds(examples_df, ID_COLUMNS, folds, seed), [config]
    )
    for trial in trials:
        log.info("Fold %d took %.2f s: %s", trial.fold, trial.seconds, trial.metrics)
    return validation.trials_to_dataframe(spark, trials)


def sweep(
    spark: SparkSession,
    data_set: str,
    table: str,
    grid: Sequence[float] = PENALTY_GRID,
    folds: int = FOLDS,
    iterations: int = ITERATIONS,
    solver: Solver = Solver.EXACT,
    seed: int = FOLD_SEED,
    model_types: Sequence[ModelType] = tuple(ModelType),
    intercept: Intercept = Intercept.PENALISED,
    subset: float = 1.0,
) -> DataFrame:
    """Run a cross-validated grid search over ``model_types`` and the penalties in ``grid`` to find the best config.

    Weights and metrics for every config and fold are appended to ``table``. Configs already recorded for the
    same input files and options are skipped. A fit that diverges is flagged and the sweep continues.
    A ``subset`` below 1 first downsamples the dataset to that fraction.
    """
    if seed == RANDOM_SEED_SENTINEL:
        raise InvalidSetting(
            "A sweep needs a fixed seed, so that a restart gets the same folds"
        )
    requested_configs = dict.fromkeys(
        FitConfig(model_type, penalty, solver, intercept, iterations)
        for model_type in model_types
        for penalty in grid
    )
    options = f"{folds=} {seed=} {solver=!s} {iterations=} {intercept=!s} {subset=}"
    experiment_id = f"{fingerprint(spark, data_set)} {options}"
    results_table = PartitionedTable(spark, table, schemas.SWEEP_RESULTS, "run")

    def read_results() -> DataFrame:
        return results_table.read().where(F.col("experiment") == experiment_id)

    run_ids = results_table.finished()
    completed_keys = (
        set(read_results().select("model_type", "reg_param").distinct().collect())
        if run_ids
        else set()
    )
    pending_configs = [
        config
        for config in requested_configs
        if (config.model_type, config.reg_param) not in completed_keys
    ]
    log.info(
        "%d of %d settings are left to run",
        len(pending_configs),
        len(requested_configs),
    )
    if pending_configs:
        examples_df, _ = _load_examples(spark, data_set, subset, seed)
        folds_df = with_folds(examples_df, ID_COLUMNS, folds, seed)
        for run_id, configs in enumerate(
            batched(pending_configs, _SETTINGS_PER_PASS), max(run_ids, default=0) + 1
        ):
            trials_df = validation.trials_to_dataframe(
                spark, validation.cross_validate(folds_df, configs)
            )
            results_table.add(
                run_id,
                trials_df.withColumn("experiment", F.lit(experiment_id)).coalesce(1),
            )

    in_grid_df = read_results().where(
        (F.col("model_type") == str(ModelType.LINEAR)) | F.col("reg_param").isin(*grid)
    )
    requested_df = in_grid_df.where(F.col("model_type").isin(*map(str, model_types)))
    return validation.compare_candidates(requested_df, ["model_type", "reg_param"])


def _save_models(models: DataFrame, table: str) -> DataFrame:
    write_result = VersionedTable(models.sparkSession, table, models.schema).write(
        models
    )
    log.info("Saved %d models to %s", write_result.count, write_result.path)
    return write_result.rows


def fit(
    spark: SparkSession,
    data_set: str,
    table: str,
    reg_param: float = PENALTY,
    iterations: int = ITERATIONS,
    solver: Solver = Solver.EXACT,
    intercept: Intercept = Intercept.FREE,
) -> DataFrame:
    """Fit linear, lasso and ridge models on the full dataset and save them to ``table`` for scoring."""
    configs = [
        FitConfig(model_type, reg_param, solver, intercept, iterations)
        for model_type in ModelType
    ]
    return _save_models(
        fitting.fit_models(archives.read_examples(spark, data_set), configs).coalesce(
            1
        ),
        table,
    )


def fit_airports(
    spark: SparkSession, data_set: str, table: str, reg_param: float = PENALTY
) -> DataFrame:
    """Fit a ridge model for each origin airport in a dataset and write the models to ``table``."""
    models_df = fitting.fit_airport_models(
        archives.read_examples(spark, data_set), FitConfig(ModelType.RIDGE, reg_param)
    )
    return _save_models(models_df, table)


def match_and_fit(
    spark: SparkSession,
    departures: str,
    events: str,
    output: str,
    reg_param: float = PENALTY,
) -> DataFrame:
    """Match the archives, fit a ridge model and save it as the current model, in one restartable run.

    Under ``output``, writes the dataset to ``matched`` and the model to ``models``. A rerun with the
    same ``output`` skips the matching stage unless an archive has changed.
    """
    config = FitConfig(ModelType.RIDGE, reg_param)

    def write_matched_examples(stage_path: str) -> None:
        flights_df, events_df = archives.read_archives(spark, departures, events)
        write_result = write_parquet(
            matching.matched_examples(flights_df, events_df), stage_path
        )
        log.info("Saved %d examples to %s", write_result.count, stage_path)

    fingerprints = run_concurrently(
        spark, *[partial(fingerprint, spark, path) for path in (departures, events)]
    )
    examples_df = archives.read_examples(
        spark, stage(spark, f"{output}/matched", write_matched_examples, *fingerprints)
    )
    model_df = fitting.fit_models_from_moments(
        spark, fitting.weather_moments(examples_df), {CURRENT_MODEL: config}
    )
    return _save_models(model_df.coalesce(1), f"{output}/models")


def promote(
    spark: SparkSession,
    data_set: str,
    models: str,
    output: str,
    model_types: Sequence[ModelType] = tuple(ModelType),
    penalties: Sequence[float] = (PENALTY,),
    intercepts: Sequence[Intercept] = (Intercept.PENALISED, Intercept.NONE),
    subset: float = 1.0,
    seed: int = FOLD_SEED,
) -> DataFrame:
    """Select a model on past years and publish it if it outperforms the current one in ``models`` on the latest year.

    Writes every candidate's weights and errors to ``output/candidates`` and returns them. On promotion, writes a new
    version of the model table to ``output/models``; it retains the replaced model and can be the next run's input.
    A restart reuses the candidates only if the files of both inputs and all options are unchanged.
    """
    param_grid = product(model_types, penalties, intercepts)
    configs = list(
        dict.fromkeys(
            FitConfig(model_type, penalty, intercept=intercept)
            for model_type, penalty, intercept in param_grid
        )
    )
    stored_models_df = archives.read_stored_models(spark, models)
    examples_df, seed = _load_examples(spark, data_set, subset, seed)

    def evaluate_candidates(stage_path: str) -> None:
        write_parquet(
            selection.candidates(
                examples_df, configs, find_model(stored_models_df)
            ).coalesce(1),
            stage_path,
        )

    fingerprints = run_concurrently(
        spark, *[partial(fingerprint, spark, path) for path in (data_set, models)]
    )
    candidates_path = stage(
        spark,
        f"{output}/candidates",
        evaluate_candidates,
        *fingerprints,
        list(map(astuple, configs)),
        subset,
        seed,
    )
    candidates_df = read_parquet(spark, candidates_path, schemas.CANDIDATES)
    if best_candidate := candidates_df.where("promoted").first():
        updated_models_df = selection.promote_model(
            stored_models_df, best_candidate
        ).coalesce(1)
        published_path = stage(
            spark,
            f"{output}/models",
            partial(write_parquet, updated_models_df),
            candidates_path,
        )
        log.info(
            "Promoted %s to the current model in %s",
            best_candidate.model_type,
            published_path,
        )
    else:
        log.info("No candidate beats the current model")
    return candidates_df


def train_nonlinear(spark: SparkSession, data_set: str, output: str) -> DataFrame:
    """Train a weather delay model on weather, airport and time features, and forecast the held-out latest year.

    Under ``output``, writes ``model``, ``forecasts`` (predictions and a per-weather-class mean baseline) and
    ``metrics`` (errors for both). Returns the forecasts, which are empty if the dataset has fewer than two years.
    """
    storage.require_new_output(spark, output)
    examples_df = archives.read_examples(spark, data_set)
    year = F.year("departure_ts")
    first_year, latest_year = examples_df.agg(F.min(year), F.max(year)).first()
    if first_year == latest_year:
        log.warning("The data set has fewer than two years, so none can be held out")
        return create_small_dataframe(spark, [], schemas.HELD_OUT_FORECASTS)
    is_train = F.expr(
        f"departure_ts < make_timestamp_ntz({latest_year}, 1, 1, 0, 0, 0)"
    )
    training_cells = factors.aggregate_training_cells(examples_df.where(is_train))
    model_df = write_parquet(factors.fit(training_cells), f"{output}/model").rows
    predictions_df = factors.with_prediction(
        factors.with_class_mean(examples_df.where(~is_train), training_cells), model_df
    )
    labelled_df = predictions_df.withColumnRenamed("delay_weather_min", "label")
    forecasts_df = write_parquet(
        labelled_df.select(schemas.HELD_OUT_FORECASTS.names), f"{output}/forecasts"
    ).rows
    unpivoted_df = forecasts_df.selectExpr(
        "label",
        "stack(2, 'model', prediction, 'baseline', baseline) AS (name, prediction)",
    )
    for metrics in write_parquet(
        regression_metrics(unpivoted_df, ["name"]), f"{output}/metrics"
    ).rows.collect():
        log.info("On %d: %s", latest_year, metrics.asDict())
    return forecasts_df
