"""Holdout validation, cross-validation and backtesting.

Rows are assigned to numbered folds. One pass aggregates each fold, every model is fitted from the aggregates
of its training folds, and a second pass evaluates all models on their test folds. The number of passes
does not depend on the number of folds, settings or iterations, and input rows are never shuffled.
"""

import operator
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop import schemas
from groundstop.errors import TooFewRowsError
from groundstop.models.encoding import WEATHER_ENCODING, Encoding
from groundstop.models.linear import LinearModel, FitConfig, fit
from groundstop.models.metrics import Metrics, mean_errors
from groundstop.models.moments import (
    Cell,
    Moments,
    collect_cells_by,
    aggregate_encoded_cells,
)
from groundstop.operators import sampling
from groundstop.plans.examples import ID_COLUMNS
from groundstop.session import create_small_dataframe

_TRAIN, _TEST = 0, 1


@dataclass(frozen=True)
class Trial:
    """A model trained with ``fold`` held out, and its metrics on that fold."""

    setting: FitConfig
    fold: int
    train_rows: int
    test_rows: int
    model: LinearModel
    seconds: float
    metrics: Metrics = Metrics()
    tested: Moments | None = None


def fit_trials(
    cells_by_fold: Mapping[int, Sequence[Cell]],
    settings: Sequence[FitConfig],
    encoding: Encoding,
    is_train_fold: Callable[[int, int], bool],
) -> list[Trial]:
    """Fit each setting per test fold on the folds where ``is_train_fold(fold, test_fold)``, if they have any rows."""
    trials = []
    for test_fold, test_cells in cells_by_fold.items():
        train_cells = [
            cell
            for fold, cells in cells_by_fold.items()
            if is_train_fold(fold, test_fold)
            for cell in cells
        ]
        if not train_cells:
            continue
        train_moments = Moments.of(encoding, train_cells)
        test_moments = Moments.of(encoding, test_cells) if test_cells else None
        sizes = train_moments.count, test_moments.count if test_moments else 0
        for setting in settings:
            start_time = time.perf_counter()
            model = fit(train_moments, setting)
            trials.append(
                Trial(
                    setting,
                    test_fold,
                    *sizes,
                    model,
                    time.perf_counter() - start_time,
                    tested=test_moments
                )
            )
    return trials


def measured(trials: Sequence[Trial], rows: DataFrame) -> list[Trial]:
    """Evaluate each trial on its test ``fold`` and return the trials with their metrics."""
    trial_errors = mean_errors(
        rows, F.col("fold"), [(trial.fold, trial.model) for trial in trials]
    )
    return [
        replace(t, metrics=Metrics.of(t.model, t.tested, errors))
        for t, errors in zip(trials, trial_errors, strict=True)
    ]


def _collect_cells_by_fold(
    rows: DataFrame, encoding: Encoding
) -> dict[int, list[Cell]]:
    return collect_cells_by(aggregate_encoded_cells(rows, encoding, ["fold"]), "fold")


def hold_out(
    examples: DataFrame, settings: Sequence[FitConfig], train_share: float, seed: int
) -> list[Trial]:
    """Fit and evaluate each setting on a single random train/test split of the examples."""
    fold = F.when(
        sampling.in_training_set(ID_COLUMNS, train_share, seed), _TRAIN
    ).otherwise(_TEST)
    folds_df = examples.withColumn("fold", fold)
    cells_by_fold = {_TEST: []} | _collect_cells_by_fold(folds_df, WEATHER_ENCODING)
    if _TRAIN not in cells_by_fold:
        raise TooFewRowsError("The split leaves no rows to train on")
    return measured(
        fit_trials(cells_by_fold, settings, WEATHER_ENCODING, operator.lt), folds_df
    )


def cross_validate(
    folds_df: DataFrame,
    settings: Sequence[FitConfig],
    encoding: Encoding = WEATHER_ENCODING,
    is_train_fold: Callable[[int, int], bool] = operator.ne,
) -> list[Trial]:
    """For each setting and value of column ``fold``, fit on the other folds and evaluate on that one.

    ``is_train_fold(fold, test_fold)`` can restrict which of the other folds are used for training.
    A trial's ``seconds`` is its own fit time plus an equal share of the two passes common to all trials.
    """
    start_time = time.perf_counter()
    trials = measured(
        fit_trials(
            _collect_cells_by_fold(folds_df, encoding),
            settings,
            encoding,
            is_train_fold,
        ),
        folds_df,
    )
    shared_seconds = (
        time.perf_counter() - start_time - sum(trial.seconds for trial in trials)
    )
    return [
        replace(trial, seconds=trial.seconds + shared_seconds / len(trials))
        for trial in trials
    ]


def backtest(examples: DataFrame, setting: FitConfig) -> list[Trial]:
    """Run an expanding-window backtest, using each calendar year after the first as a test ``fold``."""
    folds_df = examples.withColumn("fold", F.year("departure_ts"))
    return measured(
        fit_trials(
            _collect_cells_by_fold(folds_df, WEATHER_ENCODING),
            [setting],
            WEATHER_ENCODING,
            operator.lt,
        ),
        folds_df,
    )


def out_of_fold_prediction(folds_df: DataFrame, setting: FitConfig) -> Column:
    """Return a column that scores each row with the model trained on all other folds."""
    trials = fit_trials(
        _collect_cells_by_fold(folds_df, WEATHER_ENCODING),
        [setting],
        WEATHER_ENCODING,
        operator.ne,
    )
    fold_predictions = [
        F.when(F.col("fold") == t.fold, t.model.prediction())
        for t in trials
        if not t.model.diverged
    ]
    return F.coalesce(*fold_predictions, F.lit(None).cast("double"))


def trials_to_dataframe(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial with its setting, row counts, coefficients, metrics and duration."""
    rows = [
        (
            str(t.setting.model_type),
            t.setting.reg_param,
            t.fold,
            t.train_rows,
            t.test_rows,
        )
        + (t.model.intercept, t.model.weights, *t.metrics, t.model.diverged, t.seconds)
        for t in trials
    ]
    return create_small_dataframe(spark, rows, schemas.TRIALS)


def compare_candidates(trials: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Average each candidate's metrics across folds. ``is_best`` marks the first candidate with the lowest MSE.

    If any of a candidate's fits diverged, it is flagged as ``diverged`` and its metrics are null.
    """
    diverged = F.bool_or("diverged")
    means = [
        F.when(~diverged, F.avg(name)).alias(name)
        for name in ("mae", "mse", "rmse", "r2")
    ]
    summary = trials.groupBy(*group_cols).agg(
        diverged.alias("diverged"), *means, F.lit(False).alias("is_best")
    )
    candidates = sorted(summary.collect())
    best = min(
        (row for row in candidates if not row.diverged),
        key=lambda row: row.mse,
        default=None,
    )
    return create_small_dataframe(
        trials.sparkSession,
        [(*row[:-1], row is best) for row in candidates],
        summary.schema,
    )
