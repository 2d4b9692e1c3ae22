"""Model selection and promotion, using a train/validation/test split by year."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from groundstop import schemas
from groundstop.models.encoding import WEATHER_ENCODING
from groundstop.models.linear import Intercept, LinearModel, FitConfig, fit
from groundstop.models.moments import Moments, collect_cells_by, aggregate_encoded_cells
from groundstop.models.scoring import CURRENT_MODEL
from groundstop.session import create_small_dataframe


def candidates(
    examples: DataFrame, configs: Sequence[FitConfig], current_model: LinearModel | None
) -> DataFrame:
    """Train each config on all but the last two years, validate on the second-to-last and test on the last.

    The candidate with the lowest validation MSE is ``chosen``; ties are broken by model type name, then in favour of
    no intercept. It is ``promoted`` unless ``current_model`` has an equal or lower test MSE. All fits and metrics
    share a single pass over the examples. The result is empty if there are fewer than three years of data.
    """
    yearly_cells = aggregate_encoded_cells(
        examples.withColumn("year", F.year("departure_ts")), WEATHER_ENCODING, ["year"]
    )
    year_groups = list(collect_cells_by(yearly_cells, "year").values())
    if len(year_groups) < 3:
        return create_small_dataframe(examples.sparkSession, [], schemas.CANDIDATES)
    train_cells = [cell for cells in year_groups[:-2] for cell in cells]
    train, validation, test = (
        Moments.of(WEATHER_ENCODING, cells)
        for cells in (train_cells, *year_groups[-2:])
    )

    def run_trial(config: FitConfig) -> dict:
        model = fit(train, config)
        return {
            "model_type": str(config.model_type),
            "has_intercept": config.intercept != Intercept.NONE,
            "reg_param": config.reg_param,
            "objective": model.objective(train, config),
            "intercept": model.intercept,
            "weights": model.weights,
            "validation_mse": model.mse(validation),
            "test_mse": model.mse(test),
        }

    trials = list(map(run_trial, configs))
    current_mse = current_model and current_model.mse(test)
    best_trial = min(
        trials,
        key=lambda trial: (
            trial["validation_mse"],
            trial["model_type"],
            trial["has_intercept"],
        ),
    )
    should_promote = current_mse is None or best_trial["test_mse"] < current_mse
    rows = [
        (
            *trial.values(),
            current_mse,
            trial is best_trial,
            trial is best_trial and should_promote,
        )
        for trial in trials
    ]
    return create_small_dataframe(examples.sparkSession, rows, schemas.CANDIDATES)


def promote_model(stored_models: DataFrame, candidate: Row) -> DataFrame:
    """Return ``stored_models`` with ``candidate`` as the current model, archiving the previous one under a unique name."""
    models = stored_models.collect()
    existing_names = {model.model_name for model in models}
    archive_name = next(
        name
        for name in map("replaced_{}".format, count(1))
        if name not in existing_names
    )
    existing_rows = [
        (archive_name if name == CURRENT_MODEL else name, *rest)
        for name, *rest in models
    ]
    promoted_row = (
        CURRENT_MODEL,
        *(candidate[name] for name in schemas.STORED_MODELS.names[1:]),
    )
    return create_small_dataframe(
        stored_models.sparkSession,
        [promoted_row, *existing_rows],
        schemas.STORED_MODELS,
    )
