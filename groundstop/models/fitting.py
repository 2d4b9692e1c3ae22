"""Fit weather delay models on a full dataset and compute feature correlations and importance."""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from groundstop import schemas
from groundstop.models.encoding import WEATHER_ENCODING
from groundstop.models.linear import LEAST_SQUARES, FitConfig, fit
from groundstop.models.moments import Moments, collect_cells, aggregate_encoded_cells
from groundstop.session import create_small_dataframe
from groundstop.shipping import ship_package

COLLINEARITY_THRESHOLD = 0.999999

# The columns to exclude in each ablation run.
FEATURE_GROUPS = {
    "nothing": (),
    "type": ("type",),
    "severity": ("severity",),
    "precipitation": ("precip_in",),
    "everything": ("type", "severity", "precip_in"),
}


def weather_moments(examples: DataFrame) -> Moments | None:
    """Compute the moments of the 14 weather features and the label. Return None if ``examples`` is empty."""
    cells = collect_cells(aggregate_encoded_cells(examples, WEATHER_ENCODING))
    return Moments.of(WEATHER_ENCODING, cells) if cells else None


def fit_models_from_moments(
    spark: SparkSession, moments: Moments | None, configs: dict[str, FitConfig]
) -> DataFrame:
    """Fit one model per named config and return stored-model rows with fit diagnostics.

    The result is empty if ``moments`` is None.
    """
    rows = []
    for name, config in configs.items() if moments else ():
        model = fit(moments, config)
        losses = (
            (None, None)
            if model.diverged
            else (model.objective(moments, config), model.mse(moments))
        )
        model_fields = (
            name,
            str(config.model_type),
            config.reg_param,
            model.intercept,
            model.weights,
        )
        rows.append((*model_fields, moments.count, model.diverged, *losses))
    return create_small_dataframe(spark, rows, schemas.FITTED_MODELS)


def fit_models(examples: DataFrame, configs: Sequence[FitConfig]) -> DataFrame:
    """Fit one model per config in a single pass over all examples. Models are named by type and penalty."""
    configs_by_name = {
        f"{config.model_type.lower()}_{config.reg_param:g}": config
        for config in configs
    }
    return fit_models_from_moments(
        examples.sparkSession, weather_moments(examples), configs_by_name
    )


def explode_coefficients(models: DataFrame) -> DataFrame:
    """Return one row per model and feature index (``slot``), intercept last. ``weight`` is null for diverged models."""
    exploded = models.selectExpr(
        "*", "posexplode(array_append(weights, intercept)) AS (slot, coefficient)"
    )
    return exploded.selectExpr(
        "* EXCEPT (weights, intercept, coefficient)",
        "IF(diverged, NULL, coefficient) AS weight",
    )


def fit_airport_models(examples: DataFrame, config: FitConfig) -> DataFrame:
    """Fit one model per origin airport in parallel. Each group has at most 56 cells, regardless of traffic."""
    arrow_schema = to_arrow_schema(schemas.AIRPORT_MODELS)

    def fit_airport(group: pa.Table) -> pa.Table:
        cells = group.to_pylist()
        moments = Moments.of(WEATHER_ENCODING, cells)
        model = fit(moments, config)
        row = (
            cells[0]["origin_airport"],
            moments.count,
            model.intercept,
            model.weights,
            model.mse(moments) ** 0.5,
        )
        return pa.table([[value] for value in row], schema=arrow_schema)

    ship_package(examples.sparkSession)
    cells = aggregate_encoded_cells(examples, WEATHER_ENCODING, ["origin_airport"])
    return cells.groupBy("origin_airport").applyInArrow(
        fit_airport, schemas.AIRPORT_MODELS
    )


def feature_correlations(examples: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the features and the label (last index); null if either is constant."""
    moments = weather_moments(examples)
    num_variables = WEATHER_ENCODING.width + 1
    covariance = (
        moments.covariance if moments else np.zeros((num_variables, num_variables))
    )
    rows = []
    for i, j in combinations(range(num_variables), 2):
        stddev_product = np.sqrt(covariance[i, i] * covariance[j, j])
        correlation = (
            float(np.clip(covariance[i, j] / stddev_product, -1, 1))
            if stddev_product
            else None
        )
        rows.append((i, j, correlation, abs(correlation or 0) > COLLINEARITY_THRESHOLD))
    return create_small_dataframe(examples.sparkSession, rows, schemas.CORRELATIONS)


def feature_group_importance(examples: DataFrame) -> DataFrame:
    """Refit least squares without each feature group and return the MSE and its ratio to the full model's MSE."""
    cells = collect_cells(aggregate_encoded_cells(examples, WEATHER_ENCODING))
    group_mse = {}
    for group, columns in FEATURE_GROUPS.items() if cells else ():
        moments = Moments.of(WEATHER_ENCODING.without(*columns), cells)
        mse = fit(moments, LEAST_SQUARES).mse(moments)
        # Reuse a near-equal MSE so floating-point noise does not imply a ranking between equivalent fits.
        group_mse[group] = next(
            (
                other
                for other in group_mse.values()
                if math.isclose(other, mse, rel_tol=1e-12)
            ),
            mse,
        )
    rows = [
        (group, mse, mse / group_mse["nothing"] if group_mse["nothing"] else None)
        for group, mse in group_mse.items()
    ]
    return create_small_dataframe(examples.sparkSession, rows, schemas.IMPORTANCE)
