"""Compute five regression metrics for any number of models in a single pass over the data."""

import json
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.models.linear import LinearModel, predict, terms_type
from groundstop.models.moments import Moments


class Metrics(NamedTuple):
    """Regression metrics. All are None for empty data or a diverged model; ``r2`` is also None for a constant label."""

    explained_variance: float | None = None
    mae: float | None = None
    mse: float | None = None
    rmse: float | None = None
    r2: float | None = None

    @classmethod
    def of(
        cls,
        model: LinearModel,
        test_moments: Moments | None,
        errors: tuple[float, float] | None,
    ) -> "Metrics":
        """Derive all metrics from a model's ``mean_errors`` result and the moments of the same evaluation data."""
        if errors is None:
            return cls()
        (mae, mse), weights, variance = (
            errors,
            np.array(model.weights),
            float(test_moments.covariance[-1, -1]),
        )
        bias = (
            model.intercept - test_moments.mean[-1] + weights @ test_moments.mean[:-1]
        )
        explained_variance = (
            max(weights @ test_moments.covariance[:-1, :-1] @ weights, 0) + bias**2
        )
        return cls(
            float(explained_variance),
            mae,
            mse,
            mse**0.5,
            1 - mse / variance if variance else None,
        )


def regression_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute regression metrics from the ``prediction`` and ``label`` columns, grouped by ``group_cols``.

    Explained variance follows Spark's definition: the mean of (prediction - mean label)^2.
    """
    mse = "avg(error * error)"
    metrics = (
        "var_pop(prediction) + avg(error) * avg(error) AS explained_variance",
        "avg(abs(error)) AS mae",
        f"{mse} AS mse",
        f"sqrt({mse}) AS rmse",
        f"IF(min(label) < max(label), 1 - try_divide({mse}, var_pop(label)), NULL) AS r2",
    )
    return (
        predictions.withColumn("error", F.expr("prediction - label"))
        .groupBy(*group_cols)
        .agg(*map(F.expr, metrics))
    )


def mean_errors(
    rows: DataFrame, part: Column, models: Sequence[tuple[int, LinearModel]]
) -> list[tuple[float, float] | None]:
    """Compute (MAE, MSE) for each (split ID, model) pair on the rows where ``part`` equals that split ID.

    All models must use the same columns. When several share a split, duplicate rows are aggregated into counts
    and scored once. Labels and precipitation have low cardinality, so this greatly reduces a large table.
    """
    models_by_split = defaultdict(dict)
    for index, (split_id, model) in enumerate(models):
        if not model.diverged:
            models_by_split[split_id][index] = model.terms()
    if not models_by_split:
        return [None] * len(models)

    encoding = models[0][1].encoding
    projected = rows.select(
        part.cast("string").alias("part"), *encoding.categories, *encoding.measures
    )
    has_shared_split = any(
        len(split_models) > 1 for split_models in models_by_split.values()
    )
    weighted = (
        projected.groupBy(*projected.columns).count()
        if has_shared_split
        else projected.withColumn("count", F.lit(1))
    )
    model_lookup = F.from_json(
        F.lit(json.dumps(models_by_split)),
        f"map<string, map<string, {terms_type(encoding)}>>",
    )
    exploded = weighted.select(
        "*", F.explode(F.try_element_at(model_lookup, "part")).alias("number", "terms")
    )
    scored = exploded.withColumn(
        "error", predict(F.col("terms"), encoding) - F.col(encoding.label)
    )
    mean_exprs = [
        F.expr(f"sum(count * {expr}) / sum(count)")
        for expr in ("abs(error)", "error * error")
    ]
    errors_by_model = {
        int(index): (mae, mse)
        for index, mae, mse in scored.groupBy("number").agg(*mean_exprs).collect()
    }
    return [errors_by_model.get(index) for index in range(len(models))]
