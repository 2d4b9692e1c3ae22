"""Logistic regression for the probability that a departure is delayed by weather."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.errors import ConvergenceError
from groundstop.models.encoding import WEATHER_ENCODING
from groundstop.models.linear import LinearModel
from groundstop.models.moments import null_unknown_categories
from groundstop.storage import materialize

PENALTY = 0.01

_MAX_PASSES = 100
_SETTLED = 1e-10


def _log_odds(coeffs: np.ndarray) -> Column:
    intercept, *weights = coeffs.tolist()
    return LinearModel(WEATHER_ENCODING, intercept, weights).prediction()


def _log_loss(
    outcomes: DataFrame, coeffs: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the total negative log-likelihood, its gradient and its Hessian in a single aggregation by cell."""
    cells = (
        outcomes.withColumn("score", _log_odds(coeffs))
        .selectExpr("*", "1 / (1 + exp(-score)) AS chance")
        .selectExpr(
            "*",
            "examples * chance - delayed AS slope",
            "examples * chance * (1 - chance) AS bend",
        )
        .groupBy(*WEATHER_ENCODING.categories)
        .agg(
            F.expr(
                "sum(examples * (greatest(score, 0) + log1p(exp(-abs(score)))) - delayed * score) AS loss"
            ),
            F.expr("array(sum(slope), sum(slope * precip_in)) AS slopes"),
            F.expr(
                "array(sum(bend), sum(bend * precip_in), sum(bend * precip_in * precip_in)) AS bends"
            ),
        )
    )
    loss, gradient, hessian = 0.0, 0.0, 0.0
    for cell in cells.collect():
        # Within a cell, each feature vector is basis[0] + precip_in * basis[1].
        basis = np.array(
            [
                [1.0, *WEATHER_ENCODING.flag_values(cell), 0.0],
                np.eye(WEATHER_ENCODING.width + 1)[-1],
            ]
        )
        loss = loss + cell.loss
        gradient = gradient + cell.slopes @ basis
        hessian += basis.T @ np.array([cell.bends[:2], cell.bends[1:]]) @ basis
    return loss, gradient, hessian


def delay_probability(examples: DataFrame, reg_param: float = PENALTY) -> Column:
    """Fit a logistic regression to ``examples`` and return the predicted delay probability as a column.

    The fit minimises the mean log loss plus ``reg_param * sum(w^2) / 2``, with an unpenalised intercept. Examples
    with identical features are pre-aggregated, and Newton's method then needs only a few passes over the counts.
    """
    counts = examples.groupBy(
        *null_unknown_categories(WEATHER_ENCODING), *WEATHER_ENCODING.numbers
    ).agg(
        F.count("*").alias("examples"),
        F.count_if(F.col(WEATHER_ENCODING.label) > 0).alias("delayed"),
    )
    outcomes = materialize(counts, "outcomes")
    num_examples, num_delayed = outcomes.agg(
        F.sum("examples"), F.sum("delayed")
    ).first()
    if not num_delayed or num_delayed == num_examples:
        return F.lit(float(bool(num_delayed)))

    l2_penalties = num_examples * np.array([0.0] + [reg_param] * WEATHER_ENCODING.width)
    best_coeffs = np.array(
        [math.log(num_delayed / (num_examples - num_delayed))]
        + [0.0] * WEATHER_ENCODING.width
    )
    best_loss = math.inf
    step = np.zeros_like(best_coeffs)
    for _ in range(_MAX_PASSES):
        coeffs = best_coeffs - step
        loss, gradient, hessian = _log_loss(outcomes, coeffs)
        loss += l2_penalties @ coeffs**2 / 2
        if loss > best_loss:
            step /= 2
            continue
        best_coeffs = coeffs
        best_loss = loss
        gradient = gradient + l2_penalties * coeffs
        step = np.linalg.solve(hessian + np.diag(l2_penalties), gradient)
        if step @ gradient < _SETTLED * num_examples:
            return 1 / (1 + F.exp(-_log_odds(best_coeffs - step)))
    raise ConvergenceError(
        f"The logistic fit has not converged after {_MAX_PASSES} passes"
    )
