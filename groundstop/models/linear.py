"""Linear, lasso and ridge regression: configuration, fitting from moments, and prediction expressions."""

import json
import math
from dataclasses import dataclass
from enum import StrEnum

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from groundstop.errors import InvalidSetting
from groundstop.functions.numbers import zero_if_null
from groundstop.models import solvers
from groundstop.models.encoding import Encoding
from groundstop.models.moments import Moments

PENALTY = 0.1
ITERATIONS = 10_000

# An MSE this small relative to the label variance is treated as a perfect fit with rounding error.
_PERFECT_FIT_TOLERANCE = 1e-12


class ModelType(StrEnum):
    """The regularisation added to MSE / 2: none, L1 (``reg_param * sum|w|``) or L2 (``reg_param * sum(w^2) / 2``)."""

    LINEAR = "LIN_REG"
    LASSO = "LASSO_REG"
    RIDGE = "RIDGE_REG"


class Solver(StrEnum):
    """``EXACT`` finds the optimum. ``DESCENT`` reproduces the weights of ``pyspark.mllib``'s SGD trainers."""

    EXACT = "exact"
    DESCENT = "descent"


class Intercept(StrEnum):
    PENALISED = "penalised"
    FREE = "free"
    NONE = "none"


@dataclass(frozen=True)
class FitConfig:
    """Hyperparameters for fitting a model. ``reg_param`` is forced to 0 for ``ModelType.LINEAR``."""

    model_type: ModelType = ModelType.LINEAR
    reg_param: float = PENALTY
    solver: Solver = Solver.EXACT
    intercept: Intercept = Intercept.PENALISED
    iterations: int = ITERATIONS

    def __post_init__(self):
        for name, choices in (
            ("model_type", ModelType),
            ("solver", Solver),
            ("intercept", Intercept),
        ):
            value = getattr(self, name)
            if value not in choices:
                raise InvalidSetting(
                    f"Unknown {name} {value!r}; choose from {', '.join(choices)}"
                )
        if not 0 <= self.reg_param < math.inf:
            raise InvalidSetting(f"The penalty must be 0 or more, not {self.reg_param}")
        if self.iterations < 1:
            raise InvalidSetting(
                f"The iteration limit must be at least 1, not {self.iterations}"
            )
        reg_param = (
            0.0 if self.model_type == ModelType.LINEAR else float(self.reg_param)
        )
        object.__setattr__(self, "reg_param", reg_param)

    @property
    def l1(self) -> float:
        return self.reg_param if self.model_type == ModelType.LASSO else 0.0

    @property
    def l2(self) -> float:
        return self.reg_param if self.model_type == ModelType.RIDGE else 0.0


LEAST_SQUARES = FitConfig(ModelType.LINEAR, intercept=Intercept.FREE)
RIDGE = FitConfig(ModelType.RIDGE)


@dataclass(frozen=True)
class LinearModel:
    encoding: Encoding
    intercept: float
    weights: list[float]

    @property
    def diverged(self) -> bool:
        return not all(map(math.isfinite, [self.intercept, *self.weights]))

    def terms(self) -> dict:
        """Return coefficients for the raw columns: the intercept, per-category effects and unscaled numeric slopes."""
        terms = {"intercept": self.intercept}
        weights = iter(self.weights)
        for name, values in self.encoding.categories.items():
            effects = {value: next(weights) for value in values}
            terms[name] = {"if_null": effects.pop(None, 0.0), "effects": effects}
        for name, scale in self.encoding.numbers.items():
            terms[name] = next(weights) / scale.deviation
            terms["intercept"] -= terms[name] * scale.mean
        return terms

    def prediction(self) -> Column:
        """Build the prediction column without assembling a feature vector. The coefficients must be finite."""
        return predict(
            F.from_json(F.lit(json.dumps(self.terms())), terms_type(self.encoding)),
            self.encoding,
        )

    def mse(self, moments: Moments) -> float:
        """Compute the mean squared error on the data summarised by ``moments``."""
        coeffs = np.array([*self.weights, -1.0])
        covariance = moments.covariance
        mse = (
            coeffs @ covariance @ coeffs + (self.intercept + coeffs @ moments.mean) ** 2
        )
        return float(mse) if mse > _PERFECT_FIT_TOLERANCE * covariance[-1, -1] else 0.0

    def objective(self, moments: Moments, config: FitConfig) -> float:
        """Compute the training objective for ``config``: half the MSE plus the regularisation penalty."""
        penalised = np.array(
            self.weights + [self.intercept] * (config.intercept == Intercept.PENALISED)
        )
        penalty = (
            config.l1 * np.abs(penalised).sum()
            + config.l2 * (penalised @ penalised) / 2
        )
        return self.mse(moments) / 2 + float(penalty)


def terms_type(encoding: Encoding) -> str:
    """Return the Spark DDL schema for the result of ``LinearModel.terms``."""
    category_type = "struct<if_null: double, effects: map<string, double>>"
    fields = [f"{name}: {category_type}" for name in encoding.categories]
    fields += [f"{name}: double" for name in ("intercept", *encoding.numbers)]
    return f"struct<{', '.join(fields)}>"


def predict(terms: Column, encoding: Encoding) -> Column:
    """Build the prediction expression from the model coefficients in the ``terms`` struct column."""
    prediction = terms["intercept"]
    for name in encoding.categories:
        effect = zero_if_null(F.try_element_at(terms[name]["effects"], F.col(name)))
        prediction += F.when(F.isnull(name), terms[name]["if_null"]).otherwise(effect)
    for name in encoding.numbers:
        prediction += terms[name] * F.col(name)
    return prediction


def fit(moments: Moments, config: FitConfig) -> LinearModel:
    """Fit a model to the data summarised by ``moments``."""

    def solve(gram_matrix: np.ndarray, initial_intercept: float = 0.0) -> np.ndarray:
        solver_args = (
            gram_matrix[:-1, :-1],
            gram_matrix[:-1, -1],
            config.l1,
            config.l2,
            config.iterations,
        )
        if config.solver == Solver.EXACT:
            return solvers.minimise(*solver_args)
        return solvers.run_gradient_descent(
            *solver_args, start=initial_intercept * np.eye(1, len(gram_matrix) - 1)[0]
        )

    gram_matrix = moments.products
    match config.intercept:
        case Intercept.PENALISED:
            intercept, *weights = solve(gram_matrix, initial_intercept=1.0)
        case Intercept.FREE:
            weights = solve(moments.covariance)
            intercept = moments.mean[-1] - moments.mean[:-1] @ weights
        case Intercept.NONE:
            intercept, weights = 0.0, solve(gram_matrix[1:, 1:])
    return LinearModel(
        moments.encoding, float(intercept), [float(weight) for weight in weights]
    )
