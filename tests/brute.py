"""Reference implementations of the models on in-memory feature matrices, used to validate the library."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tests.support import connect_duckdb

TYPES = ["Cold", "Fog", "Hail", "Precipitation", "Rain", "Snow", "Storm"]
SEVERITIES = ["Light", "Moderate", "Heavy", "Severe", "Other", "UNK"]


@dataclass
class Data:
    """Source rows, design matrix and targets. ``x`` holds the 14 features followed by an intercept column of ones."""

    rows: pd.DataFrame
    x: np.ndarray
    y: np.ndarray

    def where(self, mask) -> "Data":
        mask = np.asarray(mask)
        return Data(self.rows[mask], self.x[mask], self.y[mask])


def load(folder: str, sql: str = "FROM saved_examples ORDER BY example_id") -> Data:
    df = connect_duckdb(folder).sql(sql).df()
    one_hot_columns = [df["type"] == name for name in TYPES] + [
        df["severity"] == name for name in SEVERITIES
    ]
    x = np.column_stack([*one_hot_columns, df["precip_in"], np.ones(len(df))]).astype(
        float
    )
    return Data(df, x, df["delay_weather_min"].to_numpy())


def coefficients(row) -> np.ndarray:
    return np.array([*row.weights, row.intercept])


def solve_least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(x, y, rcond=1e-10)[0]


def _build_penalty_vector(penalty: float, free_intercept: bool) -> np.ndarray:
    return np.array([penalty] * 14 + [0.0 if free_intercept else penalty])


def ridge(data: Data, penalty: float = 0.1, free_intercept: bool = False) -> np.ndarray:
    """Fit ridge regression as augmented least squares, with one extra row per penalised weight."""
    penalty_rows = np.diag(
        np.sqrt(len(data.y) * _build_penalty_vector(penalty, free_intercept))
    )
    return solve_least_squares(
        np.vstack([data.x, penalty_rows]), np.concatenate([data.y, np.zeros(15)])
    )


def compute_lasso_kkt_violation(
    data: Data, w: np.ndarray, penalty: float, free_intercept: bool = False
) -> float:
    """Return the largest violation of the lasso KKT conditions, which is zero if and only if ``w`` is optimal."""
    gradient = data.x.T @ (data.x @ w - data.y) / len(data.y)
    bounds = _build_penalty_vector(penalty, free_intercept)
    return np.where(
        w == 0,
        np.maximum(np.abs(gradient) - bounds, 0),
        np.abs(gradient + bounds * np.sign(w)),
    ).max()


def run_gradient_descent(
    data: Data, l1: float = 0.0, l2: float = 0.0
) -> np.ndarray | None:
    """Run full-batch gradient descent and return the weights, or None if it diverges."""
    w = np.array([0.0] * 14 + [1.0])
    for iteration in range(1, 10_001):
        step = 1 / np.sqrt(iteration)
        w_next = (1 - step * l2) * w - step * data.x.T @ (data.x @ w - data.y) / len(
            data.y
        )
        w_next = np.sign(w_next) * np.maximum(np.abs(w_next) - step * l1, 0)
        w_prev = w
        w = w_next
        if np.abs(w).max() > 1e100:
            return None
        if iteration > 1 and np.linalg.norm(w - w_prev) < 0.001 * max(
            1, np.linalg.norm(w)
        ):
            break
    return w


def metrics(data: Data, w: np.ndarray) -> dict[str, float]:
    prediction = data.x @ w
    mse = np.mean((prediction - data.y) ** 2)
    return {
        "explained_variance": np.mean((prediction - data.y.mean()) ** 2),
        "mae": np.mean(np.abs(prediction - data.y)),
        "mse": mse,
        "rmse": np.sqrt(mse),
        "r2": 1 - mse / data.y.var() if data.y.var() else None,
    }
