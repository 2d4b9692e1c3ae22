"""Least squares for categorical features of any cardinality, solved by conjugate gradient over the cell table.

Each cell has one active one-hot feature per categorical column, so multiplying by the normal matrix takes one pass
over the cells and the matrix is never materialized. Small cell tables are collected to the driver for these passes;
large ones stay distributed. Otherwise only the model is collected: one value and one weight per one-hot feature.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.errors import ConvergenceError
from groundstop.models.encoding import Encoding, Scale
from groundstop.models.linear import LinearModel
from groundstop.models.moments import covariance_columns
from groundstop.operators.joins import Lookup
from groundstop.shipping import ship_package

CELLS_IN_MEMORY = 100_000

_TOLERANCE = 1e-12
_STEPS_PER_WEIGHT = 20


@dataclass(frozen=True)
class Cells:
    """Materialized output of ``moments.cell_moments``, with an in-memory copy if the row count is small."""

    rows: DataFrame
    in_memory: pa.Table | None

    @classmethod
    def store(cls, cells: DataFrame) -> Self | None:
        """Materialize ``cells``, returning None if it is empty."""
        lookup = Lookup.store(cells, CELLS_IN_MEMORY)
        return (
            cls(lookup.rows, lookup.rows.toArrow() if lookup.is_small else None)
            if lookup.count
            else None
        )

    def among(self, column: str, values: Sequence[int]) -> Self:
        filtered = (
            None
            if self.in_memory is None
            else self.in_memory.filter(pc.field(column).isin(values))
        )
        return replace(
            self, rows=self.rows.where(F.col(column).isin(values)), in_memory=filtered
        )

    def values_of(self, column: str) -> list:
        table = (
            self.rows.select(column).distinct().toArrow()
            if self.in_memory is None
            else self.in_memory
        )
        return table[column].unique().to_pylist()

    def first(self) -> pa.Table:
        return (
            self.rows.limit(1).toArrow()
            if self.in_memory is None
            else self.in_memory[:1]
        )

    def add_up(self, batch_fn: Callable[[pa.Table], np.ndarray]) -> np.ndarray:
        """Apply ``batch_fn`` to disjoint batches covering all cells and sum the resulting vectors."""
        if self.in_memory is not None:
            return batch_fn(self.in_memory)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.atleast_1d(
                sum((batch_fn(pa.table(batch)) for batch in batches), 0.0)
            )
            yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

        ship_package(self.rows.sparkSession)
        sums = (
            self.rows.mapInArrow(sum_partition, "place long, value double")
            .groupBy("place")
            .sum("value")
        )
        return sums.toArrow().sort_by("place")[1].to_numpy()


def _stack_means(batch: pa.Table, measures: Sequence[str]) -> np.ndarray:
    return np.column_stack([batch[f"mean_{name}"] for name in measures])


def _numeric_moments(
    cells: Cells, measures: Sequence[str]
) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row count and the means, variances and within-cell covariances of ``measures``."""
    [origin] = _stack_means(cells.first(), measures)

    def sum_first_moments(batch: pa.Table) -> np.ndarray:
        return batch["rows"].to_numpy() @ np.insert(
            _stack_means(batch, measures) - origin, 0, 1, axis=1
        )

    count, *shifted_sums = cells.add_up(sum_first_moments)
    mean = origin + np.array(shifted_sums) / count

    def sum_second_moments(batch: pa.Table) -> np.ndarray:
        within_cov = [
            batch[name] for names in covariance_columns(measures) for name in names
        ]
        return batch["rows"].to_numpy() @ np.column_stack(
            [(_stack_means(batch, measures) - mean) ** 2, *within_cov]
        )

    between_var, *within_cov = (
        cells.add_up(sum_second_moments).reshape(-1, len(measures)) / count
    )
    return (
        count,
        mean,
        np.maximum(between_var + np.diagonal(within_cov), 0),
        np.array(within_cov),
    )


def fit_encoding(cells: Cells | None, base_encoding: Encoding) -> Encoding:
    """Fit the categories (sorted by code point, nulls last) and each numeric column's mean and standard deviation."""
    if cells is None:
        return base_encoding
    levels = {
        name: sorted(cells.values_of(name), key=lambda v: (v is None, v))
        for name in base_encoding.categories
    }
    _, means, variances, _ = _numeric_moments(cells, base_encoding.measures)
    scales = list(
        map(
            Scale,
            means.tolist(),
            [variance**0.5 or 1.0 for variance in variances.tolist()],
        )
    )
    categories = {name: tuple(values) for name, values in levels.items()}
    return Encoding(
        categories,
        dict(zip(base_encoding.numbers, scales[:-1], strict=True)),
        base_encoding.label,
    )


class _SparseFeatureMatrix:
    """Matrix of per-cell feature means for a batch, with one-hot features stored as indices."""

    def __init__(self, batch: pa.Table, encoding: Encoding):
        self._slots, self._flags = [], 0
        for name, values in encoding.categories.items():
            self._slots.append(
                self._flags
                + pc.index_in(
                    batch[name], pa.array(values, batch[name].type)
                ).to_numpy()
            )
            self._flags += len(values)
        means, stddevs = np.array(
            [(scale.mean, scale.deviation) for scale in encoding.numbers.values()]
        ).T
        self._numbers = (_stack_means(batch, encoding.numbers) - means) / stddevs

    def times(self, weights: np.ndarray) -> np.ndarray:
        return (
            sum(weights[idx] for idx in self._slots)
            + self._numbers @ weights[self._flags :]
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.append(
            sum(np.bincount(idx, values, self._flags) for idx in self._slots),
            values @ self._numbers,
        )


def fit_least_squares(cells: Cells, base_encoding: Encoding) -> LinearModel:
    """Fit an encoding to ``cells`` and return the minimum-norm least-squares model with an unpenalized intercept."""
    encoding = fit_encoding(cells, base_encoding)
    count, means, variances, within_cov = _numeric_moments(cells, encoding.measures)
    num_one_hot = len(encoding.slots)
    scales = [*(scale.deviation for scale in encoding.numbers.values()), 1.0]
    within_cov /= np.outer(scales, scales)
    x_mean = (
        cells.add_up(
            lambda batch: _SparseFeatureMatrix(batch, encoding).transposed_times(
                batch["rows"].to_numpy()
            )
        )
        / count
    )

    def covariance_with(
        value_fn: Callable[[pa.Table, _SparseFeatureMatrix], np.ndarray],
        row_weighted: bool,
    ) -> np.ndarray:
        def aggregate_batch(batch: pa.Table) -> np.ndarray:
            features = _SparseFeatureMatrix(batch, encoding)
            weighted = value_fn(batch, features) * (
                batch["rows"].to_numpy() / count if row_weighted else 1
            )
            return features.transposed_times(weighted) - x_mean * weighted.sum()

        return cells.add_up(aggregate_batch)

    def matvec(weights: np.ndarray, row_weighted: bool = True) -> np.ndarray:
        between_cov = covariance_with(
            lambda _, features: features.times(weights) - x_mean @ weights, row_weighted
        )
        return between_cov + np.pad(
            within_cov[:-1, :-1] @ weights[num_one_hot:], (num_one_hot, 0)
        )

    target = covariance_with(
        lambda batch, _: batch[f"mean_{encoding.label}"].to_numpy() - means[-1],
        row_weighted=True,
    )
    x_var = np.append(
        x_mean[:num_one_hot] * (1 - x_mean[:num_one_hot]), variances[:-1] > 0
    )
    precond = np.divide(1, x_var, out=np.zeros_like(x_var), where=x_var > 0)
    solution = _solve_conjugate_gradient(
        matvec,
        target + np.pad(within_cov[:-1, -1], (num_one_hot, 0)),
        precond,
        variances[-1] ** 0.5,
    )

    # Unpreconditioned iterations from 0 stay in the span of the data, so they reach the same fit with minimum norm.
    # Weight all cells equally in this solve so that rare categories do not slow convergence.
    min_norm = _solve_conjugate_gradient(
        lambda weights: matvec(weights, False),
        matvec(solution, False),
        1.0,
        np.linalg.norm(solution),
    )
    return LinearModel(
        encoding, float(means[-1] - x_mean @ min_norm), min_norm.tolist()
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    precond: np.ndarray | float,
    size: float,
) -> np.ndarray:
    """Run preconditioned conjugate gradient until the residual is negligible relative to ``target`` or ``size``."""
    solution = np.zeros_like(target)
    residual = target
    direction = precond * target
    error = residual @ direction
    tolerance_sq = _TOLERANCE**2 * max(error, size**2)
    for _ in range(_STEPS_PER_WEIGHT * len(target)):
        if error <= tolerance_sq:
            return solution
        product = matvec(direction)
        step = error / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        previous_error = error
        error = residual @ (precond * residual)
        direction = precond * residual + error / previous_error * direction
    raise ConvergenceError(
        f"The least-squares fit of {len(target):,} weights has not converged"
    )
