"""Compute the sufficient statistics for a least-squares fit in a single aggregation.

Squared error depends on the data only through the means and covariances of the features and label. Rows with the
same category values share a one-hot encoding, so Spark aggregates only the numeric columns per *cell*, a combination
of category values. The weather features have at most 56 cells. Cells can be merged, so one pass covers every fold,
penalty and iteration. All moments are centred to avoid precision loss for large values with low variance.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.models.encoding import Encoding

Cell = Mapping[str, object]


def cell_moments(
    df: DataFrame, keys: Sequence[Column | str], measures: Sequence[str]
) -> DataFrame:
    """Compute the row count and the means and population covariances of ``measures``, grouped by ``keys``.

    Results are exact for columns that are constant within a group.
    """
    varies = {name: f"min({name}) < max({name})" for name in measures}
    means = [
        f"IF({varies[name]}, avg({name}), min({name})) AS mean_{name}"
        for name in measures
    ]
    covariances = [
        f"IF({varies[a]} AND {varies[b]}, covar_pop({a}, {b}), 0) AS cov_{a}_{b}"
        for a, b in combinations_with_replacement(measures, 2)
    ]
    return df.groupBy(*keys).agg(
        *map(F.expr, ["count(*) AS rows", *means, *covariances])
    )


def pool_cells(
    cells: DataFrame, keys: Sequence[Column | str], measures: Sequence[str]
) -> DataFrame:
    """Re-aggregate stored ``cell_moments`` results by new ``keys``, centring on one cell's means for numerical stability."""
    first_cell = cells.first()
    offsets = {
        name: F.lit(first_cell[f"mean_{name}"] if first_cell else 0.0)
        for name in measures
    }
    delta = {name: F.col(f"mean_{name}") - offsets[name] for name in measures}

    def wavg(value: Column) -> Column:
        return F.sum(F.col("rows") * value) / F.sum("rows")

    means = [
        (offsets[name] + wavg(delta[name])).alias(f"mean_{name}") for name in measures
    ]
    covariances = [
        (
            wavg(F.col(f"cov_{a}_{b}") + delta[a] * delta[b])
            - wavg(delta[a]) * wavg(delta[b])
        ).alias(f"cov_{a}_{b}")
        for a, b in combinations_with_replacement(measures, 2)
    ]
    return cells.groupBy(*keys).agg(F.sum("rows").alias("rows"), *means, *covariances)


def covariance_columns(measures: Sequence[str]) -> list[list[str]]:
    """Return the covariance column names arranged as a symmetric matrix."""
    return [
        ["_".join(["cov", *sorted((a, b), key=measures.index)]) for b in measures]
        for a in measures
    ]


def null_unknown_categories(encoding: Encoding) -> list[Column]:
    """Return the categorical columns with unknown values set to null, which bounds the number of cells."""
    return [
        F.when(F.col(name).isin(*values), F.col(name)).alias(name)
        for name, values in encoding.categories.items()
    ]


def aggregate_encoded_cells(
    df: DataFrame, encoding: Encoding, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute cell moments for a predefined encoding, additionally grouped by ``group_cols``."""
    return cell_moments(
        df, [*group_cols, *null_unknown_categories(encoding)], encoding.measures
    )


def collect_cells(cells: DataFrame) -> list[Cell]:
    """Collect the output of ``aggregate_encoded_cells`` to the driver. The encoding bounds the number of cells."""
    return [row.asDict() for row in cells.collect()]


def collect_cells_by(cells: DataFrame, key: str) -> dict[object, list[Cell]]:
    """Collect the cells and group them by ``key``, in ascending key order."""
    grouped = defaultdict(list)
    for cell in collect_cells(cells):
        grouped[cell[key]].append(cell)
    return dict(sorted(grouped.items()))


@dataclass(frozen=True)
class Moments:
    """The mean vector and population covariance matrix of the features, followed by the label.

    Constant columns have exactly zero covariance.
    """

    encoding: Encoding
    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, encoding: Encoding, cells: Sequence[Cell]) -> "Moments":
        """Merge one or more cells, summing the within-cell and between-cell covariance."""
        measures = encoding.measures
        scales = encoding.numbers.values()
        offsets = np.array([*(scale.mean for scale in scales), 0.0])
        stddevs = np.array([*(scale.deviation for scale in scales), 1.0])
        counts = np.array([cell["rows"] for cell in cells])
        scaled_means = (
            np.array([[cell[f"mean_{name}"] for name in measures] for cell in cells])
            - offsets
        ) / stddevs
        cell_means = np.column_stack(
            [[encoding.flag_values(cell) for cell in cells], scaled_means]
        )

        mean = cell_means[0] + counts @ (cell_means - cell_means[0]) / counts.sum()
        covariance = (
            ((cell_means - mean).T * counts) @ (cell_means - mean) / counts.sum()
        )
        cov_cols = covariance_columns(measures)
        within_scatter = (
            np.array(
                [
                    [[cell[name] for cell in cells] for name in names]
                    for names in cov_cols
                ]
            )
            @ counts
        )
        covariance[-len(stddevs) :, -len(stddevs) :] += (
            within_scatter / counts.sum() / np.outer(stddevs, stddevs)
        )
        return cls(encoding, int(counts.sum()), mean, covariance)

    @property
    def products(self) -> np.ndarray:
        """The normalised Gram matrix: the mean of ``z[i] * z[j]`` over all rows, where ``z = [1, *features, label]``."""
        mean = np.append(1.0, self.mean)
        return np.outer(mean, mean) + np.pad(self.covariance, (1, 0))
