"""Solvers that minimise ``w' gram w / 2 - target' w + l1 * sum|w| + l2 * sum(w^2) / 2`` for low-dimensional models.

``gram`` and ``target`` are mean cross-products from ``Moments``, so ``gram @ w - target`` is exactly the
gradient of half the mean squared error over all rows, and iterations never rescan the data.
"""

import logging

import numpy as np

log = logging.getLogger(__name__)

DESCENT_TOLERANCE = 0.001
DIVERGENCE_LIMIT = 1e100

_RANK_TOLERANCE = 1e-11
_LASSO_TOLERANCE = 1e-11


def _soft_threshold(weights: np.ndarray, threshold: np.ndarray | float) -> np.ndarray:
    """Shrink each weight towards 0 by ``threshold`` without changing its sign."""
    return weights - np.minimum(np.maximum(weights, -threshold), threshold)


def run_gradient_descent(
    gram: np.ndarray,
    target: np.ndarray,
    l1: float,
    l2: float,
    max_iter: int,
    start: np.ndarray,
) -> np.ndarray:
    """Run full-batch gradient descent with the step sizes and stopping criterion of Spark's RDD-based trainers.

    May stop before reaching the optimum. Returns all-NaN weights on divergence, e.g. with a large ``l2``.
    """
    weights = start
    for iteration in range(1, max_iter + 1):
        step, previous = iteration**-0.5, weights
        weights = _soft_threshold(
            (1 - step * l2) * previous - step * (gram @ previous - target), step * l1
        )
        if not np.all(np.abs(weights) <= DIVERGENCE_LIMIT):
            return np.full_like(weights, np.nan)
        update_norm = np.linalg.norm(weights - previous)
        if iteration > 1 and update_norm < DESCENT_TOLERANCE * max(
            1.0, np.linalg.norm(weights)
        ):
            break
    return weights


def minimise(
    gram: np.ndarray, target: np.ndarray, l1: float, l2: float, max_iter: int
) -> np.ndarray:
    """Return the optimal weights, even if features are linearly dependent. All-zero features get weight 0."""
    weights = np.zeros_like(target)
    active = gram.diagonal() > 0
    if not active.any():
        return weights
    # Scale to a unit diagonal so rare one-hot features and large numeric features are solved equally accurately.
    hessian = gram[np.ix_(active, active)] + l2 * np.eye(active.sum())
    norms = np.sqrt(hessian.diagonal())
    scaled_gram = hessian / np.outer(norms, norms)
    scaled_target = target[active] / norms
    if l1 > 0:
        weights[active] = (
            _solve_lasso(scaled_gram, scaled_target, l1 / norms, max_iter) / norms
        )
    else:
        weights[active] = (
            np.linalg.lstsq(scaled_gram, scaled_target, rcond=_RANK_TOLERANCE)[0]
            / norms
        )
    return weights


def _solve_lasso(
    gram: np.ndarray, target: np.ndarray, penalties: np.ndarray, max_iter: int
) -> np.ndarray:
    """Solve the lasso by accelerated proximal gradient with adaptive restarts (O'Donoghue and Candes, 2015)."""
    step = 1 / np.linalg.eigvalsh(gram)[-1]
    tolerance_sq = (_LASSO_TOLERANCE * np.linalg.norm(target)) ** 2
    weights = lookahead = np.zeros_like(target)
    steps_since_restart = 0
    for _ in range(max_iter):
        previous = weights
        weights = _soft_threshold(
            lookahead - step * (gram @ lookahead - target), step * penalties
        )
        correction = weights - lookahead
        update = weights - previous
        if correction @ correction <= tolerance_sq:
            return weights
        steps_since_restart = steps_since_restart + 1 if correction @ update > 0 else 0
        lookahead = weights + steps_since_restart / (steps_since_restart + 3) * update
    log.warning(
        "The lasso has not converged after %d iterations, so its weights are not the optimum",
        max_iter,
    )
    return weights
