"""Shared utilities for document classifiers: bounded sampling of labelled data, optimisation and thresholding."""

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.errors import InvalidSetting
from groundstop.operators.sampling import draw
from groundstop.storage import materialize

MAX_EXAMPLES = 50_000
_BATCH = 256


def is_held_out(doc_id: Column | str) -> Column:
    """Return whether a document is in the test split (one third, by the CRC-32 of its id). False for null ids."""
    return F.coalesce(
        F.crc32(F.concat_ws("", doc_id).cast("binary")) % 3 == 1, F.lit(False)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Materialize a random sample of up to ``max_examples`` rows of ``labels`` (doc_id, label) with their ``text``.

    Labels other than 0 and 1 are ignored. Conflicting labels for an id are resolved by majority vote, and ties are
    dropped. If several documents share an id, the lexicographically smallest text is used.
    """
    if max_examples < 1:
        raise InvalidSetting(
            f"A classifier needs room for at least one example, not {max_examples}"
        )
    valid_labels = labels.selectExpr("doc_id", "cast(label AS int) AS label").where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    votes = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("share"))
        .where("share != 0.5")
    )
    matched_votes = votes.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = draw(
        matched_votes.selectExpr("doc_id", "int(share > 0.5) AS label"),
        ["doc_id"],
        max_examples,
        seed,
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return materialize(
        texts.groupBy("doc_id", "label").agg(F.min("text").alias("text")), "labelled"
    )


def classify_by_threshold(
    docs: DataFrame, score: Column, threshold: float
) -> DataFrame:
    """Return doc_id, score and ``predicted``, which is 1 if the score is at least ``threshold`` and 0 otherwise."""
    scored = docs.select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def prior_logit(labels: np.ndarray) -> float:
    """Return the smoothed log odds of label 1, or 0 if ``labels`` is empty."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def _iter_minibatches(
    n_examples: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    while n_examples:
        yield from np.array_split(rng.permutation(n_examples), -(-n_examples // _BATCH))


def minimise_with_adam(
    parameters: list[np.ndarray],
    gradient_fn: Callable[[np.ndarray], list[np.ndarray]],
    n_examples: int,
    n_steps: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> None:
    """Update ``parameters`` in place using Adam with linear learning rate decay. ``gradient_fn`` takes batch indices."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step, batch in zip(
        range(1, n_steps + 1), _iter_minibatches(n_examples, rng), strict=False
    ):
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            parameters, gradient_fn(batch), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
