"""Quality classification with a small calibrated MLP over random-indexing word vectors pooled per document.

Each word has a fixed, sparse random *index vector*. Its *context vector* is the sum of its neighbours' index vectors
across the corpus, so words used in similar contexts get similar vectors in a single pass.
Words are hashed into a fixed number of buckets, which bounds the table size regardless of vocabulary size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from groundstop.llm.batches import make_text_udf, prepare_workers, iter_text_slices
from groundstop.llm.learning import (
    MAX_EXAMPLES,
    classify_by_threshold,
    sample_labelled_docs,
    minimise_with_adam,
    prior_logit,
    sigmoid,
)
from groundstop.llm.words import (
    WORD_AND_PUNCTUATION_CLASSES,
    hash_strings,
    is_run_start,
    mix64,
    split_words,
)

HASH_BUCKETS = 1 << 15
DIMENSIONS = 48
_NONZEROS = 4
_BUCKETS_PER_BLOCK = 64

_HIDDEN_UNITS = 32
_STEPS, _RATE = 2_000, 0.01
_PRIOR_STRENGTH = 1.0
_CALIBRATION_FOLDS = 4
_TEMPERATURES = np.geomspace(0.25, 8, 101)


@dataclass(frozen=True)
class WordVectors:
    """L2-normalised context vectors, one per hash bucket. Punctuation runs count as words, and case is preserved."""

    table: np.ndarray

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        slots: int = HASH_BUCKETS,
        dimensions: int = DIMENSIONS,
        window: int = 1,
    ) -> Self:
        """Learn context vectors from ``docs`` by summing the index vectors of ``window`` words on each side of a word.

        Each task accumulates a partial table, and the partial tables are summed block by block in a shuffle.
        """
        prepare_workers(docs.sparkSession)
        sum_fn = partial(
            _sum_context_vectors, slots=slots, dimensions=dimensions, window=window
        )
        schema = "first_slot int, sums binary"
        blocks = (
            docs.select("text")
            .mapInArrow(sum_fn, schema)
            .groupBy("first_slot")
            .applyInArrow(_sum_blocks, schema)
        )
        sums = np.zeros((slots, dimensions))
        for offset, block in blocks.collect():
            sums[offset : offset + _BUCKETS_PER_BLOCK] = np.frombuffer(
                block, np.int64
            ).reshape(-1, dimensions)
        # Frequent neighbours bias all vectors in one direction; project it out to keep what distinguishes words.
        mean_direction = _l2_normalise(sums.sum(axis=0))
        return cls(
            _l2_normalise(
                sums - np.outer(sums @ mean_direction, mean_direction)
            ).astype(np.float32)
        )

    def pool(self, texts: pa.LargeBinaryArray) -> np.ndarray:
        """Return one feature row per text: the mean word vector, followed by repetition and length features.

        The norm of the mean, the top word's frequency and the fraction of distinct words capture repetition of any
        word, which the direction alone cannot. A text without words yields all zeros.
        """
        words = split_words(texts, WORD_AND_PUNCTUATION_CLASSES)
        buckets = _slots(hash_strings(words.vocabulary), len(self.table))[words.codes]
        pooled = np.zeros((len(texts), self.width), np.float32)
        for row, (start, stop) in zip(pooled, words.spans(), strict=True):
            if n_words := stop - start:
                sorted_buckets = np.sort(buckets[start:stop])
                run_bounds = np.append(
                    np.flatnonzero(is_run_start(sorted_buckets)), n_words
                )
                weights = (run_bounds[1:] - run_bounds[:-1]).astype(
                    np.float32
                ) / n_words
                row[:-4] = mean = weights @ self.table[sorted_buckets[run_bounds[:-1]]]
                row[-4:] = (
                    np.sqrt(mean @ mean),
                    weights.max(),
                    len(weights) / n_words,
                    np.log1p(n_words) / 8,
                )
        return pooled

    @property
    def width(self) -> int:
        return self.table.shape[1] + 4


@dataclass(frozen=True)
class MultilayerPerceptron:
    """A two-layer network with ReLU hidden units over centred inputs. Logits are divided by ``temperature``."""

    centre: np.ndarray
    scale: float
    parameters: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(cls, inputs: np.ndarray, labels: np.ndarray, seed: int = 0) -> Self:
        """Train on all examples and calibrate the temperature to minimise out-of-fold log loss."""
        rng = np.random.default_rng(seed)
        folds = rng.permutation(len(labels)) % _CALIBRATION_FOLDS
        logits = np.zeros(len(labels))
        for fold in np.unique(folds) if len(np.unique(labels)) > 1 else ():
            held_out = folds == fold
            logits[held_out] = cls._trained(
                inputs[~held_out], labels[~held_out], rng
            ).logits(inputs[held_out])
        return replace(
            cls._trained(inputs, labels, rng),
            temperature=fit_temperature(logits, labels),
        )

    @classmethod
    def _trained(
        cls, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> Self:
        n_examples, n_features = inputs.shape
        w1 = rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS))
        w2 = np.zeros(_HIDDEN_UNITS)
        parameters = [w1, np.zeros(_HIDDEN_UNITS), w2, np.array(prior_logit(labels))]
        if len(np.unique(labels)) < 2:
            return cls(np.zeros(n_features), 1.0, parameters)
        network = cls(
            inputs.mean(axis=0), float(inputs.std(axis=0).max()) or 1.0, parameters
        )
        decay = _PRIOR_STRENGTH / n_examples

        def compute_gradients(batch: np.ndarray) -> list[np.ndarray]:
            scaled, hidden, logits = network._layers(inputs[batch])
            error = (sigmoid(logits) - labels[batch]) / len(batch)
            d_hidden = np.outer(error, w2) * (hidden > 0)
            return [
                scaled.T @ d_hidden + decay * w1,
                d_hidden.sum(axis=0),
                hidden.T @ error + decay * w2,
                error.sum(),
            ]

        minimise_with_adam(
            parameters, compute_gradients, n_examples, _STEPS, _RATE, rng
        )
        return network

    def _layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.parameters
        scaled = (inputs - self.centre) / self.scale
        hidden = np.maximum(scaled @ w1 + b1, 0)
        return scaled, hidden, hidden @ w2 + b2

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self._layers(inputs)[2] / self.temperature


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the log loss of ``logits``, breaking ties by closeness to 1."""
    margins = np.where(labels == 1, logits, -logits)
    return float(
        min(
            _TEMPERATURES,
            key=lambda t: (np.logaddexp(0, -margins / t).sum(), abs(np.log(t))),
        )
    )


@dataclass(frozen=True)
class QualityClassifier:
    """Score document quality from the text alone."""

    vectors: WordVectors
    network: MultilayerPerceptron

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        seed: int = 0,
    ) -> Self:
        """Learn word vectors from all ``docs`` (doc_id, text) and train the network on ``labels`` (doc_id, label).

        At most ``max_examples`` labelled documents are used, selected by ``sample_labelled_docs``. If the sample does
        not contain both classes, every text is scored with the smoothed prior probability of label 1.
        """
        vectors = WordVectors.learn(docs)
        broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)
        pool_udf = make_text_udf(
            lambda texts: list(broadcast_vectors.value.pool(texts)),
            pa.list_(pa.float32()),
        )
        sample = sample_labelled_docs(docs, labels, max_examples, seed)
        examples = (
            sample.select("doc_id", "label", pool_udf("text").alias("pooled"))
            .toArrow()
            .sort_by("doc_id")
        )
        inputs = (
            examples["pooled"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, vectors.width)
        )
        return cls(
            vectors,
            MultilayerPerceptron.fit(inputs, examples["label"].to_numpy(), seed),
        )

    def probability(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the calibrated probability of label 1 for the full text, treating null as empty."""
        broadcast_model = spark.sparkContext.broadcast(self)

        def score(texts: pa.LargeBinaryArray) -> np.ndarray:
            return sigmoid(
                broadcast_model.value.network.logits(
                    broadcast_model.value.vectors.pool(texts)
                )
            )

        return make_text_udf(score, pa.float64())(text)

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return doc_id, score and predicted (1 if score is at least ``threshold``) for each row of ``docs``."""
        return classify_by_threshold(
            docs, self.probability(docs.sparkSession, "text"), threshold
        )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)


def _slots(hashes: np.ndarray, slots: int) -> np.ndarray:
    return (hashes % np.uint64(slots)).astype(np.int32)


def index_vectors(
    hashes: np.ndarray, dimensions: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and signs of each nonzero entry in the words' sparse index vectors."""
    for _ in range(_NONZEROS):
        hashes = mix64(hashes)
        yield (hashes % np.uint64(dimensions)).astype(np.int32), 1 - 2 * (
            hashes >> 63
        ).astype(np.int64)


def _sum_context_vectors(
    batches: Iterator[pa.RecordBatch], slots: int, dimensions: int, window: int
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(slots * dimensions, np.int64)
    for texts in (
        texts for batch in batches for texts in iter_text_slices(batch["text"])
    ):
        words = split_words(texts, WORD_AND_PUNCTUATION_CLASSES)
        hashes = hash_strings(words.vocabulary)
        text_ids = words.owners()
        for distance in range(1, window + 1):
            left = np.flatnonzero(text_ids[:-distance] == text_ids[distance:])
            pair = words.codes[left], words.codes[left + distance]
            rows = (_slots(hashes, slots) * dimensions)[np.concatenate(pair)]
            neighbours = np.concatenate(pair[::-1])
            for positions, signs in index_vectors(hashes, dimensions):
                np.add.at(sums, rows + positions[neighbours], signs[neighbours])
    table = sums.reshape(slots, dimensions)
    blocks = {
        offset: table[offset : offset + _BUCKETS_PER_BLOCK]
        for offset in range(0, slots, _BUCKETS_PER_BLOCK)
    }
    yield _blocks_to_batch(
        {offset: block for offset, block in blocks.items() if block.any()}
    )


def _sum_blocks(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (
        np.frombuffer(block, np.int64)
        for batch in batches
        for block in batch["sums"].to_pylist()
    )
    yield _blocks_to_batch({key[0].as_py(): sum(blocks)})


def _blocks_to_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    sums = pa.array([block.tobytes() for block in blocks.values()], pa.binary())
    return pa.record_batch(
        {"first_slot": pa.array(list(blocks), pa.int32()), "sums": sums}
    )
