"""A toxicity classifier: a factorization machine over hashed terms.

Each term has a linear weight and a short vector of latent factors, and each pair of terms in a document adds the
dot product of their vectors to the score. This captures interactions that a linear model cannot, such as an insult
and a mention of a group that signal toxicity together but not separately.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.llm.batches import make_text_udf
from groundstop.llm.learning import (
    MAX_EXAMPLES,
    classify_by_threshold,
    sample_labelled_docs,
    minimise_with_adam,
    prior_logit,
    sigmoid,
)
from groundstop.llm.words import (
    ALPHANUMERIC_CLASSES,
    TokenizedTexts,
    find_sorted,
    hash_strings,
    sorted_unique,
    split_words,
)
from groundstop.storage import materialize

# A word's terms are the word itself and its prefixes of these lengths, which act as stems shared by inflected forms.
STEM_LENGTHS = (4, 5, 7)
# The vocabulary combines the most discriminative terms with the most frequent ones, which may matter only in pairs.
DISCRIMINATIVE_TERMS = 3_584
COMMON_TERMS = 512
# Minimum G-test statistic for a discriminative term; about 1 in 10,000 terms reaches it by chance.
_MIN_ASSOCIATION_SCORE = 15.0

_STEPS, _RATE = 1_500, 0.05
_WEIGHT_PRIOR, _FACTOR_PRIOR = 0.02, 0.2
_LEAST_VALUE, _TELLING_LOG_ODDS = 0.05, 5.0


def _hash_terms(words: TokenizedTexts) -> np.ndarray:
    """Return one row per vocabulary word with the hashes of the lowercased word and its stems."""
    decoded = [
        word.decode(errors="replace")
        for word in words.vocabulary.to_numpy(zero_copy_only=False)
    ]
    lowercased = pc.utf8_lower(pa.array(decoded, pa.large_string()))
    terms = [hash_strings(lowercased)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(lowercased, 0, length).dictionary_encode()
        hashes = (hash_strings(stems.dictionary) + np.uint64(length))[
            stems.indices.to_numpy()
        ]
        terms.append(
            np.where(pc.utf8_length(lowercased).to_numpy() >= length, hashes, terms[0])
        )
    return np.column_stack(terms).view(np.int64)


def _extract_term_sets(texts: pa.LargeBinaryArray) -> list[np.ndarray]:
    words = split_words(texts, ALPHANUMERIC_CLASSES, lower=True)
    terms = _hash_terms(words)
    return [
        sorted_unique(terms[sorted_unique(words.codes[start:stop])].ravel())
        for start, stop in words.spans()
    ]


@dataclass(frozen=True)
class TermVocabulary:
    """A model's sorted term ``hashes`` and the feature ``values`` used when those terms are present.

    A term's value grows with its absolute log odds ratio, so the same penalty regularises weak terms more strongly.
    """

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def select(cls, sample: DataFrame) -> Self:
        """Select a bounded vocabulary from the per-label document frequencies in ``sample`` (text, label)."""
        n_toxic, n_clean = sample.agg(
            F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
        ).first()
        if not (n_toxic and n_clean):
            return cls(np.empty(0, np.int64), np.empty(0, np.float32))
        toxic_rate = n_toxic / (n_toxic + n_clean)
        contingency_cells = {
            "hits": f"docs * {toxic_rate}",
            "docs - hits": f"docs * {1 - toxic_rate}",
            f"{n_toxic} - hits": f"({n_toxic + n_clean} - docs) * {toxic_rate}",
            f"{n_clean} - docs + hits": f"({n_toxic + n_clean} - docs) * {1 - toxic_rate}",
        }
        g_statistic_sql = " + ".join(
            f"if({observed} > 0, 2 * ({observed}) * ln(({observed}) / double({expected})), 0)"
            for observed, expected in contingency_cells.items()
        )
        log_odds_sql = f"ln((hits + {toxic_rate}D) / (docs - hits + {1 - toxic_rate}D) * {n_clean / n_toxic}D)"
        term_stats = (
            sample.select(
                "label",
                F.explode(
                    make_text_udf(_extract_term_sets, pa.list_(pa.int64()))("text")
                ).alias("term"),
            )
            .groupBy("term")
            .agg(F.count("*").alias("docs"), F.sum("label").alias("hits"))
            .where("docs > 1")
            .selectExpr(
                "term",
                "docs",
                f"{g_statistic_sql} AS evidence",
                f"{log_odds_sql} AS log_odds",
            )
        )
        term_stats = materialize(term_stats, "terms")
        discriminative = term_stats.where(
            F.col("evidence") >= _MIN_ASSOCIATION_SCORE
        ).orderBy(F.desc("evidence"), "term")
        common = term_stats.orderBy(F.desc("docs"), "term")
        selected = (
            discriminative.limit(DISCRIMINATIVE_TERMS)
            .union(common.limit(COMMON_TERMS))
            .distinct()
            .toArrow()
            .sort_by("term")
        )
        values = np.clip(
            np.abs(selected["log_odds"].to_numpy()) / _TELLING_LOG_ODDS, _LEAST_VALUE, 1
        )
        return cls(selected["term"].to_numpy(), values.astype(np.float32))

    def presence(self, texts: pa.LargeBinaryArray) -> np.ndarray:
        """Return one packed bitmap per text indicating which vocabulary terms it contains."""
        words = split_words(texts, ALPHANUMERIC_CLASSES, lower=True)
        text_indices = words.owners()
        bits = np.zeros((len(texts), self.packed_width), np.uint8)
        for positions in find_sorted(self.hashes, _hash_terms(words)).T:
            word_indices = np.flatnonzero((positions >= 0)[words.codes])
            term_indices = positions[words.codes[word_indices]]
            np.bitwise_or.at(
                bits,
                (text_indices[word_indices], term_indices >> 3),
                (128 >> (term_indices & 7)).astype(np.uint8),
            )
        return bits

    def inputs(self, bits: np.ndarray) -> np.ndarray:
        return np.unpackbits(bits, axis=1, count=len(self.hashes)) * self.values

    @property
    def packed_width(self) -> int:
        return len(self.hashes) // 8 + 1


@dataclass(frozen=True)
class FactorizationMachine:
    """logit = bias + sum of weight * input + sum over pairs of (factors . factors) * input * input."""

    terms: TermVocabulary
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        rank: int = 8,
        max_examples: int = MAX_EXAMPLES,
        seed: int = 0,
    ) -> Self:
        """Train on the ``docs`` (doc_id, text) that have a label in ``labels`` (doc_id, label).

        Uses at most ``max_examples`` labelled documents; see ``sample_labelled_docs``. If the sample is missing a
        class, the model predicts the smoothed positive rate for every text. A ``rank`` of 0 gives a linear model.
        """
        sample = sample_labelled_docs(docs, labels, max_examples, seed)
        terms = TermVocabulary.select(sample)
        presence_udf = make_text_udf(
            lambda texts: [row.tobytes() for row in terms.presence(texts)], pa.binary()
        )
        examples = (
            sample.select("doc_id", "label", presence_udf("text").alias("bits"))
            .toArrow()
            .sort_by("doc_id")
        )
        bits = np.frombuffer(b"".join(examples["bits"].to_pylist()), np.uint8).reshape(
            -1, terms.packed_width
        )
        return cls._trained(
            terms, bits, examples["label"].to_numpy().astype(np.float32), rank, seed
        )

    @classmethod
    def _trained(
        cls,
        terms: TermVocabulary,
        bits: np.ndarray,
        labels: np.ndarray,
        rank: int,
        seed: int,
    ) -> Self:
        rng = np.random.default_rng(seed)
        factors = rng.normal(0, 0.1, (len(terms.hashes), rank)).astype(np.float32)
        model = cls(
            terms,
            np.array(prior_logit(labels), np.float32),
            np.zeros_like(terms.values),
            factors,
        )

        def compute_gradients(batch: np.ndarray) -> list[np.ndarray]:
            # Apply 50% term dropout to half the examples, so the model detects an insult without co-occurring terms.
            keep_mask = rng.integers(0, 256, (len(batch), bits.shape[1]), np.uint8)
            keep_mask[::2] = 255
            inputs = terms.inputs(bits[batch] & keep_mask)
            error = (sigmoid(model._logits(inputs)) - labels[batch]) / len(batch)
            factor_grad = (
                inputs.T @ (error[:, None] * (inputs @ factors))
                - (error @ inputs**2)[:, None] * factors
            )
            weight_decay = _WEIGHT_PRIOR / len(labels)
            factor_decay = _FACTOR_PRIOR / len(labels)
            return [
                error.sum(),
                error @ inputs + weight_decay * model.weights,
                factor_grad + factor_decay * factors,
            ]

        if len(terms.hashes):
            minimise_with_adam(
                [model.bias, model.weights, factors],
                compute_gradients,
                len(labels),
                _STEPS,
                _RATE,
                rng,
            )
        return model

    def _logits(self, inputs: np.ndarray) -> np.ndarray:
        """Compute logits in linear time, using (square of sum - sum of squares) / 2 for the pairwise interactions."""
        interactions = ((inputs @ self.factors) ** 2).sum(axis=1) - inputs**2 @ (
            self.factors**2
        ).sum(axis=1)
        return self.bias + inputs @ self.weights + interactions / 2

    def probability(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Null is treated as empty."""
        model_broadcast = spark.sparkContext.broadcast(self)

        def score(texts: pa.LargeBinaryArray) -> np.ndarray:
            model = model_broadcast.value
            blocks = np.array_split(model.terms.presence(texts), len(texts) // 256 + 1)
            return sigmoid(
                np.concatenate(
                    [
                        model._logits(model.terms.inputs(bits).astype(float))
                        for bits in blocks
                    ]
                )
            )

        return make_text_udf(score, pa.float64())(text)

    def classify(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return doc_id, score and predicted (1 if score >= ``threshold``) for each row of ``docs``."""
        return classify_by_threshold(
            docs, self.probability(docs.sparkSession, "text"), threshold
        )
