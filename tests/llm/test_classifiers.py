"""Tests for the quality and toxicity classifiers, based on accuracy on held-out documents."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from groundstop.llm import quality_classifier
from groundstop.llm.learning import is_held_out, sample_labelled_docs, sigmoid
from groundstop.llm.quality_classifier import (
    QualityClassifier,
    WordVectors,
    fit_temperature,
)
from groundstop.llm.toxicity import FactorizationMachine
from groundstop.llm.words import hash_strings
from tests.llm import texts
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

LABELS_SCHEMA = "doc_id long, label int"


def compute_holdout_accuracy(spark, fit, examples: list[tuple[str, int]]) -> float:
    """Train on the first two thirds of the examples and return the accuracy on the rest."""
    docs_df = texts.documents(spark, [text for text, _ in examples])
    n_train = len(examples) * 2 // 3
    model = fit(
        docs_df,
        texts.create_df(
            spark,
            [(n, label) for n, (_, label) in enumerate(examples[:n_train])],
            LABELS_SCHEMA,
        ),
    )
    predictions_df = model.classify(
        docs_df.where(f"doc_id >= {n_train}"), threshold=0.5
    )
    assert "Exchange" not in get_physical_plan(predictions_df)
    return np.mean(
        [row.predicted == examples[row.doc_id][1] for row in predictions_df.collect()]
    )


def test_quality_classifier_separates_corrupted_text_from_prose(spark):
    # Generate synthetic negative examples by corrupting the text.
    corruptions = [
        " | ".join,
        lambda words: "!! ".join(words).upper(),
        lambda words: " ".join(sorted(words[:9] * 12)),
    ]
    examples = [
        (
            (texts.generate_prose(n, 40 + n % 200), 1)
            if n % 4
            else (corruptions[n % 3](texts.words(n, 40 + n % 200)), 0)
        )
        for n in range(600)
    ]
    assert compute_holdout_accuracy(spark, QualityClassifier.fit, examples) > 0.97


def test_word_vectors_sum_neighbour_index_vectors_across_documents(spark):
    docs = [
        "the cat sat",
        "the dog sat",
        "a cat ran!",
        "a dog ran!",
        "big red box",
        None,
    ]
    table = WordVectors.learn(texts.documents(spark, docs)).table
    vocab = ["the", "cat", "sat", "dog", "a", "ran", "!", "big", "red", "box"]
    hashes = hash_strings(pa.array(vocab))
    index_vectors = np.zeros((len(vocab), table.shape[1]))
    for positions, signs in quality_classifier.index_vectors(hashes, table.shape[1]):
        index_vectors[np.arange(len(vocab)), positions] += signs
    context_sums = np.zeros_like(index_vectors)
    for token_ids in (
        [vocab.index(word) for word in text.replace("!", " !").split()]
        for text in docs[:-1]
    ):
        np.add.at(
            context_sums,
            token_ids[1:] + token_ids[:-1],
            index_vectors[token_ids[:-1] + token_ids[1:]],
        )
    mean_direction = context_sums.sum(axis=0) / np.linalg.norm(context_sums.sum(axis=0))
    residuals = context_sums - np.outer(context_sums @ mean_direction, mean_direction)
    vectors = dict(zip(vocab, table[hashes % len(table)], strict=True))
    assert np.array(list(vectors.values())) == approx(
        residuals / np.linalg.norm(residuals, axis=1, keepdims=True), abs=1e-6
    )
    assert (
        vectors["cat"] @ vectors["dog"] > 0.99 > 0.5 > vectors["cat"] @ vectors["red"]
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(len(logits)) < sigmoid(logits)
    ) == approx(3, rel=0.1)


def test_factorization_machine_learns_interactions_that_linear_model_misses(spark):
    # Synthetic insults and groups. Each insult is toxic only with its own group, so no single term predicts the label.
    rng, examples = Random(6), []
    for n in range(900):
        insult, group = rng.randrange(2), rng.randrange(2)
        words = [
            *texts.words(n, 15),
            ["grubs", "weeds"][insult],
            ["Zorks", "Quibs"][group],
        ]
        examples.append((" ".join(rng.sample(words, len(words))), int(insult == group)))
    assert compute_holdout_accuracy(spark, FactorizationMachine.fit, examples) > 0.95
    assert (
        compute_holdout_accuracy(
            spark, lambda *args: FactorizationMachine.fit(*args, rank=0), examples
        )
        < 0.65
    )


def test_detects_unseen_insult_variants_at_end_of_long_text(spark):
    # The insults are synthetic.
    train_texts = [
        texts.generate_prose(n) + f" snark{'aeiou'[n % 5]}{n} you blorg" * (n % 6 == 0)
        for n in range(300)
    ]
    labels_df = texts.create_df(
        spark, [(n, int(n % 6 == 0)) for n in range(300)], LABELS_SCHEMA
    )
    model = FactorizationMachine.fit(texts.documents(spark, train_texts), labels_df)
    long_text = texts.generate_prose(999, 200_000)
    test_df = texts.documents(
        spark, [long_text, long_text + " SNARKISH, you BLORG!", None]
    )
    assert_rows_equal(model.classify(test_df).drop("score"), [(0, 0), (1, 1), (2, 0)])


@pytest.mark.parametrize("kind", [QualityClassifier, FactorizationMachine])
@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(0, 1), (4, 1)], 0.75), ([(0, 0), (4, 1), (5, 1)], None)],
)
def test_scores_every_edge_case_row_with_few_or_no_labels(spark, kind, labels, score):
    rows = [*enumerate(texts.EDGE_CASE_TEXTS), (None, "one"), (4, "one")]
    docs_df = texts.with_conflicting_columns(texts.create_df(spark, rows))
    scored_rows = collect_rows(
        kind.fit(docs_df, texts.create_df(spark, labels, LABELS_SCHEMA)).classify(
            docs_df
        )
    )
    assert_rows_equal([row[:1] for row in scored_rows], [row[:1] for row in rows])
    assert all(
        0 <= row[1] <= 1 if score is None else row[1] == approx(score)
        for row in scored_rows
    )
    assert len({round(row[1], 9) for row in scored_rows if row[0] in (None, 4)}) == 1


def test_sampling_respects_limit_and_skips_ambiguous_or_invalid_labels(spark):
    docs_df = texts.create_df(
        spark,
        [(1, "b"), (1, "a"), (2, "c"), (3, "d"), (4, None), (5, "e"), (None, "f")],
    )
    labels = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 0),
        (5, 7),
        (None, 1),
        (6, 1),
    ]
    assert_rows_equal(
        sample_labelled_docs(
            docs_df, texts.create_df(spark, labels, LABELS_SCHEMA), 2, seed=0
        ),
        [(1, 1, "a"), (4, 0, None)],
    )
    assert (
        sample_labelled_docs(
            docs_df, texts.create_df(spark, labels, LABELS_SCHEMA), 1, seed=0
        ).count()
        == 1
    )


def test_holdout_split_selects_one_third_by_crc32(spark):
    split_df = spark.range(-5, 50).select("id", is_held_out("id"))
    assert_rows_equal(
        split_df, [(n, zlib.crc32(str(n).encode()) % 3 == 1) for n in range(-5, 50)]
    )
