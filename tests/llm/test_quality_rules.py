"""Tests for quality rules: metrics against a Python reference, and classification of prose and low-quality text."""

import base64
from collections import Counter
from random import Random

import pytest

from groundstop.errors import InvalidSetting
from groundstop.llm.quality_rules import (
    QualityRules,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm import texts
from tests.support import assert_rows_equal, get_physical_plan


def compute_expected_counts(text: str | None) -> tuple:
    words = texts.split(text)
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_count = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    lines = [line for line in (text or "").split("\n") if texts.split(line)]
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * repeated_count > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_count,
        base_failed,
    )


def make_random_base64(size: int) -> str:
    """Return ``size`` seeded random bytes as line-wrapped base64."""
    return base64.encodebytes(Random(size).randbytes(size)).decode()


def test_counts_match_python_reference(spark):
    rng = Random(1)
    docs = [
        "".join(rng.choices(["a ", "a ", "a ", "A\n", "\n", "<é>\t", "\r\n"], k=n))
        for n in range(0, 200, 3)
    ]
    docs += [
        *texts.EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        "a b c d",
        "e f g h a b c d",
        "e f g h",
        texts.generate_prose(1, 300_000),
    ]
    evaluated_rows = evaluate_quality(texts.documents(spark, docs)).collect()
    assert_rows_equal(
        [row[:7] for row in evaluated_rows],
        [(n, *compute_expected_counts(text)) for n, text in enumerate(docs)],
    )


def test_low_quality_documents_get_expected_rejection_reason(spark):
    boilerplate = "".join(f"Dear customer number {n}, thanks! " for n in range(400))
    repeated_words = [word.upper() for word in texts.words(7, 15)] * 2
    cases = [
        *[(texts.generate_prose(n, n), None) for n in (20, 60, 300, 2_000, 40_000)],
        (" ".join(repeated_words + texts.words(8, 70)), None),
        (" ".join(repeated_words + texts.words(8, 69)), "repeated_words"),
        (texts.generate_prose(1, 19), "too_short"),
        (None, "too_short"),
        (boilerplate, "repetitive"),
        (make_random_base64(6_000), "incompressible"),
        (boilerplate + make_random_base64(9_000), "odd_chunks"),
        (texts.generate_prose(2, 4_000) + make_random_base64(2_000), None),
    ]
    evaluated_df = evaluate_quality(
        texts.documents(spark, [text for text, _ in cases])
    ).select("doc_id", "reason", "kept")
    assert_rows_equal(
        evaluated_df,
        [(n, reason, reason is None) for n, (_, reason) in enumerate(cases)],
    )


def test_limits_decrease_with_document_length():
    (short_low, short_high), (long_low, long_high) = QualityRules().limits(
        [100, 100_000]
    )
    assert long_low < short_low and long_high < short_high
    with pytest.raises(InvalidSetting):
        QualityRules(bands=())


def test_filter_preserves_rows_and_evaluates_udf_once(spark):
    valid_rows = [
        (None, texts.generate_prose(1)),
        (2, texts.generate_prose(2)),
        (2, texts.generate_prose(2)),
    ]
    filtered_df = filter_by_quality(
        texts.with_conflicting_columns(
            texts.create_df(spark, [*valid_rows, (3, None), (4, "x " * 99)])
        )
    )
    assert_rows_equal(
        filtered_df, texts.with_conflicting_columns(texts.create_df(spark, valid_rows))
    )
    assert get_physical_plan(filtered_df).count(
        "EvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
