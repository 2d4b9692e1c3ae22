"""Tests for the shared array kernels against Python reference implementations."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from groundstop.llm import batches, words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB \t\n\v.é😀1_", max_size=30), max_size=8
)
PATTERNS = {
    words.NON_WHITESPACE_CLASSES: rb"[^ \t-\r]+",
    words.ALPHANUMERIC_CLASSES: rb"[0-9A-Za-z\x80-\xff]+",
    words.WORD_AND_PUNCTUATION_CLASSES: rb"[0-9A-Za-z\x80-\xff]+|[^ \t-\r0-9A-Za-z\x80-\xff]+",
}


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.sampled_from(list(PATTERNS)))
def test_split_words_matches_regex(texts, classes):
    [text_slice] = batches.iter_text_slices(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    tokenized = words.split_words(text_slice, classes, lower=True)
    tokens = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    for text, (start, stop) in zip(texts, tokenized.spans(), strict=True):
        matches = re.finditer(PATTERNS[classes], (text or "").encode().lower())
        actual = zip(
            tokens[start:stop],
            tokenized.starts[start:stop],
            tokenized.stops[start:stop],
            strict=True,
        )
        assert list(actual) == [(match[0], *match.span()) for match in matches]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9), max_size=12))
def test_is_repeated_flags_duplicates(values):
    assert words.is_repeated(np.array(values)).tolist() == [
        Counter(values)[value] > 1 for value in values
    ]


def test_slices_are_size_bounded_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = ["abcd", "efgh", "x" * 50, "", "ijkl", "mnop"]
    slices = [
        text_slice.to_pylist()
        for text_slice in batches.iter_text_slices(pa.array(texts))
    ]
    assert [text.decode() for text_slice in slices for text in text_slice] == texts
    assert all(sum(map(len, text_slice[1:])) <= 10 for text_slice in slices)
