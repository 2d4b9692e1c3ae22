"""Tests that incrementally updated token counts match re-encoding the full text."""

from random import Random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from groundstop.llm.token_counts import (
    PRE_TOKEN_PATTERN,
    Segmenter,
    SegmentTree,
    apply_edits,
    count_tokens,
)
from tests.llm import texts
from tests.support import assert_rows_equal

EDITS_SCHEMA = "doc_id long, edit_no int, start long, length long, replacement string"
TEXT_FRAGMENTS = [
    "the",
    "re",
    "'",
    "'s",
    "'ll",
    " ",
    "  ",
    "\n",
    " ",
    "\x1c",
    "12",
    ".",
    "。",
    "漢字",
    "😀",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)


@pytest.fixture(scope="module")
def segmenter():
    return Segmenter.load()


@pytest.fixture(scope="module")
def fine_segmenter(segmenter):
    return Segmenter(segmenter.ranks, segment_chars=3)


@pytest.fixture(scope="module")
def whole_count(segmenter):
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=PRE_TOKEN_PATTERN,
        mergeable_ranks=segmenter.ranks,
        special_tokens={},
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@settings(deadline=None, database=None, max_examples=400)
@given(
    TEXT_STRATEGY,
    st.lists(
        st.tuples(st.integers(0, 99), st.integers(0, 12), TEXT_STRATEGY), max_size=6
    ),
)
def test_segment_tree_counts_stay_exact_after_arbitrary_edits(
    fine_segmenter, whole_count, text, edits
):
    tree = SegmentTree.over(fine_segmenter.measure(text, 3))
    assert tree.tokens == whole_count(text)
    for position, length, replacement in edits:
        start = position % (len(text) + 1)
        stop = min(start + length, len(text))
        text = text[:start] + replacement + text[stop:]
        tree.edit(text, start, stop, fine_segmenter)
        assert tree.sums[1].tolist() == [len(text), whole_count(text)]
        assert (
            tree.sums[1 : len(tree.sums) // 2] == tree.sums[2::2] + tree.sums[3::2]
        ).all()


def test_long_whitespace_runs_without_segment_boundary(segmenter, whole_count):
    text = "a" + "\n " * 60_000 + "b"
    assert SegmentTree.over(segmenter.measure(text, 256)).tokens == whole_count(text)
    assert segmenter.measure(" " * 2_000_000 + "x", 256) == [(2_000_001, 2_000_000)]


def test_stored_trees_update_incrementally_across_batches(
    spark, tmp_path, segmenter, whole_count
):
    rng = Random(5)
    docs = [
        texts.generate_prose(n, size) for n, size in enumerate((50, 3_000, 250_000))
    ]
    counts_df = count_tokens(texts.documents(spark, docs), segmenter)
    for batch in range(2):
        counts_df.write.parquet(f"{tmp_path}/{batch}")
        edits = [
            (n, edit_no, rng.randrange(len(docs[n])), edit_no * 3, "a, b"[edit_no:])
            for n in range(3)
            for edit_no in range(5)
        ]
        counts_before = list(map(whole_count, docs))
        for n, _, start, length, replacement in edits:
            docs[n] = docs[n][:start] + replacement + docs[n][start + length :]
        unordered_edits_df = texts.create_df(
            spark, rng.sample(edits, len(edits)), EDITS_SCHEMA
        )
        counts_df = apply_edits(
            spark.read.parquet(f"{tmp_path}/{batch}"), unordered_edits_df, segmenter
        )
        result_df = counts_df.selectExpr(
            "doc_id",
            "text",
            "n_tokens",
            "n_tokens_before",
            "n_edits",
            "encoded_chars < 3000",
        )
        assert_rows_equal(
            result_df,
            [
                (n, text, whole_count(text), counts_before[n], 5, True)
                for n, text in enumerate(docs)
            ],
        )


def test_edge_case_documents_and_edits(spark, segmenter, whole_count):
    docs = [
        (1, None),
        (2, "abc def"),
        (2, "abc def"),
        (2, "xyz"),
        (None, "no id"),
        (3, "gone"),
        (4, None),
    ]
    docs += list(enumerate(texts.EDGE_CASE_TEXTS, 10))
    edits = [
        (1, None, 5, None, "new"),
        (2, 1, 1, 1, "B"),
        (2, 1, 1, 1, "B"),
        (2, 1, 0, 0, ">"),
        (3, 1, -2, 99, None),
    ]
    edits += [(4, 1, None, 1, "x"), (None, 1, 0, 1, "x"), (99, 1, 0, 1, "x")]
    counts_df = count_tokens(
        texts.with_conflicting_columns(texts.create_df(spark, docs)), segmenter
    )
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, whole_count(text)) for doc_id, text in docs],
    )
    edited_df = apply_edits(
        counts_df,
        texts.with_conflicting_columns(texts.create_df(spark, edits, EDITS_SCHEMA)),
        segmenter,
    )
    expected = [
        (1, "new"),
        (2, ">Bbc def"),
        (2, ">Bbc def"),
        (2, ">Byz"),
        (None, "no id"),
        (3, ""),
        *docs[6:],
    ]
    assert_rows_equal(
        edited_df.select("doc_id", "text", "n_tokens"),
        [(*row, whole_count(row[1])) for row in expected],
    )
