"""Tests for benchmark decontamination, checked against a brute-force n-gram search in plain Python."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from groundstop.llm import decontamination
from groundstop.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm import texts
from tests.support import assert_rows_equal, get_physical_plan

ITEMS_SCHEMA = "item_id long, text string"
TEN_WORDS = "one two three four five six seven eight nine ten"


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts.lower(text))


def hits(text: str | None, items: list[tuple]) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if item_words
        }
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + width]) in ngrams
        ):
            hit_positions.update(range(start, start + width))
            matched_ids.add(item_id)
    spans = zip(
        sorted(hit_positions - {i + 1 for i in hit_positions}),
        sorted({i + 1 for i in hit_positions} - hit_positions),
        strict=True,
    )
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        [list(span) for span in spans],
    )


@pytest.mark.parametrize("pass_bytes", [decontamination.PASS_BYTES, 700])
def test_contamination_matches_brute_force_in_single_or_multiple_passes(
    spark, pass_bytes
):
    rng, source = Random(3), texts.words(3, 150)
    items = [
        (n, " ".join(source[n * 9 : n * 9 + rng.choice([3, 9, 10, 11, 30])]))
        for n in range(13)
    ]
    items += [
        items[0],
        (2, TEN_WORDS),
        (20, TEN_WORDS),
        (None, "İstanbul É"),
        (21, None),
        (22, "?!"),
        (23, "漢字"),
    ]
    docs = [
        *texts.EDGE_CASE_TEXTS,
        TEN_WORDS.upper().replace(" ", "_, "),
        "one two three four five",
        "six seven eight nine ten",
    ]
    for n in range(40):
        start = rng.randrange(140)
        docs.append(
            " ".join(
                [
                    *texts.words(n, 9),
                    *source[start : start + rng.randrange(40)],
                    *texts.words(-n, n % 3),
                ]
            )
        )
    docs.append(texts.generate_prose(5, 200_000) + " " + TEN_WORDS)
    matches_df = find_contamination(
        texts.documents(spark, docs),
        texts.create_df(spark, items, ITEMS_SCHEMA),
        pass_bytes=pass_bytes,
    )
    word_spans_df = matches_df.selectExpr(
        "* EXCEPT (spans)",
        "transform(spans, span -> array(span.first_word, span.end_word))",
    )
    assert_rows_equal(
        word_spans_df, [(n, *hits(text, items)) for n, text in enumerate(docs)]
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda hashes, width: np.zeros_like(hashes[width - 1 :]),
    )
    index = decontamination._BenchmarkIndex.of(
        pa.table({"item_id": ["1", "2"], "text": ["a b c", "c d"]}), width=2
    )
    matches = index.search(pa.array([b"a c b a", b"x c d"], pa.large_binary()))
    assert matches == [(4, [], []), (3, [(1, 3, 2, 5)], ["2"])]


def test_removes_contaminated_spans_or_documents(spark):
    items_df = texts.create_df(spark, [(1, TEN_WORDS), (2, "né ici")], ITEMS_SCHEMA)
    clean_rows = [(None, "one two three"), (2, None), (3, ""), (3, "")]
    docs_df = texts.with_conflicting_columns(
        texts.create_df(
            spark,
            [*clean_rows, (4, f"Été: {TEN_WORDS}! Et Né, ici. Fin"), (5, TEN_WORDS)],
        )
    )
    assert_rows_equal(
        drop_contaminated(docs_df, items_df),
        texts.with_conflicting_columns(texts.create_df(spark, clean_rows)),
    )
    expected_df = texts.create_df(spark, [*clean_rows, (4, "Été: ! Et . Fin"), (5, "")])
    assert_rows_equal(
        remove_contaminated_spans(docs_df, items_df),
        texts.with_conflicting_columns(expected_df),
    )
    assert "Exchange" not in get_physical_plan(drop_contaminated(docs_df, items_df))


def test_empty_benchmark_produces_no_matches(spark):
    matches_df = find_contamination(
        texts.documents(spark, [TEN_WORDS, None]),
        texts.create_df(spark, [], ITEMS_SCHEMA),
    )
    assert_rows_equal(matches_df, [(0, 10, 0, [], []), (1, 0, 0, [], [])])
