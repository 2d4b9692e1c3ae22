"""Detect benchmark contamination in training documents and remove the affected spans or documents.

The hashes of all word n-grams in the benchmark items are broadcast. Each task hashes its documents' n-grams, looks
them up and verifies every match word by word, so the result is exact and the documents are never shuffled.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.errors import InvalidSetting
from groundstop.functions.numbers import total
from groundstop.llm.batches import make_text_udf
from groundstop.llm.words import (
    ALPHANUMERIC_CLASSES,
    TokenizedTexts,
    range_coverage_mask,
    is_run_start,
    split_words,
    window_hashes,
)
from groundstop.storage import materialize

# Bytes of item text per broadcast; its n-grams take about four times as much. Larger benchmarks need multiple passes.
PASS_BYTES = 16 << 20
_BYTES_PER_ITEM = 32
_SIEVE_SLOTS_PER_WINDOW = 16

_HITS = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(
            pa.struct(
                {
                    name: pa.int32()
                    for name in ("first_word", "end_word", "start", "end")
                }
            )
        ),
        "item_ids": pa.list_(pa.string()),
    }
)
# Merges ``hits`` from earlier passes with ``more`` from the current pass, combining overlapping or adjacent spans.
_MERGED_HITS = """
    named_struct(
        'n_words', hits.n_words,
        'spans', aggregate(array_sort(concat(hits.spans, more.spans)), slice(hits.spans, 1, 0), (done, span) -> CASE
            WHEN size(done) = 0 OR span.first_word > element_at(done, -1).end_word THEN concat(done, array(span))
            ELSE concat(slice(done, 1, size(done) - 1), array(named_struct(
                'first_word', element_at(done, -1).first_word,
                'end_word', greatest(element_at(done, -1).end_word, span.end_word),
                'start', element_at(done, -1).start,
                'end', greatest(element_at(done, -1).end, span.end)))) END),
        'item_ids', array_sort(array_union(hits.item_ids, more.item_ids))) AS hits"""


def find_contamination(
    docs_df: DataFrame, items: DataFrame, width: int = 10, pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """Find n-gram overlap between ``docs_df`` (doc_id, text) and benchmark ``items`` (item_id, text).

    Words are runs of digits, letters a to z after lowercasing, and non-ASCII characters. An n-gram is ``width``
    consecutive words of an item, or all the words of a shorter item. A document word matches if it is part of an
    occurrence of any such n-gram.

    Returns one row per row of ``docs_df``: doc_id, n_words, n_hit, the sorted distinct ``item_ids`` as strings, and
    the ``spans`` of matched words (first_word, end_word, start, end) as zero-based, end-exclusive word and UTF-8 byte
    offsets. Texts and items that are null or have no words produce no n-grams. An item with a null ID still matches
    but is omitted from ``item_ids``.
    """
    n_hit = F.expr(
        "aggregate(hits.spans, 0L, (words, span) -> words + span.end_word - span.first_word)"
    )
    scanned_df = _scan_for_matches(
        docs_df.select("doc_id", "text"), items, width, pass_bytes
    )
    return scanned_df.select(
        "row.doc_id",
        "hits.n_words",
        n_hit.alias("n_hit"),
        "hits.item_ids",
        "hits.spans",
    )


def drop_contaminated(
    docs_df: DataFrame, items: DataFrame, width: int = 10, pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """Return the rows of ``docs_df``, unchanged, in which ``find_contamination`` finds no matches."""
    return (
        _scan_for_matches(docs_df, items, width, pass_bytes)
        .where("size(hits.spans) = 0")
        .select("row.*")
    )


def remove_contaminated_spans(
    docs_df: DataFrame, items: DataFrame, width: int = 10, pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """Return all rows of ``docs_df`` with the matched spans removed from ``text``."""
    remove_spans_sql = """
        transform(array(cast(row.text AS binary)), bytes -> array_join(zip_with(
            concat(array(0), hits.spans.end),
            concat(hits.spans.start, array(length(bytes))),
            (start, end) -> cast(substring(bytes, start + 1, end - start) AS string)), ''))[0]"""
    cleaned_text = F.expr(f"if(size(hits.spans) = 0, row.text, {remove_spans_sql})")
    scanned_df = _scan_for_matches(docs_df, items, width, pass_bytes)
    return scanned_df.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _scan_for_matches(
    docs_df: DataFrame, items: DataFrame, width: int, pass_bytes: int
) -> DataFrame:
    """Return each document as ``row`` with its ``hits``. Items are sized, then hash-partitioned into bounded passes."""
    if width < 1 or pass_bytes < 1:
        raise InvalidSetting(
            f"The window width and the bytes per pass must be positive, not {width} and {pass_bytes}"
        )
    items = items.where("text IS NOT NULL").selectExpr(
        "cast(item_id AS string) AS item_id", "text"
    )
    item_bytes = (
        F.octet_length(F.concat_ws("", "item_id", "text")).cast("long")
        + _BYTES_PER_ITEM
    )
    num_passes = items.agg(total(item_bytes)).first()[0] // pass_bytes + 1

    def build_hits_column(pass_id: int) -> Column:
        pass_items = (
            items.where(F.pmod(F.xxhash64("item_id", "text"), num_passes) == pass_id)
            .distinct()
            .toArrow()
        )
        broadcast_index = docs_df.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex.of(pass_items, width)
        )
        return make_text_udf(lambda texts: broadcast_index.value.search(texts), _HITS)(
            "row.text"
        )

    scanned_df = docs_df.select(F.struct("*").alias("row")).withColumn(
        "hits", build_hits_column(0)
    )
    for pass_id in range(1, num_passes):
        scanned_df = (
            materialize(scanned_df, "scanned")
            .withColumn("more", build_hits_column(pass_id))
            .selectExpr("row", _MERGED_HITS)
        )
    return scanned_df


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and positions."""
    lengths = stops - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) + (stops - np.cumsum(lengths))[range_indices],
    )


@dataclass(frozen=True)
class _NgramHashSet:
    """The distinct benchmark n-grams of one width, sorted by hash.

    ``starts`` holds the word offset of one occurrence of each n-gram, and ``items[bounds[i]:bounds[i + 1]]`` lists the
    items containing n-gram ``i``. ``sieve`` is a bitmap of hash prefixes that quickly rejects most non-matches.
    """

    width: int
    hashes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    sieve: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, starts: np.ndarray, width: int) -> Self:
        hashes = window_hashes(words.hashes(), width)[starts]
        order = np.argsort(hashes)
        hashes, starts = hashes[order], starts[order]
        is_new_ngram = np.logical_or.reduce(
            [is_run_start(words.codes[starts + offset]) for offset in range(width)]
        )
        prefilter = np.zeros(
            1 << int(is_new_ngram.sum() * _SIEVE_SLOTS_PER_WINDOW).bit_length() - 1,
            bool,
        )
        prefilter[hashes >> 65 - len(prefilter).bit_length()] = True
        bounds = np.flatnonzero(np.append(is_new_ngram, True))
        index_arrays = (
            values.astype(np.int32)
            for values in (starts[is_new_ngram], bounds, words.owners()[starts])
        )
        return cls(width, hashes[is_new_ngram], *index_arrays, prefilter)

    def probe(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word offset and the benchmark n-gram index of every hash match."""
        hashes = window_hashes(word_hashes, self.width)
        starts = np.flatnonzero(self.sieve[hashes >> 65 - len(self.sieve).bit_length()])
        candidate_indices, ngram_indices = _expand_ranges(
            *(
                np.searchsorted(self.hashes, hashes[starts], side)
                for side in ("left", "right")
            )
        )
        return starts[candidate_indices], ngram_indices


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Benchmark data broadcast to tasks: item IDs, tokenized item text, and one hash set per n-gram width."""

    item_ids: list[str | None]
    codes: np.ndarray
    vocabulary: pa.LargeBinaryArray
    sets: list[_NgramHashSet]

    @classmethod
    def of(cls, items: pa.Table, width: int) -> Self:
        words = split_words(
            pa.array(items["text"].to_pylist(), pa.large_binary()),
            ALPHANUMERIC_CLASSES,
            lower=True,
        )
        item_indices = words.owners()
        widths = np.minimum(np.diff(words.bounds), width)[item_indices]
        is_valid_start = (
            np.arange(len(item_indices)) + widths <= words.bounds[1:][item_indices]
        )
        ngram_sets = [
            _NgramHashSet.of(words, np.flatnonzero(is_valid_start & (widths == n)), n)
            for n in set(widths.tolist())
        ]
        return cls(
            items["item_id"].to_pylist(), words.codes, words.vocabulary, ngram_sets
        )

    def search(self, texts: pa.LargeBinaryArray) -> list[tuple]:
        """Return each text's matches as a tuple conforming to the ``_HITS`` schema."""
        words = split_words(texts, ALPHANUMERIC_CLASSES, lower=True)
        hashes = words.hashes()
        text_indices = words.owners()
        is_hit = np.zeros(len(text_indices), bool)
        items_by_text = {}
        for ngram_set in self.sets:
            starts, ngram_indices = ngram_set.probe(hashes)
            is_exact_match = (
                text_indices[starts] == text_indices[starts + ngram_set.width - 1]
            )
            for offset in range(ngram_set.width):
                doc_words = words.vocabulary.take(words.codes[starts + offset])
                item_words = self.vocabulary.take(
                    self.codes[ngram_set.starts[ngram_indices] + offset]
                )
                is_exact_match &= pc.equal(doc_words, item_words).to_numpy(
                    zero_copy_only=False
                )
            starts = starts[is_exact_match]
            ngram_indices = ngram_indices[is_exact_match]
            is_hit |= range_coverage_mask(
                starts, starts + ngram_set.width, len(text_indices)
            )
            for text_idx, ngram_idx in set(
                zip(text_indices[starts].tolist(), ngram_indices.tolist(), strict=True)
            ):
                items_by_text.setdefault(text_idx, set()).update(
                    ngram_set.items[
                        slice(*ngram_set.bounds[ngram_idx : ngram_idx + 2])
                    ].tolist()
                )

        hits = [(stop - start, [], []) for start, stop in words.spans()]
        for text_idx, item_indices in items_by_text.items():
            item_ids = sorted(
                {self.item_ids[item_idx] for item_idx in item_indices} - {None}
            )
            hits[text_idx] = (
                hits[text_idx][0],
                _find_matched_spans(
                    words, is_hit, *words.bounds[text_idx : text_idx + 2]
                ),
                item_ids,
            )
        return hits


def _find_matched_spans(
    words: TokenizedTexts, is_hit: np.ndarray, first: int, stop: int
) -> list[tuple]:
    """Return the spans of consecutive matched words in the word range [``first``, ``stop``)."""
    boundaries = np.flatnonzero(
        np.diff(is_hit[first:stop], prepend=False, append=False)
    )
    runs = list(pairwise(boundaries))[::2]
    return [
        (start, end, words.starts[first + start], words.stops[first + end - 1])
        for start, end in runs
    ]
