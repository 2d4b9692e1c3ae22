"""Exact token counts, updated incrementally after edits without re-encoding whole documents.

A byte-level tokenizer first splits text into pre-tokens and never merges across them, so token counts are additive
over segments split at pre-token boundaries. Each document stores a segment tree of character and token counts. An
edit locates the affected segments by character offset, re-encodes only those segments, and updates the sums in
their ancestor nodes.
"""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.errors import InvalidSetting
from groundstop.llm.batches import make_text_udf, map_partition_rows
from groundstop.llm.corpus import KeyedDocuments

RANK_FILE = "byte_bpe_50k.tiktoken"
SEGMENT_CHARS = 256

# The pre-tokenization pattern for the byte-level rank files.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# With that pattern, a pre-token always ends before a whitespace run and between a letter and punctuation. One
# character of context on each side of an edit is therefore enough to determine which split points remain valid.
_SAFE_SPLIT_PATTERN = r"\P{White_Space}(?=\p{White_Space})|\p{L}(?=\p{P})"
# The encoder overflows its stack on a very long whitespace run, unless the run ends the text. Very long segments
# are therefore also split before the last character of each run, which is already a pre-token boundary.
_LONG_TEXT_CHARS = 100_000
_WHITESPACE_RUN_END_PATTERN = r"(?<=\p{White_Space})(?=\p{White_Space}\P{White_Space})"

_TREE_TYPE = pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})
_EDITED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "tree": _TREE_TYPE,
        "n_tokens": pa.int64(),
        "n_tokens_before": pa.int64(),
        "n_edits": pa.int64(),
        "encoded_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class Segmenter:
    """Splits text into segments of about ``segment_chars`` and counts their tokens. Special tokens are plain text."""

    ranks: dict[bytes, int]
    segment_chars: int = SEGMENT_CHARS

    @classmethod
    def load(
        cls, rank_file: str | None = None, segment_chars: int = SEGMENT_CHARS
    ) -> Self:
        """Load a tiktoken rank file. Defaults to ``RANK_FILE`` in the directory set by ``TOKENIZER_DIR``."""
        if segment_chars < 1 or not (rank_file or "TOKENIZER_DIR" in os.environ):
            raise InvalidSetting(
                "Need a positive segment length, and a rank file or TOKENIZER_DIR"
            )
        with open(
            rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb"
        ) as lines:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, lines)
                },
                segment_chars,
            )

    @cached_property
    def _tools(self) -> tuple:
        pattern = PRE_TOKEN_PATTERN.replace(r"\s+(?!", r"\s++$|\s+(?!")
        encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )
        return encoding.encode_ordinary, regex.compile(_SAFE_SPLIT_PATTERN).search

    def measure(self, text: str, length: int) -> list[tuple[int, int]]:
        """Return (characters, tokens) per segment. Each ends at the first safe split at or after ``length`` chars."""
        encode, find_boundary = self._tools
        segments, start = [], 0
        while start < len(text):
            boundary = find_boundary(text, start + length - 1)
            stop = boundary.end() if boundary else len(text)
            chunks = (
                regex.split(_WHITESPACE_RUN_END_PATTERN, text[start:stop])
                if stop - start > _LONG_TEXT_CHARS
                else [text[start:stop]]
            )
            segments.append((stop - start, sum(map(len, map(encode, chunks)))))
            start = stop
        return segments


class SegmentTree:
    """Sums of (characters, tokens) in heap layout: node 1 is the root, and the second half holds the leaf segments."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, segments: list[tuple[int, int]] | np.ndarray) -> Self:
        width = 1 << max(len(segments) - 1, 0).bit_length()
        sums = np.zeros((2 * width, 2), np.int32)
        sums[width : width + len(segments)] = np.reshape(segments, (-1, 2))
        while width := width // 2:
            sums[width : 2 * width] = (
                sums[2 * width : 4 * width : 2] + sums[2 * width + 1 : 4 * width : 2]
            )
        return cls(sums)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def stored(self) -> tuple[list[int], list[int]]:
        return tuple(self.sums.T.tolist())

    def edit(
        self, edited_text: str, start: int, stop: int, segmenter: Segmenter
    ) -> int:
        """Update the tree after the range [start, stop) is replaced. Returns the number of characters re-encoded."""
        length_delta = len(edited_text) - int(self.sums[1, 0])
        first_leaf, first_offset = self._segment_at(start - 1)
        last_leaf, last_offset = self._segment_at(stop)
        region = edited_text[
            first_offset : last_offset + int(self.sums[last_leaf, 0]) + length_delta
        ]
        n_leaves = last_leaf - first_leaf + 1
        if len(region) <= 2 * n_leaves * segmenter.segment_chars:
            segments = segmenter.measure(region, len(region) // n_leaves + 1)
            for node, segment in enumerate(
                segments + [(0, 0)] * (n_leaves - len(segments)), first_leaf
            ):
                self.sums[node >> np.arange(node.bit_length())] += (
                    segment - self.sums[node]
                )
        else:
            segments = segmenter.measure(region, segmenter.segment_chars)
            leaves = np.concatenate(
                [
                    self.sums[len(self.sums) // 2 : first_leaf],
                    segments,
                    self.sums[last_leaf + 1 :],
                ]
            )
            self.sums = self.over(leaves[leaves[:, 0] > 0]).sums
        return len(region)

    def _segment_at(self, position: int) -> tuple[int, int]:
        """Return the leaf index and start offset of the segment containing ``position``, or of the nearest one."""
        position = min(max(position, 0), int(self.sums[1, 0]) - 1)
        node = 1
        start = 0
        while node < len(self.sums) // 2:
            node *= 2
            if position >= start + self.sums[node, 0]:
                node, start = node + 1, start + int(self.sums[node, 0])
        return node, start


def count_tokens(docs: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Return doc_id, text, tree and n_tokens for each row of ``docs``. Null or empty text has 0 tokens.

    Persist the result to apply edits to it later. Does not trigger a shuffle.
    """
    segmenter_broadcast = docs.sparkSession.sparkContext.broadcast(segmenter)

    def build_trees(texts: pa.LargeBinaryArray) -> list[tuple]:
        measure = partial(
            segmenter_broadcast.value.measure,
            length=segmenter_broadcast.value.segment_chars,
        )
        return [
            SegmentTree.over(measure(text.decode(errors="replace"))).stored()
            for text in texts.to_pylist()
        ]

    trees = docs.select(
        "doc_id", "text", make_text_udf(build_trees, _TREE_TYPE)("text").alias("tree")
    )
    return trees.withColumn("n_tokens", F.expr("cast(tree.tokens[1] AS long)"))


def apply_edits(
    counted_docs: DataFrame, edits: DataFrame, segmenter: Segmenter
) -> DataFrame:
    """Apply ``edits`` (doc_id, edit_no, start, length, replacement) to documents counted with the same ``segmenter``.

    An edit replaces ``length`` code points at the 0-based ``start``, relative to the text after earlier edits. Edits
    are deduplicated and applied in edit_no order, nulls first, with ties broken by the remaining columns.
    Ranges are clamped to the text. A null length is treated as 0, and a null replacement or text as an empty string.
    Edits with a null start or an unknown doc_id are ignored. Rows that share an id each receive the edits.

    Returns every row of ``counted_docs``, ready for further edits, with n_tokens_before, n_edits and encoded_chars
    (characters re-encoded). Edits are streamed in order, so a task holds one document in memory at a time.
    """
    docs = KeyedDocuments.of(counted_docs.select("doc_id", "text", "tree"))
    keyed_edits = edits.where("doc_id IS NOT NULL AND start IS NOT NULL").selectExpr(
        "cast(doc_id AS long) AS key",
        "struct(edit_no, bigint(start) AS start, bigint(coalesce(length, 0)) AS length, "
        "coalesce(string(replacement), '') AS replacement) AS edit",
    )
    if not docs.has_unique_ids:
        keys = docs.rows.selectExpr("key", "row.doc_id").distinct()
        keyed_edits = (
            keyed_edits.withColumnRenamed("key", "doc_id")
            .join(keys, "doc_id")
            .drop("doc_id")
        )
    # Document rows have a null edit, so they sort before their edits.
    docs_and_edits = docs.rows.unionByName(
        keyed_edits.distinct(), allowMissingColumns=True
    )
    sorted_records = docs_and_edits.repartition("key").sortWithinPartitions(
        "key", "edit"
    )
    segmenter_broadcast = counted_docs.sparkSession.sparkContext.broadcast(segmenter)

    def edit_documents(records: Iterator[tuple]) -> Iterator[tuple]:
        for _, doc_records in groupby(records, itemgetter(0)):
            yield from _edit_document(doc_records, segmenter_broadcast.value)

    return map_partition_rows(sorted_records, edit_documents, _EDITED_SCHEMA)


def _edit_document(records: Iterator[tuple], segmenter: Segmenter) -> Iterator[tuple]:
    """Edit one document and yield the result once per copy. ``records`` (key, row, edit) lists rows before edits."""
    _, row, _ = next(records)
    if row is None:
        return
    text = row["text"]
    tree = SegmentTree(
        np.array([row["tree"]["chars"], row["tree"]["tokens"]], np.int32).T
    )
    n_tokens_before = tree.tokens
    n_rows = 1
    n_edits = 0
    encoded_chars = 0
    for _, _, edit in records:
        if edit is None:
            n_rows += 1
            continue
        text = text or ""
        start = min(max(edit["start"], 0), len(text))
        stop = min(max(edit["start"] + edit["length"], start), len(text))
        text = text[:start] + edit["replacement"] + text[stop:]
        n_edits = n_edits + 1
        encoded_chars = encoded_chars + tree.edit(text, start, stop, segmenter)
    for _ in range(n_rows):
        yield row[
            "doc_id"
        ], text, tree.stored(), tree.tokens, n_tokens_before, n_edits, encoded_chars
