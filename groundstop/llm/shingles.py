"""Build word shingle sets and find the shingles that each document shares with others.

Only shared shingles contribute to an intersection, and shingles with identical posting lists are interchangeable.
Each set is therefore represented by its size and a short list of weighted *tokens*: one per distinct posting list,
weighted by the number of shingles with that list. A passage quoted by many documents collapses to a single token.
Shingles and posting lists are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.llm.batches import make_text_udf, iter_text_slices
from groundstop.llm.words import (
    NON_WHITESPACE_CLASSES,
    find_sorted,
    is_repeated,
    is_run_start,
    mix64,
    sorted_unique,
    split_words,
    window_hashes,
)

# Approximate document frequency at which a shingle is a hot key: its postings are spread across tasks to avoid skew.
HOT_DOC_FREQUENCY = 50_000
# Any shingle outside the top million accounts for under a millionth of all postings, so it is not treated as hot.
MAX_HOT_SHINGLES = 1_000_000
_HOT_SAMPLE_COUNT = 16

_POSTINGS_PER_BUCKET = 1 << 20
_POSTINGS_PER_CHUNK = 1 << 20


def shingle_sets(texts: pa.LargeBinaryArray, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text under ``width`` words has one, or none if blank."""
    words = split_words(texts, NON_WHITESPACE_CLASSES, lower=True)
    hashes = words.hashes()
    windows = window_hashes(hashes, width)

    def get_span_shingles(start: int, stop: int) -> np.ndarray:
        if stop - start >= width:
            return sorted_unique(windows[start : stop - width + 1])
        return window_hashes(hashes[start:stop], max(stop - start, 1))

    return [get_span_shingles(*span).view(np.int64) for span in words.spans()]


def shingle_set_summary(text: Column | str, width: int) -> Column:
    """Return a struct with the ``size`` of a text's shingle set and a 128-bit ``digest`` that matches for equal sets."""

    def summarise(texts: pa.LargeBinaryArray) -> list[tuple]:
        return [
            (len(shingles), xxhash.xxh3_128_digest(shingles))
            for shingles in shingle_sets(texts, width)
        ]

    return make_text_udf(
        summarise, pa.struct({"size": pa.int64(), "digest": pa.binary()})
    )(text)


def find_shared_tokens(
    texts: DataFrame,
    width: int,
    n_postings: int,
    hot_threshold: int = HOT_DOC_FREQUENCY,
) -> DataFrame:
    """Find the tokens that each row of ``texts`` (key, text) shares with at least one other row.

    Returns key, token, weight, holders (the number of keys with the token) and hot. Each hot shingle gets its own
    token, with an estimate for ``holders``. This affects token ordering but not intersection sizes.

    Shingles are shuffled in packed blocks, at about nine bytes per shingle. The total shingle count, ``n_postings``,
    determines the number of buckets, so that their expected size is fixed.
    """
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(texts, width, hot_threshold)
    )
    assign_buckets = partial(
        _partition_postings,
        width=width,
        buckets=n_postings // _POSTINGS_PER_BUCKET + 1,
        hot=hot_broadcast,
    )

    def find_tokens(blocks: pa.Table) -> pa.Table:
        return _build_bucket_tokens(
            _unpack_postings(blocks["keys"]),
            _unpack_postings(blocks["shingles"]),
            *hot_broadcast.value,
        )

    return (
        texts.select("key", "text")
        .mapInArrow(assign_buckets, "bucket long, keys binary, shingles binary")
        .groupBy("bucket")
        .applyInArrow(
            find_tokens, "key long, token long, holders long, hot boolean, weight long"
        )
        .where("hot OR holders > 1")
        .groupBy("key", "token", "holders", "hot")
        .agg(F.sum("weight").alias("weight"))
    )


def _find_hot_shingles(
    texts: DataFrame, width: int, hot_threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Detect hot shingles from a sample. Returns their sorted hashes and estimated document frequencies."""
    sample_fraction = min(_HOT_SAMPLE_COUNT / hot_threshold, 1.0)
    shingles_udf = make_text_udf(
        partial(shingle_sets, width=width), pa.list_(pa.int64())
    )
    top_shingles = (
        texts.sample(sample_fraction, seed=0)
        .select(F.explode(shingles_udf("text")).alias("shingle"))
        .groupBy("shingle")
        .agg(F.ceil(F.count("*") / sample_fraction).alias("holders"))
        .where(F.col("holders") >= hot_threshold)
        .orderBy(F.desc("holders"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    return top_shingles["shingle"].to_numpy(), top_shingles["holders"].to_numpy()


def _partition_postings(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int, hot: Broadcast
) -> Iterator[pa.RecordBatch]:
    chunk, chunk_size = {}, 0
    for batch in batches:
        doc_shingles = (
            shingles
            for text_slice in iter_text_slices(batch["text"])
            for shingles in shingle_sets(text_slice, width)
        )
        for key, shingles in zip(batch["key"].to_pylist(), doc_shingles, strict=True):
            chunk[key] = shingles
            chunk_size += len(shingles) + 1
            if chunk_size >= _POSTINGS_PER_CHUNK:
                yield _pack_postings(chunk, buckets, hot.value[0])
                chunk, chunk_size = {}, 0
    if chunk:
        yield _pack_postings(chunk, buckets, hot.value[0])


def _pack_postings(
    shingles_by_key: dict[int, np.ndarray], buckets: int, hot_shingles: np.ndarray
) -> pa.RecordBatch:
    """Pack (key, shingle) postings into one block per bucket, salting hot shingles with the document key."""
    shingles = np.concatenate(list(shingles_by_key.values()))
    keys = np.repeat(
        np.fromiter(shingles_by_key, np.int64),
        [len(shingle_set) for shingle_set in shingles_by_key.values()],
    )
    salts = np.where(find_sorted(hot_shingles, shingles) >= 0, keys, 0)
    bucket_ids = (mix64(shingles + salts) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(is_run_start(bucket_ids[order]))
    offsets = pa.py_buffer(np.append(starts, len(order)).astype(np.int32) * 8)

    def pack_blocks(values: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(
            pa.binary(), len(starts), [None, offsets, pa.py_buffer(values[order])]
        )

    block_bucket_ids = bucket_ids[order[starts]].astype(np.int64)
    return pa.record_batch(
        {
            "bucket": block_bucket_ids,
            "keys": pack_blocks(keys),
            "shingles": pack_blocks(shingles),
        }
    )


def _unpack_postings(blocks: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(blocks.to_numpy()), np.int64)


def _build_bucket_tokens(
    keys: np.ndarray,
    shingles: np.ndarray,
    hot_shingles: np.ndarray,
    hot_doc_freqs: np.ndarray,
) -> pa.Table:
    indices = np.flatnonzero(
        is_repeated(shingles) | (find_sorted(hot_shingles, shingles) >= 0)
    )
    indices = indices[np.lexsort((keys[indices], shingles[indices]))]
    indices = indices[is_run_start(shingles[indices]) | is_run_start(keys[indices])]
    keys, shingles = keys[indices], shingles[indices]

    starts = np.flatnonzero(is_run_start(shingles))
    counts = np.diff(starts, append=len(shingles))
    tokens = np.add.reduceat(mix64(keys), starts).view(np.int64)
    doc_freqs = counts.copy()
    hot_indices = find_sorted(hot_shingles, shingles[starts])
    is_hot = hot_indices >= 0
    tokens[is_hot], doc_freqs[is_hot] = (
        hot_shingles[hot_indices[is_hot]],
        hot_doc_freqs[hot_indices[is_hot]],
    )

    shingle_columns = {"token": tokens, "holders": doc_freqs, "hot": is_hot}
    postings = pa.table(
        {"key": keys}
        | {name: np.repeat(values, counts) for name, values in shingle_columns.items()}
    )
    weighted_tokens = postings.group_by(
        postings.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    return weighted_tokens.rename_columns({"count_all": "weight"})
