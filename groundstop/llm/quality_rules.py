"""Document quality filtering based on word count heuristics and compression ratio.

The compression ratio of prose falls within a band that depends mostly on its length. Repetitive text falls below
that band, and encoded or random data lies above it. Fixed-size chunks are also checked, because a document that
mixes both kinds of low-quality content, or mixes either with prose, can have a normal overall ratio.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame

from groundstop.errors import InvalidSetting
from groundstop.llm.batches import make_text_udf
from groundstop.llm.words import (
    NON_WHITESPACE_CLASSES,
    WHITE_SPACE,
    TokenizedTexts,
    range_coverage_mask,
    is_repeated,
    mix64,
    split_words,
    window_hashes,
)

SYMBOLS = b"#*$%&|<>"

# (text length in bytes, min ratio, max ratio), where ratio is compressed size / original size at zstandard level 3.
# The lower bound allows for scripts with multi-byte characters. Other lengths are interpolated on a log scale.
COMPRESSION_RATIO_BANDS = (
    (64, 0.45, 1.30),
    (256, 0.34, 1.00),
    (1_024, 0.26, 0.76),
    (4_096, 0.20, 0.68),
    (16_384, 0.16, 0.63),
    (65_536, 0.13, 0.60),
)

_QUALITY_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "reason": pa.string(),
        "ratio": pa.float64(),
        "n_chunks": pa.int64(),
        "n_odd_chunks": pa.int64(),
    }
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet. A value equal to a threshold passes."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = COMPRESSION_RATIO_BANDS
    level: int = 3
    chunk_bytes: int = 2_048
    max_odd_chunk_percent: int = 30

    def __post_init__(self):
        lengths = [length for length, _, _ in self.bands]
        if (
            not lengths
            or lengths != sorted(lengths)
            or min(lengths[0], self.chunk_bytes, self.repeat_window) < 1
        ):
            raise InvalidSetting(
                "Bands must be listed by rising length, and all lengths must be positive"
            )

    def limits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum and maximum accepted compression ratio for each byte length in ``lengths``."""
        band_lengths, *ratio_bounds = zip(*self.bands, strict=True)
        return np.column_stack(
            [
                np.interp(np.log(np.maximum(lengths, 1)), np.log(band_lengths), ratios)
                for ratios in ratio_bounds
            ]
        )


DEFAULT_RULES = QualityRules()


def verdict(text: Column | str, rules: QualityRules = DEFAULT_RULES) -> Column:
    """Return a struct column with the quality metrics and pass/fail result for each text.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` counts occurrences of
    ``SYMBOLS``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts
    words covered by a duplicate n-gram. ``base_failed`` flags too few words or too many repeated words. ``reason``
    names the first failed rule and is null if ``kept`` is true. Null or empty text has zero counts and a null ratio.
    """
    return make_text_udf(
        lambda texts: _evaluate_texts(texts, rules), _QUALITY_RESULT_TYPE
    )(text)


def evaluate_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return doc_id and the ``verdict`` fields for each row of ``docs``. Does not require a shuffle."""
    return docs.select("doc_id", verdict("text", rules).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Filter ``docs`` to the rows whose text passes all ``rules``, leaving those rows unchanged."""
    return docs.where(verdict("text", rules)["kept"])


def _evaluate_texts(texts: pa.LargeBinaryArray, rules: QualityRules) -> list[tuple]:
    words = split_words(texts, NON_WHITESPACE_CLASSES)
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    [(min_compressed_bytes, max_compressed_bytes)] = (
        rules.limits(np.array([rules.chunk_bytes])) * rules.chunk_bytes
    )

    def evaluate_text(
        text: bytes,
        n_chars: int,
        n_words: int,
        n_repeated: int,
        ratio_bounds: list[float],
    ) -> tuple:
        ratio = len(compress(text)) / len(text) if text else None
        outlier_flags = [
            not min_compressed_bytes <= len(compress(chunk)) <= max_compressed_bytes
            for chunk in _split_into_chunks(text, rules.chunk_bytes)
        ]
        failures = {
            "too_short": n_words < rules.min_words,
            "repeated_words": 100 * n_repeated > rules.max_repeat_percent * n_words,
            "repetitive": ratio is not None and ratio < ratio_bounds[0],
            "incompressible": ratio is not None and ratio > ratio_bounds[1],
            "odd_chunks": 100 * sum(outlier_flags)
            > rules.max_odd_chunk_percent * len(outlier_flags),
        }
        reason = next((name for name, failed in failures.items() if failed), None)
        lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
        counts = (
            n_words,
            n_chars - _count_matching_bytes(WHITE_SPACE, text),
            _count_matching_bytes(SYMBOLS, text),
            len(lines) - len(set(lines)),
        )
        base_failed = failures["too_short"] or failures["repeated_words"]
        return (
            *counts,
            n_repeated,
            base_failed,
            reason is None,
            reason,
            ratio,
            len(outlier_flags),
            sum(outlier_flags),
        )

    per_text_args = (
        texts.to_pylist(),
        pc.utf8_length(texts.view(pa.large_string())).to_pylist(),
        np.diff(words.bounds).tolist(),
        _count_duplicate_ngram_words(words, rules.repeat_window).tolist(),
        rules.limits(pc.binary_length(texts).to_numpy()).tolist(),
    )
    return list(map(evaluate_text, *per_text_args))


def _count_matching_bytes(target_bytes: bytes, text: bytes) -> int:
    return len(text) - len(text.translate(None, target_bytes))


def _split_into_chunks(text: bytes, size: int) -> list[memoryview]:
    """Split text longer than ``size`` into chunks of exactly ``size`` bytes. The last two chunks may overlap."""
    starts = (
        [*range(0, len(text) - size, size), len(text) - size]
        if len(text) > size
        else []
    )
    return [memoryview(text)[start : start + size] for start in starts]


def _count_duplicate_ngram_words(words: TokenizedTexts, width: int) -> np.ndarray:
    """For each text, count the words covered by an n-gram of ``width`` words that repeats within that text."""
    text_indices = words.owners()
    ngram_hashes = window_hashes(words.hashes(), width)
    starts = np.flatnonzero(
        text_indices[: len(ngram_hashes)] == text_indices[width - 1 :]
    )
    starts = starts[
        is_repeated(
            ngram_hashes[starts]
            + mix64(np.arange(len(words.bounds)))[text_indices[starts]]
        )
    ]
    return np.bincount(
        text_indices[range_coverage_mask(starts, starts + width, len(text_indices))],
        minlength=len(words.bounds) - 1,
    )
