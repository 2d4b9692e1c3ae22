"""Vectorized word tokenization and hashing for Arrow batches of text, with no per-word Python loop."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"


def _is_word_byte(byte: int) -> bool:
    return byte >= 0x80 or chr(byte).isalnum()


# Byte-class lookup tables for splitting UTF-8 text. A word is a run of bytes with the same nonzero class.
NON_WHITESPACE_CLASSES = bytes(byte not in WHITE_SPACE for byte in range(256))
ALPHANUMERIC_CLASSES = bytes(_is_word_byte(byte) for byte in range(256))
WORD_AND_PUNCTUATION_CLASSES = bytes(
    0 if byte in WHITE_SPACE else 1 if _is_word_byte(byte) else 2 for byte in range(256)
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + _GOLDEN
    mixed = (mixed ^ (mixed >> 30)) * _FIRST
    mixed = (mixed ^ (mixed >> 27)) * _SECOND
    return mixed ^ (mixed >> 31)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for each sliding window of ``width`` word hashes, indexed by start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows].copy()
    for offset in range(1, width):
        windows *= _FIRST
        windows += hashes[offset : offset + n_windows]
    return windows


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a mask marking all values that occur more than once."""
    order = np.argsort(values)
    equals_previous = ~is_run_start(values[order])
    mask = np.empty(len(values), bool)
    mask[order] = equals_previous | np.roll(equals_previous, -1)
    return mask


def find_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if not found."""
    if not len(sorted_keys):
        return np.full(values.shape, -1)
    positions = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[positions] == values, positions, -1)


def range_coverage_mask(
    starts: np.ndarray, stops: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of size ``length`` marking the positions covered by any half-open range [start, stop)."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=length + 1)
            - np.bincount(stops, minlength=length + 1)
        )[:length]
        > 0
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened, dictionary-encoded words of a batch of texts. Word ``i`` is ``vocabulary[codes[i]]``.

    ``bounds`` holds the index of each text's first word, followed by the total word count. ``starts`` and ``stops``
    are byte offsets relative to the text containing the word.
    """

    bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    codes: np.ndarray
    vocabulary: pa.LargeBinaryArray

    def spans(self) -> Iterator[tuple[int, int]]:
        """Return the half-open range (start, stop) of word indices for each text."""
        return pairwise(self.bounds.tolist())

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]


def split_words(
    texts: pa.LargeBinaryArray, class_table: bytes, lower: bool = False
) -> TokenizedTexts:
    """Split non-null UTF-8 ``texts`` into words by byte class. If ``lower`` is set, lowercase ASCII letters first."""
    _, offset_buffer, text_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    data = text_buffer[offsets[0] : offsets[-1]].to_pybytes()
    data = data.lower() if lower else data
    offsets = offsets - offsets[0]

    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.append(is_run_start(byte_classes), True)
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    runs = pa.Array.from_buffers(
        pa.large_binary(),
        len(run_offsets) - 1,
        [None, pa.py_buffer(run_offsets), pa.py_buffer(data)],
    )

    word_run_indices = np.flatnonzero(byte_classes[run_offsets[:-1]])
    words = runs.take(word_run_indices).dictionary_encode()
    bounds = np.searchsorted(run_offsets[word_run_indices], offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(bounds))
    starts = run_offsets[word_run_indices] - text_starts
    stops = run_offsets[word_run_indices + 1] - text_starts
    return TokenizedTexts(
        bounds, starts, stops, words.indices.to_numpy(), words.dictionary
    )
