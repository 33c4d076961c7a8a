"""Vectorized word splitting and hashing for a block of texts, without creating a Python object per word.

Words and n-grams are compared by 64-bit hashes that are deterministic across processes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearsay.llm.arrays import flatten_values, sizes_to_offsets, concat_ranges

ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


def byte_class(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for the bytes in `members`."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~byte_class(b" \t\n\x0b\x0c\r")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values.view(np.uint64) + ROLLING_HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span of `data`, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    sizes = ends - starts
    chunk_counts = (sizes + 7) >> 3
    chunk_offsets = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) << 3
    remaining = np.repeat(sizes, chunk_counts) - chunk_offsets
    values = uint64_windows[
        np.repeat(starts, chunk_counts) + chunk_offsets
    ] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
    prefix_sums = sizes_to_offsets(
        mix64(values + remaining.view(np.uint64) * ROLLING_HASH_MULTIPLIER).view(
            np.int64
        )
    )
    return np.diff(prefix_sums[sizes_to_offsets(chunk_counts)]).view(np.uint64)


class WordBatch:
    """The flattened words of a batch of texts. Text `i` contains words `offsets[i]:offsets[i + 1]`.

    `data` holds the newline-terminated UTF-8 texts; `starts` and `ends` are the words' byte offsets into it.
    """

    def __init__(self, texts: pa.Array, is_word_byte: np.ndarray = NOT_SPACE):
        empty = pa.scalar("", texts.type)
        newline = pa.scalar("\n", texts.type)
        terminated = pc.binary_join_element_wise(texts.fill_null(""), newline, empty)
        self.data, self.byte_offsets = flatten_values(terminated)
        boundaries = np.flatnonzero(
            np.diff(is_word_byte.take(self.data), prepend=False)
        )
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.hashes = hash_spans(self.data, self.starts, self.ends)
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def characters_before(self) -> np.ndarray:
        """Return the number of code points before each byte offset in `data`."""
        return sizes_to_offsets(self.data & 0xC0 != 0x80)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of each word n-gram. N-grams never cross text boundaries."""
        start_indices = concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - n + 1, 0)
        )
        rolling_hashes = self.hashes
        for shift in range(1, n):
            rolling_hashes = (
                rolling_hashes[:-1] * ROLLING_HASH_MULTIPLIER + self.hashes[shift:]
            )
        return rolling_hashes[start_indices], start_indices
