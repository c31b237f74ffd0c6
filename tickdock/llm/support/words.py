"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from tickdock.llm.support.arrays import lengths_to_offsets, expand_ranges

# Odd 64-bit constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [2 ** (8 * size) - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64
)


def build_byte_class_table(pattern: bytes) -> bytes:
    """Return a translation table that maps bytes matching the pattern to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class WordIndex:
    """Index of the words in a batch of texts, numbered consecutively across the batch.

    A word is a maximal sequence of bytes that ``word_byte_table`` maps to 1.

    Attributes:
        bounds: The index of each text's first word, followed by the total word count.
        counts: The number of words in each text.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes):
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        content = data[offsets[0] : offsets[-1]].to_pybytes()
        self._data = content + bytes(_CHUNK_BYTES)
        self._offsets = offsets - offsets[0]

        is_word_byte = np.frombuffer(
            b"\0" + content.translate(word_byte_table) + b"\0", bool
        )
        continues_word = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self._offsets] = False
        self._starts = np.flatnonzero(is_word_byte[1:] & ~continues_word)
        self._ends = np.flatnonzero(is_word_byte[:-1] & ~continues_word)
        self.bounds = np.searchsorted(self._starts, self._offsets)
        self.counts = np.diff(self.bounds)
        self._hashes = self._hash_words()

    def _hash_words(self) -> np.ndarray:
        """Hash every word, eight bytes at a time."""
        lengths = self._ends - self._starts
        chunk_counts = (lengths + _CHUNK_BYTES - 1) // _CHUNK_BYTES
        word_idx, chunk_idx = expand_ranges(np.zeros_like(lengths), chunk_counts)
        sliding_view = np.ndarray(
            len(self._data) - _CHUNK_BYTES + 1, "<u8", self._data, strides=(1,)
        )
        remaining = lengths[word_idx] - _CHUNK_BYTES * chunk_idx
        chunks = (
            sliding_view[self._ends[word_idx] - remaining]
            & _CHUNK_MASKS[np.minimum(remaining, _CHUNK_BYTES)]
        )
        chunk_hashes = mix64(chunks + remaining.astype(np.uint64) * _GOLDEN_GAMMA)
        return np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1])

    def hash_runs(self, start_indices: np.ndarray, width: int) -> np.ndarray:
        """Hash the n-grams of ``width`` words that start at the given word indices."""
        hashes = self._hashes[start_indices]
        for offset in range(1, width):
            hashes *= _GOLDEN_GAMMA
            hashes += self._hashes[offset:][start_indices]
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word n-gram in a text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def spelled(self) -> pa.Array:
        """Return the bytes of every word."""
        offsets = np.append(
            np.column_stack([self._starts, self._ends]), len(self._data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def code_point_spans(
        self,
        text_indices: np.ndarray,
        start_indices: np.ndarray,
        stop_indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word index ranges to start and end code point offsets within their texts."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self._data, np.uint8) & 0xC0 == 0x80
        )

        def to_code_points(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        base = to_code_points(self._offsets[text_indices])
        return (
            to_code_points(self._starts[start_indices]) - base,
            to_code_points(self._ends[stop_indices - 1]) - base,
        )
