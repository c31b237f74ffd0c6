"""A bounded-memory Bloom filter for 64-bit hashes, with false positives but no false negatives."""

from __future__ import annotations

import numpy as np

from tickdock.llm.support.words import mix64

MAX_BYTES = 128 * 2**20

_BYTES_PER_HASH = 4
_NUM_PROBES = 8


class BloomFilter:
    """A filter sized for ``capacity`` hashes. False positives rise past the ``MAX_BYTES`` cap."""

    def __init__(self, capacity: int):
        self._bytes = np.zeros(min(MAX_BYTES, _BYTES_PER_HASH * capacity + 1), np.uint8)

    def _places(self, hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte index and bit mask of each hash for one probe."""
        mixed = mix64(hashes + np.uint64(probe))
        return (mixed >> 3) % len(self._bytes), (1 << (mixed & 7)).astype(np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        """Add hashes to the filter."""
        for probe in range(_NUM_PROBES):
            np.bitwise_or.at(self._bytes, *self._places(hashes, probe))

    def possible(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        candidates = np.arange(len(hashes))
        for probe in range(_NUM_PROBES):
            byte_indices, masks = self._places(hashes[candidates], probe)
            candidates = candidates[self._bytes[byte_indices] & masks > 0]
        return candidates
