"""Build shingle (word n-gram) sets for documents and compute their exact intersection sizes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickdock.llm.support.arrays import slice_texts
from tickdock.llm.support.words import WordIndex, build_byte_class_table, mix64

_WORD_BYTES = build_byte_class_table(rb"\S")
_COLUMN_BATCH_SIZE = 4096
_PAIR_BATCH_SIZE = 8192


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than ``width`` words is a
    single shingle, and a text without words has none.
    """
    words = WordIndex(pc.utf8_lower(texts), _WORD_BYTES)
    text_indices, starts = words.windows(width)
    hashes = mix64(words.hash_runs(starts, width))
    sets = np.split(hashes, np.searchsorted(text_indices, np.arange(1, len(texts))))
    for short_index in np.flatnonzero((words.counts > 0) & (words.counts < width)):
        sets[short_index] = mix64(
            words.hash_runs(words.bounds[[short_index]], words.counts[short_index])
        )
    return [_sorted_unique(shingles) for shingles in sets]


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the :func:`shingle_sets` of any number of texts, processing them in small batches."""
    for batch_slice in slice_texts(texts):
        yield from shingle_sets(texts[batch_slice], width)


def intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles that each given pair of sets has in common.

    Each set is encoded as a bitset over the shingles that occur in at least two sets. A group of
    near-duplicates has few distinct such shingles, so each pair costs only a few machine words.
    """
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    all_shingles = np.concatenate(sets)
    order = np.argsort(all_shingles, kind="stable")
    is_repeat = np.append(False, np.diff(all_shingles[order]) == 0)
    is_shared = is_repeat | np.roll(is_repeat, -1)
    set_indices = set_indices[order][is_shared]
    columns = np.cumsum(~is_repeat[is_shared]) - 1

    sizes = np.zeros(len(left), np.int64)
    splits = np.flatnonzero(np.diff(columns // _COLUMN_BATCH_SIZE)) + 1
    for rows, positions in zip(
        np.split(set_indices, splits), np.split(columns % _COLUMN_BATCH_SIZE, splits)
    ):
        membership = np.zeros(
            (len(sets), 64 * (positions.max(initial=0) // 64 + 1)), bool
        )
        membership[rows, positions] = True
        bitsets = np.packbits(membership, axis=1).view(np.uint64)
        for start in range(0, len(left), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            sizes[batch] += np.bitwise_count(
                bitsets[left[batch]] & bitsets[right[batch]]
            ).sum(1, np.int64)
    return sizes
