"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, "LSH Forest", 2005).

A signature encodes one path per tree, and each symbol of a path is one byte of a min-hash. The more
similar two documents are, the longer the common prefixes of their paths. A tree is stored as its
sorted paths, so every branch is a contiguous range. One sort therefore serves every prefix length,
and a branch of any size can be split across as many tasks as it needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    explode,
    lit,
    sequence,
    shiftright,
    substring,
    transform,
)

from tickdock.llm.support.words import mix64

# A path of this many bytes, prefixed with the tree index, fits in one 64-bit integer.
DEPTH = 7
MAX_TREES = 128

_ALPHABET_SIZE = 256
_SHINGLE_BATCH_SIZE = 512


def _filter_by_common_prefix(
    batches: Iterator[pa.RecordBatch], min_depth: int
) -> Iterator[pa.RecordBatch]:
    """Keep the sorted paths that share at least ``min_depth`` leading symbols with a neighbour.

    The common prefix length is added as ``shared``. The first and last paths of a batch may have a
    neighbour outside it, so they are assumed to match in full.
    """
    for batch in filter(len, batches):
        paths = batch["path"].to_numpy()
        diff_bits = paths[1:] ^ paths[:-1]
        prefix_lengths = DEPTH - np.searchsorted(
            _ALPHABET_SIZE ** np.arange(DEPTH + 1), diff_bits, side="right"
        )
        shared = np.maximum(
            np.append(prefix_lengths, DEPTH), np.append(DEPTH, prefix_lengths)
        )
        yield batch.append_column("shared", pa.array(shared, pa.int8())).filter(
            shared >= min_depth
        )


def branch_key(path: Column, depth: int) -> Column:
    """Return the tree index and the first ``depth`` symbols of a path as one integer."""
    return shiftright(path, 8 * (DEPTH - depth))


@dataclass(frozen=True)
class Forest:
    """An LSH forest that finds pairs of at least ``threshold`` similarity at the given ``recall``."""

    threshold: float = 0.8
    recall: float = 0.99999
    trees: int = 32

    def __post_init__(self) -> None:
        if (
            not 0 < self.trees <= MAX_TREES
            or self._found(self.threshold, 1) < self.recall
        ):
            raise ValueError(
                f"{self} cannot reach its recall; up to {MAX_TREES} trees may."
            )

    @property
    def signature_bytes(self) -> int:
        """The length of a signature in bytes."""
        return self.trees * DEPTH

    @property
    def least_depth(self) -> int:
        """The prefix length that meets the target recall even if all links are at the threshold."""
        return self.depth_for({}, DEPTH)

    def signatures(self, sets: list[np.ndarray]) -> list[bytes]:
        """Return the MinHash signature of each shingle set."""
        seeds = np.arange(1, self.signature_bytes + 1, dtype=np.uint64)
        multipliers = mix64(seeds).astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(
            (len(sets), len(seeds)), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
                np.minimum(row, (batch[:, None] * multipliers).min(axis=0), out=row)
        return [
            row.tobytes()
            for row in mix64(min_hashes.astype(np.uint64)).astype(np.uint8)
        ]

    def prefixes(self, signatures: np.ndarray, depth: int) -> np.ndarray:
        """Return the first ``depth`` symbols of every path as an integer, with one row per tree."""
        symbols = signatures.reshape(len(signatures), self.trees, DEPTH)[:, :, :depth]
        return np.ascontiguousarray((symbols @ _ALPHABET_SIZE ** np.arange(depth)).T)

    def leaves(self, nodes: DataFrame) -> DataFrame:
        """Sort the paths of every ``node``'s ``signature`` and return those that could match.

        The columns are ``path``, ``node`` and ``shared``, the length of the longest common prefix
        with any other path.
        """

        def encode_path(tree: Column) -> Column:
            symbols = F.hex(substring("signature", tree * DEPTH + 1, DEPTH))
            return conv(concat(F.hex(tree), symbols), 16, 10).cast("bigint")

        paths = transform(sequence(lit(0), lit(self.trees - 1)), encode_path)
        min_depth = self.least_depth
        return (
            nodes.select(explode(paths).alias("path"), "node")
            .sort("path", "node")
            .mapInArrow(
                lambda batches: _filter_by_common_prefix(batches, min_depth),
                "path bigint, node binary, shared tinyint",
            )
        )

    @property
    def _agreement_risk(self) -> float:
        return (1 - self.recall) / 10

    def least_agreement(self) -> int:
        """Return the minimum number of matching signature symbols for a pair to be verified.

        For a link at the threshold, this cutoff uses at most a tenth of the false negative rate
        that the target recall allows.
        """
        size = self.signature_bytes
        match_prob = self.threshold
        miss_prob = 0.0
        for matches in range(size):
            miss_prob += (
                math.comb(size, matches)
                * match_prob**matches
                * (1 - match_prob) ** (size - matches)
            )
            if miss_prob > self._agreement_risk:
                return matches
        return size

    def _found(self, similarity: float, depth: int) -> float:
        """Return the probability that a pair becomes a candidate at prefix length ``depth``."""
        return 1 - (1 - similarity**depth) ** self.trees - self._agreement_risk

    def estimated_recall(
        self, agreements: Mapping[int, int], seen_at: int, depth: int
    ) -> float:
        """Estimate the recall at ``depth`` from the candidates found at prefix length ``seen_at``.

        ``agreements`` counts candidates by their number of matching symbols. Each is weighted by
        the inverse of its detection probability (Horvitz-Thompson). To keep the estimate
        conservative, candidates that appear to be below the threshold count as links at the
        threshold, as does one extra unobserved link.
        """
        weighted_links = [(self.threshold, 1.0)]
        for matches, count in agreements.items():
            similarity = max(self.threshold, matches / self.signature_bytes)
            weighted_links.append(
                (similarity, count / max(self._found(similarity, seen_at), 1e-9))
            )
        expected_found = sum(
            count * self._found(similarity, depth)
            for similarity, count in weighted_links
        )
        return expected_found / sum(count for _, count in weighted_links)

    def depth_for(self, agreements: Mapping[int, int], seen_at: int) -> int:
        """Shorten the prefixes from ``seen_at`` until the estimated recall reaches the target."""
        depth = seen_at
        while (
            depth > 1
            and self.estimated_recall(agreements, seen_at, depth) < self.recall
        ):
            depth -= 1
        return depth
