"""Compare documents within LSH forest branches, using tiles of bounded size.

A small branch is a single tile. An oversized branch is split into blocks, with one tile per block
and per pair of blocks, so every pair is covered and no task holds more than two blocks. Pairs are
only expanded inside a task, which outputs one row per member. Each pair is assigned to the first
tree in which its prefixes match, so it is verified and counted exactly once. Pairs already in the
same cluster (``circle``) are skipped, and blocks of a branch's largest cluster are never paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tickdock.llm.jaccard.forest import DEPTH, Forest, branch_key
from tickdock.llm.jaccard.shingles import iter_shingle_sets, intersection_sizes
from tickdock.llm.support.arrays import (
    slice_by_weight,
    expand_ranges,
    build_list_array,
    find_run_boundaries,
    rebatch_by_key,
)
from tickdock.llm.support.columns import index_range
from tickdock.operators.joins import join_lookup
from tickdock.session import materialize

_PAIR_BATCH_SIZE = 2**15
_CANDIDATES_SCHEMA = "tile string, node binary, copies bigint, seat int, partners array<int>, weakest int"


def _assign_branches(leaves_df: DataFrame, depth: int) -> DataFrame:
    matched_df = leaves_df.filter(col("shared") >= depth)
    return matched_df.withColumn("branch", branch_key(col("path"), depth))


@dataclass(frozen=True)
class Tiling:
    """Splits branches into blocks capped near ``block_nodes`` documents or ``block_shingles``."""

    block_nodes: int = 512
    block_shingles: int = 2**19

    def _blocks(self, node_count: Column, shingle_count: Column) -> Column:
        load_factor = greatest(
            node_count / self.block_nodes, shingle_count / self.block_shingles
        )
        return least(ceil(load_factor), node_count)

    def crowded(self, leaves_df: DataFrame, depth: int) -> DataFrame | None:
        """Return leaves of branches with ``count`` above ``block_nodes``, or None if none exist."""
        members_df = _assign_branches(leaves_df, depth).select(
            "branch", "path", "node", "copies", "size"
        )
        oversized_df = (
            members_df.groupBy("branch").count().filter(col("count") > self.block_nodes)
        )
        if oversized_df.isEmpty():
            return None
        return materialize(
            join_lookup(members_df, oversized_df, ["branch"], "inner", ["node"]),
            "crowd",
        )

    def _layouts(self, members_df: DataFrame) -> DataFrame:
        """Compute block counts for each branch that needs splitting.

        ``inner`` counts the blocks of the largest cluster (``main``); ``outer`` counts the rest.
        """
        clusters_df = members_df.groupBy("branch", "circle").agg(
            count("*").alias("nodes"), F.sum("size").alias("shingles")
        )
        largest = F.max(
            when(clusters_df.circle.isNotNull(), struct("nodes", "shingles", "circle"))
        )
        main_nodes, main_shingles = (
            coalesce(largest[name], lit(0)) for name in ("nodes", "shingles")
        )
        layouts_df = clusters_df.groupBy("branch").agg(
            largest["circle"].alias("main"),
            self._blocks(main_nodes, main_shingles).alias("inner"),
            self._blocks(
                F.sum("nodes") - main_nodes, F.sum("shingles") - main_shingles
            ).alias("outer"),
        )
        return layouts_df.filter(greatest("inner", "outer") > 1)

    def tiles(self, leaves_df: DataFrame, depth: int) -> DataFrame:
        """Replicate each leaf to every ``tile`` of its block, then partition and sort by tile.

        ``side`` is 0 in a single-block tile. In a two-block tile it identifies the block, 1 or 2.
        """
        members_df = _assign_branches(leaves_df, depth)
        outer_blocks = coalesce("outer", lit(1))
        inner_blocks = coalesce("inner", lit(0))
        is_inner = col("circle") == col("main")
        node_hash = xxhash64("node")
        block = when(is_inner, outer_blocks + pmod(node_hash, inner_blocks)).otherwise(
            pmod(node_hash, outer_blocks)
        )
        tile_count = when(is_inner, outer_blocks).otherwise(outer_blocks + inner_blocks)
        other_block = col("other")
        tile = concat_ws(
            "/", "branch", least(block, other_block), greatest(block, other_block)
        )
        side = when(block == other_block, 0).when(block < other_block, 1).otherwise(2)
        return (
            join_lookup(
                members_df,
                self._layouts(members_df),
                ["branch"],
                "left",
                spread_by=["node"],
            )
            .withColumn("other", explode(index_range(tile_count)))
            .withColumns({"tile": tile, "side": side})
            .select("tile", "side", "path", "node", "copies", "circle", "signature")
            .repartition("tile")
            .sortWithinPartitions("tile", "side", "node")
        )


def _iter_index_pairs(
    tile_bounds: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs to compare within each tile."""
    sizes = np.diff(tile_bounds)
    stops = np.repeat(tile_bounds[1:], sizes)
    second_block_starts = stops - np.repeat(
        np.add.reduceat((sides == 2).astype(int), tile_bounds[:-1]), sizes
    )
    starts = np.choose(sides, [np.arange(len(sides)) + 1, second_block_starts, stops])
    for row_slice in slice_by_weight(stops - starts, _PAIR_BATCH_SIZE):
        left, right = expand_ranges(starts[row_slice], (stops - starts)[row_slice])
        yield left + row_slice.start, right


def _find_batch_candidates(
    batch: pa.RecordBatch, forest: Forest, depth: int
) -> pa.RecordBatch:
    signatures = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8)
    signatures = signatures.reshape(len(batch), -1)
    prefixes = forest.prefixes(signatures, depth)
    tree_ids = batch["path"].to_numpy() >> 8 * DEPTH
    tile_bounds = find_run_boundaries(batch["tile"])
    min_agreement = forest.least_agreement()
    cluster_ids = batch["circle"].dictionary_encode().indices.fill_null(-1).to_numpy()

    no_match_sentinel = forest.signature_bytes + 1
    lowest_agreement = np.full(len(batch), no_match_sentinel, np.int32)
    pairs = []
    for left, right in _iter_index_pairs(tile_bounds, batch["side"].to_numpy()):
        needs_comparison = (cluster_ids[left] != cluster_ids[right]) | (
            cluster_ids[left] < 0
        )
        left = left[needs_comparison]
        right = right[needs_comparison]
        for tree_id, prefix in enumerate(prefixes[: tree_ids[left].max(initial=0)]):
            is_new_pair = (prefix[left] != prefix[right]) | (tree_ids[left] <= tree_id)
            left = left[is_new_pair]
            right = right[is_new_pair]
        agreement = (signatures[left] == signatures[right]).sum(axis=1, dtype=np.int32)
        is_candidate = agreement >= min_agreement
        pairs.append(
            np.stack([left[is_candidate], right[is_candidate]]).astype(np.int32)
        )
        for row_indices in pairs[-1]:
            np.minimum.at(lowest_agreement, row_indices, agreement[is_candidate])

    left, right = np.concatenate(pairs, axis=1)
    positions = expand_ranges(
        np.zeros(len(tile_bounds) - 1, int), np.diff(tile_bounds)
    )[1].astype(np.int32)
    columns = {
        **{name: batch[name] for name in ("tile", "node", "copies")},
        "seat": positions,
        "partners": build_list_array(left, pa.array(positions[right]), len(batch)),
        "weakest": lowest_agreement,
    }
    return pa.record_batch(columns).filter(lowest_agreement < no_match_sentinel)


def find_candidates(tiles_df: DataFrame, forest: Forest, depth: int) -> DataFrame:
    """Return the members whose signatures indicate a possible match within their tile.

    ``seat`` is the member's position in the tile, ``partners`` lists its candidates at later
    positions, and ``weakest`` is its lowest count of matching signature symbols with any candidate.
    """
    return tiles_df.mapInArrow(
        lambda batches: (
            _find_batch_candidates(b, forest, depth)
            for b in rebatch_by_key(batches, "tile")
        ),
        _CANDIDATES_SCHEMA,
    )


class TileLinks(NamedTuple):
    """A tile's ``members``, with the row indices and ``similarity`` of each verified pair."""

    members: pa.RecordBatch
    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray


def verify_candidates(
    batches: Iterator[pa.RecordBatch], width: int, threshold: float
) -> Iterator[TileLinks]:
    """Yield each tile's candidate pairs whose exact Jaccard similarity is at least ``threshold``.

    Input rows must include ``text`` and be sorted by ``seat`` within each tile.
    """
    for batch in rebatch_by_key(batches, "tile"):
        for start, stop in pairwise(find_run_boundaries(batch["tile"])):
            members = batch[start:stop]
            shingle_sets, partners = (
                list(iter_shingle_sets(members["text"], width)),
                members["partners"],
            )
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            left = np.repeat(
                np.arange(len(members)), partners.value_lengths().to_numpy()
            )
            right = np.searchsorted(
                members["seat"].to_numpy(), partners.flatten().to_numpy()
            )
            intersections = intersection_sizes(shingle_sets, left, right)
            similarity = intersections / (sizes[left] + sizes[right] - intersections)
            if (is_match := similarity >= threshold).any():
                yield TileLinks(
                    members, left[is_match], right[is_match], similarity[is_match]
                )
