"""Link documents with similar word n-grams and group them into classes of near-duplicates.

1. One pass over the texts computes a fingerprint of each shingle set and a MinHash signature.
   Documents with identical sets collapse into one *node*, so duplicates add no further cost.
2. The nodes' paths are sorted into the forest's tries.
3. Similarity bounds resolve most members of a dense branch as all linked or not linked at all.
4. Matching starts with full paths. Recall is estimated from the candidates found, and the prefixes
   are shortened until it meets the target. This step shuffles signatures, not texts.
5. Texts are fetched only for the candidates, which are verified by exact Jaccard similarity.

Each step is materialized to shared storage, so losing an executor reruns only its own tasks. Pairs
are only emitted as rows by :meth:`JaccardJoin.pairs`.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    greatest,
    least,
    lit,
    lpad,
    min_by,
    shiftleft,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tickdock.llm.jaccard.components import connected_components, local_component_roots
from tickdock.llm.jaccard.crowds import DenseBranches
from tickdock.llm.jaccard.forest import DEPTH, Forest
from tickdock.llm.jaccard.shingles import shingle_sets
from tickdock.llm.jaccard.tiles import (
    TileLinks,
    Tiling,
    find_candidates,
    verify_candidates,
)
from tickdock.llm.support.arrays import build_struct_array, make_text_udf
from tickdock.llm.support.columns import sanitize_utf8, with_row_hash
from tickdock.operators.joins import join_lookup, salted_join
from tickdock.session import materialize

_LOG = logging.getLogger(__name__)

_DEGREES_SCHEMA = "node binary, hub binary, linked bigint"
_PAIRS_SCHEMA = "one binary, other binary, similarity double"
_SIGN_BIT = -(2**63)
_SKETCH_TYPE = pa.struct(
    {"fingerprint": pa.binary(), "size": pa.int64(), "signature": pa.binary()}
)


def _encode_row_key(doc_id: Column, text: Column) -> Column:
    """Build a binary row key that sorts by id, nulls last, and distinguishes texts sharing an id."""
    id_hex = lpad(F.hex(doc_id.cast("bigint").bitwiseXOR(_SIGN_BIT)), 18, "0")
    text_hash = lpad(F.hex(xxhash64(text, text.isNull())), 16, "0")
    return unhex(concat(coalesce(id_hex, lit("F" * 18)), text_hash))


def _decode_doc_id(key_col: str) -> Column:
    """Decode the document id from a key built by :func:`_encode_row_key`."""
    high, low = (
        conv(F.hex(substring(key_col, start, 4)), 16, 10).cast("bigint")
        for start in (2, 6)
    )
    has_id = substring(key_col, 1, 1) == lit(b"\0")
    return when(has_id, shiftleft(high, 32).bitwiseOR(low).bitwiseXOR(_SIGN_BIT))


def _compute_sketches(texts: pa.Array, width: int, forest: Forest) -> pa.StructArray:
    sets = shingle_sets(texts, width)
    return build_struct_array(
        fingerprint=pa.array(
            hashlib.sha256(shingles).digest()[:16] for shingles in sets
        ),
        size=pa.array(len(shingles) for shingles in sets),
        signature=pa.array(forest.signatures(sets)),
    )


def _as_pairs(links: TileLinks) -> pa.RecordBatch:
    nodes = links.members["node"]
    endpoints = {"one": nodes.take(links.left), "other": nodes.take(links.right)}
    return pa.record_batch({**endpoints, "similarity": links.similarity})


def _as_degrees(links: TileLinks) -> pa.RecordBatch:
    """Return each linked tile member's linked document count and local component root (``hub``)."""
    nodes = links.members["node"]
    copies = links.members["copies"].to_numpy()
    degrees = np.zeros(len(nodes), np.int64)
    np.add.at(degrees, links.left, copies[links.right])
    np.add.at(degrees, links.right, copies[links.left])
    local_roots = nodes.take(local_component_roots(len(nodes), links.left, links.right))
    return pa.record_batch(
        {"node": nodes, "hub": local_roots, "linked": degrees}
    ).filter(degrees > 0)


class JaccardJoin:
    """Self-join of ``docs`` on the Jaccard similarity of their ``width``-word shingles.

    Every row is a document, even if its integer id is null or duplicated, so duplicate rows are
    linked to each other. A text that is null or has no words is never linked. Other columns are
    ignored, and empty input gives empty results. There are no false positives.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        forest: Forest = Forest(),
        tiling: Tiling = Tiling(),
        doc_id: str = "doc_id",
        text: str = "text",
    ):
        self._docs = docs
        self._width = width
        self._forest = forest
        self._tiling = tiling
        self._text = col(text)
        self._key = _encode_row_key(col(doc_id), self._text).alias("key")

    @cached_property
    def _sketches(self) -> DataFrame:
        sketch_udf = make_text_udf(
            partial(_compute_sketches, width=self._width, forest=self._forest),
            _SKETCH_TYPE,
        )
        sketches = self._docs.select(self._key, sketch_udf(self._text).alias("sketch"))
        return materialize(sketches.select("key", "sketch.*"), "sketches")

    @cached_property
    def _nodes(self) -> DataFrame:
        """One row per distinct shingle set, identified by its smallest document key."""
        nodes = (
            self._sketches.filter(col("size") > 0)
            .groupBy("fingerprint", "size", "signature")
            .agg(F.min("key").alias("node"), count("*").alias("copies"))
        )
        return materialize(nodes, "nodes")

    @cached_property
    def _leaves(self) -> DataFrame:
        node_attrs = self._nodes.drop("fingerprint").withColumn(
            "circle", lit(None).cast("binary")
        )
        return materialize(
            self._forest.leaves(self._nodes).join(node_attrs, "node"), "leaves"
        )

    def _candidates(self, leaves: DataFrame) -> DataFrame:
        """Generate candidates, shortening the prefixes until estimated recall meets the target."""
        depth = DEPTH
        while True:
            matches = find_candidates(
                self._tiling.tiles(leaves, depth), self._forest, depth
            )
            candidates = materialize(matches, "candidates")
            agreements = dict(candidates.groupBy("weakest").count().collect())
            recall = self._forest.estimated_recall(agreements, depth, depth)
            _LOG.info(
                "Prefixes of %d symbols give an estimated recall of %.6f", depth, recall
            )
            required_depth = self._forest.depth_for(agreements, seen_at=depth)
            if required_depth == depth:
                return candidates.drop("weakest")
            depth = required_depth

    def _texts_of(self, df: DataFrame) -> DataFrame:
        """Fetch the ``text`` of each distinct ``node`` in ``df``."""
        texts = self._docs.select(self._key, sanitize_utf8(self._text)).toDF(
            "node", "text"
        )
        node_keys = materialize(df.select("node").distinct(), "wanted")
        return join_lookup(
            texts, node_keys, ["node"], "left_semi", ["node"]
        ).dropDuplicates(["node"])

    def _verified(
        self,
        leaves: DataFrame,
        to_batch: Callable[[TileLinks], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        candidates = self._candidates(leaves)
        width = self._width
        threshold = self._forest.threshold

        def verify_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(to_batch, verify_candidates(batches, width, threshold))

        return (
            candidates.join(self._texts_of(candidates), "node")
            .repartition("tile")
            .sortWithinPartitions("tile", "seat")
            .mapInArrow(verify_partition, schema)
        )

    def _degrees(self, count_links: bool) -> DataFrame:
        """Return :func:`_as_degrees`-style rows for all tiles and dense-branch clusters."""
        dense_leaves = self._tiling.crowded(self._leaves, self._forest.least_depth)
        if dense_leaves is None:
            return self._verified(self._leaves, _as_degrees, _DEGREES_SCHEMA)
        texts = materialize(self._texts_of(dense_leaves), "crowd-texts")
        dense_branches = DenseBranches(
            dense_leaves, texts, self._width, self._forest.threshold, count_links
        )
        tile_degrees = self._verified(
            dense_branches.unsettled(self._leaves), _as_degrees, _DEGREES_SCHEMA
        )
        return tile_degrees.union(dense_branches.degrees())

    def _for_each_row(self, by_fingerprint: DataFrame) -> DataFrame:
        row_keys = self._sketches.select("key", "fingerprint")
        return salted_join(
            row_keys, by_fingerprint, ["fingerprint"], "left", spread_by=["key"]
        )

    def _verdicts(self, count_links: bool) -> DataFrame:
        """Return each row's ``key``, the ``root`` key of its class, and its ``n_links``.

        Without ``count_links``, fewer pairs are compared and ``n_links`` only indicates whether
        the row has any links.
        """
        degrees = (
            self._degrees(count_links)
            .groupBy("node", "hub")
            .agg(F.sum("linked").alias("n"))
        )
        links = materialize(degrees, "links")
        per_node = (
            links.unionByName(connected_components(links.select("node", "hub")), True)
            .groupBy("node")
            .agg(F.sum("n").alias("n"), F.min("root").alias("root"))
        )
        by_fingerprint = self._nodes.join(per_node, "node", "left").select(
            "fingerprint",
            coalesce("root", "node").alias("root"),
            (coalesce("n", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        return self._for_each_row(by_fingerprint.filter("n_links > 0")).select(
            "key",
            coalesce("root", "key").alias("root"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` and ``n_links`` (number of similar documents).

        A class is a connected component of linked documents, identified by its smallest id.
        """
        id_cols = _decode_doc_id("key").alias("doc_id"), _decode_doc_id("root").alias(
            "class_id"
        )
        return self._verdicts(count_links=True).select(*id_cols, "n_links")

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` for each link between distinct sets.

        Documents with identical shingle sets appear once, under their :meth:`representatives`.
        """
        links = self._verified(self._leaves, _as_pairs, _PAIRS_SCHEMA)
        endpoints = {"low": least("one", "other"), "high": greatest("one", "other")}
        id_cols = _decode_doc_id("low").alias("left_id"), _decode_doc_id("high").alias(
            "right_id"
        )
        return links.withColumns(endpoints).select(*id_cols, "similarity")

    def representatives(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``representative_id`` (smallest id with the same set)."""
        joined = self._for_each_row(self._nodes.select("fingerprint", "node"))
        return joined.withColumn("node", coalesce("node", "key")).select(
            _decode_doc_id("key").alias("doc_id"),
            _decode_doc_id("node").alias("representative_id"),
        )

    def keep_one(self) -> DataFrame:
        """Deduplicate to exactly one unchanged row per class, keeping the one with the smallest id.

        Ties are broken by row content, so the result is deterministic.
        """
        duplicates = (
            self._verdicts(count_links=False)
            .filter("n_links > 0")
            .groupBy("key", (col("key") == col("root")).alias("wins"))
            .count()
            .filter(~col("wins") | (col("count") > 1))
        )
        duplicate_keys = materialize(duplicates.drop("count"), "near-copies")
        keyed = with_row_hash(self._docs.select(self._key, struct("*").alias("row")))
        deduplicated = join_lookup(
            keyed, duplicate_keys.select("key"), ["key"], "left_anti", ["mark"]
        ).select("row")
        tied_keys = duplicate_keys.filter("wins").select("key")
        if not tied_keys.isEmpty():
            tied_rows = join_lookup(keyed, tied_keys, ["key"], "left_semi", ["mark"])
            deduplicated = deduplicated.union(
                tied_rows.groupBy("key").agg(min_by("row", "mark")).drop("key")
            )
        return deduplicated.select("row.*")
