"""Resolve most members of dense branches in linear time, without pairwise comparison.

A branch is dense for one of two reasons, and each has an exact similarity bound.

*Near-duplicates.* Suppose two sets each lack m shingles of a *centroid* C and have x extra ones.
Their similarity is at least (|C| - m1 - m2) / (|C| + x1 + x2), so the sets close enough to C are
pairwise linked and form a cluster (the ``family`` column). When link counts are not needed, a
cluster includes every set that this bound links to the member closest to C, since that is enough
to put them in the same class.

*Shared boilerplate.* Suppose a set has p unique shingles, found in no other set, and s shared ones.
The similarity of two sets is at most min(s1, s2) / (min(s1, s2) + p1 + p2). Sets for which
s / (s + 2p) is below the threshold are therefore *outliers*: no two of them are linked. If
s / (s + p) is also below it, the set is *isolated* (the ``loner`` column) and needs no comparison.

A branch's centroid holds the shingles found in a majority of a small sample of its members. A poor
centroid only leaves more members to compare in tiles; it never causes a false or missed link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tickdock.llm.jaccard.shingles import iter_shingle_sets
from tickdock.operators.joins import join_lookup
from tickdock.session import materialize

CENTROID_SAMPLE_SIZE = 15

# Sorts before every cluster id, so an outlier that belongs to a cluster is grouped with it.
_NO_FAMILY = b""
_SHINGLES_TYPE = pa.list_(pa.int64())
_CENTROID_DIFF_SCHEMA = "node binary, copies long, size long, family binary, extra array<long>, missing long"


def _compute_centroid(sample: pa.Table, width: int) -> pa.Table:
    sets = iter_shingle_sets(sample["text"].combine_chunks(), width)
    shingles, counts = np.unique(
        np.concatenate(list(sets)).view(np.int64), return_counts=True
    )
    centroid = pa.array([shingles[2 * counts > len(sample)]], _SHINGLES_TYPE)
    return pa.table({"branch": sample["branch"][:1], "centre": centroid})


def _diff_against_centroid(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Compute each member's ``extra`` shingles and its count of ``missing`` centroid shingles."""
    for batch in batches:
        extras, missing_counts = [], []
        for shingles, centroid in zip(
            iter_shingle_sets(batch["text"], width), batch["centre"]
        ):
            extra = np.setdiff1d(
                shingles.view(np.int64), centroid.values.to_numpy(), assume_unique=True
            )
            missing_counts.append(len(centroid) - (len(shingles) - len(extra)))
            extras.append(extra)
        members = batch.select(["node", "copies", "size", "family"])
        with_extras = members.append_column("extra", pa.array(extras, _SHINGLES_TYPE))
        yield with_extras.append_column("missing", pa.array(missing_counts, pa.int64()))


def _families(members: DataFrame, threshold: float, count_links: bool) -> DataFrame:
    """Keep the members whose similarity lower bound against a partner meets the threshold.

    With ``count_links``, the partner has the member's own missing and extra counts. Otherwise it is
    the member closest to the centroid.
    """
    missing = col("missing")
    extra = col("extra")
    partner = col("partner")
    distance = struct((missing + threshold * extra).alias("rank"), missing, extra)
    diff_counts = members.withColumn("extra", F.size("extra"))
    if count_links:
        paired = diff_counts.withColumn("partner", distance)
    else:
        closest = diff_counts.groupBy("family").agg(F.min(distance).alias("partner"))
        paired = join_lookup(
            diff_counts, materialize(closest, "closest"), ["family"], "inner", ["node"]
        )
    min_intersection = col("size") - extra - partner["missing"]
    max_union = col("size") + missing + partner["extra"]
    return paired.filter(min_intersection / max_union >= threshold).select(
        "node", "copies", "family"
    )


class DenseBranches:
    """Compares the ``leaves`` of dense branches with their centroids, using the nodes' ``texts``.

    A cluster's branches yield the same centroid in every tree, so its digest is the cluster id.
    With ``count_links``, cluster members are pairwise linked; otherwise they are only connected.
    """

    def __init__(
        self,
        leaves: DataFrame,
        texts: DataFrame,
        width: int,
        threshold: float,
        count_links: bool,
    ):
        self._leaves, self._threshold = leaves, threshold
        sample_rank = row_number().over(
            Window.partitionBy("branch").orderBy(xxhash64("node"), "node")
        )
        sample = leaves.select("branch", "node", sample_rank.alias("draw")).filter(
            col("draw") <= CENTROID_SAMPLE_SIZE
        )
        centroids = (
            sample.join(texts, "node")
            .groupBy("branch")
            .applyInArrow(
                lambda group: _compute_centroid(group, width),
                "branch long, centre array<long>",
            )
            .withColumn("family", unhex(sha2(col("centre").cast("string"), 256)))
        )
        branch_centroids = materialize(centroids, "centres")
        self._centres = branch_centroids.drop("branch").distinct()

        candidates = join_lookup(
            leaves, branch_centroids.drop("centre"), ["branch"], "inner", ["node"]
        )
        largest_branch_cluster = max_by("family", struct("count", "branch")).alias(
            "family"
        )
        assignments = candidates.groupBy("node", "copies", "size").agg(
            largest_branch_cluster
        )
        centroid_diffs = join_lookup(
            assignments.join(texts, "node"),
            self._centres,
            ["family"],
            "inner",
            spread_by=["node"],
        ).mapInArrow(
            partial(_diff_against_centroid, width=width), _CENTROID_DIFF_SCHEMA
        )
        self._members = materialize(centroid_diffs, "crowd-members")
        self._families = _families(self._members, threshold, count_links)

    def _strangers(self) -> DataFrame:
        """Return each outlier's ``node`` and ``loner`` flag. Centroid shingles count as shared."""
        extras = self._members.select("node", "size", explode("extra").alias("shingle"))
        centroid_shingles = self._centres.select(explode("centre").alias("shingle"))
        unique_shingles = (
            extras.unionByName(centroid_shingles, allowMissingColumns=True)
            .groupBy("shingle")
            .agg(
                count("*").alias("holders"),
                F.max(struct("node", "size")).alias("holder"),
            )
            .filter(col("holders") == 1)
        )
        unique_counts = unique_shingles.groupBy("holder.node", "holder.size").count()
        size, num_unique = col("size"), col("count")
        outliers = unique_counts.filter(
            (size - num_unique) / (size + num_unique) < self._threshold
        )
        return outliers.select(
            "node", ((size - num_unique) / size < self._threshold).alias("loner")
        )

    def unsettled(self, leaves: DataFrame) -> DataFrame:
        """Drop isolated nodes from the dense branches and assign each leaf's ``circle``.

        ``circle`` groups nodes that need no comparison with each other: a cluster, or all outliers.
        """
        clusters = self._families.select("node", col("family").alias("circle"))
        outliers = self._strangers().withColumn("circle", lit(_NO_FAMILY))
        node_status = (
            clusters.unionByName(outliers, allowMissingColumns=True)
            .unionByName(self._leaves.select("node", "path"), allowMissingColumns=True)
            .groupBy("node")
            .agg(F.max("circle"), F.max("loner"), collect_list("path"))
            .toDF("node", "circle", "loner", "crowded")
        )
        is_prunable = col("loner") & array_contains("crowded", col("path"))
        annotated = leaves.drop("circle").join(node_status, "node", "left")
        return materialize(
            annotated.filter(~is_prunable.eqNullSafe(True)).select(leaves.columns),
            "leaves",
        )

    def degrees(self) -> DataFrame:
        """Return each member's ``hub`` and ``linked``, the count of its cluster's other documents."""
        hub = F.min("node").alias("hub")
        num_docs = F.sum("copies").alias("n")
        totals = self._families.groupBy("family").agg(hub, num_docs)
        members = join_lookup(
            self._families, totals, ["family"], "inner", spread_by=["node"]
        )
        return members.select("node", "hub", (col("n") - col("copies")).alias("linked"))
