"""Connected components of a graph of any size, each labelled by its smallest node."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tickdock.operators.chains import trace_to_roots
from tickdock.operators.joins import salted_join
from tickdock.session import materialize

MAX_EDGES_PER_TASK = 1_000_000


def local_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node of their component, in memory."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.concat_batches(edge_batches)
        nodes = pa.concat_arrays(edges.columns).unique().sort()
        left, right = (
            pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
        )
        roots = nodes.take(local_component_roots(len(nodes), left, right))
        yield pa.record_batch({"node": nodes, "root": roots})


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    lookup = roots.toDF(column, "new")
    joined = salted_join(df, lookup, [column], "left", spread_by=df.columns)
    return joined.withColumn(column, coalesce("new", column)).select(*df.columns)


def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its ``root``, given materialized edges as two columns of one type.

    Every node is attached to its smallest neighbour, and the resulting trees are contracted. This
    at least halves the node count every two passes, and never collects a node's adjacency list.
    Once at most ``task_edges`` edges remain, they are resolved in a single task.
    """
    edges = edges.toDF("node", "other")
    if edges.count() <= task_edges:
        return edges.repartition(1).mapInArrow(
            _resolve_components_locally, edges.toDF("node", "root").schema
        )

    symmetric_edges = edges.union(edges.select("other", "node"))
    min_neighbours = symmetric_edges.groupBy("node").agg(F.min("other").alias("to"))
    parent = when(col("to") < col("node"), col("to"))
    parents = min_neighbours.select(
        "node", parent.alias("parent"), lit(0).alias("weight")
    )
    roots = trace_to_roots(parents).select("node", "root")

    partly_contracted = materialize(
        _replace_with_roots(edges, "node", roots).distinct(), "edges"
    )
    contracted = _replace_with_roots(partly_contracted, "other", roots).filter(
        col("node") != col("other")
    )
    contracted_roots = connected_components(
        materialize(contracted.distinct(), "edges"), task_edges
    )
    return materialize(
        _replace_with_roots(roots, "root", contracted_roots), "components"
    )
