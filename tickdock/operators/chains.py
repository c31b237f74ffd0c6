"""Resolve parent chains of any depth to their roots using pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, try_add, when

from tickdock.operators.joins import salted_join
from tickdock.session import materialize


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path of the node it points to."""
    targets = state.select(
        col("node").alias("next"),
        struct("next", "root", "nodes", "weight").alias("rest"),
    )
    unresolved = state.filter(col("next").isNotNull())
    extended = salted_join(
        unresolved, targets, ["next"], "left", spread_by=["node"]
    ).select(
        "node",
        col("rest.next").alias("next"),
        coalesce("rest.root", "root").alias("root"),
        *(
            # Only sums along cyclic paths can overflow, and those are discarded.
            try_add(name, coalesce(f"rest.{name}", lit(0))).alias(name)
            for name in ("nodes", "weight")
        ),
    )
    return extended.unionByName(state.filter(col("next").isNull()))


def trace_to_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, its ``depth`` and the total ``weight`` of its path.

    ``edges`` has one row per ``node``, with its ``parent`` and its own ``weight``. A root is a node
    whose parent is null or unknown. Nodes that lead into a cycle get nulls. Path lengths double on
    each iteration, so a chain of a million edges takes about twenty joins.
    """
    initial_state = edges.select(
        "node",
        col("parent").alias("next"),
        col("node").alias("root"),
        lit(1).cast("bigint").alias("nodes"),
        "weight",
    )
    state = materialize(initial_state, "chains")
    previous_count = None
    while True:
        # If an iteration resolves no paths, only cycles remain: any unresolved acyclic chain
        # contains a shorter one that would have been resolved.
        unresolved_count = state.filter(col("next").isNotNull()).count()
        if unresolved_count in (0, previous_count):
            break
        state = materialize(_jump_pointers(state), "chains")
        previous_count = unresolved_count

    is_resolved = col("next").isNull()
    return state.select(
        "node",
        when(is_resolved, col("root")).alias("root"),
        when(is_resolved, col("nodes") - 1).alias("depth"),
        when(is_resolved, col("weight")).alias("weight"),
    )
