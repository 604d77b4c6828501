"""Iterative graph algorithms whose iteration count is logarithmic in the longest path.

Every join is many-to-one, so adaptive query execution can split the skewed partition of a
high-degree node. Each iteration is materialized to truncate the lineage, which bounds both the
plan size and the cost of losing an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.balance import join_aggregate
from marketbars.sources.scratch import IterationCheckpointer, materialize


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow the chain from each `node`, returning its terminal node (`last`) and the `hops` to it.

    Each node must have a single `next`. Both results are null for a node that is in or leads into
    a cycle. Pointer jumping doubles the distance an edge spans on every iteration. An unresolved
    acyclic chain always resolves at least one node per iteration, so if an iteration resolves
    none, only cycles remain.
    """
    state = materialize(edges.selectExpr("node", "next", "1L AS hops", "false AS done"))
    resolved = state.filter("done")
    unresolved_count = state.count()
    while unresolved_count:
        successors = state.selectExpr(
            "node AS next", "struct(next, hops, done) AS onward"
        )
        updated = (
            state.filter("NOT done")
            .join(successors, "next", "left")
            .selectExpr(
                "node",
                "coalesce(onward.next, next) AS next",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.done, true) AS done",
            )
        )
        updated = materialize(updated)
        state = resolved.unionByName(updated)
        resolved = resolved.unionByName(updated.filter("done"))
        previous_count = unresolved_count
        unresolved_count = updated.filter("NOT done").count()
        if unresolved_count == previous_count:
            break
    return state.selectExpr(
        "node",
        "if(done, next, NULL) AS last",
        "CAST(if(done, hops, NULL) AS int) AS hops",
    )


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each `node` of an undirected graph to its `root`, the smallest node in its component.

    Root nodes have no row of their own. Implements the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    oriented_edges = edges.filter(f"{src} != {dst}").selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )
    checkpointer = IterationCheckpointer()
    oriented_edges = checkpointer.materialize(oriented_edges.distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = checkpointer.materialize(
            _small_star(_large_star(oriented_edges))
        )
    return oriented_edges.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_column)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = join_aggregate(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = join_aggregate(edges, _min_neighbours(edges, "high"), ["high"], "inner")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.expr("count(*) > 1 AND any(is_high) AS unsettled")
    )
    return degrees.filter("unsettled").isEmpty()
