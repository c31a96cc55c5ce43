"""Traverse parent-child and undirected graphs of any depth in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so query plans stay short and losing an executor means recomputing at
most part of one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.skew import join_lookup
from tallydock.session import delete_materialized, materialize_with_metrics

_JUMPS_PER_PASS = 3


def resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve each node's `root` and `depth`. Both are null if its parent chain leads into a cycle.

    Expects one (`node`, `parent`) row per node, where the parent is null or another node. Uses pointer jumping: each
    node points to an ancestor and repeatedly replaces its pointer with that ancestor's.
    """
    unresolved_count = F.expr("count(if(at_root, NULL, 1))")
    pointers = parents.selectExpr(
        "node",
        "coalesce(parent, node) AS ancestor",
        "bigint(parent IS NOT NULL) AS depth",
        "parent IS NULL AS at_root",
    )
    pointers, metrics = materialize_with_metrics(pointers, unfinished=unresolved_count)
    prev_metrics = None
    # The unresolved node nearest a root resolves in the next iteration, so no progress means only cycles remain.
    while metrics["unfinished"] and metrics != prev_metrics:
        next_hops = pointers.toDF(
            "ancestor", "next_ancestor", "next_depth", "next_at_root"
        )
        active = pointers.filter("NOT at_root")
        for _ in range(_JUMPS_PER_PASS):
            active = join_lookup(
                active, next_hops, "ancestor", like=pointers
            ).selectExpr(
                "node",
                "next_ancestor AS ancestor",
                "depth + next_depth AS depth",
                "next_at_root AS at_root",
            )
        prev_metrics, prev_pointers = metrics, pointers
        pointers, metrics = materialize_with_metrics(
            pointers.filter("at_root").union(active), unfinished=unresolved_count
        )
        delete_materialized(prev_pointers)
    return pointers.selectExpr(
        "node",
        "if(at_root, ancestor, NULL) AS root",
        "int(if(at_root, depth, NULL)) AS depth",
    )


def find_descendants(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure of (`parent`, `child`) edges as distinct (`node`, `member`) pairs.

    Each node is a member of its own subtree. Multiple parents and cycles are allowed. A row with a null endpoint
    declares a node but no edge.
    """
    pairs = edges.selectExpr(
        "stack(3, parent, child, parent, parent, child, child) AS (node, member)"
    )
    closure = pairs.dropna().distinct()
    prev_metrics = None
    while True:
        closure, metrics = materialize_with_metrics(closure, pairs=F.expr("count(*)"))
        if metrics == prev_metrics:
            return closure
        prev_metrics = metrics
        closure = (
            closure.toDF("node", "via")
            .join(closure.toDF("via", "member"), "via")
            .select("node", "member")
            .distinct()
        )


def find_connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected (`a`, `b`) edges with `least`, the minimum node in its connected component.

    The minimum node of each component has no output row. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increase the number of edges.
    """
    edges = (
        undirected_edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    edges, metrics = materialize_with_metrics(edges, moved=F.expr("count(*)"))
    while metrics["moved"]:
        prev_edges = edges
        edges, metrics = materialize_with_metrics(
            _small_star(_large_star(edges)), moved=F.expr("count(if(moved, 1, NULL))")
        )
        delete_materialized(prev_edges)
    return edges.selectExpr("high AS node", "low AS least")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.expr("min(low) AS least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = join_lookup(
        edges, _find_min_neighbours(edges).toDF("low", "least"), "low", "left"
    )
    return joined.selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        join_lookup(edges, _find_min_neighbours(edges), "high")
        .selectExpr(
            "if(low = least, high, low) AS high",
            "least AS low",
            "moved OR low != least AS moved",
        )
        .groupBy("high", "low")
        .agg(F.expr("bool_or(moved) AS moved"))
    )
