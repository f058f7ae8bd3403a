"""Graph algorithms whose iteration count grows logarithmically with path length.

Each iteration is checkpointed to shared scratch storage. This truncates the lineage, so losing an
executor means recomputing at most part of one iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.operators.joins import salted_join
from playtrail.sources.scratch import spill


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given undirected edges ``(node, other)``, map each connected ``node`` to the minimum node in its component.

    That minimum node is the ``root``, and has no row of its own. This alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until
    every component is a star. Adjacency lists are never collected: each step is a ``min`` and a salted join.
    """
    node = F.col("node")
    other = F.col("other")
    min_neighbour = F.col("lowest")

    def canonicalise_edges(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(
            F.greatest(node, other).alias("node"), F.least(node, other).alias("other")
        )
        return spill(ordered.filter(node != other).distinct())

    def find_min_neighbours(edges: DataFrame) -> DataFrame:
        return edges.groupBy("node").agg(F.min(other).alias("lowest"))

    def large_star(edges: DataFrame) -> DataFrame:
        reversed_edges = edges.select(other.alias("node"), node.alias("other"))
        joined = salted_join(
            reversed_edges, find_min_neighbours(edges), ["node"], "left"
        )
        return canonicalise_edges(
            joined.select(F.coalesce(min_neighbour, node).alias("node"), other)
        )

    def small_star(edges: DataFrame) -> DataFrame:
        joined = salted_join(edges, find_min_neighbours(edges), ["node"])
        source_node = F.when(other == min_neighbour, node).otherwise(other)
        return canonicalise_edges(
            joined.select(source_node.alias("node"), min_neighbour.alias("other"))
        )

    def is_star_forest(edges: DataFrame) -> bool:
        endpoints = edges.selectExpr(
            "stack(2, node, true, other, false) AS (node, is_higher)"
        )
        degrees = endpoints.groupBy("node").agg(
            F.bool_or("is_higher").alias("has_lower_neighbour"),
            F.count("*").alias("degree"),
        )
        return degrees.filter("has_lower_neighbour AND degree > 1").isEmpty()

    edges = canonicalise_edges(input_edges)
    while not is_star_forest(edges):
        edges = small_star(large_star(edges))
    return edges.withColumnRenamed("other", "root")


def trace_roots(nodes: DataFrame) -> DataFrame:
    """Given unique ``(node, parent)`` rows, return each ``node`` with its ``root`` and ``depth``.

    A root's parent is null or absent from ``nodes``. Nodes in or descended from a cycle are omitted.
    Uses pointer jumping: each iteration moves every unresolved node to its ancestor's ancestor, doubling
    the distance covered. If any of them has a root, the one nearest its root is resolved, so an
    iteration that resolves none leaves only cycles and their descendants.
    """
    parent_lookup = nodes.select(
        F.col("node").alias("parent"), F.lit(True).alias("has_parent")
    )
    is_root = F.col("has_parent").isNull()
    state = spill(
        salted_join(nodes, parent_lookup, ["parent"], "left").select(
            "node",
            F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("ancestor"),
            F.when(is_root, 0).otherwise(1).cast("long").alias("depth"),
            is_root.alias("finished"),
        )
    )
    resolved: list[DataFrame] = []
    while True:
        any_resolved, all_resolved = state.agg(
            F.bool_or("finished"), F.bool_and("finished")
        ).first()
        ancestor_lookup = reduce(DataFrame.unionByName, resolved, state).selectExpr(
            "node AS ancestor",
            "ancestor AS next_ancestor",
            "depth AS further",
            "finished",
        )
        resolved.append(state.filter("finished"))
        if all_resolved or not any_resolved:
            break
        unresolved = state.filter("NOT finished").drop("finished")
        state = spill(
            salted_join(unresolved, ancestor_lookup, ["ancestor"]).selectExpr(
                "node",
                "next_ancestor AS ancestor",
                "depth + further AS depth",
                "finished",
            )
        )
    return reduce(DataFrame.unionByName, resolved).selectExpr(
        "node", "ancestor AS root", "depth"
    )
