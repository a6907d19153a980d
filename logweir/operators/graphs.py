"""Iterative graph algorithms built from joins and aggregations.

Each iteration is materialized to shared storage, which truncates lineage and limits the cost of a lost executor to one
iteration. Both join inputs are also materialized, because adaptive query execution (AQE) can only then split the
skewed partitions caused by high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from logweir.operators.columns import union_all
from logweir.scratch import materialize, materialize_as_table, working_tables

# Number of breadth-first search levels to expand between rewrites of the remaining edges.
_LEVELS_PER_PASS = 4


def _index_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``out_weight``, ``in_degree`` and a numeric ``id`` that is cheaper to shuffle."""
    endpoints = edges.select("source", "weight", lit(0)).union(
        edges.select("target", lit(0), lit(1))
    )
    return materialize(
        endpoints.toDF("node", "weight", "incoming")
        .groupBy("node")
        .agg(F.sum("weight").alias("out_weight"), F.sum("incoming").alias("in_degree"))
        .withColumn("id", monotonically_increasing_id())
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank, returning ``node``, ``score`` and ``in_degree``.

    ``edges`` holds distinct edges as ``source``, ``target`` and ``weight``. A node's score is the sum of its incoming
    contributions (``received``) plus a uniform share of the teleport and dangling-node mass. Scores therefore sum
    to 1, and an iteration needs no rows for nodes without incoming edges.
    """
    edges = materialize(edges)
    nodes = _index_nodes(edges)
    node_count = max(nodes.count(), 1)
    transitions = materialize_as_table(
        edges.join(
            nodes.select(col("node").alias("source"), "id", "out_weight"), "source"
        )
        .join(nodes.select("node", "id").toDF("target", "target_id"), "target")
        .select(
            "id",
            "target_id",
            (damping * col("weight") / col("out_weight")).alias("part"),
        )
    )

    contributions = nodes.select("id", lit(0.0).alias("received"))
    base_score = 1 / node_count
    for _ in range(iterations):
        observation = Observation()
        contributions = materialize(
            transitions.join(contributions.hint("shuffle_hash"), "id", "left")
            .groupBy(col("target_id").alias("id"))
            .agg(
                F.sum(col("part") * (zeroifnull("received") + base_score)).alias(
                    "received"
                )
            )
            .observe(observation, F.sum("received").alias("total"))
        )
        base_score = (1 - (observation.get["total"] or 0)) / node_count
    score = zeroifnull("received") + base_score
    return nodes.join(contributions, "id", "left").select(
        "node", score.alias("score"), "in_degree"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest node in that component.

    ``edges`` has endpoints ``one`` and ``other`` and must not contain self-loops. Alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
    increases, and each iteration halves the length of a long chain.
    """
    oriented = edges.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("neighbour")
    )
    current_edges = materialize_as_table(oriented)
    while True:
        symmetric_edges = current_edges.union(current_edges.select("neighbour", "node"))
        nodes = materialize(
            symmetric_edges.groupBy("node").agg(
                least("node", F.min("neighbour")).alias("lowest"),
                count("*").alias("degree"),
            )
        )
        if nodes.filter("lowest < node AND degree > 1").isEmpty():
            return nodes.select("node", col("lowest").alias("component"))
        larger_neighbours = symmetric_edges.filter("neighbour > node").join(
            nodes, "node"
        )
        large_stars = materialize(
            larger_neighbours.select("neighbour", "lowest").toDF("node", "neighbour")
        )
        min_neighbours = materialize(
            large_stars.groupBy("node").agg(F.min("neighbour").alias("lowest"))
        )
        relinked_node = when(col("neighbour") == col("lowest"), col("node")).otherwise(
            col("neighbour")
        )
        small_stars = (
            large_stars.join(min_neighbours, "node")
            .select(relinked_node, "lowest")
            .toDF("node", "neighbour")
        )
        current_edges = materialize_as_table(small_stars.distinct())


def link_depths(edges: DataFrame, start: str) -> DataFrame:
    """Compute the shortest path length from ``start`` to every other reachable node, in multiple independent graphs.

    ``edges`` has distinct rows of ``graph``, ``source`` and ``target``; the result has ``graph``, ``node`` and
    ``depth``. A breadth-first search covers all graphs at once, several levels per pass. Each pass stores only newly
    visited nodes, then prunes their incoming edges and the edges of completed graphs, so the input keeps shrinking.
    """
    is_traversable = (col("target") != start) & (col("target") != col("source"))
    with working_tables(edges.sparkSession) as save_table:
        remaining_edges = save_table(
            edges.filter(is_traversable).select("graph", "source", "target")
        )
        pass_results, frontier_edges = [], remaining_edges.filter(
            col("source") == start
        )
        while True:
            visited = materialize_as_table(
                _expand_frontier(remaining_edges, frontier_edges)
            )
            depth = col("level") + len(pass_results) * _LEVELS_PER_PASS
            pass_results.append(
                visited.select(
                    "graph", col("target").alias("node"), depth.alias("depth")
                )
            )
            frontier = visited.filter(col("level") == _LEVELS_PER_PASS)
            if frontier.isEmpty():
                return union_all(pass_results)
            active_edges = remaining_edges.join(
                frontier.select("graph").distinct(), "graph", "left_semi"
            )
            remaining_edges = save_table(
                active_edges.join(visited, ["graph", "target"], "left_anti")
            )
            frontier_edges = _outgoing_links(remaining_edges, frontier)


def _expand_frontier(edges: DataFrame, frontier_edges: DataFrame) -> DataFrame:
    """Return each ``target`` reached in one pass with its minimum ``level``, counting ``frontier_edges`` as level 1."""
    levels = []
    for level in range(1, _LEVELS_PER_PASS + 1):
        targets = frontier_edges.select("graph", "target").distinct()
        levels.append(targets.withColumn("level", lit(level)))
        frontier_edges = _outgoing_links(edges, targets)
    return (
        union_all(levels).groupBy("graph", "target").agg(F.min("level").alias("level"))
    )


def _outgoing_links(edges: DataFrame, targets: DataFrame) -> DataFrame:
    return edges.join(
        targets.select("graph", "target").toDF("graph", "source"),
        ["graph", "source"],
        "left_semi",
    )
