"""Reachability and connected components using iterative joins, materialized at each iteration."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from ledger_spark.operators.skew import SkewAwareLookup
from ledger_spark.scratch import checkpoint, checkpoint_and_measure, materialize


def find_reachable(
    start: DataFrame, get_successors: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find all rows reachable from ``start`` by breadth-first search, with their minimum ``depth``.

    ``get_successors`` must preserve the schema. Only unvisited rows are expanded, so cycles
    terminate without a depth limit. Each row is checkpointed once, with its level. Each iteration's
    successors are looked up in the earlier levels, which avoids shuffling those levels.
    """
    columns = start.columns
    frontier = checkpoint(start.distinct())
    visited = frontier.withColumn("depth", lit(0))
    for depth in count(1):
        successors = SkewAwareLookup(get_successors(frontier).distinct(), *columns)
        if successors.is_empty:
            break
        already_visited = successors.join(visited.select(*columns), "left_semi")
        unvisited = successors.table.join(already_visited, columns, "left_anti")
        frontier, (frontier_size,) = checkpoint_and_measure(unvisited, F.count("*"))
        if not frontier_size:
            break
        visited = visited.unionByName(frontier.withColumn("depth", lit(depth)))
    return visited


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = [
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in (("node", "other"), ("other", "node"))
    ]
    return edges.select(inline(array(*both_directions)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node in the two-column ``edges``.

    The root is the minimum node of its component. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
    grows, and path lengths shrink geometrically.
    """
    node = col("node")
    neighbor = col("other")
    min_node = col("least")
    num_lower = count_if(neighbor < node)
    num_higher = count_if(neighbor > node)
    in_star = (num_lower == 0) | ((num_lower == 1) & (num_higher == 0))
    neighbor_aggs = [
        least(node, F.min(neighbor)).alias("least"),
        in_star.alias("in_star"),
    ]
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("other")
    )
    while True:
        # A checkpoint would preserve Spark's size estimate. Each self-join squares that estimate,
        # until query planning takes longer than execution.
        edges = materialize(edges.filter(node != neighbor).distinct())
        nodes = SkewAwareLookup(
            _symmetrize_edges(edges).groupBy("node").agg(*neighbor_aggs), "node"
        )
        if nodes.table.filter(~col("in_star")).isEmpty():
            return edges.withColumnRenamed("other", "root")
        large_star = nodes.join(
            edges.select(neighbor.alias("node"), node.alias("other"))
        )
        edges = large_star.select(neighbor.alias("node"), min_node.alias("other"))
        min_neighbors = SkewAwareLookup(
            edges.groupBy("node").agg(F.min(neighbor).alias("least")), "node"
        )
        relinked_node = when(neighbor == min_node, node).otherwise(neighbor)
        edges = min_neighbors.join(edges).select(
            relinked_node.alias("node"), min_node.alias("other")
        )
