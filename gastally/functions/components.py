"""Distributed connected components for graphs too large for a single task.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations grows with the logarithm of a
component's size rather than with its diameter, and the edge count never increases.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gastally.functions.joins import join_skewed


def connected_components(
    edges_df: DataFrame, graph_col: str, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map each ``node`` to ``lower``, the minimum node of its component. Minimum nodes have no row of their own.

    ``edges_df`` has the columns ``node`` and ``lower``, with ``lower < node``, plus ``graph_col``,
    which identifies independent graphs. ``checkpoint`` writes each iteration's edges to durable storage.
    """
    edges_df = checkpoint(edges_df.select(graph_col, "node", "lower").distinct())
    while not _is_star_forest(edges_df, graph_col):
        edges_df = checkpoint(_small_star(_large_star(edges_df, graph_col), graph_col))
    return edges_df


def _min_neighbours(edges_df: DataFrame, graph_col: str) -> DataFrame:
    """Return each node's minimum neighbour. Uses an aggregate instead of a window because node degree is unbounded."""
    return edges_df.groupBy(graph_col, "node").agg(F.min("lower").alias("lowest"))


def _large_star(edges_df: DataFrame, graph_col: str) -> DataFrame:
    """Replace the lower endpoint of each edge with that endpoint's minimum lower neighbour, if it has one."""
    min_neighbours_df = _min_neighbours(edges_df, graph_col).withColumnRenamed(
        "node", "lower"
    )
    joined_df = join_skewed(edges_df, min_neighbours_df, [graph_col, "lower"], "left")
    return joined_df.select(
        graph_col, "node", F.coalesce("lowest", "lower").alias("lower")
    )


def _small_star(edges_df: DataFrame, graph_col: str) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum of those neighbours."""
    lower, lowest = F.col("lower"), F.col("lowest")
    source_node = F.when(lower == lowest, F.col("node")).otherwise(lower)
    joined_df = join_skewed(
        edges_df, _min_neighbours(edges_df, graph_col), [graph_col, "node"]
    )
    return joined_df.select(
        graph_col, source_node.alias("node"), lowest.alias("lower")
    ).distinct()


def _is_star_forest(edges_df: DataFrame, graph_col: str) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints_df = edges_df.select(
        graph_col, F.posexplode(F.array("lower", "node")).alias("is_upper", "end")
    )
    degrees_df = endpoints_df.groupBy(graph_col, "end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("degree")
    )
    return degrees_df.where("is_upper = 1 AND degree > 1").isEmpty()
