"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and a chain of n nodes converges in about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.operators.joins import Batch
from scenelake.operators.skew import HotKeys, find_hot_keys
from scenelake.operators.windows import with_group_values


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the undirected ``edges`` (two columns) to ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted.
    """
    node, neighbour = F.col("node"), F.col("other")
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("other")
    )
    initial_batch = Batch.of(oriented_edges.where(node != neighbour).distinct())
    edges = initial_batch.rows
    needs_iteration = initial_batch.max_rows > 1
    # The graph has converged when an iteration changes no edges: each node is connected only to its root.
    while needs_iteration:
        symmetric_edges = edges.select(
            F.stack(F.lit(2), node, neighbour, neighbour, node).alias("node", "other")
        )
        hot = find_hot_keys(symmetric_edges, ["node"], max_rows=initial_batch.max_rows)
        grouped_edges = _small_star(_large_star(symmetric_edges, hot), hot).groupBy(
            node, neighbour
        )
        batch, needs_iteration = Batch.measured(
            grouped_edges.agg(F.bool_or("moved").alias("moved")), F.max("moved")
        )
        edges = batch.rows
    return edges.select(node, neighbour.alias("root"))


def _large_star(symmetric_edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of it and its neighbours. No node's count of smaller neighbours grows."""
    node = F.col("node")
    neighbour = F.col("other")
    min_neighbour = F.col("least")
    larger_neighbours = with_group_values(
        symmetric_edges, ["node"], {"least": F.min(neighbour)}, hot
    ).where(neighbour > node)
    return larger_neighbours.select(
        neighbour.alias("node"),
        F.least(min_neighbour, node).alias("other"),
        (min_neighbour < node).alias("moved"),
    )


def _small_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = F.col("node")
    neighbour = F.col("other")
    min_neighbour = F.col("least")
    return with_group_values(edges, ["node"], {"least": F.min(neighbour)}, hot).select(
        F.when(neighbour == min_neighbour, node).otherwise(neighbour).alias("node"),
        min_neighbour.alias("other"),
        (F.col("moved") | (neighbour != min_neighbour)).alias("moved"),
    )
