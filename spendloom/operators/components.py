"""Connected components of a graph given as a DataFrame of edges.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never grows, a chain of n nodes takes
about log n iterations, and no step collects a node's neighbours in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.operators.joins import lookup_join
from spendloom.workspace import materialize


def connected_components(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return (`node`, `root`) for each non-root node; `root` is its component's smallest node."""
    high = F.greatest(src_column, dst_column)
    low = F.least(src_column, dst_column)
    oriented_edges = edges.select(high.alias("high"), low.alias("low"))
    current_edges = materialize(_simplify_edges(oriented_edges))
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges)))
        )
    return current_edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("high") != F.col("low")).distinct()


def _find_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    joined = lookup_join(edges, _find_min_neighbours(edges, "low"), ["low"])
    return _simplify_edges(
        joined.select("high", F.coalesce("lowest", "low").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _find_min_neighbours(edges, "high"), ["high"])
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _simplify_edges(
        joined.select(new_high.alias("high"), F.col("lowest").alias("low"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return nodes.where((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()
