"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step collects a node's adjacency list: each is a minimum with map-side aggregation, followed by a splittable
join. This tolerates skew, so even a hub with a third of all edges does not overload a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tallyhouse.llm.corpus import stored
from tallyhouse.operators.joins import lookup_join


def star_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` in the two-column ``edge_list`` with its ``component``, the smallest reachable node.

    Edges are undirected and may be duplicated. Self-loops and edges with a null endpoint are ignored.
    """
    src, dst = (edge_list[name] for name in edge_list.columns)
    edges = edge_list.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = stored(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = stored(
            _small_star(stored(_large_star(edges), "large-star")), "small-star"
        )
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = lookup_join(
        edges, _min_neighbours(edges).toDF("low", "lowest"), "low"
    )
    return edges_with_min.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = lookup_join(edges, _min_neighbours(edges), "high", "inner")
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return edges_with_min.select(
        node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1. Such a graph is a fixed point of both steps."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").count() == 0
