"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from lanescope.operators.materialize import materialize_as_parquet, coalesce_if_tiny


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest node it is connected to.

    Pass isolated nodes as self-loops. The large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), are repeated until every component is a star. They never
    increase the edge count, and long paths shrink geometrically.
    """
    edges = edges.toDF("a", "b")
    nodes = edges.select(explode(array("a", "b")).alias("node")).distinct()
    star_edges = edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    star_edges = coalesce_if_tiny(
        materialize_as_parquet(star_edges.filter(col("high") != col("low")).distinct())
    )
    while not _has_converged(star_edges):
        star_edges = coalesce_if_tiny(
            materialize_as_parquet(_small_star(_large_star(star_edges)))
        )
    nodes_with_root = nodes.join(star_edges, col("node") == col("high"), "left")
    return nodes_with_root.select("node", coalesce("low", "node").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return edges.join(min_neighbors, "low", "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        edges.join(min_neighbors, "high")
        .select(new_high.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. every node with a smaller neighbor has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()
