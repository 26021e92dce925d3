"""Graph operators for grouping rows into connected components."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    struct,
    when,
)

from smeltery.operators.joins import join_dimension
from smeltery.operators.shaping import union_by_name
from smeltery.sources.scratch import materialize, release_materialized


def build_shared_value_edges(
    df: DataFrame, node: str, values: Sequence[Column]
) -> DataFrame:
    """Build edges connecting all nodes that match on any of the non-null `values`.

    Each node is linked only to the smallest node in its group, so n nodes need n - 1 edges.
    """
    members = union_by_name(
        df.filter(value.isNotNull()).select(node, value.alias(f"value_{i}"))
        for i, value in enumerate(values)
    )
    members = members.select(node, struct(*members.columns[1:]).alias("value"))
    hubs = members.groupBy("value").agg(
        F.min(node).alias("hub"), count("*").alias("size")
    )
    shared_values = hubs.filter(col("size") > 1).drop("size")
    return join_dimension(members, shared_values, "value", "inner").select(node, "hub")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.

    Root nodes have no row of their own. Uses the alternating large-star and small-star algorithm
    of Kiveris et al. (2014): long paths shrink by a factor in each iteration, the number of edges
    never grows, and no step has to collect all of a node's neighbours in one task.
    """
    endpoints = edges.columns
    current = materialize(
        _orient_edges(edges.select(greatest(*endpoints), least(*endpoints)))
    )
    while not _is_star_forest(current):
        previous = current
        large_star_edges = materialize(_large_star(current))
        current = materialize(_small_star(large_star_edges))
        release_materialized(previous, large_star_edges)
    return current.toDF("node", "root")


def _orient_edges(pairs: DataFrame) -> DataFrame:
    """Convert (larger, smaller) pairs to distinct edges, dropping self-loops."""
    return pairs.toDF("high", "low").filter(col("high") != col("low")).distinct()


def _get_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_dimension(edges, _get_min_neighbours(edges, "low"), "low")
    return _orient_edges(joined.select("high", coalesce("lowest", "low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_dimension(edges, _get_min_neighbours(edges, "high"), "high")
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _orient_edges(joined.select(source_node, "lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points_down").alias("down"), count("*").alias("n")
    )
    return degrees.filter((col("down") == 1) & (col("n") > 1)).isEmpty()
