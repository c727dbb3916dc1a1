"""Connected components for graphs of any size and diameter.

A node's parent is its smallest neighbour with a lower id. Each iteration replaces every edge's endpoints with their
parents, except that a node stays an endpoint of the edge to its own parent (Liu and Tarjan, "Simple concurrent labeling
algorithms for connected components", SOSA 2019). This never increases the edge count, preserves connectivity, and
halves even long paths, until every component converges to a star centred on its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from cupel.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for each endpoint of the undirected edges (`src`, `dst`). Self-loops are ignored.

    Each component is labelled with its smallest node id.
    """
    edges = _canonicalize_edges(edges)
    while not (parents := _find_unconverged_parents(edges)).isEmpty():
        # Both sides are materialized, so AQE can split the skewed partitions of high-degree nodes.
        joined = edges.join(parents.toDF("high", "above_high"), "high", "left")
        joined = joined.join(parents.toDF("low", "above_low"), "low", "left")
        src = when(col("above_high") != col("low"), col("above_high")).otherwise(
            col("high")
        )
        edges = _canonicalize_edges(
            joined.select(src.alias("src"), coalesce("above_low", "low").alias("dst"))
        )
    roots = edges.select(col("low").alias("high"), "low").distinct()
    return edges.union(roots).toDF("node", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        greatest("src", "dst").alias("high"), least("src", "dst").alias("low")
    )
    return materialize(ordered.filter(col("high") != col("low")).distinct())


def _find_unconverged_parents(edges: DataFrame) -> DataFrame:
    """Return (`node`, `parent`) for nodes with a parent and degree above 1. Empty once every component is a star."""
    endpoints = edges.select(
        stack(lit(2), "high", "low", "low", lit(None)).alias("node", "lower")
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("lower").alias("parent"), count("*").alias("edges")
    )
    return materialize(nodes.filter("parent IS NOT NULL AND edges > 1").drop("edges"))
