"""Connected components of a graph stored as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from lull.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each node with the minimum id reachable through ``edge_list`` (two id columns).

    Returns ``node`` and ``component`` for every node except the minimum of each component.
    Each iteration makes a node's smallest neighbour its parent, applies path halving and moves the
    remaining edges to the parents, so even a chain converges in O(log n) iterations. Uses only
    partial aggregations and joins with materialized tables, so Spark can handle skew from hubs.
    """
    src, dst = (col(name) for name in edge_list.columns)
    oriented_edges = edge_list.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("component")
    )
    edges = materialize(oriented_edges)
    while True:
        contracted = materialize(_contract_edges(edges))
        edges = contracted.drop("moved")
        if contracted.filter("moved").isEmpty():
            return edges.distinct()


def _contract_edges(edges: DataFrame) -> DataFrame:
    parents = materialize(edges.groupBy("node").agg(F.min("component").alias("parent")))
    joined = (
        edges.distinct()
        .join(parents, "node")
        .join(parents.toDF("component", "above"), "component", "left")
    )
    is_parent_edge = col("component") == col("parent")
    src = when(is_parent_edge, col("node")).otherwise(col("parent"))
    dst = coalesce("above", "component")
    return joined.filter(src != dst).select(
        greatest(src, dst).alias("node"),
        least(src, dst).alias("component"),
        (~is_parent_edge | col("above").isNotNull()).alias("moved"),
    )


def label(df: DataFrame, id_column: str, components: DataFrame) -> DataFrame:
    """Add ``component_id``, defaulting to the row's own id if it is not in ``components``."""
    labelled = df.join(components.toDF(id_column, "component_id"), id_column, "left")
    return labelled.withColumn("component_id", coalesce("component_id", id_column))
