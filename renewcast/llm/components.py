"""Distributed connected components using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.runtime import materialize_as_parquet


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in the connected component of each ``node``.

    ``edges`` has two node columns and is undirected. Duplicate edges and self-loops are allowed.
    """
    nodes_with_roots = materialize_as_parquet(
        nodes.join(find_component_roots(edges), "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        ),
        "rooted",
    )
    child_nodes = nodes_with_roots.filter(F.col("root") != F.col("node"))
    root_nodes = nodes_with_roots.join(
        child_nodes.select(F.col("root").alias("node")).distinct(), "node", "semi"
    )
    min_ids = (
        child_nodes.unionByName(root_nodes)
        .groupBy("root")
        .agg(F.min("first_id").alias("least"))
    )
    return (
        nodes_with_roots.join(
            materialize_as_parquet(min_ids, "least-ids"), "root", "left"
        )
        .withColumn("component_id", F.coalesce("least", "first_id"))
        .drop("root", "least")
    )


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each connected non-root ``node`` to ``root``, the minimum node in its component.

    In each iteration, every node picks its smallest neighbour as its parent. An edge to a parent is
    redirected to the grandparent, and any other edge to the parents of its endpoints (Liu and
    Tarjan, 2019). The edge count never grows, and chains halve in length. Both sides of each join
    are materialized, so adaptive query execution can split the skewed partition of a hub node.
    """
    src, dst = input_edges.columns
    ordered_edges = input_edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialize_as_parquet(
        ordered_edges.filter(F.col("high") != F.col("low"))
        .distinct()
        .withColumn("moved", F.lit(True)),
        "links",
    )
    while not edges.filter("moved").isEmpty():
        edges = materialize_as_parquet(_contract_edges(edges), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    parents = materialize_as_parquet(
        edges.groupBy("high").agg(F.min("low").alias("above_high")), "parents"
    )
    joined = edges.join(parents, "high").join(
        parents.toDF("low", "above_low"), "low", "left"
    )
    is_parent_edge = F.col("low") == F.col("above_high")
    src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("above_high"))
    dst = F.coalesce("above_low", "low")
    return (
        joined.filter(src != dst)
        .groupBy(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .agg(F.bool_or(~is_parent_edge | F.isnotnull("above_low")).alias("moved"))
    )
