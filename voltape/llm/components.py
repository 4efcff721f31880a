"""Distributed connected components using alternating small-star and large-star steps."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from voltape.operators.groups import join_groups
from voltape.workspace.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, the smallest reachable node.

    ``edges`` has columns ``node`` and ``parent``, the smaller endpoint. Iteration continues until
    every component is a star, which takes about log2(longest path) rounds. No step adds edges or
    collects a node's neighbours: the minimum is a partial aggregate, and Spark splits skewed joins.
    """
    edges = materialize(
        edges.select("node", "parent", lit(True).alias("moved")).distinct()
    )
    while not edges.filter("moved").isEmpty():
        edges = materialize(_large_star(_small_star(edges.drop("moved"))))
    roots = edges.select(col("parent").alias("node"), "parent").distinct()
    return (
        edges.drop("moved").unionByName(roots).withColumnRenamed("parent", "component")
    )


def local_roots(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node index reachable from each node, given an in-memory edge list."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    moved = col("parent") != col("least")
    return join_groups(edges, min_parents, ["node"]).select(
        when(moved, col("parent")).otherwise(col("node")).alias("node"),
        col("least").alias("parent"),
        moved.alias("moved"),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to that node's smallest parent."""
    grandparents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
    return (
        join_groups(edges, grandparents, ["parent"], "left")
        .withColumn("parent", coalesce("above", "parent"))
        .groupBy("node", "parent")
        .agg(F.max(col("moved") | col("above").isNotNull()).alias("moved"))
    )
