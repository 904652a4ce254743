"""Distributed connected components for graphs of any size and diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from lakeops.llm.documents import store
from lakeops.operators.joins import skew_safe_lookup


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its ``component``, omitting those root nodes.

    ``input_edges`` has two node ID columns. The large-star and small-star steps of Kiveris et al.
    (2014) reduce each component to a star in a logarithmic number of iterations. An iteration never
    increases the edge count and only takes a minimum over a node's neighbours, whatever its degree.
    """
    non_loop_edges = input_edges.toDF("one", "other").filter("one != other")
    oriented_edges = non_loop_edges.select(
        greatest(*non_loop_edges.columns), least(*non_loop_edges.columns)
    ).toDF("node", "parent")
    edges = store(_small_star(_large_star(oriented_edges.distinct())), "edges")
    while not _has_converged(edges):
        edges = store(_small_star(_large_star(edges)), "edges")
    return edges.withColumnRenamed("parent", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("lowest")
    )
    return skew_safe_lookup(edges, min_parents, "parent").select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return (
        skew_safe_lookup(edges, min_parents, "node")
        .select(child, "lowest")
        .toDF("node", "parent")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.select("node", lit(1).alias("is_child")).union(
        edges.select("parent", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_child").alias("up"), count("*").alias("degree")
    )
    return degrees.filter("up > 0 AND degree > 1").count() == 0
