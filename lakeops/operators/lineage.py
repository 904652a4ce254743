"""Find root nodes in parent-child hierarchies of any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, count, when

from lakeops.operators.joins import skew_safe_lookup
from lakeops.scratch import materialize

_INIT_ANCESTORS_SQL = """
SELECT child.node,
       coalesce(parent.node, child.node) AS ancestor,
       CAST(parent.node IS NOT NULL AS BIGINT) AS n_links,
       parent.node IS NULL AS at_root
FROM {links} child
LEFT JOIN {links} parent ON child.parent = parent.node
"""

_POINTER_JUMP_SQL = """
SELECT walker.node, onward.ancestor, walker.n_links + onward.n_links AS n_links, onward.at_root
FROM {walking} walker
JOIN {everyone} onward ON walker.ancestor = onward.node
"""


def trace_roots(df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return each node's ``root_id``, depth (``n_links``) and tree size (``family_size``).

    ``node_col`` must be unique. A root is a node whose parent is null or unknown. Nodes in a
    cycle, or leading into one, have no root and get nulls.

    Uses pointer jumping: each iteration points a node at its ancestor's ancestor, doubling the
    distance covered, so a chain of a million links takes twenty iterations. If an iteration
    resolves no nodes, no longer chain exists and the remaining nodes must lead to cycles.
    """
    spark = df.sparkSession
    edges = df.select(col(node_col).alias("node"), col(parent_col).alias("parent"))
    all_nodes, should_continue = _materialize_iteration(
        spark.sql(_INIT_ANCESTORS_SQL, links=edges)
    )
    resolved = all_nodes.filter("at_root")
    unresolved = all_nodes.filter("NOT at_root")
    while should_continue:
        updated, should_continue = _materialize_iteration(
            spark.sql(_POINTER_JUMP_SQL, walking=unresolved, everyone=all_nodes)
        )
        all_nodes = resolved.union(updated)
        resolved = all_nodes.filter("at_root")
        unresolved = updated.filter("NOT at_root")

    node_roots = all_nodes.select(
        col("node").alias(node_col),
        when(col("at_root"), col("ancestor")).alias("root_id"),
        when(col("at_root"), col("n_links")).cast("int").alias("n_links"),
    )
    tree_sizes = node_roots.groupBy("root_id").agg(count("*").alias("family_size"))
    return skew_safe_lookup(node_roots, tree_sizes, "root_id")


def _materialize_iteration(nodes: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized nodes and whether some, but not all, have reached a root."""
    materialized = materialize(nodes, "lineage")
    return (
        materialized,
        materialized.agg(bool_or("at_root") & ~bool_and("at_root")).first()[0],
    )
