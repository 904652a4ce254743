"""Query a bucket's inventory without reading any objects.

An inventory has one row per object: ``object_key``, ``size_bytes`` and ``modified_at``. It comes
from ``ObjectStore.list`` or from a table maintained by the storage service.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    left,
    length,
    lit,
    posexplode,
    when,
)

from lakeops.functions.keys import (
    ensure_trailing_slash,
    key_depth,
    ancestor_folders,
    parent_folder,
)
from lakeops.operators.joins import skew_safe_lookup


def objects_exist(
    requests: DataFrame, inventory: DataFrame, key_col: str = "object_key"
) -> DataFrame:
    """Add a ``found`` column indicating whether the exact key exists in the inventory."""
    existing_keys = inventory.select(
        col("object_key").alias(key_col), lit(True).alias("found")
    )
    return skew_safe_lookup(requests, existing_keys, key_col).withColumn(
        "found", col("found").isNotNull()
    )


def folder_usage(inventory: DataFrame) -> DataFrame:
    """Return object counts, total bytes and last modified time per folder (``""`` is the root).

    Objects are pre-aggregated by parent folder, and only those totals are rolled up to ancestor
    folders. This avoids sending all the objects under a top-level folder to one task.
    """
    parent_totals = inventory.groupBy(
        parent_folder(col("object_key")).alias("parent")
    ).agg(
        count("*").alias("n_objects"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
    )
    is_direct = col("folder") == col("parent")
    return (
        parent_totals.withColumn("folder", explode(ancestor_folders(col("parent"))))
        .groupBy("folder", key_depth(col("folder")).alias("folder_depth"))
        .agg(
            F.sum("n_objects").alias("n_objects"),
            F.sum(when(is_direct, col("n_objects")).otherwise(0)).alias("n_direct"),
            F.sum("total_bytes").alias("total_bytes"),
            F.max("last_modified").alias("last_modified"),
        )
    )


def folders_exist(
    requests: DataFrame, inventory: DataFrame, key_col: str = "object_key"
) -> DataFrame:
    """Add ``folder`` (the key with a trailing ``/``), its recursive ``n_objects`` and ``found``."""
    counts = folder_usage(inventory).select("folder", "n_objects")
    return (
        skew_safe_lookup(
            requests.withColumn("folder", ensure_trailing_slash(col(key_col))),
            counts,
            "folder",
        )
        .withColumn("n_objects", coalesce("n_objects", lit(0)))
        .withColumn("found", col("n_objects") > 0)
    )


def list_prefixes(prefixes: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the inventory rows under each distinct prefix, along with the matching ``prefix``.

    ``prefixes`` is a single-column DataFrame.

    A "starts with" join is a non-equi join, so it would compare every key with every prefix.
    Instead, look up the lengths of the prefixes that end in each key's ancestor folders, truncate
    the key to those lengths, and equi-join on the result. The number of distinct lengths per
    folder is bounded by the length of its longest prefix, regardless of how many prefixes it has.
    """
    prefix, key = col("prefix"), col("object_key")
    distinct_prefixes = prefixes.toDF("prefix").filter(prefix.isNotNull()).distinct()
    prefix_lengths = distinct_prefixes.groupBy(
        parent_folder(prefix).alias("_folder")
    ).agg(collect_set(length(prefix)).alias("_lengths"))
    folders = posexplode(ancestor_folders(key)).alias("_level", "_folder")
    up_to_next_slash = call_function(
        "substring_index", key, lit("/"), col("_level") + 1
    )
    by_folder = inventory.select("*", folders).withColumn(
        "_reach", length(up_to_next_slash)
    )
    # Spark underestimates exploded rows. Keep them on the outer join's left to avoid a broadcast.
    candidates = (
        skew_safe_lookup(by_folder, prefix_lengths, "_folder")
        .withColumn("_length", explode_outer("_lengths"))
        .filter(col("_length") <= col("_reach"))
        .select(left(key, col("_length")).alias("prefix"), *inventory.columns)
    )
    return skew_safe_lookup(candidates, distinct_prefixes, "prefix", "left_semi")


def find_missing_objects(
    df: DataFrame, inventory: DataFrame, key_col: str
) -> DataFrame:
    """Return the rows whose non-null object key is missing from the inventory."""
    existing_keys = inventory.select(col("object_key").alias(key_col))
    return skew_safe_lookup(
        df.filter(col(key_col).isNotNull()), existing_keys, key_col, "left_anti"
    )


def find_orphan_objects(inventory: DataFrame, *key_dfs: DataFrame) -> DataFrame:
    """Return the objects not referenced by any of the given single-column DataFrames."""
    referenced_keys = reduce(DataFrame.union, key_dfs).toDF("object_key").distinct()
    return inventory.join(referenced_keys, "object_key", "left_anti")
