"""Reports built from the bucket inventory without reading object contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct

from lakeops.operators import inventory
from lakeops.sources.datasets import load_bucket, load, load_requests


def requested_objects_exist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether the object in each ``exists`` request is present in the bucket."""
    requests = load_requests(spark, sf_dir, "exists").select("request_id", "object_key")
    return inventory.objects_exist(requests, load_bucket(spark, sf_dir).list())


REQUESTED_OBJECTS_EXIST_SQL = """
SELECT request_id, object_key,
       coalesce(object_key IN (SELECT object_key FROM bucket_objects), false) AS found
FROM object_requests WHERE verb = 'exists'
"""


def requested_folders_exist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether the folder in each ``dir_exists`` request contains objects, and count them."""
    requests = load_requests(spark, sf_dir, "dir_exists")
    results = inventory.folders_exist(requests, load_bucket(spark, sf_dir).list())
    return results.select("request_id", "folder", "found", "n_objects")


REQUESTED_FOLDERS_EXIST_SQL = """
SELECT request_id, folder, count(o.object_key) > 0 AS found, count(o.object_key) AS n_objects
FROM (SELECT request_id, if(ends_with(object_key, '/'), object_key, object_key || '/') AS folder
      FROM object_requests WHERE verb = 'dir_exists')
LEFT JOIN bucket_objects o ON starts_with(o.object_key, folder)
GROUP BY ALL
"""


def requested_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the objects under each prefix in the ``list`` requests."""
    prefixes = load_requests(spark, sf_dir, "list").select("object_key")
    return inventory.list_prefixes(
        prefixes, load_bucket(spark, sf_dir).list().drop("modified_at")
    )


REQUESTED_LISTINGS_SQL = """
SELECT prefix, object_key, size_bytes
FROM (SELECT DISTINCT object_key AS prefix FROM object_requests WHERE verb = 'list')
JOIN bucket_objects ON starts_with(object_key, prefix)
"""


def usage_per_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the object count and total bytes for each bucket folder, at every depth."""
    return inventory.folder_usage(load_bucket(spark, sf_dir).list())


USAGE_PER_FOLDER_SQL = """
SELECT if(level = 0, '', array_to_string(segments[:level], '/') || '/') AS folder,
       level::INT AS folder_depth, count(*) AS n_objects,
       count(*) FILTER (level = len(segments) - 1) AS n_direct,
       sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS last_modified
FROM (SELECT *, unnest(range(len(segments))) AS level
      FROM (SELECT size_bytes, modified_at, string_split(object_key, '/') AS segments
            FROM bucket_objects))
GROUP BY 1, 2
"""


def missing_outputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find successful task outputs missing from the bucket, and the task to rerun for each."""
    successes = load(spark, sf_dir, "task_results").filter(col("status") == "SUCCESS")
    attempt = struct("reported_at", "task_id", "attempt", "asset_id", "step")
    latest_cols = (
        f"latest.{name}" for name in ("task_id", "asset_id", "step", "reported_at")
    )
    return (
        inventory.find_missing_objects(
            successes, load_bucket(spark, sf_dir).list(), "output_key"
        )
        .groupBy("output_key")
        .agg(count_distinct("task_id").alias("n_tasks"), F.max(attempt).alias("latest"))
        .select("output_key", "n_tasks", *latest_cols)
    )


MISSING_OUTPUTS_SQL = """
SELECT output_key, count(DISTINCT task_id) OVER (PARTITION BY output_key) AS n_tasks,
       task_id, asset_id, step, reported_at
FROM task_results
WHERE status = 'SUCCESS' AND output_key IS NOT NULL
  AND output_key NOT IN (SELECT object_key FROM bucket_objects)
QUALIFY row_number() OVER (
    PARTITION BY output_key ORDER BY reported_at DESC, task_id DESC, attempt DESC) = 1
"""


def orphan_objects(
    spark: SparkSession, sf_dir: str, prefix: str = "data/assets/"
) -> DataFrame:
    """Find asset files not referenced as an asset model or task output. Nothing is deleted."""
    return inventory.find_orphan_objects(
        load_bucket(spark, sf_dir).list(prefix),
        load(spark, sf_dir, "assets").select("model_key"),
        load(spark, sf_dir, "task_results").select("output_key"),
    )


ORPHAN_OBJECTS_SQL = """
SELECT object_key, size_bytes, modified_at
FROM bucket_objects
WHERE starts_with(object_key, 'data/assets/')
  AND NOT EXISTS (FROM assets WHERE model_key = object_key)
  AND NOT EXISTS (FROM task_results WHERE output_key = object_key)
"""
