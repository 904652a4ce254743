"""Standard tables of the asset lakehouse, each stored as a Parquet file or directory.

Workers run processing steps on 3D assets, store their files in a bucket behind a cache, and write
result files that ingestion jobs load into tables. All timestamps are UTC, stored without a zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeops.sources.lakehouse import Lakehouse
from lakeops.sources.object_store import ObjectTable

# Schema of a worker's record for one task attempt, in CSV result file column order.
RECORD_SCHEMA = (
    "task_id bigint, attempt int, asset_id bigint, step string, status string, "
    "finished_at timestamp_ntz, duration_ms bigint, gpu_load double, error_text string"
)

SCHEMAS = {
    "task_results": (
        f"{RECORD_SCHEMA}, run_id string, worker string, input_bytes bigint, output_key string, "
        "reported_at timestamp_ntz"
    ),
    "assets": (
        "asset_id bigint, owner_id bigint, parent_id bigint, title string, category string, "
        "tags array<string>, bbox struct<x: double, y: double, z: double>, face_count bigint, "
        "price decimal(10,2), props string, model_key string, created_date date, "
        "updated_at timestamp_ntz"
    ),
    "landing_files": "file_key string, arrived_at timestamp_ntz, body binary",
    "ingest_jobs": (
        "job_id bigint, run_id string, folder string, table_name string, schema_name string, "
        "catalog_name string, trigger_interval string, file_format string, cluster_id string, "
        "created_at timestamp_ntz, removed_at timestamp_ntz"
    ),
    "run_polls": (
        "job_run_id bigint, job_id bigint, polled_at timestamp_ntz, life_cycle_state string, "
        "result_state string, start_time bigint, end_time bigint"
    ),
    "catalog_tables": (
        "table_catalog string, table_schema string, table_name string, table_type string, "
        "created_at timestamp_ntz"
    ),
    "table_requests": (
        "request_id bigint, table_name string, schema_name string, catalog_name string"
    ),
    "bucket_objects": (
        "object_key string, size_bytes bigint, modified_at timestamp_ntz, body binary"
    ),
    "object_requests": (
        "request_id bigint, requested_at timestamp_ntz, worker string, verb string, "
        "object_key string, update_cache boolean"
    ),
    "cache_entries": "entry_id bigint, object_key string, fetched_at timestamp_ntz, body binary",
    "local_files": "local_path string, modified_at timestamp_ntz, body binary",
    "upload_tasks": (
        "upload_id bigint, local_path string, object_key string, allow_overwrite boolean"
    ),
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a standard table with its declared schema to avoid schema inference."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def create_sandbox_with_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> Lakehouse:
    """Create a sandbox with the given standard tables registered in its default schema."""
    lake = Lakehouse.sandbox(spark)
    for table in tables:
        lake.attach_table(table, f"{data_dir}/{table}.parquet", SCHEMAS[table])
    return lake


def load_bucket(spark: SparkSession, data_dir: str) -> ObjectTable:
    """Load ``bucket_objects`` as a table-backed object source."""
    return ObjectTable(load(spark, data_dir, "bucket_objects"))


def load_requests(spark: SparkSession, data_dir: str, verb: str) -> DataFrame:
    """Load the workers' bucket requests for one verb: get, exists, dir_exists or list."""
    return load(spark, data_dir, "object_requests").filter(col("verb") == verb)
