"""Jobs that parse objects read through the cache and write rows as objects."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    count_distinct,
    lit,
    max_by,
)
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, VariantType

from lakeops.functions.content import count_lines_with_prefix, sha256_hex
from lakeops.functions.json_text import json_fields, json_value
from lakeops.functions.keys import is_safe_key
from lakeops.operators.joins import skew_safe_lookup
from lakeops.operators.records import parse_csv_objects
from lakeops.plans.cache_jobs import SERVED_COPIES_SQL, build_object_cache
from lakeops.sources.datasets import load, load_requests, create_sandbox_with_tables
from lakeops.sources.lakehouse import Lakehouse
from lakeops.sources.object_store import ObjectStore, with_digests

COUNTS_SCHEMA = "asset_id bigint, views bigint, downloads bigint"


def load_asset_metadata(
    spark: SparkSession, sf_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Read and parse requested JSON objects through the cache, skipping those not in the bucket."""
    cache = build_object_cache(spark, sf_dir, lake)
    requests = load_requests(spark, sf_dir, "get").filter(
        col("object_key").endswith(".json")
    )
    existing_objects = cache.source.sizes(requests.select("object_key"))
    fields = col("fields")
    materials = json_value(fields["materials"], ArrayType(VariantType()))
    return (
        cache.read(existing_objects)
        .withColumn("fields", json_fields(col("body").cast("string")))
        .select(
            "object_key",
            "served_from",
            fields.isNotNull().alias("parsed"),
            json_value(fields["name"], StringType()).alias("asset_name"),
            json_value(fields["faces"], LongType()).alias("faces"),
            json_value(fields["rigged"], BooleanType()).alias("rigged"),
            array_size(materials).alias("n_materials"),
        )
    )


LOAD_ASSET_METADATA_SQL = f"""
SELECT object_key, served_from, coalesce(json_type(j) = 'OBJECT', false) AS parsed,
       CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j ->> '$.name' END AS asset_name,
       CASE WHEN json_type(j, '$.faces') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(j ->> '$.faces' AS BIGINT) END AS faces,
       CASE WHEN json_type(j, '$.rigged') = 'BOOLEAN'
            THEN (j ->> '$.rigged') = 'true' END AS rigged,
       CASE WHEN json_type(j, '$.materials') = 'ARRAY'
            THEN json_array_length(j, '$.materials')::INT END AS n_materials
FROM (SELECT *, TRY_CAST(TRY(decode(body)) AS JSON) AS j FROM ({SERVED_COPIES_SQL}))
WHERE ends_with(object_key, '.json')
  AND object_key IN (SELECT object_key FROM object_requests WHERE verb = 'get')
  AND object_key IN (SELECT object_key FROM bucket_objects)
"""


def refresh_and_load_counts(
    spark: SparkSession, sf_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Force-refresh CSV objects requested with ``update_cache`` and parse them into counts.

    Keys missing from the bucket and invalid records are written to the ``counts_problems`` table.
    """
    cache = build_object_cache(spark, sf_dir, lake)
    keys = (
        load_requests(spark, sf_dir, "get")
        .filter(col("update_cache") & col("object_key").endswith(".csv"))
        .select("object_key")
        .distinct()
    )
    fetched = cache.fetch_fresh(keys).select("object_key", "body")
    records = parse_csv_objects(fetched, COUNTS_SCHEMA)
    is_valid = col("reason").isNull()
    missing = keys.join(fetched, "object_key", "left_anti").withColumn(
        "reason", lit("missing")
    )
    invalid = records.filter(~is_valid).select("object_key", "raw_line", "reason")
    cache.lake.write_table(
        invalid.unionByName(missing, allowMissingColumns=True), "counts_problems"
    )
    return records.filter(is_valid).drop("raw_line", "reason")


def measure_new_models(
    spark: SparkSession,
    sf_dir: str,
    lake: Lakehouse | None = None,
    created_after: date = date(2024, 1, 1),
) -> DataFrame:
    """Query new assets, read their models through the cache and persist their mesh statistics."""
    new_assets = create_sandbox_with_tables(spark, sf_dir, "assets").sql(
        """
        SELECT asset_id, model_key
        FROM assets
        WHERE created_date > :created_after AND endswith(model_key, '.obj')
        """,
        {"created_after": created_after},
    )
    cache = build_object_cache(spark, sf_dir, lake)
    mesh_stats = cache.serve(new_assets, "model_key", extract=_compute_mesh_stats)
    cache.lake.write_table(mesh_stats, "model_facts")
    return cache.lake.read_table("model_facts")


def _compute_mesh_stats(models: DataFrame) -> DataFrame:
    body = col("body")
    return models.select(
        "object_key",
        "served_from",
        "size_bytes",
        count_lines_with_prefix(body, "v ").alias("n_vertices"),
        count_lines_with_prefix(body, "f ").alias("n_faces"),
    )


MEASURE_NEW_MODELS_SQL = f"""
SELECT asset_id, model_key, coalesce(served_from, 'missing') AS served_from,
       octet_length(body) AS size_bytes,
       len([line FOR line IN lines IF starts_with(line, 'v ')]) AS n_vertices,
       len([line FOR line IN lines IF starts_with(line, 'f ')]) AS n_faces
FROM assets
LEFT JOIN (SELECT *, string_split(TRY(decode(body)), chr(10)) AS lines FROM ({SERVED_COPIES_SQL}))
       ON model_key = object_key
WHERE created_date > DATE '2024-01-01' AND ends_with(model_key, '.obj')
"""


def upload_asset_props(
    spark: SparkSession, sf_dir: str, bucket: str | None = None
) -> DataFrame:
    """Write each asset's properties to a separate object and verify it by reading it back.

    ``bucket`` is the destination root URI. Defaults to a sandbox.
    """
    store = ObjectStore(spark, bucket) if bucket else ObjectStore.sandbox(spark)
    key = concat(lit("output/props/"), "asset_id", lit(".json"))
    uploads = load(spark, sf_dir, "assets").select(
        "asset_id", key.alias("object_key"), "props"
    )
    return with_digests(store.put(uploads, body="props"), store).drop("error_text")


UPLOAD_ASSET_PROPS_SQL = """
SELECT asset_id, 'output/props/' || asset_id || '.json' AS object_key, props IS NOT NULL AS success,
       strlen(props) AS size_bytes, sha256(props) AS sha256
FROM assets
"""


def upload_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find keys with conflicting upload content, and the task that takes precedence for each.

    Uploads overwrite, so all other versions would be silently lost. Nothing is uploaded.
    """
    tasks = load(spark, sf_dir, "upload_tasks").filter(is_safe_key(col("object_key")))
    files = load(spark, sf_dir, "local_files")
    digests = files.select("local_path", sha256_hex(col("body")).alias("sha256"))
    return (
        skew_safe_lookup(tasks, digests, "local_path", "inner")
        .groupBy("object_key")
        .agg(
            count("*").alias("n_tasks"),
            count_distinct("sha256").alias("n_versions"),
            F.max("upload_id").alias("winning_upload_id"),
            max_by("local_path", "upload_id").alias("winning_path"),
        )
        .filter(col("n_versions") > 1)
    )


UPLOAD_CONFLICTS_SQL = """
SELECT object_key, count(*) AS n_tasks, count(DISTINCT body) AS n_versions,
       max(upload_id) AS winning_upload_id, arg_max(local_path, upload_id) AS winning_path
FROM upload_tasks JOIN local_files USING (local_path)
WHERE NOT list_has_any(string_split(object_key, '/'), ['', '.', '..'])
GROUP BY object_key HAVING n_versions > 1
"""
