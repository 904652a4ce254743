"""Jobs that serve, refresh and maintain the bucket's read-through cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    to_date,
    when,
)

from lakeops.operators.joins import skew_safe_lookup
from lakeops.sources.cache import ObjectCache, audit_cache_freshness
from lakeops.sources.datasets import load_bucket, load, load_requests
from lakeops.sources.lakehouse import Lakehouse

# The latest cache entry for each key.
CURRENT_COPIES_SQL = """
SELECT * FROM cache_entries QUALIFY entry_id = max(entry_id) OVER (PARTITION BY object_key)
"""

# The read-through result for each key in the cache or the bucket.
SERVED_COPIES_SQL = f"""
SELECT object_key, if(c.body IS NULL, 'bucket', 'cache') AS served_from,
       coalesce(c.body, b.body) AS body
FROM ({CURRENT_COPIES_SQL}) c FULL JOIN bucket_objects b USING (object_key)
"""


def build_object_cache(
    spark: SparkSession, sf_dir: str, lake: Lakehouse | None = None
) -> ObjectCache:
    """Build a bucket cache seeded with ``cache_entries`` that writes new entries to ``lake``."""
    lake = lake or Lakehouse.sandbox(spark)
    existing_entries = load(spark, sf_dir, "cache_entries")
    return ObjectCache(lake, load_bucket(spark, sf_dir), inherited=existing_entries)


def serve_reads(
    spark: SparkSession, sf_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Serve all read requests as one batch, fetching and caching objects on a cache miss."""
    cache = build_object_cache(spark, sf_dir, lake)
    requests = load_requests(spark, sf_dir, "get").select("request_id", "object_key")
    return cache.serve(requests).drop("body")


SERVE_READS_SQL = f"""
SELECT request_id, object_key, coalesce(served_from, 'missing') AS served_from,
       octet_length(body) AS size_bytes, sha256(body) AS sha256
FROM object_requests LEFT JOIN ({SERVED_COPIES_SQL}) USING (object_key)
WHERE verb = 'get'
"""


def refresh_flagged(
    spark: SparkSession, sf_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Force-refresh keys requested with ``update_cache`` and return the resulting cache state."""
    cache = build_object_cache(spark, sf_dir, lake)
    refresh_requests = load_requests(spark, sf_dir, "get").filter("update_cache")
    return cache.refresh(refresh_requests.select("object_key"))


REFRESH_FLAGGED_SQL = f"""
WITH flagged AS (SELECT object_key FROM object_requests WHERE verb = 'get' AND update_cache)
SELECT object_key,
       CASE WHEN c.body IS NULL THEN 'added' WHEN b.body IS NOT NULL THEN 'replaced'
            WHEN object_key IN (FROM flagged) THEN 'failed' ELSE 'kept' END AS outcome,
       octet_length(coalesce(b.body, c.body)) AS size_bytes,
       sha256(coalesce(b.body, c.body)) AS sha256
FROM ({CURRENT_COPIES_SQL}) c
FULL JOIN (FROM bucket_objects WHERE object_key IN (FROM flagged)) b USING (object_key)
"""


def audit_cache(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each cached object still matches the bucket, along with its read count."""
    read_counts = (
        load_requests(spark, sf_dir, "get")
        .filter(~col("update_cache").eqNullSafe(True))
        .groupBy("object_key")
        .agg(count("*").alias("n_reads"))
    )
    freshness = audit_cache_freshness(
        load(spark, sf_dir, "cache_entries"), load_bucket(spark, sf_dir)
    )
    return freshness.join(read_counts, "object_key", "left").fillna(0, "n_reads")


AUDIT_CACHE_SQL = f"""
SELECT object_key, entry_id,
       CASE WHEN b.body IS NULL THEN 'gone' WHEN b.body = c.body THEN 'fresh' ELSE 'stale' END
           AS freshness,
       octet_length(c.body) AS cached_bytes, octet_length(b.body) AS bucket_bytes,
       (SELECT count(*) FROM object_requests r
        WHERE r.object_key = c.object_key AND verb = 'get' AND update_cache IS NOT TRUE) AS n_reads
FROM ({CURRENT_COPIES_SQL}) c LEFT JOIN bucket_objects b USING (object_key)
"""


def daily_hit_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily cache hit rate and bytes fetched from the bucket.

    A read is a hit if it does not force a refresh and its key was cached before the request. All
    other reads go to the bucket and count as either fetched or missing.
    """
    entries_by_key = load(spark, sf_dir, "cache_entries").groupBy("object_key")
    object_metadata = entries_by_key.agg(
        F.min("fetched_at").alias("cached_since")
    ).join(load_bucket(spark, sf_dir).list(), "object_key", "full")
    was_cached = (col("cached_since") < col("requested_at")).eqNullSafe(True)
    is_hit = was_cached & ~col("update_cache").eqNullSafe(True)
    fetched_bytes = when(~is_hit, col("size_bytes"))
    return (
        skew_safe_lookup(
            load_requests(spark, sf_dir, "get"), object_metadata, "object_key"
        )
        .groupBy(to_date("requested_at").alias("request_date"))
        .agg(
            count("*").alias("n_reads"),
            count_if(is_hit).alias("n_hits"),
            count(fetched_bytes).alias("n_fetched"),
            count_if(~is_hit & isnull("size_bytes")).alias("n_missing"),
            coalesce(F.sum(fetched_bytes), lit(0)).alias("bytes_fetched"),
        )
        .withColumn("hit_rate", col("n_hits") / col("n_reads"))
    )


DAILY_HIT_RATE_SQL = """
SELECT requested_at::DATE AS request_date, count(*) AS n_reads, count(*) FILTER (hit) AS n_hits,
       count(size_bytes) FILTER (NOT hit) AS n_fetched, n_reads - n_hits - n_fetched AS n_missing,
       coalesce(sum(size_bytes) FILTER (NOT hit), 0)::BIGINT AS bytes_fetched,
       n_hits / n_reads AS hit_rate
FROM (SELECT *, update_cache IS NOT TRUE AND EXISTS (
                    FROM cache_entries c
                    WHERE c.object_key = r.object_key AND fetched_at < requested_at) AS hit
      FROM object_requests r WHERE verb = 'get')
LEFT JOIN bucket_objects USING (object_key)
GROUP BY request_date
"""
