"""Populate the object cache from a stream of read requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from lakeops.sources.cache import ObjectCache
from lakeops.sources.load_tables import LoadTable
from lakeops.streaming.triggers import Interval, start_stream


def start_cache_fill_stream(
    cache: ObjectCache, requests_df: DataFrame, interval: Interval = None
) -> StreamingQuery:
    """Start a stream that fetches objects for ``get`` requests on a cache miss or ``update_cache``.

    Each micro-batch is aggregated by ``object_key``, so a key is fetched at most once per batch.
    Counts are written exactly once to ``<cache>__requests``; see :func:`get_cache_request_stats`.
    """
    is_read = (col("verb") == "get") & col("object_key").isNotNull()
    reads_df = requests_df.filter(is_read).select("object_key", "update_cache")
    requests_table = _get_requests_table(cache)
    requests_table.prepare(_count_requests_by_key(reads_df).schema)

    def process_batch(batch_df: DataFrame, load_no: int) -> None:
        requests_table.fold_before(load_no)
        requests_table.append(_count_requests_by_key(batch_df), load_no=load_no)
        cache.fill(
            requests_table.read().filter(col("load_no") == load_no),
            force=col("n_forced") > 0,
        )

    return start_stream(
        reads_df,
        process_batch,
        cache.lake.state_folder(str(requests_table.name)),
        interval,
    )


def get_cache_request_stats(cache: ObjectCache, since_entry_id: int = 0) -> DataFrame:
    """Return the request counts and the cached copy's ``sha256`` for each requested key.

    ``copy_state`` is ``fetched`` (newer than ``since_entry_id``), ``kept`` or ``missing``.
    """
    totals = (F.sum(name).alias(name) for name in ("n_requests", "n_forced"))
    counts_df = _get_requests_table(cache).read().groupBy("object_key").agg(*totals)
    is_new = col("entry_id") > since_entry_id
    copy_state = when(is_new, "fetched").when(~is_new, "kept").otherwise("missing")
    return counts_df.join(cache.current(), "object_key", "left").select(
        *counts_df.columns, copy_state.alias("copy_state"), "sha256"
    )


def _get_requests_table(cache: ObjectCache) -> LoadTable:
    return LoadTable(cache.lake, cache.table.with_suffix("__requests"))


def _count_requests_by_key(requests_df: DataFrame) -> DataFrame:
    return requests_df.groupBy("object_key").agg(
        count("*").alias("n_requests"), count_if("update_cache").alias("n_forced")
    )
