"""A read-through object cache backed by plain files in a store closer to the cluster."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from lakeops.operators.joins import skew_safe_lookup
from lakeops.scratch import materialize
from lakeops.sources.cache import get_requested_keys
from lakeops.sources.object_store import (
    ObjectStore,
    read_objects,
    raise_on_missing_keys,
)
from lakeops.sources.transfers import download_objects


class FileCache:
    """Cache objects from ``source`` under the same keys in the ``near`` store.

    Prefer this to :class:`ObjectCache` for large objects, which are copied in chunks, or when
    non-Spark programs read the cached files, e.g. from a shared disk or a bucket co-located with
    the workers. Entries are served until a forced refresh. Multiple jobs can populate one cache.
    """

    def __init__(self, source: ObjectStore, near: ObjectStore) -> None:
        self.source = source
        self.near = near

    def fill(
        self,
        requests: DataFrame,
        key: str = "object_key",
        *,
        force: bool | Column = False,
    ) -> DataFrame:
        """Download each uncached or force-refreshed key once. Cache hits never call the source.

        Returns one row per distinct ``object_key``. ``served_from`` is ``cache``, ``bucket`` or
        ``missing``, and ``error_text`` gives the reason for a failed download.
        """
        requested_df = get_requested_keys(requests, key, force)
        cached_df = self.near.sizes(requested_df.select("object_key"))
        requested_df = materialize(
            requested_df.join(cached_df, "object_key", "left"), "wanted"
        )
        is_cached = isnotnull("size_bytes")
        keys_to_fetch = requested_df.filter(col("forced") | ~is_cached).select(
            "object_key"
        )
        downloads_df = download_objects(keys_to_fetch, self.source, self.near).drop(
            "size_bytes"
        )
        served_from = when(col("outcome") == "downloaded", "bucket").when(
            is_cached, "cache"
        )
        return requested_df.join(downloads_df, "object_key", "left").select(
            "object_key",
            served_from.otherwise("missing").alias("served_from"),
            "error_text",
        )

    def serve(
        self,
        requests: DataFrame,
        key: str = "object_key",
        *,
        force: bool | Column = False,
        extract: Callable[[DataFrame], DataFrame] | None = None,
        strict: bool = False,
    ) -> DataFrame:
        """Populate the cache and add ``served_from``, ``error_text`` and ``body`` to each request.

        ``extract`` optionally transforms each body into derived columns, once per key. With
        ``strict``, a key missing from both the cache and the source raises ``FileNotFoundError``.
        """
        status_df = self.fill(requests, key, force=force)
        if strict:
            raise_on_missing_keys(
                status_df.filter("served_from = 'missing'").select("object_key")
            )
        objects_df = read_objects(status_df, self.near, extract=extract)
        lookup_df = objects_df.drop("found").withColumnRenamed("object_key", key)
        return skew_safe_lookup(requests, lookup_df, key).fillna(
            "missing", "served_from"
        )
