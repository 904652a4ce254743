"""A read-through object cache backed by a catalog table."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    convert_timezone,
    count,
    isnull,
    lit,
    localtimestamp,
    max_by,
    struct,
    when,
)

from lakeops.functions.content import sha256_hex, byte_length
from lakeops.operators.joins import latest_per_key, skew_safe_lookup
from lakeops.scratch import materialize
from lakeops.session import to_struct_type
from lakeops.sources.files import FileTree
from lakeops.sources.lakehouse import Lakehouse, Name
from lakeops.sources.object_store import ObjectSource, raise_on_missing_keys

_ENTRY_SCHEMA = (
    "entry_id bigint, fetch_id string, object_key string, fetched_at timestamp_ntz, "
    "size_bytes bigint, sha256 string, body binary"
)
_VERSION_COLUMNS = ["entry_id", "fetch_id"]
_ENTRY_KEY = [*_VERSION_COLUMNS, "object_key"]

# State file that stores the highest entry ID in the cache's backing table.
_ENTRY_ID_COUNTER = "last_entry_id"


class ObjectCache:
    """A cache of objects from ``source`` that persists across jobs.

    The table is append-only, and entries from the same fetch share an ``entry_id``. A key's
    current version is the entry with the highest ID. It is served until refreshed, even if the
    source object is modified or deleted. Size and digest are stored with each body, so most
    queries never read the bodies. Jobs may populate the cache concurrently: if they allocate the
    same ID, the unique ``fetch_id`` breaks the tie. Only :meth:`compact` needs exclusive access.

    ``inherited`` contains entries from an older cache, with the columns expected by :meth:`add`.
    They are read in place and are never copied or modified.
    """

    def __init__(
        self,
        lake: Lakehouse,
        source: ObjectSource,
        table: Name = "object_cache",
        inherited: DataFrame | None = None,
    ) -> None:
        self.lake = lake
        self.source = source
        self.table = lake.resolve(table)
        self._inherited = (
            None if inherited is None else _add_missing_entry_columns(inherited)
        )
        self._state = FileTree(lake.state_folder(f"cache/{self.table}".lower()))
        self._last_inherited_id = None
        if not lake.table_exists(self.table):
            lake.create_schema(self.table.schema, self.table.catalog)
            lake.spark.sql(
                f"CREATE TABLE {lake.identifier(table)} ({_ENTRY_SCHEMA}) USING parquet"
            )
            self._state.write(_ENTRY_ID_COUNTER, b"0")

    def entries(self) -> DataFrame:
        """Return all cache entries, including superseded versions."""
        table_df = self._own_entries()
        return (
            table_df
            if self._inherited is None
            else table_df.unionByName(self._inherited)
        )

    def current(self) -> DataFrame:
        """Return the latest entry for each key."""
        entries_df = self.entries()
        return entries_df.join(_get_latest_entry_ids(entries_df), _ENTRY_KEY)

    def last_entry_id(self) -> int:
        """Return the highest ``entry_id`` so far. Later fetches are assigned higher IDs."""
        if self._last_inherited_id is None:
            self._last_inherited_id = (
                0 if self._inherited is None else _get_max_entry_id(self._inherited)
            )
        last_table_entry_id = self._state.read(_ENTRY_ID_COUNTER) or _get_max_entry_id(
            self._own_entries()
        )
        return max(int(last_table_entry_id), self._last_inherited_id)

    def add(self, entries_df: DataFrame) -> None:
        """Append entries with columns ``entry_id``, ``object_key``, ``fetched_at`` and ``body``."""
        self._append(entries_df)
        self._state.write(
            _ENTRY_ID_COUNTER, b"%d" % _get_max_entry_id(self._own_entries())
        )

    def fill(
        self,
        requests_df: DataFrame,
        key: str = "object_key",
        *,
        force: bool | Column = False,
    ) -> DataFrame:
        """Fetch each uncached or force-refreshed request key once, and return the new entries.

        Keys missing from the source leave the cache unchanged.
        """
        return self._fetch(self._look_up(requests_df, key, force))

    def read(
        self,
        requests_df: DataFrame,
        key: str = "object_key",
        *,
        force: bool | Column = False,
    ) -> DataFrame:
        """Populate the cache, then return one row per distinct requested key that has an entry.

        The columns are ``object_key``, ``served_from`` (``cache`` or ``bucket``), ``size_bytes``,
        ``sha256`` and ``body``.
        """
        lookup_df = self._look_up(requests_df, key, force)
        fetched_df = self._fetch(lookup_df)
        hits_df = lookup_df.select(*_ENTRY_KEY)
        if force is not False:
            hits_df = hits_df.join(fetched_df, "object_key", "left_anti")
        return (
            self.entries()
            .join(hits_df, _ENTRY_KEY)
            .withColumn("served_from", lit("cache"))
            .unionByName(fetched_df.withColumn("served_from", lit("bucket")))
            .select("object_key", "served_from", "size_bytes", "sha256", "body")
        )

    def serve(
        self,
        requests_df: DataFrame,
        key: str = "object_key",
        *,
        force: bool | Column = False,
        extract: Callable[[DataFrame], DataFrame] | None = None,
        strict: bool = False,
    ) -> DataFrame:
        """Left join requests to :meth:`read` output; ``served_from`` is ``missing`` if unmatched.

        ``extract`` optionally derives columns from each body, once per key. With ``strict``,
        a key missing from both the cache and the source raises ``FileNotFoundError``.
        """
        objects_df = self.read(requests_df, key, force=force)
        if strict:
            found_keys_df = objects_df.select(col("object_key").alias(key))
            raise_on_missing_keys(
                skew_safe_lookup(
                    requests_df.select(key), found_keys_df, key, "left_anti"
                )
            )
        results_df = (extract(objects_df) if extract else objects_df).withColumnRenamed(
            "object_key", key
        )
        return skew_safe_lookup(requests_df, results_df, key).fillna(
            "missing", "served_from"
        )

    def fetch_fresh(self, keys_df: DataFrame) -> DataFrame:
        """Fetch the keys in a single-column DataFrame, even if cached. Return only new entries."""
        return self.fill(keys_df.toDF("object_key"), force=True)

    def refresh(self, keys_df: DataFrame) -> DataFrame:
        """Force-refresh the keys in a single-column DataFrame and report the resulting cache state.

        Each cached key has an ``outcome``: ``added``, ``replaced``, ``failed`` (missing from the
        source, so the old entry is retained) or ``kept`` (not requested).
        """
        lookup_df = self._look_up(keys_df.toDF("object_key"), "object_key", force=True)
        self._fetch(lookup_df)
        outcome = (
            when(isnull("forced"), "kept")
            .when(isnull("earlier_id"), "added")
            .when(col("entry_id") > col("earlier_id"), "replaced")
            .otherwise("failed")
        )
        return (
            latest_per_key(self.entries().drop("body"), "object_key", _VERSION_COLUMNS)
            .join(
                lookup_df.withColumnRenamed("entry_id", "earlier_id"),
                "object_key",
                "left",
            )
            .select("object_key", outcome.alias("outcome"), "size_bytes", "sha256")
        )

    def compact(self) -> DataFrame:
        """Remove superseded entries from the backing table. No data is lost if interrupted.

        Returns the remaining entries with ``n_dropped`` and ``bytes_freed`` for each key.
        """
        entries_df = self._own_entries()
        version = struct(*_VERSION_COLUMNS)
        latest_df = entries_df.groupBy("object_key").agg(
            *(F.max(version)[name].alias(name) for name in _VERSION_COLUMNS),
            (count("*") - 1).alias("n_dropped"),
            (F.sum("size_bytes") - max_by("size_bytes", version)).alias("bytes_freed"),
        )
        latest_df = materialize(latest_df, "compaction")
        self.lake.write_table(
            entries_df.join(latest_df, _ENTRY_KEY, "left_semi"), self.table
        )
        return self._own_entries().join(latest_df, _ENTRY_KEY)

    def _own_entries(self) -> DataFrame:
        return self.lake.read_table(self.table)

    def _look_up(
        self, requests_df: DataFrame, key: str, force: bool | Column
    ) -> DataFrame:
        """Return each distinct requested key with its ``forced`` flag and latest ``entry_id``.

        Only entries for these keys are aggregated. The result is materialized so Spark knows its
        size before reading any bodies. A small result is broadcast, so no bodies are shuffled.
        """
        versions_df = self.entries().select(*_ENTRY_KEY)
        keys_df = get_requested_keys(requests_df, key, force)
        cached_df = _get_latest_entry_ids(
            skew_safe_lookup(
                versions_df, keys_df.drop("forced"), "object_key", "left_semi"
            )
        )
        return materialize(keys_df.join(cached_df, "object_key", "left"), "wanted")

    def _fetch(self, lookup_df: DataFrame) -> DataFrame:
        entry_id = self.last_entry_id() + 1
        self._state.write(_ENTRY_ID_COUNTER, b"%d" % entry_id)
        metadata_columns = {
            "entry_id": lit(entry_id),
            "fetched_at": convert_timezone(None, lit("UTC"), localtimestamp()),
        }
        keys_to_fetch_df = lookup_df.filter("forced OR entry_id IS NULL").select(
            "object_key"
        )
        return self._append(
            self.source.fetch(keys_to_fetch_df).withColumns(metadata_columns)
        )

    def _append(self, entries_df: DataFrame) -> DataFrame:
        """Append entries with a unique, time-ordered ``fetch_id`` and return the written rows."""
        fetch_id = f"{time.time_ns():016x}{uuid.uuid4().hex[:8]}"
        batch_df = entries_df.withColumn("fetch_id", lit(fetch_id))
        self.lake.write_table(
            _add_missing_entry_columns(batch_df), self.table, mode="append"
        )
        return self._own_entries().filter(col("fetch_id") == fetch_id)


def get_requested_keys(
    requests_df: DataFrame, key: str, force: bool | Column
) -> DataFrame:
    """Return each distinct ``object_key``, marked ``forced`` if any request forces its refresh."""
    is_forced = bool_or(coalesce(lit(force), lit(False)))
    return requests_df.groupBy(col(key).alias("object_key")).agg(
        is_forced.alias("forced")
    )


def audit_cache_freshness(entries_df: DataFrame, source: ObjectSource) -> DataFrame:
    """Compare each key's latest cache entry with the source, without modifying either.

    Returns ``object_key``, ``entry_id``, ``cached_bytes``, ``bucket_bytes`` and ``freshness``
    (``fresh``, ``stale`` or ``gone``). An object is hashed only if its size matches the cached
    size, and bodies are never shuffled.
    """
    latest_df = latest_per_key(
        _add_missing_entry_columns(entries_df).drop("body"),
        "object_key",
        _VERSION_COLUMNS,
    )
    latest_df = latest_df.selectExpr(
        "object_key",
        "entry_id",
        "size_bytes AS cached_bytes",
        "sha256 AS cached_sha256",
    )
    sizes_df = source.sizes(entries_df.select("object_key")).toDF(
        "object_key", "bucket_bytes"
    )
    comparison_df = materialize(latest_df.join(sizes_df, "object_key", "left"), "audit")
    digests_df = source.digests(
        comparison_df.filter("cached_bytes = bucket_bytes").select("object_key")
    )
    freshness = (
        when(isnull("bucket_bytes"), "gone")
        .when(col("sha256") == col("cached_sha256"), "fresh")
        .otherwise("stale")
    )
    return comparison_df.join(digests_df, "object_key", "left").select(
        "object_key",
        "entry_id",
        freshness.alias("freshness"),
        "cached_bytes",
        "bucket_bytes",
    )


def _add_missing_entry_columns(entries_df: DataFrame) -> DataFrame:
    """Add missing columns to match the cache table schema. Existing columns are not validated."""
    body = col("body")
    derived_columns = {
        "size_bytes": byte_length(body),
        "sha256": sha256_hex(body),
        "fetch_id": lit(""),
    }
    missing_columns = {
        name: column
        for name, column in derived_columns.items()
        if name not in entries_df.columns
    }
    return entries_df.withColumns(missing_columns).select(
        *to_struct_type(_ENTRY_SCHEMA).names
    )


def _get_latest_entry_ids(entries_df: DataFrame) -> DataFrame:
    """Return the latest IDs per key, excluding bodies so a hot key cannot overload one task."""
    return latest_per_key(
        entries_df.select(*_ENTRY_KEY), "object_key", _VERSION_COLUMNS
    )


def _get_max_entry_id(entries_df: DataFrame) -> int:
    return entries_df.agg(F.max("entry_id")).first()[0] or 0
