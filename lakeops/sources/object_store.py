"""Bulk object storage operations that take a DataFrame of keys and return a DataFrame."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, islice
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from lakeops.functions.content import sha256_hex, byte_length
from lakeops.operators.joins import skew_safe_lookup
from lakeops.scratch import materialize, new_folder
from lakeops.session import Schema, to_struct_type, create_literal_df, parallelism
from lakeops.sources.files import Entry, FileTree
from lakeops.sources.lakehouse import Lakehouse, Name
from lakeops.sources.storage_calls import (
    STORAGE_ERRORS,
    call_per_row,
    format_error,
    map_concurrently,
)

INVENTORY_SCHEMA = "object_key string, size_bytes bigint, modified_at timestamp_ntz"

# Remote storage calls are I/O-bound, so each task runs several concurrently.
_REMOTE_THREADS = 16

# Maximum number of discovered subfolders a task lists before deferring the rest to the next pass.
# The first pass runs as a single task, so its limit is lower.
_FIRST_PASS_FOLDERS = 64
_LATER_PASS_FOLDERS = 1024

# Use a single flat listing for object store folders estimated to hold at most this many objects.
_FLAT_LISTING_OBJECTS = 200_000

_ENTRIES_PER_BATCH = 10_000

# Broadcast up to this many keys, so that only the matching objects need to be hashed.
_MAX_BROADCAST_KEYS = 100_000


class ObjectSource(Protocol):
    """Interface for reading objects in bulk.

    ``keys`` is a single-column DataFrame that may contain duplicates and nulls. Results have one
    row per distinct key that exists.
    """

    def list(self, prefix: str = "") -> DataFrame:
        """Return ``object_key``, ``size_bytes`` and ``modified_at`` for keys matching a prefix."""

    def sizes(self, keys: DataFrame) -> DataFrame:
        """Return ``object_key`` and ``size_bytes`` without reading object content."""

    def digests(self, keys: DataFrame) -> DataFrame:
        """Return ``object_key``, ``size_bytes`` and ``sha256`` without shuffling object content."""

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return ``object_key`` and ``body``."""


class ObjectStore(ObjectSource):
    """Files under a URI accessible to every executor, such as a bucket, volume or shared disk.

    Storage calls are distributed across ``tasks`` Spark tasks (by default one per cluster core),
    each making up to ``threads`` concurrent calls. Use ``files`` for single-key operations.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | os.PathLike | FileTree,
        *,
        tasks: int | None = None,
        threads: int | None = None,
    ) -> None:
        self.spark = spark
        self.files = root if isinstance(root, FileTree) else FileTree(root)
        self.tasks = tasks
        self.threads = threads or (
            1 if self.files.scheme == "file" else _REMOTE_THREADS
        )

    @classmethod
    def sandbox(cls, spark: SparkSession) -> ObjectStore:
        """Create an empty store in the shared scratch directory."""
        return cls(spark, new_folder(spark, "store"))

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition rows evenly. Key lists are small, so Spark would otherwise use one task."""
        return rows.repartition(self.tasks or parallelism(self.spark))

    def call(
        self,
        rows: DataFrame,
        call: Callable[..., tuple],
        input_cols: Sequence[str],
        result_schema: Schema,
    ) -> DataFrame:
        """Run :func:`call_per_row` with this store's parallelism."""
        return call_per_row(
            self.spread(rows), call, input_cols, result_schema, self.threads
        )

    def list(self, prefix: str = "") -> DataFrame:
        """Recursively list keys matching a literal prefix, including hidden and empty objects.

        Listing runs in passes. A task that reaches its folder limit defers the remaining folders
        to the next pass, which redistributes them so that a large subtree does not cause skew. On
        object stores, smaller subtrees use a flat listing instead of one call per folder.
        """
        start_folder = prefix[: prefix.rfind("/") + 1]
        start_df = create_literal_df(self.spark, [(start_folder,)], "object_key string")
        is_folder = col("size_bytes").isNull()
        passes = [self._walk(start_df, prefix, _FIRST_PASS_FOLDERS)]
        while not (pending_df := passes[-1].where(is_folder)).isEmpty():
            passes.append(
                self._walk(self.spread(pending_df), prefix, _LATER_PASS_FOLDERS)
            )
        return reduce(DataFrame.union, passes).where(~is_folder)

    def sizes(self, keys: DataFrame) -> DataFrame:
        files = self.files
        return self._ask(keys, lambda key: (files.size(key),), "size_bytes bigint")

    def folders_exist(self, requests: DataFrame, key: str = "object_key") -> DataFrame:
        """Add a ``found`` column indicating whether any object exists under each row's folder.

        The store is checked once per distinct folder, so no inventory is needed.
        """
        files = self.files

        def has_objects(folder: str) -> bool:
            if files.is_object_store:
                return files.is_folder(folder)
            return any(
                e.key[-1] != "/" or has_objects(e.key) for e in files.children(folder)
            )

        def check_folder(folder: str) -> tuple:
            return (has_objects(folder.removesuffix("/") + "/"),)

        lookup_df = self._ask(requests.select(key), check_folder, "found boolean").toDF(
            key, "found"
        )
        return skew_safe_lookup(requests, lookup_df, key).fillna(False, "found")

    def digests(self, keys: DataFrame) -> DataFrame:
        files = self.files

        def compute_digest(key: str) -> tuple:
            size = files.size(key)
            return size, None if size is None else files.sha256(key)

        return self._ask(keys, compute_digest, "size_bytes bigint, sha256 string")

    def fetch(self, keys: DataFrame) -> DataFrame:
        files = self.files
        return self._ask(keys, lambda key: (files.read(key),), "body binary")

    def put(
        self,
        rows: DataFrame,
        key: str = "object_key",
        body: str = "body",
        *,
        spread: bool = True,
    ) -> DataFrame:
        """Write each row's body to its key, overwriting existing objects. Text is UTF-8 encoded.

        Writes run eagerly. Returns the input rows without the body, plus ``success`` and
        ``error_text``. A null body, unsafe key or storage error fails only the affected row.

        Rows are repartitioned first by default, since request overhead dominates for small bodies.
        For large bodies, set ``spread=False`` so each task writes its own rows without a shuffle.
        """
        files = self.files

        def write_object(key: str, content: bytes | None) -> tuple:
            if content is None:
                return False, "the body is null"
            try:
                files.write(key, content)
            except STORAGE_ERRORS as error:
                return False, format_error(error)
            return True, None

        rows = (self.spread(rows) if spread else rows).withColumn(
            body, col(body).cast("binary")
        )
        result_schema = "success boolean, error_text string"
        result_df = call_per_row(
            rows,
            write_object,
            [key, body],
            result_schema,
            self.threads,
            consumed=[body],
        )
        return materialize(result_df, "put")

    def _ask(
        self, keys: DataFrame, call: Callable[[str], tuple], result_schema: str
    ) -> DataFrame:
        result_df = self.call(_distinct_keys(keys), call, ["object_key"], result_schema)
        return result_df.where(col(result_df.columns[-1]).isNotNull())

    def _walk(
        self, folders_df: DataFrame, prefix: str, folder_budget: int
    ) -> DataFrame:
        files, threads = self.files, self.threads
        schema = to_arrow_schema(to_struct_type(INVENTORY_SCHEMA))

        def walk_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                folders = batch.column("object_key").to_pylist()
                entries = _walk_folders(files, folders, prefix, folder_budget, threads)
                while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
                    yield pa.record_batch(list(zip(*chunk)), schema=schema)

        listing_df = folders_df.select("object_key").mapInArrow(
            walk_partition, INVENTORY_SCHEMA
        )
        return materialize(listing_df, "listing")


class ObjectTable(ObjectSource):
    """Objects packed into a table of ``object_key``, ``size_bytes``, ``modified_at`` and ``body``.

    This is much faster to read than millions of small files. Build it with :func:`pack_objects`.
    """

    def __init__(self, objects_df: DataFrame) -> None:
        self.objects = objects_df

    def list(self, prefix: str = "") -> DataFrame:
        inventory = self.objects.select(*to_struct_type(INVENTORY_SCHEMA).names)
        return (
            inventory.where(col("object_key").startswith(prefix))
            if prefix
            else inventory
        )

    def sizes(self, keys: DataFrame) -> DataFrame:
        return self._ask(keys, col("size_bytes"))

    def digests(self, keys: DataFrame) -> DataFrame:
        """Return the size and SHA-256 digest of each requested object.

        With too many keys to broadcast, hash all objects before the join to avoid shuffling bodies.
        """
        columns = col("size_bytes"), sha256_hex(col("body")).alias("sha256")
        keys_df = _distinct_keys(keys)
        if keys_df.count() > _MAX_BROADCAST_KEYS:
            return self._ask(keys, *columns)
        return self.objects.join(broadcast(keys_df), "object_key").select(
            "object_key", *columns
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Fetch object bodies, pushing the key range down to the scan to skip files outside it."""
        key = col("object_key")
        min_key, max_key = keys.toDF("object_key").agg(F.min(key), F.max(key)).first()
        pruned_table = ObjectTable(self.objects.where(key.between(min_key, max_key)))
        return pruned_table._ask(keys, col("body"))

    def _ask(self, keys: DataFrame, *columns: Column) -> DataFrame:
        return self.objects.select("object_key", *columns).join(
            _distinct_keys(keys), "object_key"
        )


def fingerprint_objects(df: DataFrame) -> DataFrame:
    """Replace ``body`` with its ``size_bytes`` and ``sha256``."""
    body = col("body")
    return df.withColumns(
        {"size_bytes": byte_length(body), "sha256": sha256_hex(body)}
    ).drop(body)


def read_objects(
    rows: DataFrame,
    source: ObjectSource,
    key: str = "object_key",
    *,
    extract: Callable[[DataFrame], DataFrame] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Add ``found`` and ``body`` columns for each row's object key, without using a cache.

    Each distinct key is read once. ``extract`` optionally transforms the DataFrame of keys and
    bodies into derived columns, so large bodies are not duplicated across rows. With ``strict``,
    a missing object raises ``FileNotFoundError``.
    """
    objects_df = source.fetch(rows.select(key))
    # Spark estimates the fetched size from the keys alone, so prevent it from broadcasting bodies.
    values_df = (
        materialize(extract(objects_df), "objects")
        if extract
        else objects_df.hint("merge")
    )
    lookup_df = values_df.withColumnRenamed("object_key", key).withColumn(
        "found", lit(True)
    )
    result_df = skew_safe_lookup(rows, lookup_df, key).withColumn(
        "found", col("found").isNotNull()
    )
    if strict:
        raise_on_missing_keys(result_df.where(~col("found")).select(key))
    return result_df


def raise_on_missing_keys(keys: DataFrame) -> None:
    """Raise ``FileNotFoundError`` if the single-column DataFrame of missing keys is not empty."""
    if missing := keys.first():
        raise FileNotFoundError(f"there is no object {missing[0]!r}")


def with_digests(
    rows: DataFrame, source: ObjectSource, key: str = "object_key"
) -> DataFrame:
    """Add ``size_bytes`` and ``sha256`` for each row's object, or nulls if it is missing."""
    return skew_safe_lookup(
        rows, source.digests(rows.select(key)).withColumnRenamed("object_key", key), key
    )


def pack_objects(store: ObjectStore, prefix: str = "") -> DataFrame:
    """Return the inventory under a prefix with each ``body``, sorted by key and ready to write."""
    files = store.files

    def read_body(key: str) -> tuple:
        return (files.read(key),)

    n_tasks = store.tasks or parallelism(store.spark)
    partitioned_df = store.list(prefix).repartitionByRange(n_tasks, "object_key")
    sorted_df = partitioned_df.sortWithinPartitions("object_key")
    objects_df = call_per_row(
        sorted_df, read_body, ["object_key"], "body binary", store.threads
    )
    body = col("body")
    return objects_df.where(body.isNotNull()).withColumn(
        "size_bytes", byte_length(body)
    )


def load_objects(
    lake: Lakehouse, store: ObjectStore, prefix: str, table: Name
) -> DataFrame:
    """Overwrite a table with the packed objects under a prefix, and return it."""
    lake.write_table(pack_objects(store, prefix), table)
    return lake.read_table(table)


def _distinct_keys(keys: DataFrame) -> DataFrame:
    return keys.toDF("object_key").where(col("object_key").isNotNull()).distinct()


def _walk_folders(
    files: FileTree, folders: list[str], prefix: str, folder_budget: int, threads: int
) -> Iterator[Entry]:
    """Yield files in ``folders`` and up to ``folder_budget`` subfolders, plus unvisited folders."""

    def list_folder(folder: str) -> Iterable[Entry]:
        children = files.children(folder)
        if (
            files.is_object_store
            and folder.startswith(prefix)
            and _subfolders(children)
        ):
            if (
                _estimate_object_count(files, children, n_probes=3)
                <= _FLAT_LISTING_OBJECTS
            ):
                return files.descendants(folder)
        return children

    while folders:
        level, folders = folders, []
        for entry in chain.from_iterable(
            map_concurrently(list_folder, zip(level), threads)
        ):
            if not entry.key.startswith(prefix):
                continue
            if entry.key.endswith("/") and folder_budget:
                folders.append(entry.key)
                folder_budget -= 1
            else:
                yield entry


def _estimate_object_count(
    files: FileTree, children: list[Entry], n_probes: int = 1
) -> float:
    """Estimate object count recursively, assuming each subfolder matches the largest sampled."""
    subdirs = _subfolders(children)
    sample = {
        subdirs[(2 * n + 1) * len(subdirs) // (2 * n_probes)]
        for n in range(n_probes)
        if subdirs
    }
    counts = [
        _estimate_object_count(files, files.children(folder)) for folder in sample
    ]
    return len(children) + len(subdirs) * max(counts, default=0)


def _subfolders(children: list[Entry]) -> list[str]:
    return [entry.key for entry in children if entry.key.endswith("/")]
