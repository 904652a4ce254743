"""Bulk file transfers between object stores, with one outcome row per request.

Every transfer has two materialized steps: inspect the sources and targets, then copy. Outcomes are
based on the first step, so a task retried after an executor loss copies the same bytes again and
does not mistake its own earlier output for a pre-existing file. File contents are streamed directly
between stores in chunks and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from lakeops.functions.keys import folder_prefix, is_safe_key, strip_prefix
from lakeops.operators.joins import latest_per_key, skew_safe_lookup
from lakeops.scratch import materialize
from lakeops.sources.object_store import ObjectStore
from lakeops.sources.storage_calls import STORAGE_ERRORS, format_error

_UPLOAD_COLUMNS = {
    "source_key": "local_path",
    "target_key": "object_key",
    "order_by": "upload_id",
}


def copy_objects(
    requests_df: DataFrame,
    source: ObjectStore,
    target: ObjectStore,
    *,
    source_key: str = "source_key",
    target_key: str = "target_key",
    order_by: str,
    overwrite: bool | Column = False,
) -> DataFrame:
    """Copy files as if the requests ran sequentially, ordered by the unique column ``order_by``.

    Adds ``outcome``, set to the first match among ``unsafe`` (unsafe target key), ``missing`` (no
    source file), ``exists`` (the target already existed or an earlier request created it, and
    ``overwrite`` is false or null) and ``copied``, or to ``failed`` on a storage error. Also adds
    ``size_bytes`` for copied files and ``error_text`` for all other outcomes.

    When several requests copy to one target, only the final write is executed; the other sources
    are only opened to check that they are readable. If the selected source fails mid-read, its
    requests fail and the next candidate is copied.
    """
    pairs_df = requests_df.withColumns(
        {
            "_from": col(source_key),
            "_to": col(target_key),
            "_overwrite": coalesce(lit(overwrite), lit(False)),
        }
    )
    validated_df = _validate_transfers(pairs_df, source, target)
    order = col(order_by)
    can_overwrite = col("_overwrite")
    target_exists = col("_taken")

    def copy_final_sources(candidates_df: DataFrame) -> DataFrame:
        last_overwrite_source = max_by("_from", when(can_overwrite, order))
        first_create_source = min_by("_from", when(~target_exists, order))
        final_source = coalesce(last_overwrite_source, first_create_source)
        per_target = candidates_df.filter("outcome IS NULL").groupBy("_to")
        per_target = per_target.agg(
            final_source.alias("_from"), F.min(order).alias("_first")
        )
        return _execute_transfers(
            per_target.filter("_from IS NOT NULL"), source, target
        )

    transfers_df = copy_final_sources(validated_df)
    while not (failed_df := transfers_df.filter("_source_failed")).isEmpty():
        flagged_df = skew_safe_lookup(
            validated_df, failed_df.select("_from", "_to", "_error"), ["_from", "_to"]
        )
        failure_columns = {
            "outcome": when(isnull("_error"), col("outcome")).otherwise("failed"),
            "error_text": coalesce("_error", "error_text"),
        }
        validated_df = materialize(
            flagged_df.withColumns(failure_columns).drop("_error"), "inspected"
        )
        retried_df = copy_final_sources(
            skew_safe_lookup(validated_df, failed_df.select("_to"), "_to", "left_semi")
        )
        transfers_df = materialize(
            transfers_df.filter("NOT _source_failed").union(retried_df), "sent"
        )
    transfers_df = transfers_df.drop("_from")

    has_conflict = ~can_overwrite & (target_exists | (order != col("_first")))
    outcome = (
        when(has_conflict, "exists")
        .when(col("_error").isNull(), "copied")
        .otherwise("failed")
    )
    error_text = when(has_conflict, "the target exists").otherwise(col("_error"))
    return (
        skew_safe_lookup(validated_df, transfers_df, "_to")
        .withColumn("outcome", coalesce("outcome", outcome))
        .select(
            *requests_df.columns,
            "outcome",
            when(col("outcome") == "copied", col("size_bytes")).alias("size_bytes"),
            coalesce("error_text", error_text).alias("error_text"),
        )
    )


def upload_files(
    tasks_df: DataFrame, local_store: ObjectStore, bucket: ObjectStore
) -> DataFrame:
    """Upload each ``local_path`` to its ``object_key`` in ``upload_id`` order, with overwrite.

    Adds ``success`` to the columns returned by :func:`copy_objects`.
    """
    outcomes_df = copy_objects(
        tasks_df, local_store, bucket, overwrite=True, **_UPLOAD_COLUMNS
    )
    return outcomes_df.withColumn("success", col("outcome") == "copied")


def upload_to_volume(
    tasks_df: DataFrame, local_store: ObjectStore, volume: ObjectStore
) -> DataFrame:
    """Like :func:`upload_files`, but keep existing files unless a task sets ``allow_overwrite``."""
    overwrite = (
        col("allow_overwrite") if "allow_overwrite" in tasks_df.columns else False
    )
    return copy_objects(
        tasks_df, local_store, volume, overwrite=overwrite, **_UPLOAD_COLUMNS
    )


def resume_upload(
    tasks_df: DataFrame,
    local_store: ObjectStore,
    bucket: ObjectStore,
    *,
    stop_after: int | None = None,
) -> DataFrame:
    """Resume an interrupted upload, given the same task list as :func:`upload_files`.

    Progress is inferred from the bucket: an object that already matches the source of its latest
    valid task is skipped. Each task's ``outcome`` is ``unsafe`` or ``missing`` if it is invalid,
    ``superseded`` if a later task replaces it, or otherwise an outcome of :func:`sync_objects`.
    """
    pairs_df = tasks_df.withColumns(
        {"_from": col("local_path"), "_to": col("object_key"), "_overwrite": lit(True)}
    )
    validated_df = _validate_transfers(pairs_df, local_store, bucket)
    valid_tasks_df = validated_df.filter(col("outcome").isNull()).select(
        "upload_id", col("_from").alias("source_key"), col("_to").alias("target_key")
    )
    latest_tasks_df = latest_per_key(valid_tasks_df, "target_key", "upload_id")
    synced_df = sync_objects(
        latest_tasks_df, local_store, bucket, stop_after=stop_after
    ).select(
        "upload_id", struct("outcome", "bytes_sent", "error_text").alias("_synced")
    )
    return validated_df.join(synced_df, "upload_id", "left").select(
        *tasks_df.columns,
        coalesce("outcome", "_synced.outcome", lit("superseded")).alias("outcome"),
        coalesce("_synced.bytes_sent", lit(0)).alias("bytes_sent"),
        coalesce("error_text", "_synced.error_text").alias("error_text"),
    )


def download_objects(
    keys_df: DataFrame,
    bucket: ObjectStore,
    folder: ObjectStore,
    *,
    overwrite: bool = True,
) -> DataFrame:
    """Download each distinct key in a single-column DataFrame to the same path under a folder.

    Outcomes match :func:`copy_objects`, with ``downloaded`` in place of ``copied``.
    Without ``overwrite``, the folder acts as a file cache: existing files are not downloaded again.
    """
    requests_df = (
        keys_df.toDF("object_key").filter(col("object_key").isNotNull()).distinct()
    )
    column_mapping = dict.fromkeys(
        ("source_key", "target_key", "order_by"), "object_key"
    )
    outcomes_df = copy_objects(
        requests_df, bucket, folder, overwrite=overwrite, **column_mapping
    )
    return outcomes_df.replace("copied", "downloaded", "outcome")


def copy_folder(
    source: ObjectStore,
    source_folder: str,
    target: ObjectStore,
    target_folder: str,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Recursively copy a folder's files, preserving relative paths; see :func:`copy_objects`."""
    pairs_df = _list_copy_pairs(source, source_folder, target_folder)
    return copy_objects(
        pairs_df, source, target, order_by="source_key", overwrite=overwrite
    )


def sync_folder(
    source: ObjectStore, source_folder: str, target: ObjectStore, target_folder: str
) -> DataFrame:
    """Copy a folder's new and changed files without deleting any; see :func:`sync_objects`."""
    return sync_objects(
        _list_copy_pairs(source, source_folder, target_folder), source, target
    )


def sync_objects(
    pairs_df: DataFrame,
    source: ObjectStore,
    target: ObjectStore,
    *,
    stop_after: int | None = None,
) -> DataFrame:
    """Sync each unique ``target_key`` from its ``source_key``, copying only new or changed files.

    Files are compared by content, not modification time, and hashed only when sizes match. Adds
    ``outcome`` (``added``, ``replaced``, ``unchanged`` or ``failed``), ``bytes_sent`` and
    ``error_text``. ``stop_after`` limits the number of files transferred, for a trial run or to fit
    a time window; the remaining transfers are reported as ``pending``.
    """
    source_files = source.files
    target_files = target.files

    def compare_files(source_key: str, target_key: str) -> tuple:
        try:
            source_size = source_files.size(source_key)
            target_size = target_files.size(target_key)
            if target_size is None:
                return "added", source_size, None
            if source_size != target_size:
                return "replaced", source_size, None
            checksums_match = source_files.sha256(source_key) == target_files.sha256(
                target_key
            )
            return "unchanged" if checksums_match else "replaced", source_size, None
        except STORAGE_ERRORS as error:
            return "failed", None, format_error(error)

    requests_df = pairs_df.withColumns(
        {"_from": col("source_key"), "_to": col("target_key")}
    )
    result_schema = "outcome string, _size bigint, error_text string"
    compared_df = _get_higher_latency_store(source, target).call(
        requests_df, compare_files, ["_from", "_to"], result_schema
    )
    compared_df = materialize(compared_df, "compared")
    needs_copy = col("outcome").isin("added", "replaced")
    pending_df = compared_df.filter(needs_copy).select("_from", "_to")
    transfers_df = _execute_transfers(
        pending_df if stop_after is None else pending_df.limit(stop_after),
        source,
        target,
    )
    succeeded = col("_arrived")
    outcome = when(needs_copy & succeeded.isNull(), "pending").when(
        ~succeeded, "failed"
    )
    status_df = transfers_df.select(
        "_to", "_error", col("_error").isNull().alias("_arrived")
    )
    return compared_df.join(status_df, "_to", "left").select(
        *pairs_df.columns,
        coalesce(outcome, "outcome").alias("outcome"),
        when(succeeded, col("_size")).otherwise(0).alias("bytes_sent"),
        coalesce("error_text", "_error").alias("error_text"),
    )


def _list_copy_pairs(
    source: ObjectStore, source_folder: str, target_folder: str
) -> DataFrame:
    prefix = folder_prefix(source_folder)
    key = col("object_key")
    target_key = concat(lit(folder_prefix(target_folder)), strip_prefix(key, prefix))
    return source.list(prefix).select(
        key.alias("source_key"), target_key.alias("target_key")
    )


def _get_higher_latency_store(source: ObjectStore, target: ObjectStore) -> ObjectStore:
    """Return the higher-latency store (the one with more threads), which sets the concurrency."""
    return max(source, target, key=lambda store: store.threads)


def _validate_transfers(
    pairs_df: DataFrame, source: ObjectStore, target: ObjectStore
) -> DataFrame:
    """Look up source sizes, detect conflicting targets and set ``outcome`` for invalid requests."""
    source_files = source.files
    target_files = target.files

    def inspect_files(
        source_key: str | None, target_key: str | None, overwrite: bool
    ) -> tuple:
        try:
            has_conflict = (
                not overwrite and target_files.remembered_size(target_key) is not None
            )
            return source_files.remembered_readable_size(source_key), has_conflict, None
        except STORAGE_ERRORS as error:
            return None, None, format_error(error)

    result_schema = "size_bytes bigint, _taken boolean, error_text string"
    inspected_df = _get_higher_latency_store(source, target).call(
        pairs_df, inspect_files, ["_from", "_to", "_overwrite"], result_schema
    )
    is_unsafe = ~is_safe_key(col("_to"))
    error = col("error_text")
    is_missing = error.isNull() & col("size_bytes").isNull()
    outcome = (
        when(is_unsafe, "unsafe")
        .when(is_missing, "missing")
        .when(error.isNotNull(), "failed")
    )
    validation_error = when(is_unsafe, "the target key is unsafe").when(
        is_missing, "there is no such source file"
    )
    outcome_columns = {
        "outcome": outcome,
        "error_text": validation_error.otherwise(error),
    }
    return materialize(inspected_df.withColumns(outcome_columns), "inspected")


def _execute_transfers(
    pairs_df: DataFrame, source: ObjectStore, target: ObjectStore
) -> DataFrame:
    source_files = source.files
    target_files = target.files

    def copy_file(source_key: str, target_key: str) -> tuple:
        source_errors = []

        def read_chunks() -> Iterator[bytes]:
            try:
                yield from source_files.chunks(source_key)
            except STORAGE_ERRORS as error:
                source_errors.append(error)
                raise

        try:
            target_files.write(target_key, read_chunks())
        except STORAGE_ERRORS as error:
            return format_error(error), bool(source_errors)
        return None, False

    result_schema = "_error string, _source_failed boolean"
    transfers_df = _get_higher_latency_store(source, target).call(
        pairs_df, copy_file, ["_from", "_to"], result_schema
    )
    return materialize(transfers_df, "sent")
