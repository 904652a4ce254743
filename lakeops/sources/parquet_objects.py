"""Read and write DataFrames as Parquet objects in an object store."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, regexp_extract
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeops.functions.keys import (
    escape_wildcards,
    folder_prefix,
    is_hidden,
    uri_to_key,
    strip_prefix,
)
from lakeops.functions.names import quoted
from lakeops.operators.batches import check_batch_size, process_batches
from lakeops.operators.joins import skew_safe_lookup
from lakeops.scratch import materialize
from lakeops.session import (
    Schema,
    to_spark_df,
    to_struct_type,
    create_literal_df,
    clone_session,
)
from lakeops.sources import columnar
from lakeops.sources.files import WITHOUT_CHECKSUM_FILES, FileTree
from lakeops.sources.lakehouse import Lakehouse, Name
from lakeops.sources.object_store import ObjectStore
from lakeops.sources.storage_calls import format_error

log = logging.getLogger(__name__)

# Matches the output of a complete or partial Spark write, including any checksum files.
_EXPORT_FILE = re.compile(r"/\.?(part-[^/]*\.parquet|_SUCCESS|_temporary/)(\.crc)?\Z")


class ParquetReadResult(NamedTuple):
    """The rows read from a set of Parquet objects, and the objects that could not be read."""

    rows: DataFrame
    unreadable: DataFrame


def export_parquet(data: Any, store: ObjectStore, key: str) -> bool:
    """Write Spark, pandas or Arrow data as Parquet and return whether the write succeeded.

    Tasks write in parallel, so the key becomes a folder of part files. An existing object or export
    is overwritten only after the new rows are materialized, so the query may read from it and a
    failed query leaves it intact. A folder that contains any other files is rejected.
    """
    files = store.files
    df = to_spark_df(store.spark, data)
    location = files.uri(key)
    if not all(_EXPORT_FILE.search(entry.key) for entry in files.children(key + "/")):
        log.error("the export to %s would replace a folder of other objects", location)
        return False
    try:
        if files.is_folder(key) or files.exists(key):
            df = materialize(df, "export")
        df.write.mode("overwrite").parquet(location)
    except (PySparkException, Py4JJavaError):
        log.exception("the export to %s failed", location)
        return False
    return True


def read_parquet(store: ObjectStore, key: str) -> DataFrame:
    """Read a single Parquet object or export folder, inferring its schema."""
    return store.spark.read.parquet(store.files.pattern(key))


def read_parquet_objects(
    store: ObjectStore, prefix: str, schema: Schema
) -> ParquetReadResult:
    """Read every ``.parquet`` object under a prefix, regardless of its name or schema.

    ``rows`` has ``object_key`` and the columns of ``schema``, matched by name and null where
    missing. An object that cannot be read completely contributes no rows and is listed in
    ``unreadable`` with its ``object_key`` and ``error_text``. Storage errors fail the job.

    ``rows`` uses Spark's native reader. A validation scan first finds the objects Spark cannot read
    completely (hidden names, mismatched types or corrupt data). Only those fall back to Arrow.
    """
    files = store.files
    spark_schema = to_struct_type(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def detect_row_count_mismatch(key: str, n_rows: int | None) -> tuple:
        return (columnar.read_footer_row_count(files, key, "parquet") != (n_rows or 0),)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key in (
            key for batch in batches for key in batch["object_key"].to_pylist()
        ):
            yield from _read_with_arrow(files, key, arrow_schema)

    keys_df = (
        store.list(prefix)
        .select("object_key")
        .where(col("object_key").endswith(".parquet"))
    )
    grouped_scan = _scan_parquet(store, prefix, spark_schema, lenient=True).groupBy(
        "object_key"
    )
    # Count every column to force Spark to decode it. No column count can exceed the row count.
    n_rows = greatest(count("*"), *(count(quoted(name)) for name in spark_schema.names))
    counts_df = grouped_scan.agg(n_rows.alias("n_rows"))
    all_counts_df = counts_df.join(keys_df, "object_key", "right")
    checked_df = store.call(
        all_counts_df,
        detect_row_count_mismatch,
        ["object_key", "n_rows"],
        "is_short boolean",
    )
    fallback_keys_df = materialize(
        checked_df.where("is_short").select("object_key"), "odd-objects"
    )

    output_schema = StructType(
        to_struct_type("object_key string, _error string").fields + spark_schema.fields
    )
    fallback_df = materialize(
        store.spread(fallback_keys_df).mapInArrow(read_partition, output_schema),
        "parquet",
    )
    unreadable_df = fallback_df.selectExpr(
        "object_key", "_error AS error_text"
    ).dropna()
    recovered_df = skew_safe_lookup(
        fallback_df.drop("_error"), unreadable_df, "object_key", "left_anti"
    )
    # Safe to collect: the driver already holds the file listing. Spark prunes these files unopened.
    skipped_keys = [
        key
        for (key,) in fallback_keys_df.where(~is_hidden(col("object_key"))).collect()
    ]
    scanned_df = _scan_parquet(store, prefix, spark_schema, lenient=False)
    valid_df = scanned_df.where(~col("object_key").isin(skipped_keys))
    return ParquetReadResult(valid_df.union(recovered_df), unreadable_df)


def _scan_parquet(
    store: ObjectStore, prefix: str, schema: StructType, lenient: bool
) -> DataFrame:
    """Scan the non-hidden Parquet objects under a prefix with Spark's native reader."""
    spark = clone_session(store.spark, columnar.CASE_SENSITIVE_CONF)
    folder = prefix.rpartition("/")[0]
    if not next(iter(store.files.children(folder_prefix(folder))), None):
        return create_literal_df(
            spark, [], StructType([*to_struct_type("object_key string"), *schema])
        )
    reader = spark.read.options(ignoreCorruptFiles=lenient, **WITHOUT_CHECKSUM_FILES)
    reader = reader.schema(schema)
    location = escape_wildcards(f"{store.files.root}/{folder}")
    df = reader.parquet(location, recursiveFileLookup=True, pathGlobFilter="*.parquet")
    key = uri_to_key(col("_metadata.file_path"), store.files.path)
    return df.where(key.startswith(prefix) & ~is_hidden(key)).select(
        key.alias("object_key"), "*"
    )


def load_parquet_objects(
    lake: Lakehouse, store: ObjectStore, prefix: str, schema: Schema, table: Name
) -> DataFrame:
    """Overwrite a table with the rows from :func:`read_parquet_objects` and return it.

    Objects that could not be read are listed in ``<table>__unreadable``.
    """
    result = read_parquet_objects(store, prefix, schema)
    lake.write_table(result.rows, table)
    lake.write_table(result.unreadable, lake.resolve(table).with_suffix("__unreadable"))
    return lake.read_table(table)


def export_batches(
    sorted_df: DataFrame,
    store: ObjectStore,
    folder: str,
    batch_size: int,
    *,
    stop_after: int | None = None,
) -> DataFrame:
    """Write a sorted DataFrame to ``<folder>/<batch_id>.parquet`` in batches of ``batch_size``.

    Writes are atomic, so any existing object is complete and a rerun with the same rows and order
    writes only the missing batches. ``stop_after`` limits the number of objects written per call.
    Returns ``object_key``, ``batch_id`` and ``n_rows`` for each object written.
    """
    check_batch_size(batch_size)
    files, prefix = store.files, folder_prefix(folder)

    def write_batch(batch_id: int, batch: pa.Table) -> pa.Table:
        key = f"{prefix}{batch_id}.parquet"
        buffer = pa.BufferOutputStream()
        pq.write_table(batch, buffer)
        files.write(key, buffer.getvalue().to_pybytes())
        return pa.table(
            {"object_key": [key], "batch_id": [batch_id], "n_rows": [batch.num_rows]}
        )

    written_df = process_batches(
        sorted_df,
        write_batch,
        "object_key string, batch_id bigint, n_rows bigint",
        batch_size,
        as_arrow=True,
        finished=store.list(prefix).select(_batch_id(prefix)),
        stop_after=stop_after,
    )
    return materialize(written_df, "exported")


def read_batches(store: ObjectStore, folder: str, schema: Schema) -> DataFrame:
    """Read the output of :func:`export_batches`, adding ``object_key`` and ``batch_id``."""
    prefix = folder_prefix(folder)
    result = read_parquet_objects(store, prefix, schema)
    if failure := result.unreadable.first():
        raise OSError(f"{failure.object_key} cannot be read: {failure.error_text}")
    return result.rows.withColumn("batch_id", _batch_id(prefix))


def _batch_id(prefix: str) -> Column:
    relative_key = strip_prefix(col("object_key"), prefix)
    return regexp_extract(relative_key, r"\A(0|[1-9]\d*)\.parquet\z", 1).try_cast(
        "bigint"
    )


def _read_with_arrow(
    files: FileTree, key: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield an object's record batches, ending with one error row if decoding or casting fails."""

    def build_batch(
        arrays: dict[str, pa.Array], n_rows: int, error: str | None
    ) -> pa.RecordBatch:
        metadata = [
            pa.repeat(pa.scalar(text, pa.string()), n_rows) for text in (key, error)
        ]
        values = [
            arrays.get(field.name, pa.nulls(n_rows)).cast(field.type)
            for field in schema
        ]
        return pa.record_batch(
            metadata + values, names=["object_key", "_error", *schema.names]
        )

    try:
        for batch in columnar.read_record_batches(files, key, "parquet", schema.names):
            yield build_batch(
                dict(zip(batch.schema.names, batch.columns)), batch.num_rows, None
            )
    except (
        columnar.CorruptFileError,
        pa.ArrowInvalid,
        pa.ArrowNotImplementedError,
    ) as error:
        yield build_batch({}, 1, format_error(error))
