"""Shared helpers for the corpus operators: document keys, text batching and span handling.

Every operator that compares documents identifies them by the pair of id and text. Rows that match
on both are deduplicated to one output row. Rows that only share an id, null or not, are separate
documents. Documents are ordered by id, with nulls last and ties broken by a hash of the text.
Input columns are passed through, and any with the same name as a result column is overwritten.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    lit,
    row_number,
    struct,
    xxhash64,
)

from lakeops.functions.names import quoted
from lakeops.scratch import materialize
from lakeops.session import default_settings, set_default_conf

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

# Texts are processed in chunks small enough for their arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18

Span = tuple[int, int]


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result to shared scratch storage, with shuffle file cleanup."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    with default_settings(df.sparkSession, cleanup_conf):
        return materialize(df, label)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MB, unless the user has configured a size."""
    set_default_conf(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def release_memory() -> None:
    """Return freed memory to the OS. A reused worker would otherwise stay at its peak usage."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a column name that does not collide with any column of the DataFrame."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for n in count() if (name := f"{prefix}_{n}") not in existing_names
    )


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(quoted(column)).cast("string"), lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a compact, non-null key that identifies a document and sorts in document order."""
    doc_id = col(quoted(id_col))
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        xxhash64(quoted(text_col)).alias("text_hash"),
    )


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the columns ``doc`` (the :func:`document_key`) and ``text``."""
    use_small_batches(docs.sparkSession)
    return docs.select(
        document_key(id_col, text_col).alias("doc"),
        text_or_empty(text_col).alias("text"),
    )


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key. Unlike an aggregation, this adds no overhead for wide rows."""
    rank_col = unique_column_name(df, "_rank")
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    )
    return ranked.filter(col(rank_col) == 1).drop(rank_col)


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once per row, and add or replace one column for each of its fields."""
    temp_col = unique_column_name(df, "_record")
    with_struct = df.withColumn(temp_col, struct_expr)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    id_col: str,
    text_col: str,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Deduplicate documents, left join ``results`` and add the columns from ``build_columns``.

    ``results`` must have at most one row per ``doc``. ``build_columns`` receives that row as a
    struct, which is null for unmatched documents.
    """
    join_key = unique_column_name(docs, "_key")
    result_col = unique_column_name(docs, "_found")
    # Identical key types on both sides let the window and the join share one shuffle.
    key_expr = document_key(id_col, text_col).cast(results.schema["doc"].dataType)
    deduped = deduplicate_by_key(docs.withColumn(join_key, key_expr), join_key)
    result_struct = struct(*(name for name in results.columns if name != "doc"))
    joined = deduped.join(
        results.select(col("doc").alias(join_key), result_struct.alias(result_col)),
        join_key,
        "left",
    )
    return joined.withColumns(dict(build_columns(col(result_col)))).drop(
        join_key, result_col
    )


def chunk_bounds(texts: pa.Array | pa.ChunkedArray) -> Iterator[Span]:
    """Return row ranges that each hold about ``CHUNK_BYTES`` of text, without splitting rows."""
    chunk_ids = np.cumsum(np.asarray(pc.binary_length(texts)) + 16) // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(texts)])


def text_chunks(
    batch: pa.Table | pa.RecordBatch,
) -> Iterator[pa.Table | pa.RecordBatch]:
    """Slice a table or batch at the :func:`chunk_bounds` of its ``text`` column."""
    return (
        batch.slice(start, end - start) for start, end in chunk_bounds(batch["text"])
    )


def collect_spans_per_document(spans: DataFrame) -> DataFrame:
    """Aggregate ``start`` and ``end`` into one sorted ``spans`` array per ``doc``."""
    return spans.groupBy("doc").agg(
        array_sort(collect_list(struct("start", "end"))).alias("spans")
    )


def span_lists(spans: pa.ListArray) -> Iterator[list[Span]]:
    """Convert an Arrow column of span lists to lists of tuples. Nulls become empty lists."""
    pairs = list(
        zip(*(np.asarray(bounds).tolist() for bounds in spans.flatten().flatten()))
    )
    ends = np.cumsum(np.asarray(pc.list_value_length(spans).fill_null(0))).tolist()
    return (pairs[start:end] for start, end in zip([0, *ends], ends))


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    merged: list[Span] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def outside(sequence: Sequence, spans: list[Span]) -> list[Sequence]:
    """Return the slices of a sequence before, between and after the given spans."""
    bounds = [0, *(bound for span in spans for bound in span), len(sequence)]
    return [sequence[start:end] for start, end in zip(bounds[0::2], bounds[1::2])]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]
