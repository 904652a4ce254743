"""Process large DataFrames in batches, running the caller's function across the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema

from lakeops.scratch import checkpoint
from lakeops.session import Schema, to_struct_type, create_literal_df

# pandas batches use Arrow-backed columns, so nullable 64-bit integers don't lose precision.
Batch = pd.DataFrame | pa.Table

# Above this many finished batch ids, use a shuffle join, which requires regrouping every batch.
_MAX_BROADCAST_IDS = 2_000_000


def check_batch_size(batch_size: int) -> None:
    """Fail fast with ``ValueError`` if the batch size is less than 1."""
    if batch_size < 1:
        raise ValueError(f"the batch size must be at least 1, not {batch_size}")


def number_rows(sorted_df: DataFrame, column: str = "row_no") -> DataFrame:
    """Add a zero-based row number that follows the DataFrame's existing order.

    An unpartitioned window would move all rows to one task. Instead, this relies on the sort's
    range partitioning: each partition counts its own rows, and only those totals are collected.
    """
    return _number_rows_by_partition(sorted_df, column)[0]


def _number_rows_by_partition(
    sorted_df: DataFrame, column: str
) -> tuple[DataFrame, list[int]]:
    """Return the numbered rows, partitioning preserved, and each partition's first row number."""
    position_cols = {
        "_slice": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    checkpointed = checkpoint(sorted_df.withColumns(position_cols))
    partition_stats = checkpointed.groupBy("_slice").agg(F.min("_position"), count("*"))
    partitions = sorted(partition_stats.collect())
    starts = list(accumulate((size for _, _, size in partitions), initial=0))[:-1]
    offsets = create_literal_df(
        sorted_df.sparkSession,
        [
            (partition_id, start - min_pos)
            for (partition_id, min_pos, _), start in zip(partitions, starts)
        ],
        "_slice int, _shift bigint",
    )
    numbered = checkpointed.join(broadcast(offsets), "_slice")
    numbered = numbered.withColumn(column, col("_position") + col("_shift"))
    return numbered.drop("_slice", "_position", "_shift"), starts


def assign_batches(
    sorted_df: DataFrame,
    batch_size: int,
    batch_id: str = "batch_id",
    offset: str = "batch_offset",
) -> DataFrame:
    """Add a zero-based batch id and offset within the batch, following the existing row order.

    Every batch but the last has exactly ``batch_size`` rows.
    """
    check_batch_size(batch_size)
    row_no = col("_row_no")
    return (
        number_rows(sorted_df, "_row_no")
        .withColumn(batch_id, call_function("div", row_no, lit(batch_size)))
        .withColumn(offset, (row_no % batch_size).cast("int"))
        .drop("_row_no")
    )


def process_batches(
    sorted_df: DataFrame,
    func: Callable[[int, Batch], Batch],
    schema: Schema,
    batch_size: int,
    *,
    as_arrow: bool = False,
    finished: DataFrame | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Call ``func(batch_id, rows)`` on each batch, as defined by :func:`assign_batches`.

    The function receives a complete, ordered batch and returns one with the columns of
    ``schema``. It should be idempotent, since Spark retries the tasks of a lost executor.

    Processing can be incremental: batch ids in the single-column DataFrame ``finished`` are
    skipped, and ``stop_after`` limits how many of the remaining batches are processed.

    Batches are built within the sorted partitions. Only those that span partitions are shuffled.
    """
    check_batch_size(batch_size)
    numbered, partition_starts = _number_rows_by_partition(sorted_df, "_row_no")
    numbered = numbered.withColumn("_batch", expr(f"_row_no div {batch_size}"))
    needs_shuffle = col("_batch").isin(
        [n // batch_size for n in partition_starts if n % batch_size]
    )
    if finished is not None:
        finished = finished.toDF("_batch")
        if finished.count() <= _MAX_BROADCAST_IDS:
            finished = broadcast(finished)
        else:
            needs_shuffle = lit(True)
        numbered = numbered.join(finished, "_batch", "left_anti")
    if stop_after is not None:
        next_batch_ids = (
            numbered.select("_batch").distinct().orderBy("_batch").limit(stop_after)
        )
        numbered = numbered.where(
            col("_batch") <= next_batch_ids.agg(F.max("_batch")).first()[0]
        )
    spark_schema = to_struct_type(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(rows):
        batch = rows.sort_by("_row_no").drop_columns(["_batch", "_row_no"])
        result = func(rows["_batch"][0].as_py(), _arrow_to_batch(batch, as_arrow))
        return _batch_to_arrow(result, arrow_schema)

    def process_partition(chunks):
        for rows in _rebatch(chunks, batch_size):
            yield from process_batch(rows).to_batches()

    unshuffled = numbered.where(~needs_shuffle).mapInArrow(
        process_partition, spark_schema
    )
    return unshuffled.union(
        numbered.where(needs_shuffle)
        .groupBy("_batch")
        .applyInArrow(process_batch, spark_schema)
    )


def map_batches(
    rows: DataFrame,
    func: Callable[[Batch], Batch],
    schema: Schema,
    batch_size: int,
    *,
    as_arrow: bool = False,
) -> DataFrame:
    """Call ``func(rows)`` on batches of 1 to ``batch_size`` rows, without a shuffle.

    Use this when neither the order nor the exact size of the batches matters.
    """
    check_batch_size(batch_size)
    spark_schema = to_struct_type(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(chunks, batch_size):
            result = func(_arrow_to_batch(batch, as_arrow))
            yield from _batch_to_arrow(result, arrow_schema).to_batches()

    return rows.mapInArrow(process_partition, spark_schema)


def _rebatch(chunks: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    buffer = None
    for chunk in chunks:
        table = pa.Table.from_batches([chunk])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while buffer.num_rows >= batch_size:
            yield buffer.slice(0, batch_size)
            buffer = buffer.slice(batch_size)
    if buffer is not None and buffer.num_rows:
        yield buffer


def _arrow_to_batch(batch: pa.Table, as_arrow: bool) -> Batch:
    return batch if as_arrow else batch.to_pandas(types_mapper=pd.ArrowDtype)


def _batch_to_arrow(result: Batch, schema: pa.Schema) -> pa.Table:
    if isinstance(result, pd.DataFrame):
        return pa.Table.from_pandas(result, schema, preserve_index=False)
    return pa.table(result).select(schema.names).cast(schema)
