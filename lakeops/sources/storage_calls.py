"""Run one storage call per DataFrame row on the executors."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import starmap

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeops.session import Schema, to_struct_type

# A task flushes its results to Spark once it has buffered this many fetched bytes.
FLUSH_BYTES = 32 << 20

# Exceptions that indicate a problem with a key or file rather than a bug.
STORAGE_ERRORS = (OSError, ValueError, pa.ArrowException)


def call_per_row(
    df: DataFrame,
    func: Callable[..., tuple],
    input_columns: Sequence[str],
    result_schema: Schema,
    threads: int,
    consumed: Sequence[str] = (),
) -> DataFrame:
    """Call ``func`` on each row's ``input_columns`` and append the results as new columns.

    ``result_schema`` describes the new columns. The ``consumed`` columns are not returned to Spark.
    """
    result_struct = to_struct_type(result_schema)
    passthrough_fields = [field for field in df.schema if field.name not in consumed]
    output_schema = StructType(passthrough_fields + result_struct.fields)
    arrow_schema = to_arrow_schema(output_schema)
    result_types = to_arrow_schema(result_struct).types
    passthrough_names = [field.name for field in passthrough_fields]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = zip(*(batch.column(name).to_pylist() for name in input_columns))
            offset = 0
            for results in _batch_by_size(map_concurrently(func, inputs, threads)):
                passthrough_arrays = (
                    batch.select(passthrough_names).slice(offset, len(results)).columns
                )
                result_arrays = list(map(pa.array, zip(*results), result_types))
                yield pa.RecordBatch.from_arrays(
                    passthrough_arrays + result_arrays, names=arrow_schema.names
                )
                offset += len(results)

    return df.mapInArrow(process_partition, output_schema)


def map_concurrently(func: Callable, inputs: Iterable[tuple], threads: int) -> Iterator:
    """Yield ``func(*args)`` for each input in order, with at most ``threads`` concurrent calls."""
    if threads == 1:
        yield from starmap(func, inputs)
        return
    with ThreadPoolExecutor(threads) as pool:
        futures = deque()
        for args in inputs:
            futures.append(pool.submit(func, *args))
            if len(futures) > threads:
                yield futures.popleft().result()
        while futures:
            yield futures.popleft().result()


def format_error(error: Exception) -> str:
    """Format an exception's type and message for the outcome row of a failed call."""
    return f"{type(error).__name__}: {error}"


def _batch_by_size(results: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, buffered_bytes = [], 0
    for result in results:
        batch.append(result)
        buffered_bytes += sum(
            len(value) for value in result if isinstance(value, bytes)
        )
        if buffered_bytes >= FLUSH_BYTES:
            yield batch
            batch, buffered_bytes = [], 0
    if batch:
        yield batch
