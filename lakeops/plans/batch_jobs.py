"""Jobs that split large result sets into batches for pandas processing or export."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from lakeops.operators.batches import assign_batches, map_batches
from lakeops.sources.datasets import load, create_sandbox_with_tables
from lakeops.sources.lakehouse import Lakehouse
from lakeops.sources.object_store import ObjectStore
from lakeops.sources.parquet_objects import export_batches, read_batches

EXPORT_FOLDER = "output/batches/"


def request_batches(
    spark: SparkSession, sf_dir: str, batch_size: int = 1000
) -> DataFrame:
    """Assign bucket requests to batches in chronological order for distribution to consumers."""
    requests = load(spark, sf_dir, "object_requests").orderBy(
        "requested_at", "request_id"
    )
    return assign_batches(requests.select("request_id"), batch_size)


REQUEST_BATCHES_SQL = """
SELECT request_id, row_no // 1000 AS batch_id, (row_no % 1000)::INT AS batch_offset
FROM (SELECT *, row_number() OVER (ORDER BY requested_at, request_id) - 1 AS row_no
      FROM object_requests)
"""


def result_batch_summaries(
    spark: SparkSession, sf_dir: str, batch_size: int = 10_000
) -> DataFrame:
    """Summarize each consecutive batch of task results, ordered by task and attempt."""
    return create_sandbox_with_tables(spark, sf_dir, "task_results").process_query(
        "SELECT task_id, status, duration_ms FROM task_results ORDER BY task_id, attempt",
        batch_size,
        summarize_batch,
        "batch_id bigint, n_rows bigint, first_task_id bigint, last_task_id bigint, "
        "n_failed bigint, total_ms bigint",
    )


def summarize_batch(batch_id: int, results: pd.DataFrame) -> pd.DataFrame:
    """Return the row count, task ID range, failure count and total duration of one batch."""
    summary = {
        "batch_id": batch_id,
        "n_rows": len(results),
        "first_task_id": results["task_id"].min(),
        "last_task_id": results["task_id"].max(),
        "n_failed": (results["status"] == "FAILURE").sum(),
        "total_ms": results["duration_ms"].sum(),
    }
    return pd.DataFrame([summary])


RESULT_BATCH_SUMMARIES_SQL = """
SELECT row_no // 10000 AS batch_id, count(*) AS n_rows, min(task_id) AS first_task_id,
       max(task_id) AS last_task_id, count(*) FILTER (status = 'FAILURE') AS n_failed,
       coalesce(sum(duration_ms), 0)::BIGINT AS total_ms
FROM (SELECT *, row_number() OVER (ORDER BY task_id, attempt) - 1 AS row_no FROM task_results)
GROUP BY ALL
"""


def error_kinds(
    spark: SparkSession, sf_dir: str, batch_size: int = 10_000
) -> DataFrame:
    """Classify each attempt's error and count its lines, using pandas on bounded-size batches."""
    results = load(spark, sf_dir, "task_results")
    return map_batches(
        results.select("task_id", "attempt", "asset_id", "error_text"),
        classify_errors,
        "task_id bigint, attempt int, asset_id bigint, error_kind string, n_lines int",
        batch_size,
    )


def classify_errors(results: pd.DataFrame) -> pd.DataFrame:
    """Add ``n_lines`` and ``error_kind``, the first line with numbers masked for grouping."""
    error_text = results["error_text"].str
    first_line = error_text.replace(r"(?s)\n.*", "", regex=True)
    return results.assign(
        error_kind=first_line.str.replace("[0-9]+", "#", regex=True),
        n_lines=error_text.count("\n") + 1,
    )


ERROR_KINDS_SQL = """
SELECT task_id, attempt, asset_id,
       regexp_replace(string_split(error_text, chr(10))[1], '[0-9]+', '#', 'g') AS error_kind,
       len(string_split(error_text, chr(10)))::INT AS n_lines
FROM task_results
"""


def export_successes(
    lake: Lakehouse,
    bucket: ObjectStore,
    batch_size: int = 10_000,
    stop_after: int | None = None,
) -> DataFrame:
    """Export successful results ordered by report time, or resume a partial export."""
    successes = lake.sql(
        "SELECT * FROM task_results WHERE status = ? ORDER BY reported_at, task_id, attempt",
        ["SUCCESS"],
    )
    return export_batches(
        successes, bucket, EXPORT_FOLDER, batch_size, stop_after=stop_after
    )


def describe_export(bucket: ObjectStore) -> DataFrame:
    """Read back and summarize each object written by :func:`export_successes`."""
    exported = read_batches(
        bucket, EXPORT_FOLDER, "task_id bigint, reported_at timestamp_ntz"
    )
    return exported.groupBy("object_key", "batch_id").agg(
        count("*").alias("n_rows"),
        count_distinct("task_id").alias("n_tasks"),
        F.min("reported_at").alias("first_reported"),
        F.max("reported_at").alias("last_reported"),
    )
