"""Start checkpointed streaming queries with an available-now or processing-time trigger."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeops.session import default_settings, parallelism

# A Spark interval string such as "30 seconds", or a timedelta. None or "" means no interval.
Interval = str | timedelta | None

# A foreachBatch callback taking a micro-batch and its ID. A batch may be replayed after a crash.
LoadHandler = Callable[[DataFrame, int], None]

# Keep state on disk so it can exceed the heap size, and checkpoint only each batch's changes.
# Expired state is evicted by the next non-empty batch rather than by an extra no-data batch.
_STATEFUL_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
    "spark.sql.streaming.noDataMicroBatches.enabled": False,
}


def format_interval(interval: Interval) -> str | None:
    """Convert an interval to a Spark interval string, or None if there is no interval."""
    if isinstance(interval, timedelta):
        return (
            f"{interval // timedelta(milliseconds=1)} milliseconds"
            if interval
            else None
        )
    return interval or None


def start_stream(
    df: DataFrame,
    batch_handler: LoadHandler,
    checkpoint_location: str,
    interval: Interval,
    name: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``batch_handler``.

    The query resumes from ``checkpoint_location``. With an interval, it triggers at that interval
    until stopped. Without one, it processes all available input and terminates.
    """
    processing_time = format_interval(interval)
    trigger = (
        {"processingTime": processing_time}
        if processing_time
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(batch_handler)
        .trigger(**trigger)
    )
    return writer.start(queryName=name, checkpointLocation=checkpoint_location)


def start_stateful_stream(
    df: DataFrame,
    batch_handler: LoadHandler,
    checkpoint_location: str,
    interval: Interval,
) -> StreamingQuery:
    """Like :func:`start_stream`, for a query that aggregates or deduplicates across micro-batches.

    State is kept in RocksDB unless the session configures another state store. Spark commits a
    batch's state only if the batch is fully computed, so each batch is materialized first, even
    when ``batch_handler`` would skip it as already processed.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        try:
            if batch_df.persist().count():
                batch_handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    spark = df.sparkSession
    shuffle_conf = {"spark.sql.shuffle.partitions": parallelism(spark)}
    with default_settings(spark, _STATEFUL_CONF | shuffle_conf):
        return start_stream(df, materialize_and_process, checkpoint_location, interval)
