"""Streaming queries that maintain tables derived from task results."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, window
from pyspark.sql.streaming import StreamingQuery

from lakeops.functions.times import hour_start, to_instant
from lakeops.operators.joins import latest_per_key
from lakeops.sources.lakehouse import Lakehouse, Name
from lakeops.sources.load_tables import LoadTable, UpsertTable
from lakeops.streaming.triggers import (
    Interval,
    format_interval,
    start_stateful_stream,
    start_stream,
)

# A result is on time if it is reported at most MAX_LATE after, or MAX_EARLY before, it finished.
# Results can appear early because of clock skew on the workers.
MAX_LATE = timedelta(hours=24)
MAX_EARLY = timedelta(hours=1)


def start_latest_results_stream(
    lake: Lakehouse,
    results_df: DataFrame,
    assets_df: DataFrame,
    table: Name = "latest_results",
    interval: Interval = None,
) -> StreamingQuery:
    """Start a stream that upserts the latest result per asset and step, with the asset's category.

    Recency is determined by column values, so late, out-of-order and duplicate results are all
    handled correctly. Each micro-batch is deduplicated by key before it is joined to the assets.
    """
    keys = ["asset_id", "step"]
    order_cols = ["finished_at", "task_id", "attempt"]
    columns = [*keys, "task_id", "attempt", "status", "finished_at", "output_key"]
    valid_df = results_df.dropna(subset=[*keys, "finished_at"]).select(*columns)
    categories_df = assets_df.select("asset_id", "category")

    def get_latest_results(df: DataFrame) -> DataFrame:
        return latest_per_key(df, keys, order_cols).join(
            categories_df, "asset_id", "left"
        )

    target = UpsertTable(lake, table, keys, order_cols)
    target.prepare(get_latest_results(valid_df).schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.upsert(get_latest_results(batch_df), batch_id)

    return start_stream(
        valid_df, upsert_batch, lake.state_folder(str(target.name)), interval
    )


def start_hourly_throughput_streams(
    lake: Lakehouse,
    results_df: DataFrame,
    table: Name = "hourly_throughput",
    interval: Interval = None,
) -> list[StreamingQuery]:
    """Start streams that aggregate deduplicated attempts, failures and duration per hour and step.

    ``results_df`` must arrive in ``reported_at`` order. The finish time of an on-time result then
    lags that of earlier arrivals by at most ``MAX_LATE + MAX_EARLY``, so a slightly longer
    watermark delay bounds the state without dropping rows. The second of the two returned queries
    quarantines results that are not on time in ``<table>__not_on_time``.
    """
    target = UpsertTable(lake, table, ["hour_start", "step"], "load_no")
    quarantine = LoadTable(lake, target.name.with_suffix("__not_on_time"))
    hourly_df = _aggregate_hourly(results_df.filter(_is_on_time()))
    not_on_time_df = results_df.filter(~_is_on_time())
    target.prepare(hourly_df.schema)
    quarantine.prepare(not_on_time_df.schema)

    def quarantine_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.fold_before(batch_id)
        quarantine.append(batch_df, load_no=batch_id)

    return [
        start_stateful_stream(
            hourly_df, target.upsert, lake.state_folder(str(target.name)), interval
        ),
        start_stream(
            not_on_time_df,
            quarantine_batch,
            lake.state_folder(str(quarantine.name)),
            interval,
        ),
    ]


def _is_on_time() -> Column:
    delay = col("reported_at") - col("finished_at")
    return delay.isNotNull() & delay.between(lit(-MAX_EARLY), lit(MAX_LATE))


def _aggregate_hourly(on_time_df: DataFrame) -> DataFrame:
    finished_at = col("finished_at")
    return (
        on_time_df.select(
            "task_id",
            "attempt",
            "step",
            "status",
            "duration_ms",
            hour_start(finished_at).alias("hour_start"),
            to_instant(finished_at).alias("finished"),
        )
        .withWatermark(
            "finished", format_interval(MAX_LATE + MAX_EARLY + timedelta(minutes=1))
        )
        .dropDuplicates(["task_id", "attempt", "finished"])
        .groupBy(window("finished", "1 hour"), "hour_start", "step")
        .agg(
            count("*").alias("n_attempts"),
            count_if(col("status") == "FAILURE").alias("n_failed"),
            F.sum("duration_ms").alias("total_ms"),
        )
        .drop("window")
    )
