"""Estimates and forecasts for sizing the cache and setting worker timeouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from lakeops.operators.sketches import (
    frequent_values,
    group_quantiles,
    trailing_distinct,
)
from lakeops.operators.task_models import (
    evaluate_duration_predictions,
    learn_duration,
    learn_risk,
    compute_roc_auc,
)
from lakeops.scratch import materialize
from lakeops.session import create_literal_df
from lakeops.sources.datasets import load, load_requests
from lakeops.sources.lakehouse import Lakehouse


def working_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct objects read per day and over a trailing 7-day window."""
    reads = load_requests(spark, sf_dir, "get").withColumn(
        "request_date", to_date("requested_at")
    )
    estimates = trailing_distinct(reads, "request_date", "object_key", days=7)
    return estimates.withColumnsRenamed(
        {
            "n_rows": "n_requests",
            "distinct_day": "keys_day",
            "distinct_window": "keys_week",
        }
    )


def hot_keys(spark: SparkSession, sf_dir: str, min_share: float = 0.0015) -> DataFrame:
    """Find cache-warming candidates: keys estimated to receive at least ``min_share`` of reads."""
    reads = load_requests(spark, sf_dir, "get")
    frequent_keys = frequent_values(reads, "object_key", min_share, error=min_share / 4)
    return frequent_keys.withColumnRenamed("estimate", "est_requests")


def duration_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 durations of each step's successful attempts."""
    results = load(spark, sf_dir, "task_results")
    successes = results.filter((col("status") == "SUCCESS") & (col("duration_ms") >= 0))
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return group_quantiles(
        successes, "step", "duration_ms", quantiles, rank_error=0.0002
    )


def forecast_durations(
    spark: SparkSession,
    sf_dir: str,
    lake: Lakehouse | None = None,
    since: str = "2024-03-01",
) -> DataFrame:
    """Predict durations for attempts reported on or after ``since``, training on earlier ones.

    Writes the test error of the model and of a per-step median baseline to the
    ``duration_forecast_quality`` table.
    """
    train_df, test_df = _train_test_split(
        load(spark, sf_dir, "task_results"), "duration_ms", since
    )
    predictions = materialize(
        learn_duration(train_df).predict(test_df, "predicted_ms"), "durations"
    )
    metrics = evaluate_duration_predictions(predictions, train_df)
    (lake or Lakehouse.sandbox(spark)).write_table(metrics, "duration_forecast_quality")
    return predictions.select("task_id", "attempt", "duration_ms", "predicted_ms")


def forecast_failures(
    spark: SparkSession,
    sf_dir: str,
    lake: Lakehouse | None = None,
    since: str = "2024-03-01",
) -> DataFrame:
    """Predict failure risk for attempts reported on or after ``since``, training on earlier ones.

    Writes the test set's ``area_under_roc`` to the ``failure_forecast_quality`` table.
    """
    labeled_df = (
        load(spark, sf_dir, "task_results")
        .filter(col("status").isin("SUCCESS", "FAILURE"))
        .withColumn("failed", col("status") == "FAILURE")
    )
    train_df, test_df = _train_test_split(labeled_df, "failed", since)
    predictions = materialize(learn_risk(train_df).predict(test_df, "risk"), "risks")
    metrics = create_literal_df(
        spark, [(compute_roc_auc(predictions),)], "area_under_roc double"
    )
    (lake or Lakehouse.sandbox(spark)).write_table(metrics, "failure_forecast_quality")
    return predictions.select("task_id", "attempt", "failed", "risk")


def _train_test_split(
    df: DataFrame, label_col: str, since: str
) -> tuple[DataFrame, DataFrame]:
    """Split attempts by report time into deduplicated train (before ``since``) and test sets."""
    is_train = col("reported_at") < lit(since).cast("timestamp_ntz")
    columns = ["task_id", "attempt", "step", "worker", "input_bytes", label_col]
    return tuple(
        df.filter(cond).select(*columns).distinct() for cond in (is_train, ~is_train)
    )
