"""Derive the state of job runs from status poll responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, when

from lakeops.functions.times import from_epoch_millis
from lakeops.operators.joins import latest_per_key

# Terminal lifecycle states of a run.
FINAL_STATES = ("TERMINATED", "SKIPPED", "INTERNAL_ERROR")


def current_status(polls: DataFrame) -> DataFrame:
    """Return each run's status, result, start time and end time from its latest poll."""
    return latest_per_key(polls, "job_run_id", "polled_at").select(
        "job_run_id",
        "job_id",
        col("life_cycle_state").alias("status"),
        col("result_state").alias("result"),
        _timestamp_if_set("start_time"),
        _timestamp_if_set("end_time"),
    )


def summarize_runs(jobs: DataFrame, polls: DataFrame) -> DataFrame:
    """Add each job's run counts by outcome and the mean duration of its finished runs."""
    finished = col("life_cycle_state").isin(*FINAL_STATES)
    succeeded = col("result_state").eqNullSafe("SUCCESS")
    start = col("start_time")
    end = col("end_time")
    counts = {
        "n_runs": F.count("*"),
        "n_open": count_if(~finished),
        "n_succeeded": count_if(finished & succeeded),
        "n_unsuccessful": count_if(finished & ~succeeded),
    }
    mean_ms = avg(when(finished & (start > 0) & (end >= start), end - start))
    job_stats = (
        latest_per_key(polls, "job_run_id", "polled_at")
        .groupBy("job_id")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            mean_ms.alias("mean_ms"),
        )
    )
    return jobs.join(job_stats, "job_id", "left").fillna(0, list(counts))


def _timestamp_if_set(column: str) -> Column:
    millis = col(column)
    return when(millis > 0, from_epoch_millis(millis)).alias(column)
