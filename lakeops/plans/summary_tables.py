"""Summary tables rebuilt from task results using SQL."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeops.sources.datasets import create_sandbox_with_tables
from lakeops.sources.lakehouse import Lakehouse

_DAILY_STEPS = """
WITH attempts AS (
    SELECT DISTINCT task_id, attempt, CAST(finished_at AS DATE) AS finished_date, step, asset_id,
           status = 'FAILURE' AS failed, duration_ms
    FROM task_results
    WHERE :before IS NULL OR reported_at < :before
)
SELECT finished_date, step, count(*) AS n_attempts, count_if(failed) AS n_failed,
       count(DISTINCT asset_id) AS n_assets, sum(duration_ms) AS total_ms
FROM attempts
GROUP BY finished_date, step
"""

_RUN_REPORT_SCRIPT = (
    """
    CREATE OR REPLACE TEMPORARY VIEW report_attempts AS
    SELECT DISTINCT run_id, task_id, attempt, status, duration_ms FROM task_results
    """,
    """
    CREATE OR REPLACE TEMPORARY VIEW report_tasks AS
    SELECT run_id, task_id, count(*) AS n_attempts, sum(duration_ms) AS total_ms,
           max_by(status = 'SUCCESS', attempt) AS succeeded,
           max_by(status = 'FAILURE', attempt) AS failed
    FROM report_attempts
    GROUP BY run_id, task_id
    """,
    """
    CREATE TABLE IF NOT EXISTS run_report (
        run_id STRING, n_tasks BIGINT, n_retried BIGINT,
        n_succeeded BIGINT, n_failed BIGINT, total_ms BIGINT
    ) USING parquet
    """,
    """
    INSERT OVERWRITE run_report
    SELECT run_id, count(*), count_if(n_attempts > 1), count_if(succeeded), count_if(failed),
           sum(total_ms)
    FROM report_tasks
    GROUP BY run_id
    """,
)


def rebuild_daily_steps(
    lake: Lakehouse, reported_before: datetime | None = None
) -> DataFrame:
    """Overwrite ``gold.daily_steps`` with workload metrics by day and step, and return the table.

    Late-arriving results count toward the day they finished, so the table needs a full refresh.
    """
    summary_df = lake.sql(_DAILY_STEPS, {"before": reported_before})
    lake.write_table(summary_df, "daily_steps", schema="gold")
    return lake.read_table("daily_steps", schema="gold")


def publish_run_report(lake: Lakehouse) -> DataFrame:
    """Overwrite ``run_report`` with task counts by final status per worker run, and return it."""
    lake.run_script(_RUN_REPORT_SCRIPT, temporary=["report_tasks", "report_attempts"])
    return lake.read_table("run_report")


def worker_run_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish task, retry, outcome and duration totals per worker run using a SQL script."""
    return publish_run_report(create_sandbox_with_tables(spark, sf_dir, "task_results"))


WORKER_RUN_REPORT_SQL = """
SELECT run_id, count(DISTINCT task_id) AS n_tasks, count(*) FILTER (recency = 2) AS n_retried,
       count(*) FILTER (recency = 1 AND status = 'SUCCESS') AS n_succeeded,
       count(*) FILTER (recency = 1 AND status = 'FAILURE') AS n_failed,
       sum(duration_ms)::BIGINT AS total_ms
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, task_id ORDER BY attempt DESC) AS recency
      FROM (SELECT DISTINCT * FROM task_results))
GROUP BY run_id
"""
