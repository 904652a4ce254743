"""Define ingestion jobs and monitor their runs and landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeops.functions.content import byte_length
from lakeops.functions.keys import data_format
from lakeops.operators.records import profile_json_fields
from lakeops.operators.runs import current_status, summarize_runs
from lakeops.session import to_struct_type
from lakeops.sources.datasets import RECORD_SCHEMA, load
from lakeops.sources.lakehouse import Lakehouse
from lakeops.streaming.jobs import define_jobs, find_unmatched_files
from lakeops.streaming.registry import JobRegistry

# Ingestion requests with defaults applied.
JOB_SETTINGS_SQL = """
SELECT job_id, run_id, removed_at, if(ends_with(folder, '/'), folder, folder || '/') AS folder,
       concat_ws('.', coalesce(nullif(catalog_name, ''), 'main'),
                 coalesce(nullif(schema_name, ''), 'silver'),
                 regexp_replace(table_name, '[^a-zA-Z0-9]', '_', 'g')) AS target,
       coalesce(nullif(file_format, ''), 'json') AS file_format,
       coalesce(trigger_interval, '') <> '' AS has_interval,
       coalesce(nullif(cluster_id, ''), 'serverless') AS cluster_id
FROM ingest_jobs
"""

# Non-hidden landing files with a supported format.
DATA_FILES_SQL = r"""
SELECT *, replace(regexp_extract(file_key, '\.(json|csv|parquet|orc|txt)$', 1), 'txt', 'text')
              AS own_format
FROM landing_files
WHERE own_format <> '' AND NOT regexp_matches(file_key, '(^|/)[_.]')
"""


def create_requested_jobs(
    spark: SparkSession, sf_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Validate ingestion requests, register the accepted ones and return each request's outcome."""
    registry = JobRegistry(lake or Lakehouse.sandbox(spark))
    return registry.submit(load(spark, sf_dir, "ingest_jobs")).select(
        "job_id",
        "job_name",
        "task_key",
        "target",
        "file_format",
        "outcome",
        "trigger_kind",
        "cluster_id",
    )


CREATE_REQUESTED_JOBS_SQL = f"""
SELECT job_id, 'auto_loader_' || run_id AS job_name, 'ingestion_' || run_id AS task_key,
       target, file_format,
       CASE WHEN has_interval AND j.cluster_id = 'serverless' THEN 'interval_on_serverless'
            WHEN file_format NOT IN ('json', 'csv', 'parquet', 'orc', 'text') THEN 'unknown_format'
            ELSE 'accepted' END AS outcome,
       CASE WHEN outcome = 'accepted' THEN if(has_interval, 'interval', 'file_arrival') END
           AS trigger_kind,
       CASE WHEN trigger_kind = 'interval' THEN j.cluster_id END AS cluster_id
FROM ({JOB_SETTINGS_SQL}) j
"""


def files_without_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return landing data files that no ingestion job will load, with the reason for each."""
    files = load(spark, sf_dir, "landing_files").select(
        "file_key", "arrived_at", byte_length(col("body")).alias("size_bytes")
    )
    unmatched_files = find_unmatched_files(
        files, define_jobs(load(spark, sf_dir, "ingest_jobs"))
    )
    return unmatched_files.select("file_key", "reason", "arrived_at", "size_bytes")


FILES_WITHOUT_JOB_SQL = f"""
WITH progress AS (
    SELECT file_key, arrived_at, octet_length(body) AS size_bytes,
           max(CASE WHEN job_id IS NULL THEN 1 WHEN file_format <> own_format THEN 2
                    WHEN has_interval AND cluster_id = 'serverless' THEN 3
                    WHEN removed_at < arrived_at THEN 4 ELSE 5 END) AS stage
    FROM ({DATA_FILES_SQL}) LEFT JOIN ({JOB_SETTINGS_SQL}) ON starts_with(file_key, folder)
    GROUP BY ALL
)
SELECT file_key, ['no_job', 'other_format', 'job_refused', 'job_removed'][stage] AS reason,
       arrived_at, size_bytes
FROM progress WHERE stage < 5
"""


def schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile fields and types in JSON landing files and flag which fields the schema declares."""
    files = load(spark, sf_dir, "landing_files").filter(
        data_format(col("file_key")) == "json"
    )
    is_declared = (
        col("field_name").isin(to_struct_type(RECORD_SCHEMA).names).alias("declared")
    )
    return profile_json_fields(files).select(
        "field_name",
        "json_type",
        is_declared,
        "n_lines",
        "n_files",
        "first_seen",
        "last_seen",
    )


SCHEMA_DRIFT_SQL = f"""
WITH lines AS (
    SELECT file_key, arrived_at, TRY_CAST(unnest(string_split(decode(body), chr(10))) AS JSON) AS j
    FROM ({DATA_FILES_SQL}) WHERE own_format = 'json'
)
SELECT field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       field.key IN ('task_id', 'attempt', 'asset_id', 'step', 'status', 'finished_at',
                     'duration_ms', 'gpu_load', 'error_text') AS declared,
       count(*) AS n_lines, count(DISTINCT file_key) AS n_files,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM lines, json_each(j) field
WHERE json_type(j) = 'OBJECT'
GROUP BY ALL
"""


def job_run_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current state, result, start time and end time of each job run."""
    return current_status(load(spark, sf_dir, "run_polls"))


# The latest poll for each run.
LATEST_POLLS_SQL = """
SELECT * FROM run_polls
QUALIFY row_number() OVER (PARTITION BY job_run_id ORDER BY polled_at DESC) = 1
"""

JOB_RUN_STATUS_SQL = f"""
SELECT job_run_id, job_id, life_cycle_state AS status, result_state AS result,
       CASE WHEN start_time > 0 THEN epoch_ms(start_time) END AS start_time,
       CASE WHEN end_time > 0 THEN epoch_ms(end_time) END AS end_time
FROM ({LATEST_POLLS_SQL})
"""


def runs_per_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return successful, unsuccessful and open run counts and mean duration per ingestion job."""
    jobs = load(spark, sf_dir, "ingest_jobs").select("job_id", "run_id")
    return summarize_runs(jobs, load(spark, sf_dir, "run_polls"))


RUNS_PER_JOB_SQL = f"""
SELECT job_id, run_id, count(job_run_id) AS n_runs, count(*) FILTER (NOT ended) AS n_open,
       count(*) FILTER (ended AND result_state = 'SUCCESS') AS n_succeeded,
       count(*) FILTER (ended AND result_state IS DISTINCT FROM 'SUCCESS') AS n_unsuccessful,
       avg(end_time - start_time) FILTER (ended AND start_time > 0 AND end_time >= start_time)
           AS mean_ms
FROM ingest_jobs
LEFT JOIN (SELECT *, life_cycle_state IN ('TERMINATED', 'SKIPPED', 'INTERNAL_ERROR') AS ended
           FROM ({LATEST_POLLS_SQL})) USING (job_id)
GROUP BY job_id, run_id
"""
