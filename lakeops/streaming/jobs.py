"""Ingestion job definitions: landing folder, target table and trigger."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    first,
    lit,
    struct,
    when,
)

from lakeops.errors import InvalidJobConfig
from lakeops.functions.keys import (
    FORMAT_SUFFIXES,
    ensure_trailing_slash,
    data_format,
    ancestor_folders,
)
from lakeops.functions.names import (
    DEFAULT_CATALOG,
    DEFAULT_SCHEMA,
    TableName,
    clean_name,
    clean_name_str,
    or_default,
)
from lakeops.operators.joins import skew_safe_lookup
from lakeops.session import Schema
from lakeops.sources.datasets import RECORD_SCHEMA
from lakeops.sources.lakehouse import Lakehouse
from lakeops.sources.load_tables import LOADS_PER_COMPACTION
from lakeops.streaming.triggers import Interval, format_interval

DEFAULT_FORMAT = "json"

# Serverless compute runs on demand, so it cannot host a long-running stream.
SERVERLESS = "serverless"

# Prepended to a worker run ID to form its job name and task key.
JOB_NAME_PREFIX = "auto_loader_"
TASK_KEY_PREFIX = "ingestion_"


@dataclass(frozen=True)
class IngestOptions:
    """Options for reading an ingestion job's files.

    ``columns`` is the declared schema. If None, the schema is inferred from incoming JSON, and a
    load fails if it would exceed ``max_columns``, when set. ``files_per_load`` splits a large
    backlog into several loads. ``track_backlog`` records the remaining backlog after each load,
    using a file listing refreshed every ``relist_seconds``. ``skip_files`` is a DataFrame of
    ``file_key`` values to exclude.

    ``rebalance`` repartitions each load evenly, so small input files do not produce small table
    files and a huge CSV file is not validated by a single task. Disable it for well-sized input
    files to avoid the shuffle. Small JSON, CSV and text files are already read into balanced
    partitions and are shuffled only when there are ``skip_files``.

    Every ``loads_per_fold`` loads are compacted into one partition; see
    :meth:`LoadTable.fold_before`. If None, each load keeps its own partition.
    """

    columns: Schema | None = RECORD_SCHEMA
    files_per_load: int = 100_000
    track_backlog: bool = False
    skip_files: DataFrame | None = None
    rebalance: bool = True
    max_columns: int | None = None
    relist_seconds: float = 60
    loads_per_fold: int | None = LOADS_PER_COMPACTION


@dataclass(frozen=True)
class IngestJob:
    """A validated ingestion job. Its checkpoint is keyed by ``job_id``."""

    job_id: int
    run_id: str
    folder: str
    target: TableName
    interval: str | None
    file_format: str

    @classmethod
    def define(
        cls,
        lake: Lakehouse,
        run_id: str,
        folder: str,
        table: str,
        schema: str | None = None,
        catalog: str | None = None,
        interval: Interval = None,
        file_format: str = DEFAULT_FORMAT,
        cluster_id: str = SERVERLESS,
    ) -> IngestJob:
        """Create a job from a single request, with the same validation as :func:`define_jobs`.

        The job ID is deterministic, so an identical request resumes from the same checkpoint.
        """
        file_format = file_format or DEFAULT_FORMAT
        if interval and (cluster_id or SERVERLESS) == SERVERLESS:
            raise InvalidJobConfig(
                "an ingestion with an interval needs a cluster that stays up"
            )
        if file_format not in FORMAT_SUFFIXES:
            raise InvalidJobConfig(
                f"{file_format!r} is none of {', '.join(FORMAT_SUFFIXES)}"
            )
        folder = folder.removesuffix("/") + "/"
        target = lake.resolve(clean_name_str(table), schema, catalog)
        job_hash = hashlib.sha256(
            repr((run_id, folder, str(target), file_format)).encode()
        )
        job_id = int(job_hash.hexdigest()[:15], 16)
        return cls(
            job_id, run_id, folder, target, format_interval(interval), file_format
        )

    @classmethod
    def from_definition(cls, row: Row) -> IngestJob:
        """Create a job from an accepted row returned by :func:`define_jobs`."""
        target = TableName(row.catalog_name, row.schema_name, row.table_name)
        return cls(
            row.job_id,
            row.run_id,
            row.folder,
            target,
            row.trigger_interval,
            row.file_format,
        )

    @property
    def name(self) -> str:
        return JOB_NAME_PREFIX + self.run_id


def define_jobs(
    requests_df: DataFrame,
    default_catalog: str = DEFAULT_CATALOG,
    default_schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Build job definitions (names, target, trigger) from rows with the ``ingest_jobs`` schema.

    Null or empty settings use their defaults and the table name is sanitized. ``outcome`` is
    ``interval_on_serverless``, ``unknown_format`` or ``accepted``. For accepted jobs,
    ``trigger_kind`` is ``interval`` (keeps its cluster) or ``file_arrival`` (needs no cluster).
    """
    defaults = {
        "catalog_name": default_catalog,
        "schema_name": default_schema,
        "trigger_interval": None,
        "file_format": DEFAULT_FORMAT,
        "cluster_id": SERVERLESS,
    }
    has_interval = col("trigger_interval").isNotNull()
    outcome = (
        when(has_interval & (col("cluster_id") == SERVERLESS), "interval_on_serverless")
        .when(~col("file_format").isin(*FORMAT_SUFFIXES), "unknown_format")
        .otherwise("accepted")
    )
    is_accepted = outcome == "accepted"
    trigger_kind = when(has_interval, "interval").otherwise("file_arrival")
    return (
        requests_df.withColumns(
            {name: or_default(col(name), v) for name, v in defaults.items()}
        )
        .withColumn("table_name", clean_name(col("table_name")))
        .withColumns(
            {
                "job_name": concat(lit(JOB_NAME_PREFIX), "run_id"),
                "task_key": concat(lit(TASK_KEY_PREFIX), "run_id"),
                "folder": ensure_trailing_slash(col("folder")),
                "target": concat_ws(".", "catalog_name", "schema_name", "table_name"),
                "outcome": outcome,
                "trigger_kind": when(is_accepted, trigger_kind),
                "cluster_id": when(is_accepted & has_interval, col("cluster_id")),
            }
        )
    )


def find_unmatched_files(files_df: DataFrame, definitions_df: DataFrame) -> DataFrame:
    """Return the data files that no job will load, each with a ``reason``.

    ``files_df`` has ``file_key`` and ``arrived_at``. The reason is the first failed check:
    ``no_job`` (no job watches an ancestor folder), ``other_format`` (none uses the file's format),
    ``job_refused`` (all matching jobs were rejected) or ``job_removed`` (removed before arrival).
    """
    is_accepted = col("outcome") == "accepted"
    removed_at = col("removed_at")
    job_status = struct(
        bool_or(is_accepted).alias("accepted"),
        bool_or(is_accepted & removed_at.isNull()).alias("lasting"),
        F.max(when(is_accepted, removed_at)).alias("until"),
    )
    watched_df = (
        definitions_df.groupBy("folder", "file_format")
        .agg(job_status.alias("claim"))
        .groupBy("folder")
        .pivot("file_format", list(FORMAT_SUFFIXES))
        .agg(first("claim", ignorenulls=True))
    )
    key = col("file_key")
    file_format = col("own_format")
    matched_status = coalesce(
        *(when(file_format == name, col(name)) for name in FORMAT_SUFFIXES)
    )
    checks = {
        "no_job": col("watched").isNotNull(),
        "other_format": matched_status.isNotNull(),
        "job_refused": matched_status["accepted"],
        "job_removed": matched_status["lasting"]
        | (matched_status["until"] >= col("arrived_at")),
    }
    failed_checks = [
        when(count_if(passed) == 0, reason) for reason, passed in checks.items()
    ]
    file_folders_df = (
        files_df.withColumn("own_format", data_format(key))
        .filter(file_format.isNotNull())
        .withColumn("folder", explode(ancestor_folders(key)))
    )
    return (
        skew_safe_lookup(
            file_folders_df, watched_df.withColumn("watched", lit(True)), "folder"
        )
        .groupBy(*files_df.columns)
        .agg(coalesce(*failed_checks).alias("reason"))
        .filter(col("reason").isNotNull())
    )
