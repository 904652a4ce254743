"""Materialize intermediate results to storage that survives executor loss.

All data is written under the shared directory configured in ``spark.checkpoint.dir``. Lazy
DataFrames keep reading from it, so nothing is deleted while the application is running.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from lakeops.functions.keys import escape_wildcards
from lakeops.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the application's scratch directory on storage shared by all executors."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="lakeops-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the scratch directory as Parquet and read it back.

    Later actions do not repeat the DataFrame's side effects. The optimizer also gets accurate
    size statistics, which it cannot infer for the output of Python code and would otherwise
    underestimate when choosing what to broadcast.
    """
    return materialize_to_path(df, new_folder(df.sparkSession, label))


def materialize_to_path(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(escape_wildcards(path))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that its partitions and row order stay fixed."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()
