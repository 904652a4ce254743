"""SparkSession setup and helpers for creating small DataFrames from local data."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

Schema = StructType | str


def build_session(
    app_name: str = "lakeops",
    master: str | None = None,
    conf: Mapping[str, Any] | None = None,
) -> SparkSession:
    """Get or create a UTC session with adaptive query execution and skew join handling."""
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        **(conf or {}),
    }
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the task count, one per core, for work that Spark cannot partition by input size.

    Cluster executors may still be starting, so the shuffle partition count is the minimum there.
    """
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return cores if is_local(spark) else max(cores, shuffle_partitions)


def set_default_conf(spark: SparkSession, key: str, value: Any) -> bool:
    """Set a config value unless the user has already set one. Return whether it was applied."""
    is_unset = spark.conf.get(key, None) is None
    if is_unset:
        spark.conf.set(key, value)
    return is_unset


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Apply :func:`set_default_conf` to each setting for the duration of a ``with`` block."""
    applied_keys = [
        key for key, value in settings.items() if set_default_conf(spark, key, value)
    ]
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def clone_session(spark: SparkSession, settings: Mapping[str, Any]) -> SparkSession:
    """Clone a session with config overrides that do not affect the original."""
    cloned_session = spark.newSession()
    inherited_conf = cloned_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            cloned_session.conf.set(key, value)
    # Creating a session makes it active, so reactivate the original.
    SparkSession(spark.sparkContext, spark._jsparkSession)
    return cloned_session


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind a cloned session's DataFrame to ``spark``, whose streams and listeners then track it.

    File listing and input partitioning still use the cloned session's config.
    """
    view_name = f"handed_over_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def to_struct_type(schema: Schema) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def to_spark_df(
    spark: SparkSession, data: Any, schema: Schema | None = None
) -> DataFrame:
    """Convert pandas, Arrow or other Arrow-compatible data to a Spark DataFrame.

    A Spark DataFrame is returned unchanged unless a schema is given. Naive timestamps stay
    naive regardless of the session time zone, and missing values become nulls.
    """
    if isinstance(data, DataFrame):
        return data if schema is None else data.to(to_struct_type(schema))
    if isinstance(data, pd.DataFrame):
        arrow_table = pa.Table.from_pandas(data, preserve_index=False)
    else:
        arrow_table = pa.table(data)
    if schema is None:
        spark_schema = from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    else:
        spark_schema = to_struct_type(schema)
    return spark.createDataFrame(arrow_table.select(spark_schema.names), spark_schema)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame that has known size statistics and needs no Python worker."""
    spark_schema = to_struct_type(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
