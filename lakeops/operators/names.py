"""Bulk table name resolution, existence checks and collision detection."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    raise_error,
    transform,
    when,
)

from lakeops.errors import ColumnMismatch
from lakeops.functions.names import (
    DEFAULT_CATALOG,
    DEFAULT_SCHEMA,
    ascii_lower,
    clean_name,
    clean_name_str,
    resolve_name,
)
from lakeops.operators.joins import skew_safe_lookup

_NAME_PARTS = ("catalog", "schema", "table")


def resolve_names(
    requests: DataFrame,
    *,
    default_catalog: str = DEFAULT_CATALOG,
    default_schema: str = DEFAULT_SCHEMA,
    strict: bool = False,
) -> DataFrame:
    """Add ``valid``, ``resolved_catalog``, ``resolved_schema`` and ``resolved_table``.

    ``requests`` has a ``table_name`` column and optional ``schema_name`` and ``catalog_name``
    columns. An invalid name resolves to nulls, or fails the job if ``strict`` is set.
    """
    name = col("table_name")
    schema, catalog = (
        col(column) if column in requests.columns else lit("")
        for column in ("schema_name", "catalog_name")
    )
    resolved = resolve_name(name, schema, catalog, default_schema, default_catalog)
    if strict:
        message = concat(lit("invalid table name: "), coalesce(name, lit("null")))
        resolved = coalesce(resolved, raise_error(message))
    resolved_cols = {f"resolved_{part}": col("_name")[part] for part in _NAME_PARTS}
    return (
        requests.withColumn("_name", resolved)
        .withColumns({"valid": col("_name").isNotNull(), **resolved_cols})
        .drop("_name")
    )


def tables_exist(resolved: DataFrame, tables: DataFrame) -> DataFrame:
    """Add ``found`` and ``found_any_case`` to the output of :func:`resolve_names`.

    ``tables`` has ``table_catalog``, ``table_schema`` and ``table_name``. Both flags are null
    for an invalid name. Names are compared as values and never interpolated into SQL.
    """
    requested = array(*(f"resolved_{part}" for part in _NAME_PARTS))
    existing = array("table_catalog", "table_schema", "table_name")
    comparisons = {
        "found": (requested, existing),
        "found_any_case": (
            transform(requested, ascii_lower),
            transform(existing, ascii_lower),
        ),
    }
    for flag_col, (requested_name, existing_name) in comparisons.items():
        lookup_df = tables.select(
            existing_name.alias("_name"), lit(True).alias(flag_col)
        ).distinct()
        resolved = (
            skew_safe_lookup(
                resolved.withColumn("_name", requested_name), lookup_df, "_name"
            )
            .withColumn(flag_col, when(col("valid"), col(flag_col).isNotNull()))
            .drop("_name")
        )
    return resolved


def find_name_collisions(df: DataFrame, column: str) -> DataFrame:
    """Return the cleaned, lowercased names shared by two or more distinct values of ``column``."""
    name = col(column)
    return (
        df.filter(name.isNotNull())
        .groupBy(name)
        .agg(count("*").alias("_uses"))
        .groupBy(lower(clean_name(name)).alias("clean_name"))
        .agg(
            count("*").alias("n_names"),
            F.sum("_uses").alias("n_requests"),
            F.min(name).alias("first_name"),
            F.max(name).alias("last_name"),
        )
        .filter(col("n_names") > 1)
    )


def clean_columns(df: DataFrame) -> DataFrame:
    """Clean a DataFrame's column names, raising ``ColumnMismatch`` if the results collide."""
    cleaned_names = [clean_name_str(name) for name in df.columns]
    counts = Counter(name.lower() for name in cleaned_names)
    colliding = [
        old for old, new in zip(df.columns, cleaned_names) if counts[new.lower()] > 1
    ]
    if colliding:
        raise ColumnMismatch(f"these columns collide once cleaned: {colliding}")
    return df.toDF(*cleaned_names)
