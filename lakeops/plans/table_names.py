"""Resolve and sanitize table and column names supplied by callers and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeops.functions.names import clean_name
from lakeops.operators.names import find_name_collisions, resolve_names, tables_exist
from lakeops.operators.records import csv_column_names
from lakeops.sources.datasets import load


def resolved_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each requested name to its catalog, schema and table."""
    return resolve_names(load(spark, sf_dir, "table_requests")).select(
        "request_id", "valid", "resolved_catalog", "resolved_schema", "resolved_table"
    )


RESOLVED_NAMES_SQL = """
SELECT request_id, valid,
       CASE WHEN valid THEN coalesce(nullif(catalog_name, ''), pieces[-3], 'main') END
           AS resolved_catalog,
       CASE WHEN valid THEN coalesce(nullif(schema_name, ''), pieces[-2], 'silver') END
           AS resolved_schema,
       CASE WHEN valid THEN pieces[-1] END AS resolved_table
FROM (SELECT *, string_split(table_name, '.') AS pieces, coalesce(len(pieces) <= 3, false) AS valid
      FROM table_requests)
"""


def requested_tables_exist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each requested table is in the catalog, by exact and case-insensitive match."""
    resolved_df = resolve_names(load(spark, sf_dir, "table_requests"))
    checked_df = tables_exist(resolved_df, load(spark, sf_dir, "catalog_tables"))
    return checked_df.select("request_id", "found", "found_any_case")


REQUESTED_TABLES_EXIST_SQL = f"""
WITH letters AS (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals),
asked AS (
    SELECT request_id, valid, [resolved_catalog, resolved_schema, resolved_table] AS name,
           [translate(piece, capitals, lower(capitals)) FOR piece IN name] AS folded
    FROM ({RESOLVED_NAMES_SQL}), letters
),
listed AS (
    SELECT [table_catalog, table_schema, table_name] AS name,
           [translate(piece, capitals, lower(capitals)) FOR piece IN name] AS folded
    FROM catalog_tables, letters
)
SELECT request_id, CASE WHEN valid THEN name IN (SELECT name FROM listed) END AS found,
       CASE WHEN valid THEN folded IN (SELECT folded FROM listed) END AS found_any_case
FROM asked
"""


def cleaned_table_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sanitize each requested table name to letters, digits and underscores."""
    return load(spark, sf_dir, "table_requests").select(
        "request_id", "table_name", clean_name(col("table_name")).alias("clean_name")
    )


CLEANED_TABLE_NAMES_SQL = """
SELECT request_id, table_name, regexp_replace(table_name, '[^a-zA-Z0-9]', '_', 'g') AS clean_name
FROM table_requests
"""


def colliding_table_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find distinct requested table names that collide after sanitization."""
    return find_name_collisions(load(spark, sf_dir, "table_requests"), "table_name")


COLLIDING_TABLE_NAMES_SQL = f"""
SELECT lower(clean_name) AS clean_name, count(DISTINCT table_name) AS n_names,
       count(*) AS n_requests, min(table_name) AS first_name, max(table_name) AS last_name
FROM ({CLEANED_TABLE_NAMES_SQL})
GROUP BY 1 HAVING n_names > 1
"""


def clean_column_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sanitize the headers of the bucket's CSV objects into column names and flag collisions."""
    objects_df = load(spark, sf_dir, "bucket_objects")
    return csv_column_names(objects_df.filter(col("object_key").endswith(".csv")))
