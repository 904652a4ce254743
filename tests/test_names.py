"""Tests for resolving and sanitizing table and column names."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from lakeops.errors import ColumnMismatch, InvalidTableName
from lakeops.functions.names import TableName, clean_name, clean_name_str
from lakeops.operators.names import clean_columns, resolve_names, tables_exist
from lakeops.session import create_literal_df
from tests.support import assert_rows, collect_rows


def names(spark, *values):
    return create_literal_df(spark, [(value,) for value in values], "table_name string")


def test_scalar_and_column_name_resolution_agree(spark):
    expected = {
        "t": "c.s.t",
        "x.t": "c.x.t",
        "y.x.t": "y.x.t",
        "x.": "c.x.",
        "": "c.s.",
        "..": "..",
    }
    assert {name: str(TableName.parse(name, "c", "s")) for name in expected} == expected
    resolved_df = resolve_names(
        names(spark, *expected), default_catalog="c", default_schema="s"
    )
    assert_rows(
        resolved_df, [(name, True, *fqn.split(".")) for name, fqn in expected.items()]
    )


@pytest.mark.parametrize("name", ["a.b.c.d", "...", None])
def test_invalid_name_returns_nulls_or_raises_in_strict_mode(spark, name):
    assert_rows(resolve_names(names(spark, name)), [(name, False, None, None, None)])
    with pytest.raises(PySparkException, match="invalid table name"):
        resolve_names(names(spark, "t", name), strict=True).collect()


def test_parse_rejects_four_part_name():
    with pytest.raises(InvalidTableName):
        TableName.parse("a.b.c.d")


def test_clean_name_replaces_each_invalid_code_point(spark):
    expected = {
        "a-b": "a_b",
        "9 é🧊": "9___",
        "e\u0301": "e_",
        "a__b\n": "a__b_",
        "٣": "_",
        "": "",
    }
    assert {name: clean_name_str(name) for name in expected} == expected
    cleaned_df = names(spark, *expected).withColumn(
        "clean", clean_name(col("table_name"))
    )
    assert_rows(cleaned_df, expected.items())


def test_clean_columns_sanitizes_names_and_rejects_collisions(spark):
    df = spark.range(1).select("id", "id")
    assert clean_columns(df.toDF("Asset ID", "a.b")).columns == ["Asset_ID", "a_b"]
    with pytest.raises(ColumnMismatch, match="asset-id"):
        clean_columns(df.toDF("Asset ID", "asset-id"))


def test_tables_exist_reports_exact_and_case_insensitive_matches(spark, lake):
    lake.write_table(spark.range(1), "present")
    resolved_df = resolve_names(
        names(spark, "present", "Silver.PRESENT", "absent", "a.b.c.d")
    )
    result_df = tables_exist(resolved_df, lake.list_tables())
    assert collect_rows(result_df, "table_name", "found", "found_any_case") == [
        ("Silver.PRESENT", False, True),
        ("a.b.c.d", None, None),
        ("absent", False, False),
        ("present", True, True),
    ]
