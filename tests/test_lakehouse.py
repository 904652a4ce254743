"""Tests for SQL execution and catalog table reads and writes."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql.functions import col, lit

from lakeops import Lakehouse
from lakeops.errors import (
    ColumnMismatch,
    InvalidTableName,
    InvalidWriteMode,
    TableAlreadyExists,
    TableNotFound,
)
from lakeops.operators.names import resolve_names, tables_exist
from lakeops.session import create_literal_df
from tests.awkward_tables import LARGE_INT, MARCH
from tests.support import (
    SimulatedCrash,
    assert_rows,
    crash_at,
    get_executed_plan,
    collect_rows,
    settings,
)


def ids(lake, name="t", **options):
    return sorted(row.id for row in lake.read_table(name, **options).collect())


def table_names(lake):
    return sorted(row.table_name for row in lake.list_tables().collect())


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        '"',
        "a\\",
        "\\'",
        "a\nb\\n",
        "? :x {y}",
        "' OR 1=1 --",
        "${env:HOME}",
        "",
        "🧊",
    ]
    + [
        None,
        LARGE_INT,
        0.1,
        True,
        b"\0\xff",
        Decimal("9.99"),
        date(2024, 2, 29),
        MARCH,
    ],
)
def test_sql_parameters_are_bound_as_literals(spark, lake, value):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert collect_rows(lake.sql("SELECT ?, ?;", [1, value])) == [(1, value)]
        assert collect_rows(lake.sql("SELECT :x, :one", {"one": 1, "x": value})) == [
            (value, 1)
        ]


@pytest.mark.parametrize("parameters", [None, [], {}])
def test_empty_parameters_are_treated_as_none(lake, parameters):
    assert collect_rows(lake.sql("SELECT '?', '{x}'", parameters)) == [("?", "{x}")]


def test_sql_errors_propagate_without_changing_current_database(spark, lake):
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        lake.sql("SELECT :a, :b", {"a": 1})
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        lake.sql("SELECT * FROM absent")
    with pytest.raises(ParseException):
        lake.sql("SELEKT 1")
    assert spark.catalog.currentDatabase() == "default"


def test_names_resolve_consistently_across_sql_reads_and_writes(spark, lake):
    lake.write_table(spark.range(1), "t")
    lake.write_table(spark.range(2), "bronze.t")
    lake.write_table(spark.range(3), "gold.t", schema="bronze", catalog="research")
    assert lake.sql("SELECT * FROM t").count() == 1
    assert ids(lake, "main.silver.T") == ids(lake, "bronze.t", schema="silver") == [0]
    assert ids(lake, schema="bronze") == [0, 1]
    assert ids(lake, "research.bronze.t") == [0, 1, 2]
    parameters = {"name": lake.identifier("research.bronze.t")}
    assert lake.sql("SELECT * FROM IDENTIFIER(:name)", parameters).count() == 3


def test_main_catalog_schemas_map_to_spark_databases(spark, tmp_path):
    lake = Lakehouse(spark, schema="plain_default", root=str(tmp_path))
    lake.write_table(spark.range(2), "plain_other.t")
    assert lake.sql("SELECT * FROM plain_other.t").count() == 2


def test_table_exists_finds_permanent_views_but_not_temp_views(spark, lake):
    lake.sql("CREATE VIEW lasting AS SELECT 1 AS id")
    spark.range(1).createOrReplaceTempView("passing")
    names = [
        "lasting",
        "passing",
        "nowhere.t",
        "no.where.t",
        "x'; DROP VIEW lasting; --",
        "`",
        "",
    ]
    assert [name for name in names if lake.table_exists(name)] == ["lasting"]


def test_missing_and_invalid_names_raise_different_errors(lake):
    with pytest.raises(TableNotFound):
        lake.read_table("absent")
    with pytest.raises(InvalidTableName):
        lake.read_table("a.b.c.d")


def test_write_modes(spark, lake):
    with pytest.raises(InvalidWriteMode):
        lake.write_table(spark.range(1), "t", mode="replace")
    assert lake.write_table(spark.range(1), "t", mode="error")
    with pytest.raises(TableAlreadyExists):
        lake.write_table(spark.range(5), "t", mode="error")
    assert not lake.write_table(spark.range(5), "t", mode="ignore")
    assert lake.write_table(spark.range(2), "t", mode="append")
    assert ids(lake) == [0, 0, 1]
    assert lake.write_table(spark.sql("SELECT 'x' AS other"), "t")
    assert lake.read_table("t").columns == ["other"]


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(spark, lake):
    lake.write_table(spark.sql("SELECT 1 AS a, 2 AS `b.c`"), "t")
    lake.write_table(spark.sql("SELECT 4 AS `B.C`, 3 AS a"), "t", mode="append")
    for columns in ("1 AS a", "1 AS a, 2 AS `b.c`, 3 AS note", "1 AS a, 2 AS d"):
        with pytest.raises(ColumnMismatch):
            lake.write_table(spark.sql(f"SELECT {columns}"), "t", mode="append")
    with pytest.raises(AnalysisException, match="CANNOT_SAFELY_CAST"):
        lake.write_table(spark.sql("SELECT 'x' AS a, 2 AS `b.c`"), "t", mode="append")
    assert_rows(lake.read_table("t"), [(1, 2), (3, 4)])


def test_append_matches_nested_fields_by_name(spark, lake):
    lake.write_table(spark.sql("SELECT struct(1 AS x, 2 AS y) AS box"), "t")
    lake.write_table(
        spark.sql("SELECT struct(4 AS y, 3 AS x) AS box"), "t", mode="append"
    )
    assert collect_rows(lake.read_table("t"), "box.x", "box.y") == [(1, 2), (3, 4)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
@pytest.mark.parametrize("as_local", [pd.DataFrame, pa.table])
def test_pandas_and_arrow_writes_preserve_types_and_nulls(spark, lake, zone, as_local):
    columns = {
        "n": pd.array([LARGE_INT, None], "Int64"),
        "text": ["", None],
        "at": [MARCH, None],
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        lake.write_table(as_local(columns), "t")
        stored_df = lake.read_table("t")
        assert stored_df.dtypes == [
            ("n", "bigint"),
            ("text", "string"),
            ("at", "timestamp_ntz"),
        ]
        assert_rows(stored_df, [(LARGE_INT, "", MARCH), (None, None, None)])


def test_explicit_schema_is_applied_to_pandas_input(lake):
    pandas_df = pd.DataFrame({"at": [datetime(2024, 1, 1)], "unknown": [None]})
    lake.write_table(pandas_df, "t", columns="unknown int, at timestamp_ntz")
    assert lake.read_table("t").dtypes == [("unknown", "int"), ("at", "timestamp_ntz")]


def test_in_place_rewrite_preserves_partitioning(spark, lake):
    lake.write_table(
        spark.range(4).withColumn("part", col("id") % 2), "t", partition_by=["part"]
    )
    lake.rewrite_table("t", lambda df: df.where("id > 0"))
    assert ids(lake) == [1, 2, 3]
    assert lake.sql("SHOW PARTITIONS t").count() == 2
    assert table_names(lake) == ["t"]


def test_failed_overwrite_preserves_existing_table(spark, lake):
    lake.write_table(spark.range(2), "t")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        lake.write_table(spark.range(9).select((1 / (col("id") - 8)).alias("id")), "t")
    assert ids(lake) == [0, 1]
    assert table_names(lake) == ["t"]


def test_overwrite_interrupted_before_swap_can_be_retried(spark, lake):
    lake.write_table(spark.range(2), "t")
    with crash_at(Lakehouse, "_create", after=True), pytest.raises(SimulatedCrash):
        lake.write_table(spark.range(9), "t")
    assert ids(lake) == [0, 1]
    lake.write_table(spark.range(3), "t")
    assert ids(lake) == [0, 1, 2]
    assert table_names(lake) == ["t"]


def test_overwrite_interrupted_during_swap_recovers_on_next_read(spark, lake):
    lake.write_table(spark.range(2), "t")
    with crash_at(Lakehouse, "_rename"), pytest.raises(SimulatedCrash):
        lake.write_table(spark.range(3), "t")
    assert ids(lake) == [0, 1, 2]
    assert table_names(lake) == ["t"]


def test_script_stops_on_first_error_and_drops_temp_views(spark, lake):
    script = [
        "CREATE TEMPORARY VIEW staged AS SELECT 1 AS id",
        "CREATE TABLE first USING parquet AS SELECT id + :step AS id FROM staged",
        "SELECT * FROM absent",
        "CREATE TABLE second USING parquet AS SELECT * FROM staged",
    ]
    with pytest.raises(AnalysisException):
        lake.run_script(script, {"step": 4}, temporary=["staged"])
    assert table_names(lake) == ["first"]
    assert ids(lake, "first") == [5]
    assert not spark.catalog.tableExists("staged")


def test_sql_applies_predicate_pushdown_and_column_pruning(spark, lake):
    lake.write_table(spark.range(3).withColumn("unused", lit("x")), "t")
    result_df = lake.sql("SELECT id FROM t WHERE id > ?", [1])
    assert "GreaterThan(id,1)" in get_executed_plan(result_df)
    assert "unused" not in get_executed_plan(result_df)


def test_qualified_names_in_sql_resolve_within_environment(spark, lake, tmp_path):
    Lakehouse(spark, root=str(tmp_path)).write_table(spark.range(3), "environment.t")
    for name, n_rows in {
        "t": 1,
        "environment.t": 7,
        "research.gold.t": 2,
        "a-b": 4,
    }.items():
        lake.write_table(spark.range(n_rows), name)
    counts = {
        "silver.t": 1,
        "MAIN . `silver` /* why */ . t": 1,
        "environment.t": 7,
        "main.environment.t, research.gold.t AS gold": 14,
        "`a-b`": 4,
        f"parquet.`{lake.describe('t')['location']}`": 1,
        lake.identifier("environment.t"): 7,
    }
    assert {
        source: lake.sql(f"SELECT '🧊' FROM {source}").count() for source in counts
    } == counts
    insert_sql = "INSERT INTO research.gold.t SELECT * FROM {rows} WHERE id > ?"
    lake.sql(insert_sql, [0], rows=spark.range(3))
    assert ids(lake, "research.gold.t") == [0, 1, 1, 2]
    assert collect_rows(
        lake.sql("SHOW TABLES IN research.gold").where("NOT isTemporary"), "tableName"
    )


def test_columns_and_literals_resembling_table_names_are_not_rewritten(spark, lake):
    lake.write_table(spark.sql("SELECT DATE '2024-01-01' AS t"), "t")
    query = (
        "SELECT extract(YEAR FROM silver.t), 'FROM silver.t' FROM silver.t AS silver"
    )
    assert collect_rows(lake.sql(query)) == [(2024, "FROM silver.t")]


def test_sql_supports_long_table_names(spark, lake):
    for length in (101, 128, 300, 301):
        lake.write_table(spark.range(length), "n" * length)
        lake.rewrite_table("n" * length, lambda df: df)
        assert lake.sql(f"SELECT * FROM {'n' * length}").count() == length


def test_dropped_table_is_not_restored_after_interrupted_overwrite(spark, lake):
    lake.write_table(spark.range(2), "t")
    with crash_at(Lakehouse, "_create", after=True), pytest.raises(SimulatedCrash):
        lake.write_table(spark.range(9), "t")
    lake.sql("DROP TABLE main.silver.t")
    assert not lake.table_exists("t")


def test_overwrite_preserves_partitioning_by_default(spark, lake):
    df = spark.range(4).withColumn("part", col("id") % 2)
    lake.write_table(df, "t", partition_by=["part"])
    lake.write_table(df, "t")
    assert lake.partition_columns("t") == ["part"]
    lake.write_table(df, "t", partition_by=[])
    assert lake.partition_columns("t") == []


def test_tables_exist_checks_multiple_catalogs(spark, lake):
    existing_names = ["t", "bronze.u", "research.gold.v"]
    for name in existing_names:
        lake.write_table(spark.range(1), name)
    names_df = create_literal_df(
        spark, zip([*existing_names, "u", "gold.v"]), "table_name string"
    )
    listing_df = lake.list_catalog().union(lake.list_catalog("research"))
    found_df = tables_exist(resolve_names(names_df), listing_df).where("found")
    assert_rows(found_df.select("table_name"), zip(existing_names))
    assert listing_df.count() == 3
