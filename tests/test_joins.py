"""Tests for joins and aggregations on skewed keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from lakeops.operators.joins import latest_per_key, skew_safe_lookup
from lakeops.session import create_literal_df
from tests.support import assert_rows, get_executed_plan, settings

# Lower the size thresholds so Spark plans a few thousand rows like a terabyte-scale table.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.mark.parametrize(
    ("how", "kept"),
    [
        ("left", [1, 1, 2, None]),
        ("inner", [1, 1]),
        ("left_semi", [1, 1]),
        ("left_anti", [2, None]),
    ],
)
def test_null_join_keys_do_not_match(spark, how, kept):
    df = create_literal_df(spark, zip([1, 1, 2, None]), "key int")
    lookup_df = create_literal_df(
        spark, [(1, "one"), (None, "null")], "key int, answer string"
    )
    assert_rows(skew_safe_lookup(df, lookup_df, "key", how).select("key"), zip(kept))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_optimization_applies_between_aggregations(spark, how):
    skewed_key = when(col("id") % 10 > 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(0, 40_000, 1, 8).select(skewed_key, xxhash64("id").alias("value"))
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = skew_safe_lookup(
            df, df.filter("key < 20000").groupBy("key").count(), "key", how
        )
        plan = get_executed_plan(
            joined_df.groupBy("key").agg(*map(F.max, joined_df.columns))
        )
    assert "skew=true" in plan


def test_latest_per_key_returns_full_row_using_partial_aggregation(spark):
    rows = [(1, 1, "old"), (1, 2, None), (None, 1, "only")]
    latest_df = latest_per_key(
        create_literal_df(spark, rows, "key int, n int, note string"), "key", "n"
    )
    assert_rows(latest_df, rows[1:])
    assert "partial_max_by" in get_executed_plan(latest_df)
