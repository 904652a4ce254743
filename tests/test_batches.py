"""Tests for batch assignment and batch processing."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc

from lakeops import assign_batches, map_batches, process_batches
from lakeops.operators import batches
from lakeops.session import create_literal_df
from lakeops.sources.datasets import SCHEMAS
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import assert_rows, get_executed_plan, collect_rows, settings


@pytest.fixture(autouse=True)
def many_slices(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


@pytest.mark.parametrize("n_rows", [0, 1, 7, 8, 200])
def test_assign_batches_preserves_order_across_partitions(spark, n_rows):
    batched_df = assign_batches(
        spark.range(n_rows).repartition(5).orderBy(desc("id")), 7
    )
    assert_rows(batched_df, [(n_rows - 1 - n, *divmod(n, 7)) for n in range(n_rows)])
    assert "SinglePartition" not in get_executed_plan(batched_df)


def test_duplicate_sort_keys_do_not_affect_batch_sizes(spark):
    sorted_df = spark.range(100).select((col("id") % 2).alias("key")).orderBy("key")
    assert_rows(
        assign_batches(sorted_df, 30), [(n // 50, *divmod(n, 30)) for n in range(100)]
    )


def test_non_positive_batch_size_fails_fast(spark, lake):
    calls = [
        lambda: assign_batches(spark.range(1), 0),
        lambda: process_batches(spark.range(1), print, "id bigint", -1),
        lambda: map_batches(spark.range(1), print, "id bigint", 0),
        lambda: lake.process_query("SELECT * FROM absent", 0, print, "id bigint"),
    ]
    for call in calls:
        with pytest.raises(ValueError, match="batch size"):
            call()


def test_callback_receives_complete_sorted_batches(lake):
    result_df = lake.process_query(
        "SELECT id FROM range(100) WHERE id < :n ORDER BY id DESC",
        4,
        lambda batch_id, batch: pd.DataFrame(
            {"batch": [batch_id], "ids": [list(batch["id"])]}
        ),
        "batch bigint, ids array<bigint>",
        {"n": 10},
    )
    assert collect_rows(result_df) == [
        (0, [9, 8, 7, 6]),
        (1, [5, 4, 3, 2]),
        (2, [1, 0]),
    ]


def test_process_batches_preserves_existing_batch_columns(spark):
    df = spark.sql(
        "SELECT id + 5 AS batch_id, 'x' AS batch_offset FROM range(3) ORDER BY id"
    )
    assert_rows(process_batches(df, lambda _, batch: batch, df.schema, 2), df.collect())


@pytest.mark.parametrize(
    ("batch_size", "sizes"), [(3, [1, 1, 3, 3, 3, 3]), (6, [1, 1, 6, 6])]
)
def test_mapped_batches_are_never_empty_or_oversized(spark, batch_size, sizes):
    df = spark.range(0, 28, 1, 4).where("id < 14")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        sizes_df = map_batches(
            df,
            lambda batch: pa.table({"n": [len(batch)]}),
            "n int",
            batch_size,
            as_arrow=True,
        )
        assert_rows(sizes_df, zip(sizes))


@pytest.mark.parametrize("as_arrow", [False, True])
def test_all_data_types_round_trip(spark, as_arrow):
    assets_df = create_literal_df(
        spark, EDGE_CASE_TABLES["assets"], SCHEMAS["assets"]
    ).orderBy("asset_id")
    mapped_df = map_batches(
        assets_df, lambda batch: batch, assets_df.schema, 4, as_arrow=as_arrow
    )
    processed_df = process_batches(
        assets_df, lambda _, batch: batch, assets_df.schema, 4, as_arrow=as_arrow
    )
    assert_rows(mapped_df, EDGE_CASE_TABLES["assets"])
    assert_rows(processed_df, EDGE_CASE_TABLES["assets"])


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_only_batches_spanning_partitions_are_shuffled(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(batches, "_MAX_BROADCAST_IDS", max_broadcast)
    result_df = process_batches(
        spark.range(500).repartition(5).orderBy("id"),
        lambda batch_id, batch: {"batch": [batch_id], "ids": [list(batch["id"])]},
        "batch bigint, ids array<bigint>",
        7,
        finished=spark.range(3),
    )
    assert_rows(
        result_df, [(n, list(range(500))[7 * n : 7 * n + 7]) for n in range(3, 72)]
    )
    assert get_executed_plan(result_df).count("Exchange hashpartitioning") == 1
