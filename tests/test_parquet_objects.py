"""Tests for exporting DataFrames as Parquet objects and reading them back."""

from __future__ import annotations

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from lakeops.errors import UnsafeKey
from lakeops.session import create_literal_df
from lakeops.sources.datasets import SCHEMAS
from lakeops.sources.parquet_objects import (
    export_batches,
    export_parquet,
    load_parquet_objects,
    read_batches,
    read_parquet,
    read_parquet_objects,
)
from tests.awkward_tables import (
    EDGE_CASE_TABLES,
    partially_corrupt_parquet,
    parquet_bytes,
)
from tests.support import (
    assert_rows,
    read_files,
    collect_rows,
    settings,
    write_files,
)


def test_export_overwrites_previous_output_and_preserves_values(spark, store):
    assets_df = create_literal_df(spark, EDGE_CASE_TABLES["assets"], SCHEMAS["assets"])
    key = "a [1]/b%.parquet"
    assert export_parquet(spark.range(50), store, key)
    assert export_parquet(assets_df, store, key)
    assert_rows(read_parquet(store, key), EDGE_CASE_TABLES["assets"])
    assert export_parquet(assets_df.where("false"), store, key)
    assert read_parquet(store, key).schema == assets_df.schema
    assert read_parquet(store, key).isEmpty()


def test_export_reports_failure_and_rejects_store_root(spark, store, tmp_path):
    write_files(tmp_path, {"file": b"in the way"})
    assert not export_parquet(spark.range(1), store, "file/below")
    with pytest.raises(UnsafeKey):
        export_parquet(spark.range(1), store, "")


def test_export_preserves_output_on_failure_and_supports_in_place_rewrite(spark, store):
    assert export_parquet(pd.DataFrame({"id": [1, 2]}), store, "out")
    assert not export_parquet(
        spark.sql("SELECT 1 DIV id AS id FROM range(2)"), store, "out"
    )
    assert export_parquet(read_parquet(store, "out").where("id > 1"), store, "out")
    assert_rows(read_parquet(store, "out"), [(2,)])


def test_export_overwrites_object_but_not_unrelated_folder(spark, store, tmp_path):
    write_files(
        tmp_path, {"data/model.obj": b"v 1", "one.parquet": parquet_bytes(id=[7])}
    )
    assert not export_parquet(spark.range(1), store, "data")
    assert read_files(tmp_path / "data") == {"model.obj": b"v 1"}
    assert export_parquet(spark.range(1), store, "one.parquet")
    assert_rows(read_parquet(store, "one.parquet"), [(0,)])


def test_objects_are_fully_loaded_or_reported_as_unreadable(lake, store, tmp_path):
    readable = {
        "p/_a.parquet": parquet_bytes(x=["x"], id=[1]),
        "p/b.parquet": parquet_bytes(y=[2]),
    }
    # Synthetic test files, deliberately corrupted.
    unreadable = {
        "p/empty.parquet": b"",
        "p/half.parquet": partially_corrupt_parquet(),
        "p/text.parquet": parquet_bytes(id=["no number"]),
    }
    write_files(
        tmp_path, readable | unreadable | {"p/other.txt": b"", "q.parquet": b""}
    )
    loaded_df = load_parquet_objects(lake, store, "p/", "id bigint, y int", "t")
    assert_rows(loaded_df, [("p/_a.parquet", 1, None), ("p/b.parquet", None, 2)])
    assert_rows(lake.read_table("t__unreadable").select("object_key"), zip(unreadable))


def test_native_scan_splits_large_object_by_row_group(spark, store, tmp_path):
    large_parquet = parquet_bytes(row_group_size=100, id=range(1000), ID=range(1000))
    write_files(tmp_path, {"12:30 big.parquet": large_parquet})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        df = read_parquet_objects(store, "", "id bigint").rows
    assert_rows(df.select("id"), zip(range(1000)))
    assert df.select(spark_partition_id()).distinct().count() > 1
    assert any(path.endswith("big.parquet") for path in df.inputFiles())


def test_read_batches_returns_batch_ids_and_raises_on_corrupt_file(
    spark, store, tmp_path
):
    export_batches(spark.range(3).orderBy("id"), store, "v2/out", 2)
    batches_df = read_batches(store, "v2/out", "id bigint")
    assert collect_rows(batches_df, "batch_id", "id") == [(0, 0), (0, 1), (1, 2)]
    # Synthetic test file, deliberately corrupted.
    write_files(tmp_path, {"v2/out/1.parquet": b"cut"})
    with pytest.raises(OSError, match="1.parquet"):
        read_batches(store, "v2/out", "id bigint")
