"""Tests for merges, incremental loads and tables partitioned by load number."""

from __future__ import annotations

import pytest

from lakeops import Lakehouse
from lakeops.errors import ColumnMismatch
from lakeops.session import to_struct_type, create_literal_df
from lakeops.sources.load_tables import LoadTable, UpsertTable
from lakeops.sources.table_updates import (
    copy_if_exists,
    deduplicate_table,
    load_increment,
    merge_into,
)
from tests.awkward_tables import MARCH, MICROSECOND
from tests.support import SimulatedCrash, assert_rows, crash_at, settings

VERSIONS_SCHEMA = "key bigint, version int, note string"


def test_copy_is_noop_when_source_is_missing(spark, lake):
    lake.write_table(spark.range(2), "source")
    assert copy_if_exists(lake, "source", "target")
    assert not copy_if_exists(lake, "absent", "target")
    assert lake.read_table("target").count() == lake.read_table("source").count() == 2


def test_deduplicate_treats_nulls_as_equal(spark, lake):
    rows = [(1, 1, None), (1, 1, None), (1, 2, None)]
    lake.write_table(create_literal_df(spark, rows, VERSIONS_SCHEMA), "t")
    deduplicate_table(lake, "t")
    assert_rows(lake.read_table("t"), rows[1:])


def test_merge_upserts_entire_row_with_highest_version_and_is_idempotent(spark, lake):
    existing = [(key, 2, "old", "kept") for key in (1, 2, 3, 4)]
    lake.write_table(
        create_literal_df(spark, existing, f"{VERSIONS_SCHEMA}, action string"), "t"
    )
    incoming = [(1, 1, "older"), (2, 2, "tie"), (3, 3, "new"), (3, 4, None)]
    incoming += [(5, 1, "a"), (5, 2, "b")]
    for _ in range(2):
        merge_into(
            lake,
            create_literal_df(spark, incoming, VERSIONS_SCHEMA),
            "t",
            "key",
            "version",
            "action",
        )
        changed = [(3, 4, None, "updated"), (5, 2, "b", "inserted")]
        assert_rows(
            lake.read_table("t"), [existing[0], existing[1], existing[3], *changed]
        )


def test_merge_matches_null_keys_and_skips_rewrite_when_unchanged(spark, lake):
    lake.write_table(create_literal_df(spark, [(None, 1, "old")], VERSIONS_SCHEMA), "t")
    updates_df = create_literal_df(spark, [(None, 2, "new")], VERSIONS_SCHEMA)
    merge_into(lake, updates_df, "t", "key", "version")
    files = lake.read_table("t").inputFiles()
    merge_into(lake, updates_df, "t", "key", "version")
    assert lake.read_table("t").inputFiles() == files
    assert_rows(lake.read_table("t"), [(None, 2, "new")])


@pytest.mark.parametrize("stop", [(LoadTable, "append"), (Lakehouse, "write_table")])
def test_incremental_load_retry_does_not_duplicate_rows(spark, lake, stop):
    rows = [(MARCH,), (MARCH,), (MARCH + MICROSECOND,), (MARCH + 2 * MICROSECOND,)]

    def load(n_rows):
        source_df = create_literal_df(spark, rows[:n_rows], "at timestamp_ntz")
        return load_increment(lake, source_df, "t", "at")

    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert [load(0), load(2)] == [1, 2]
        with crash_at(*stop), pytest.raises(SimulatedCrash):
            load(3)
        assert [load(3), load(4), load(4)] == [3, 4, 5]
    assert_rows(lake.read_table("t"), [(*row, n) for row, n in zip(rows, (2, 2, 3, 4))])


def test_load_table_appends_idempotently_and_evolves_schema(spark, lake):
    table = LoadTable(lake, "t")
    narrow_df = spark.sql("SELECT 1 AS a")
    wide_df = spark.sql("SELECT 'x' AS `b c`, 2 AS a")
    for load_no, df in ((0, narrow_df), (0, narrow_df), (1, wide_df)):
        table.prepare(df.schema)
        table.append(df, load_no=load_no)
    assert_rows(table.read(), [(1, None, 0), (2, "x", 1)])


def test_uncommitted_load_is_invisible_and_overwritten_on_retry(spark, lake):
    table = LoadTable(lake, "t")
    table.prepare(to_struct_type("id bigint"))
    location = (
        lake.sql("DESCRIBE EXTENDED t")
        .filter("col_name = 'Location'")
        .first()
        .data_type
    )
    spark.range(100).write.parquet(f"{location}/load_no=0")
    assert table.read().count() == 0
    table.append(spark.range(2), load_no=0)
    assert table.read().count() == 2


def test_prepare_rejects_unpartitioned_table_and_type_mismatch(spark, lake):
    lake.write_table(spark.range(2), "plain")
    with pytest.raises(ColumnMismatch, match="not partitioned"):
        LoadTable(lake, "plain").prepare(to_struct_type("id bigint"))
    LoadTable(lake, "t").prepare(to_struct_type("id bigint"))
    with pytest.raises(ColumnMismatch, match="other types"):
        LoadTable(lake, "t").prepare(to_struct_type("id string"))


def test_compaction_reduces_partitions_without_affecting_other_jobs_or_readers(
    spark, lake
):
    table = LoadTable(lake, "t", "job_id bigint, load_no bigint")
    table.prepare(to_struct_type("id bigint"))
    table.append(spark.range(100, 101), job_id=2, load_no=0)
    table.append(spark.range(1), job_id=1, load_no=0)
    snapshot_df = spark.read.parquet(*table.read().inputFiles())
    for load_no in (1, 2, 2, 3, 4, 4, 5, 6):
        table.fold_before(load_no, every=2, job_id=1)
        table.append(spark.range(load_no, load_no + 1), job_id=1, load_no=load_no)
    assert sorted(table.load_numbers(job_id=1)) == [-5, -3, 6]
    assert table.load_numbers(job_id=2) == [0]
    assert_rows(
        table.read().select("id", "job_id"), [*((n, 1) for n in range(7)), (100, 2)]
    )
    assert snapshot_df.count() == 2


def test_upsert_keeps_highest_version_across_replays_and_compaction(spark, lake):
    table = UpsertTable(lake, "t", "key", "version", compact_every=2)
    table.prepare(to_struct_type(VERSIONS_SCHEMA))
    loads = [
        [(1, 5, "a"), (None, 1, "b")],
        [(1, 4, "late")],
        [(None, 2, None)],
        [(2, 1, "c")],
    ]
    for load_no in (0, 1, 2, 2, 3, 3):
        table.upsert(create_literal_df(spark, loads[load_no], VERSIONS_SCHEMA), load_no)
    assert_rows(
        lake.sql("SELECT * FROM t"), [(1, 5, "a"), (None, 2, None), (2, 1, "c")]
    )
    assert lake.read_table("t__changes").count() == 3


def test_compaction_does_not_rewrite_large_old_load(spark, lake):
    table = UpsertTable(lake, "t", "key", "version", compact_every=3)
    table.prepare(to_struct_type(VERSIONS_SCHEMA))
    table.upsert(
        create_literal_df(
            spark, [(key, 0, "old") for key in range(50)], VERSIONS_SCHEMA
        ),
        0,
    )
    old_files = set(table.read().inputFiles())
    for load_no in range(1, 7):
        table.upsert(
            create_literal_df(
                spark, [(1, load_no, "new")] * (load_no < 5), VERSIONS_SCHEMA
            ),
            load_no,
        )
        assert lake.sql("SHOW PARTITIONS t__changes").count() <= 3
    assert old_files < set(table.read().inputFiles())
    assert_rows(table.read().filter("key < 2"), [(0, 0, "old"), (1, 4, "new")])


def test_merge_rewrites_only_affected_partitions(spark, lake):
    rows = {1: (1, 1, "a"), 2: (2, 1, "b"), 3: (3, 1, "b"), 4: (4, 1, None)}
    lake.write_table(
        create_literal_df(spark, rows.values(), VERSIONS_SCHEMA),
        "t",
        partition_by=["note"],
    )

    def merge_and_get_unchanged_partitions(row):
        old_files = set(lake.read_table("t").inputFiles())
        merge_into(
            lake,
            create_literal_df(spark, [row], VERSIONS_SCHEMA),
            "t",
            "key",
            "version",
        )
        rows[row[0]] = row
        assert_rows(lake.read_table("t"), rows.values())
        return {
            path.split("/")[-2]
            for path in old_files & set(lake.read_table("t").inputFiles())
        }

    assert merge_and_get_unchanged_partitions((4, 2, None)) == {"note=a", "note=b"}
    assert merge_and_get_unchanged_partitions((3, 2, None)) == {"note=a"}
    merge_and_get_unchanged_partitions((2, 2, "c"))
    assert not lake.table_exists("t__merging")
