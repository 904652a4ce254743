"""Tests for copying, uploading, downloading and syncing between object stores."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql.functions import col

from lakeops import ObjectStore
from lakeops.session import create_literal_df
from lakeops.sources import transfers
from lakeops.sources.datasets import SCHEMAS
from tests.support import (
    assert_rows,
    get_file_signatures,
    make_keys_df,
    read_files,
    collect_rows,
    write_files,
)


@pytest.fixture
def disk(spark, tmp_path):
    write_files(tmp_path / "disk", {f"out/{n}": str(n) * n for n in range(6)})
    return ObjectStore(spark, tmp_path / "disk", tasks=1)


@pytest.fixture
def bucket(spark, tmp_path):
    return ObjectStore(spark, tmp_path / "bucket", tasks=3, threads=2)


def upload_tasks(spark, *pairs):
    rows = [(n, source, target, None) for n, (source, target) in enumerate(pairs)]
    return create_literal_df(spark, rows, SCHEMAS["upload_tasks"])


def test_copies_to_same_target_match_sequential_execution(
    spark, tmp_path, disk, bucket
):
    variants = [("out/1", False), ("out/2", None), ("out/3", True), ("absent", True)]
    source_files = read_files(tmp_path / "disk")
    expected_files = {}
    requests = []
    expected_outcomes = []
    for case_id, (target_exists, *copies) in enumerate(
        product([False, True], variants, variants, variants)
    ):
        key = f"target/{case_id}"
        if target_exists:
            expected_files[key] = b"there before"
            write_files(tmp_path / "bucket", {key: expected_files[key]})
        for source, overwrite in copies:
            outcome = "exists" if key in expected_files and not overwrite else "copied"
            outcome = outcome if source in source_files else "missing"
            if outcome == "copied":
                expected_files[key] = source_files[source]
            expected_outcomes.append((len(requests), outcome))
            requests.append((len(requests), source, key, overwrite))
    tasks_df = create_literal_df(spark, requests[::-1], SCHEMAS["upload_tasks"])
    outcomes_df = transfers.upload_to_volume(tasks_df, disk, bucket)
    assert_rows(outcomes_df.select("upload_id", "outcome"), expected_outcomes)
    assert read_files(tmp_path / "bucket") == expected_files


def test_upload_reports_failures_as_rows_with_error_text(spark, tmp_path, disk, bucket):
    write_files(tmp_path / "bucket", {"file": b"in the way"})
    failing_pairs = [
        ("out", "b"),
        (None, "b"),
        ("out/1", "../b"),
        ("out/1", None),
        ("out/1", "file/b"),
    ]
    outcomes_df = transfers.upload_files(
        upload_tasks(spark, ("out/0", "a"), *failing_pairs), disk, bucket
    )
    flagged_df = outcomes_df.withColumn("explained", col("error_text").isNotNull())
    assert collect_rows(
        flagged_df, "upload_id", "success", "outcome", "size_bytes", "explained"
    ) == [
        (0, True, "copied", 0, False),
        (1, False, "missing", None, True),
        (2, False, "missing", None, True),
        (3, False, "unsafe", None, True),
        (4, False, "unsafe", None, True),
        (5, False, "failed", None, True),
    ]
    assert read_files(tmp_path / "bucket") == {"a": b"", "file": b"in the way"}
    assert not (tmp_path / "b").exists()


def test_resume_upload_reports_invalid_superseded_and_pending_tasks(
    spark, disk, bucket
):
    pairs = [
        ("out/1", "a"),
        ("out/2", "a"),
        ("absent", "a"),
        ("out/3", "b/"),
        ("out/2", "c"),
    ]
    outcomes_df = transfers.resume_upload(
        upload_tasks(spark, *pairs), disk, bucket, stop_after=1
    )
    unsent_rows = [
        (outcome, 0) for outcome in ("missing", "pending", "superseded", "unsafe")
    ]
    assert collect_rows(outcomes_df, "outcome", "bytes_sent") == [
        ("added", 2),
        *unsent_rows,
    ]


def test_download_without_overwrite_skips_existing_files(spark, tmp_path, disk, bucket):
    write_files(tmp_path / "bucket", {"out/1": b"fresh", "new/deep": b"new"})
    keys_df = make_keys_df(
        spark, "out/1", "new/deep", "new/deep", "new", "../disk/out/2", None
    )
    outcomes_df = transfers.download_objects(keys_df, bucket, disk, overwrite=False)
    assert dict(collect_rows(outcomes_df, "object_key", "outcome")) == {
        "out/1": "exists",
        "new/deep": "downloaded",
        "new": "missing",
        "../disk/out/2": "unsafe",
    }
    assert [disk.files.read(key) for key in ("out/1", "new/deep")] == [b"1", b"new"]


def test_copy_folder_preserves_layout_and_is_idempotent(tmp_path, disk, bucket):
    write_files(
        tmp_path / "bucket", {"data/a/_b": b"", "data/c": b"c", "database": b"no"}
    )
    for expected in ("copied", "exists"):
        outcomes_df = transfers.copy_folder(bucket, "data", disk, "mirror/")
        assert collect_rows(outcomes_df, "outcome") == [(expected,)] * 2
    assert read_files(tmp_path / "disk/mirror") == {"a/_b": b"", "c": b"c"}


def test_sync_copies_only_new_or_changed_files_and_deletes_nothing(
    tmp_path, disk, bucket
):
    write_files(
        tmp_path / "bucket", {"0": b"", "1": b"1", "2": b"xx", "3": b"x", "extra": b"x"}
    )
    outcomes_df = transfers.sync_folder(disk, "out", bucket, "")
    assert collect_rows(outcomes_df, "target_key", "outcome", "bytes_sent") == [
        ("0", "unchanged", 0),
        ("1", "unchanged", 0),
        ("2", "replaced", 2),
        ("3", "replaced", 3),
        ("4", "added", 4),
        ("5", "added", 5),
    ]
    assert read_files(tmp_path / "bucket") == read_files(tmp_path / "disk/out") | {
        "extra": b"x"
    }
    signatures = get_file_signatures(tmp_path / "bucket")
    transfers.sync_folder(disk, "out", bucket, "")
    assert get_file_signatures(tmp_path / "bucket") == signatures
