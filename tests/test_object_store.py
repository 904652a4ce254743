"""Tests for bulk object store listing, reads and writes, using real files."""

from __future__ import annotations

import gc
import hashlib
import os
import subprocess
import sys
import weakref

import pytest

from lakeops import ObjectStore
from lakeops.session import create_literal_df
from lakeops.sources import object_store
from tests.support import assert_rows, read_files, collect_rows, write_files


def test_list_traverses_nested_folders_in_multiple_passes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(object_store, "_FIRST_PASS_FOLDERS", 1)
    monkeypatch.setattr(object_store, "_LATER_PASS_FOLDERS", 2)
    keys = [f"{a}/{b}/{c}/file" for a in "ab" for b in "cde" for c in "fghi"] + [
        "a/file"
    ]
    write_files(tmp_path, dict.fromkeys(keys, b""))
    listing_df = ObjectStore(spark, tmp_path, tasks=2, threads=3).list()
    assert_rows(listing_df.select("object_key"), zip(keys))


@pytest.mark.parametrize("spread", [True, False])
def test_put_writes_once_and_reports_errors_per_row(spark, tmp_path, spread):
    write_files(tmp_path, {"bucket/old": b"old", "bucket/folder/file": b""})
    valid = {"old": "é", "new/deep/empty": "", "x.gz": "plain"}
    invalid = {
        "null": None,
        "../escape": "x",
        None: "x",
        "folder": "x",
        "folder/file/below": "x",
    }
    objects_df = create_literal_df(
        spark, (valid | invalid).items(), "object_key string, body string"
    )
    outcomes_df = ObjectStore(spark, tmp_path / "bucket").put(objects_df, spread=spread)
    expected_files = {f"bucket/{key}": body.encode() for key, body in valid.items()}
    assert read_files(tmp_path) == expected_files | {"bucket/folder/file": b""}

    write_files(tmp_path, {"bucket/old": b"changed since"})
    for key, success, error_text in collect_rows(outcomes_df):
        assert success == (key in valid) == (error_text is None)
    assert (tmp_path / "bucket/old").read_bytes() == b"changed since"
