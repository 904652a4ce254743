"""Tests for the file-backed read-through cache."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import isnotnull

from lakeops import FileCache, ObjectStore
from tests.support import (
    assert_rows,
    get_file_signatures,
    make_keys_df,
    read_files,
    write_files,
)


@pytest.fixture
def cache(spark, tmp_path):
    write_files(tmp_path / "bucket", {"changed": b"new", "deep/uncached": b""})
    write_files(tmp_path / "near", {"changed": b"old", "gone": b"last"})
    return FileCache(
        *(ObjectStore(spark, tmp_path / name, tasks=2) for name in ("bucket", "near"))
    )


def fetch_from_cache(cache, *keys, **options):
    served_df = cache.serve(make_keys_df(cache.near.spark, *keys), **options)
    return served_df.select("object_key", "served_from", "body")


def test_serves_hits_from_cache_and_fetches_misses_once(cache, tmp_path):
    missing_keys = ["x", "../bucket/changed", None]
    assert_rows(
        fetch_from_cache(
            cache, "changed", "gone", "deep/uncached", "deep/uncached", *missing_keys
        ),
        [("changed", "cache", b"old"), ("gone", "cache", b"last")]
        + [("deep/uncached", "bucket", b"")] * 2
        + [(key, "missing", None) for key in missing_keys],
    )
    signatures_before = get_file_signatures(tmp_path)
    assert_rows(
        fetch_from_cache(cache, "deep/uncached"), [("deep/uncached", "cache", b"")]
    )
    assert get_file_signatures(tmp_path) == signatures_before


def test_forced_refresh_overwrites_without_evicting(cache, tmp_path):
    served_df = fetch_from_cache(
        cache, "changed", "gone", force=isnotnull("object_key")
    )
    assert_rows(served_df, [("changed", "bucket", b"new"), ("gone", "cache", b"last")])
    assert read_files(tmp_path / "near") == {"changed": b"new", "gone": b"last"}
