"""Tests for the read-through object cache, using real files as the source."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from lakeops import FileCache, Lakehouse, ObjectCache, ObjectStore
from lakeops.sources.cache import audit_cache_freshness
from tests.support import (
    SimulatedCrash,
    assert_rows,
    crash_at,
    make_keys_df,
    collect_rows,
    write_files,
)


@pytest.fixture
def cache(spark, lake, store, tmp_path):
    """Cache three objects, then modify one and delete another in the source store."""
    write_files(
        tmp_path, {"same": b"", "changed": b"old", "gone": b"last", "uncached": b"new"}
    )
    ObjectCache(lake, store).fill(make_keys_df(spark, "same", "changed", "gone"))
    write_files(tmp_path, {"changed": b"new"})
    (tmp_path / "gone").unlink()
    return ObjectCache(lake, store)


def fetch_from_cache(cache, *keys, **options):
    served_df = cache.serve(make_keys_df(cache.lake.spark, *keys), **options)
    return collect_rows(served_df, "object_key", "served_from", "body")


def test_fetches_only_cache_misses_and_caches_them_once(cache):
    assert fetch_from_cache(
        cache, "changed", "gone", "same", "uncached", "uncached", "x", None
    ) == [
        ("changed", "cache", b"old"),
        ("gone", "cache", b"last"),
        ("same", "cache", b""),
        ("uncached", "bucket", b"new"),
        ("uncached", "bucket", b"new"),
        ("x", "missing", None),
        (None, "missing", None),
    ]
    assert fetch_from_cache(cache, "uncached") == [("uncached", "cache", b"new")]
    assert cache.entries().count() == 4


def test_request_can_force_refresh(cache):
    assert fetch_from_cache(
        cache, "changed", "gone", "same", force=col("object_key") != "same"
    ) == [
        ("changed", "bucket", b"new"),
        ("gone", "cache", b"last"),
        ("same", "cache", b""),
    ]


def test_refresh_upserts_without_evicting(spark, cache):
    outcomes_df = cache.refresh(
        make_keys_df(spark, "changed", "changed", "gone", "uncached", "x", None)
    )
    assert dict(collect_rows(outcomes_df, "object_key", "outcome")) == {
        "changed": "replaced",
        "gone": "failed",
        "same": "kept",
        "uncached": "added",
    }
    assert fetch_from_cache(cache, "changed") == [("changed", "cache", b"new")]
    assert cache.entries().count() == 5


def test_compaction_preserves_current_entries_even_if_interrupted(spark, cache):
    cache.fetch_fresh(make_keys_df(spark, "changed"))
    rows_before = collect_rows(cache.current())
    with crash_at(Lakehouse, "_create", after=True), pytest.raises(SimulatedCrash):
        cache.compact()
    assert collect_rows(cache.current()) == rows_before
    stats_df = cache.compact().select("object_key", "n_dropped", "bytes_freed")
    assert_rows(stats_df, [("changed", 1, 3), ("gone", 0, 0), ("same", 0, 0)])
    assert collect_rows(cache.entries()) == rows_before


def test_audit_detects_stale_entry_with_unchanged_size(cache):
    audit_df = audit_cache_freshness(cache.entries(), cache.source).select(
        "object_key", "freshness"
    )
    assert_rows(audit_df, [("changed", "stale"), ("gone", "gone"), ("same", "fresh")])


def test_inherited_entries_are_served_without_being_copied(lake, store, cache):
    child_cache = ObjectCache(lake, store, "heir", inherited=cache.entries())
    assert fetch_from_cache(child_cache, "changed", "uncached") == [
        ("changed", "cache", b"old"),
        ("uncached", "bucket", b"new"),
    ]
    child_cache.fetch_fresh(make_keys_df(lake.spark, "changed"))
    assert fetch_from_cache(child_cache, "changed") == [("changed", "cache", b"new")]
    assert collect_rows(lake.read_table("heir"), "object_key") == [
        ("changed",),
        ("uncached",),
    ]
    assert cache.entries().count() == 3


def test_fetch_allocates_one_entry_id(spark, cache):
    cache.fetch_fresh(make_keys_df(spark, "same", "changed", "uncached"))
    assert cache.last_entry_id() == 2


def test_writes_with_colliding_entry_ids_are_deduplicated(spark, cache, monkeypatch):
    monkeypatch.setattr(ObjectCache, "last_entry_id", lambda _: 1)
    for _ in range(2):
        assert cache.fetch_fresh(make_keys_df(spark, "uncached")).count() == 1
    assert fetch_from_cache(cache, "uncached") == [("uncached", "cache", b"new")]
    cache.compact()
    assert cache.entries().filter("object_key = 'uncached'").count() == 1


def test_strict_read_raises_on_missing_key(spark, cache, tmp_path_factory):
    cache_store = ObjectStore(spark, tmp_path_factory.mktemp("near"), tasks=1)
    for cache_impl in (cache, FileCache(cache.source, cache_store)):
        assert (
            cache_impl.serve(make_keys_df(spark, "uncached"), strict=True).first().body
            == b"new"
        )
        with pytest.raises(FileNotFoundError, match="absent"):
            cache_impl.serve(make_keys_df(spark, "same", "absent"), strict=True)
