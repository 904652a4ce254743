"""Tests for streaming table updates with duplicates, late data and crash recovery."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from lakeops import ObjectCache
from lakeops.session import create_literal_df
from lakeops.sources.datasets import SCHEMAS
from lakeops.sources.load_tables import LoadTable, UpsertTable
from lakeops.streaming.cache_fill import (
    get_cache_request_stats,
    start_cache_fill_stream,
)
from lakeops.streaming.run_transitions import start_run_transitions_stream
from lakeops.streaming.task_results import (
    start_hourly_throughput_streams,
    start_latest_results_stream,
)
from tests.awkward_tables import HOUR, MARCH, MICROSECOND, make_asset, result
from tests.support import assert_rows, crash_at, collect_rows, settings, write_files


@pytest.fixture
def feed(spark, tmp_path_factory):
    """Return a function that appends a standard table's rows to a directory and streams from it."""
    source_dir = str(tmp_path_factory.mktemp("feed"))

    def append(table, *rows):
        if rows:
            create_literal_df(spark, rows, SCHEMAS[table]).write.mode("append").parquet(
                source_dir
            )
        return spark.readStream.schema(SCHEMAS[table]).parquet(source_dir)

    return append


def test_older_result_does_not_overwrite_newer_result(spark, lake, feed):
    assets_df = create_literal_df(spark, [make_asset(1)], SCHEMAS["assets"])

    def run_stream(*rows):
        start_latest_results_stream(
            lake, feed("task_results", *rows), assets_df
        ).awaitTermination()

    run_stream(
        result(1, output_key="old"), result(2, asset_id=404), result(3, step=None)
    )
    with crash_at(UpsertTable, "upsert", after=True), pytest.raises(
        StreamingQueryException
    ):
        run_stream(result(4, finished_at=MARCH, status=None))
    run_stream(result(5, finished_at=MARCH - MICROSECOND), result(2, 2, asset_id=404))
    latest_df = lake.read_table("latest_results").drop("step", "finished_at")
    assert_rows(
        latest_df, [(1, 4, 1, None, None, "props"), (404, 2, 2, "SUCCESS", None, None)]
    )


def test_hourly_throughput_counts_each_on_time_attempt_once(spark, lake, feed):
    def run_streams(*rows):
        hourly_query, side_output_query = start_hourly_throughput_streams(
            lake, feed("task_results", *rows)
        )
        side_output_query.awaitTermination()
        hourly_query.awaitTermination()

    next_day = MARCH + 24 * HOUR
    first = result(1, finished_at=MARCH, reported_at=next_day, status="FAILURE")
    early = result(2, finished_at=next_day + HOUR, reported_at=next_day, step=None)
    late = result(3, finished_at=MARCH, reported_at=next_day, duration_ms=None)
    too_late = result(4, finished_at=MARCH, reported_at=next_day + MICROSECOND)
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        run_streams(first, first, early)
        with crash_at(UpsertTable, "upsert", after=True), pytest.raises(
            StreamingQueryException
        ):
            run_streams(result(5, finished_at=MARCH, reported_at=next_day))
        run_streams(
            first,
            late,
            too_late,
            result(6, finished_at=None, reported_at=next_day + MICROSECOND),
        )
    assert_rows(
        lake.read_table("hourly_throughput"),
        [
            (datetime(2024, 3, 10, 2), "render", 3, 1, 2000),
            (datetime(2024, 3, 11, 3), None, 1, 0, 1000),
        ],
    )
    assert collect_rows(
        lake.read_table("hourly_throughput__not_on_time"), "task_id"
    ) == [(4,), (6,)]


def test_late_poll_corrects_run_transitions(lake, feed):
    def run_stream(*polls):
        rows = [
            (run_id, 1, MARCH + n * HOUR, state, None, 0, 0)
            for run_id, n, state in polls
        ]
        start_run_transitions_stream(lake, feed("run_polls", *rows)).awaitTermination()
        transitions_df = lake.read_table("run_transitions").orderBy(
            "job_run_id", "entered_at"
        )
        return [
            (row.life_cycle_state, row.n_polls, row.next_state)
            for row in transitions_df.collect()
        ]

    initial_polls = [
        (1, 1, "QUEUED"),
        (1, 900, "TERMINATED"),
        (1, 900, "TERMINATED"),
        (2, 1, "SKIPPED"),
    ]
    terminal_rows = [("TERMINATED", 1, None), ("SKIPPED", 1, None)]
    assert run_stream(*initial_polls) == [("QUEUED", 1, "TERMINATED"), *terminal_rows]
    with crash_at(UpsertTable, "upsert", after=True), pytest.raises(
        StreamingQueryException
    ):
        run_stream((1, 2, "RUNNING"), (1, 1, "QUEUED"))
    assert run_stream() == [
        ("QUEUED", 1, "RUNNING"),
        ("RUNNING", 1, "TERMINATED"),
        *terminal_rows,
    ]
    assert run_stream((1, 0, "RUNNING")) == [
        ("RUNNING", 2, "QUEUED"),
        ("QUEUED", 1, "TERMINATED"),
        *terminal_rows,
    ]


def test_cache_fills_incrementally_and_counts_each_request_once(
    lake, store, tmp_path, feed
):
    write_files(tmp_path, {"a": b"old", "b": b"old"})
    cache = ObjectCache(lake, store)

    def run_stream(*requests):
        rows = [(0, MARCH, None, *request) for request in requests]
        start_cache_fill_stream(
            cache, feed("object_requests", *rows)
        ).awaitTermination()

    run_stream(
        ("get", "a", None), ("get", "a", True), ("get", "b", False), ("list", "c", None)
    )
    first_load_last_id = cache.last_entry_id()
    write_files(tmp_path, {"a": b"new", "b": b"new"})
    with crash_at(LoadTable, "append", after=True), pytest.raises(
        StreamingQueryException
    ):
        run_stream(
            ("get", "a", False),
            ("get", "b", True),
            ("get", "x", True),
            ("get", None, True),
        )
    run_stream()
    stats_df = get_cache_request_stats(cache, first_load_last_id).drop("sha256")
    assert_rows(
        stats_df, [("a", 3, 1, "kept"), ("b", 2, 1, "fetched"), ("x", 1, 1, "missing")]
    )
    cached_rows = collect_rows(cache.entries(), "object_key", "body")
    assert cached_rows == [("a", b"old"), ("b", b"new"), ("b", b"old")]
