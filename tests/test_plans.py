"""Test built-in jobs against SQL or brute-force results on realistic, edge-case and empty data."""

from __future__ import annotations

import math
import re
import sys
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest

from lakeops.plans import (
    asset_history,
    batch_jobs,
    bucket_reports,
    cache_jobs,
    capacity,
    ingest_reports,
    object_contents,
    set_filters,
    sql_reports,
    summary_tables,
    table_names,
)
from tests.awkward_tables import MARCH, result, write_tables
from tests.brute_force import parse_csv_rows, parse_valid_csv_records, read_table_rows
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_folder,
    connect_duckdb,
    get_executed_plan,
    collect_rows,
    settings,
)

JOBS_WITH_SQL = [
    asset_history.asset_lineage,
    asset_history.attempt_history,
    batch_jobs.error_kinds,
    batch_jobs.request_batches,
    batch_jobs.result_batch_summaries,
    bucket_reports.missing_outputs,
    bucket_reports.orphan_objects,
    bucket_reports.requested_folders_exist,
    bucket_reports.requested_listings,
    bucket_reports.requested_objects_exist,
    bucket_reports.usage_per_folder,
    cache_jobs.audit_cache,
    cache_jobs.daily_hit_rate,
    cache_jobs.refresh_flagged,
    cache_jobs.serve_reads,
    ingest_reports.create_requested_jobs,
    ingest_reports.files_without_job,
    ingest_reports.job_run_status,
    ingest_reports.runs_per_job,
    ingest_reports.schema_drift,
    object_contents.load_asset_metadata,
    object_contents.measure_new_models,
    object_contents.upload_asset_props,
    object_contents.upload_conflicts,
    set_filters.assets_in_lists,
    set_filters.results_of_parents,
    sql_reports.asset_details,
    sql_reports.count_profile,
    sql_reports.failed_against_succeeded,
    sql_reports.heavy_failed_assets,
    sql_reports.new_assets,
    sql_reports.reconcile_assets,
    sql_reports.search_errors,
    sql_reports.slowest_attempts,
    sql_reports.work_per_category,
    sql_reports.work_rollup,
    summary_tables.worker_run_report,
    table_names.cleaned_table_names,
    table_names.colliding_table_names,
    table_names.requested_tables_exist,
    table_names.resolved_names,
]


@pytest.mark.parametrize("job", JOBS_WITH_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, tables, job):
    sql = getattr(sys.modules[job.__module__], f"{job.__name__.upper()}_SQL")
    assert_matches_sql(job(spark, tables), sql, tables)


def test_history_handles_skewed_asset_spanning_partitions(spark, tables):
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, many_partitions_conf):
        history_df = asset_history.attempt_history(spark, tables)
        assert_matches_sql(history_df, asset_history.ATTEMPT_HISTORY_SQL, tables)


def test_history_shuffles_attempts_once_without_materializing(spark):
    plan = get_executed_plan(
        asset_history.attempt_history(spark, data_folder("sf0.01"))
    )
    main_branch = plan[: plan.index("FileScan")]
    assert (main_branch.count("Exchange"), main_branch.count("Window ")) == (1, 1)
    assert plan.count("FileScan") == plan.count("task_results.parquet")


def test_hot_key_sketches_are_merged_in_two_stages(spark):
    plan = get_executed_plan(capacity.hot_keys(spark, data_folder("sf0.01")))
    assert plan.count("Exchange") == 2


def test_rollup_avoids_per_asset_sums_and_broadcasts(spark):
    plan = get_executed_plan(sql_reports.work_rollup(spark, data_folder("sf0.01")))
    per_asset_aggs = re.findall(
        r"keys=\[[^\]]*asset_id[^\]]*\], functions=\[([^\]]*)\]", plan
    )
    assert set(per_asset_aggs) == {""}
    assert "Broadcast" not in plan


def test_rollup_counts_duplicates_and_distinguishes_null_keys_from_subtotals(
    spark, tmp_path
):
    results = [
        *[result(1, status="FAILURE")] * 2,
        result(2, step=None, status=None, duration_ms=-5),
        result(3, run_id=None, step=None, duration_ms=None),
        result(4, run_id="", asset_id=None, status="failure"),
    ]
    write_tables(tmp_path, {"task_results": results})
    expected = [
        (0, "nightly", "render", 2, 2, 1, 2000),
        (0, "nightly", None, 1, 0, 1, -5),
        (0, None, None, 1, 0, 1, None),
        (0, "", "render", 1, 0, 0, 1000),
        (1, "nightly", None, 3, 2, 1, 1995),
        (1, None, None, 1, 0, 1, None),
        (1, "", None, 1, 0, 0, 1000),
        (2, None, None, 5, 2, 1, 2995),
    ]
    assert_rows(sql_reports.work_rollup(spark, str(tmp_path)), expected)


def filter_get_requests(tables):
    requests = read_table_rows(tables, "object_requests")
    return [r for r in requests if r["verb"] == "get" and r["object_key"] is not None]


def csv_objects(tables):
    objects = read_table_rows(tables, "bucket_objects")
    return {
        o["object_key"]: o["body"] for o in objects if o["object_key"].endswith(".csv")
    }


def test_cleaned_column_names(spark, tables):
    expected = []
    for key, body in csv_objects(tables).items():
        header = next(iter(parse_csv_rows(body)), [])
        cleaned_names = [re.sub("[^a-zA-Z0-9]", "_", field) for field in header]
        name_counts = Counter(name.lower() for name in cleaned_names)
        for position, (field, name) in enumerate(zip(header, cleaned_names), start=1):
            expected.append((key, position, field, name, name_counts[name.lower()] > 1))
    assert_rows(table_names.clean_column_names(spark, tables), expected)


def test_refreshed_counts_are_loaded_only_from_bucket(spark, tables, lake):
    flagged_keys = {
        req["object_key"] for req in filter_get_requests(tables) if req["update_cache"]
    }
    expected = [
        (key, *record)
        for key, body in csv_objects(tables).items()
        if key in flagged_keys
        for record in parse_valid_csv_records(body, object_contents.COUNTS_SCHEMA)
    ]
    assert_rows(object_contents.refresh_and_load_counts(spark, tables, lake), expected)
    errors_df = lake.read_table("counts_problems")
    missing_keys = {key for key in flagged_keys if key.endswith(".csv")} - set(
        csv_objects(tables)
    )
    assert_rows(
        errors_df.where("reason = 'missing'").select("object_key"), zip(missing_keys)
    )
    bodies = (body for key, body in csv_objects(tables).items() if key in flagged_keys)
    n_records = sum(
        len(list(filter(None, parse_csv_rows(body)))[1:]) for body in bodies
    )
    assert errors_df.where("raw_line IS NOT NULL").count() == n_records - len(expected)


def test_working_set_estimate_is_within_two_percent(spark, tables):
    keys_by_day = defaultdict(list)
    for req in filter_get_requests(tables):
        keys_by_day[req["requested_at"].date()].append(req["object_key"])
    rows = capacity.working_set(spark, tables).collect()
    assert sorted(row.request_date for row in rows) == sorted(keys_by_day)
    for day, n_requests, daily_estimate, weekly_estimate in rows:
        weekly_keys = {
            key for age in range(7) for key in keys_by_day.get(day - timedelta(age), [])
        }
        assert n_requests == len(keys_by_day[day])
        assert daily_estimate == pytest.approx(len(set(keys_by_day[day])), rel=0.02)
        assert weekly_estimate == pytest.approx(len(weekly_keys), rel=0.02)


def test_hot_keys_includes_frequent_keys_and_excludes_rare_keys(spark, tables):
    counts = Counter(req["object_key"] for req in filter_get_requests(tables))
    threshold = counts.total() / 1000
    estimates = dict(capacity.hot_keys(spark, tables).collect())
    assert {key for key, count in counts.items() if count >= 2 * threshold} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert counts[key] >= threshold
        assert abs(estimate - counts[key]) <= threshold


def test_duration_quantiles_are_within_rank_tolerance(spark, tables):
    durations = defaultdict(list)
    for row in read_table_rows(tables, "task_results"):
        duration = row["duration_ms"]
        if row["status"] == "SUCCESS" and duration is not None and duration >= 0:
            durations[row["step"]].append(duration)
    rows = capacity.duration_quantiles(spark, tables).collect()
    assert {row.step: row.n_rows for row in rows} == {
        s: len(d) for s, d in durations.items()
    }
    for step, n_rows, *estimates in rows:
        sorted_ms = sorted(durations[step])
        tolerance = 0.001 * n_rows + 1
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = bisect_left(sorted_ms, estimate) + 1
            max_rank = bisect_right(sorted_ms, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * n_rows <= max_rank + tolerance


def test_every_held_out_attempt_has_valid_forecast(spark, tables):
    holdout_sql = "SELECT DISTINCT task_id, attempt, {} FROM task_results WHERE reported_at >= '2024-03-01'"
    durations_df = capacity.forecast_durations(spark, tables)
    assert_matches_sql(
        durations_df.drop("predicted_ms"), holdout_sql.format("duration_ms"), tables
    )
    assert all(0 < row.predicted_ms < math.inf for row in durations_df.collect())

    labeled_sql = (
        holdout_sql.format("status = 'FAILURE' AS failed")
        + " AND status IN ('SUCCESS', 'FAILURE')"
    )
    risks_df = capacity.forecast_failures(spark, tables)
    assert_matches_sql(risks_df.drop("risk"), labeled_sql, tables)
    assert all(0 <= row.risk <= 1 for row in risks_df.collect())


def test_duration_forecast_beats_median_baseline_on_held_out_attempts(spark, lake):
    tables = data_folder("sf0.01")
    predictions = (
        capacity.forecast_durations(spark, tables, lake)
        .where("duration_ms > 0")
        .collect()
    )
    model_error = sum(
        abs(math.log(r.predicted_ms / r.duration_ms)) for r in predictions
    ) / len(predictions)
    [(baseline_error,)] = connect_duckdb(tables).execute("""
        SELECT avg(abs(ln(median_ms / duration_ms))) FILTER (reported_at >= '2024-03-01')
        FROM (SELECT *, median(duration_ms) FILTER (reported_at < '2024-03-01')
                            OVER (PARTITION BY step) AS median_ms
              FROM (SELECT DISTINCT * FROM task_results WHERE duration_ms > 0))
        """).fetchall()
    assert model_error <= 0.7 * baseline_error
    metrics = lake.read_table("duration_forecast_quality").first()
    assert tuple(metrics) == pytest.approx(
        (len(predictions), model_error, baseline_error), rel=0.01
    )


def test_failure_forecast_auc_and_calibration_on_held_out_attempts(spark, lake):
    predictions_df = pd.DataFrame(
        collect_rows(capacity.forecast_failures(spark, data_folder("sf0.01"), lake))
    )
    failed = predictions_df[2]
    risk = predictions_df[3]
    u_statistic = risk.rank()[failed].sum() - failed.sum() * (failed.sum() + 1) / 2
    auc = u_statistic / (failed.sum() * (~failed).sum())
    assert auc >= 0.7
    assert_rows(lake.read_table("failure_forecast_quality"), [(float(auc),)])
    assert risk.mean() == pytest.approx(failed.mean(), abs=0.05)


def test_held_out_labels_do_not_leak_into_forecasts(spark, tmp_path_factory):
    training_rows = [
        result(
            n,
            duration_ms=100 * n,
            input_bytes=n,
            status="SUCCESS" if n % 3 else "FAILURE",
        )
        for n in range(1, 30)
    ]
    forecasts = []
    for outcome in ({"status": "SUCCESS"}, {"status": "FAILURE", "duration_ms": 10**9}):
        holdout_rows = [
            result(99, reported_at=datetime(2024, 3, 1), finished_at=MARCH, **outcome)
        ]
        folder = tmp_path_factory.mktemp("history")
        write_tables(folder, {"task_results": training_rows + holdout_rows})
        jobs = (capacity.forecast_durations, capacity.forecast_failures)
        forecasts.append([job(spark, str(folder)).first()[-1] for job in jobs])
    assert forecasts[0] == pytest.approx(forecasts[1])
