"""Tests for task models and their evaluation metrics, using cases that can be verified by hand."""

from __future__ import annotations

import math

import pytest

from lakeops.operators.task_models import (
    evaluate_duration_predictions,
    learn_duration,
    compute_roc_auc,
)
from lakeops.session import create_literal_df

ATTEMPTS_SCHEMA = (
    "step string, worker string, attempt int, input_bytes bigint, duration_ms bigint"
)


def assert_predicts_durations(train_df):
    for row in learn_duration(train_df).predict(train_df, "predicted").collect():
        assert row.predicted == pytest.approx(row.duration_ms, rel=0.01)


def test_duration_model_fits_multiplicative_effects(spark):
    rows = [
        (step, worker, 1, size, size * step_factor * worker_factor)
        for step, step_factor in {"render": 9, None: 2}.items()
        for worker, worker_factor in {"gpu": 1, "cpu": 4}.items()
        for size in (10, 11, 300, 50_000)
    ]
    assert_predicts_durations(create_literal_df(spark, rows, ATTEMPTS_SCHEMA))


def test_duration_model_fits_high_cardinality_worker_effects(spark):
    rows = [("render", f"worker {n}", 1, 10, 1000 * (1 + n % 7)) for n in range(5000)]
    assert_predicts_durations(create_literal_df(spark, rows, ATTEMPTS_SCHEMA))


def test_baseline_uses_step_median_with_global_median_fallback(spark):
    train_rows = [("a", 10), (None, 1000), ("b", 100), ("b", -1)]
    test_rows = [("a", 20, 20.0), (None, 500, 500.0), ("new", 200, 25.0), ("a", 0, 1.0)]
    metrics_df = evaluate_duration_predictions(
        create_literal_df(
            spark, test_rows, "step string, duration_ms bigint, predicted_ms double"
        ),
        create_literal_df(spark, train_rows, "step string, duration_ms bigint"),
    )
    assert tuple(metrics_df.first()) == pytest.approx((3, math.log(8) / 3, math.log(2)))


def test_roc_auc_counts_ties_as_half(spark):
    rows = [(0.9, True), (0.5, True), (0.5, False), (0.1, False)]
    scored_df = create_literal_df(spark, rows, "risk double, failed boolean")
    assert compute_roc_auc(scored_df) == 3.5 / 4
    assert math.isnan(compute_roc_auc(scored_df.filter("failed")))


def test_roc_auc_distinguishes_adjacent_float_scores(spark):
    rows = [(0.5, False), (math.nextafter(0.5, 1), True)]
    assert (
        compute_roc_auc(create_literal_df(spark, rows, "risk double, failed boolean"))
        == 1
    )
