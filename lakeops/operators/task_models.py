"""Learning from past attempts how long a task takes and how likely it is to fail.

Both models see only what is known before an attempt starts: ``step``, ``worker``,
``input_bytes`` and ``attempt``. Attempts with like inputs are first averaged into one weighted
example, so the history is read once however often the fit iterates. Every step, worker and attempt
number gets an effect of its own. The effects are a table that a prediction joins, also in a stream.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    percentile_approx,
    rint,
    when,
)

from lakeops.operators.batches import number_rows
from lakeops.operators.joins import lookup
from lakeops.scratch import materialize
from lakeops.session import as_frame

_CATEGORICAL = ("step", "worker", "attempt")

# The working columns for an attempt's categories: those above, and whether its size is known.
_CATEGORY_COLUMNS = [f"_{name}" for name in (*_CATEGORICAL, "size")]

_FIT = {"weightCol": "weight", "regParam": 1e-4, "tol": 1e-5}

# Input sizes whose logarithms round alike to this step are like inputs.
_LOG_BYTES_STEP = 0.25

# Predicted durations stay between one millisecond and about a century.
_MAX_LOG_MS = 29.0


@dataclass(frozen=True)
class LinearModel:
    """An intercept, a weight for the logarithm of the input size, and an effect per category."""

    intercept: float
    size_weight: float
    effects: DataFrame
    response: Callable[[Column], Column]

    def predict(self, attempts: DataFrame, column: str) -> DataFrame:
        """Add the prediction, which is never null. An unseen category has no effect."""
        effects = sum(coalesce(name, lit(0.0)) for name in _CATEGORY_COLUMNS)
        score = _log_bytes() * self.size_weight + effects + self.intercept
        joined = _translated(attempts.withColumns(_categories()), self.effects)
        return joined.withColumn(column, self.response(score)).drop(*_CATEGORY_COLUMNS)


def learn_duration(history: DataFrame) -> LinearModel:
    """A model of an attempt's milliseconds, from rows whose ``duration_ms`` is above 0.

    The logarithm is fitted, since a slow worker or a large input multiplies the duration.
    """
    return _fit(
        _averaged(history.filter(col("duration_ms") > 0), log("duration_ms")),
        LinearRegression(solver="l-bfgs", **_FIT),
        lambda score: exp(least(greatest(score, lit(0.0)), lit(_MAX_LOG_MS))),
    )


def learn_risk(history: DataFrame) -> LinearModel:
    """A model of the probability that an attempt fails, from rows that have ``failed``."""
    return _fit(
        _averaged(history, col("failed"), "failed"),
        LogisticRegression(family="binomial", standardization=False, **_FIT),
        lambda score: 1 / (1 + exp(-score)),
    )


def duration_errors(predicted: DataFrame, history: DataFrame) -> DataFrame:
    """One row: the ``model_error`` of ``predicted_ms`` beside a ``baseline_error``.

    An error is the mean absolute logarithm of predicted over true duration. The baseline predicts
    each step's median duration in ``history``, or the overall median for an unseen step.
    """
    measured = col("duration_ms") > 0
    median = percentile_approx("duration_ms", 0.5).alias("median_ms")
    # In an array, the null step matches itself and differs from the null of the overall median.
    step = array("step").alias("step")
    past = history.filter(measured).select(step, "duration_ms")
    medians = materialize(past.rollup("step").agg(median), "medians")
    later = predicted.filter(measured).select(step, "duration_ms", "predicted_ms")
    baseline = coalesce(
        "median_ms", medians.filter("step IS NULL").select("median_ms").scalar()
    )

    def error(guess: str) -> Column:
        return avg(F.abs(log(col(guess) / col("duration_ms"))))

    return (
        lookup(later, medians, "step")
        .withColumn("baseline_ms", baseline)
        .agg(
            count("*").alias("n_attempts"),
            error("predicted_ms").alias("model_error"),
            error("baseline_ms").alias("baseline_error"),
        )
    )


def ranking_quality(scored: DataFrame) -> float:
    """The share of failure-success pairs in which the failure has the higher ``risk``.

    It follows from the failures' mean rank among all exact risks, and ties count half.
    """
    ordered = scored.select("risk", "failed").orderBy(
        "risk", monotonically_increasing_id()
    )
    levels = number_rows(ordered).groupBy("risk")
    levels = levels.agg(avg("row_no"), count_if("failed"), count_if(~col("failed")))
    totals = levels.toDF("risk", "rank", "failures", "successes")
    ranks, failures, successes = totals.selectExpr(
        "sum(rank * failures)", "sum(failures)", "sum(successes)"
    ).first()
    if not failures or not successes:
        return math.nan
    return (ranks - failures * (failures - 1) / 2) / (failures * successes)


def _fit(
    examples: DataFrame, regression: Estimator, response: Callable[[Column], Column]
) -> LinearModel:
    examples = materialize(examples, "examples")
    names = examples.select(
        explode(array(*_CATEGORY_COLUMNS)).alias("category")
    ).distinct()
    if examples.isEmpty():
        return LinearModel(0.0, 0.0, names.withColumn("effect", lit(0.0)), response)
    slots = materialize(number_rows(names.orderBy("category"), "slot"), "categories")
    numbered = _translated(examples, slots)

    one_hot = [f"{name}_one_hot" for name in _CATEGORY_COLUMNS]
    encoder = OneHotEncoder(
        inputCols=_CATEGORY_COLUMNS, outputCols=one_hot, dropLast=False
    )
    encoder = encoder.fit(numbered)
    assembler = VectorAssembler(inputCols=["log_bytes", *one_hot], outputCol="features")
    fitted = regression.fit(assembler.transform(encoder.transform(numbered)))

    weights = fitted.coefficients.toArray()
    by_slot = np.bincount(
        np.concatenate(list(map(np.arange, encoder.categorySizes))), weights[1:]
    )
    table = pa.table({"slot": np.arange(len(by_slot)), "effect": by_slot})
    effects = slots.join(as_frame(examples.sparkSession, table), "slot").drop("slot")
    effects = materialize(effects, "effects")
    return LinearModel(fitted.intercept, float(weights[0]), effects, response)


def _averaged(history: DataFrame, label: Column, *kept_apart: str) -> DataFrame:
    size_class = rint(_log_bytes() / _LOG_BYTES_STEP).alias("size_class")
    return (
        history.withColumns(_categories())
        .groupBy(*_CATEGORY_COLUMNS, size_class, *kept_apart)
        .agg(
            count("*").alias("weight"),
            avg(_log_bytes()).alias("log_bytes"),
            avg(label.cast("double")).alias("label"),
        )
    )


def _translated(rows: DataFrame, by_category: DataFrame) -> DataFrame:
    """Replace each category by its value in a table of two columns, or by null."""
    for name in _CATEGORY_COLUMNS:
        named = rows.withColumnRenamed(name, "_category")
        rows = lookup(named, by_category.toDF("_category", name), "_category").drop(
            "_category"
        )
    return rows


def _log_bytes() -> Column:
    return when(col("input_bytes") > 0, log("input_bytes")).otherwise(0.0)


def _categories() -> dict[str, Column]:
    named = [concat_ws("=", lit(name), name) for name in _CATEGORICAL]
    size = when(col("input_bytes") > 0, "size known").otherwise("size unknown")
    return dict(zip(_CATEGORY_COLUMNS, [*named, size]))
