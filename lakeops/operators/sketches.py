"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from lakeops.operators.joins import Columns, column_list

# 2**16 HyperLogLog registers give a distinct count with a standard error of 0.4%.
_LOG_REGISTERS = 16

# A frequent-items sketch with m counters has an error bound of 3.5 / m times the row count.
_FREQUENT_ITEMS_ERROR = 3.5

# Number of intermediate groups used to combine per-partition sketches before the final merge.
_MERGING_TASKS = 1024


def trailing_distinct(
    df: DataFrame, date_col: str, value_col: str, days: int
) -> DataFrame:
    """Estimate distinct counts per date and over a trailing window of ``days`` days.

    Returns ``n_rows``, ``distinct_day`` and ``distinct_window`` for each date. The input is scanned
    once to build daily sketches, which are then unioned for each window.
    """
    # Hash the value first because the HLL sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(value_col), _LOG_REGISTERS)
    daily_sketches = (
        df.filter(col(value_col).isNotNull())
        .groupBy(date_col)
        .agg(count("*").alias("n_rows"), sketch.alias("sketch"))
    )
    is_same_day = col("age") == 0
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add(date_col, "age").alias(date_col))
        .agg(
            F.max(when(is_same_day, col("n_rows"))).alias("n_rows"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "distinct_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_window"),
        )
        .filter(col("n_rows").isNotNull())
    )


def group_quantiles(
    df: DataFrame,
    keys: Columns,
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Return ``n_rows`` and one column per named approximate quantile for each group.

    Each estimate is a value from the group, within ``rank_error * n_rows`` ranks of the exact
    quantile.
    """
    estimates = percentile_approx(
        value_col, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        df.groupBy(*column_list(keys))
        .agg(count(value_col).alias("n_rows"), estimates.alias("_estimates"))
        .withColumns({name: col("_estimates")[i] for i, name in enumerate(quantiles)})
        .drop("_estimates")
    )


def frequent_values(
    df: DataFrame, column: str, min_share: float, error: float
) -> DataFrame:
    """Return the values estimated to account for at least ``min_share`` of the non-null rows.

    ``estimate`` is the approximate count, accurate to ``error`` times the non-null row count.
    """
    if not 0 < error < min_share:
        raise ValueError("the error must be above 0 and below the share")
    k = math.ceil(1 / (min_share - error))
    n_counters = max(math.ceil(_FREQUENT_ITEMS_ERROR / error), k)
    sketch = call_function("approx_top_k_accumulate", col(column), lit(n_counters))
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {k})"
    )
    return (
        df.filter(col(column).isNotNull())
        .select(column, (spark_partition_id() % _MERGING_TASKS).alias("_group"))
        .groupBy("_group")
        .agg(count("*").alias("n_rows"), sketch.alias("sketch"))
        # Spark cannot combine zero sketches. Group by a constant so empty input yields no groups.
        .groupBy(lit(True))
        .agg(F.sum("n_rows").alias("total"), top_k.alias("top"))
        .select("total", inline("top"))
        .filter(col("count") >= col("total") * min_share)
        .select(col("item").alias(column), col("count").alias("estimate"))
    )
