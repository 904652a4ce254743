"""Joins and aggregations that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, max_by, struct

from lakeops.functions.names import quoted

Columns = str | Sequence[str]


def column_list(columns: Columns) -> list[str]:
    """Normalize one or more column names to a list."""
    return [columns] if isinstance(columns, str) else list(columns)


def skew_safe_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Columns, how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to ``lookup_df``, which has one row per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Null keys never match.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits
    skewed partitions across tasks. However, it skips the split when an aggregation before or
    after the join shares the join's partitioning, which is the usual case here. A null-safe
    comparison gives the join its own partitioning, so the split is always allowed.
    """
    for key in column_list(on):
        lookup_df = lookup_df.filter(isnotnull(key))
    return join_null_safe(df, lookup_df, on, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Columns, how: str
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's join keys."""
    key_aliases = {key: f"_right_key_{i}" for i, key in enumerate(column_list(on))}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def latest_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key.

    Partial aggregation means that a hot key shuffles only one row per task.
    """
    keys = column_list(keys)
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*column_list(order_by))).alias(
        "_latest"
    )
    deduplicated = df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")
    return deduplicated.select(*map(quoted, df.columns))
