"""SQL ``IN`` and ``NOT IN`` filters for sets of any size.

A set is an iterable of Python values or a single-column DataFrame. Members stay typed and are
never interpolated into SQL, so quotes, dates, decimals, nulls and empty sets need no special
handling. Sets are joined regardless of size, and naive datetimes are never interpreted in the
system time zone.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.pandas.types import to_arrow_type

from lakeops.operators.joins import skew_safe_lookup
from lakeops.session import to_spark_df


def in_set(df: DataFrame, column: str, members: DataFrame | Iterable) -> DataFrame:
    """Keep the rows where ``column`` is in ``members``. Nulls never match."""
    return skew_safe_lookup(
        df, _as_set(df, column, members).distinct(), column, "left_semi"
    )


def not_in_set(df: DataFrame, column: str, members: DataFrame | Iterable) -> DataFrame:
    """Keep the rows where ``column`` is not in ``members``, using SQL null semantics.

    An empty set keeps every row, and a set containing null keeps none. Spark's built-in
    ``NOT IN`` broadcasts the set regardless of size, so this handles those two cases first
    and then uses a regular anti join.
    """
    members = _as_set(df, column, members)
    has_null = members.agg(bool_or(col(column).isNull())).first()[0]
    if has_null is None:
        return df
    if has_null:
        return df.where(lit(False))
    return skew_safe_lookup(
        df.where(col(column).isNotNull()), members.distinct(), column, "left_anti"
    )


def _as_set(df: DataFrame, column: str, members: DataFrame | Iterable) -> DataFrame:
    if isinstance(members, str | bytes):
        raise TypeError("a set is a collection of values, not one text")
    if not isinstance(members, DataFrame):
        values = pa.array(list(members))
        if pa.types.is_null(values.type):
            values = pa.nulls(
                len(values), to_arrow_type(df.select(column).schema[0].dataType)
            )
        members = to_spark_df(df.sparkSession, pa.table({column: values}))
    if len(members.columns) != 1:
        raise ValueError(f"a set has one column, not {members.columns}")
    return members.toDF(column)
