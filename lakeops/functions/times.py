"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

Spark's usual timestamp functions first convert these values using the session time zone, which
shifts them around daylight saving transitions. These functions do not depend on the time zone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, make_dt_interval, timestamp_seconds, when

_MILLISECOND = timedelta(milliseconds=1)

# Spark stores timestamps as 64-bit microsecond counts.
_MAX_MILLIS = 2**63 // 1000


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC ``timestamp_ntz``, or null if out of range."""
    return when(
        millis.between(-_MAX_MILLIS, _MAX_MILLIS), _epoch() + millis * _MILLISECOND
    )


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the ``timestamp`` type that watermarks require."""
    return timestamp_seconds((timestamp - _epoch()).cast("decimal(20,6)"))


def hour_start(timestamp: Column) -> Column:
    """Truncate the timestamp to the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))
