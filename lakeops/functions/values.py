"""Strict parsing of strings into typed values.

Spark's casts are lenient: they trim whitespace and accept ``2024`` as a timestamp and ``NaN`` as a
number. Loads that quarantine bad records need to validate the format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME = _DATE + r"T\d{2}:\d{2}:\d{2}(\.\d{1,6})?"

# Required format for each data type. The first entry with a matching type applies.
_TYPE_PATTERNS = (
    (IntegralType, r"[+-]?\d+"),
    (FractionalType, r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"),
    (BooleanType, r"(?i:true|false)"),
    (DateType, _DATE),
    (TimestampNTZType, _TIME),
    (TimestampType, _TIME + r"(Z|[+-]\d{2}:\d{2})?"),
)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse the text as ``data_type``, returning null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_class):
            return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
    raise TypeError(
        f"a value of type {data_type.simpleString()} cannot be read from text"
    )
