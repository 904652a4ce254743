"""Parse CSV documents stored in a column, where Spark's file reader cannot be used.

Fields are comma-delimited, and records end with LF or CRLF. A double-quoted field may contain
commas, line breaks and escaped (doubled) quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from lakeops.functions.content import without_carriage_return

# Possessive quantifiers avoid backtracking and stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+[^,\n]*+"
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"


def csv_header(text: Column) -> Column:
    """Return the first record without its line ending, or ``""`` if the first line is empty."""
    return without_carriage_return(regexp_extract(text, rf"\A{_RECORD}", 0))


def csv_records(text: Column) -> Column:
    """Split CSV text into records, stripping line endings and skipping empty lines."""
    records = regexp_extract_all(text, lit(rf"({_RECORD})\n?"), 1)
    return array_remove(transform(records, without_carriage_return), "")


def csv_fields(record: Column) -> Column:
    """Split a record into unquoted fields, preserving whitespace."""

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED}\z")
        return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)

    fields = regexp_extract_all(concat(record, lit(",")), lit(rf"({_FIELD}),"), 1)
    return transform(fields, unquote)
