"""Strict JSON parsing with Spark's variant type, which preserves each value's JSON type."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    is_variant_null,
    lit,
    map_filter,
    regexp_replace,
    replace,
    schema_of_variant,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StructType,
)

from lakeops.functions.values import parse_value

_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Captures the text before the next number, then the number itself. Assumes valid JSON.
_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"\d-]++)*+)([-\d][-+.\deE]*+)'


def is_json(text: Column) -> Column:
    """Return true if the text is exactly one JSON value."""
    return _checksum_matches(_parse_with_checksum(text), text)


def json_fields(text: Column) -> Column:
    """Parse top-level fields as ``map<string, variant>``; null unless given one JSON object."""

    def extract_fields(parsed: Column) -> Column:
        fields = try_variant_get(parsed, "$[0]", "map<string, variant>")
        return when(_checksum_matches(parsed, text), fields)

    return transform(array(_parse_with_checksum(text)), extract_fields)[0]


def quote_long_numbers(text: Column) -> Column:
    """Quote numbers that exceed the maximum decimal precision so that parsing cannot round them."""
    long_number = r"-?[\d.]{39,}+[-+\deE]*+"
    prefix = rf'(?:{_STRING}|[^"\d-]++|(?!{long_number})[-\d][-+.\deE]*+)*+'
    return regexp_replace(text, rf"\G({prefix})({long_number})", '$1"$2"')


def skip_leading_fields(text: Column, names: Sequence[str]) -> Column:
    """Strip the named scalar fields from the start of a valid JSON object."""
    name_pattern = "|".join(map(re.escape, map(json.dumps, names)))
    field_pattern = rf" *+(?:{name_pattern}): *+(?:{_STRING}|[-+.\w]++)(?:,|(?=\}}))"
    return regexp_replace(text, rf"\A\{{(?:{field_pattern})*+", "{")


def drop_json_fields(text: Column, names: Sequence[str]) -> Column:
    """Remove the named top-level fields from a JSON object string.

    Numeric literals are preserved exactly. To stop the parser from rounding them, they are
    temporarily encoded as strings prefixed with the text's hash.
    """
    marker = concat(lit('"'), xxhash64(text))
    encoded = regexp_replace(text, _NEXT_NUMBER, concat(lit("$1"), marker, lit('$2"')))
    fields = try_parse_json(encoded).try_cast("map<string, variant>")
    filtered_json = to_json(map_filter(fields, lambda name, _: ~name.isin(names)))
    return regexp_replace(replace(filtered_json, marker, lit("\n")), '\n([^"]*)"', "$1")


def json_type(schema: Column) -> Column:
    """Map ``schema_of_variant`` to a JSON type: string, number, boolean, object, array or null."""
    return (
        when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.isNotNull(), "number")
    )


def has_value(value: Column) -> Column:
    """Return true unless the field is missing or JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def json_value(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null on a type mismatch or out-of-range value.

    Types are not coerced: ``"12"`` and ``12.5`` are not integers, and ``12`` is not a string.
    Dates and timestamps are parsed from strings.
    """
    schema = schema_of_variant(value)
    if isinstance(data_type, IntegralType):
        type_matches = schema == "BIGINT"
    elif isinstance(data_type, FractionalType):
        type_matches = substring_index(schema, "(", 1).isin(
            "BIGINT", "DECIMAL", "DOUBLE"
        )
    elif isinstance(data_type, BooleanType):
        type_matches = schema == "BOOLEAN"
    elif isinstance(data_type, ArrayType):
        type_matches = schema.startswith("ARRAY")
    elif isinstance(data_type, StructType | MapType):
        type_matches = schema.startswith("OBJECT")
    else:
        return when(
            schema == "STRING", parse_value(value.try_cast("string"), data_type)
        )
    return when(type_matches, value.try_cast(data_type))


def _parse_with_checksum(text: Column) -> Column:
    """Parse the text wrapped in a JSON array as ``[value, checksum]``.

    Spark's parser ignores trailing content after the first value. The checksum detects this: it
    is the second element only if the text has no trailing content.
    """
    return try_parse_json(concat(lit("["), text, lit(","), xxhash64(text), lit("]")))


def _checksum_matches(parsed: Column, text: Column) -> Column:
    return try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(xxhash64(text))
