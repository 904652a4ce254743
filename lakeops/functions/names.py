"""Resolve and sanitize table and column names."""

from __future__ import annotations

import re
import string
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    lit,
    regexp_replace,
    split,
    struct,
    translate,
    try_element_at,
    when,
)

from lakeops.errors import InvalidTableName

DEFAULT_CATALOG = "main"
DEFAULT_SCHEMA = "silver"

# Each matching character is replaced with an underscore when sanitizing a name.
NOT_ALPHANUMERIC = "[^a-zA-Z0-9]"


class TableName(NamedTuple):
    """A fully qualified table name."""

    catalog: str
    schema: str
    table: str

    @classmethod
    def parse(
        cls, name: str, catalog: str = DEFAULT_CATALOG, schema: str = DEFAULT_SCHEMA
    ) -> TableName:
        """Parse ``[[catalog.]schema.]table``, using the arguments as defaults for missing parts."""
        pieces = name.split(".")
        if len(pieces) > 3:
            raise InvalidTableName(
                f"{name!r} is not table, schema.table or catalog.schema.table"
            )
        return cls(*[catalog, schema][: 3 - len(pieces)], *pieces)

    def with_suffix(self, suffix: str) -> TableName:
        """Return a name in the same schema with ``suffix`` appended to the table name."""
        return self._replace(table=self.table + suffix)

    def __str__(self) -> str:
        return ".".join(self)


def quoted(*pieces: str) -> str:
    """Backtick-quote each identifier part so that dots and spaces are treated literally."""
    return ".".join("`" + piece.replace("`", "``") + "`" for piece in pieces)


def clean_name_str(name: str) -> str:
    """Sanitize a Python string using the same rules as :func:`clean_name`."""
    return re.sub(NOT_ALPHANUMERIC, "_", name)


def clean_name(name: Column) -> Column:
    """Replace each code point that is not an ASCII letter or digit with an underscore."""
    return regexp_replace(name, NOT_ALPHANUMERIC, "_")


def ascii_lower(name: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(name, string.ascii_uppercase, string.ascii_lowercase)


def or_default(value: Column, default: Column | str | None) -> Column:
    """Return ``value``, falling back to ``default`` if it is null or empty."""
    return when(value != "", value).otherwise(lit(default))


def resolve_name(
    name: Column,
    schema: Column,
    catalog: Column,
    default_schema: str = DEFAULT_SCHEMA,
    default_catalog: str = DEFAULT_CATALOG,
) -> Column:
    """Resolve a name to a ``(catalog, schema, table)`` struct; null for a null or invalid name.

    Precedence: an explicit ``schema`` or ``catalog``, then the name's qualifier, then the default.
    """
    pieces = split(name, r"\.")
    table, parsed_schema, parsed_catalog = (
        try_element_at(pieces, lit(-n)) for n in (1, 2, 3)
    )
    resolved = struct(
        or_default(catalog, coalesce(parsed_catalog, lit(default_catalog))).alias(
            "catalog"
        ),
        or_default(schema, coalesce(parsed_schema, lit(default_schema))).alias(
            "schema"
        ),
        table.alias("table"),
    )
    return when(array_size(pieces) <= 3, resolved)
