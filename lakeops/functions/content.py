"""Size, checksum and line helpers for object content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    when,
)


def byte_length(body: Column) -> Column:
    """Return the length in bytes."""
    return octet_length(body).cast("bigint")


def sha256_hex(body: Column) -> Column:
    """Return the SHA-256 digest as lowercase hex."""
    return sha2(body, 256)


def without_carriage_return(line: Column) -> Column:
    """Strip the trailing CR left by splitting CRLF text on LF."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def count_lines_with_prefix(body: Column, prefix: str) -> Column:
    """Count the lines that start with ``prefix`` without splitting the text."""
    text = concat(lit("\n"), body.cast("string"))
    collapsed = replace(text, lit("\n" + prefix), lit(prefix))
    return byte_length(text) - byte_length(collapsed)
