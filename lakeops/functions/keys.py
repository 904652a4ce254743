"""Helpers for object keys, whose ``/``-separated segments act as virtual folders."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_overlap,
    call_function,
    coalesce,
    concat,
    left,
    length,
    lit,
    replace,
    sequence,
    split,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
)

# Segments that could alias another key or allow path traversal outside the store.
UNSAFE_SEGMENTS = frozenset(("", ".", ".."))

# Supported ingestion formats and their file extensions.
FORMAT_SUFFIXES = {
    "json": ".json",
    "csv": ".csv",
    "parquet": ".parquet",
    "orc": ".orc",
    "text": ".txt",
}


def is_safe(key: str | None) -> bool:
    """Apply the :func:`is_safe_key` check to a Python string."""
    return key is not None and UNSAFE_SEGMENTS.isdisjoint(key.split("/"))


def is_safe_key(key: Column) -> Column:
    """Return true if the key is not null and has no empty, ``.`` or ``..`` segments."""
    return key.isNotNull() & ~arrays_overlap(
        split(key, "/"), lit(sorted(UNSAFE_SEGMENTS))
    )


def folder_prefix(folder: str) -> str:
    """Return the key prefix for a folder. An empty string matches the whole store."""
    return folder if not folder or folder.endswith("/") else folder + "/"


def escape_wildcards(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def ensure_trailing_slash(key: Column) -> Column:
    """Append a trailing ``/`` if it is missing."""
    return when(key.endswith("/"), key).otherwise(concat(key, lit("/")))


def key_depth(key: Column) -> Column:
    """Count the ``/`` separators in the key."""
    return length(key) - length(replace(key, lit("/")))


def parent_folder(key: Column) -> Column:
    """Return the key up to and including its last ``/``, or an empty string if it has none."""
    return left(key, length(key) - length(substring_index(key, "/", -1)))


def ancestor_folders(key: Column) -> Column:
    """Return the root (an empty string) followed by every key prefix that ends in ``/``."""

    def get_folder_at(depth: Column) -> Column:
        segments = call_function("substring_index", key, lit("/"), depth)
        return when(depth == 0, "").otherwise(concat(segments, lit("/")))

    return transform(sequence(lit(0), key_depth(key)), get_folder_at)


def strip_prefix(key: Column, prefix: str) -> Column:
    """Remove ``prefix`` from the key, which is assumed to start with it."""
    return substr(key, lit(len(prefix) + 1))


def is_hidden(key: Column) -> Column:
    """Return true if any segment starts with ``_`` or ``.``."""
    return concat(lit("/"), key).rlike("/[_.]")


def data_format(key: Column) -> Column:
    """Infer the file format from the extension; null for unknown extensions and hidden paths."""
    formats = [
        when(key.endswith(suffix), name) for name, suffix in FORMAT_SUFFIXES.items()
    ]
    return when(~is_hidden(key), coalesce(*formats))


def uri_to_key(uri: Column, root_path: str) -> Column:
    """Convert a percent-encoded file URI from Spark to a key relative to ``root_path``.

    This runs on every ingested row, so keys are decoded only when necessary.
    """
    n_root_segments = root_path.count("/") + 1
    key = split(replace(uri, lit("://")), "/", n_root_segments + 1)[n_root_segments]
    decoded = url_decode(replace(key, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded).otherwise(key)
