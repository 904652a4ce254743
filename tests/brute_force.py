"""Plain Python reference implementations of the file readers, used to verify Spark's results."""

from __future__ import annotations

import csv
import io
import json
import re
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq


def read_table_rows(folder: str, table: str) -> list[dict]:
    """Read all rows of a standard table."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def text_lines(body: bytes) -> list[str]:
    """Split file content into lines, without line terminators."""
    lines = re.split(r"\r?\n", body.decode())
    return lines if lines[-1] else lines[:-1]


def parse_csv_rows(body: bytes) -> list[list[str]]:
    """Parse CSV content into rows. An empty line produces an empty list."""
    return list(csv.reader(io.StringIO(body.decode(), newline="")))


def parse_valid_csv_records(body: bytes, schema: str) -> list[tuple]:
    """Return the CSV records that match the schema, skipping the header."""
    dtypes = _parse_column_types(schema).values()
    valid_records = []
    for fields in [row for row in parse_csv_rows(body) if row][1:]:
        try:
            typed_fields = zip(fields, dtypes, strict=True)
            valid_records.append(
                tuple(
                    _from_text(text, dtype) if text else None
                    for text, dtype in typed_fields
                )
            )
        except ValueError:
            continue
    return valid_records


def parse_json_line(line: str, schema: str) -> tuple[str | None, tuple, dict]:
    """Parse a JSON line into its rejection reason (None if valid), record and extra fields."""
    try:
        fields = json.loads(line, parse_constant=int)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return "malformed", (), {}
    try:
        column_types = _parse_column_types(schema).items()
        return (
            None,
            tuple(
                _from_json(fields.pop(name, None), dtype)
                for name, dtype in column_types
            ),
            fields,
        )
    except ValueError:
        return "wrong_type", (), {}


def read_parquet_records(body: bytes, schema: str) -> list[tuple]:
    """Read Parquet rows, matching columns by name. Return no rows if the file is unreadable."""
    try:
        rows = pq.read_table(pa.BufferReader(body)).to_pylist()
    except (OSError, pa.ArrowException):
        return []
    return [tuple(map(row.get, _parse_column_types(schema))) for row in rows]


def _parse_column_types(schema: str) -> dict[str, str]:
    return dict(column.split() for column in schema.split(","))


def _from_json(value, dtype: str):
    if value is None:
        return None
    allowed_types = {"bigint": [int], "int": [int], "double": [int, float]}.get(
        dtype, [str]
    )
    if type(value) not in allowed_types:
        raise ValueError(value)
    return _from_text(str(value), dtype)


def _from_text(text: str, dtype: str):
    if dtype == "string":
        return text
    if dtype == "double" and re.fullmatch(r"[-+.0-9eE]+", text):
        return float(text)
    if dtype == "timestamp_ntz" and re.fullmatch(
        r"[-\d]{10}T[:\d]{8}(\.\d{1,6})?", text
    ):
        return datetime.fromisoformat(text)
    limit = {"int": 2**31, "bigint": 2**63}.get(dtype, 0)
    if re.fullmatch(r"[-+]?[0-9]+", text) and -limit <= int(text) < limit:
        return int(text)
    raise ValueError(text)
