"""Helpers shared by the tests."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from lakeops.session import create_literal_df
from lakeops.sources.datasets import SCHEMAS


def data_folder(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each standard table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.read_parquet(str(path)).create_view(table)
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples in a deterministic order."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, within float tolerance."""
    actual = collect_rows(df)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB result for ``sql``."""
    expected = connect_duckdb(data_dir).execute(sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_rows(df, expected.fetchall())


def make_keys_df(spark: SparkSession, *keys: str | None) -> DataFrame:
    """Create a DataFrame of object keys."""
    return create_literal_df(spark, zip(keys), "object_key string")


def write_files(root: Path, files: Mapping[str, bytes | str]) -> None:
    """Write files under ``root``, creating parent directories as needed."""
    for key, content in files.items():
        path = root / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)


def read_files(root: Path) -> dict[str, bytes]:
    """Read all files under ``root`` recursively, including hidden files."""
    return {
        str(p.relative_to(root)): p.read_bytes() for p in root.rglob("*") if p.is_file()
    }


def get_file_signatures(root: Path) -> dict[Path, tuple[int, int]]:
    """Return the inode and modification time of each file, for detecting rewrites."""
    return {
        p: (p.stat().st_ino, p.stat().st_mtime_ns)
        for p in root.rglob("*")
        if p.is_file()
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def crash_at(owner: type, method: str, after: bool = False) -> Iterator[None]:
    """Patch a method to raise :class:`SimulatedCrash`, running the original first if ``after`` is set."""
    original = getattr(owner, method)

    def crash(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash(method)

    with mock.patch.object(owner, method, crash):
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    tuples = (
        tuple(v.asDict(True) if isinstance(v, Row) else v for v in row) for row in rows
    )
    return sorted(
        tuples,
        key=lambda row: [f"{v:.6g}" if type(v) is float else repr(v) for v in row],
    )


def _close(actual: tuple, expected: tuple) -> bool:
    return all(
        a == b or (type(a) is type(b) is float and math.isclose(a, b, rel_tol=1e-9))
        for a, b in zip(actual, expected, strict=True)
    )
