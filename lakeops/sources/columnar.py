"""Parquet and ORC readers that distinguish corrupt files from storage failures.

Spark's readers report both as I/O errors. These readers track errors raised by storage calls,
so any other error can be attributed to the file contents.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.orc
import pyarrow.parquet

from lakeops.sources.files import FileTree
from lakeops.sources.storage_calls import STORAGE_ERRORS, format_error

# Required for Spark to match a file's column names case-sensitively.
CASE_SENSITIVE_CONF = {"spark.sql.caseSensitive": "true"}


class CorruptFileError(Exception):
    """Raised when storage reads succeed but the bytes cannot be decoded into the expected rows."""


def read_footer_row_count(files: FileTree, key: str, file_format: str) -> int | None:
    """Return the row count recorded in the file footer, or None if the footer is corrupt."""
    try:
        with _open_checked(files, key) as file:
            if file_format == "orc":
                return pyarrow.orc.ORCFile(file).nrows
            return pyarrow.parquet.read_metadata(file).num_rows
    except CorruptFileError:
        return None


def read_record_batches(
    files: FileTree, key: str, file_format: str, columns: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the requested columns that exist in the file, keeping their stored types."""
    with _open_checked(files, key) as file:
        if file_format == "orc":
            orc_file = pyarrow.orc.ORCFile(file)
            available_columns = [
                name for name in columns if name in orc_file.schema.names
            ]
            yield from (
                orc_file.read_stripe(i).select(available_columns)
                for i in range(orc_file.nstripes)
            )
        else:
            parquet_file = pyarrow.parquet.ParquetFile(file)
            available_columns = [
                name for name in columns if name in parquet_file.schema_arrow.names
            ]
            yield from parquet_file.iter_batches(
                columns=available_columns, use_threads=False
            )


@contextmanager
def _open_checked(files: FileTree, key: str) -> Iterator[io.RawIOBase]:
    with files.open(key) as file:
        reader = _ErrorTrackingReader(file)
        try:
            yield reader
        except STORAGE_ERRORS as error:
            raise reader.failure or CorruptFileError(format_error(error)) from None


class _ErrorTrackingReader(io.RawIOBase):
    def __init__(self, file: pa.NativeFile):
        self._file, self.failure = file, None

    def readable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def read(self, n_bytes: int | None = None) -> bytes:
        try:
            return self._file.read(n_bytes)
        except OSError as error:
            if self._file.tell() < self._file.size():
                self.failure = error
            raise
