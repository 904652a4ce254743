"""Encode and parse WARC records (ISO 28500), recovering valid records from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_VERSION_LINE_BYTES = len("WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_DIGESTS = ("md5", "sha1", "sha256", "sha512")

_MAX_HEADER_BYTES = 1 << 20
_BUFFER_BYTES = 4 << 20
_STEP_BYTES = 1 << 12


class Record(NamedTuple):
    """A valid WARC record. Header field names are lowercase."""

    offset: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header, if it has one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class Gap(NamedTuple):
    """A byte range with no valid record, and the validation error at its start."""

    offset: int
    n_bytes: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. Never used for storage errors."""


def encode_record(
    fields: Mapping[str, str], block: bytes, level: int | None = 3
) -> bytes:
    """Serialize a record with its length and block digest, gzipped unless ``level`` is None."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in {**fields, **integrity_fields}.items()
    )
    record = b"".join([b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return record if level is None else zlib.compress(record, level, _GZIP_FORMAT)


def scan_records(file: pa.NativeFile) -> Iterator[Record | Gap]:
    """Yield the records and gaps of a plain or gzipped file in order, covering every byte.

    After a validation error, scanning resumes at the next gzip magic number or version line. The
    search begins one byte past the start of the corrupt record, since its declared length may be
    wrong. Each gzip member is validated in memory and accepted or rejected as a whole.
    """
    reader = _RandomAccessReader(file)
    offset, gap = 0, None
    while offset < reader.size:
        try:
            records, end = _read_records_at(reader, offset)
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = reader.next_start(offset + 1)
            continue
        if gap:
            yield gap._replace(n_bytes=offset - gap.offset)
        yield from records
        offset, gap = end, None
    if gap:
        yield gap._replace(n_bytes=reader.size - gap.offset)


class _RandomAccessReader:
    """Random-access file reader that uses a bounded buffer to reduce storage calls."""

    def __init__(self, file: pa.NativeFile):
        self._file, self.size = file, file.size()
        self._start, self._data = 0, b""

    def read(self, offset: int, n_bytes: int) -> bytes:
        end = min(offset + n_bytes, self.size)
        if offset >= end:
            return b""
        if offset < self._start or end > self._start + len(self._data):
            read_size = min(max(n_bytes, _BUFFER_BYTES), self.size - offset)
            self._start, self._data = offset, self._file.read_at(read_size, offset)
        return self._data[offset - self._start : end - self._start]

    def next_start(self, offset: int) -> int:
        for start in range(offset, self.size, _STEP_BYTES):
            if match := _RECORD_START.search(
                self.read(start, _STEP_BYTES + _VERSION_LINE_BYTES)
            ):
                return start + match.start()
        return self.size


def _read_records_at(
    reader: _RandomAccessReader, offset: int
) -> tuple[list[Record], int]:
    if reader.read(offset, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        record, end = _read_plain_record(reader, offset)
        return [record], end
    content, end = _inflate(reader, offset)
    member_reader = _RandomAccessReader(pa.BufferReader(content))
    position = 0
    records = []
    while position < len(content):
        record, position = _read_plain_record(member_reader, position)
        records.append(record._replace(offset=offset))
    return records, end


def _inflate(reader: _RandomAccessReader, offset: int) -> tuple[bytes, int]:
    """Return a gzip member's content and end offset. zlib verifies its checksum and length."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    chunks = []
    while not decompressor.eof:
        data = reader.read(offset, _STEP_BYTES)
        if not data:
            raise _CorruptRecordError("gzip member is cut off")
        try:
            chunks.append(decompressor.decompress(data))
        except zlib.error:
            raise _CorruptRecordError("gzip member is corrupt") from None
        offset += len(data)
    return b"".join(chunks), offset - len(decompressor.unused_data)


def _read_plain_record(reader: _RandomAccessReader, offset: int) -> tuple[Record, int]:
    buffer = reader.read(offset, _STEP_BYTES)
    if not _VERSION_LINE.match(buffer):
        raise _CorruptRecordError("no version line")
    if _BLANK_LINE not in buffer:
        buffer = reader.read(offset, _MAX_HEADER_BYTES)
    header, terminator, _ = buffer.partition(_BLANK_LINE)
    if not terminator or _VERSION_LINE.search(header, 1):
        raise _CorruptRecordError("header is cut off")
    fields = _fields(header)
    start = offset + len(header) + len(_BLANK_LINE)
    length = int(fields["content-length"])
    if reader.read(start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("block does not end where its length says")
    block = reader.read(start, length)
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("block digest differs")
    return Record(offset, fields, block), start + length + len(_BLANK_LINE)


def _fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = [line.partition(":") for line in unfolded.split("\r\n")[1:]]
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    well_formed = all(colon for _, colon, _ in lines) and "warc-type" in fields
    if not well_formed or not re.fullmatch(
        "[0-9]{1,18}", fields.get("content-length", "")
    ):
        raise _CorruptRecordError("header is malformed")
    return fields


def _digest_matches(expected_digest: str, block: bytes) -> bool:
    """Verify a hex or base32 digest. A missing digest or unknown algorithm counts as a match."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in _DIGESTS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    if value == digest.hex():
        return True
    return value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
