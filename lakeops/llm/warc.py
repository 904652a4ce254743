"""Write web pages to WARC archives and read valid records from possibly corrupt archives."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, length, sha2, struct, when
from pyspark.sql.pandas.types import to_arrow_schema

from lakeops.functions.names import quoted
from lakeops.llm.documents import store, text_or_empty
from lakeops.llm.warc_format import Gap, Record, encode_record, scan_records
from lakeops.operators.joins import skew_safe_lookup
from lakeops.session import to_struct_type, parallelism
from lakeops.sources.files import FileTree

ARCHIVE_BYTES = 64 << 20

_BATCH_BYTES = 4 << 20
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]"

# Maps output column names to WARC header fields.
_FIELD_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "warc-page-id",
    "refers_to_record": "warc-refers-to",
}
_SCAN_SCHEMA = ", ".join(
    [
        "file string, offset bigint",
        *(f"{name} string" for name in _FIELD_COLUMNS),
        "payload binary, payload_bytes bigint, payload_digest string",
        "n_bytes bigint, reason string",
    ]
)


class ArchiveReadResult(NamedTuple):
    """The valid records and skipped byte ranges from a set of archives.

    ``records`` has each valid record's ``file``, ``offset``, main header fields, ``payload``, and
    the payload's length and SHA-256 digest. ``gaps`` is the quarantine log: the ``file``,
    ``offset``, ``n_bytes`` and ``reason`` of every skipped byte range.
    """

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row to gzipped archives; return their ``file`` names and ``n_records``.

    The payload is the UTF-8 encoded page, or empty if the page is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the smallest id is written as a response
    and the others as revisits of it. Null ids sort last, the URL breaks ties, and identical rows
    get the same record type. A null id or URL is omitted from the header, and other columns are
    ignored. Empty input produces no files.

    The result is the manifest: each row is in exactly one of the listed files. Failed tasks may
    leave orphan archives in the folder, so read only the files in the manifest.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_pages = pages.select(
        col(quoted(id_col)).alias("id"),
        col(quoted(url_col)).cast("string").alias("url"),
        text_or_empty(html_col).cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    first_page = F.min(struct(isnull("id"), "id", "url")).alias("first")
    by_digest = hashed_pages.where(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_digest.agg(first_page, count("*").alias("n")).where("n > 1")
    pages_to_write = skew_safe_lookup(hashed_pages, originals, "digest").selectExpr(
        "CAST(id AS STRING)",
        "url",
        "payload",
        "digest",
        "first IS NOT NULL AND NOT (first.id <=> id AND first.url <=> url) AS is_revisit",
        "CAST(first.id AS STRING) AS first_id",
        "first.url AS first_url",
    )
    tree = FileTree(folder)

    def write_partition(batches):
        records = (
            _encode_page(date, **page)
            for batch in batches
            for page in _iter_rows(batch)
        )
        for members in _batch_by_size(
            archive_bytes, ((member, len(member)) for member in records)
        ):
            name = f"pages-{uuid.uuid4().hex}.warc.gz"
            tree.write(name, b"".join(members))
            yield pa.record_batch({"file": [name], "n_records": [len(members)]})

    return store(
        pages_to_write.mapInArrow(write_partition, "file string, n_records bigint"),
        "archives",
    )


def read_archives(folder: str, files: DataFrame) -> ArchiveReadResult:
    """Read the archives in ``folder`` listed in the first column of ``files``.

    Each archive is read by a single task, and only its corrupt records are skipped. A missing
    file or a storage error fails the job instead of being treated as corruption. Null file names
    are ignored, and duplicates are read once.
    """
    tree = FileTree(folder)
    schema = to_arrow_schema(to_struct_type(_SCAN_SCHEMA))

    def scan_archive(name):
        with tree.open(name) as file:
            for entry in scan_records(file):
                row = {"file": name} | (
                    entry._asdict() if isinstance(entry, Gap) else _record_to_row(entry)
                )
                yield row, 512 + row.get("payload_bytes", 0)

    def read_partition(batches):
        for name in (name for batch in batches for name in batch[0].to_pylist()):
            for rows in _batch_by_size(_BATCH_BYTES, scan_archive(name)):
                yield pa.RecordBatch.from_pylist(rows, schema)

    file_names = files.select(files[0]).dropna().distinct()
    repartitioned = file_names.repartition(parallelism(files.sparkSession))
    scanned = store(repartitioned.mapInArrow(read_partition, _SCAN_SCHEMA), "records")
    return ArchiveReadResult(
        records=scanned.where("reason IS NULL").drop("n_bytes", "reason"),
        gaps=scanned.where("reason IS NOT NULL").select(
            "file", "offset", "n_bytes", "reason"
        ),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload from its response, adding that page's id as ``refers_to``.

    Both are null if the referenced response is missing. Other records keep their payload.
    """
    payload_cols = ["payload", "payload_bytes", "payload_digest"]
    responses = records.where("record_type = 'response'")
    earliest = responses.groupBy("record_id").agg(
        F.min(struct("file", "offset")).alias("place")
    )
    originals = responses.join(
        earliest.select("place.*"), ["file", "offset"], "left_semi"
    ).select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *(col(name).alias(f"original_{name}") for name in payload_cols),
    )
    is_revisit = col("record_type") == "revisit"
    resolved = {
        c: when(is_revisit, col(f"original_{c}")).otherwise(col(c))
        for c in payload_cols
    }
    joined = skew_safe_lookup(records, originals, "refers_to_record").withColumns(
        resolved
    )
    return joined.select(*records.columns, "refers_to")


def _encode_page(
    date, id, url, payload, digest, is_revisit, first_id, first_url
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(date, id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _percent_encode(url),
        "WARC-Page-ID": _percent_encode(id),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(date, first_id, first_url, digest),
            "WARC-Refers-To-Target-URI": _percent_encode(first_url),
            "WARC-Refers-To-Date": date,
        }
    block = _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    return encode_record(
        {name: value for name, value in fields.items() if value is not None}, block
    )


def _record_id(*key_parts: str | None) -> str:
    """Build a deterministic record id, so a revisit can reference a response in any archive."""
    digest = hashlib.sha1(repr(key_parts).encode()).digest()
    return f"<{uuid.UUID(bytes=digest[:16], version=5).urn}>"


def _percent_encode(text: str | None) -> str | None:
    return text and quote(text, _URI_CHARACTERS)


def _record_to_row(record: Record) -> dict:
    payload = record.payload
    return {
        column: record.fields.get(field) for column, field in _FIELD_COLUMNS.items()
    } | {
        "offset": record.offset,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
    }


def _iter_rows(batch: pa.RecordBatch, chunk_size: int = 256) -> Iterator[dict]:
    for start in range(0, batch.num_rows, chunk_size):
        yield from batch.slice(start, chunk_size).to_pylist()


def _batch_by_size(target_size: int, sized_items: Iterator[tuple]) -> Iterator[list]:
    """Group items into batches, yielding each once its total size reaches ``target_size``."""
    batch, total_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        total_size += size
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch
