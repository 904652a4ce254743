"""Compute corpus-wide frequencies of each document's shingles or other hashed keys.

Exploding to one row per shingle, aggregating and joining back would shuffle many times the corpus
size. Instead, documents are hash-partitioned into fixed-size blocks. Each block pre-aggregates its
keys and sends the packed counts to the bucket that owns their hash range, so even a key present in
every document costs one entry per block. Buckets sum the partial counts and return only keys that
occur more than once.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeops.llm.documents import deduplicate_by_key, release_memory, text_chunks
from lakeops.llm.hashing import KeyCounts
from lakeops.session import to_struct_type, parallelism

BLOCK_BYTES = 6 << 20
KEYS_PER_BUCKET = 1 << 21

# Keys are truncated to the five bytes after their bucket prefix for the shuffle. At any corpus
# size, collisions overcount about two keys in a million, and no key is ever undercounted.
_KEY_BYTES = 5
_ROW_OVERHEAD_BYTES = 64
_PACKED_SCHEMA = "bucket bigint, block bigint, keys binary, counts binary"


class CorpusSize(NamedTuple):
    n_documents: int
    n_bytes: int


def measure_corpus(texts: DataFrame) -> CorpusSize:
    """Return the document count and total text bytes of a DataFrame of ``doc`` and ``text``."""
    sizes = texts.select("doc", octet_length("text").alias("n_bytes")).distinct()
    n_documents, n_bytes = sizes.agg(count("*"), F.sum("n_bytes")).first()
    return CorpusSize(n_documents, n_bytes or 0)


def map_with_counts(
    texts: DataFrame,
    corpus_size: CorpusSize,
    extract_keys: Callable[[list], np.ndarray],
    bytes_per_key: int,
    map_func: Callable[
        [list, Callable[[np.ndarray], np.ndarray]], tuple[np.ndarray, dict]
    ],
    result_ddl: str,
) -> DataFrame:
    """Count ``extract_keys(texts)`` over the corpus, then apply ``map_func(texts, get_counts)``.

    Both callbacks receive one chunk of texts at a time. ``get_counts`` looks up the corpus-wide
    counts of that chunk's keys. ``map_func`` returns the source text index of each output row and
    a dict of the columns declared in ``result_ddl``. The result has ``doc`` plus those columns.
    ``bytes_per_key`` is the estimated amount of text per key and is only used to size tasks.
    """
    total_bytes = corpus_size.n_bytes + _ROW_OVERHEAD_BYTES * corpus_size.n_documents
    n_blocks = max(
        parallelism(texts.sparkSession), math.ceil(total_bytes / BLOCK_BYTES)
    )
    n_buckets = max(
        parallelism(texts.sparkSession),
        total_bytes // (bytes_per_key * KEYS_PER_BUCKET),
    )
    codec = _KeyCountCodec(min(n_buckets.bit_length(), 64 - 8 * _KEY_BYTES))
    schema = StructType([texts.schema["doc"], *to_struct_type(result_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def count_block_keys(block_key, docs):
        release_memory()
        keys = np.concatenate(
            [extract_keys(chunk["text"].to_pylist()) for chunk in text_chunks(docs)]
        )
        keys, counts = np.unique(codec.shortened(keys), return_counts=True)
        return codec.pack(keys, counts, np.full(len(keys), block_key[0].as_py()))

    def sum_partial_counts(packed):
        keys, counts, blocks = codec.unpack(packed)
        key_indices = np.asarray(pc.dictionary_encode(pa.array(keys)).indices)
        totals = np.bincount(key_indices, counts)[key_indices]
        is_repeated = totals > 1
        return codec.pack(keys[is_repeated], totals[is_repeated], blocks[is_repeated])

    def map_block(docs, packed_totals):
        keys, counts, _ = codec.unpack(packed_totals.sort_by("bucket"))
        key_counts = KeyCounts(keys, counts)
        tables = []
        for chunk in text_chunks(docs):
            doc_indices, columns = map_func(
                chunk["text"].to_pylist(),
                lambda keys: key_counts.of(codec.shortened(keys)),
            )
            tables.append(
                pa.table(
                    {"doc": chunk["doc"].take(doc_indices), **columns}, arrow_schema
                )
            )
        return pa.concat_tables(tables)

    def group_by_block():
        with_block = texts.withColumn("block", pmod(xxhash64("doc"), lit(n_blocks)))
        return deduplicate_by_key(
            with_block.repartition("block"), "block", "doc"
        ).groupBy("block")

    partial_counts = group_by_block().applyInArrow(count_block_keys, _PACKED_SCHEMA)
    total_counts = partial_counts.groupBy("bucket").applyInArrow(
        sum_partial_counts, _PACKED_SCHEMA
    )
    return (
        group_by_block()
        .cogroup(total_counts.groupBy("block"))
        .applyInArrow(map_block, schema)
    )


class _KeyCountCodec:
    """Encode and decode keys and their counts as one binary row per (block, bucket) pair."""

    def __init__(self, bucket_bits: int):
        self._bucket_shift = np.uint64(64 - bucket_bits)
        self._dropped_bits = np.uint64(64 - bucket_bits - 8 * _KEY_BYTES)

    def shortened(self, keys: np.ndarray) -> np.ndarray:
        return keys >> self._dropped_bits << self._dropped_bits

    def pack(
        self, keys: np.ndarray, counts: np.ndarray, blocks: np.ndarray
    ) -> pa.Table:
        """Serialize keys and counts. Keys with the same block and bucket must be contiguous."""
        buckets = (keys >> self._bucket_shift).astype(np.int64)
        starts = np.flatnonzero(
            np.diff(buckets, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        offsets = np.append(starts, len(keys))
        key_bytes = (
            (keys >> self._dropped_bits).astype("<u8").view(np.uint8).reshape(-1, 8)
        )
        return pa.table(
            {
                "bucket": buckets[starts],
                "block": blocks[starts],
                "keys": _as_binary(
                    key_bytes[:, :_KEY_BYTES].copy(), offsets * _KEY_BYTES
                ),
                "counts": _as_binary(counts.astype("<f4"), offsets * 4),
            }
        )

    def unpack(self, packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.asarray(pc.binary_length(packed["keys"]), np.int64) // _KEY_BYTES
        key_bytes = np.zeros((sizes.sum(), 8), np.uint8)
        key_bytes[:, :_KEY_BYTES] = _concat_to_numpy(packed["keys"], "u1").reshape(
            -1, _KEY_BYTES
        )
        keys = key_bytes.view("<u8").ravel() << self._dropped_bits
        keys |= np.repeat(
            np.asarray(packed["bucket"], np.uint64) << self._bucket_shift, sizes
        )
        return (
            keys,
            _concat_to_numpy(packed["counts"], "<f4"),
            np.repeat(np.asarray(packed["block"]), sizes),
        )


def _as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _concat_to_numpy(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    single_list = pa.ListArray.from_arrays(
        [0, len(column)], column.cast(pa.binary()).combine_chunks()
    )
    return np.frombuffer(pc.binary_join(single_list, b"")[0].as_buffer(), dtype)
