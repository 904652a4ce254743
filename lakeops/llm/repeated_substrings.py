"""Exact substring deduplication: remove long repeated byte strings using sharded suffix arrays.

The suffix array of a corpus does not fit in one task, so windows are sharded by content. A window's
key is its minimizer: the minimum hash of its n-grams. Identical windows have the same key, as do
most adjacent windows, which are shuffled together as one text segment. Segments whose key occurs
only once in the corpus are dropped before the shuffle, and identical segments, which are repeats in
their entirety, are deduplicated. If a segment is still unresolved, a suffix array over all segments
with its key makes identical windows adjacent, and they are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    length,
    lit,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from lakeops.llm import documents
from lakeops.llm.corpus_counts import map_with_counts, measure_corpus
from lakeops.llm.documents import store
from lakeops.llm.hashing import RollingHash, mix64, offsets_of, owners_of, concat_ranges
from lakeops.llm.suffix_sorting import suffix_array
from lakeops.operators.joins import skew_safe_lookup
from lakeops.session import parallelism

SUFFIX_ARRAY_BYTES = 1 << 20

_SEGMENT_SCHEMA = "start bigint, key bigint, text binary"
_WINDOWS_PER_BATCH = 1 << 13
_SORT_BATCH_BYTES = 1 << 15


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = 400,
    suffix_array_bytes: int = SUFFIX_ARRAY_BYTES,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. All occurrences are removed, including the first. They are
    detected on the original input and may overlap or lie in the same document, but never cross
    document boundaries.

    Adds ``n_bytes``, the maximal ``removed`` spans, and the ``kept`` bytes, which are binary because
    a span boundary may split a character. Null texts are treated as empty, and short texts are kept
    in full. See :mod:`lakeops.llm.documents` for null ids, duplicate rows and column name collisions.

    ``suffix_array_bytes`` limits per-task memory and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be at least 1, not {min_bytes}")
    ngram_size = max(1, min_bytes // 3)
    texts = documents.keyed_texts(docs, id_col, text_col)
    texts = texts.withColumn("text", col("text").cast("binary"))

    def extract_keys(texts):
        return _MinimizerSegments(texts, min_bytes, ngram_size).key_occurrences()

    def select_candidates(texts, get_counts):
        segments = _MinimizerSegments(texts, min_bytes, ngram_size)
        return segments.columns(get_counts(segments.keys) > 1)

    segments = map_with_counts(
        texts,
        measure_corpus(texts),
        extract_keys,
        ngram_size,
        select_candidates,
        _SEGMENT_SCHEMA,
    )
    segments = segments.withColumnRenamed("doc", "owner")
    spans = _find_repeated_spans(segments, min_bytes, ngram_size, suffix_array_bytes)
    spans_by_doc = documents.collect_spans_per_document(
        spans.withColumnRenamed("owner", "doc")
    )
    remove_udf = arrow_udf(
        _remove_spans, f"struct<kept: binary, removed: {documents.SPANS_TYPE}>"
    )

    def build_result_columns(doc_result):
        text_bytes = documents.text_or_empty(text_col).cast("binary")
        cleaned = remove_udf(text_bytes, doc_result["spans"])
        n_bytes = length(text_bytes).cast("long")
        return {
            "n_bytes": n_bytes,
            "removed": cleaned["removed"],
            "kept": cleaned["kept"],
        }

    return documents.join_document_results(
        docs, spans_by_doc, id_col, text_col, build_result_columns
    )


def _find_repeated_spans(
    pieces: DataFrame, width: int, ngram_size: int, max_bytes: int
) -> DataFrame:
    """Return the spans covered by repeated windows in the segments of each ``owner``.

    Hot keys that are too large for one suffix array, such as those at the edges of a widely shared
    passage, are split recursively using longer minimizers. In the worst case, recursion ends when
    the minimizer covers the whole window and each key has a single distinct segment.
    """
    pieces = store(pieces.withColumn("digest", unhex(sha2("text", 256))), "pieces")
    variants = pieces.groupBy("key", "digest").agg(
        count("*").alias("copies"), F.max(length("text")).alias("n_bytes")
    )
    key_stats = variants.groupBy("key").agg(
        F.sum("n_bytes").alias("load"), (F.min("copies") == 1).alias("undecided")
    )
    is_large = (col("load") > max_bytes) & lit(ngram_size < width)
    variants = store(
        skew_safe_lookup(variants, key_stats, "key").withColumn("is_large", is_large),
        "variants",
    )
    unresolved_bytes = dict(
        variants.filter("undecided").groupBy("is_large").sum("n_bytes").collect()
    )

    def select_with_text(condition: str) -> DataFrame:
        selected = variants.filter(condition).select("digest", "key")
        texts = documents.deduplicate_by_key(pieces.select("digest", "text"), "digest")
        return selected.join(texts, "digest")

    def find_repeats(table):
        return _find_repeats_per_key(table, width)

    def split_segments(batches):
        for chunk in (
            chunk for batch in batches for chunk in documents.text_chunks(batch)
        ):
            subsegments = _MinimizerSegments(
                chunk["text"].to_pylist(), width, next_ngram_size
            )
            parent_idx, columns = subsegments.columns(slice(None))
            yield pa.record_batch(
                {"owner": chunk["digest"].take(parent_idx), **columns}
            )

    n_shards = max(
        parallelism(pieces.sparkSession), unresolved_bytes.get(False, 0) // max_bytes
    )
    shards = select_with_text("undecided AND NOT is_large")
    shards = shards.withColumn("shard", pmod(xxhash64("key"), lit(n_shards)))
    shards = shards.repartition(parallelism(pieces.sparkSession), "shard").groupBy(
        "shard"
    )
    repeats = store(
        shards.applyInArrow(find_repeats, "digest binary, start bigint, end bigint"),
        "repeats",
    )
    repeats = repeats.union(
        variants.filter("copies > 1").selectExpr("digest", "0", "n_bytes")
    )
    if True in unresolved_bytes:
        next_ngram_size = width - (width - ngram_size) // 4
        hot_key_segments = select_with_text("undecided AND is_large")
        subsegments = hot_key_segments.mapInArrow(
            split_segments, f"owner binary, {_SEGMENT_SCHEMA}"
        )
        repeats = repeats.union(
            _find_repeated_spans(subsegments, width, next_ngram_size, max_bytes)
        )
    joined = skew_safe_lookup(
        pieces.withColumnRenamed("start", "shift"), repeats, "digest", "inner"
    )
    return joined.selectExpr("owner", "shift + start AS start", "shift + end AS end")


class _MinimizerSegments:
    """Texts split into overlapping segments of at most ``width`` windows that share a minimizer."""

    def __init__(self, texts: list[bytes], width: int, ngram_size: int):
        self._data, self._width = b"".join(texts), width
        self._text_starts = offsets_of([len(text) for text in texts])
        self._grams = RollingHash(np.frombuffer(self._data, np.uint8)).windows(
            ngram_size
        )
        self._grams_per_window = width - ngram_size + 1
        minimizers = _sliding_minimum(self._grams, self._grams_per_window)

        has_window = np.diff(self._text_starts) >= width
        starts = self._text_starts[:-1][has_window]
        limits = self._text_starts[1:][has_window] - width + 1
        change_points = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
        bounds = np.unique(np.concatenate([starts, limits, change_points]))
        in_text = np.searchsorted(starts, bounds, "right") > np.searchsorted(
            limits, bounds, "right"
        )
        run_starts = bounds[in_text]
        run_ends = bounds[np.flatnonzero(in_text) + 1]

        n_segments = (run_ends - run_starts - 1) // width + 1
        self._starts = np.repeat(run_starts, n_segments) + width * concat_ranges(
            0, n_segments
        )
        self._n_windows = np.minimum(
            width, np.repeat(run_ends, n_segments) - self._starts
        )
        self._least = minimizers[self._starts]
        self.keys = mix64(self._least)

    def key_occurrences(self) -> np.ndarray:
        """Return each segment's key, twice if the segment may contain an internal repeat."""
        sizes = self._n_windows + self._grams_per_window - 1
        hits = offsets_of(
            self._grams[concat_ranges(self._starts, sizes)]
            == np.repeat(self._least, sizes)
        )
        return np.append(self.keys, self.keys[np.diff(hits[offsets_of(sizes)]) > 1])

    def columns(self, selection: np.ndarray | slice) -> tuple[np.ndarray, dict]:
        """Return the text indices and ``_SEGMENT_SCHEMA`` columns of the selected segments."""
        starts = self._starts[selection]
        ends = starts + self._n_windows[selection] + self._width - 1
        text_idx = np.searchsorted(self._text_starts, starts, "right") - 1
        texts = [
            self._data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return text_idx, {
            "start": starts - self._text_starts[text_idx],
            "key": self.keys[selection].view(np.int64),
            "text": pa.array(texts, pa.binary()),
        }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_repeats_per_key(pieces: pa.Table, width: int) -> pa.Table:
    """Return the spans covered by windows that repeat among segments with the same key.

    Small key groups are batched into one suffix array to amortize the fixed cost of its passes. A
    key is never split across batches.
    """
    pieces = pieces.sort_by("key")
    texts = pieces["text"].to_pylist()
    starts = offsets_of([len(text) for text in texts])
    _, first_rows = np.unique(np.asarray(pieces["key"]), return_index=True)
    first_rows = first_rows[
        np.diff(starts[first_rows] // _SORT_BATCH_BYTES, prepend=-1) > 0
    ]
    batches = (texts[start:end] for start, end in pairwise([*first_rows, len(texts)]))
    is_repeated = np.concatenate(
        [_flag_repeated_windows(batch, width) for batch in batches]
    )
    # Insert a separator after each segment so that runs in adjacent segments do not merge.
    run_starts, run_ends = documents.find_true_runs(
        np.insert(is_repeated, starts[1:], False)
    )
    padded_starts = starts + np.arange(len(starts))
    segment_idx = np.searchsorted(padded_starts, run_starts, "right") - 1
    return pa.table(
        {
            "digest": pieces["digest"].take(segment_idx),
            "start": run_starts - padded_starts[segment_idx],
            "end": run_ends - padded_starts[segment_idx] + width - 1,
        }
    )


def _flag_repeated_windows(texts: list[bytes], width: int) -> np.ndarray:
    """Return a mask of the byte offsets in the concatenated texts where a repeated window starts."""
    data = b"".join(texts)
    bounds = offsets_of([len(text) for text in texts])
    in_bounds = np.arange(len(data)) + width <= bounds[1:][owners_of(bounds)]
    order = suffix_array(data)
    order = order[in_bounds[order]]
    windows = sliding_window_view(np.frombuffer(data, np.uint8), width)
    is_repeated = np.zeros(len(data), bool)
    for positions in _overlapping_slices(order):
        rows = windows[positions]
        equals_next = (rows[1:] == rows[:-1]).all(axis=1)
        is_repeated[positions[1:][equals_next]] = is_repeated[
            positions[:-1][equals_next]
        ] = True
    return is_repeated


def _overlapping_slices(values: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(values), _WINDOWS_PER_BATCH):
        yield values[start : start + _WINDOWS_PER_BATCH + 1]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    removed = [
        documents.merge_spans(doc_spans) for doc_spans in documents.span_lists(spans)
    ]
    cleaned_texts = (
        b"".join(documents.outside(text.as_py(), runs))
        for text, runs in zip(texts, removed)
    )
    fields = [
        pa.array(cleaned_texts, pa.binary()),
        pa.array(removed, documents.ARROW_SPANS_TYPE),
    ]
    return pa.StructArray.from_arrays(fields, ["kept", "removed"])
