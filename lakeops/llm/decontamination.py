"""Detect benchmark contamination, including reordered passages, using greedy string tiling."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from lakeops.llm import documents
from lakeops.llm.documents import store, text_chunks
from lakeops.llm.hashing import RollingHash, Words, to_list_array, offsets_of
from lakeops.operators.joins import skew_safe_lookup
from lakeops.session import to_struct_type, parallelism

# Only the Bloom filter of the seeds is broadcast, and it is capped at 16 MB. An oversized
# benchmark just raises the false positive rate, so more seeds reach the join.
_FILTER_BITS_PER_SEED = 512
_MAX_FILTER_BITS = 1 << 27

# Seeds that occur in the benchmark more often than this are treated as template text.
_TEMPLATE_USES = 8

_TILING_SCHEMA = (
    "struct<n_covered: bigint, spans: array<struct<start: bigint, end: bigint>>>"
)


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Add a ``contaminated`` flag to each document. Accepts the options of :func:`find_leaks`.

    Also adds ``n_items``, the number of leaked items, and the ``item_id``, ``coverage`` and
    ``spans`` of the item with the highest coverage; ties go to the first item. Clean documents,
    which include all null and empty ones, get a null item, coverage 0 and no spans. For null ids,
    duplicate rows and column name collisions, see :mod:`lakeops.llm.documents`.
    """
    leaks = _compute_leaks(
        documents.keyed_texts(docs, id_col, text_col), benchmark, **options
    )
    best_match = F.min(
        struct((-col("coverage")).alias("rank"), "item", "coverage", "spans")
    )
    results = leaks.groupBy("doc").agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    return documents.join_document_results(
        docs,
        results,
        id_col,
        text_col,
        lambda result: {
            "contaminated": result.isNotNull(),
            "n_items": coalesce(result["n_items"], lit(0)),
            "item_id": result["best"]["item"]["id"],
            "coverage": coalesce(result["best"]["coverage"], lit(0.0)),
            "spans": coalesce(result["best"]["spans"], array()),
        },
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Return the ``coverage`` and tile ``spans`` for each ``doc_id`` and leaked ``item_id``.

    Tiles are common runs of at least ``min_match`` words (default 4), marked longest first and
    without overlap in either text. Coverage is the fraction of the item's words in tiles, and a
    leak is a coverage of at least ``threshold`` (default 0.5). Case, punctuation and tile order are
    ignored. Spans are code point offsets into the document. Items shorter than ``min_match`` words,
    including null and empty ones, never match. ``item_id_col`` and ``item_text_col`` name the
    benchmark's columns, and its rows are keyed and deduplicated the same way as documents.
    """
    leaks = _compute_leaks(
        documents.keyed_texts(docs, id_col, text_col), benchmark, **options
    )
    return leaks.selectExpr(
        "doc.id AS doc_id", "item.id AS item_id", "coverage", "spans"
    )


def greedy_tiles(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[Tile]:
    """Tile two word hash sequences using Running Karp-Rabin Greedy String Tiling (Wise, 1993).

    Each scan finds the maximal matches of at least the search length among the unmarked words.
    Matches are marked longest first, with ties going to the earliest. If a match overlaps a tile,
    its unmarked segments are requeued. The search length is halved after each scan.
    """
    item_unmarked = np.ones(len(item), bool)
    doc_unmarked = np.ones(len(doc), bool)
    tiles = []
    search_length = max(min_match, len(item))
    while True:
        matches = _find_maximal_matches(
            item, doc, item_unmarked, doc_unmarked, search_length
        )
        queue = sorted(
            (-length, item_pos, doc_pos) for item_pos, doc_pos, length in matches
        )
        while queue:
            neg_length, item_pos, doc_pos = heapq.heappop(queue)
            item_mask = item_unmarked[item_pos : item_pos - neg_length]
            doc_mask = doc_unmarked[doc_pos : doc_pos - neg_length]
            unmarked = item_mask & doc_mask
            if unmarked.all():
                item_mask[:] = doc_mask[:] = False
                tiles.append(Tile(item_pos, doc_pos, -neg_length))
            elif unmarked.any():
                for start, end in np.transpose(
                    documents.find_true_runs(unmarked)
                ).tolist():
                    if end - start >= search_length:
                        heapq.heappush(
                            queue, (start - end, item_pos + start, doc_pos + start)
                        )
        if search_length == min_match or not item_unmarked.any():
            return tiles
        search_length = max(min_match, search_length // 2)


def _find_maximal_matches(
    item: np.ndarray,
    doc: np.ndarray,
    item_unmarked: np.ndarray,
    doc_unmarked: np.ndarray,
    width: int,
) -> Iterator[Tile]:
    def hash_unmarked_windows(words, unmarked):
        cumulative_marked = offsets_of(~unmarked)
        starts = np.flatnonzero(cumulative_marked[width:] == cumulative_marked[:-width])
        return starts, RollingHash(words).windows(width)[starts]

    def is_unmarked_match(item_pos, doc_pos):
        return (
            (item[item_pos] == doc[doc_pos])
            & item_unmarked[item_pos]
            & doc_unmarked[doc_pos]
        )

    item_starts, item_hashes = hash_unmarked_windows(item, item_unmarked)
    doc_starts, doc_hashes = hash_unmarked_windows(doc, doc_unmarked)
    starts_by_hash = defaultdict(list)
    for start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        starts_by_hash[window_hash].append(start)
    hits = np.isin(doc_hashes, item_hashes)
    for doc_pos, window_hash in zip(
        doc_starts[hits].tolist(), doc_hashes[hits].tolist()
    ):
        for item_pos in starts_by_hash[window_hash]:
            if not (
                item_pos and doc_pos and is_unmarked_match(item_pos - 1, doc_pos - 1)
            ):
                max_len = min(len(item) - item_pos, len(doc) - doc_pos)
                matched = is_unmarked_match(
                    slice(item_pos, item_pos + max_len),
                    slice(doc_pos, doc_pos + max_len),
                )
                if (
                    length := max_len if matched.all() else int(matched.argmin())
                ) >= width:
                    yield Tile(item_pos, doc_pos, length)


def _compute_leaks(
    texts: DataFrame,
    benchmark: DataFrame,
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    min_match: int = 4,
    threshold: float = 0.5,
) -> DataFrame:
    """Join on seeds (shingles of ``min_match`` words), then tile the candidate pairs."""
    items = documents.keyed_texts(benchmark, item_id_col, item_text_col).distinct()
    items = _with_seeds(items, min_match).toDF("item", "item_text", "n_words", "seeds")
    items = store(items, "items")
    item_seeds = items.select(
        "item", "n_words", posexplode("seeds").alias("start", "seed")
    )
    candidate_docs = store(
        _with_seeds(texts, min_match, _build_bloom_filter(item_seeds)), "suspects"
    )
    doc_seeds = candidate_docs.select(
        "doc", explode(array_distinct("seeds")).alias("seed")
    )

    pairs = _find_candidate_pairs(doc_seeds, item_seeds, min_match, threshold)
    pairs = pairs.join(
        documents.deduplicate_by_key(candidate_docs.select("doc", "text"), "doc"), "doc"
    )
    pairs = skew_safe_lookup(pairs, items.select("item", "item_text"), "item", "inner")

    @arrow_udf(_TILING_SCHEMA)
    def tile_pairs(item_texts: pa.Array, doc_texts: pa.Array) -> pa.Array:
        tilings = [
            _compute_tiling(i.as_py(), d.as_py(), min_match)
            for i, d in zip(item_texts, doc_texts)
        ]
        fields = {"n_covered": pa.int64(), "spans": documents.ARROW_SPANS_TYPE}
        return pa.array(tilings, pa.struct(fields))

    repartitioned = pairs.repartition(parallelism(texts.sparkSession), "doc", "item")
    tiled = documents.with_struct_fields(repartitioned, tile_pairs("item_text", "text"))
    tiled = tiled.selectExpr("doc", "item", "n_covered / n_words AS coverage", "spans")
    return store(tiled, "tiles").filter(col("coverage") >= threshold)


def _find_candidate_pairs(
    doc_seeds: DataFrame, item_seeds: DataFrame, min_match: int, threshold: float
) -> DataFrame:
    """Return the ``doc`` and ``item`` pairs whose shared seeds meet the coverage threshold.

    Every word of a tile lies in a shared seed, so this filter has no false negatives. Template
    seeds would join each document that contains them to every item, so they are excluded from the
    join and assumed to match, unless they meet the threshold on their own.
    """

    def meets_threshold(starts: Column) -> Column:
        covered = flatten(transform(starts, lambda n: sequence(n, n + min_match - 1)))
        return size(array_distinct(covered)) / col("n_words") >= threshold

    is_template = col("count") > _TEMPLATE_USES
    template_starts = collect_set(when(is_template, col("start"))).over(
        Window.partitionBy("item")
    )
    with_counts = skew_safe_lookup(
        item_seeds, item_seeds.groupBy("seed").count(), "seed"
    )
    flagged = store(
        with_counts.withColumn(
            "assumed", is_template & ~meets_threshold(template_starts)
        ),
        "seeds",
    )
    assumed_starts = (
        flagged.filter("assumed")
        .groupBy("item")
        .agg(collect_set("start").alias("assumed"))
    )
    shared_seeds = doc_seeds.join(flagged.filter("NOT assumed"), "seed").groupBy(
        "doc", "item", "n_words"
    )
    pairs = skew_safe_lookup(
        shared_seeds.agg(collect_set("start").alias("shared")), assumed_starts, "item"
    )
    starts = concat("shared", coalesce("assumed", array()))
    return pairs.filter(meets_threshold(starts)).select("doc", "item", "n_words")


def _compute_tiling(
    item_text: str, doc_text: str, min_match: int
) -> tuple[int, list[documents.Span]]:
    words = Words([doc_text, item_text])
    doc, item = np.split(words.hashes, [words.offsets[1]])
    tiles = greedy_tiles(item, doc, min_match)
    spans = [
        (int(words.starts[start]), int(words.ends[start + n - 1]))
        for _, start, n in tiles
    ]
    return sum(tile.length for tile in tiles), sorted(spans)


def _with_seeds(
    texts: DataFrame, width: int, bloom: np.ndarray | None = None
) -> DataFrame:
    """Add ``n_words`` and the ``seeds`` that pass the Bloom filter, dropping rows without seeds."""
    broadcast_bloom = texts.sparkSession.sparkContext.broadcast(bloom)

    def add_seeds(batches):
        for chunk in (chunk for batch in batches for chunk in text_chunks(batch)):
            words = Words(chunk["text"].to_pylist())
            seeds, offsets = words.shingles(width)
            if broadcast_bloom.value is not None:
                hit_indices = _probe_bloom_filter(seeds, broadcast_bloom.value)
                seeds = seeds[hit_indices]
                offsets = np.searchsorted(hit_indices, offsets)
            n_words = np.diff(words.offsets)
            rows = chunk.append_column("n_words", pa.array(n_words))
            rows = rows.append_column("seeds", to_list_array(seeds, offsets))
            yield rows.filter((n_words >= width) & (np.diff(offsets) > 0))

    added_fields = to_struct_type("n_words bigint, seeds array<bigint>")
    return texts.mapInArrow(add_seeds, StructType([*texts.schema, *added_fields]))


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter as 64-bit words. Each seed sets two bits, one per half of its hash."""
    n_bits = min(
        _MAX_FILTER_BITS, _FILTER_BITS_PER_SEED << item_seeds.count().bit_length()
    )
    hash_halves = item_seeds.selectExpr(
        "explode(array(seed, shiftrightunsigned(seed, 32))) AS half"
    )
    bits = hash_halves.selectExpr(f"half & {n_bits - 1} AS bit")
    word_masks = bits.groupBy(expr("bit div 64")).agg(
        expr("bit_or(shiftleft(1L, bit % 64))")
    )
    word_indices, masks = word_masks.toArrow().columns
    bloom = np.zeros(n_bits // 64, np.int64)
    bloom[np.asarray(word_indices, np.int64)] = np.asarray(masks)
    return bloom.view(np.uint64)


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    def is_bit_set(hashes):
        words = bloom.take((hashes.view(np.int64) >> 6) & (len(bloom) - 1))
        return (words >> (hashes & np.uint64(63))) & np.uint64(1) > 0

    indices = np.flatnonzero(is_bit_set(seeds))
    return indices[is_bit_set(seeds[indices] >> np.uint64(32))]
