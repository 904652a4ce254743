"""Paragraph-level deduplication: remove exact and near-duplicate passages using MinHash."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    struct,
    when,
)

from lakeops.functions.names import quoted
from lakeops.llm import banding, documents
from lakeops.llm.corpus_counts import map_with_counts, measure_corpus
from lakeops.llm.hashing import (
    BYTES_PER_WORD,
    Shingles,
    Words,
    to_list_array,
    band_keys,
    mix64,
    offsets_of,
    owners_of,
    concat_ranges,
)
from lakeops.operators.joins import skew_safe_lookup


def remove_repeated_paragraphs(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    elements_per_task: int = banding.ELEMENTS_PER_TASK,
) -> DataFrame:
    """Remove paragraphs of at least ``min_words`` words that are near-duplicates of earlier ones.

    Each line is treated as a paragraph. Because a copied passage often starts mid-line or spans
    several lines, each maximal segment of repeated shingles also counts as a paragraph.

    LSH bands are tuned so that a pair at the threshold collides with probability ``recall``.
    Candidate pairs are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``. In each connected component, the first paragraph in document order is kept and
    the rest are removed. Overlaps too small to make two paragraphs similar are kept; use
    :mod:`lakeops.llm.repeated_substrings` to find those as well.

    The text column is replaced with the remaining text. ``removed`` lists the deleted spans as code
    point offsets into the input, and ``n_repeated`` counts the paragraphs that have a
    near-duplicate, including those kept. Null, empty and short texts are returned unchanged. See
    :mod:`lakeops.llm.documents` for null ids, duplicate rows and column name collisions.
    """
    if not 2 <= shingle_words <= min_words:
        raise ValueError("a shingle must have from 2 to min_words words")
    n_bands, rows_per_band = banding.tune_bands(threshold, recall)
    texts = documents.keyed_texts(docs, id_col, text_col)

    def hash_shingles(texts):
        return Words(texts).shingles(shingle_words).hashes

    def compute_signatures(texts, get_counts):
        words = Words(texts)
        shingles = words.shingles(shingle_words)
        shingle_hashes, shingle_counts = np.zeros((2, len(words.hashes)), np.uint64)
        starts = concat_ranges(words.offsets[:-1], np.diff(shingles.offsets))
        shingle_hashes[starts], shingle_counts[starts] = shingles.hashes, get_counts(
            shingles.hashes
        )

        first_words, last_words = _find_paragraph_bounds(
            words, shingle_counts, shingle_words, min_words
        )
        sizes = last_words - first_words + 2 - shingle_words
        sets, _ = Shingles(
            shingle_hashes[concat_ranges(first_words, sizes)], offsets_of(sizes)
        ).distinct()
        weights = np.ones(len(sets.hashes), np.float32)
        is_repeated = get_counts(sets.hashes) > 1
        selected, mask, columns = banding.select_candidate_sets(
            sets, weights, is_repeated, threshold
        )

        candidates = Shingles(
            sets.hashes[mask], offsets_of(np.diff(sets.offsets)[selected])
        )
        bands = band_keys(
            minhash_signatures(candidates, n_bands * rows_per_band), n_bands
        )
        text_idx = (
            np.searchsorted(words.offsets, first_words[selected], side="right") - 1
        )
        return text_idx, columns | {
            "bands": to_list_array(
                bands.ravel(), np.arange(len(selected) + 1) * n_bands
            ),
            "start": words.starts[first_words[selected]] - words.text_starts[text_idx],
            "end": words.next_space(last_words[selected]) - words.text_starts[text_idx],
            "echoes": _seen_shingle_fraction(
                candidates, text_idx, first_words[selected], last_words[selected]
            )
            >= threshold,
        }

    schema = f"{banding.SET_COLUMNS}, start bigint, end bigint, echoes boolean"
    signatures = map_with_counts(
        texts,
        measure_corpus(texts),
        hash_shingles,
        BYTES_PER_WORD,
        compute_signatures,
        schema,
    )
    clustered = banding.cluster_similar_sets(
        banding.store_sets(signatures), threshold, elements_per_task
    )
    paragraph_spans = clustered.select("label", "doc", "start", "end", "echoes")
    paragraphs = documents.store(paragraph_spans, "paragraphs")
    remove_udf = arrow_udf(
        _remove_spans, f"struct<text: string, removed: {documents.SPANS_TYPE}>"
    )

    def build_result_columns(doc_result):
        cleaned = remove_udf(col(quoted(text_col)).cast("string"), doc_result["spans"])
        n_repeated = coalesce(doc_result["n_repeated"], lit(0))
        return {
            text_col: cleaned["text"],
            "removed": cleaned["removed"],
            "n_repeated": n_repeated,
        }

    return documents.join_document_results(
        docs, _find_duplicate_spans(paragraphs), id_col, text_col, build_result_columns
    )


def minhash_signatures(sets: Shingles, n_samples: int) -> np.ndarray:
    """Return one MinHash signature per non-empty set, using ``n_samples`` hash functions."""
    samples = np.zeros((n_samples, len(sets.offsets) - 1), np.uint64)
    if len(sets.hashes):
        for sample, multiplier in zip(
            samples, mix64(np.arange(1, n_samples + 1)) | np.uint64(1)
        ):
            np.minimum.reduceat(sets.hashes * multiplier, sets.offsets[:-1], out=sample)
    return samples.T


def _find_paragraph_bounds(
    words: Words, shingle_counts: np.ndarray, shingle_words: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last word index of each sufficiently long line or repeated segment.

    ``shingle_counts`` holds the corpus frequency of the shingle starting at each word. Segments are
    extracted at every frequency, so a passage with one extra occurrence is detected even inside a
    text that is itself duplicated.
    """
    line_ends = np.searchsorted(
        words.starts, np.flatnonzero(words.code_points == ord("\n"))
    )
    starts, ends = _find_repeated_segments(
        shingle_counts, min_words - shingle_words + 1
    )
    line_spans = (np.append(0, line_ends[:-1]), line_ends)
    spans = np.hstack([line_spans, (starts, ends + shingle_words - 1)])
    starts, ends = np.unique(spans[:, spans[1] - spans[0] >= min_words], axis=1)
    return starts, ends - 1


def _find_repeated_segments(counts: np.ndarray, min_size: int) -> np.ndarray:
    """Return the starts and ends of maximal runs of counts above 1, above 2, and so on.

    Runs shorter than ``min_size`` are skipped.
    """
    segments = []
    runs = np.array(documents.find_true_runs(counts > 1))
    for run_start, run_end in runs[:, runs[1] - runs[0] >= min_size].T:
        levels = np.append(counts[run_start:run_end].astype(np.int64), 0)
        change_points = np.flatnonzero(np.diff(levels, prepend=0))
        stack = [(0, run_start)]
        for position, level in zip(
            (run_start + change_points).tolist(), levels[change_points].tolist()
        ):
            start = position
            while stack[-1][0] > level:
                _, start = stack.pop()
                if position - start >= min_size:
                    segments.append((start, position))
            if stack[-1][0] < level:
                stack.append((level, start))
    return np.array(segments, np.int64).reshape(-1, 2).T


def _seen_shingle_fraction(
    sets: Shingles,
    text_idx: np.ndarray,
    first_words: np.ndarray,
    last_words: np.ndarray,
) -> np.ndarray:
    """Return the fraction of each paragraph's shingles seen in earlier paragraphs of its text."""
    paragraph_idx = owners_of(sets.offsets)
    keys, key_idx = np.unique(
        sets.hashes + mix64(text_idx)[paragraph_idx], return_inverse=True
    )
    earliest_end = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(earliest_end, key_idx, last_words[paragraph_idx])
    n_seen = np.bincount(
        paragraph_idx, earliest_end[key_idx] < first_words[paragraph_idx], len(text_idx)
    )
    return n_seen / np.diff(sets.offsets)


def _find_duplicate_spans(paragraphs: DataFrame) -> DataFrame:
    """Return the ``spans`` to remove and the ``n_repeated`` count for each document.

    A line and a segment may cover almost the same words of a text, so a span that overlaps the
    first paragraph of its cluster is not a duplicate. Segments of increasing length can also link
    dissimilar parts of a text transitively into one cluster. In the cluster's first document, a
    paragraph is therefore a duplicate only if it repeats earlier ones (the ``echoes`` flag).
    """
    cluster_bounds = paragraphs.groupBy("label").agg(
        F.min(struct("doc", "start", "end")).alias("first"),
        F.max(struct("doc", "start")).alias("last"),
    )
    duplicate_clusters = cluster_bounds.filter(
        "last.doc != first.doc OR last.start >= first.end"
    )
    is_duplicate = expr("doc != first.doc OR (start >= first.end AND echoes)")
    return (
        skew_safe_lookup(paragraphs, duplicate_clusters, "label", "inner")
        .groupBy("doc")
        .agg(
            array_sort(collect_list(when(is_duplicate, struct("start", "end")))).alias(
                "spans"
            ),
            count("*").alias("n_repeated"),
        )
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    removed = [
        documents.merge_spans(doc_spans) for doc_spans in documents.span_lists(spans)
    ]
    cleaned_texts = (
        "".join(documents.outside(text.as_py(), runs)) if runs else text.as_py()
        for text, runs in zip(texts, removed)
    )
    fields = [
        pa.array(cleaned_texts, pa.string()),
        pa.array(removed, documents.ARROW_SPANS_TYPE),
    ]
    return pa.StructArray.from_arrays(fields, ["text", "removed"])
