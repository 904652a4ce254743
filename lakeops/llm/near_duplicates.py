"""Near-duplicate document detection using weighted MinHash over TF-IDF shingles.

TF-IDF down-weights boilerplate, so pages match on content that is rare in the corpus rather than
on a shared licence or template. Document frequency is measured per passage, so an edited word
weighs no more than its surrounding text, however often that text is duplicated.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from lakeops.functions.names import quoted
from lakeops.llm import banding
from lakeops.llm.corpus_counts import map_with_counts, measure_corpus
from lakeops.llm.documents import keyed_texts, join_document_results
from lakeops.llm.hashing import (
    BYTES_PER_WORD,
    RollingHash,
    Shingles,
    Words,
    to_list_array,
    band_keys,
    offsets_of,
    owners_of,
)
from lakeops.operators.joins import skew_safe_lookup

_TABLE_BITS = 12
_ELEMENTS_PER_BATCH = 512


def find_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.998,
    elements_per_task: int = banding.ELEMENTS_PER_TASK,
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``class_id``, ``class_size`` and ``kept`` columns.

    Each shingle occurrence has weight ``1 + ln((1 + N) / (1 + df))``, where ``N`` is the number of
    documents and ``df`` is the document frequency of the surrounding passage; see
    :func:`passage_counts`. A passage is one shingle longer than the span two edited words affect.

    Weighted MinHash signatures are split into LSH bands so that a pair at the threshold collides
    with probability ``recall``, and more similar pairs with higher probability. Candidate pairs
    are linked if their weighted Jaccard similarity reaches the threshold. Each class is a
    connected component, identified by its first document, which is marked as ``kept``.

    A text shorter than a shingle forms a single shingle. A text without words matches only
    identical texts, and null is treated as empty. For null ids, duplicate rows and column name
    collisions, see :mod:`lakeops.llm.documents`.
    """
    n_bands, rows_per_band = banding.tune_bands(threshold, recall)
    texts = keyed_texts(docs, id_col, text_col)
    corpus_size = measure_corpus(texts)
    draws_bc = docs.sparkSession.sparkContext.broadcast(
        random_draws(n_bands * rows_per_band)
    )

    def hash_shingles(texts):
        return _build_shingles(texts, shingle_words).distinct()[0].hashes

    def compute_signatures(texts, get_counts):
        ordered = _build_shingles(texts, shingle_words)
        doc_freqs = passage_counts(
            get_counts(ordered.hashes), ordered.offsets, 2 * shingle_words + 1
        )
        idf = 1 + np.log(
            (1 + corpus_size.n_documents)
            / (1 + np.minimum(doc_freqs, corpus_size.n_documents))
        )
        shingles, weights = ordered.distinct(idf.astype(np.float32))
        is_shared = get_counts(shingles.hashes) > 1
        selected, mask, columns = banding.select_candidate_sets(
            shingles, weights, is_shared, threshold
        )
        candidates = Shingles(
            shingles.hashes[mask], offsets_of(np.diff(shingles.offsets)[selected])
        )
        bands = band_keys(
            weighted_minhash(candidates, weights[mask], draws_bc.value), n_bands
        )
        offsets = np.arange(len(selected) + 1) * n_bands
        return selected, columns | {"bands": to_list_array(bands.ravel(), offsets)}

    signatures = map_with_counts(
        texts,
        corpus_size,
        hash_shingles,
        BYTES_PER_WORD,
        compute_signatures,
        banding.SET_COLUMNS,
    )
    labelled = banding.cluster_similar_sets(
        banding.store_sets(signatures), threshold, elements_per_task
    )
    labelled = labelled.select("doc", "label")
    clusters = labelled.groupBy("label").agg(
        F.min("doc").alias("first"), count("*").alias("size")
    )
    results = skew_safe_lookup(labelled, clusters, "label").select(
        "doc", "first.id", "size", (col("doc") == col("first")).alias("is_first")
    )
    return join_document_results(
        docs,
        results,
        id_col,
        text_col,
        lambda result: {
            "class_id": coalesce(result["id"], col(quoted(id_col))),
            "class_size": coalesce(result["size"], lit(1)),
            "kept": coalesce(result["is_first"], lit(True)),
        },
    )


def passage_counts(counts: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return, per shingle, the minimum count of any ``width``-shingle passage containing it.

    ``counts`` holds the shingle counts in text order. A passage's count is that of its most
    frequent shingle, and a text shorter than ``width`` is a single passage. The few rare shingles
    introduced by an edit therefore inherit the surrounding count. Otherwise they would outweigh a
    heavily duplicated text, increasingly so as the corpus grows. A rare span at least one passage
    long keeps its low count.
    """
    text_indices = owners_of(offsets)
    n_passages = max(len(counts) - width + 1, 0)
    shifted_slices = [slice(shift, shift + n_passages) for shift in range(width)]
    crosses_boundary = (
        text_indices[shifted_slices[0]] != text_indices[shifted_slices[-1]]
    )
    passage_max = np.where(crosses_boundary, counts.max(initial=0), 0)
    for shifted in shifted_slices:
        np.maximum(passage_max, counts[shifted], out=passage_max)
    min_counts = np.maximum.reduceat(counts, offsets[:-1])[text_indices]
    for shifted in shifted_slices:
        np.minimum(min_counts[shifted], passage_max, out=min_counts[shifted])
    return min_counts


def weighted_minhash(
    sets: Shingles, weights: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Compute one signature row per set using improved consistent weighted sampling (Ioffe, 2010).

    Two sets agree on a sample with probability equal to their weighted Jaccard similarity. Each
    element's random values are looked up in ``draws`` using disjoint bits of its hash, so they are
    consistent across sets.
    """
    n_samples = draws.shape[2]
    columns = np.arange(n_samples)
    shifts = np.arange(len(draws), dtype=np.uint64)[:, None] * np.uint64(_TABLE_BITS)
    slots = ((sets.hashes >> shifts) % np.uint64(1 << _TABLE_BITS)).astype(np.intp)
    log_weights = np.log(weights)[:, None]
    signatures = np.zeros((len(sets.offsets) - 1, n_samples), np.uint64)
    for signature, start, end in zip(signatures, sets.offsets, sets.offsets[1:]):
        min_log_a = np.full(n_samples, np.inf, np.float32)
        for batch_start in range(start, end, _ELEMENTS_PER_BATCH):
            batch = slice(batch_start, min(batch_start + _ELEMENTS_PER_BATCH, end))
            r, beta, c1, c2 = (
                t.take(s, axis=0) for t, s in zip(draws, slots[:, batch])
            )
            step = np.floor(log_weights[batch] / r + beta)
            log_a = np.log(c1 + c2) - r * (step - beta + 1)
            min_rows = log_a.argmin(axis=0)
            is_new_min = log_a[min_rows, columns] < min_log_a
            min_log_a[is_new_min] = log_a[min_rows, columns][is_new_min]
            selected_steps = step[min_rows, columns].astype(np.int64).astype(np.uint64)
            signature[is_new_min] = (sets.hashes[batch][min_rows] + selected_steps)[
                is_new_min
            ]
    return signatures


def random_draws(n_samples: int) -> np.ndarray:
    """Build tables of r ~ Gamma(2, 1), beta ~ Uniform(0, 1) and two summands of c ~ Gamma(2, 1)."""
    rng = np.random.RandomState(0)
    shape = (1 << _TABLE_BITS, n_samples)
    c_terms = rng.exponential(size=(2, *shape))
    return np.array(
        [rng.gamma(2, size=shape), rng.uniform(size=shape), *c_terms], np.float32
    )


def _build_shingles(texts: list[str], width: int) -> Shingles:
    """Build word shingles, falling back to a single full-text hash for texts without words."""
    words = Words(texts)
    hashes, offsets = words.shingles(width)
    wordless = np.flatnonzero(np.diff(offsets) == 0)
    if not len(wordless):
        return Shingles(hashes, offsets)
    bounds = words.text_starts
    text_hashes = RollingHash(words.code_points).spans(
        bounds[wordless], bounds[wordless + 1]
    )
    sizes = np.maximum(np.diff(offsets), 1)
    return Shingles(
        np.insert(hashes, offsets[wordless], text_hashes), offsets_of(sizes)
    )
