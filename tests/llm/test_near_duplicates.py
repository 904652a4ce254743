"""Tests for weighted MinHash deduplication against brute-force pairwise comparison."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from lakeops.llm.hashing import Shingles, mix64, offsets_of
from lakeops.llm.near_duplicates import (
    find_near_duplicates,
    passage_counts,
    random_draws,
    weighted_minhash,
)
from tests.llm import corpora
from tests.llm.corpora import replace_words, generate_text
from tests.support import assert_rows


def make_corpus() -> list[tuple]:
    base = generate_text("base", 300)
    boilerplate = generate_text("boilerplate", 100)
    chain = [generate_text("chain", 300)]
    for step in range(8):
        chain.append(replace_words(chain[-1], step, 3))
    texts = [
        *(generate_text(n, 80) for n in range(20)),
        *(replace_words(base, n, n % 9) for n in range(45)),
        *chain[::-1],
        *(f"{boilerplate} {generate_text(('own', n), 11)}" for n in range(40)),
        *[generate_text("copied", 60)] * 10,
        generate_text("copied", 60).upper().replace(" ", ",\n"),
        *["two words", "Two words!", "two other words", "???", "???", "!!!"],
        *["la " * 50, "la " * 55],
    ]
    return [
        *enumerate(texts),
        (None, generate_text("copied", 60)),
        *corpora.edge_case_documents(),
    ]


def rarest_passages(counts: list[int], width: int) -> list[int]:
    window_maxima = [
        max(counts[n : n + width]) for n in range(max(len(counts) - width + 1, 1))
    ]
    return [
        min(window_maxima[max(n - width + 1, 0) : n + 1]) for n in range(len(counts))
    ]


def brute_force_clusters(docs: list[tuple]) -> list[tuple]:
    doc_shingles = [corpora.shingles(text) or [text or ""] for _, text in docs]
    doc_freqs = Counter(
        shingle for shingles in doc_shingles for shingle in set(shingles)
    )
    weights = [Counter() for _ in doc_shingles]
    for shingles, doc_weights in zip(doc_shingles, weights):
        for shingle, n in zip(
            shingles, rarest_passages([doc_freqs[s] for s in shingles], 11)
        ):
            doc_weights[shingle] += 1 + math.log((1 + len(docs)) / (1 + n))
    totals = [sum(doc_weights.values()) for doc_weights in weights]

    def is_similar(a, b):
        shared = weights[a].keys() & weights[b].keys()
        intersection = sum(min(weights[a][s], weights[b][s]) for s in shared)
        return intersection / (totals[a] + totals[b] - intersection) >= 0.8

    edges = [pair for pair in combinations(range(len(docs)), 2) if is_similar(*pair)]
    labels = corpora.label_connected_components(len(docs), edges)
    return [
        (*docs[n], docs[label][0], labels.count(label), n == label)
        for n, label in enumerate(labels)
    ]


@pytest.mark.parametrize(
    "settings", [{}, {"elements_per_task": 3000}], ids=["whole", "in parts"]
)
def test_clusters_match_brute_force(spark, settings):
    result_df = find_near_duplicates(
        corpora.documents(spark, make_corpus()), **settings
    )
    expected = brute_force_clusters(corpora.sort_distinct_rows(spark, make_corpus()))
    assert_rows(
        result_df.select("doc_id", "text", "class_id", "class_size", "kept"), expected
    )
    corpora.assert_columns_preserved(result_df, "kept")


def test_idf_weights_prevent_matches_on_boilerplate_alone():
    shingles_a, shingles_b = (
        set(corpora.shingles(text)) for _, text in make_corpus()[74:76]
    )
    assert len(shingles_a & shingles_b) / len(shingles_a | shingles_b) >= 0.8
    assert all(size == 1 for *_, size, _ in brute_force_clusters(make_corpus())[74:114])


def test_edit_penalty_does_not_grow_with_cluster_size(spark):
    frequent = generate_text("popular", 200)
    rare = generate_text("rare", 200)
    cluster = [*[frequent] * 150, *(replace_words(frequent, n, 4) for n in range(150))]
    texts = [
        *cluster,
        rare,
        replace_words(rare, 0, 4),
        replace_words(frequent, "rewritten", 30),
    ]
    result_df = find_near_duplicates(corpora.documents(spark, enumerate(texts)))
    assert_rows(
        result_df.select("doc_id", "class_id"),
        list(enumerate([*[0] * 300, 300, 300, 302])),
    )


@pytest.mark.parametrize(
    "sizes", [[1], [10], [11], [3, 4], [40, 1, 10, 11, 12, 2, 300]]
)
def test_passage_counts_respect_document_boundaries(sizes):
    rng = np.random.default_rng(0)
    counts_per_doc = [rng.integers(1, 1000, size).tolist() for size in sizes]
    result = passage_counts(np.concatenate(counts_per_doc), offsets_of(sizes), 11)
    assert result.tolist() == [
        n for counts in counts_per_doc for n in rarest_passages(counts, 11)
    ]


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    weights_a, weights_b = rng.uniform(0.5, 12, (2, 900)).astype(np.float32)
    sets = Shingles(np.tile(mix64(np.arange(1, 901)), 2), np.array([0, 900, 1800]))
    signatures = weighted_minhash(
        sets, np.append(weights_a, weights_b), random_draws(1500)
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.04
    )


def test_empty_table(spark):
    assert find_near_duplicates(corpora.documents(spark, [])).count() == 0
