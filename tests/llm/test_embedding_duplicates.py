"""Tests for embedding deduplication against the full cosine similarity matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lakeops.llm import embedding_duplicates
from lakeops.llm.embedding_duplicates import find_embedding_duplicates
from lakeops.llm.proximity_graph import build_graph, greedy_search, medoid
from tests.llm import corpora
from tests.support import assert_rows

RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def embeddings(spark, rows):
    return corpora.table(spark, rows, "vec_id bigint, embedding array<double>")


def test_greedy_search_finds_nearest_neighbor():
    rng = np.random.default_rng(0)
    vectors = normalize(rng.normal(size=(1000, 32))).astype(np.float32)
    queries = make_vectors_at_cosine(rng, vectors[:200], np.full(200, 0.9)).astype(
        np.float32
    )
    nearest, _ = greedy_search(
        vectors, build_graph(vectors, 16), queries, medoid(vectors), 16
    )
    assert (nearest[:, 0] == np.arange(200)).mean() >= 0.95


def test_recall_with_borderline_pairs_dense_cluster_and_two_level_sharding(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_duplicates, "_FAN_OUT", 8)
    rng = np.random.default_rng(1)
    base = normalize(rng.normal(size=(700, 48)))
    neighbors = make_vectors_at_cosine(rng, base[:300], rng.uniform(0.88, 0.94, 300))
    cluster = make_vectors_at_cosine(
        rng, np.repeat(base[-1:], 450, axis=0), rng.uniform(0.97, 1, 450)
    )
    vectors = rng.permutation(np.vstack([base, 3 * neighbors, cluster, cluster[:20]]))
    adjacency = normalize(vectors) @ normalize(vectors).T >= 0.9
    true_links = adjacency.sum(axis=1) - 1
    true_ids = np.array(
        corpora.label_connected_components(
            len(vectors), np.argwhere(adjacency).tolist()
        )
    )

    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    result = (
        find_embedding_duplicates(embeddings_df, shard_size=200)
        .orderBy("vec_id")
        .toPandas()
    )
    has_links = true_links > 0
    assert (result.n_links <= true_links).all()
    assert (true_ids[result.component_id] == true_ids).all()
    assert (result.n_links[has_links] / true_links[has_links]).mean() >= 0.95
    assert result.n_links[true_links == 1].mean() >= 0.9
    assert (result.kept == (result.vec_id == result.component_id)).all()
    assert result.audit_recall[0] == pytest.approx(
        (result.n_links / true_links).mean(), abs=0.01
    )


def test_recall_audit_detects_missed_rare_link(spark, monkeypatch):
    original_search = embedding_duplicates._search
    results = []

    def search_with_empty_first_result(*args):
        results.append(original_search(*args))
        return results[-1] if len(results) > 1 else results[-1].limit(0)

    monkeypatch.setattr(embedding_duplicates, "_search", search_with_empty_first_result)
    basis = np.eye(40)
    embeddings_df = embeddings(
        spark, enumerate(np.vstack([basis, basis[7] + basis[8] / 10]).tolist())
    )
    linked_df = find_embedding_duplicates(embeddings_df, audit_size=5).where(
        "n_links > 0"
    )
    assert_rows(linked_df.select("vec_id", "audit_recall"), [(7, 1.0), (40, 1.0)])


def test_audit_recall_is_null_without_links(spark):
    embeddings_df = embeddings(spark, enumerate(np.eye(5).tolist()))
    result_df = find_embedding_duplicates(embeddings_df, audit_size=2).select(
        "n_links", "audit_recall"
    )
    assert result_df.dtypes[1] == ("audit_recall", "double")
    assert_rows(result_df, [(0, None)] * 5)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1.0, 0.0]),
        (22, [1e300, 4e299]),
        (23, [1e-300, 1e-300]),
        (None, [1.0, 0.0]),
        (24, [-1.0, 0.0]),
        (25, [1.0, 0.0, 0.0]),
    ]
    result_df = find_embedding_duplicates(embeddings(spark, rows))
    singletons = [(n, 0, n, True) for n in [*range(len(invalid_vectors)), 24, 25]]
    link_counts = {20: 3, 21: 3, 22: 4, 23: 1, None: 3}
    assert_rows(
        result_df.select(RESULT_COLUMNS),
        singletons + [(n, k, 20, n == 20) for n, k in link_counts.items()],
    )
    corpora.assert_columns_preserved(result_df, "kept")


def test_empty_table(spark):
    assert find_embedding_duplicates(embeddings(spark, [])).collect() == []
