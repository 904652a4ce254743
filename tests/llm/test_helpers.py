"""Tests for hashing, corpus-wide counts, connected components and LSH banding."""

from __future__ import annotations

import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeops.llm import banding
from lakeops.llm.components import find_connected_components
from lakeops.llm.corpus_counts import map_with_counts, measure_corpus
from lakeops.llm.documents import keyed_texts
from lakeops.llm.hashing import Words, to_list_array
from lakeops.session import create_literal_df
from tests.llm import corpora
from tests.support import get_executed_plan


@settings(deadline=None)
@given(st.lists(st.text("aAbé É1_.\n雲", max_size=40), max_size=5))
def test_shingle_hashes_match_iff_shingles_match(texts):
    shingles = Words(texts).shingles(3)
    expected = [corpora.shingles(text, 3) for text in texts]
    assert np.diff(shingles.offsets).tolist() == list(map(len, expected))
    pairs = set(zip(shingles.hashes.tolist(), sum(expected, [])))
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
    assert shingles.distinct()[1].tolist() == [
        n for doc_shingles in expected for n in Counter(doc_shingles).values()
    ]


def test_counts_are_corpus_wide_and_texts_are_shuffled_once(spark):
    rows = [
        (n, f"everywhere {corpora.generate_text(n, 30)} everywhere") for n in range(200)
    ]
    texts_df = keyed_texts(corpora.documents(spark, rows + rows[:5]), "doc_id", "text")

    def get_word_counts(texts, lookup_counts):
        words = Words(texts)
        return np.arange(len(texts)), {
            "counts": to_list_array(lookup_counts(words.hashes), words.offsets)
        }

    counts_df = map_with_counts(
        texts_df,
        measure_corpus(texts_df),
        lambda texts: Words(texts).hashes,
        5,
        get_word_counts,
        "counts array<bigint>",
    )
    expected_counts = Counter(word for _, text in rows for word in text.split())
    assert "ReusedExchange" in get_executed_plan(counts_df)
    assert dict(counts_df.select("doc.id", "counts").collect()) == {
        n: [expected_counts[word] for word in text.split()] for n, text in rows
    }


def test_connected_components_of_long_chain_star_and_cycles(spark):
    chain = random.Random(1).sample(range(120), 120)
    star = [(200, n) for n in range(121, 200)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (201, 202),
        (202, 203),
        (203, 201),
        (204, 204),
    ]
    result_df = find_connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    labels = corpora.label_connected_components(205, edges)
    assert dict(result_df.collect()) == {
        n: label for n, label in enumerate(labels) if n != label
    }


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.95, 1.0])
def test_tuned_bands_meet_target_recall(threshold):
    bands, rows = banding.tune_bands(threshold, 0.999)
    assert 1 - (1 - threshold**rows) ** bands >= 0.999
    assert bands * rows <= 128


def test_clusters_long_edit_chain_with_linear_comparison_count(spark):
    # Each set shares an LSH bucket with its two neighbours and is similar to them, except across the midpoint.
    chain_df = (
        spark.range(300)
        .selectExpr("id", "int(id + 100 * (id div 150)) AS first")
        .selectExpr(
            "id",
            "sequence(first, first + 19) AS elements",
            "array_repeat(1F, 20) AS weights",
            "0D AS private_weight",
            "array(id div 2, 1000 + (id + 1) div 2) AS bands",
        )
    )
    with mock.patch.object(banding, "_verify", wraps=banding._verify) as verify_spy:
        labelled_df = banding.cluster_similar_sets(
            banding.store_sets(chain_df), 0.8, elements_per_task=5000
        )
    clusters = labelled_df.groupBy("label").agg({"id": "collect_list"}).collect()
    assert sorted(sorted(ids) for _, ids in clusters) == [
        [*range(150)],
        [*range(150, 300)],
    ]
    assert sum(call.args[0].count() for call in verify_spy.call_args_list) < 6 * 300
