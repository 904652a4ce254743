"""Tests for the noisy-OR toxicity model on held-out documents. The insults are made-up words."""

from __future__ import annotations

import math
import random

import pytest

from lakeops.llm.toxicity import train_toxicity
from tests.llm import corpora

INSULTS = ["zorglub", "quenchwit", "wrothling"]


def make_document(doc_id: int) -> tuple[str, list[str]]:
    """Return a generated text and its toxic sentences. Every fourth document has one."""
    rng = random.Random(doc_id)
    sentences = [
        corpora.generate_text((doc_id, n), rng.randint(2, 9))
        for n in range(rng.randint(1, 20))
    ]
    toxic_sentences = [] if doc_id % 4 else [f"{sentences.pop()} {rng.choice(INSULTS)}"]
    shuffled = rng.sample(sentences + toxic_sentences, len(sentences + toxic_sentences))
    return (
        "".join(sentence + rng.choice([". ", "!\n", "? "]) for sentence in shuffled),
        toxic_sentences,
    )


def labels(spark, rows):
    return corpora.table(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    doc_rows = [
        (n, make_document(n)[0]) for n in range(400)
    ] + corpora.edge_case_documents()
    edge_case_labels = [
        (None, 1),
        (9000, 1),
        (9001, 0),
        (9002, None),
        (9003, 0),
        (0, 0),
        (77777, 1),
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)] + edge_case_labels
    return train_toxicity(
        corpora.documents(spark, doc_rows),
        labels(spark, label_rows),
        shard_bytes=200_000,
    )


def test_detects_toxic_documents_and_sentences_in_held_out_data(spark, model):
    docs_df = corpora.documents(
        spark, [(n, make_document(n)[0]) for n in range(400, 600)]
    )
    for row in model.score(docs_df).collect():
        assert (row.score >= 0.5) == (row.doc_id % 4 == 0)
        assert [
            row.text[start:end] for start, end, _ in row.offending
        ] == make_document(row.doc_id)[1]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    row = model.score(
        corpora.documents(spark, [(1, "zorgl. fine. quenc")]), threshold=0
    ).first()
    assert len(row.offending) == 3
    assert row.score == pytest.approx(
        1 - math.prod(1 - sentence.score for sentence in row.offending)
    )


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    scored_df = model.score(corpora.documents(spark, corpora.edge_case_documents()))
    corpora.assert_columns_preserved(scored_df)
    rows = scored_df.collect()
    assert len(rows) == len(corpora.edge_case_documents())
    assert all(0 <= row.score < 0.5 and (row.text or row.score == 0) for row in rows)


def test_detects_insult_at_end_of_long_text(spark, model):
    text = "bade figo. " * 100_000
    docs_df = corpora.documents(spark, [(0, text), (1, text + INSULTS[0])])
    assert [
        round(row.score) for row in model.score(docs_df).orderBy("doc_id").collect()
    ] == [0, 1]


def test_model_trained_on_empty_tables_scores_zero(spark):
    untrained = train_toxicity(corpora.documents(spark, []), labels(spark, []))
    assert untrained.score(corpora.documents(spark, [])).collect() == []
    assert (
        untrained.score(corpora.documents(spark, [(1, INSULTS[0])])).first().score == 0
    )
    assert untrained.score(corpora.documents(spark, [(1, None)])).first().score == 0
