"""Toxicity scoring with multiple-instance learning: train a sentence model on document labels.

A logistic model over word features assigns each sentence a probability. A document is toxic if any
sentence is, so its score is their noisy-OR: one minus the probability that all are non-toxic.
Training fits that score to the document labels, and the sentence model then locates toxic spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from lakeops.functions.names import quoted
from lakeops.llm import documents
from lakeops.llm.hashing import Words, offsets_of, owners_of

# Features are the full word and its prefixes, which act as stems shared by inflected forms.
_STEM_LENGTHS = (4, 5, 6)
_FEATURE_BITS = 22
_SENTENCE_ENDS = np.array([ord(mark) for mark in "\n.!?。！？"], np.uint32)

# The intercept: the log-odds of a sentence with no weighted features. During training, this base
# rate absorbs label noise. It is excluded from scores, and weights are non-negative, so non-toxic
# words neither inflate the score of a long text nor mask toxic content.
_BASE_LOG_ODDS = -10.0

_STEPS_PER_PASS = 40
_LEARNING_RATE = 1.0
_L1_PENALTY = 0.05

_TOXIC_SPANS_TYPE = "array<struct<start: bigint, end: bigint, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A model with one weight per hashed feature. Its size is independent of the training data."""

    weights: np.ndarray

    def score(
        self, docs: DataFrame, text_col: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Add a document-level toxicity ``score`` from 0 to 1 and the ``offending`` sentences.

        ``offending`` lists the sentences scoring at least ``threshold``, with their spans in code
        points. Texts without words, including null and empty ones, score 0. Each row is scored
        independently on its text alone and returned exactly once. Existing columns with the same
        names as the output columns are replaced.
        """
        documents.use_small_batches(docs.sparkSession)
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        @arrow_udf(f"struct<score: double, offending: {_TOXIC_SPANS_TYPE}>")
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    bags.judge(broadcast_weights.value, threshold)
                    for bags in _iter_sentence_bags(texts)
                ]
            )

        return documents.with_struct_fields(
            docs, score_texts(documents.text_or_empty(text_col))
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    examples_per_class: int = 10_000,
    shard_bytes: int = 8 << 20,
    passes: int = 3,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels``.

    Up to ``examples_per_class`` documents per class are sampled by id hash and partitioned into
    shards of about ``shard_bytes``. In each pass, every shard runs gradient descent from the
    broadcast weights, and Spark averages the results.

    Rows with a null id or label are ignored, and conflicting labels resolve to toxic. With no toxic
    examples, as with empty input, the model scores every text as non-toxic.
    """
    spark = docs.sparkSession
    doc_labels = labels.select(col(quoted(id_col)), col(quoted(label_col)).cast("int"))
    doc_labels = doc_labels.toDF("id", "label").filter(
        "id IS NOT NULL AND label IN (0, 1)"
    )
    doc_labels = doc_labels.groupBy("id").agg(F.max("label").alias("label"))
    texts = docs.select(col(quoted(id_col)), documents.text_or_empty(text_col)).toDF(
        "id", "text"
    )
    candidates = doc_labels.join(texts.select("id").distinct(), "id").withColumn(
        "lot", xxhash64("id")
    )
    negatives, positives = (
        candidates.filter(col("label") == label)
        .orderBy("lot")
        .limit(examples_per_class)
        for label in (0, 1)
    )
    examples = texts.join(broadcast(negatives.union(positives)), "id").select(
        "text", "label"
    )
    examples = documents.store(examples.distinct(), "examples")

    n_shards = (
        examples.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // shard_bytes + 1
    with_shard_id = examples.withColumn(
        "shard", pmod(xxhash64("text"), lit(n_shards)).cast("int")
    )
    shards = with_shard_id.repartitionById(n_shards, "shard").groupBy("shard")

    def fit_shard(shard):
        documents.release_memory()
        updated_weights = _train_shard(shard, broadcast_weights.value)
        documents.release_memory()
        return updated_weights

    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    for _ in range(passes):
        broadcast_weights = spark.sparkContext.broadcast(weights)
        shard_weights = shards.applyInArrow(fit_shard, "feature bigint, weight float")
        features, mean_weights = (
            shard_weights.groupBy("feature").avg("weight").toArrow().columns
        )
        weights = np.zeros_like(weights)
        weights[np.asarray(features, np.int64)] = np.asarray(mean_weights)
        broadcast_weights.unpersist()
    return ToxicityModel(weights)


class _SentenceBags:
    """Texts represented as bags of sentences, with hashed word features for each sentence."""

    def __init__(self, texts: list[str]):
        self.words = words = Words(texts)
        stem_ends = (
            np.minimum(words.ends, words.starts + length) for length in _STEM_LENGTHS
        )
        hashes = np.array(
            [
                words.hashes,
                *(words.letters.spans(words.starts, ends) for ends in stem_ends),
            ]
        )
        hashes *= 2 * np.arange(len(hashes), dtype=np.uint64)[:, None] + np.uint64(1)
        self.features = (hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32)
        delimiter_positions = np.flatnonzero(
            np.isin(words.code_points, _SENTENCE_ENDS, kind="sort")
        )
        self.word_bounds = np.unique(
            np.append(0, np.searchsorted(words.starts, delimiter_positions))
        )
        self.sentence_bounds = np.searchsorted(self.word_bounds, words.offsets)

    def judge(self, weights: np.ndarray, threshold: float) -> pa.StructArray:
        word_weights = weights.take(self.features).sum(axis=0)
        hazards = _hazards(
            np.bincount(owners_of(self.word_bounds), word_weights)
        ) - _hazards(0.0)
        text_idx = owners_of(self.sentence_bounds)
        n_texts = len(self.sentence_bounds) - 1
        scores = -np.expm1(-hazards)
        text_scores = -np.expm1(-np.bincount(text_idx, hazards, n_texts))
        is_toxic = scores >= threshold
        text_starts = self.words.text_starts[text_idx[is_toxic]]
        starts = self.words.starts[self.word_bounds[:-1][is_toxic]] - text_starts
        ends = self.words.ends[self.word_bounds[1:][is_toxic] - 1] - text_starts
        fields = [starts, ends, scores[is_toxic]]
        toxic_spans = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        offending = pa.ListArray.from_arrays(
            offsets_of(is_toxic)[self.sentence_bounds], toxic_spans
        )
        return pa.StructArray.from_arrays(
            [np.abs(text_scores), offending], ["score", "offending"]
        )


def _iter_sentence_bags(texts: pa.Array | pa.ChunkedArray) -> Iterator[_SentenceBags]:
    return (
        _SentenceBags(texts[start:end].to_pylist())
        for start, end in documents.chunk_bounds(texts)
    )


def _hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Return ``-log P(non-toxic)`` for each sentence. These values are additive under noisy-OR."""
    return np.logaddexp(0, weight_sums + _BASE_LOG_ODDS)


def _train_shard(shard: pa.Table, global_weights: np.ndarray) -> pa.Table:
    """Run Adam steps to reduce the L1-regularized log loss of a shard's noisy-OR scores."""
    shard = shard.sort_by([("text", "ascending"), ("label", "ascending")])
    chunks = [
        (bags.features, np.diff(bags.word_bounds), np.diff(bags.sentence_bounds))
        for bags in _iter_sentence_bags(shard["text"])
    ]
    features, n_words, n_sentences = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*chunks)
    )
    word_to_sentence, sentence_to_text = map(
        owners_of, map(offsets_of, (n_words, n_sentences))
    )
    is_toxic = np.asarray(shard["label"]) == 1

    # Only toxic texts can increase a weight, so skip zero-weight features that appear in none of them.
    is_active = global_weights > 0
    is_active[features[:, is_toxic[sentence_to_text[word_to_sentence]]]] = True
    active_features = np.flatnonzero(is_active)
    active_mask = is_active[features]
    feature_idx = (np.cumsum(is_active, dtype=np.int32) - 1)[
        features[active_mask]
    ].astype(np.intp)
    sentence_idx = np.broadcast_to(word_to_sentence, features.shape)[active_mask]
    del shard, chunks, features, word_to_sentence
    documents.release_memory()

    weights = global_weights[active_features].astype(np.float64)
    first_moment, second_moment = np.zeros((2, len(active_features)))
    for step in range(1, _STEPS_PER_PASS + 1):
        hazards = _hazards(
            np.bincount(sentence_idx, weights[feature_idx], len(n_words))
        )
        text_hazards = np.bincount(sentence_to_text, hazards, len(is_toxic))
        text_grads = np.where(
            is_toxic, -1 / np.expm1(np.clip(text_hazards, 1e-12, 50)), 1.0
        )
        sentence_grads = text_grads[sentence_to_text] * -np.expm1(-hazards)
        gradient = (
            np.bincount(feature_idx, sentence_grads[sentence_idx], len(active_features))
            + _L1_PENALTY
        )
        first_moment += 0.3 * (gradient - first_moment)
        second_moment += (gradient**2 - second_moment) / min(step, 10)
        step_size = _LEARNING_RATE * min(1, 2 * (1 - step / (_STEPS_PER_PASS + 1)))
        weights = np.maximum(
            0, weights - step_size * first_moment / (np.sqrt(second_moment) + 1)
        )
    output_mask = (weights > 0) | (global_weights[active_features] > 0)
    return pa.table(
        {
            "feature": active_features[output_mask],
            "weight": weights[output_mask].astype(np.float32),
        }
    )
