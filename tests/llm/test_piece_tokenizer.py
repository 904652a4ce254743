"""Tests for the backtracking encoder and the decoder against the sentencepiece library."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from lakeops.llm import piece_tokenizer
from lakeops.llm.piece_tokenizer import PieceCodec, PieceTokenizer, model_path
from lakeops.llm.queries import TOKENIZER_MODEL
from lakeops.session import create_literal_df
from tests.llm import corpora

MODEL_PATH = model_path(TOKENIZER_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
FRAGMENTS = [
    " ",
    "    ",
    "▁",
    "\n",
    "th",
    "e",
    "ing",
    "=",
    "-",
    "1",
    "é",
    "雲",
    "😀",
    "<s>",
    "\0",
]


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(Path(MODEL_PATH).read_bytes())


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join))
)
def test_encode_matches_sentencepiece(codec, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [REFERENCE_TOKENIZER.encode(text) for text in texts]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(0, 270) | st.integers(0, 31_999), max_size=12))
def test_decode_matches_sentencepiece_for_arbitrary_ids(codec, ids):
    assert codec.decode(pa.array([ids], pa.list_(pa.int32())))[
        0
    ].as_py() == REFERENCE_TOKENIZER.decode(ids)


def test_encodes_full_vocabulary_and_long_words_with_small_cache(codec, monkeypatch):
    monkeypatch.setattr(piece_tokenizer, "_MEMO_ENTRIES", 50)
    pieces = [
        REFERENCE_TOKENIZER.id_to_piece(n) for n in range(len(REFERENCE_TOKENIZER))
    ]
    texts = [*pieces, "".join(pieces).replace("▁", ""), "a" * 50_001, " " * 20_003]
    assert codec.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


def test_handles_edge_case_rows(spark):
    tokenizer = PieceTokenizer(spark, MODEL_PATH)
    docs_df = corpora.documents(spark, corpora.edge_case_documents())
    for result_df in (
        tokenizer.decode(tokenizer.encode(docs_df)),
        tokenizer.round_trip(docs_df),
    ):
        corpora.assert_columns_preserved(result_df)
        rows = result_df.collect()
        assert len(rows) == len(corpora.edge_case_documents())
        for row in rows:
            assert (row.ids, row.decoded) == (
                REFERENCE_TOKENIZER.encode(row.text or ""),
                row.text or "",
            )


def test_null_ids_and_empty_tables(spark):
    tokenizer = PieceTokenizer(spark, MODEL_PATH)
    ids_df = create_literal_df(spark, [(None,), ([None, 272],)], "ids array<int>")
    assert [row.decoded for row in tokenizer.decode(ids_df).collect()] == ["", "the"]
    assert tokenizer.round_trip(corpora.documents(spark, [])).collect() == []


def test_rejects_unsupported_model(spark, tmp_path):
    model = ModelProto.FromString(Path(MODEL_PATH).read_bytes())
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="collapsed spaces"):
        PieceTokenizer(spark, str(tmp_path / "other.model"))
