"""Encode and decode with a SentencePiece BPE model, matching SentencePiece's output exactly.

Instead of merging pair by pair, the encoder scans each word from left to right. A token sequence
is the BPE encoding if and only if every adjacent pair is compatible, meaning that applying BPE to
their concatenation yields the same two tokens. The encoder therefore takes the longest matching
token that is compatible with the previous one, backtracks when there is none, and records failed
positions in a bitfield so they are never retried. This keeps the runtime linear in word length.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from pathlib import Path
from typing import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import sentencepiece_model_pb2 as model_format

from lakeops.functions.names import quoted
from lakeops.llm import documents
from lakeops.llm.documents import chunk_bounds, text_or_empty, with_struct_fields
from lakeops.llm.hashing import offsets_of

_SPACE_MARK = "▁"
_BROKEN_BYTE = re.compile("[\udc80-\udcff]")

# Limits for the word and token pair caches, which each Python worker reuses across tasks.
_MEMO_ENTRIES = 400_000
_MEMO_WORD_BYTES = 64

_ROWS_AT_ONCE = 512


def model_path(name: str, folder: str | None = None) -> str:
    """Return the path of a model file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceTokenizer:
    """DataFrame tokenizer that loads a model on the driver and broadcasts it.

    The broadcast size scales with the vocabulary. Each method returns one row per input row,
    regardless of the other columns, without a shuffle. Output columns replace existing columns of
    the same name.
    """

    def __init__(self, spark: SparkSession, model_file: str):
        model = Path(model_file).read_bytes()
        _check_supported(model_format.ModelProto.FromString(model))
        documents.use_small_batches(spark)
        self._shared = spark.sparkContext.broadcast({"model": model})

    def encode(
        self, docs: DataFrame, text_col: str = "text", ids_col: str = "ids"
    ) -> DataFrame:
        """Add the token ids of each full text, without BOS or EOS. Null or empty yields no ids."""
        return docs.withColumn(
            ids_col, self._call("encode", "array<int>", text_or_empty(text_col))
        )

    def decode(
        self, rows: DataFrame, ids_col: str = "ids", text_col: str = "decoded"
    ) -> DataFrame:
        """Add the decoded text of each id list. Null yields empty text; null ids are skipped."""
        return rows.withColumn(
            text_col, self._call("decode", "string", col(quoted(ids_col)))
        )

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add both the token ``ids`` and their ``decoded`` text in a single pass."""
        result_type = "struct<ids: array<int>, decoded: string>"
        return with_struct_fields(
            docs, self._call("round_trip", result_type, text_or_empty(text_col))
        )

    def _call(self, method: str, result_type: str, column: Column) -> Column:
        state_bc = self._shared

        @arrow_udf(result_type)
        def apply_codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Workers retain broadcast values across tasks, so the codec and its caches are reused.
            if "codec" not in state_bc.value:
                documents.release_memory()
                state_bc.value["codec"] = PieceCodec(state_bc.value["model"])
            for batch in batches:
                for start in range(0, len(batch), _ROWS_AT_ONCE):
                    yield getattr(state_bc.value["codec"], method)(
                        batch.slice(start, _ROWS_AT_ONCE)
                    )

        return apply_codec(column)


class PieceCodec:
    """Encodes and decodes Arrow arrays with one model. Internally, a space represents ``▁``."""

    def __init__(self, serialized_model: bytes):
        model = model_format.ModelProto.FromString(serialized_model)
        _check_supported(model)
        piece_types = model_format.ModelProto.SentencePiece
        self._prefix = " " * model.normalizer_spec.add_dummy_prefix
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        surfaces = []
        for token_id, piece in enumerate(model.pieces):
            text = piece.piece.replace(_SPACE_MARK, " ")
            if piece.type == piece_types.NORMAL:
                self._ids[text], self._scores[text] = token_id, piece.score
                surfaces.append(text.encode())
            elif piece.type == piece_types.BYTE:
                surfaces.append(bytes.fromhex(text[3:5]))
                self._byte_ids[surfaces[-1][0]] = token_id
            else:
                is_unknown = piece.type == piece_types.UNKNOWN
                surfaces.append(
                    model.trainer_spec.unk_surface.encode() if is_unknown else b""
                )
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_silent = np.array([not surface for surface in surfaces])
        self._has_prefix = np.zeros(len(surfaces), bool)
        self._has_prefix[
            [i for text, i in self._ids.items() if text[0] == self._prefix]
        ] = True

        # Bytes that are never adjacent in a token cannot merge, so words can be split between them.
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[:, 0x80:0xC0] = True
        self._matcher = ahocorasick.Automaton()
        self._next_shorter = {}
        for token in sorted(self._ids, key=len):
            data = token.encode()
            for pair in zip(data, data[1:]):
                self._joinable[pair] = True
            if len(token) > 1 and self._merge(token) == [token]:
                self._matcher.add_word(token, token)
                prefixes = (token[:n] for n in range(len(token) - 1, 1, -1))
                self._next_shorter[token] = next(
                    filter(self._matcher.exists, prefixes), token[0]
                )
        self._matcher.make_automaton()
        self._words: dict[bytes, bytes] = {}
        self._pairs: dict[tuple[str, str], bool] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as lists of token ids."""
        chunks = [
            self._encode_chunk(texts[a:b].to_pylist()) for a, b in chunk_bounds(texts)
        ]
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of token ids, replacing each invalid UTF-8 byte with U+FFFD."""
        texts = (
            self._decode(ids.values.drop_null()) if ids.is_valid else ""
            for ids in id_lists
        )
        return pa.array(texts, pa.string(), size=len(id_lists))

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Return a struct of token ids and decoded text for each input text."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _encode_chunk(self, texts: list[str]) -> pa.ListArray:
        """Split the texts into words and encode each distinct word once."""
        normalized = (
            text and self._prefix + text.replace(_SPACE_MARK, " ") for text in texts
        )
        texts = [text.encode() for text in normalized]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = offsets_of([len(text) for text in texts])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        if len(self._words) + len(self._pairs) > _MEMO_ENTRIES:
            self._forget_newer_half()
        get_cached = self._words.get
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = [
            get_cached(word) or self._encode_word(word) for word in distinct_words
        ]
        packed = pa.array(encoded, pa.binary()).take(words.indices)
        id_offsets = np.frombuffer(packed.buffers()[1], np.int32, len(packed) + 1) // 4
        ids = np.frombuffer(packed.buffers()[2], np.int32, id_offsets[-1])
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(boundaries, text_starts)], ids
        )

    def _encode_word(self, word: bytes) -> bytes:
        ids = array("i")
        for token in self._backtrack(word.decode()):
            if token in self._ids:
                ids.append(self._ids[token])
            else:
                ids.extend(self._byte_ids[byte] for byte in token.encode())
        packed = ids.tobytes()
        if len(word) <= _MEMO_WORD_BYTES:
            self._words[word] = packed
        return packed

    def _backtrack(self, word: str) -> list[str]:
        """Tokenize a word. Each out-of-vocabulary character becomes its own token."""
        longest_match = list(word)
        for last_index, token in self._matcher.iter(word):
            longest_match[last_index + 1 - len(token)] = token
        failed_positions = bytearray(len(word) // 8 + 1)
        tokens, position, token = [], 0, longest_match[0]
        while True:
            end = position + len(token)
            is_viable_end = not failed_positions[end >> 3] >> (end & 7) & 1
            if is_viable_end and (not tokens or self._compatible(tokens[-1], token)):
                tokens.append(token)
                if end == len(word):
                    return tokens
                position, token = end, longest_match[end]
                continue
            while len(token) == 1:
                failed_positions[position >> 3] |= 1 << (position & 7)
                token = tokens.pop()
                position -= len(token)
            token = self._next_shorter[token]

    def _compatible(self, *pair: str) -> bool:
        is_compatible = self._pairs.get(pair)
        if is_compatible is None:
            is_compatible = self._pairs[pair] = (
                tuple(self._merge("".join(pair))) == pair
            )
        return is_compatible

    def _merge(self, text: str) -> list[str]:
        """Apply naive BPE to a short text: highest-scoring pair first, leftmost on ties."""
        parts, get_score = list(text), self._scores.get
        scores = [
            get_score(left + right, -math.inf) for left, right in zip(text, text[1:])
        ]
        while scores and (best_score := max(scores)) > -math.inf:
            i = scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del scores[i]
            if i:
                scores[i - 1] = get_score(parts[i - 1] + parts[i], -math.inf)
            if i < len(scores):
                scores[i] = get_score(parts[i] + parts[i + 1], -math.inf)
        return parts

    def _forget_newer_half(self) -> None:
        """Evict the newer half of each cache, since frequent words and pairs are cached early."""
        for cache in (self._words, self._pairs):
            for _ in range(len(cache) // 2):
                cache.popitem()

    def _decode(self, ids: pa.Array) -> str:
        token_ids = np.asarray(ids)
        is_control = self._is_silent[token_ids]
        if is_control.all():
            return ""
        # Bytes separated by a control token must not combine into one character.
        bounds = np.concatenate([[0], np.flatnonzero(is_control), [len(token_ids)]])
        runs = pc.binary_join(
            pa.ListArray.from_arrays(bounds, self._surfaces.take(ids)), b""
        )
        text = "".join(map(_decode_utf8, runs.to_pylist()))
        return text[1:] if self._has_prefix[token_ids[is_control.argmin()]] else text


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _BROKEN_BYTE.sub("�", data.decode(errors="surrogateescape"))


def _check_supported(model: model_format.ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    piece_types = model_format.ModelProto.SentencePiece
    unsupported = {
        "another type than BPE": trainer.model_type != trainer.BPE,
        "no byte fallback": not trainer.byte_fallback,
        "spaces as suffixes": trainer.treat_whitespace_as_suffix,
        "normalization rules": normalizer.precompiled_charsmap,
        "denormalization rules": model.denormalizer_spec.precompiled_charsmap,
        "collapsed spaces": normalizer.remove_extra_whitespaces,
        "unescaped spaces": not normalizer.escape_whitespaces,
        "custom pieces": any(
            p.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for p in model.pieces
        ),
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(
            f"the model cannot be matched exactly; it has {', '.join(found)}"
        )
