"""Tests for suffix sorting and exact substring deduplication against brute force."""

from __future__ import annotations

import random
import sys
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeops.llm.repeated_substrings import (
    _find_repeats_per_key,
    remove_repeated_substrings,
)
from lakeops.llm.suffix_sorting import suffix_array
from tests.llm import corpora
from tests.llm.corpora import replace_words, generate_text
from tests.support import assert_rows


@settings(deadline=None, max_examples=500)
@given(st.binary(max_size=60) | st.text("ab\0", max_size=120).map(str.encode))
def test_suffix_array_matches_naive_sort(data):
    assert suffix_array(data).tolist() == sorted(
        range(len(data)), key=lambda n: data[n:]
    )


def run_with_line_count(func: Callable, *args) -> tuple[object, int]:
    """Return a call's result and the number of Python lines executed, a host-independent cost metric."""
    event_counts = Counter()

    def count_event(frame, event, arg):
        event_counts[event] += 1
        return count_event

    previous_trace = sys.gettrace()
    sys.settrace(count_event)
    try:
        return func(*args), event_counts["line"]
    finally:
        sys.settrace(previous_trace)


@pytest.mark.parametrize(
    "data",
    [
        pytest.param(b"a" * 12_000, id="run"),
        pytest.param(b"a" * 6_000 + b"b" * 6_000, id="rising runs"),
        pytest.param(b"\xff\0\0" * 4_000, id="period"),
        pytest.param(
            b"".join([b"\0", *(b" %03d" % n for n in range(999, 0, -1))]) * 3, id="fall"
        ),
        pytest.param(generate_text("copied", 400).encode() * 4, id="copies"),
    ],
)
def test_sorts_long_repeats_without_per_byte_python_loop(data):
    order, n_lines = run_with_line_count(suffix_array, data)
    assert order.tolist() == sorted(range(len(data)), key=lambda n: data[n:])
    assert n_lines < len(data)


def test_suffix_array_handles_multi_megabyte_input():
    data = random.Random(3).randbytes(2_200_000)
    padded = np.frombuffer(data + bytes(7), np.uint8)
    prefixes = (
        np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view(">u8").ravel()
    )
    assert len(np.unique(prefixes, return_counts=True)[0]) == len(data)
    assert np.array_equal(suffix_array(data), np.argsort(prefixes))


def test_finds_repeats_efficiently_with_skewed_keys():
    rng, chunks, expected = random.Random(7), [], []
    for key in range(300):
        shared = rng.randbytes(399 + key % 3)
        for copy_index in range(100 if key == 151 else 2):
            digest = f"{key} {copy_index}".encode()
            padding = bytes([copy_index]) * 20
            chunks.append(
                {"digest": digest, "key": key, "text": padding + shared + padding}
            )
            if len(shared) >= 400:
                expected.append((digest, 20, 20 + len(shared)))
    rng.shuffle(chunks)
    spans, n_lines = run_with_line_count(
        _find_repeats_per_key, pa.Table.from_pylist(chunks), 400
    )
    assert sorted(zip(*spans.to_pydict().values())) == sorted(expected)
    assert n_lines < sum(len(chunk["text"]) for chunk in chunks) / 4


def brute_force_deduplicate(docs: list[tuple], width: int) -> list[tuple]:
    """Return (doc_id, original byte count, removed span count, remaining bytes) for each document."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        text[n : n + width] for text in texts for n in range(len(text) - width + 1)
    )
    result = []
    for (doc_id, _), text in zip(docs, texts):
        removed_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if counts[text[start : start + width]] > 1:
                removed_mask[start : start + width] = b"\1" * width
        remaining = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        result.append(
            (doc_id, len(text), (b"\0" + removed_mask).count(b"\0\1"), remaining)
        )
    return result


def make_corpus(width: int) -> list[tuple]:
    rng = random.Random(5)
    passage = generate_text("passage", width // 2)
    exact, short, split = (
        rng.randbytes(width).hex()[:n] for n in (width, width - 1, width)
    )
    texts = [
        *(
            f"{generate_text(n, 30)} {passage} {generate_text(-n, 30)}"
            for n in range(1, 15)
        ),
        *(replace_words(passage * 2, n, 2) for n in range(5)),
        *(
            f"{delimiter}{text}{delimiter}"
            for delimiter in "<>"
            for text in (exact, short)
        ),
        *[split, "x" + split[: width // 2], split[width // 2 :] + "y"],
        *["a" * width, "b" * (width + 1), "c" * 9 * width, "äöü" * width],
        "de" * (width // 2) + "d",
        *("".join(rng.choices("ab", [9, 1], k=300)) for _ in range(6)),
        f"é{passage[::-1]}é and è{passage[::-1]}è",
    ]
    return [*enumerate(texts), *corpora.edge_case_documents()]


@pytest.mark.parametrize(("width", "max_bytes"), [(400, 1 << 20), (24, 300)])
def test_substring_deduplication_matches_brute_force(spark, width, max_bytes):
    rows = make_corpus(width)
    result_df = remove_repeated_substrings(
        corpora.documents(spark, rows), min_bytes=width, suffix_array_bytes=max_bytes
    )
    expected = brute_force_deduplicate(list(set(rows)), width)
    assert_rows(
        result_df.selectExpr("doc_id", "n_bytes", "size(removed)", "kept"), expected
    )
    corpora.assert_columns_preserved(result_df, "removed", "kept")


def test_empty_table(spark):
    assert remove_repeated_substrings(corpora.documents(spark, [])).collect() == []
