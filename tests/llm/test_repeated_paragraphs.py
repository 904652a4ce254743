"""Tests for paragraph deduplication on documents with known duplicates."""

from __future__ import annotations

import pytest

from lakeops.llm.repeated_paragraphs import remove_repeated_paragraphs
from tests.llm import corpora
from tests.llm.corpora import replace_words, generate_text

PARAGRAPH = generate_text("paragraph", 200)
PASSAGE = generate_text("passage", 51) + "."
SHORT = generate_text("short", 49)
LINES = "\n".join(generate_text(("line", n), 15) for n in range(4))
TEXT_WITH_PASSAGE = f"{generate_text('a', 80)} {PASSAGE} {generate_text('b', 80)}"

# Pairs of (input text, expected output). None means the text is unchanged.
CASES = [
    (f"first\n{PARAGRAPH}\nlast", None),
    (f"exact\n{PARAGRAPH}\ncopy", "exact\n\ncopy"),
    (f"near\n{replace_words(PARAGRAPH, 1, 3)}\nenough", "near\n\nenough"),
    (f"too\n{replace_words(PARAGRAPH, 2, 40)}\nfar", None),
    (TEXT_WITH_PASSAGE, None),
    (TEXT_WITH_PASSAGE, ""),
    (
        f"{generate_text('c', 90)} {PASSAGE} {generate_text('d', 9)}",
        f"{generate_text('c', 90)}  {generate_text('d', 9)}",
    ),
    (f"one\n{SHORT}", None),
    (f"two\n{SHORT}", None),
    (f"several\n{LINES}", None),
    (f"lines\n{LINES}\nagain", "lines\n\nagain"),
    (
        f"{generate_text('own', 60)}\nbetween\n{generate_text('own', 60)}",
        f"{generate_text('own', 60)}\nbetween\n",
    ),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [
        (n, text) for n, (text, _) in enumerate(CASES)
    ] + corpora.edge_case_documents()
    result_df = remove_repeated_paragraphs(corpora.documents(spark, rows))
    corpora.assert_columns_preserved(result_df, "removed")
    return result_df.collect()


@pytest.mark.parametrize("doc_id", range(len(CASES)))
def test_removes_only_later_occurrences(cleaned, doc_id):
    text, expected = CASES[doc_id]
    (row,) = (row for row in cleaned if row.doc_id == doc_id)
    assert row.text == (text if expected is None else expected)
    assert sum(end - start for start, end in row.removed) == len(text) - len(row.text)
    assert (row.n_repeated > 0) == (doc_id not in (3, 7, 8))


def test_edge_case_rows_are_returned_once_and_unchanged(cleaned):
    edge_case_rows = [
        (row.doc_id, row.text) for row in cleaned if row.doc_id not in range(len(CASES))
    ]
    assert sorted(edge_case_rows, key=repr) == sorted(
        set(corpora.edge_case_documents()), key=repr
    )


def deduplicate_texts(spark, texts: list[str]) -> list[str]:
    rows = remove_repeated_paragraphs(
        corpora.documents(spark, enumerate(texts))
    ).collect()
    assert all(row.n_repeated for row in rows)
    return [row.text for row in sorted(rows, key=lambda row: row.doc_id)]


def test_removes_passage_shared_with_heavily_duplicated_document(spark):
    texts, expected = [], []
    for n_copies in (3, 5, 1100):
        a, b, c, d, passage = (generate_text((part, n_copies), 60) for part in range(5))
        texts += [f"{a} {passage} {b}"] * n_copies + [f"{c} {passage} {d}"]
        expected += [f"{a} {passage} {b}"] + [""] * (n_copies - 1) + [f"{c}  {d}"]
    assert deduplicate_texts(spark, texts) == expected


def test_keeps_first_of_many_near_duplicates_intact(spark):
    groups = [
        [replace_words(generate_text(n, 300), (n, k), 1) for k in range(40)]
        for n in range(5)
    ]
    expected = [
        text
        for first, *duplicates in groups
        for text in [first] + [""] * len(duplicates)
    ]
    assert (
        deduplicate_texts(spark, [text for group in groups for text in group])
        == expected
    )


def test_empty_table(spark):
    assert remove_repeated_paragraphs(corpora.documents(spark, [])).collect() == []
