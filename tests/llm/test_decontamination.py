"""Test greedy string tiling against a brute-force reference and on injected benchmark items."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeops.llm.decontamination import find_leaks, flag_contaminated, greedy_tiles
from tests.llm import corpora
from tests.llm.corpora import replace_words, generate_text
from tests.support import assert_rows

BENCHMARK_WORDS = corpora.words("item", 40)
BENCHMARK_ITEMS = [
    (0, " ".join(BENCHMARK_WORDS)),
    (1, generate_text("other item", 20)),
    (1, generate_text("other item", 20)),
    (2, generate_text("other item", 20)),
    (None, generate_text("item without id", 12)),
    (3, "too few words"),
    (4, None),
    (5, ""),
    *(
        (n, f"{generate_text('template', 9)} {generate_text(n, 11 if n % 2 else 5)}")
        for n in range(10, 22)
    ),
]
DOCS = [
    (
        0,
        f"{generate_text(0, 50)} {' '.join(BENCHMARK_WORDS).upper()}. {generate_text(1, 50)}",
    ),
    (
        1,
        ". Then, ".join(
            " ".join(BENCHMARK_WORDS[n : n + 5]) for n in range(35, -1, -5)
        ),
    ),
    (2, " ".join(BENCHMARK_WORDS[:20])),
    (3, " ".join(BENCHMARK_WORDS[:19] * 3)),
    (4, replace_words(" ".join(BENCHMARK_WORDS), 4, 3)),
    (5, " ".join(BENCHMARK_WORDS[::-1])),
    (6, f"{BENCHMARK_ITEMS[1][1]} {BENCHMARK_ITEMS[4][1]}"),
    (7, "too few words"),
    (8, f"{generate_text('template', 9)}, and apart from it: {generate_text(11, 4)}"),
    *corpora.edge_case_documents(),
]


def brute_force_tiles(item: list, doc: list, min_match: int) -> list[tuple]:
    item, doc, tiles = list(item), list(doc), []
    while True:
        longest_tile = (0, 0, 0)
        for i in range(len(item)):
            for j in (j for j, word in enumerate(doc) if word == item[i]):
                matches = [a == b for a, b in zip(item[i:], doc[j:])] + [False]
                longest_tile = max(
                    longest_tile, (i, j, matches.index(False)), key=lambda tile: tile[2]
                )
        i, j, length = longest_tile
        if length < min_match:
            return tiles
        item[i : i + length], doc[j : j + length] = ["item tile"] * length, [
            "doc tile"
        ] * length
        tiles.append(longest_tile)


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(1, 3), max_size=30)] * 2, st.integers(1, 4))
def test_greedy_tiles_matches_brute_force(item, doc, min_match):
    tiles = greedy_tiles(np.array(item, np.uint64), np.array(doc, np.uint64), min_match)
    assert tiles == brute_force_tiles(item, doc, min_match)


def benchmark(spark, rows):
    return corpora.table(spark, rows, "item_id bigint, text string")


def test_find_leaks_matches_pairwise_brute_force(spark):
    expected = []
    for item_id, item_tokens in (
        (item_id, corpora.tokenize(text)) for item_id, text in set(BENCHMARK_ITEMS)
    ):
        for doc_id, text in set(DOCS):
            n_covered = sum(
                length
                for *_, length in brute_force_tiles(
                    item_tokens, corpora.tokenize(text), 4
                )
            )
            if n_covered and n_covered / len(item_tokens) >= 0.5:
                expected.append((doc_id, item_id, n_covered / len(item_tokens)))
    leaks_df = find_leaks(
        corpora.documents(spark, DOCS + DOCS[:1]), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert_rows(leaks_df.drop("spans"), expected)


def test_flags_reordered_passages_and_reports_spans(spark):
    flagged_df = flag_contaminated(
        corpora.documents(spark, DOCS), benchmark(spark, BENCHMARK_ITEMS)
    )
    corpora.assert_columns_preserved(flagged_df, "spans")
    rows = flagged_df.collect()
    contaminated_by_id = {row.doc_id: row for row in rows if row.contaminated}
    assert len(rows) == len(set(DOCS))
    assert sorted(contaminated_by_id) == [0, 1, 2, 4, 6, 8]
    assert [DOCS[0][1][start:end] for start, end in contaminated_by_id[0].spans] == [
        " ".join(BENCHMARK_WORDS).upper()
    ]
    assert (contaminated_by_id[1].coverage, len(contaminated_by_id[1].spans)) == (
        1.0,
        8,
    )
    assert (contaminated_by_id[6].n_items, contaminated_by_id[6].item_id) == (3, 1)


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            corpora.documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert (
        find_leaks(corpora.documents(spark, DOCS), benchmark(spark, [])).collect() == []
    )
