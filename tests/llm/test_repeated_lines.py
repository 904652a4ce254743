"""Tests for line deduplication against brute-force pairwise comparison of line positions."""

from __future__ import annotations

import random
from unittest import mock

import pytest

import corpus_pipeline
from lakeops.llm import queries
from lakeops.llm.repeated_lines import remove_repeated_lines
from tests.llm import corpora
from tests.support import assert_rows, get_executed_plan


def make_corpus() -> list[tuple]:
    rng = random.Random(3)
    common_lines = [
        "",
        "}",
        "yes",
        "a line of some length",
        corpora.generate_text("line", 12),
        "yes\r",
    ]
    passage = [f"step {n}" for n in range(23)]
    texts = [rng.choices(common_lines, k=rng.randint(1, 14)) for _ in range(50)]
    texts += [
        ["once", *passage],
        passage[2:],
        passage[:19] + ["end"],
        ["yes", "}"] * 15,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(map("\n".join, texts)),
        (None, common_lines[4]),
        *corpora.edge_case_documents(),
    ]


def brute_force_deduplicate(
    docs: list[tuple], min_lines: int, min_chars: int
) -> list[tuple]:
    seen_suffixes, result = [], []
    for doc_id, text in docs:
        lines, removed_indices = text.split("\n") if text else [], set()
        for start in range(len(lines)):
            for suffix in seen_suffixes:
                matches = [a == b for a, b in zip(lines[start:], suffix)] + [False]
                span = range(start, start + matches.index(False))
                if (
                    len(span) >= min_lines
                    and sum(len(lines[n].strip()) for n in span) >= min_chars
                ):
                    removed_indices.update(span)
            seen_suffixes.append(lines[start:])
        remaining_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        result.append(
            (doc_id, text and remaining_text, len(lines), sorted(removed_indices))
        )
    return result


@pytest.mark.parametrize(
    ("min_lines", "min_chars", "per_task"), [(1, 40, 1 << 15), (4, 0, 7)]
)
def test_line_deduplication_matches_brute_force(spark, min_lines, min_chars, per_task):
    result_df = remove_repeated_lines(
        corpora.documents(spark, make_corpus()),
        min_lines=min_lines,
        min_chars=min_chars,
        suffixes_per_task=per_task,
    )
    removed_indices_expr = (
        "flatten(transform(removed, run -> sequence(run.start, run.end - 1)))"
    )
    expected = brute_force_deduplicate(
        corpora.sort_distinct_rows(spark, make_corpus()), min_lines, min_chars
    )
    assert_rows(
        result_df.selectExpr("doc_id", "text", "n_lines", removed_indices_expr),
        expected,
    )
    corpora.assert_columns_preserved(result_df, "removed")


def test_query_and_pipeline_deduplicate_short_lines(spark, tmp_path):
    shared_lines = ["Read more."] * 30 + ["ok", "雲", "* * *"] * 2
    rows = [
        (n, f"head {n}\n{line}\nbody {n}\n\nfoot {n}")
        for n, line in enumerate(shared_lines)
    ]
    expected = [
        (
            n,
            (
                text
                if n == shared_lines.index(shared_lines[n])
                else f"head {n}\nbody {n}\n\nfoot {n}"
            ),
        )
        for n, text in rows
    ]
    docs_df = corpora.documents(spark, rows)
    data_dir = str(tmp_path)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    assert_rows(
        queries.line_deduplicated_documents(spark, data_dir).select("doc_id", "text"),
        expected,
    )
    pipeline_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, data_dir)
    assert_rows(pipeline_df.select("doc_id", "text"), expected)


def test_dropping_emptied_documents_uses_one_python_worker_per_task(spark, tmp_path):
    docs_df = corpora.documents(
        spark, [(0, "shared"), (1, "shared"), (2, "own\nshared")]
    )
    result_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, str(tmp_path))
    assert get_executed_plan(result_df).count("ArrowEvalPython") == 1
    assert_rows(result_df.select("doc_id", "text"), [(0, "shared"), (2, "own")])


def test_pipeline_passes_single_copy_of_text_to_operator(spark, tmp_path):
    text = corpora.generate_text("once", 20)
    docs_df = corpora.documents(spark, [(0, text)])
    spy = mock.Mock(wraps=remove_repeated_lines)
    with mock.patch.object(corpus_pipeline, "remove_repeated_lines", spy):
        result_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, str(tmp_path))
    assert str(spy.call_args.args[0].first()).count(text) == 1
    assert (result_df.dtypes, result_df.collect()) == (
        docs_df.dtypes,
        docs_df.collect(),
    )


def test_empty_table(spark):
    assert remove_repeated_lines(corpora.documents(spark, [])).collect() == []
