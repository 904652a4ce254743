"""Tests for the operators (with production settings) and the pipeline on the sample tables."""

from __future__ import annotations

import hashlib
import html
import re
import zlib

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from lakeops.llm import queries
from lakeops.llm.documents import store
from lakeops.session import create_literal_df
from tests.llm import corpora
from tests.llm.corpora import replace_words, generate_text
from tests.llm.test_piece_tokenizer import REFERENCE_TOKENIZER
from tests.llm.test_repeated_substrings import brute_force_deduplicate
from tests.llm.test_toxicity import make_document
from tests.support import assert_rows, data_folder


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def sample(spark, table: str, *columns: str) -> list[tuple]:
    return queries.load(spark, data_folder("sf0.001"), table).select(*columns).collect()


def test_main_texts_match_article_content(spark):
    expected = []
    for page_id, url, page in sample(spark, "pages", "*"):
        article = re.search("<article>(.*?)(</article>|$)", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.main_texts(spark, data_folder("sf0.001")), expected)


def test_archived_pages_preserve_payloads(spark):
    payloads = [
        (n, page.encode()) for n, page in sample(spark, "pages", "page_id", "html")
    ]
    expected = [(n, len(data), sha256(data), "response", None) for n, data in payloads]
    assert_rows(queries.archived_pages(spark, data_folder("sf0.001")), expected)


def test_token_digests_match_sentencepiece(spark):
    encoded = [
        (n, REFERENCE_TOKENIZER.encode(text))
        for n, text in sample(spark, "documents", "doc_id", "text")
    ]
    expected = [
        (
            n,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(REFERENCE_TOKENIZER.decode(ids)),
        )
        for n, ids in encoded
    ]
    assert_rows(queries.token_digests(spark, data_folder("sf0.001")), expected)


def test_substring_removals_match_brute_force(spark):
    deduplicated = brute_force_deduplicate(
        sample(spark, "documents", "doc_id", "text"), 400
    )
    expected = [
        (n, size, size - len(remaining), n_spans, sha256(remaining))
        for n, size, n_spans, remaining in deduplicated
    ]
    assert_rows(queries.substring_removals(spark, data_folder("sf0.001")), expected)


def test_toxicity_is_accurate_on_held_out_labels(spark):
    data_dir = data_folder("sf0.01")
    labels_df = queries.load(spark, data_dir, "labels")
    rows = queries.toxicity_scores(spark, data_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.predicted == row.toxic for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) >= 0.95


@pytest.fixture
def planted(spark, tmp_path):
    """Write tables where every fourth of the first 200 documents is toxic and later ones contain duplicates."""
    line = generate_text("line", 15)
    original = generate_text("original", 300)
    benchmark_text = generate_text("item", 30)
    texts = {n: make_document(n)[0] for n in range(200)} | {
        200: f"{line}\n{generate_text(200, 40)}",
        201: f"{generate_text(201, 40)}\n{line}",
        202: original,
        203: original,
        204: replace_words(original, 204, 2),
        205: f"{generate_text(205, 40)} {benchmark_text}",
    }
    docs_df = corpora.documents(spark, [*texts.items(), *corpora.edge_case_documents()])
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    tables = {
        "documents": docs_df.withColumn("n_chars", length("text").cast("long")),
        "labels": create_literal_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_literal_df(
            spark, [(0, benchmark_text)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_each_pipeline_stage_drops_expected_documents(spark, planted):
    docs_df = queries.load(spark, planted, "documents")
    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = store(stage(spark, docs_df, planted), name)
        assert output_df.dtypes == docs_df.dtypes
        dropped_df = docs_df.select("doc_id").subtract(output_df.select("doc_id"))
        dropped_ids.append({row.doc_id for row in dropped_df.collect()})
        docs_df = output_df
    assert dropped_ids == [set(range(0, 200, 4)), {203}, {204, 9001}, {205}]
    tokenized_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, planted)
    row = tokenized_df.filter("doc_id = 201").first()
    assert (row.ids, row.n_chars) == (
        REFERENCE_TOKENIZER.encode(generate_text(201, 40)),
        len(generate_text(201, 40)),
    )
    assert tokenized_df.filter("lossless").count() == docs_df.count()


def write_blank_tables(spark, data_dir, n_rows: int) -> str:
    schemas = {
        "documents": "doc_id bigint, text string",
        "labels": "doc_id bigint, toxic int",
        "benchmark": "item_id bigint, text string",
    }
    for name, schema in schemas.items():
        rows = [(n, None) for n in range(n_rows)]
        corpora.table(spark, rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query", [queries.without_repeated_paragraphs, queries.substring_removals]
)
def test_removes_nothing_when_all_texts_are_null(spark, tmp_path, query):
    result_df = query(spark, write_blank_tables(spark, tmp_path, 2))
    assert_rows(result_df.select("doc_id", "n_removed"), [(0, 0), (1, 0)])


def test_pipeline_deduplicates_null_texts(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_blank_tables(spark, tmp_path, 2))
    assert_rows(result_df.select("doc_id", "ids"), [(0, [])])
