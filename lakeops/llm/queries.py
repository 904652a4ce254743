"""Queries that run each corpus operator on a full standard table with production settings.

Each query takes a SparkSession and the directory containing the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
)

from lakeops.llm import warc
from lakeops.llm.decontamination import flag_contaminated
from lakeops.llm.embedding_duplicates import find_embedding_duplicates
from lakeops.llm.html_text import extract_main_text
from lakeops.llm.near_duplicates import find_near_duplicates
from lakeops.llm.piece_tokenizer import PieceTokenizer, model_path
from lakeops.llm.repeated_lines import remove_repeated_lines
from lakeops.llm.repeated_paragraphs import remove_repeated_paragraphs
from lakeops.llm.repeated_substrings import remove_repeated_substrings
from lakeops.llm.toxicity import train_toxicity
from lakeops.scratch import new_folder

TOKENIZER_MODEL = "piece_bpe_32k.model"


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the fixed 20% holdout set, used for evaluation but never training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    clusters = find_near_duplicates(load(spark, sf_dir, "documents"))
    return clusters.select("doc_id", "class_id", "class_size", "kept")


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    extracted = extract_main_text(load(spark, sf_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at cosine similarity >= 0.9."""
    components = find_embedding_duplicates(load(spark, sf_dir, "embeddings"))
    return components.select(
        "vec_id", "n_links", "component_id", "kept", "audit_recall"
    )


def line_deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that appear earlier in the corpus."""
    deduped = remove_repeated_lines(load(spark, sf_dir, "documents"))
    return deduped.select(
        "doc_id",
        "text",
        "n_lines",
        _total_removed_length().alias("n_removed"),
        "removed",
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads and return the metadata read back."""
    folder = new_folder(spark, "warc")
    manifest = warc.write_archives(load(spark, sf_dir, "pages"), folder)
    records = warc.resolve_revisits(warc.read_archives(folder, manifest).records)
    id_columns = {name: col(name).cast("long") for name in ("page_id", "refers_to")}
    return records.withColumns(id_columns).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def without_repeated_paragraphs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that are near-duplicates of earlier passages."""
    deduped = remove_repeated_paragraphs(load(spark, sf_dir, "documents"))
    return deduped.select(
        "doc_id",
        "text",
        "n_repeated",
        _total_removed_length().alias("n_removed"),
        "removed",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item and report the matching spans."""
    flagged = flag_contaminated(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", "coverage", "n_items", "item_id", "spans"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on non-holdout labels and return each document's toxicity and offending sentences."""
    docs = load(spark, sf_dir, "documents")
    model = train_toxicity(docs, load(spark, sf_dir, "labels").filter(~is_held_out()))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    held_out = is_held_out().alias("held_out")
    return model.score(docs).select("doc_id", held_out, "score", predicted, "offending")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = PieceTokenizer(spark, model_path(TOKENIZER_MODEL))
    return tokenizer.round_trip(load(spark, sf_dir, "documents")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def substring_removals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 400-byte substrings and hash the remaining text."""
    return remove_repeated_substrings(load(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_removed_length().alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _total_removed_length() -> Column:
    return expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
