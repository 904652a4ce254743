"""Preprocess raw documents into training-ready token IDs.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
Each consumes the previous stage's output, and all but the last preserve the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit, size, struct

from lakeops.llm.decontamination import flag_contaminated
from lakeops.llm.documents import store
from lakeops.llm.near_duplicates import find_near_duplicates
from lakeops.llm.piece_tokenizer import PieceTokenizer, model_path
from lakeops.llm.queries import TOKENIZER_MODEL, is_held_out, load
from lakeops.llm.repeated_lines import remove_repeated_lines
from lakeops.llm.toxicity import train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier and drop documents scoring 0.5 or more. Empty texts are kept."""
    train_labels = load(spark, sf_dir, "labels").filter(~is_held_out())
    model = train_toxicity(load(spark, sf_dir, "documents"), train_labels)
    return _unpack_rows(model.score(_pack_rows(docs)).filter("score < 0.5"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left blank.

    ``n_chars`` is recomputed if present. Texts that were already null or empty are kept.
    """
    deduped_df = remove_repeated_lines(_pack_rows(docs)).filter(
        r"size(removed) = 0 OR text RLIKE '\\S'"
    )
    length_cols = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return _unpack_rows(deduped_df).withColumns(length_cols)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Null and empty texts form one cluster."""
    return _unpack_rows(find_near_duplicates(_pack_rows(docs)).filter("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least half of a ``benchmark`` item. Empty texts are kept."""
    flagged_df = flag_contaminated(_pack_rows(docs), load(spark, sf_dir, "benchmark"))
    return _unpack_rows(flagged_df.filter("NOT contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag."""
    tokenized_df = PieceTokenizer(spark, model_path(TOKENIZER_MODEL)).round_trip(docs)
    metric_cols = {
        "n_tokens": size("ids").cast("long"),
        "lossless": expr("decoded = nvl(text, '')"),
    }
    return tokenized_df.withColumns(metric_cols).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct so that operator output cannot overwrite its columns.

    The struct's ``text`` is an empty placeholder, so sorts and joins shuffle each text only once.
    """
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_rows(rows: DataFrame) -> DataFrame:
    """Restore the columns packed by :func:`_pack_rows`, using the current ``text``."""
    return rows.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )
