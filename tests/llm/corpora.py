"""Small synthetic test corpora. All text is generated from random syllables."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit, xxhash64

from lakeops.session import create_literal_df

# Column names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "doc block label node spans kept removed _key_0 _FOUND_0 a.b".split()
)

_SYLLABLES = "ba de fi go hu ja ke li mo nü pa ré si to vu xa".split()


def words(seed: object, n_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_text(seed: object, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def replace_words(text: str, seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    tokens = text.split(" ")
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def edge_case_documents() -> list[tuple]:
    """Return documents covering nulls, empty and very long text, duplicate rows and duplicate IDs."""
    duplicate_row = (9004, generate_text("repeated row", 90))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \n\t?!\n"),
        (9003, generate_text("long", 30_000)),
        duplicate_row,
        duplicate_row,
        (9005, generate_text("same id", 70)),
        (9005, generate_text("same id again", 70)),
        (None, generate_text("no id", 70)),
        (None, None),
        (9006, "ẞ İ 雲 😀\0"),
    ]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from the rows and add ``CONFLICTING_COLUMNS``."""
    return create_literal_df(spark, rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def sort_distinct_rows(spark: SparkSession, rows: list[tuple]) -> list[tuple]:
    """Return the distinct rows in the sort order that the operators guarantee."""
    distinct_df = documents(spark, rows).select("doc_id", "text").distinct()
    return distinct_df.orderBy(asc_nulls_last("doc_id"), xxhash64("text")).collect()


def assert_columns_preserved(result_df: DataFrame, *replaced_cols: str) -> None:
    for name in set(CONFLICTING_COLUMNS) - set(replaced_cols):
        assert result_df.schema[name].dataType.simpleString() == "string", name
    assert len(result_df.columns) == len(set(result_df.columns))


def tokenize(text: str | None) -> list[str]:
    return [word.lower() for word in re.findall(r"[^\W_]+", text or "")]


def shingles(text: str | None, width: int = 5) -> list[tuple]:
    tokens = tokenize(text)
    return [
        tuple(tokens[n : n + width])
        for n in range(max(bool(tokens), len(tokens) - width + 1))
    ]


def label_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels
