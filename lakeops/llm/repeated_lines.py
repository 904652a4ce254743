"""Line-level deduplication: remove later occurrences of repeated line runs using a suffix array.

Every step is a join, sort or aggregation over one row per repeated line. This avoids skew: even a
line that appears in a third of all documents is distributed across tasks like any other.
"""

from __future__ import annotations

from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    count,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lakeops.functions.names import quoted
from lakeops.llm import documents
from lakeops.llm.documents import store
from lakeops.operators.batches import number_rows
from lakeops.operators.joins import skew_safe_lookup

SUFFIXES_PER_TASK = 1 << 15

# Each pass sorts tuples of four ranks, so one shuffle covers two prefix-doubling steps.
_GROWTH = 4

_SCAN_SCHEMA = "slot bigint, line bigint, position bigint, lcp bigint, n_lines bigint, is_open boolean"


def remove_repeated_lines(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_lines: int = 1,
    min_chars: int = 1,
    suffixes_per_task: int = SUFFIXES_PER_TASK,
) -> DataFrame:
    """Remove each run of lines that also starts earlier in the corpus, even in the same document.

    A run must have at least ``min_lines`` lines and ``min_chars`` characters, excluding each line's
    leading and trailing whitespace. By default, any non-blank repeat qualifies, however short or
    rare. Blank lines are treated as formatting and removed only as part of a qualifying run. Lines
    are split on line feeds and compared exactly, and runs never cross document boundaries.

    The text column is replaced with the remaining lines. ``removed`` lists the deleted runs as
    zero-based, end-exclusive ranges of input lines, and ``n_lines`` is the input line count. Null
    and empty texts have no lines and are returned unchanged. See :mod:`lakeops.llm.documents` for
    document ordering, null ids, duplicate rows and column name collisions.
    """
    lines = _number_lines(documents.keyed_texts(docs, id_col, text_col))
    runs = _find_longest_previous_matches(
        _find_repeated_segments(lines), suffixes_per_task
    )
    spans = (
        runs.filter(col("n_lines") >= min_lines)
        .join(lines, "position")
        .selectExpr("doc", "line_no AS start", "line_no + n_lines AS end")
    )

    @arrow_udf(
        f"struct<text: string, removed: {documents.SPANS_TYPE}, n_lines: bigint>"
    )
    def remove_lines(texts: pa.Array, spans: pa.Array) -> pa.Array:
        field_types = {
            "text": pa.string(),
            "removed": documents.ARROW_SPANS_TYPE,
            "n_lines": pa.int64(),
        }
        rows = zip(texts, documents.span_lists(spans))
        cleaned_rows = (
            _remove_line_runs(text.as_py(), runs, min_chars) for text, runs in rows
        )
        return pa.array(cleaned_rows, pa.struct(field_types), size=len(texts))

    # Spark would inline a deterministic UDF into a downstream filter on its result. Each task would
    # then send its texts to two Python workers, and the extra workers would stay in executor memory.
    remove_udf = remove_lines.asNondeterministic()
    result_col = documents.unique_column_name(docs, "_left")

    def build_result_columns(doc_result):
        return {
            result_col: remove_udf(
                col(quoted(text_col)).cast("string"), doc_result["spans"]
            )
        }

    spans_by_doc = documents.collect_spans_per_document(spans)
    cleaned = documents.join_document_results(
        docs, spans_by_doc, id_col, text_col, build_result_columns
    )
    fields = {text_col: "text", "removed": "removed", "n_lines": "n_lines"}
    return cleaned.withColumns(
        {name: col(result_col)[field] for name, field in fields.items()}
    ).drop(result_col)


def _number_lines(texts: DataFrame) -> DataFrame:
    """Assign each line a 128-bit ``digest`` and a ``position`` that increases across the corpus.

    Positions are consecutive within a document, with a gap after its last line.
    """
    digests = transform(
        split("text", "\n"), lambda line: struct(xxhash64(line), xxhash64(lit(1), line))
    )
    hashed = texts.filter("text != ''").select(
        "doc", array_append(digests, None).alias("digests")
    )
    ordered = documents.deduplicate_by_key(hashed, "doc").orderBy("doc")
    lines = ordered.select("doc", posexplode("digests").alias("line_no", "digest"))
    numbered = lines.withColumn("position", monotonically_increasing_id())
    return store(numbered, "lines").filter("digest IS NOT NULL")


def _find_repeated_segments(lines: DataFrame) -> DataFrame:
    """Return the ``position``, ``line`` id and segment ``end`` of each repeated line.

    A repeat cannot span a unique line, so suffixes are truncated there. A line's id is a one-to-one
    hash of its first position, which makes suffix order independent of corpus order.
    """
    line_counts = lines.groupBy("digest").agg(
        xxhash64(F.min("position")).alias("line"), count("*").alias("n")
    )
    repeated = skew_safe_lookup(lines, line_counts.filter("n > 1"), "digest", "inner")
    repeated = repeated.selectExpr(
        "position", "line", "position - line_no AS doc_start"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_start").orderBy("position")
    )
    segments = repeated.withColumn("stretch", col("position") - row_number)
    last_position = F.max("position").over(Window.partitionBy("doc_start", "stretch"))
    return store(
        segments.select("position", "line", (last_position + 1).alias("end")),
        "stretches",
    )


def _find_longest_previous_matches(
    suffixes: DataFrame, suffixes_per_task: int
) -> DataFrame:
    """Return the length (``n_lines``) of the longest earlier match for each ``position``."""
    ranked, levels = _rank_by_doubling(suffixes)
    first_occurrences = ranked.groupBy("name", "line").agg(
        F.min("position").alias("position")
    )
    suffix_array = number_rows(first_occurrences.orderBy("name").drop("name"), "slot")
    duplicate_suffixes = ranked.join(suffix_array, "position", "left_anti")

    with_lcp = suffix_array.join(_compute_lcp(suffix_array, levels), "slot", "left")
    slices = with_lcp.fillna(0, "lcp").withColumn(
        "slice", expr(f"slot div {suffixes_per_task}")
    )
    within_slice = store(
        slices.groupBy("slice").applyInArrow(_scan_intervals, _SCAN_SCHEMA), "intervals"
    )
    cross_slice = (
        within_slice.filter("is_open")
        .groupBy("line")
        .applyInArrow(_scan_intervals, _SCAN_SCHEMA)
    )
    matches = (
        within_slice.union(cross_slice)
        .groupBy("position")
        .agg(F.max("n_lines").alias("n_lines"))
    )
    return matches.union(duplicate_suffixes.selectExpr("position", "end - position"))


def _rank_by_doubling(suffixes: DataFrame) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Rank suffixes lexicographically by prefix doubling, storing the rank in ``name``.

    Also returns each pass's ``blocks``, keyed by width: the ranks of the consecutive blocks of
    ``width`` lines at the start of each suffix.
    """
    max_length = suffixes.agg(F.max(col("end") - col("position"))).first()[0] or 0
    segment_window = Window.partitionBy("end").orderBy("position")
    ranked, levels, width = suffixes.withColumn("name", col("line")), {}, 1
    while width < max_length:
        blocks = [
            lead("name", n * width).over(segment_window).alias(f"b{n}")
            for n in range(_GROWTH)
        ]
        level = store(
            ranked.select(*suffixes.columns, struct(*blocks).alias("blocks")), "ranks"
        )
        ranks = level.select("blocks.*").distinct()
        ranks = ranks.orderBy(ranks.columns).select(
            struct("*").alias("blocks"), monotonically_increasing_id().alias("name")
        )
        ranked, levels[width] = (
            skew_safe_lookup(level, ranks, "blocks", "inner").drop("blocks"),
            level,
        )
        width *= _GROWTH
    return store(ranked, "ranks"), levels


def _compute_lcp(suffix_array: DataFrame, levels: dict[int, DataFrame]) -> DataFrame:
    """Compute the longest common prefix (``lcp``) of each ``slot`` and its predecessor.

    Only pairs that start with the same line are returned. Levels are processed from widest to
    narrowest, advancing both suffixes past their matching blocks.
    """
    predecessors = suffix_array.selectExpr(
        "slot + 1 AS slot", "line", "position AS other"
    )
    pairs = suffix_array.join(predecessors, ["slot", "line"]).withColumn(
        "lcp", lit(0).cast("long")
    )
    for width, level in sorted(levels.items(), reverse=True):
        for start_col, side in (("position", "own"), ("other", "their")):
            blocks = level.select(
                col("position").alias("at"), col("blocks").alias(side)
            )
            pairs = pairs.withColumn("at", col(start_col) + col("lcp")).join(
                blocks, "at", "left"
            )
        n_equal = lit(0)
        for n in reversed(range(_GROWTH)):
            n_equal = when(
                col(f"own.b{n}") == col(f"their.b{n}"), n_equal + 1
            ).otherwise(0)
        pairs = pairs.withColumn("lcp", col("lcp") + n_equal * width).drop(
            "at", "own", "their"
        )
    return pairs.select("slot", "lcp")


def _scan_intervals(suffixes: pa.Table) -> pa.Table:
    """For each suffix, find the depth of the deepest LCP interval shared with an earlier suffix.

    A suffix is flagged ``is_open`` if it is the earliest so far in an interval that extends beyond
    these rows. Only open suffixes can affect other slices, and there are few of them: the running
    minima of the positions from either end. Their ``lcp`` is recomputed relative to the previous
    open suffix, ready for a second scan.
    """
    suffixes = suffixes.sort_by("slot")
    positions = np.asarray(suffixes["position"])
    lcp = np.asarray(suffixes["lcp"]).copy()
    lcp_with_next = np.append(lcp[1:], np.iinfo(np.int64).max)
    left_lcp, found_left = _min_lcp_to_previous_smaller(positions, lcp)
    right_lcp, found_right = (
        x[::-1]
        for x in _min_lcp_to_previous_smaller(positions[::-1], lcp_with_next[::-1])
    )
    is_open = (~found_left & (left_lcp > 0)) | (~found_right & (right_lcp > 0))
    lcp[is_open] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(is_open)[:-1] + 1)
    )
    n_lines = np.maximum(left_lcp * found_left, right_lcp * found_right)
    passthrough_columns = {
        name: suffixes[name] for name in ("slot", "line", "position")
    }
    return pa.table(
        passthrough_columns | {"lcp": lcp, "n_lines": n_lines, "is_open": is_open}
    )


def _min_lcp_to_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum ``lcp`` back to the nearest smaller position, and whether one exists.

    If there is none, the minimum is taken back to the start of the array.
    """
    stack, depths, found = [], [], []
    for position, depth in zip(positions.tolist(), lcp.tolist()):
        while stack and stack[-1][0] > position:
            depth = min(depth, stack.pop()[1])
        depths.append(depth)
        found.append(bool(stack))
        stack.append((position, depth))
    return np.array(depths), np.array(found)


def _remove_line_runs(
    text: str | None, runs: list[documents.Span], min_chars: int
) -> tuple:
    if not runs:
        return text, [], text.count("\n") + 1 if text else 0
    lines = text.split("\n")
    char_offsets = list(accumulate((len(line.strip()) for line in lines), initial=0))
    removed = documents.merge_spans(
        run for run in runs if char_offsets[run[1]] - char_offsets[run[0]] >= min_chars
    )
    return (
        "\n".join(chain.from_iterable(documents.outside(lines, removed))),
        removed,
        len(lines),
    )
