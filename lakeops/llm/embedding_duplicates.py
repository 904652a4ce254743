"""Find near-duplicate embeddings by range search in a proximity graph over overlapping shards.

Vectors are clustered, and each is assigned to its few nearest clusters. A pruned graph is built per
shard, and each vector's adjacency lists are merged across shards. Each vector is then queried
against all of its shards. A pair is counted only in the first shard that contains both vectors, so
tasks return link counts and spanning edges rather than the pairs themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    flatten,
    forall,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from lakeops.functions.names import quoted
from lakeops.llm.components import find_connected_components
from lakeops.llm.documents import (
    document_key,
    deduplicate_by_key,
    store,
    join_document_results,
)
from lakeops.llm.hashing import to_list_array, offsets_of
from lakeops.llm.proximity_graph import build_graph, range_search
from lakeops.operators.joins import skew_safe_lookup
from lakeops.session import create_literal_df, parallelism

_FAN_OUT = 256
_SAMPLE_PER_CENTROID = 64
_CLUSTERING_PASSES = 8
_VECTORS_PER_ASSIGNMENT = 1 << 14
_ATTEMPTS = 4

# With this many linked vectors in the audit sample, none contributes more than 1% of the recall.
_ENOUGH_LINKED = 100

# The search uses float32 and a slightly relaxed threshold; verification uses float64 and no margin.
_SEARCH_MARGIN = 0.02


def find_embedding_duplicates(
    rows: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    overlap: int = 3,
    beam: int = 16,
    shard_size: int = 2048,
    min_recall: float = 0.95,
    audit_size: int = 2000,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``.

    Adds ``n_links``, ``component_id`` (the smallest id in the connected component) and ``kept``
    (whether the row is its component's representative). There are no false positives.
    ``audit_recall`` is the mean recall of sampled vectors, measured against a brute-force search of
    all rows. Vectors are sampled ``audit_size`` at a time until 100 have links or none remain, so
    the audit costs more when links are rare. If no two distinct vectors link, ``audit_recall`` is
    null. If recall is below ``min_recall``, the search is retried with ``overlap`` and ``beam``
    doubled, and ``RuntimeError`` is raised after four attempts. Centroids are fitted on 64 sampled
    vectors each.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Neither are vectors of different dimensions. For row identity, null ids, duplicate rows and
    column name collisions, see :mod:`lakeops.llm.documents`.
    """
    vectors = _prepare_vectors(rows, id_col, vector_col)
    copy_counts = vectors.groupBy("content").agg(F.min("node"), count("*"))
    copy_counts = copy_counts.toDF("content", "node", "copies")
    nodes = store(copy_counts.join(vectors.select("node", "vector"), "node"), "nodes")
    ground_truth = _sample_true_link_counts(nodes, threshold, audit_size)
    for scale in (2**attempt for attempt in range(_ATTEMPTS)):
        members = _assign_shards(nodes, overlap * scale, shard_size)
        links = _search(
            members, _build_merged_graph(members, beam * scale), threshold, beam * scale
        )
        link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_found"))
        recall_df = ground_truth.join(link_counts, "node", "left").selectExpr(
            "avg(nvl(n_found, 0) / n_true)"
        )
        recall = recall_df.first()[0]
        if recall is None or recall >= min_recall:
            break
    else:
        raise RuntimeError(f"the search found only {recall:.1%} of the audited links")

    components = find_connected_components(links.select("node", "label"))
    by_content = (
        nodes.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .selectExpr(
            "content",
            "nvl(component, node) AS label",
            "nvl(n_found, 0) + copies - 1 AS n_links",
        )
    )
    labelled = skew_safe_lookup(vectors.select("doc", "content"), by_content, "content")
    representatives = labelled.groupBy("label").agg(F.min("doc").alias("first"))
    results = skew_safe_lookup(labelled, representatives, "label").selectExpr(
        "doc", "n_links", "first.id", "doc = first AS is_first"
    )
    return join_document_results(
        rows,
        results,
        id_col,
        vector_col,
        lambda result: {
            "n_links": coalesce(result["n_links"], lit(0)),
            "component_id": coalesce(result["id"], col(quoted(id_col))),
            "kept": coalesce(result["is_first"], lit(True)),
            "audit_recall": lit(recall).cast("double"),
        },
    )


def _prepare_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = col(quoted(vector_col))
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid_rows = rows.filter(is_finite & exists(vector, lambda x: x != 0))
    keyed = valid_rows.select(
        document_key(id_col, vector_col).alias("doc"), vector.alias("vector")
    )
    content_hash = struct(xxhash64("vector"), xxhash64(lit(1), "vector"))
    id_columns = {"node": monotonically_increasing_id(), "content": content_hash}
    return store(deduplicate_by_key(keyed, "doc").withColumns(id_columns), "vectors")


def _assign_shards(nodes: DataFrame, overlap: int, shard_size: int) -> DataFrame:
    """Return one row per vector and ``cell``, with all its ``cells``, its ``part`` and ``n_parts``.

    Cells are split hierarchically so that no step needs more than a few hundred centroids. A cell
    that is still oversized, such as a dense cluster of near-duplicates, is hash-partitioned into
    parts.
    """
    members = nodes.select(
        "node", "copies", "vector", size("vector").cast("long").alias("cell")
    )
    n_cells = max(2, 2 * overlap * nodes.count() / shard_size)
    for level in range(math.ceil(math.log(n_cells, _FAN_OUT))):
        vectors_per_centroid = shard_size / (2 if level else 2 * overlap)
        members = _split_cells(members, vectors_per_centroid, overlap)
    part_counts = members.groupBy("cell").agg(
        ceil(count("*") / shard_size).alias("n_parts")
    )
    cells = collect_list("cell").over(Window.partitionBy("node"))
    assignments = skew_safe_lookup(
        members.withColumn("cells", cells), part_counts, "cell"
    )
    return store(
        assignments.withColumn("part", pmod(xxhash64("node"), "n_parts")), "shards"
    )


def _split_cells(
    members: DataFrame, vectors_per_centroid: float, overlap: int
) -> DataFrame:
    """Cluster every cell and reassign each vector to the nearest centroids across all its cells."""
    cell_sizes = (
        members.groupBy("cell")
        .count()
        .withColumns(
            {
                "k": least(ceil(col("count") / vectors_per_centroid), lit(_FAN_OUT)),
                "n_slices": ceil(col("count") / _VECTORS_PER_ASSIGNMENT),
            }
        )
    )
    with_sizes = skew_safe_lookup(members, cell_sizes, "cell")
    sample = with_sizes.filter(
        pmod(xxhash64("node"), "count") < col("k") * _SAMPLE_PER_CENTROID
    )

    def fit_cell(sample):
        centroids = _fit_centroids(
            _l2_normalize(sample.sort_by("node")["vector"]), sample["k"][0].as_py()
        )
        slices = np.arange(sample["n_slices"][0].as_py())
        cell_row = {
            "cell": sample["cell"][:1],
            "slices": [slices],
            "centroids": [centroids.ravel()],
        }
        return pa.table(cell_row)

    def assign_to_centroids(members, cell_centroids):
        if not members.num_rows:
            return pa.table({})
        unit_vectors = _l2_normalize(members["vector"])
        scores = (
            unit_vectors
            @ np.asarray(cell_centroids["centroids"][0].values)
            .reshape(-1, unit_vectors.shape[1])
            .T
        )
        nearest = np.argsort(-scores, axis=1, kind="stable")[:, :overlap]
        row_indices = np.repeat(np.arange(len(unit_vectors)), nearest.shape[1])
        assigned = (
            members.drop_columns("slice")
            .take(row_indices)
            .append_column("child", [nearest.ravel()])
        )
        return assigned.append_column("score", [scores[row_indices, nearest.ravel()]])

    cell_centroids = sample.groupBy("cell").applyInArrow(
        fit_cell, "cell bigint, slices array<bigint>, centroids array<double>"
    )
    cell_centroids = cell_centroids.select(
        "cell", explode("slices").alias("slice"), "centroids"
    )
    salted = with_sizes.select(
        *members.columns, pmod(xxhash64("node"), "n_slices").alias("slice")
    )
    schema = members.selectExpr("*", "0L AS child", "0D AS score").schema
    cogrouped = salted.groupBy("cell", "slice").cogroup(
        cell_centroids.groupBy("cell", "slice")
    )
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("score"), "cell", "child")
    )
    ranked = cogrouped.applyInArrow(assign_to_centroids, schema).withColumn(
        "rank", rank
    )
    reassigned = ranked.filter(col("rank") <= overlap).withColumn(
        "cell", xxhash64("cell", "child")
    )
    return store(reassigned.select(members.columns), "cells")


def _fit_centroids(unit_vectors: np.ndarray, k: int) -> np.ndarray:
    """Run spherical k-means, merging close centroids to keep near-duplicates in one cluster."""
    centroids = unit_vectors[
        np.random.RandomState(0).permutation(len(unit_vectors))[:k]
    ]
    for _ in range(_CLUSTERING_PASSES):
        sums = centroids * 1e-6
        np.add.at(sums, (unit_vectors @ centroids.T).argmax(axis=1), unit_vectors)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = centroids[~np.tril(centroids @ centroids.T > 0.9, -1).any(axis=1)]
    return centroids


def _build_merged_graph(members: DataFrame, beam: int) -> DataFrame:
    """Build a graph per shard and merge the ``neighbours`` of each ``node`` across its shards."""

    def build_shard_graph(shard):
        shard = shard.sort_by("node")
        graph = build_graph(_l2_normalize(shard["vector"]).astype(np.float32), beam)
        targets = np.asarray(shard["node"])[graph[graph >= 0]]
        degrees = (graph >= 0).sum(axis=1)
        return pa.table(
            {
                "node": shard["node"],
                "neighbours": to_list_array(targets, offsets_of(degrees)),
            }
        )

    repartitioned = members.repartition(
        parallelism(members.sparkSession), "cell", "part"
    )
    adjacency_lists = repartitioned.groupBy("cell", "part").applyInArrow(
        build_shard_graph, "node long, neighbours array<long>"
    )
    merged_neighbours = array_distinct(flatten(collect_list("neighbours")))
    return adjacency_lists.groupBy("node").agg(merged_neighbours.alias("neighbours"))


def _search(
    members: DataFrame, graph: DataFrame, threshold: float, beam: int
) -> DataFrame:
    """Return the verified ``n_links`` and local component ``label`` per ``node`` and search.

    Each part's vectors are queried against that part and every earlier part of the same cell.
    """

    def search_part_pair(key, rows):
        cell, base_part, query_part = (value.as_py() for value in key)
        rows = rows.sort_by("node")
        nodes = np.asarray(rows["node"])
        parts = np.asarray(rows["part"])
        base_indices = np.flatnonzero(parts == base_part)
        query_indices = np.flatnonzero(parts == query_part)
        candidates = np.zeros((len(nodes), len(nodes)), bool)
        if len(base_indices):
            unit_vectors = _l2_normalize(rows["vector"]).astype(np.float32)
            adjacency = _build_adjacency_matrix(rows.take(base_indices))
            matches = range_search(
                unit_vectors[base_indices],
                adjacency,
                unit_vectors[query_indices],
                threshold - _SEARCH_MARGIN,
                beam,
            )
            candidates[np.ix_(query_indices, base_indices)] = matches
        candidates |= candidates.T
        np.fill_diagonal(candidates, False)
        n_links, labels = _verify_candidates(rows, candidates, cell, threshold)
        result = pa.table({"node": nodes, "n_links": n_links, "label": nodes[labels]})
        return result.filter(n_links > 0)

    other_part = explode(sequence(lit(0), col("n_parts") - 1)).alias("other")
    replicated = members.join(graph, "node").select("*", other_part)
    replicated = replicated.selectExpr(
        "*", "least(part, other) AS host", "greatest(part, other) AS guest"
    )
    repartitioned = replicated.repartition(
        parallelism(members.sparkSession), "cell", "host", "guest"
    )
    part_pairs = repartitioned.groupBy("cell", "host", "guest")
    return store(
        part_pairs.applyInArrow(
            search_part_pair, "node long, n_links long, label long"
        ),
        "links",
    )


def _build_adjacency_matrix(shard: pa.Table) -> np.ndarray:
    """Build the merged graph's adjacency matrix for a shard, which must be sorted by ``node``."""
    nodes = np.asarray(shard["node"])
    neighbours = shard["neighbours"].combine_chunks()
    sources = np.asarray(pc.list_parent_indices(neighbours))
    targets = np.asarray(neighbours.flatten())
    target_indices = np.minimum(np.searchsorted(nodes, targets), len(nodes) - 1)
    in_shard = nodes[target_indices] == targets
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[sources[in_shard], target_indices[in_shard]] = True
    return adjacency


def _verify_candidates(
    rows: pa.Table, candidates: np.ndarray, cell: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Count verified links and label components, skipping pairs that share an earlier cell."""
    vectors = _to_scaled_matrix(rows["vector"])
    copy_counts = np.asarray(rows["copies"])
    cells = rows["cells"].combine_chunks()
    row_indices = np.asarray(pc.list_parent_indices(cells))
    cell_ids = np.asarray(cells.flatten())
    row_indices = row_indices[cell_ids < cell]
    cell_ids = cell_ids[cell_ids < cell]
    n_links = np.zeros(len(copy_counts), np.int64)
    labels = np.arange(len(copy_counts))
    for row in np.flatnonzero(candidates.any(axis=1)):
        candidates[
            row, row_indices[np.isin(cell_ids, cell_ids[row_indices == row])]
        ] = False
        neighbours = np.flatnonzero(candidates[row])
        neighbours = neighbours[
            _cosine_similarities(vectors[[row]], vectors[neighbours])[0] >= threshold
        ]
        n_links[row] = copy_counts[neighbours].sum()
        labels[np.isin(labels, labels[neighbours])] = labels[row]
    return n_links, labels


def _sample_true_link_counts(
    nodes: DataFrame, threshold: float, audit_size: int
) -> DataFrame:
    """Sample nodes that link to other nodes, with their ground-truth link count ``n_true``."""
    link_counts, remaining = [], nodes
    while len(link_counts) < _ENOUGH_LINKED:
        sample = remaining.orderBy("content").limit(audit_size).toArrow()
        if not sample.num_rows:
            break
        link_counts += _count_links_brute_force(nodes, sample, threshold)
        last_hash = (
            lit(half).cast("long") for half in sample["content"][-1].as_py().values()
        )
        remaining = nodes.filter(col("content") > struct(*last_hash))
    return create_literal_df(
        nodes.sparkSession, link_counts, "node bigint, n_true bigint"
    )


def _count_links_brute_force(
    nodes: DataFrame, sample: pa.Table, threshold: float
) -> list[tuple]:
    """Return ``(node, link count)`` for each sampled node that links to another node."""
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(sample)

    def filter_by_dimension(rows, dim):
        return rows.filter(pc.equal(pc.list_value_length(rows["vector"]), dim))

    def count_links(batches):
        blocks = (
            batch.slice(n, 1024)
            for batch in batches
            for n in range(0, len(batch), 1024)
        )
        for block in blocks:
            for dim in pc.list_value_length(block["vector"]).unique():
                queries = filter_by_dimension(broadcast_sample.value, dim)
                rows = filter_by_dimension(block, dim)
                if queries.num_rows:
                    query_nodes = np.asarray(queries["node"])
                    similarities = _cosine_similarities(
                        _to_scaled_matrix(queries["vector"]),
                        _to_scaled_matrix(rows["vector"]),
                    )
                    is_linked = (similarities >= threshold) & (
                        query_nodes[:, None] != np.asarray(rows["node"])
                    )
                    n_true = is_linked @ np.asarray(rows["copies"])
                    yield pa.record_batch(
                        {"node": query_nodes, "n_true": n_true}
                    ).filter(n_true > 0)

    partial_counts = nodes.mapInArrow(count_links, "node bigint, n_true bigint")
    totals = partial_counts.groupBy("node").sum("n_true").collect()
    broadcast_sample.destroy()
    return [tuple(row) for row in totals]


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a matrix with each row scaled by a power of two.

    Scaling preserves cosine similarity and keeps squared norms from overflowing or underflowing.
    """
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: pa.ChunkedArray) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
