"""A single-layer Vamana proximity graph over one shard of unit vectors (Subramanya et al., 2019).

The graph is stored as a matrix with one row of neighbour indices per vector, padded with -1.
Search and pruning are vectorized over batches to keep the work inside NumPy.
"""

from __future__ import annotations

import numpy as np

from lakeops.llm.hashing import offsets_of, concat_ranges

_DEGREE = 16
_SPARE_DEGREE = 8
_ALPHA = 1.2
_BATCH = 256


def medoid(vectors: np.ndarray) -> int:
    """Return the index of the vector with the highest total similarity to all others."""
    return int((vectors @ vectors.sum(axis=0)).argmax())


def build_graph(vectors: np.ndarray, beam_width: int) -> np.ndarray:
    """Initialize a random graph, then link each vector to its pruned search results.

    The first of two passes prunes strictly; the second keeps more long-range edges.
    """
    n_vectors = len(vectors)
    rng = np.random.RandomState(0)
    graph = np.full((n_vectors, _DEGREE + _SPARE_DEGREE), -1)
    offsets = 1 + rng.permutation(n_vectors - 1)[: _DEGREE // 2]
    graph[:, : len(offsets)] = (np.arange(n_vectors)[:, None] + offsets) % n_vectors
    entry_point = medoid(vectors)
    for alpha in (1.0, _ALPHA):
        n_batches = max(n_vectors // _BATCH, min(n_vectors, 4))
        for nodes in np.array_split(rng.permutation(n_vectors), n_batches):
            nearest, _ = greedy_search(
                vectors, graph, vectors[nodes], entry_point, beam_width
            )
            graph[nodes] = robust_prune(
                vectors, nodes, np.hstack([nearest, graph[nodes]]), alpha
            )
            _add_reverse_edges(vectors, graph, nodes, alpha)
    return graph


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_point: int,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``beam_width`` indices and similarities using best-first search."""
    beam = np.full((len(queries), beam_width), -1)
    scores = np.full(beam.shape, -np.inf, vectors.dtype)
    unexpanded = np.zeros(beam.shape, bool)
    beam[:, 0], scores[:, 0], unexpanded[:, 0] = (
        entry_point,
        queries @ vectors[entry_point],
        True,
    )
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, [entry_point, -1]] = True
    while len(active := np.flatnonzero(unexpanded.any(axis=1))):
        next_slots = unexpanded[active].argmax(axis=1)
        unexpanded[active, next_slots] = False
        neighbours = graph[beam[active, next_slots]]
        is_new = ~seen[active[:, None], neighbours]
        seen[active[:, None], neighbours] = True
        new_scores = np.where(
            is_new, _similarities(vectors, neighbours, queries[active]), -np.inf
        )
        order = np.argsort(-np.hstack([scores[active], new_scores]), axis=1)[
            :, :beam_width
        ]
        neighbours[~is_new] = -1
        for current, new in (
            (beam, neighbours),
            (scores, new_scores),
            (unexpanded, is_new),
        ):
            current[active] = np.take_along_axis(
                np.hstack([current[active], new]), order, axis=1
            )
    return beam, scores


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, alpha: float
) -> np.ndarray:
    """Select each node's neighbours from its candidates.

    Repeatedly keep the nearest candidate and drop those ``alpha`` times closer to it than to the
    node.
    """
    rows = np.arange(len(nodes))
    distances = np.maximum(0, 1 - _similarities(vectors, candidates, vectors[nodes]))
    eligible = (candidates >= 0) & (candidates != nodes[:, None])
    candidate_vecs = vectors[candidates]
    neighbours = np.full((len(nodes), _DEGREE + _SPARE_DEGREE), -1)
    for slot in range(_DEGREE):
        nearest = np.where(eligible, distances, np.inf).argmin(axis=1)
        neighbours[:, slot] = np.where(
            eligible[rows, nearest], candidates[rows, nearest], -1
        )
        dist_to_nearest = (
            1 - (candidate_vecs @ candidate_vecs[rows, nearest][:, :, None])[:, :, 0]
        )
        eligible &= (alpha**2 * dist_to_nearest > distances) & (
            candidates != neighbours[:, slot, None]
        )
    return neighbours


def range_search(
    vectors: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    threshold: float,
    beam_width: int,
) -> np.ndarray:
    """Return a boolean matrix of the vectors found per query with similarity >= ``threshold``.

    ``edges`` is a boolean adjacency matrix. A greedy search from the medoid finds initial matches,
    then a breadth-first search follows edges in both directions until it finds no new vectors in
    range. The number of results is unbounded.
    """
    graph = _to_padded_matrix(*np.nonzero(edges), len(vectors))
    entry_point = medoid(vectors)
    undirected = edges | edges.T
    neighbours = np.nonzero(undirected)[1]
    offsets = offsets_of(undirected.sum(axis=1))
    matches = np.zeros((len(queries), len(vectors)), bool)
    for start in range(0, len(queries), _BATCH):
        batch = queries[start : start + _BATCH]
        nearest, scores = greedy_search(vectors, graph, batch, entry_point, beam_width)
        for row in np.flatnonzero(scores[:, 0] >= threshold):
            frontier = nearest[row, scores[row] >= threshold]
            in_range = matches[start + row]
            while len(frontier):
                in_range[frontier] = True
                is_neighbour = np.zeros(len(vectors), bool)
                degrees = offsets[frontier + 1] - offsets[frontier]
                is_neighbour[neighbours[concat_ranges(offsets[frontier], degrees)]] = (
                    True
                )
                candidates = np.flatnonzero(is_neighbour & ~in_range)
                frontier = candidates[vectors[candidates] @ batch[row] >= threshold]
    return matches


def _add_reverse_edges(
    vectors: np.ndarray, graph: np.ndarray, nodes: np.ndarray, alpha: float
) -> None:
    """Add reverse edges for ``nodes`` and prune neighbour lists that exceed the maximum degree."""
    rows, slots = np.nonzero(graph[nodes] >= 0)
    sources = nodes[rows]
    targets = graph[nodes[rows], slots]
    missing = (graph[targets] != sources[:, None]).all(axis=1)
    order = np.argsort(targets[missing], kind="stable")
    affected, rows = np.unique(targets[missing][order], return_inverse=True)
    candidates = np.hstack(
        [
            graph[affected],
            _to_padded_matrix(rows, sources[missing][order], len(affected)),
        ]
    )
    candidates = -np.sort(-candidates, axis=1)
    graph[affected] = candidates[:, : graph.shape[1]]
    overflow = candidates[:, graph.shape[1]] >= 0
    graph[affected[overflow]] = robust_prune(
        vectors, affected[overflow], candidates[overflow], alpha
    )


def _to_padded_matrix(rows: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """Group values by row into a matrix padded with -1. ``rows`` must be sorted ascending."""
    sizes = np.bincount(rows, minlength=n_rows)
    matrix = np.full((n_rows, sizes.max(initial=1)), -1)
    matrix[rows, concat_ranges(0, sizes)] = values
    return matrix


def _similarities(
    vectors: np.ndarray, indices: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return (vectors.take(indices, axis=0) @ queries[:, :, None])[:, :, 0]
