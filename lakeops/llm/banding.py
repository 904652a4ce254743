"""Cluster verified near-duplicates with MinHash LSH, without materializing candidate pairs.

Sets that collide in a band, directly or transitively, form a candidate group (``family``). Each
group is sent once to a task, which verifies its candidate pairs and skips those already connected.
A group too large for one task is partitioned, and its hub (the member with the most collisions) is
replicated to every partition. In a large near-duplicate cluster almost all members match the hub,
so the work is linear. A second pass compares the unmatched members against the partitions they
share a band with. No candidate pair is missed, and the cost of a long chain of incremental edits
is bounded by its collisions.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from lakeops.llm.components import find_connected_components
from lakeops.llm.documents import store
from lakeops.llm.hashing import (
    Shingles,
    to_list_array,
    offsets_of,
    owners_of,
    concat_ranges,
)
from lakeops.operators.joins import skew_safe_lookup
from lakeops.session import parallelism

# Schema of a weighted set: the elements that may occur in other sets, the total weight of the rest,
# and its LSH band keys. Elements are compared only between two sets that share a 64-bit band key,
# so 32-bit element hashes are sufficient at any corpus size.
SET_COLUMNS = "elements array<int>, weights array<float>, private_weight double, bands array<long>"
_VECTOR = ["elements", "weights", "private_weight", "bands"]

ELEMENTS_PER_TASK = 1 << 21

# Minimum load per set, in elements. This also caps the number of sets per task.
_LEAST_LOAD = 512

# Tolerance for floating-point rounding when comparing sums of weights.
_TOLERANCE = 1e-9


def tune_bands(
    threshold: float, recall: float, max_samples: int = 128
) -> tuple[int, int]:
    """Return the most selective (bands, rows) that achieve ``recall`` at the threshold."""
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    for rows in range(max_samples, 0, -1):
        log_miss_prob = math.log1p(-min(threshold**rows, 1 - _TOLERANCE))
        bands = (
            math.ceil(math.log1p(-recall) / log_miss_prob)
            if log_miss_prob < -_TOLERANCE
            else math.inf
        )
        if bands * rows <= max_samples:
            break
    return bands, rows


def select_candidate_sets(
    shingles: Shingles, weights: np.ndarray, is_shared: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Select sets that could have a near-duplicate and build their ``SET_COLUMNS``, except bands.

    A set's similarity is bounded by the fraction of its weight on shared elements, so sets whose
    bound is below the threshold need no signature. Returns the indices of the selected sets, a mask
    of all their elements, and the columns.
    """
    n_sets = len(shingles.offsets) - 1
    set_indices = owners_of(shingles.offsets)
    total_weight = np.bincount(set_indices, weights, n_sets)
    private_weight = np.bincount(set_indices, weights * ~is_shared, n_sets)
    is_candidate = (total_weight > 0) & (
        total_weight - private_weight >= (threshold - _TOLERANCE) * total_weight
    )
    output_mask = is_candidate[set_indices] & is_shared
    offsets = offsets_of(
        np.bincount(set_indices[output_mask], minlength=n_sets)[is_candidate]
    )
    columns = {
        "elements": to_list_array(
            shingles.hashes[output_mask].astype(np.int32), offsets
        ),
        "weights": to_list_array(weights[output_mask], offsets),
        "private_weight": private_weight[is_candidate].astype(np.float64),
    }
    return np.flatnonzero(is_candidate), is_candidate[set_indices], columns


def store_sets(sets: DataFrame) -> DataFrame:
    """Materialize ``SET_COLUMNS`` rows with IDs and metadata for :func:`cluster_similar_sets`."""
    with_ids = sets.withColumn("set_id", monotonically_increasing_id())
    content_cols = [*_VECTOR, when(col("private_weight") > 0, col("set_id"))]
    with_metadata = with_ids.withColumns(
        {
            "content": struct(xxhash64(*content_cols), xxhash64(lit(1), *content_cols)),
            "load": greatest(size("elements"), lit(_LEAST_LOAD)),
        }
    )
    return store(with_metadata, "sets")


def cluster_similar_sets(
    sets: DataFrame, threshold: float, elements_per_task: int = ELEMENTS_PER_TASK
) -> DataFrame:
    """Add a connected-component ``label`` to the output of :func:`store_sets`.

    Two sets are linked if they share a band and their weighted Jaccard similarity meets the
    threshold. Identical sets are deduplicated to one representative before comparison.
    """
    representatives = sets.groupBy("content").agg(F.min("set_id").alias("node"))
    distinct_sets = sets.withColumnRenamed("set_id", "node").join(
        representatives, "node", "left_semi"
    )
    members = _build_candidate_groups(
        store(distinct_sets.select("node", "load", "bands"), "bands"), elements_per_task
    )
    total_load = members.agg(F.sum("load")).first()[0] or 0
    n_calls = max(parallelism(sets.sparkSession), 4 * total_load // elements_per_task)

    assignments = members.join(
        sets.select(col("set_id").alias("node"), *_VECTOR), "node"
    )
    hub_partitions = when(col("is_hub"), sequence(lit(0), col("n_parts") - 1))
    assignments = assignments.withColumn(
        "part", explode(hub_partitions.otherwise(array(_partition_id("n_parts"))))
    )
    assignments = assignments.withColumns({"guest_part": lit(0), "asks": lit(True)})
    labelled = _verify(assignments, threshold, n_calls)
    labels = labelled.filter("n_parts = 1").select("node", "label")

    split_groups = labelled.filter("n_parts > 1")
    if not split_groups.isEmpty():
        edges = split_groups.union(
            _verify(
                _assign_unmatched_nodes(split_groups, elements_per_task),
                threshold,
                n_calls,
            )
        )
        labels = labels.union(find_connected_components(edges.select("node", "label")))

    content_labels = representatives.join(labels, "node", "left")
    content_labels = content_labels.select(
        "content", coalesce("label", "node").alias("label")
    )
    return skew_safe_lookup(sets, content_labels, "content")


def _build_candidate_groups(nodes: DataFrame, elements_per_task: int) -> DataFrame:
    """Return colliding nodes with their candidate group (``family``), ``n_parts`` and hub flag."""
    node_bands = nodes.select("node", "load", explode("bands").alias("band"))
    buckets = node_bands.groupBy("band").agg(
        F.min("node").alias("first"), count("*").alias("n")
    )
    collisions = skew_safe_lookup(
        node_bands, buckets.filter("n > 1"), "band", "inner"
    ).groupBy("node", "load")
    collisions = collisions.agg(
        collect_set("first").alias("firsts"), F.sum("n").alias("n_met")
    )
    collisions = store(collisions, "collisions")
    components = find_connected_components(collisions.select("node", explode("firsts")))
    members = collisions.join(components, "node", "left")
    members = members.withColumn("family", coalesce("component", "node"))
    groups = members.groupBy("family").agg(
        max_by("node", struct("n_met", "node")).alias("hub"),
        ceil(F.sum("load") / elements_per_task).alias("n_parts"),
    )
    is_hub = (col("node") == col("hub")).alias("is_hub")
    assignments = skew_safe_lookup(members, groups, "family").select(
        "node", "load", "family", "n_parts", is_hub
    )
    return store(assignments, "families")


def _partition_id(count_col: str) -> Column:
    """Return the node's hash partition ID, given the column that holds the partition count."""
    return pmod(xxhash64("node"), count_col)


def _assign_unmatched_nodes(
    split_groups: DataFrame, elements_per_task: int
) -> DataFrame:
    """Co-locate nodes not connected to their hub with their candidates from other partitions.

    Each candidate group's unmatched nodes are hashed into probe partitions (``guest_part``). A
    (``part``, ``guest_part``) comparison group contains only the nodes that share a band with the
    other side.
    """
    n_probe_partitions = ceil(F.sum("load") / elements_per_task).alias("n_guest_parts")
    partition_counts = (
        split_groups.filter("NOT reached_hub").groupBy("family").agg(n_probe_partitions)
    )
    members = skew_safe_lookup(
        split_groups.filter("NOT is_hub"), partition_counts, "family", "inner"
    )
    band = explode("bands").alias("band")
    targets = members.select("node", band, _partition_id("n_parts").alias("part"))
    probes = members.filter("NOT reached_hub").select(
        "node",
        band,
        _partition_id("n_parts").alias("home"),
        _partition_id("n_guest_parts").alias("guest_part"),
    )
    # Join partitions before their nodes so that a skewed band is spread across probe partitions.
    target_partitions = targets.select("band", "part").distinct()
    partition_pairs = (
        probes.select("band", "guest_part").distinct().join(target_partitions, "band")
    )
    routed_probes = probes.join(
        store(partition_pairs, "routes"), ["band", "guest_part"]
    ).filter("part != home")
    routed_targets = targets.join(
        routed_probes.select("band", "part", "guest_part").distinct(), ["band", "part"]
    )
    probe_side, target_side = (
        side.select("node", "part", "guest_part", lit(is_probe).alias("asks"))
        for side, is_probe in ((routed_probes, True), (routed_targets, False))
    )
    return split_groups.join(
        store(probe_side.union(target_side).distinct(), "seats"), "node"
    )


def _verify(seats: DataFrame, threshold: float, n_calls: int) -> DataFrame:
    """Link probe sets (``asks``) to similar sets per ``family``, ``part`` and ``guest_part``.

    Unsplit candidate groups are batched into ``n_calls`` UDF calls, since there can be as many
    groups as documents. Only sets that may need a second pass (those in split groups where every
    row is a probe) retain their elements in the output.
    """
    passthrough_cols = ["node", "load", "family", "n_parts", "is_hub"]

    def label_batch(table):
        table = table.sort_by(
            [("meeting", "ascending"), ("is_hub", "descending")]
        ).combine_chunks()
        labels, group_starts = _ComparisonGroups(table, threshold).link()
        nodes = np.asarray(table["node"])
        is_done = (np.asarray(table["n_parts"]) == 1) | ~np.asarray(table["asks"]).all()
        pending_indices = pa.array(np.arange(len(nodes)), mask=is_done)
        return pa.table(
            {name: table[name] for name in passthrough_cols}
            | {name: table[name].take(pending_indices) for name in _VECTOR}
            | {"label": nodes[labels], "reached_hub": labels == labels[group_starts]}
        )

    schema = seats.selectExpr(
        *passthrough_cols, *_VECTOR, "node AS label", "asks AS reached_hub"
    ).schema
    group_key = xxhash64("family", "part", "guest_part")
    batch_key = when(col("n_parts") == 1, group_key % n_calls).otherwise(group_key)
    batches = seats.withColumns({"meeting": group_key, "call": batch_key}).groupBy(
        "call"
    )
    return store(batches.applyInArrow(label_batch, schema), "verified")


class _ComparisonGroups:
    """The weighted sets in one UDF call, sorted by comparison group key (``meeting``)."""

    def __init__(self, table: pa.Table, threshold: float):
        self.threshold = threshold - _TOLERANCE
        self.meetings = np.asarray(table["meeting"])
        self.asks = np.asarray(table["asks"])
        self.sizes = np.asarray(pc.list_value_length(table["elements"]), np.int64)
        self.offsets = offsets_of(self.sizes)
        encoded = pc.dictionary_encode(
            pc.list_flatten(table["elements"])
        ).combine_chunks()
        self.elements = np.asarray(encoded.indices)
        self.weights = np.asarray(pc.list_flatten(table["weights"]), np.float64)
        self.shared = np.add.reduceat(self.weights, self.offsets[:-1])
        self.total = self.shared + np.asarray(table["private_weight"])
        self.bands = np.asarray(pc.list_flatten(table["bands"])).reshape(
            table.num_rows, -1
        )
        self.weight_by_element = np.zeros(len(encoded.dictionary))

    def link(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each row, the first row index of its cluster and of its comparison group."""
        _, starts, sizes = np.unique(
            self.meetings, return_index=True, return_counts=True
        )
        labels = np.arange(len(self.meetings))
        unvisited = np.ones(len(labels), bool)
        for start, end in zip(starts, starts + sizes):
            group_labels = labels[start:end]
            for row in start + np.flatnonzero(self.asks[start:end]):
                unvisited[row] = False
                candidates = start + np.flatnonzero(
                    unvisited[start:end] & (group_labels != labels[row])
                )
                if len(candidates) and len(matches := self._similar(row, candidates)):
                    merged_labels = np.append(labels[matches], labels[row])
                    group_labels[np.isin(group_labels, merged_labels)] = (
                        merged_labels.min()
                    )
        return labels, np.repeat(starts, sizes)

    def _similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        max_overlap = np.minimum(self.shared[candidates], self.shared[row])
        candidates = candidates[self._enough(max_overlap, row, candidates)]
        candidates = candidates[(self.bands[candidates] == self.bands[row]).any(axis=1)]
        if not len(candidates):
            return candidates
        row_slice = slice(self.offsets[row], self.offsets[row + 1])
        element_indices = concat_ranges(
            self.offsets[candidates], self.sizes[candidates]
        )
        self.weight_by_element[self.elements[row_slice]] = self.weights[row_slice]
        min_weights = np.minimum(
            self.weight_by_element[self.elements[element_indices]],
            self.weights[element_indices],
        )
        self.weight_by_element[self.elements[row_slice]] = 0
        overlap = np.add.reduceat(min_weights, offsets_of(self.sizes[candidates])[:-1])
        return candidates[self._enough(overlap, row, candidates)]

    def _enough(
        self, overlap: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return overlap >= self.threshold * (
            self.total[row] + self.total[candidates] - overlap
        )
