"""Asset lineage and processing history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeops.operators.lineage import trace_roots
from lakeops.sources.datasets import load, create_sandbox_with_tables

_HISTORY_SQL = """
WITH attempts AS (
    SELECT asset_id, finished_at, task_id, attempt, status, coalesce(duration_ms, 0) AS ms
    FROM task_results
    WHERE asset_id IS NOT NULL AND finished_at IS NOT NULL
),
hot AS (
    SELECT asset_id, true AS is_hot
    FROM task_results
    GROUP BY asset_id
    HAVING count(*) * 1000 > (SELECT count(*) FROM task_results)
),
sliced AS (
    SELECT /*+ BROADCAST(hot), REPARTITION(asset_id, slice) */
           attempts.*,
           if(is_hot, (finished_at - TIMESTAMP_NTZ '0001-01-01') DIV INTERVAL '10' MINUTE, -1)
               AS slice
    FROM attempts LEFT JOIN hot ON attempts.asset_id = hot.asset_id
),
pieces AS (
    SELECT *,
           row_number() OVER piece AS seq_no,
           lag(status) OVER piece AS previous_status,
           lag(finished_at) OVER piece AS previous_time,
           sum(ms) OVER piece AS running_ms
    FROM (SELECT DISTINCT * FROM sliced)
    WINDOW piece AS (PARTITION BY asset_id, slice ORDER BY finished_at, task_id, attempt)
),
totals AS (
    SELECT asset_id, slice, count(*) AS n_rows, sum(ms) AS ms,
           max(struct(finished_at, task_id, attempt, status)) AS final
    FROM (SELECT DISTINCT * FROM sliced WHERE slice >= 0)
    GROUP BY asset_id, slice
),
carried AS (
    SELECT asset_id, slice,
           (sum(n_rows) OVER so_far) - n_rows AS rows_before,
           (sum(ms) OVER so_far) - ms AS ms_before,
           lag(final) OVER so_far AS before
    FROM totals
    WINDOW so_far AS (PARTITION BY asset_id ORDER BY slice)
)
SELECT task_id, attempt, asset_id,
       coalesce(rows_before, 0) + seq_no AS seq_no,
       if(seq_no = 1, before.status, previous_status) AS previous_status,
       (finished_at - coalesce(previous_time, before.finished_at)) DIV INTERVAL '0.000001' SECOND
           AS gap_us,
       coalesce(ms_before, 0) + running_ms AS running_ms
FROM pieces LEFT JOIN carried USING (asset_id, slice)
"""


def attempt_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each attempt's sequence number, previous status and cumulative duration per asset.

    A window partitioned only by asset would send all attempts for a hot key to one task. To avoid
    this skew, assets with over 0.1% of the rows are split into time slices, each offset by the
    totals of the preceding slices. There are fewer than 1,000 hot assets, so they can be broadcast.
    Deduplication and the window functions share one shuffle; only hot assets are shuffled again.
    """
    return create_sandbox_with_tables(spark, sf_dir, "task_results").sql(_HISTORY_SQL)


ATTEMPT_HISTORY_SQL = """
SELECT task_id, attempt, asset_id, row_number() OVER history AS seq_no,
       lag(status) OVER history AS previous_status,
       epoch_us(finished_at) - epoch_us(lag(finished_at) OVER history) AS gap_us,
       (sum(coalesce(duration_ms, 0)) OVER history)::BIGINT AS running_ms
FROM (SELECT DISTINCT * FROM task_results WHERE asset_id IS NOT NULL AND finished_at IS NOT NULL)
WINDOW history AS (PARTITION BY asset_id ORDER BY finished_at, task_id, attempt)
"""


def asset_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each asset's root ancestor, its depth and the size of its lineage tree."""
    lineage = trace_roots(load(spark, sf_dir, "assets"), "asset_id", "parent_id")
    return lineage.select("asset_id", "root_id", "n_links", "family_size")


ASSET_LINEAGE_SQL = """
WITH RECURSIVE family AS (
    SELECT asset_id, asset_id AS root_id, 0 AS n_links
    FROM assets WHERE parent_id IS NULL OR parent_id NOT IN (SELECT asset_id FROM assets)
    UNION ALL
    SELECT child.asset_id, root_id, n_links + 1
    FROM family JOIN assets child ON child.parent_id = family.asset_id
)
SELECT asset_id, root_id, n_links, family_size
FROM assets
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS family_size FROM family)
USING (asset_id)
"""
