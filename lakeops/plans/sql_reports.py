"""SQL reports on assets and task results, executed through ``Lakehouse.sql``.

Task results can be heavily skewed toward one asset or worker run, so the queries
pre-aggregate by key before joining or comparing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeops.scratch import materialize
from lakeops.sources.datasets import create_sandbox_with_tables


def new_assets(
    spark: SparkSession, sf_dir: str, after: str = "2024-01-01"
) -> DataFrame:
    """Return assets created after the given date, bound as a positional parameter."""
    return create_sandbox_with_tables(spark, sf_dir, "assets").sql(
        """
        SELECT asset_id, owner_id, title, category, price, created_date
        FROM assets
        WHERE created_date > CAST(? AS DATE)
        """,
        [after],
    )


NEW_ASSETS_SQL = """
SELECT asset_id, owner_id, title, category, price, created_date
FROM assets WHERE created_date > DATE '2024-01-01'
"""


def search_errors(
    spark: SparkSession,
    sf_dir: str,
    needle: str = '"wood_',
    wanted: str = "FAILURE",
    since: datetime = datetime(2024, 1, 15),
    min_ms: int = 1000,
) -> DataFrame:
    """Find attempts whose error text contains a substring, using named, typed parameters."""
    return create_sandbox_with_tables(spark, sf_dir, "task_results").sql(
        """
        SELECT task_id, attempt, finished_at, duration_ms, error_text
        FROM task_results
        WHERE status = :wanted
          AND finished_at >= :since
          AND duration_ms >= :min_ms
          AND contains(error_text, :needle)
        """,
        {"wanted": wanted, "since": since, "min_ms": min_ms, "needle": needle},
    )


SEARCH_ERRORS_SQL = """
SELECT task_id, attempt, finished_at, duration_ms, error_text
FROM task_results
WHERE status = 'FAILURE' AND finished_at >= TIMESTAMP '2024-01-15'
  AND duration_ms >= 1000 AND contains(error_text, '"wood_')
"""


def count_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact row and distinct counts of task results for post-load validation."""
    return create_sandbox_with_tables(spark, sf_dir, "task_results").sql(
        """
        SELECT count(*) AS n_rows,
               count(DISTINCT task_id, attempt) AS n_attempts,
               count(DISTINCT task_id) AS n_tasks,
               count(DISTINCT asset_id) AS n_assets,
               count_if(asset_id IS NULL) AS n_without_asset,
               min(finished_at) AS first_finished,
               max(finished_at) AS last_finished
        FROM task_results
        """,
        [],
    )


COUNT_PROFILE_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT (task_id, attempt)) AS n_attempts,
       count(DISTINCT task_id) AS n_tasks, count(DISTINCT asset_id) AS n_assets,
       count(*) - count(asset_id) AS n_without_asset,
       min(finished_at) AS first_finished, max(finished_at) AS last_finished
FROM task_results
"""


def work_per_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate workload metrics by asset category and step."""
    return create_sandbox_with_tables(spark, sf_dir, "task_results", "assets").sql("""
        WITH work AS (
            SELECT asset_id, step, count(*) AS n_rows, sum(duration_ms) AS total_ms,
                   sum(gpu_load) AS gpu_sum, count(gpu_load) AS gpu_count
            FROM task_results
            GROUP BY asset_id, step
        )
        SELECT category, step,
               sum(n_rows) AS n_rows,
               count(*) AS n_assets,
               count(DISTINCT owner_id) AS n_owners,
               sum(total_ms) AS total_ms,
               try_divide(sum(gpu_sum), sum(gpu_count)) AS mean_gpu_load
        FROM work JOIN assets USING (asset_id)
        GROUP BY category, step
        """)


WORK_PER_CATEGORY_SQL = """
SELECT category, step, count(*) AS n_rows, count(DISTINCT asset_id) AS n_assets,
       count(DISTINCT owner_id) AS n_owners, sum(duration_ms)::BIGINT AS total_ms,
       avg(gpu_load) AS mean_gpu_load
FROM task_results JOIN assets USING (asset_id)
GROUP BY ALL
"""


def reconcile_assets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full outer join assets to their result counts to reveal assets missing from either side."""
    return create_sandbox_with_tables(spark, sf_dir, "task_results", "assets").sql("""
        WITH results AS (
            SELECT asset_id, count(*) AS n_results, max(finished_at) AS last_finished
            FROM task_results
            WHERE asset_id IS NOT NULL
            GROUP BY asset_id
        )
        SELECT coalesce(assets.asset_id, results.asset_id) AS asset_id,
               assets.asset_id IS NOT NULL AS listed,
               category,
               coalesce(n_results, 0) AS n_results,
               last_finished
        FROM assets FULL JOIN results ON assets.asset_id = results.asset_id
        """)


RECONCILE_ASSETS_SQL = """
SELECT coalesce(a.asset_id, r.asset_id) AS asset_id, a.asset_id IS NOT NULL AS listed, category,
       count(r.task_id) AS n_results, max(finished_at) AS last_finished
FROM assets a FULL JOIN task_results r ON a.asset_id = r.asset_id
WHERE coalesce(a.asset_id, r.asset_id) IS NOT NULL
GROUP BY ALL
"""


def work_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up workload by run and step (level 0), by run (level 1) and overall (level 2).

    A distinct count inside the ``ROLLUP`` would shuffle every sum with every asset at each level.
    Instead, only the sums are rolled up, and distinct assets are counted separately per level.
    The final count also produces a grand total row when the table is empty.
    """
    return create_sandbox_with_tables(spark, sf_dir, "task_results").sql("""
        WITH per_step AS (
            SELECT run_id, step, count(*) AS n_rows, count_if(status = 'FAILURE') AS n_failed,
                   sum(duration_ms) AS total_ms
            FROM task_results
            GROUP BY run_id, step
        ),
        figures AS (
            SELECT CAST(grouping(run_id) + grouping(step) AS INT) AS total_level, run_id, step,
                   0 AS n_assets, sum(n_rows) AS n_rows, sum(n_failed) AS n_failed,
                   sum(total_ms) AS total_ms
            FROM per_step
            GROUP BY ROLLUP (run_id, step)
            UNION ALL
            SELECT 0, run_id, step, count(asset_id), 0, 0, NULL
            FROM (SELECT DISTINCT asset_id, run_id, step FROM task_results)
            GROUP BY run_id, step
            UNION ALL
            SELECT 1, run_id, NULL, count(asset_id), 0, 0, NULL
            FROM (SELECT DISTINCT asset_id, run_id FROM task_results)
            GROUP BY run_id
            UNION ALL
            SELECT 2, NULL, NULL, count(DISTINCT asset_id), 0, 0, NULL FROM task_results
        )
        SELECT total_level, run_id, step, sum(n_rows) AS n_rows, sum(n_failed) AS n_failed,
               sum(n_assets) AS n_assets, sum(total_ms) AS total_ms
        FROM figures
        GROUP BY total_level, run_id, step
        """)


WORK_ROLLUP_SQL = """
SELECT (grouping(run_id) + grouping(step))::INT AS total_level, run_id, step, count(*) AS n_rows,
       count(*) FILTER (status = 'FAILURE') AS n_failed, count(DISTINCT asset_id) AS n_assets,
       sum(duration_ms)::BIGINT AS total_ms
FROM task_results
GROUP BY ROLLUP (run_id, step)
"""


def slowest_attempts(
    spark: SparkSession, sf_dir: str, how_many: int = 100
) -> DataFrame:
    """Return the slowest attempts, ranked by duration.

    Filtering to the longest durations before deduplicating avoids shuffling the
    whole table.
    """
    return create_sandbox_with_tables(spark, sf_dir, "task_results").sql(
        """
        WITH highest AS (
            SELECT DISTINCT duration_ms FROM task_results ORDER BY duration_ms DESC LIMIT :how_many
        ),
        slowest AS (
            SELECT DISTINCT task_id, attempt, asset_id, step, duration_ms
            FROM task_results
            WHERE duration_ms >= (SELECT min(duration_ms) FROM highest)
            ORDER BY duration_ms DESC, task_id, attempt
            LIMIT :how_many
        )
        SELECT row_number() OVER (ORDER BY duration_ms DESC, task_id, attempt) AS place, *
        FROM slowest
        """,
        {"how_many": how_many},
    )


SLOWEST_ATTEMPTS_SQL = """
SELECT (row_number() OVER (ORDER BY duration_ms DESC, task_id, attempt))::INT AS place,
       task_id, attempt, asset_id, step, duration_ms
FROM (SELECT DISTINCT * FROM task_results WHERE duration_ms IS NOT NULL)
QUALIFY place <= 100
"""


def failed_against_succeeded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare failed and successful assets using set operations.

    Results are pre-aggregated by asset to avoid rescanning the table for each operand.
    ``more_failures`` is the equivalent of ``EXCEPT ALL``, computed from those counts.
    """
    lake = create_sandbox_with_tables(spark, sf_dir, "task_results")
    outcome_counts_df = lake.sql("""
        SELECT asset_id, count_if(status = 'FAILURE') AS failures,
               count_if(status = 'SUCCESS') AS successes
        FROM task_results
        GROUP BY asset_id
        """)
    return lake.sql(
        """
        WITH failed AS (SELECT asset_id FROM {outcomes} WHERE failures > 0),
        succeeded AS (SELECT asset_id FROM {outcomes} WHERE successes > 0)
        SELECT 'more_failures' AS operation, asset_id, failures - successes AS n_copies
        FROM {outcomes} WHERE failures > successes
        UNION ALL
        SELECT 'either', asset_id, 1 FROM (TABLE failed UNION TABLE succeeded)
        UNION ALL
        SELECT 'both', asset_id, 1 FROM (TABLE failed INTERSECT TABLE succeeded)
        UNION ALL
        SELECT 'only_failed', asset_id, 1 FROM (TABLE failed EXCEPT TABLE succeeded)
        """,
        outcomes=materialize(outcome_counts_df, "outcomes"),
    )


FAILED_AGAINST_SUCCEEDED_SQL = """
WITH f AS (SELECT asset_id FROM task_results WHERE status = 'FAILURE'),
     s AS (SELECT asset_id FROM task_results WHERE status = 'SUCCESS')
SELECT operation, asset_id, count(*) AS n_copies
FROM (SELECT 'either' AS operation, * FROM (FROM f UNION FROM s)
      UNION ALL SELECT 'both', * FROM (FROM f INTERSECT FROM s)
      UNION ALL SELECT 'only_failed', * FROM (FROM f EXCEPT FROM s)
      UNION ALL SELECT 'more_failures', * FROM (FROM f EXCEPT ALL FROM s))
GROUP BY ALL
"""


def heavy_failed_assets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return assets with a failed attempt and a face count above their category's mean.

    The null-safe join condition lets Spark split a skewed category (see ``operators.joins``).
    """
    return create_sandbox_with_tables(spark, sf_dir, "task_results", "assets").sql("""
        WITH measured AS (
            SELECT asset_id, category, face_count
            FROM assets
            WHERE category IS NOT NULL AND face_count > 0
        ),
        means AS (
            SELECT category, avg(face_count) AS category_mean FROM measured GROUP BY category
        )
        SELECT asset_id, measured.category, face_count, category_mean
        FROM measured JOIN means ON measured.category <=> means.category
        WHERE face_count > category_mean
          AND asset_id IN (SELECT DISTINCT asset_id FROM task_results WHERE status = 'FAILURE')
        """)


HEAVY_FAILED_ASSETS_SQL = """
SELECT * FROM (
    SELECT asset_id, category, face_count,
           avg(face_count) OVER (PARTITION BY category) AS category_mean
    FROM assets WHERE category IS NOT NULL AND face_count > 0
) a
WHERE face_count > category_mean
  AND EXISTS (FROM task_results r WHERE r.asset_id = a.asset_id AND status = 'FAILURE')
"""


def asset_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive string, date, JSON, array and numeric columns for each asset.

    The hash of ``props`` is appended as a sentinel so that JSON with trailing text is rejected.
    """
    return create_sandbox_with_tables(spark, sf_dir, "assets").sql("""
        WITH parsed AS (
            SELECT *, try_parse_json(concat('[', props, ',', xxhash64(props), ']')) AS sealed
            FROM assets
        )
        SELECT asset_id,
               lower(trim(title)) AS title_clean,
               length(title) AS title_length,
               trunc(created_date, 'MONTH') AS created_month,
               datediff(CAST(updated_at AS DATE), created_date) AS days_to_update,
               CASE WHEN try_variant_get(sealed, '$[1]', 'bigint') = xxhash64(props)
                     AND schema_of_variant(variant_get(sealed, '$[0].origin.tool')) = 'STRING'
                    THEN variant_get(sealed, '$[0].origin.tool', 'string')
               END AS tool,
               array_join(sort_array(array_distinct(tags)), ',') AS tag_list,
               bbox.x * bbox.y * bbox.z AS volume,
               CAST(price * 100 AS BIGINT) AS price_cents
        FROM parsed
        """)


# DuckDB lowercases each character independently, so apply the Unicode final sigma rule explicitly.
ASSET_DETAILS_SQL = r"""
SELECT asset_id,
       lower(regexp_replace(trim(title, ' '), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS title_clean,
       length(title)::INT AS title_length,
       date_trunc('month', created_date)::DATE AS created_month,
       (updated_at::DATE - created_date)::INT AS days_to_update,
       CASE WHEN json_type(TRY_CAST(props AS JSON), '$.origin.tool') = 'VARCHAR'
            THEN json_extract_string(TRY_CAST(props AS JSON), '$.origin.tool') END AS tool,
       CASE WHEN tags IS NOT NULL
            THEN coalesce(array_to_string(list_sort(list_distinct(tags)), ','), '') END AS tag_list,
       bbox.x * bbox.y * bbox.z AS volume, (price * 100)::BIGINT AS price_cents
FROM assets
"""
