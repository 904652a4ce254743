"""Filter rows by set membership, using literal lists or a DataFrame column."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakeops.operators.sets import in_set
from lakeops.sources.datasets import load

# Named asset filters: list name -> (column to filter on, values to match).
ASSET_LISTS = {
    "categories": (
        "category",
        [None, "children's toys", '12" figures', "tiles\\floors", "décor"],
    ),
    "dates": ("created_date", [date(2024, 1, 1), date(2024, 2, 29), date(2024, 2, 29)]),
    "prices": ("price", [Decimal("0.00"), Decimal("9.99")]),
    "nothing": ("category", []),
}


def results_of_parents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return task results for assets that are the parent of another asset."""
    parent_ids_df = load(spark, sf_dir, "assets").select("parent_id")
    results_df = load(spark, sf_dir, "task_results")
    return in_set(results_df, "asset_id", parent_ids_df).select(
        "task_id", "attempt", "asset_id", "step", "status"
    )


RESULTS_OF_PARENTS_SQL = """
SELECT task_id, attempt, asset_id, step, status
FROM task_results WHERE asset_id IN (SELECT parent_id FROM assets)
"""


def assets_in_lists(
    spark: SparkSession,
    sf_dir: str,
    lists: Mapping[str, tuple[str, Iterable]] = ASSET_LISTS,
) -> DataFrame:
    """Return the assets matching each value list, labeled with the list name."""
    assets_df = load(spark, sf_dir, "assets").select(
        "asset_id", "category", "created_date", "price"
    )
    filtered_dfs = (
        in_set(assets_df, column, values).select(lit(name).alias("list_name"), "*")
        for name, (column, values) in lists.items()
    )
    return reduce(DataFrame.union, filtered_dfs)


ASSETS_IN_LISTS_SQL = r"""
WITH a AS (SELECT asset_id, category, created_date, price FROM assets)
SELECT 'categories' AS list_name, * FROM a
WHERE category IN ('children''s toys', '12" figures', 'tiles\floors', 'décor')
UNION ALL SELECT 'dates', * FROM a WHERE created_date IN (DATE '2024-01-01', DATE '2024-02-29')
UNION ALL SELECT 'prices', * FROM a WHERE price IN (0.00, 9.99)
"""
