"""Recurring updates to catalog tables. Each is safe to interrupt at any point and rerun."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnull, lit, struct, to_json, when

from lakeops.functions.names import quoted
from lakeops.operators.joins import Columns, column_list, join_null_safe, latest_per_key
from lakeops.scratch import materialize
from lakeops.session import clone_session
from lakeops.sources.lakehouse import Lakehouse, Name
from lakeops.sources.load_tables import LoadTable


def copy_if_exists(lake: Lakehouse, source: Name, target: Name) -> bool:
    """Overwrite ``target`` with ``source`` if the source exists; return whether it was copied."""
    return lake.table_exists(source) and lake.write_table(
        lake.read_table(source), target
    )


def deduplicate_table(lake: Lakehouse, table: Name) -> None:
    """Rewrite a table in place, removing duplicate rows."""
    lake.rewrite_table(table, lambda df: df.distinct())


def merge_into(
    lake: Lakehouse,
    source_df: DataFrame,
    table: Name,
    keys: Columns,
    order_by: Columns,
    action_column: str | None = None,
) -> None:
    """Upsert rows into a table that has one row per key.

    For each key, the source row with the highest ``order_by`` is used. It is inserted if the key is
    new, replaces the entire target row if it ranks higher, and is otherwise ignored. The table's
    ``action_column``, which ``source_df`` lacks, is then set to ``inserted`` or ``updated``.

    Changes are detected using only the target's key and ordering columns. If there are none, the
    write is skipped; if there are few, Spark broadcasts them and the target is never shuffled.
    For a partitioned table, only the partitions that gain or lose a row are rewritten.
    """
    staging_table = lake.resolve(table).with_suffix("__merging")
    _replace_partitions(lake, table, staging_table)
    keys, target_df = column_list(keys), lake.read_table(table)
    rank = struct(*column_list(order_by))
    target_ranks_df = target_df.select(*keys, rank.alias("_stored_rank"))
    is_new = isnull("_stored_rank")
    incoming_df = join_null_safe(
        latest_per_key(source_df, keys, order_by), target_ranks_df, keys, "left"
    )
    if action_column:
        action = when(is_new, "inserted").otherwise("updated")
        incoming_df = incoming_df.withColumn(action_column, action)
    upserts_df = incoming_df.filter(is_new | (rank > col("_stored_rank"))).drop(
        "_stored_rank"
    )
    upserts_df = materialize(upserts_df, "merge")
    if upserts_df.isEmpty():
        return

    def apply_upserts(df: DataFrame) -> DataFrame:
        unchanged_df = join_null_safe(df, upserts_df.select(*keys), keys, "left_anti")
        return unchanged_df.unionByName(upserts_df).to(target_df.schema)

    if partition_by := lake.partition_columns(table):
        replaced_df = join_null_safe(
            target_df, upserts_df.select(*keys), keys, "left_semi"
        )
        partition_label = _partition_label(partition_by)
        labels_df = (
            replaced_df.select(partition_label)
            .union(upserts_df.select(partition_label))
            .distinct()
        )
        affected_partitions = [label for (label,) in labels_df.collect()]
        merged_df = apply_upserts(
            target_df.filter(partition_label.isin(affected_partitions))
        )
        # Dynamic overwrite skips partitions with no rows, so emptying one needs a full rewrite.
        if merged_df.select(partition_label).distinct().count() == len(
            affected_partitions
        ):
            lake.write_table(merged_df, staging_table)
            _replace_partitions(lake, table, staging_table)
            return
    lake.rewrite_table(table, apply_upserts)


def _partition_label(columns: list[str]) -> Column:
    return to_json(array(*(col(quoted(name)).cast("string") for name in columns)))


def _replace_partitions(lake: Lakehouse, table: Name, staging_table: Name) -> None:
    """Overwrite partitions from ``staging_table``, if it exists, and drop it only on success."""
    if lake.table_exists(staging_table):
        target = lake.identifier(table)
        source = lake.identifier(staging_table)
        session = clone_session(
            lake.spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        )
        session.sql(f"INSERT OVERWRITE {target} SELECT * FROM {source}")
        lake.spark.catalog.refreshTable(target)
        lake.spark.sql(f"DROP TABLE {source}")


def load_increment(
    lake: Lakehouse, source_df: DataFrame, table: Name, watermark_column: str
) -> int:
    """Append the source rows whose ``watermark_column`` exceeds the current high watermark.

    Rows are tagged with the returned ``load_no``, which starts at 1. Each load's watermark is
    written to ``<table>__marks`` as the last step, so an interrupted load is retried under the same
    number without creating duplicates.
    """
    target = LoadTable(lake, table, "load_no int")
    target.prepare(source_df.schema)
    watermark_table = target.name.with_suffix("__marks")
    last_load_no, watermark = _get_high_watermark(lake, watermark_table)
    load_no = last_load_no + 1
    if watermark is not None:
        watermark_type = source_df.schema[watermark_column].dataType.simpleString()
        predicate = f"{quoted(watermark_column)} > CAST(:mark AS {watermark_type})"
        source_df = lake.sql(
            "SELECT * FROM {rows} WHERE " + predicate,
            {"mark": watermark},
            rows=source_df,
        )
    target.append(source_df, load_no=load_no)
    loaded_df = target.read().filter(col("load_no") == load_no)
    watermark_df = loaded_df.agg(
        F.max(watermark_column).alias("mark"), count("*").alias("n_rows")
    )
    lake.write_table(
        watermark_df.withColumn("load_no", lit(load_no)), watermark_table, mode="append"
    )
    return load_no


def _get_high_watermark(
    lake: Lakehouse, watermark_table: Name
) -> tuple[int, str | None]:
    if not lake.table_exists(watermark_table):
        return 0, None
    return tuple(
        lake.read_table(watermark_table)
        .agg(F.max("load_no"), F.max("mark").cast("string"))
        .first()
    )
