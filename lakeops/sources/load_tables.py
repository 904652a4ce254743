"""Incrementally loaded tables where each load is committed atomically and exactly once."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lakeops.errors import ColumnMismatch
from lakeops.functions.names import clean_name_str, quoted
from lakeops.operators.joins import Columns, column_list, latest_per_key
from lakeops.session import Schema, to_struct_type
from lakeops.sources.lakehouse import Lakehouse, Name

LOADS_PER_COMPACTION = 100

_SCHEMA_CHANGE_LOCK = threading.Lock()


class LoadTable:
    """A Parquet table with one partition per load, keyed by the integer columns in ``load_key``.

    Each load is written to its own directory before its partition is registered. This makes loads
    atomic and idempotent, and lets multiple jobs append to the same table concurrently. The table
    is external, so dropping a load deletes no files and never breaks a running query.
    """

    def __init__(
        self, lake: Lakehouse, name: Name, load_key: Schema = "load_no bigint"
    ) -> None:
        self.lake = lake
        self.name = lake.resolve(name)
        self._identifier = lake.identifier(name)
        self._load_key = to_struct_type(load_key)

    def prepare(self, schema: StructType) -> None:
        """Create the table if it does not exist, or add any columns it is missing."""
        schema = schema.toNullable()
        with _SCHEMA_CHANGE_LOCK:
            if self.lake.table_exists(self.name):
                self._widen(schema)
            else:
                self._create(schema)

    def append(self, rows: DataFrame, **load: int) -> None:
        """Write a load unless it already exists. Declare its columns with :meth:`prepare` first."""
        existing = self.lake.spark.sql(
            f"SHOW PARTITIONS {self._identifier} {self._partition(load)}"
        )
        if not existing.collect():
            folder = self.new_folder(**load)
            rows.write.parquet(folder)
            self.publish(folder, **load)

    def new_folder(self, **load: int) -> str:
        """Return a unique path for a load's files, invisible to readers until :meth:`publish`."""
        location = self.lake.describe(self.name)["location"]
        return "/".join([location, *self._values(load), uuid.uuid4().hex[:12]])

    def publish(self, folder: str, **load: int) -> None:
        """Register a Parquet directory as the load's partition, unless the load already exists."""
        ddl = f"ALTER TABLE {self._identifier} ADD IF NOT EXISTS {self._partition(load)} LOCATION ?"
        self.lake.spark.sql(ddl, [folder])

    def replace(self, rows: DataFrame, **load: int) -> None:
        """Atomically overwrite an existing load. ``rows`` can read from the load being replaced."""
        folder = self.new_folder(**load)
        rows.write.parquet(folder)
        ddl = f"ALTER TABLE {self._identifier} {self._partition(load)} SET LOCATION ?"
        self.lake.spark.sql(ddl, [folder])

    def fold_before(
        self, load_no: int, every: int | None = LOADS_PER_COMPACTION, **job: int
    ) -> None:
        """Compact a stream's earlier partitions and files. Call this at the start of each load.

        Compaction is tiered: each group of ``every`` loads is merged into one partition, as is each
        group of ``every`` merged partitions, and so on. Partition count and write amplification
        therefore grow logarithmically with the number of loads. The ``load_no`` of a compacted
        partition is the negated number of the last load it covers.

        The compacted partition is registered just before its inputs are dropped. A query that starts
        in between sees duplicates; if the job fails there, replaying the load completes compaction.
        """
        span = 1
        while every and every > 1 and load_no and load_no % (span * every) == 0:
            span *= every
        if span == 1:
            return
        target = 1 - load_no
        load_range = range(load_no - span, load_no)
        if inputs := [
            n for n in self.load_numbers(**job) if abs(n) in load_range and n != target
        ]:
            df = self.read().filter(col("load_no").isin(inputs))
            for column, value in job.items():
                df = df.filter(col(column) == value)
            self.append(
                df.drop(*self._load_key.names).hint("rebalance"), load_no=target, **job
            )
            self.drop(inputs, **job)

    def drop(self, load_numbers: Iterable[int], **job: int) -> None:
        """Drop the given loads' partitions. ``job`` supplies the remaining load key values."""
        if partitions := [self._partition({**job, "load_no": n}) for n in load_numbers]:
            self.lake.spark.sql(
                f"ALTER TABLE {self._identifier} DROP {', '.join(partitions)}"
            )

    def read(self) -> DataFrame:
        """Return the rows of all committed loads, including the load key columns."""
        return self.lake.read_table(self.name)

    def load_numbers(self, **job: int) -> list[int]:
        """Return the value of the last load key column for each partition matching ``job``."""
        job_spec = self._partition(job) if job else ""
        partitions = self.lake.spark.sql(
            f"SHOW PARTITIONS {self._identifier} {job_spec}"
        ).collect()
        return [int(partition.rpartition("=")[2]) for (partition,) in partitions]

    def _values(self, load: dict[str, int]) -> list[str]:
        return [
            f"{column}={load[column]:d}"
            for column in self._load_key.names
            if column in load
        ]

    def _partition(self, load: dict[str, int]) -> str:
        return f"PARTITION ({', '.join(self._values(load))})"

    def _create(self, schema: StructType) -> None:
        _, database = self.lake.create_schema(self.name.schema, self.name.catalog)
        folder = f"{clean_name_str(self.name.table)[:80]}-{uuid.uuid4().hex[:12]}"
        self.lake.spark.sql(
            f"CREATE TABLE {self._identifier} ({schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({self._load_key.toDDL()}) LOCATION ?",
            [f"{self.lake.database_folder(database)}/{folder}"],
        )

    def _widen(self, schema: StructType) -> None:
        if (
            self.lake.describe(self.name).get("partition_columns")
            != self._load_key.names
        ):
            raise ColumnMismatch(
                f"table {self.name} is not partitioned by {self._load_key.names}"
            )
        table_types = {
            field.name.lower(): field.dataType for field in self.read().schema
        }
        conflicts = [
            f.name
            for f in schema
            if table_types.get(f.name.lower(), f.dataType) != f.dataType
        ]
        if conflicts:
            raise ColumnMismatch(f"table {self.name} has other types for {conflicts}")
        new_cols = StructType(
            [field for field in schema if field.name.lower() not in table_types]
        )
        if new_cols.fields:
            self.lake.spark.sql(
                f"ALTER TABLE {self._identifier} ADD COLUMNS ({new_cols.toDDL()})"
            )


class UpsertTable:
    """A merge-on-read table with one row per key, for frequent upserts such as from a stream.

    To avoid rewriting the whole Parquet table, each load appends its rows to the change log
    ``<name>__changes``, and ``name`` is a view that selects the row with the highest ``order_by``
    per key. Once there are more than ``compact_every`` loads, the newer ones are deduplicated and
    compacted into one. An older load that is larger than all newer loads combined is skipped, which
    keeps write amplification logarithmic. Loads are sorted by key so that a filter on the first key
    column can skip most of their files.
    """

    def __init__(
        self,
        lake: Lakehouse,
        name: Name,
        keys: Columns,
        order_by: Columns,
        compact_every: int = 50,
    ) -> None:
        self.lake = lake
        self.name = lake.resolve(name)
        self._keys = column_list(keys)
        self._order_by = column_list(order_by)
        self._compact_every = compact_every
        self._changes = LoadTable(lake, self.name.with_suffix("__changes"))

    def prepare(self, schema: StructType) -> None:
        """Create or update the change log and its view. ``order_by`` may include ``load_no``."""
        self._changes.prepare(schema)
        self.lake.spark.sql(f"""
            CREATE OR REPLACE VIEW {self.lake.identifier(self.name)} AS
            SELECT {", ".join(map(quoted, schema.names))}
            FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY {", ".join(map(quoted, self._keys))}
                    ORDER BY {", ".join(f"{quoted(name)} DESC" for name in self._order_by)}
                ) AS _recency
                FROM {self.lake.identifier(self._changes.name)}
            )
            WHERE _recency = 1
            """)

    def upsert(self, rows: DataFrame, load_no: int) -> None:
        """Upsert one load. Older rows never supersede newer ones, so replays are safe."""
        self._changes.append(rows.sortWithinPartitions(*self._keys), load_no=load_no)
        if len(self._changes.load_numbers()) > self._compact_every:
            self._compact()

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.lake.read_table(self.name)

    def _compact(self) -> None:
        """Compact the change log. A crash can leave duplicates in the log, but not in the view."""
        changes_df = self._changes.read()
        loads, counts = zip(
            *sorted(changes_df.groupBy("load_no").count().collect()), (None, 0)
        )
        cutoff = 0
        while cutoff < self._compact_every - 1 and counts[cutoff] > sum(
            counts[cutoff + 1 :]
        ):
            cutoff += 1
        if to_compact := loads[cutoff:-1]:
            recent_df = changes_df.filter(col("load_no") >= to_compact[0])
            latest_df = latest_per_key(recent_df, self._keys, self._order_by).drop(
                "load_no"
            )
            self._changes.replace(
                latest_df.orderBy(*self._keys), load_no=to_compact[-1]
            )
        self._changes.drop(
            set(self._changes.load_numbers()) - {*loads[:cutoff], *to_compact[-1:]}
        )
