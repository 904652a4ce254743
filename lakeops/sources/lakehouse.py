"""Run SQL and manage catalog tables, resolving names against a default catalog and schema."""

from __future__ import annotations

import hashlib
import json
import os
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from lakeops.errors import (
    ColumnMismatch,
    InvalidWriteMode,
    TableAlreadyExists,
    TableNotFound,
)
from lakeops.functions.keys import escape_wildcards
from lakeops.functions.names import (
    DEFAULT_CATALOG,
    DEFAULT_SCHEMA,
    TableName,
    clean_name_str,
    quoted,
)
from lakeops.operators.batches import Batch, check_batch_size, process_batches
from lakeops.scratch import new_folder, get_scratch_dir
from lakeops.session import Schema, to_spark_df, to_struct_type, create_literal_df
from lakeops.sources.sql_names import NameReference, find_name_references

Name = str | TableName
Parameters = Mapping[str, Any] | Sequence[Any] | None

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")

_SESSION_CATALOG = "spark_catalog"
_MAX_METASTORE_NAME_LENGTH = 128
_SWAP_STARTED_KEY = "lakeops.swap.begun"

# Built-in Spark namespaces and file formats, which can appear in place of a schema name in SQL.
_RESERVED_SCHEMA_NAMES = {
    "global_temp",
    "session",
    "binaryfile",
    "csv",
    "json",
    "orc",
    "parquet",
    "text",
}

# Guards the session-wide current schema and the non-atomic drop and rename of a table swap.
_CATALOG_LOCK = threading.RLock()


class Lakehouse:
    """Entry point for running SQL and managing tables.

    Catalog names are logical. A catalog configured in the session is used directly. Otherwise,
    schemas in ``main`` map to session catalog databases of the same name, and schema ``s`` in any
    other catalog ``c`` maps to the session catalog database ``c__s``.

    New schemas and streaming checkpoints are stored under ``root``, which defaults to the
    session's warehouse directory. ``prefix`` is prepended to every database name so that multiple
    environments can share a metastore.
    """

    def __init__(
        self,
        spark: SparkSession,
        catalog: str = DEFAULT_CATALOG,
        schema: str = DEFAULT_SCHEMA,
        *,
        root: str | None = None,
        prefix: str = "",
    ) -> None:
        self.spark = spark
        self.catalog = catalog
        self.schema = schema
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
        self.prefix = prefix
        if escape_wildcards(self.root) != self.root:
            raise ValueError(f"Spark's catalog would read {self.root} as a pattern")

    @classmethod
    def sandbox(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty, isolated lakehouse in the shared scratch directory."""
        prefix = f"{_sandbox_prefix(spark)}{uuid.uuid4().hex[:8]}_"
        return cls(spark, root=new_folder(spark, "lake"), prefix=prefix)

    @staticmethod
    def drop_sandboxes(spark: SparkSession) -> None:
        """Drop all sandbox schemas created by this application, including their tables."""
        show_sql = (
            f"SHOW SCHEMAS IN {_SESSION_CATALOG} LIKE '{_sandbox_prefix(spark)}*'"
        )
        for (database,) in spark.sql(show_sql).collect():
            spark.sql(f"DROP SCHEMA {quoted(_SESSION_CATALOG, database)} CASCADE")

    def database_folder(self, database: str) -> str:
        """Return the storage location of a database created by :meth:`create_schema`."""
        return f"{self.root}/{database}.db"

    def state_folder(self, name: str) -> str:
        """Return a persistent location for a job's state, separate from table data."""
        return f"{self.root}/{self.prefix}job.state/{name}"

    def resolve(
        self, name: Name, schema: str | None = None, catalog: str | None = None
    ) -> TableName:
        """Fully qualify a table name. Precedence: explicit arguments, ``name``, then defaults."""
        if isinstance(name, str):
            name = TableName.parse(name, self.catalog, self.schema)
        return TableName(catalog or name.catalog, schema or name.schema, name.table)

    def identifier(self, name: Name) -> str:
        """Return the table's quoted physical name, for binding to ``IDENTIFIER(:name)`` in SQL."""
        name = self.resolve(name)
        return quoted(*self._namespace(name), _to_metastore_name(name.table))

    def sql(
        self, text: str, parameters: Parameters = None, **dataframes: DataFrame
    ) -> DataFrame:
        """Run one SQL statement, resolving ``t``, ``s.t`` and ``c.s.t`` as logical table names.

        ``parameters`` is a list for ``?`` markers or a mapping for ``:name`` markers. Values are
        bound, never interpolated into the SQL. ``{name}`` refers to the DataFrame passed as that
        keyword argument. Queries are lazy; commands run eagerly.
        """
        for reference in find_name_references(self.spark, text):
            if physical_name := self._session_name(reference):
                text = text[: reference.start] + physical_name + text[reference.end :]
        with self._in_default_schema():
            return self.spark.sql(text, _prepare_parameters(parameters), **dataframes)

    def process_query(
        self,
        text: str,
        batch_size: int,
        batch_fn: Callable[[int, Batch], Batch],
        columns: Schema,
        parameters: Parameters = None,
        *,
        as_arrow: bool = False,
    ) -> DataFrame:
        """Apply ``batch_fn(batch_id, rows)`` to query results, batched in ``ORDER BY`` order.

        It runs on the executors, with ``columns`` as its output schema; see :func:`process_batches`.
        """
        check_batch_size(batch_size)
        ordered_df = self.sql(text, parameters)
        return process_batches(
            ordered_df, batch_fn, columns, batch_size, as_arrow=as_arrow
        )

    def run_script(
        self,
        statements: Iterable[str],
        parameters: Mapping[str, Any] | None = None,
        temporary: Iterable[str] = (),
    ) -> None:
        """Run statements sequentially, without a transaction, stopping at the first failure.

        The views listed in ``temporary`` are dropped afterwards, even on failure.
        """
        try:
            for statement in statements:
                self.sql(statement, parameters)
        finally:
            with self._in_default_schema():
                for view in temporary:
                    self.spark.catalog.dropTempView(view)

    def create_schema(
        self, schema: str | None = None, catalog: str | None = None
    ) -> tuple[str, str]:
        """Create a schema if it does not exist and return its physical catalog and database."""
        namespace = self._namespace(self.resolve("", schema, catalog))
        if not self.spark.catalog.databaseExists(quoted(*namespace)):
            create_sql = f"CREATE SCHEMA IF NOT EXISTS {quoted(*namespace)}"
            if namespace[0] == _SESSION_CATALOG:
                self.spark.sql(
                    f"{create_sql} LOCATION ?", [self.database_folder(namespace[1])]
                )
            else:
                self.spark.sql(create_sql)
        return namespace

    def list_tables(
        self, schema: str | None = None, catalog: str | None = None
    ) -> DataFrame:
        """List a schema's tables and views as ``table_catalog, table_schema, table_name``."""
        name = self.resolve("", schema, catalog)
        return self._show_tables(name, "*").select(
            lit(name.catalog).alias("table_catalog"),
            lit(name.schema).alias("table_schema"),
            col("tableName").alias("table_name"),
        )

    def list_catalog(self, catalog: str | None = None) -> DataFrame:
        """Combine :meth:`list_tables` for all schemas in a catalog, for use by ``tables_exist``."""
        catalog = catalog or self.catalog
        physical_catalog, placeholder_db = self._namespace(TableName(catalog, "s", ""))
        db_prefix = placeholder_db.removesuffix("s")
        databases = self.spark.sql(
            f"SHOW SCHEMAS IN {quoted(physical_catalog)}"
        ).collect()
        schemas = [
            db.removeprefix(db_prefix)
            for (db,) in databases
            if db.startswith(db_prefix)
        ]
        if physical_catalog == _SESSION_CATALOG:
            schemas = [schema for schema in schemas if "__" not in schema]
        tables = [
            row
            for schema in schemas
            for row in self.list_tables(schema, catalog).collect()
        ]
        columns = "table_catalog string, table_schema string, table_name string"
        return create_literal_df(self.spark, tables, columns)

    def table_exists(
        self, name: Name, schema: str | None = None, catalog: str | None = None
    ) -> bool:
        """Return whether the table or view exists in the catalog, ignoring temporary views."""
        name = self.resolve(name, schema, catalog)
        with _CATALOG_LOCK:
            return self.spark.catalog.tableExists(
                self.identifier(name)
            ) or self._recover(name)

    def read_table(
        self, name: Name, schema: str | None = None, catalog: str | None = None
    ) -> DataFrame:
        """Return the full table as a lazily evaluated DataFrame."""
        name = self.resolve(name, schema, catalog)
        if not self.table_exists(name):
            raise TableNotFound(f"there is no table {name}")
        return self.spark.table(self.identifier(name))

    def write_table(
        self,
        data: Any,
        name: Name,
        schema: str | None = None,
        catalog: str | None = None,
        mode: str = "overwrite",
        *,
        columns: Schema | None = None,
        partition_by: Sequence[str] | None = None,
    ) -> bool:
        """Write Spark, pandas or Arrow data to a table; return False if skipped by ``ignore``.

        ``overwrite`` keeps the old table until the new data is fully written, so ``data`` can read
        from the table it replaces. Unless ``partition_by`` is given, it also preserves the existing
        partition columns that are present in ``data``. ``append`` matches columns by name and
        rejects incompatible schemas. ``columns`` specifies types that cannot be inferred.
        """
        mode = mode.lower()
        if mode not in SAVE_MODES:
            raise InvalidWriteMode(f"{mode!r} is none of {', '.join(SAVE_MODES)}")
        name = self.resolve(name, schema, catalog)
        df = to_spark_df(self.spark, data, columns)
        if not self.table_exists(name):
            self._create(df, name, partition_by or ())
        elif mode == "overwrite":
            if partition_by is None:
                df_columns = {column.lower() for column in df.columns}
                partition_by = [
                    c for c in self.partition_columns(name) if c.lower() in df_columns
                ]
            self._replace(df, name, partition_by)
        elif mode == "append":
            self._append(df, name)
        elif mode == "ignore":
            return False
        else:
            raise TableAlreadyExists(f"table {name} exists already")
        return True

    def rewrite_table(
        self, name: Name, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to a table and overwrite it, preserving its partitioning."""
        self.write_table(transform(self.read_table(name)), name)

    def partition_columns(self, name: Name) -> list[str]:
        """Return the table's partition columns."""
        return self.describe(name).get("partition_columns", [])

    def describe(self, name: Name) -> dict[str, Any]:
        """Return the table's catalog metadata, such as ``location`` and ``partition_columns``."""
        metadata_df = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.identifier(name)} AS JSON"
        )
        return json.loads(metadata_df.first()[0])

    def attach_table(
        self,
        name: Name,
        path: str,
        columns: Schema,
        file_format: str = "parquet",
        **options: str,
    ) -> None:
        """Register existing files as an external table without copying them."""
        name = self.resolve(name)
        self.create_schema(name.schema, name.catalog)
        # The catalog would resolve a relative path against the schema's location.
        location = path if ":" in path.split("/")[0] else os.path.abspath(path)
        self.spark.catalog.createTable(
            self.identifier(name),
            location,
            file_format,
            to_struct_type(columns),
            **options,
        )

    def _namespace(self, name: TableName) -> tuple[str, str]:
        if name.catalog != _SESSION_CATALOG and self._is_configured(name.catalog):
            return name.catalog, _to_metastore_name(self.prefix + name.schema)
        is_default_catalog = name.catalog.lower() in (DEFAULT_CATALOG, _SESSION_CATALOG)
        database = (
            name.schema if is_default_catalog else f"{name.catalog}__{name.schema}"
        )
        return _SESSION_CATALOG, _to_metastore_name(self.prefix + database)

    def _session_name(self, reference: NameReference) -> str | None:
        """Return the physical name for a SQL reference, or None to leave it unchanged."""
        parts = reference.pieces + [""] * reference.is_schema
        if len(parts) > 3:
            return None
        name = TableName(*[self.catalog, self.schema][: 3 - len(parts)], *parts)
        if len(parts) == 1:
            needs_sanitizing = _to_metastore_name(name.table) != name.table.lower()
            return (
                self.identifier(name)
                if needs_sanitizing and self.table_exists(name)
                else None
            )
        has_prefix = self.prefix and name.schema.lower().startswith(self.prefix.lower())
        if has_prefix or (
            name.schema.lower() in _RESERVED_SCHEMA_NAMES
            and not self.table_exists(name)
        ):
            return None
        return (
            quoted(*self._namespace(name))
            if reference.is_schema
            else self.identifier(name)
        )

    def _is_configured(self, catalog: str) -> bool:
        return self.spark.conf.get(f"spark.sql.catalog.{catalog}", None) is not None

    @contextmanager
    def _in_default_schema(self) -> Iterator[None]:
        spark_catalog = self.spark.catalog
        with _CATALOG_LOCK:
            previous_namespace = (
                spark_catalog.currentCatalog(),
                spark_catalog.currentDatabase(),
            )
            try:
                self._use(*self.create_schema())
                yield
            finally:
                self._use(*previous_namespace)

    def _use(self, catalog: str, database: str) -> None:
        self.spark.catalog.setCurrentCatalog(catalog)
        if database:
            self.spark.catalog.setCurrentDatabase(database)

    def _show_tables(self, name: TableName, pattern: str) -> DataFrame:
        database = quoted(*self._namespace(name))
        if not self.spark.catalog.databaseExists(database):
            return self.spark.sql("SELECT '' AS tableName WHERE false")
        tables_df = self.spark.sql(f"SHOW TABLES IN {database} LIKE ?", [pattern])
        return tables_df.where("NOT isTemporary").select("tableName")

    def _create(
        self, df: DataFrame, name: TableName, partition_by: Sequence[str]
    ) -> None:
        self.create_schema(name.schema, name.catalog)
        df.write.saveAsTable(
            self.identifier(name), partitionBy=list(partition_by) or None
        )

    def _append(self, df: DataFrame, name: TableName) -> None:
        table_columns = self.read_table(name).columns
        if sorted(map(str.lower, df.columns)) != sorted(map(str.lower, table_columns)):
            raise ColumnMismatch(
                f"table {name} has the columns {table_columns}, not {df.columns}"
            )
        insert_sql = (
            f"INSERT INTO {self.identifier(name)} BY NAME SELECT * FROM {{rows}}"
        )
        df.sparkSession.sql(insert_sql, rows=df)
        self.spark.catalog.refreshTable(self.identifier(name))

    def _replace(
        self, df: DataFrame, name: TableName, partition_by: Sequence[str]
    ) -> None:
        """Write a staging table, then swap it in for the target.

        The staging table appears in the catalog only once fully written, so after a crash either
        the old table still exists or :meth:`_recover` finds the new one. The swap marker is set just
        before the old table is dropped, so recovery does not restore a deliberately dropped table.
        """
        for stale_table in self._staged_versions(name):
            self.spark.sql(f"DROP TABLE {self.identifier(stale_table)}")
        staging_table = name._replace(
            table=_staging_prefix(name) + uuid.uuid4().hex[:8]
        )
        self._create(df, staging_table, partition_by)
        with _CATALOG_LOCK:
            marker_clause = f"SET TBLPROPERTIES ('{_SWAP_STARTED_KEY}' = 'true')"
            self.spark.sql(
                f"ALTER TABLE {self.identifier(staging_table)} {marker_clause}"
            )
            self.spark.sql(f"DROP TABLE {self.identifier(name)}")
            self._rename(staging_table, name)

    def _recover(self, name: TableName) -> bool:
        """Complete a swap interrupted between dropping the old table and renaming the new one."""
        for staging_table in self._staged_versions(name):
            if _SWAP_STARTED_KEY in self.describe(staging_table).get(
                "table_properties", {}
            ):
                self._rename(staging_table, name)
                return True
        return False

    def _staged_versions(self, name: TableName) -> list[TableName]:
        tables_df = self._show_tables(name, _staging_prefix(name) + "*")
        return [name._replace(table=row.tableName) for row in tables_df.collect()]

    def _rename(self, old_name: TableName, new_name: TableName) -> None:
        target = quoted(
            self._namespace(new_name)[1], _to_metastore_name(new_name.table)
        )
        self.spark.sql(f"ALTER TABLE {self.identifier(old_name)} RENAME TO {target}")
        if self.partition_columns(new_name):
            # Spark's in-memory catalog moves the files but does not update partition locations.
            self.spark.sql(f"REPAIR TABLE {self.identifier(new_name)} SYNC PARTITIONS")


def _sandbox_prefix(spark: SparkSession) -> str:
    return (
        f"sandbox_{hashlib.sha256(get_scratch_dir(spark).encode()).hexdigest()[:12]}_"
    )


def _staging_prefix(name: TableName) -> str:
    return f"staged_{hashlib.sha256(_to_metastore_name(name.table).encode()).hexdigest()[:16]}_"


def _to_metastore_name(name: str) -> str:
    """Lowercase a name, sanitizing it and adding a stable hash if the metastore would reject it.

    API calls and SQL text use the same mapping, so both resolve to the same table.
    """
    if re.fullmatch("[A-Za-z0-9_]+", name) and len(name) <= _MAX_METASTORE_NAME_LENGTH:
        return name.lower()
    return f"{clean_name_str(name)[:80]}_{hashlib.sha256(name.encode()).hexdigest()[:12]}".lower()


def _prepare_parameters(parameters: Parameters) -> dict[str, Any] | list[Any] | None:
    if not parameters:
        return None
    if isinstance(parameters, Mapping):
        return {name: _to_literal(value) for name, value in parameters.items()}
    return [_to_literal(value) for value in parameters]


def _to_literal(value: Any) -> Any:
    """Bind naive datetimes as ``TIMESTAMP_NTZ`` so Spark does not apply the local time zone."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")
    return value
