"""Stream files from a landing folder and validate their records."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.errors import PySparkTypeError
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from lakeops.errors import InvalidJobConfig, UnsafeKey
from lakeops.functions.csv_text import csv_fields
from lakeops.functions.keys import FORMAT_SUFFIXES, data_format, is_hidden, uri_to_key
from lakeops.operators.records import parse_csv_fields, parse_json_lines
from lakeops.session import (
    bind_to_session,
    parallelism,
    clone_session,
    set_default_conf,
)
from lakeops.sources import columnar, text_records
from lakeops.sources.files import WITHOUT_CHECKSUM_FILES
from lakeops.sources.object_store import ObjectStore

# Formats that are validated per file rather than per line.
COLUMNAR_FORMATS = ("parquet", "orc")

# Columns added during ingestion. A declared schema must not use these names.
RESERVED_COLUMNS = (
    "file_key",
    "job_id",
    "start_no",
    "load_no",
    "rescued",
    "raw_line",
    "reason",
)

# By default Spark ignores files a week older than the newest one. Track files by key, not by age.
_MAX_FILE_AGE = "100000d"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Spark's defaults are tuned for large files: it would launch a task for every few small files, list
# up to 32 directories on the driver, and cache listings that a stream never reuses.
_SMALL_FILES_CONF = {
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4",
    "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
}

# JSON, CSV and text files up to this size are read directly in their scan task.
SMALL_FILE_BYTES = 8 << 20

# Scan tasks also write the output files, so scale their number with batch size, not core count.
_PARTITION_PACKING_CONF = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.minPartitionNum": "1",
}

# Opening a file is much cheaper on a mounted disk than in a remote store, so pack more per task.
_LOW_OPEN_COST_CONF = {"spark.sql.files.openCostInBytes": "2k"}

# Schema required by the binaryFile streaming source. Content is never selected, so it is not read.
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class LandingFolder:
    """An object store folder that is scanned recursively for data files of one format.

    ``columns`` is the declared schema, and ``progress`` is the stream's checkpoint location.
    """

    store: ObjectStore
    folder: str
    file_format: str
    columns: StructType
    progress: str

    def stream(self, max_files_per_trigger: int, rebalance: bool = False) -> DataFrame:
        """Stream the unvalidated lines, CSV records or rows of new files, with ``file_key``.

        The scan packs small files into partitions by size, so their lines need no shuffle. With
        ``rebalance``, lines from larger files are redistributed into evenly sized partitions.
        """
        conflicts = [
            name for name in self.columns.names if name.lower() in RESERVED_COLUMNS
        ]
        if conflicts:
            raise InvalidJobConfig(f"the column names {conflicts} are reserved")
        reader = self._reader(max_files_per_trigger)
        if self.file_format in COLUMNAR_FORMATS:
            lenient_reader = reader.schema(self.columns).option(
                "ignoreCorruptFiles", True
            )
            return self._load(lenient_reader, self.file_format)
        files_df = self._load(reader.schema(_BINARY_FILE_SCHEMA), "binaryFile")
        # Filtering on size metadata prunes files before any task starts, so none is scanned twice.
        file_size = col("_metadata.file_size").alias("length")
        files_df = bind_to_session(
            self.store.spark, files_df.select("file_key", file_size)
        )
        is_small = col("length") <= SMALL_FILE_BYTES
        small_file_lines_df = self._lines(files_df.where(is_small), spread=False)
        large_file_lines_df = self._lines(files_df.where(~is_small), spread=True)
        return small_file_lines_df.union(
            large_file_lines_df.hint("rebalance") if rebalance else large_file_lines_df
        )

    def check(self, raw_df: DataFrame) -> DataFrame:
        """Parse rows from :meth:`stream` into ``columns``, or into ``log_line`` for text files.

        ``reason`` and ``raw_line`` are set for invalid records and null for valid ones.
        """
        if self.file_format == "json":
            records_df = parse_json_lines(raw_df, self.columns)
            raw_line = col("raw_line")
        elif self.file_format == "csv":
            raw_line = col("raw_line")
            fields_df = raw_df.withColumn("_fields", csv_fields(raw_line))
            records_df = parse_csv_fields(fields_df, self.columns)
        else:
            raw_line = lit(None).cast("string")
            records_df = raw_df.withColumn("reason", raw_line)
        return records_df.withColumn(
            "raw_line", when(isnotnull("reason"), raw_line)
        ).drop("_fields")

    def files_taken(self, batch_id: int) -> DataFrame:
        """Return the ``file_key`` of each file in a micro-batch, read from the checkpoint.

        The keys cannot be derived from the batch's rows, because a file may produce no rows.
        """
        file_log_df = self._file_log(
            f"{self.progress}/sources/0/{batch_id}{{,.compact}}"
        )
        return file_log_df.where(col("load_no") == batch_id).select("file_key")

    def backlog(self, batch_id: int) -> DataFrame:
        """List the landed data files that are not in any batch up to and including ``batch_id``."""
        processed_df = self._file_log(f"{self.progress}/sources/0").where(
            col("load_no") <= batch_id
        )
        landed_df = self.store.list(self.folder).withColumnRenamed(
            "object_key", "file_key"
        )
        data_files_df = landed_df.where(
            data_format(col("file_key")) == self.file_format
        )
        return data_files_df.join(processed_df, "file_key", "left_anti")

    def unreadable(self, files_df: DataFrame, records_df: DataFrame) -> DataFrame:
        """Return the ``file_key`` and rows read (``n_rows``) of each columnar file not fully read.

        Spark silently skips the corrupt part of a file, so each file's row count in ``records_df``
        is compared with its footer. Spark also skips data on transient storage errors, so a file
        with missing rows is re-read and reported only if it is corrupt or has incompatible types.
        Otherwise the batch fails and is retried.
        """
        file_tree = self.store.files
        file_format = self.file_format
        declared_types = {
            field.name: field.dataType.simpleString() for field in self.columns
        }

        def is_unreadable(key: str, n_rows: int) -> tuple:
            if columnar.read_footer_row_count(file_tree, key, file_format) == n_rows:
                return (False,)
            try:
                for batch in columnar.read_record_batches(
                    file_tree, key, file_format, list(declared_types)
                ):
                    file_schema = from_arrow_schema(
                        batch.schema, prefer_timestamp_ntz=True
                    )
                    if not all(
                        _is_compatible_type(declared_types[f.name], f, file_format)
                        for f in file_schema
                    ):
                        return (True,)
            except (columnar.CorruptFileError, PySparkTypeError):
                return (True,)
            raise OSError(
                f"{key} is sound, but only {n_rows} of its rows could be read"
            )

        row_counts_df = files_df.join(
            records_df.groupBy("file_key").count(), "file_key", "left"
        )
        row_counts_df = row_counts_df.fillna(0).toDF("file_key", "n_rows")
        checked_df = self.store.call(
            row_counts_df, is_unreadable, row_counts_df.columns, "unreadable boolean"
        )
        return checked_df.where("unreadable").drop("unreadable")

    def _lines(self, files_df: DataFrame, spread: bool) -> DataFrame:
        if self.file_format == "json":
            return text_records.text_lines(
                self.store, files_df, trim_file=True, spread=spread
            )
        if self.file_format == "csv":
            return text_records.csv_records(self.store, files_df, spread=spread)
        lines_df = text_records.text_lines(self.store, files_df, spread=spread)
        return lines_df.toDF("file_key", "log_line")

    def _reader(self, max_files_per_trigger: int) -> DataStreamReader:
        spark = self.store.spark
        # By default, Spark launches one task per file in a batch just to get its size.
        set_default_conf(spark, _LISTING_PARALLELISM_KEY, parallelism(spark))
        conf = {
            key: spark.conf.get(key, value) for key, value in _SMALL_FILES_CONF.items()
        }
        if self.file_format in COLUMNAR_FORMATS:
            conf |= columnar.CASE_SENSITIVE_CONF
        else:
            conf |= _PARTITION_PACKING_CONF
            if self.store.files.scheme == "file":
                conf |= _LOW_OPEN_COST_CONF
        return clone_session(spark, conf).readStream.options(
            recursiveFileLookup=True,
            pathGlobFilter="*" + FORMAT_SUFFIXES[self.file_format],
            maxFileAge=_MAX_FILE_AGE,
            maxFilesPerTrigger=max_files_per_trigger,
            lineSep="\n",
            **WITHOUT_CHECKSUM_FILES,
        )

    def _load(self, reader: DataStreamReader, source_format: str) -> DataFrame:
        df = reader.format(source_format).load(self._watched_path())
        return self._with_key(df, col("_metadata.file_path"))

    def _watched_path(self) -> str:
        """Return the folder's Spark path, creating it since a job may start before any file lands."""
        file_tree = self.store.files
        try:
            if not file_tree.is_folder(self.folder):
                file_tree.create_folder(self.folder)
        except (UnsafeKey, FileExistsError, NotADirectoryError) as error:
            raise InvalidJobConfig(
                f"{self.folder!r} cannot be a folder of the landing store"
            ) from error
        return file_tree.pattern(self.folder.removesuffix("/"))

    def _file_log(self, path: str) -> DataFrame:
        file_log_df = self.store.spark.read.schema("path string, batchId bigint").json(
            path
        )
        return self._with_key(file_log_df, col("path")).withColumnRenamed(
            "batchId", "load_no"
        )

    def _with_key(self, df: DataFrame, uri: Column) -> DataFrame:
        keyed_df = df.withColumn("file_key", uri_to_key(uri, self.store.files.path))
        return keyed_df.where(~is_hidden(col("file_key")))


def _is_compatible_type(
    declared_type: str, stored_field: StructField, file_format: str
) -> bool:
    """Return whether Spark can read a stored column as the declared type, allowing numeric widening."""
    stored_type = stored_field.dataType.simpleString()
    if file_format == "orc":
        # Spark stores timestamp_ntz as bigint in ORC.
        declared_type, stored_type = (
            re.sub(r"timestamp\w*", "bigint", dtype)
            for dtype in (declared_type, stored_type)
        )
    can_widen = stored_type in ("tinyint", "smallint", "int") and declared_type in (
        "int",
        "bigint",
        "double",
    )
    is_same_type = stored_type.replace("_ntz", "") == declared_type.replace("_ntz", "")
    return (
        is_same_type or can_widen or (stored_type, declared_type) == ("float", "double")
    )
