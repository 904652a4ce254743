"""Parse raw JSON and CSV text into typed rows.

No record is silently dropped or partially parsed. Each keeps its text in ``raw_line`` and gets a
rejection ``reason`` (null if valid), so the caller can load valid records and quarantine the rest.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    exists,
    explode,
    from_json,
    get,
    isnull,
    json_object_keys,
    lit,
    lower,
    posexplode,
    schema_of_variant,
    split,
    trim,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StructType,
    VariantType,
)

from lakeops.functions.csv_text import csv_fields, csv_header, csv_records
from lakeops.functions.json_text import (
    has_value,
    is_json,
    json_fields,
    json_type,
    json_value,
    drop_json_fields,
    skip_leading_fields,
)
from lakeops.functions.names import clean_name, quoted
from lakeops.functions.values import parse_value
from lakeops.session import Schema, to_struct_type

MALFORMED = "malformed"
WRONG_TYPE = "wrong_type"
UNREADABLE = "unreadable"

# With these options, Spark's JSON reader never coerces values to these types. It does coerce
# numbers to strings, though, so all other types are read as variants and validated afterwards.
_STRICTLY_PARSED_TYPES = (LongType, IntegerType, DoubleType, BooleanType)
_STRICT_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "raw_line",
}


def parse_json_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse ``raw_line`` as JSON, adding the columns of ``schema``, ``rescued`` and ``reason``.

    Blank lines are skipped. ``rescued`` is a JSON object of the fields not in the schema, or
    null if there are none.
    """
    records = lines.filter(trim("raw_line") != "")
    for projection in _build_json_projections(to_struct_type(schema)):
        records = records.withColumns(projection)
    return records.drop("_record", "_rest", "_names")


def parse_csv_fields(records: DataFrame, schema: Schema) -> DataFrame:
    """Parse the string array ``_fields`` by position into ``schema`` columns and add ``reason``.

    Empty fields become null. A record is malformed unless it has exactly one field per column.
    """
    struct = to_struct_type(schema)
    raw_values = {f.name: get("_fields", i) for i, f in enumerate(struct)}
    values = {
        f.name: when(
            raw_values[f.name] != "", parse_value(raw_values[f.name], f.dataType)
        )
        for f in struct
    }
    is_malformed = ~array_size("_fields").eqNullSafe(len(struct))
    type_errors = (
        (raw != "") & isnull(quoted(name)) for name, raw in raw_values.items()
    )
    return records.withColumns(values).withColumn(
        "reason", _rejection_reason(is_malformed, type_errors)
    )


def parse_csv_objects(objects: DataFrame, schema: Schema) -> DataFrame:
    """Parse each CSV ``body`` into rows, skipping the header; see :func:`parse_csv_fields`."""
    records = posexplode(csv_records(col("body").cast("string")))
    tokenized = (
        objects.select("*", records.alias("_record_no", "raw_line"))
        .filter(col("_record_no") > 0)
        .withColumn("_fields", csv_fields(col("raw_line")))
        .drop("body", "_record_no")
    )
    return parse_csv_fields(tokenized, schema).drop("_fields")


def csv_column_names(objects: DataFrame) -> DataFrame:
    """Return one row per header field of each CSV object, with its cleaned name.

    ``collides`` flags fields in the same header whose cleaned names match case-insensitively.
    """
    header = col("header")
    fields = posexplode(when(header != "", csv_fields(header)))
    name_window = Window.partitionBy("object_key", lower("clean_name"))
    return (
        objects.withColumn("header", csv_header(col("body").cast("string")))
        .select("object_key", fields.alias("column_no", "raw_name"))
        .withColumn("column_no", col("column_no") + 1)
        .withColumn("clean_name", clean_name(col("raw_name")))
        .withColumn("collides", count("*").over(name_window) > 1)
    )


def profile_json_fields(files: DataFrame) -> DataFrame:
    """Return counts and first/last seen times per top-level field and type in JSON Lines files.

    ``files`` has ``file_key``, ``arrived_at`` and ``body``. Non-object lines are skipped.
    """
    lines = files.withColumn("line", explode(split(col("body").cast("string"), "\n")))
    fields = explode(json_fields(col("line"))).alias("field_name", "value")
    return (
        lines.select("file_key", "arrived_at", fields)
        .withColumn("schema", schema_of_variant("value"))
        .withColumn("json_type", json_type(col("schema")))
        .groupBy("file_key", "arrived_at", "field_name", "json_type")
        .agg(count("*").alias("n_lines"))
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            count("*").alias("n_files"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


@lru_cache
def _build_json_projections(struct: StructType) -> list[dict[str, Column]]:
    """Build the projections to apply in order. Cached because a stream reuses them on every load.

    ``from_json`` parses the values, but ignores unknown fields and trailing text. To detect those,
    only the part of the line that it has not validated is checked, which is usually empty.
    """
    line, record, remainder, field_names = map(
        col, ("raw_line", "_record", "_rest", "_names")
    )
    variant_fields = {
        f.name: f.dataType
        for f in struct
        if not isinstance(f.dataType, _STRICTLY_PARSED_TYPES)
    }
    read_schema = StructType().add("raw_line", "string")
    for field in struct:
        read_schema.add(
            field.name,
            VariantType() if field.name in variant_fields else field.dataType,
        )
    values = {name: record[name] for name in struct.names}
    values |= {
        name: json_value(record[name], data_type)
        for name, data_type in variant_fields.items()
    }
    parse_failed = record["raw_line"].isNotNull()
    type_errors = [
        parse_failed,
        *(has_value(record[name]) & isnull(quoted(name)) for name in variant_fields),
    ]
    unvalidated = when(parse_failed, line).otherwise(
        skip_leading_fields(line, struct.names)
    )
    remainder_keys = when(remainder == "{}", array()).when(
        is_json(remainder), json_object_keys(remainder)
    )
    has_extra_fields = exists(field_names, lambda name: ~name.isin(struct.names))
    return [
        {"_record": from_json(line, read_schema, _STRICT_OPTIONS)},
        {"_rest": unvalidated},
        {"_names": remainder_keys},
        {
            **values,
            "rescued": when(
                has_extra_fields, drop_json_fields(remainder, struct.names)
            ),
        },
        {"reason": _rejection_reason(field_names.isNull(), type_errors)},
    ]


def _rejection_reason(is_malformed: Column, type_errors: Iterable[Column]) -> Column:
    has_type_error = reduce(operator.or_, type_errors, lit(False))
    return when(is_malformed, MALFORMED).when(has_type_error, WRONG_TYPE)
