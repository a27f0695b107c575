"""Parse the data lines of a dump into typed rows using only built-in Spark expressions."""

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pagelag.functions.dump_syntax import extract_fields, cast_field
from pagelag.schemas import BASE_TABLES

MAX_DECIMAL_DIGITS = 38

TUPLES_PER_CHUNK = 128

# Maps MySQL column types to Spark types. Other types, such as enums, fall back to string.
_SPARK_TYPES = {
    **dict.fromkeys(["tinyint", "smallint", "mediumint", "year"], "int"),
    **dict.fromkeys(["int", "integer", "bigint"], "bigint"),
    **dict.fromkeys(["float", "double", "real"], "double"),
    **dict.fromkeys(["datetime", "timestamp"], "timestamp_ntz"),
    **dict.fromkeys(
        ["binary", "varbinary", "tinyblob", "blob", "mediumblob", "longblob"], "binary"
    ),
    "date": "date",
}


class DumpColumn(NamedTuple):
    name: str
    data_type: str


def resolve_dump_columns(
    table: str, declared_columns: Iterable[Row]
) -> tuple[DumpColumn, ...]:
    """Resolve Spark types for the ``columns`` of a header.

    The base table schema takes precedence over declared types. Dumps declare titles as binary and widen
    integer types over time, and downstream readers need a stable schema.
    """
    base_schema = BASE_TABLES.get(table, {})
    return tuple(
        DumpColumn(
            row.column_name, base_schema.get(row.column_name) or _to_spark_type(row)
        )
        for row in declared_columns
    )


def split_tuples(valid_lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode well-formed lines of known ``width`` into one row per tuple, with ``keep_cols`` and ``values``."""
    return _explode_tuples(
        valid_lines.select(
            *keep_cols, "width", extract_fields(F.col("line_text")).alias("values")
        ),
        keep_cols,
    )


def parse_rows(valid_lines: DataFrame, columns: Sequence[DumpColumn]) -> DataFrame:
    """Parse one dump's well-formed data lines into typed rows."""
    return to_typed_rows(
        valid_lines.select(extract_fields(F.col("line_text")).alias("values")), columns
    )


def to_typed_rows(lines: DataFrame, columns: Sequence[DumpColumn]) -> DataFrame:
    """Convert each line's raw ``values`` to typed rows. For duplicate column names, the first is used."""
    typed_cols = {}
    for offset, (name, data_type) in enumerate(columns):
        typed_cols.setdefault(
            name, cast_field(F.get("values", offset), data_type).alias(name)
        )
    return _explode_tuples(lines.withColumn("width", F.lit(len(columns)))).select(
        *typed_cols.values()
    )


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select exactly the columns in ``schema``, filling missing columns with typed nulls."""
    existing_cols = set(df.columns)
    return df.select(
        [
            name if name in existing_cols else F.lit(None).cast(data_type).alias(name)
            for name, data_type in schema.items()
        ]
    )


def _explode_tuples(df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    # Explode into chunks first, then tuples, so per-tuple rows never carry a long line's entire values array.
    for slice_length in (f"{TUPLES_PER_CHUNK} * width", "width"):
        exploded = df.withColumn(
            "start", F.expr(f"explode(sequence(1, size(values), {slice_length}))")
        )
        df = exploded.selectExpr(
            *keep_cols, "width", f"slice(values, start, {slice_length}) AS values"
        )
    return df


def _to_spark_type(column: Row) -> str:
    type_name, precision, scale = re.match(
        r"(\w*)(?:\((\d+)(?:,(\d+))?)?", column.declared_type.lower()
    ).groups()
    if (
        type_name in ("decimal", "numeric")
        and int(precision or 10) <= MAX_DECIMAL_DIGITS
    ):
        return f"decimal({precision or 10},{scale or 0})"
    if type_name == "bigint" and column.is_unsigned:
        return "decimal(20,0)"
    return _SPARK_TYPES.get(type_name, "string")
