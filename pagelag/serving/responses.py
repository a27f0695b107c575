"""Serialize DataFrames to JSON, as a row-limited response or a bulk export."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelag.functions.json_values import decode_bytes, to_json_object, to_json_value
from pagelag.operators.joins import salted_join
from pagelag.plans.pages import page_day
from pagelag.session import run_in_parallel
from pagelag.sources.scratch import materialize, release

MAX_RESPONSE_ROWS = 100

RECORDS, SET_ASIDE = "records", "set_aside"


def limit_result(df: DataFrame, max_rows: int | None = MAX_RESPONSE_ROWS) -> DataFrame:
    """Return the first ``max_rows`` rows, or all for ``None``. The limit is part of the plan, so it saves work."""
    return df if max_rows is None else df.limit(max_rows)


def to_json_records(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON string in the column ``record``. Duplicate column names get a suffix."""
    positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    json_fields = (
        to_json_value(F.col(field.name), field.dataType).alias(name)
        for field, name in zip(
            positional_df.schema, _make_names_unique(df.columns), strict=True
        )
    )
    return positional_df.select(to_json_object(json_fields).alias("record"))


def build_json_response(
    df: DataFrame, max_rows: int = MAX_RESPONSE_ROWS
) -> tuple[int, str]:
    """Return the response's row count and its rows as a JSON array, preserving the order of ``df``."""
    records = [
        row.record for row in to_json_records(limit_result(df, max_rows)).collect()
    ]
    return len(records), f"[{','.join(records)}]"


def export_json(df: DataFrame, folder: str) -> None:
    """Write one JSON object per line to ``<folder>/records``, in parallel.

    Rows containing invalid UTF-8 are quarantined unchanged in the Parquet table ``<folder>/set_aside``
    instead. An existing export in the same folder raises an error and is never overwritten.
    """
    is_decodable, binary_columns = F.lit(True), [
        name for name, data_type in df.dtypes if data_type == "binary"
    ]
    for name in binary_columns:
        is_decodable &= F.col(name).isNull() | decode_bytes(F.col(name)).isNotNull()
    # Without binary columns nothing can be quarantined, and Spark writes the empty table without running the plan.
    export_df = materialize(df) if binary_columns else df.select("*")
    writes = [
        lambda: to_json_records(export_df.filter(is_decodable)).write.text(
            f"{folder}/{RECORDS}"
        ),
        lambda: export_df.filter(~is_decodable).write.parquet(f"{folder}/{SET_ASIDE}"),
    ]
    run_in_parallel(df.sparkSession, writes)
    release(export_df)


def build_membership_records(categorylinks: DataFrame, page: DataFrame) -> DataFrame:
    """Return each distinct membership with its sort key and time added, and its page's date and size in kB."""
    kilobytes = F.col("page_len").cast("decimal(19,0)") * F.lit(Decimal("0.001"))
    pages = page.select(
        F.col("page_id").alias("cl_from"),
        page_day().alias("page_day"),
        kilobytes.alias("page_kb"),
    )
    # Truncating the string preserves the stored time; formatting it would convert through the session time zone.
    truncated_timestamp = F.substring_index(
        F.col("cl_timestamp").cast("string"), ".", 1
    )
    memberships = categorylinks.select(
        "cl_from",
        "cl_to",
        F.col("cl_sortkey").alias("sort_key"),
        truncated_timestamp.alias("added"),
    )
    return salted_join(
        memberships.distinct(), pages, "cl_from", "left", like=memberships
    )


def _make_names_unique(names: Sequence[str]) -> list[str]:
    unique_names: list[str] = []
    for name in names:
        candidate, suffix = name, 1
        while candidate in unique_names or (suffix > 1 and candidate in names):
            suffix += 1
            candidate = f"{name}_{suffix}"
        unique_names.append(candidate)
    return unique_names
