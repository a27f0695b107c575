"""Validate dumps before loading.

Each line is reduced map-side to a few metrics that do not depend on the header. Only those metrics are
shuffled and then checked against the header, which avoids shuffling the text of data lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelag.dumps.headers import (
    DUMP_KEY,
    collect_header_lines,
    is_header_candidate,
    parse_header,
)
from pagelag.functions.dump_syntax import profile_line
from pagelag.operators.joins import dimension_join
from pagelag.schemas import REQUIRED_COLUMNS

STATUS_VALID = "sound"


def profile_lines(lines: DataFrame) -> DataFrame:
    """Compute ``width``, ``n_tuples`` and ``fault`` for each line. Only header candidates keep their text."""
    text = F.col("line_text")
    return lines.select(
        *DUMP_KEY,
        "line_no",
        F.when(is_header_candidate(text), text).alias("header"),
        profile_line(text),
    )


def validate_dumps(line_profiles: DataFrame) -> DataFrame:
    """Return each dump's declared columns, line counts and ``status`` from deduplicated :func:`profile_lines` output.

    The status is the first match among ``no_header``, ``missing_column``, ``bad_lines`` and ``sound``.
    """
    shape_counts = line_profiles.groupBy(*DUMP_KEY, "width", "fault").agg(
        F.count("*").alias("n_lines"),
        F.sum("n_tuples").alias("n_tuples"),
        collect_header_lines(F.col("header")).alias("header_lines"),
    )
    shape = F.when(_is_data_line(), F.struct("width", "fault", "n_lines", "n_tuples"))
    dumps = shape_counts.groupBy(*DUMP_KEY).agg(
        F.collect_list(shape).alias("shapes"),
        F.flatten(F.collect_list("header_lines")).alias("header_lines"),
    )
    valid_shapes = F.filter("shapes", lambda x: x["width"] == F.size("columns"))
    validated = (
        parse_header(dumps)
        .withColumn("good", valid_shapes)
        .withColumn("bad", F.array_except("shapes", "good"))
    )
    status = (
        F.when(F.size("columns") == 0, "no_header")
        .when(_is_missing_required_column(), "missing_column")
        .when(F.size("bad") > 0, "bad_lines")
        .otherwise(STATUS_VALID)
    )
    return validated.select(
        *DUMP_KEY,
        "columns",
        _array_sum("shapes.n_lines").alias("n_insert_lines"),
        _array_sum("bad.n_lines").alias("n_bad_lines"),
        _array_sum("good.n_tuples").alias("n_rows"),
        status.alias("status"),
        F.sort_array(
            F.array_distinct(F.transform("bad.fault", _rejection_reason))
        ).alias("reasons"),
    )


def bad_lines(line_profiles: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the dump key, line number and reason for each data line that does not match its dump's ``columns``."""
    column_counts = headers.select(*DUMP_KEY, F.size("columns").alias("n_columns"))
    data_lines = dimension_join(
        line_profiles.filter(_is_data_line()), column_counts, DUMP_KEY, "left"
    ).fillna(0, "n_columns")
    no_header_reason = F.when(F.col("n_columns") == 0, "no_header")
    bad_lines = data_lines.filter(~F.col("width").eqNullSafe(F.col("n_columns")))
    return bad_lines.select(
        *DUMP_KEY,
        "line_no",
        _rejection_reason(F.coalesce("fault", no_header_reason)).alias("reason"),
    )


def attach_line_text(bad_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Join ``line_text`` onto :func:`bad_lines` output. Only the bad lines are shuffled, for deduplication."""
    return (
        dimension_join(lines, bad_lines, [*DUMP_KEY, "line_no"])
        .select(*bad_lines.columns, "line_text")
        .distinct()
    )


def _is_data_line() -> Column:
    return F.col("width").isNotNull() | F.col("fault").isNotNull()


def _rejection_reason(fault: Column) -> Column:
    """Return ``fault``, or ``wrong_field_count`` for a well-formed line whose field count differs from the header."""
    return F.coalesce(fault, F.lit("wrong_field_count"))


def _is_missing_required_column() -> Column:
    cases = (
        F.when(F.col("table_name") == table, F.lit(list(names)))
        for table, names in REQUIRED_COLUMNS.items()
    )
    return F.size(F.array_except(F.coalesce(*cases), "columns.column_name")) > 0


def _array_sum(array_col: str) -> Column:
    return F.expr(f"aggregate({array_col}, 0L, (total, n) -> total + n)")
