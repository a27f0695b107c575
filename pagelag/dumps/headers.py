"""Extract schemas from the ``CREATE TABLE`` headers of dumps and detect schema drift between dumps.

Throughout the package, ``lines`` has the columns ``file_name`` and ``dump_date`` (the dump key), ``line_no``
(the sort key within a dump) and ``line_text``. Rows may be duplicated and arrive in any order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DUMP_KEY = ["file_name", "dump_date"]

_HEADER_START = "CREATE TABLE"
_HEADER_END = ")"
_IDENTIFIER_PATTERN = "`([^`]+)`"
_COLUMN_PATTERN = f"^ *{_IDENTIFIER_PATTERN} *([^ ]*) *([^ ]*)"


def is_header_candidate(line: Column) -> Column:
    """Check whether a line starts or ends a header, or looks like a column definition. Few lines per dump match."""
    return (
        line.startswith(_HEADER_START)
        | line.startswith(_HEADER_END)
        | F.ltrim(line).startswith("`")
    )


def collect_header_lines(line: Column) -> Column:
    """Collect the distinct lines matching :func:`is_header_candidate`, as input for :func:`parse_header`."""
    return F.collect_set(
        F.when(is_header_candidate(line), F.struct("line_no", line.alias("text")))
    )


def parse_header(dumps: DataFrame) -> DataFrame:
    """Replace ``header_lines`` with the parsed ``table_name`` and ``columns`` (empty if the dump has no header)."""
    texts = F.sort_array("header_lines").getField("text")
    trimmed = dumps.withColumn(
        "header_lines",
        F.slice(texts, _find_first_position(texts, _HEADER_START), F.size(texts)),
    )
    lines = F.col("header_lines")
    end = _find_first_position(lines, _HEADER_END)
    body = F.slice(lines, 1, F.when(end <= F.size(lines), end).otherwise(0))
    parsed_cols = {
        "table_name": F.regexp_extract(F.get(body, 0), _IDENTIFIER_PATTERN, 1),
        "columns": F.transform(
            F.filter(body, lambda line: line.rlike(_COLUMN_PATTERN)),
            _parse_column_definition,
        ),
    }
    return trimmed.withColumns(parsed_cols).drop("header_lines")


def extract_dump_headers(lines: DataFrame) -> DataFrame:
    """Return one row per dump that declares columns, with ``table_name`` and the ``columns`` array."""
    text = F.col("line_text")
    raw_headers = (
        lines.filter(is_header_candidate(text))
        .groupBy(*DUMP_KEY)
        .agg(collect_header_lines(text).alias("header_lines"))
    )
    return parse_header(raw_headers).filter(F.size("columns") > 0)


def extract_dump_schema(lines: DataFrame) -> DataFrame:
    """Return one row per dump and declared column."""
    return extract_dump_headers(lines).select(
        *DUMP_KEY, "table_name", F.inline("columns")
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Return columns that were added, dropped, reordered or changed type since the previous dump of the same file."""
    window = Window.partitionBy("file_name").orderBy("dump_date")
    lag_cols = {
        "previous_date": F.lag("dump_date").over(window),
        "earlier": F.lag("columns").over(window),
    }
    header_pairs = (
        extract_dump_headers(lines)
        .withColumns(lag_cols)
        .filter(F.col("previous_date").isNotNull())
    )
    column_names = F.explode(
        F.array_union("columns.column_name", "earlier.column_name")
    )

    def find_definition(array_col: str) -> Column:
        return F.get(
            array_col,
            F.array_position(f"{array_col}.column_name", F.col("column_name")).cast(
                "int"
            )
            - 1,
        )

    old = find_definition("earlier")
    new = find_definition("columns")
    comparison = header_pairs.withColumn("column_name", column_names).select(
        *DUMP_KEY,
        "previous_date",
        "column_name",
        old["position"].alias("old_position"),
        new["position"].alias("new_position"),
        old["declared_type"].alias("old_type"),
        new["declared_type"].alias("new_type"),
    )
    return comparison.filter(
        "NOT (old_position <=> new_position AND old_type <=> new_type)"
    )


def _find_first_position(lines: Column, prefix: str) -> Column:
    """Return the 1-based position of the first line starting with ``prefix``, or the array size + 1 if none does."""
    matches = F.array_append(
        F.transform(lines, lambda line: line.startswith(prefix)), True
    )
    return F.array_position(matches, True).cast("int")


def _parse_column_definition(line: Column, index: Column) -> Column:
    def extract_token(group: int) -> Column:
        return F.regexp_replace(
            F.regexp_extract(line, _COLUMN_PATTERN, group), ",$", ""
        )

    return F.struct(
        (index + 1).alias("position"),
        F.regexp_extract(line, _COLUMN_PATTERN, 1).alias("column_name"),
        extract_token(2).alias("declared_type"),
        (extract_token(3) == "unsigned").alias("is_unsigned"),
        (~line.contains("NOT NULL")).alias("is_nullable"),
    )
