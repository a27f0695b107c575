"""Look up report rows by any combination of category id, title and rank.

Filter values are compared as literals and never interpreted as SQL or patterns. A title must match exactly.
An id or rank that is not an integer matches nothing.
"""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelag.functions.parameters import parse_integer
from pagelag.operators.joins import salted_join, skew_join
from pagelag.serving.responses import MAX_RESPONSE_ROWS, limit_result

# The report columns that a caller may filter on. Other parameters are ignored.
FILTER_COLUMNS = ("category_id", "category_title", "category_rank")


def apply_optional_filters(
    report: DataFrame, parameters: Mapping[str, object] | None
) -> DataFrame:
    """Apply an equality filter to the report for each supported, non-null parameter."""
    for name, value in (parameters or {}).items():
        if name in FILTER_COLUMNS and value is not None:
            report = report.filter(
                F.col(name) == _parse_filter_value(name, F.lit(str(value)))
            )
    return report


def lookup_category(
    report: DataFrame,
    parameters: Mapping[str, object] | None = None,
    max_rows: int = MAX_RESPONSE_ROWS,
) -> DataFrame:
    """Return up to ``max_rows`` report rows matching a single lookup, ordered by rank."""
    return limit_result(
        apply_optional_filters(report, parameters).orderBy("category_rank"), max_rows
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Replace the raw ``params`` with the struct ``filters``, which is null if any value fails to parse.

    A field of ``filters`` is null if the caller did not supply that filter.
    """
    raw_values = {name: F.col("params")[name] for name in FILTER_COLUMNS}
    parsed_values = {
        name: _parse_filter_value(name, raw_value)
        for name, raw_value in raw_values.items()
    }
    is_valid = F.lit(True)
    for name in FILTER_COLUMNS:
        is_valid &= raw_values[name].isNull() | parsed_values[name].isNotNull()
    filters = F.struct(*(value.alias(name) for name, value in parsed_values.items()))
    return requests.withColumn("filters", F.when(is_valid, filters)).drop("params")


def join_requests_to_report(parsed_requests: DataFrame, report: DataFrame) -> DataFrame:
    """Join the output of :func:`parse_requests` to the matching report rows, salting hot filter keys."""
    return salted_join(
        parsed_requests, _explode_filter_combinations(report), "filters"
    ).drop("filters")


def add_response_sizes(parsed_requests: DataFrame, report: DataFrame) -> DataFrame:
    """Add ``is_unfiltered`` and the response row count ``n_rows``, without building the responses."""
    match_counts = (
        _explode_filter_combinations(report)
        .groupBy("filters")
        .agg(F.count("*").alias("n_rows"))
    )
    is_unfiltered = F.col("filters").isNotNull()
    for name in FILTER_COLUMNS:
        is_unfiltered &= F.col("filters")[name].isNull()
    joined_df = skew_join(parsed_requests, match_counts, "filters", "left")
    return joined_df.withColumns(
        {"is_unfiltered": is_unfiltered, "n_rows": F.coalesce("n_rows", F.lit(0))}
    )


def _parse_filter_value(name: str, raw_value: Column) -> Column:
    return raw_value if name == "category_title" else parse_integer(raw_value)


def _explode_filter_combinations(report: DataFrame) -> DataFrame:
    """Explode each report row into the eight filter combinations it matches, so lookups become an equi-join."""
    combinations = (
        F.struct(
            *(
                F.when(F.lit(used), F.col(name)).alias(name)
                for name, used in zip(FILTER_COLUMNS, mask, strict=True)
            )
        )
        for mask in product([False, True], repeat=len(FILTER_COLUMNS))
    )
    return report.withColumn("filters", F.explode(F.array(*combinations)))
