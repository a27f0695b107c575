"""Global and per-group top-N operators. Each one reduces its input before shuffling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelag.functions.hashing import uniform_hash
from pagelag.operators.joins import skew_join

# Sample size used to estimate an upper bound on the sort key of a table's first n rows.
BOUND_SAMPLE_ROWS = 2000

_POSITION_COLUMN = "_position"


def descending_sort_key(column_name: str) -> Column:
    """Return an ascending sort key that orders an integer column descending, with nulls last."""
    return F.coalesce(F.bitwise_not(column_name), F.lit(2**63 - 1))


def top_rows(
    df: DataFrame, order: Sequence[Column | str], n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order``, numbered from 1 in ``rank_column``.

    Each task keeps only its local top ``n``, and only the global top ``n`` are collected for numbering.
    """
    entry = F.struct(
        F.struct(*order).alias("order"), F.struct(*df.columns).alias("row")
    )
    top_entries = (
        df.orderBy(*order)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    numbered = top_entries.select(F.posexplode("entries").alias("index", "entry"))
    return numbered.select(
        "entry.row.*", (F.col("index") + 1).cast("bigint").alias(rank_column)
    )


def first_distinct_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Compute ``df.distinct().orderBy(*order).limit(n)`` for a large ``n`` without shuffling the whole table.

    Sampling picks an upper bound with about ``2 * n`` rows before it, and later rows are filtered out at the
    scan. The probability that fewer than ``n`` rows precede the bound is below 1e-150. ``order`` must
    uniquely identify each distinct row.
    """
    if n > BOUND_SAMPLE_ROWS and df.count() > 4 * n:
        sample = (
            df.select(*order)
            .filter(uniform_hash(*order) < BOUND_SAMPLE_ROWS / (2 * n))
            .distinct()
        )
        if upper_bound := sample.orderBy(*order).offset(BOUND_SAMPLE_ROWS).first():
            df = df.filter(
                F.struct(*order)
                <= F.struct(*(F.lit(upper_bound[name]).alias(name) for name in order))
            )
    return df.distinct().orderBy(*order).limit(n)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_column: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column`` if given.

    Spark also applies the limit on the map side (``WindowGroupLimit``), so each task shuffles at most ``n``
    rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = df.withColumn(_POSITION_COLUMN, row_number).filter(
        F.col(_POSITION_COLUMN) <= n
    )
    if rank_column:
        top_df = top_df.withColumn(rank_column, F.col(_POSITION_COLUMN).cast("bigint"))
    return top_df.drop(_POSITION_COLUMN)


def max_score_per_group(df: DataFrame, keys: Sequence[str], score: str) -> DataFrame:
    """Return each group's maximum ``score`` and, in ``n_tied``, the number of rows with that score."""
    score_counts = df.groupBy(*keys, score).agg(F.count("*").alias("n_tied"))
    return score_counts.groupBy(*keys).agg(
        F.max(score).alias(score), F.max_by("n_tied", score).alias("n_tied")
    )


def filter_max_per_group(df: DataFrame, keys: Sequence[str], score: str) -> DataFrame:
    """Return the rows with their group's maximum ``score``, with the tie count in ``n_tied``.

    A ranking window would send all tied rows of a group to one task, so the maximum is aggregated and
    joined back instead. Rows with a null key or score are excluded.
    """
    for column in (*keys, score):
        df = df.filter(F.col(column).isNotNull())
    return skew_join(df, max_score_per_group(df, keys, score), [*keys, score]).select(
        *df.columns, "n_tied"
    )
