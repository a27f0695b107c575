"""Skew-resistant row numbering for window partitions too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelag.functions.hashing import uniform_hash
from pagelag.operators.joins import has_hot_keys
from pagelag.session import get_shuffle_partitions

# A single task can easily sort a table up to this size, so its groups do not need to be split.
MIN_ROWS_TO_CUT = 500_000

CUTS_PER_TASK = 16
MIN_CUTS, MAX_CUTS = 1 << 10, 1 << 17

COPIES_PER_RUN = 10_000


def add_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    name: str,
    max_rows: int,
    distinct: bool = False,
) -> DataFrame:
    """Compute ``row_number() OVER (PARTITION BY keys ORDER BY order)`` without sorting a whole group in one task.

    Each group is range-partitioned into slices at sampled split points. The number of split points is
    proportional to group size, so most groups get none and hot keys get many. Each slice is numbered
    independently, then offset by the row count of the preceding slices. Sampling affects only load
    balancing, never the result.

    ``order`` is ascending. If ``keys`` is empty, the whole table is one group. ``max_rows`` is the row count
    or an approximate upper bound. ``rows`` is read more than once, so materialize it first if it is expensive
    to compute. If ``distinct`` is true, rows are deduplicated in the same shuffle that numbers them.
    """
    if distinct and (max_rows <= MIN_ROWS_TO_CUT or has_hot_keys(rows, rows.columns)):
        # Identical rows always land in the same slice, so drop heavy duplicates up front to avoid skew.
        rows, distinct = rows.distinct(), False
    if keys and max_rows <= MIN_ROWS_TO_CUT:
        return rows.withColumn(name, _row_number(keys, order))
    max_splits = (
        min(
            max(CUTS_PER_TASK * get_shuffle_partitions(rows.sparkSession), MIN_CUTS),
            MAX_CUTS,
        )
        - 1
    )
    with_sort_key = rows.withColumn(
        "_order", F.struct(*(column.alias(f"_{i}") for i, column in enumerate(order)))
    )
    sliced = _assign_slices(
        _add_split_points(with_sort_key, keys, max_splits, max_rows), max_splits
    )

    # Only groups with a split point need offsets, so there are at most 2 * max_splits offsets to broadcast.
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_groups = sliced.filter(F.col("_cuts").isNotNull()).select(
        *rows.columns, "_slice"
    )
    slice_counts = (
        (split_groups.distinct() if distinct else split_groups)
        .groupBy(*keys, "_slice")
        .count()
    )
    offsets = slice_counts.select(
        *keys, "_slice", F.sum("count").over(preceding_slices).alias("_offset")
    )

    slices = sliced.select(*rows.columns, "_slice")
    slice_keys = [*keys, "_slice"]
    if distinct:
        numbered_slices = _number_distinct_rows(slices, slice_keys, order, name)
    else:
        numbered_slices = slices.withColumn(name, _row_number(slice_keys, order))
    with_offsets = _broadcast_lookup(numbered_slices, offsets, "_offset")
    return with_offsets.select(
        *rows.columns, (F.col(name) + F.coalesce("_offset", F.lit(0))).alias(name)
    )


def replicate_rows(rows: DataFrame, n: Column, name: str) -> DataFrame:
    """Repeat each row ``n`` times, at least once, with the copies numbered from 1 in the column ``name``.

    A large ``n`` is split into batches that are repartitioned across the cluster before being exploded.
    """
    batches = rows.withColumn(
        "_first",
        F.explode(F.sequence(F.lit(1), n.cast("bigint"), F.lit(COPIES_PER_RUN))),
    )
    repartitioned = batches.repartition(
        get_shuffle_partitions(rows.sparkSession), *batches.columns
    )
    copy_numbers = F.sequence(
        "_first", F.least(n, F.col("_first") + (COPIES_PER_RUN - 1))
    )
    return repartitioned.select(*rows.columns, F.explode(copy_numbers).alias(name))


def _row_number(keys: Sequence[str], order: Sequence[Column]) -> Column:
    # The hash only speeds up the sort, which would otherwise compare titles with long common prefixes.
    return (
        F.row_number()
        .over(Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order))
        .cast("bigint")
    )


def _number_distinct_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Deduplicate and number rows in one window, keeping the duplicate whose row number equals their shared rank."""
    non_key_columns = [column for column in rows.columns if column not in keys]
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(
        *order, *non_key_columns
    )
    row_number = F.when(
        F.row_number().over(window) == F.rank().over(window),
        F.dense_rank().over(window),
    )
    return (
        rows.repartition(*keys)
        .withColumn(name, row_number.cast("bigint"))
        .filter(F.col(name).isNotNull())
    )


def _add_split_points(
    df: DataFrame, keys: Sequence[str], max_splits: int, max_rows: int
) -> DataFrame:
    """Add ``_cuts``, the sorted split points sampled from each row's group, at most ``max_splits`` across groups."""
    sample_hash = uniform_hash(*keys, "_order")
    sample = df.select(*keys, "_order").filter(
        sample_hash < max_splits / 2 / max(max_rows, 1)
    )
    capped_sample = (
        sample.distinct().orderBy(sample_hash, *keys, "_order").limit(max_splits)
    )
    split_points = capped_sample.groupBy(*keys).agg(
        F.sort_array(F.collect_list("_order")).alias("_cuts")
    )
    return (
        _broadcast_lookup(df, split_points, "_cuts")
        if keys
        else df.withColumn("_cuts", split_points.scalar())
    )


def _assign_slices(rows: DataFrame, max_splits: int) -> DataFrame:
    """Add ``_slice``, the number of split points at or before each row, using a binary search unrolled for codegen."""
    rows = rows.withColumn("_slice", F.lit(0))
    for bit in reversed(range(max_splits.bit_length())):
        step = 1 << bit
        search_expr = (
            f"if(get(_cuts, _slice + {step - 1}) <= _order, _slice + {step}, _slice)"
        )
        rows = rows.withColumn("_slice", F.expr(search_expr))
    # Spark traces a join key back through its projections, which would triple the expression size at every
    # search step. The explode is an optimizer barrier: tracing stops at a generator.
    return rows.withColumn("_slice", F.explode(F.array("_slice")))


def _broadcast_lookup(rows: DataFrame, lookup_df: DataFrame, value: str) -> DataFrame:
    """Add ``value`` from a small lookup table, using a null-safe broadcast left join on its other columns."""
    keys = [column for column in lookup_df.columns if column != value]
    aliased_lookup = lookup_df.select(
        *(F.col(key).alias(f"_of_{key}") for key in keys), value
    )
    join_conditions = [F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in keys]
    return rows.join(F.broadcast(aliased_lookup), join_conditions, "left").select(
        *rows.columns, value
    )
