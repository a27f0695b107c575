"""Equi-joins for a skewed left side, where one key (such as the most linked page) may hold a third of the rows.

Each join is equivalent to ``rows.join(lookup, on, how)`` for ``inner``, ``left``, ``left_semi`` and
``left_anti``. ``dimension_join`` falls back to ``salted_join``, which falls back to ``skew_join``.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelag.session import get_shuffle_partitions

# Smaller inputs fit in a single task anyway, so their keys need no salting.
MIN_BYTES_TO_SALT = 16 << 20

# Sample size per shuffle partition: roughly one to two thousand rows.
SAMPLED_BYTES_PER_TASK = 16 << 10
MIN_SAMPLED_ROWS = 20

# Salting this many keys per shuffle partition keeps every unsalted key below half an average partition.
HOT_KEYS_PER_TASK = 2

# Target size of each salt bucket of a hot key, as a fraction of an average partition.
SLICE_OF_PARTITION = 1 / 16

_ROUTE = "_route"

_hot_key_cache: WeakKeyDictionary[
    DataFrame, dict[tuple[str, ...], dict[int, list[int]]]
] = WeakKeyDictionary()
_sample_cache: WeakKeyDictionary[DataFrame, DataFrame] = WeakKeyDictionary()
_registered_join_keys: WeakKeyDictionary[DataFrame, list[tuple[str, ...]]] = (
    WeakKeyDictionary()
)


def dimension_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a ``lookup`` table that is no larger than its source files, such as a subset of pages.

    ``lookup`` is broadcast if those files fit within the session's broadcast threshold. Based on its own estimates,
    Spark would often broadcast ``rows`` instead, since many links compress into fewer bytes than their pages.
    """
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if _input_size_bytes(lookup) <= threshold:
        return rows.join(
            F.broadcast(lookup), on if isinstance(on, str) else list(on), how
        )
    return salted_join(rows, lookup, on, how, like)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join after detecting the hot keys of ``rows`` by sampling and salting them across many tasks.

    Only the ``lookup`` rows with hot keys are replicated, once per salt value. The sample is taken from ``rows``, or
    from ``like`` if given: a table that has the same keys and is cheaper to read, such as the source scan of ``rows``.
    """
    keys, like = _resolve_join_keys(rows, lookup, on), rows if like is None else like
    hot_keys = _get_hot_keys(like, keys)
    if not hot_keys:
        return skew_join(rows, lookup, keys, how)
    key_hash = f"xxhash64({', '.join(keys)})"
    cases = (
        f"WHEN {key_hash} IN ({', '.join(f'{value}L' for value in hashes)}) THEN {n}"
        for n, hashes in hot_keys.items()
    )
    n_salts = F.expr(f"CASE {' '.join(cases)} ELSE 1 END")
    # The partition ID spreads even identical rows across salts. Like the column values, it is stable on task retry.
    salt_columns = [
        column
        for column in like.columns
        if column in rows.columns and column not in keys
    ]
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *salt_columns), n_salts)
    left = rows.withColumn(_ROUTE, F.expr(key_hash).bitwiseXOR(salt))
    replicated = lookup.withColumn(_ROUTE, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    right = replicated.withColumn(_ROUTE, F.expr(key_hash).bitwiseXOR(F.col(_ROUTE)))
    return left.join(right, [_ROUTE, *keys], how).drop(_ROUTE)


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split hot keys. Use when ``rows`` is too expensive to sample.

    AQE splits a skewed partition only if both sides are shuffled specifically for that join and no downstream
    operator relies on the join's partitioning. An aggregation on the same key directly before or after the join
    silently disables this. Adding a hash of the key to the join keys forces dedicated shuffles, regardless of the
    surrounding plan. The hash is also the leading sort key, and is faster to compare than a title string.
    """
    keys = _resolve_join_keys(rows, lookup, on)
    key_hash = F.xxhash64(*keys)
    left = rows.withColumn(_ROUTE, key_hash)
    right = lookup.withColumn(_ROUTE, key_hash)
    return left.join(right, [_ROUTE, *keys], how).drop(_ROUTE)


def shared_sample(table: DataFrame, *key_lists: Sequence[str]) -> DataFrame:
    """Return a DataFrame to pass as ``like`` to several joins of ``table``, so one scan finds all their hot keys."""
    if table not in _sample_cache:
        sample = table.select(*dict.fromkeys(key for keys in key_lists for key in keys))
        _registered_join_keys[sample] = [tuple(keys) for keys in key_lists]
        _sample_cache[table] = sample
    return _sample_cache[table]


def has_hot_keys(table: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether sampling finds a value of ``keys`` that is too frequent for a single task."""
    return bool(_get_hot_keys(table, keys))


def _resolve_join_keys(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str]
) -> list[str]:
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(rows.dtypes)
    right_types = dict(lookup.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(
            f"The join keys {keys} must have the same types on both sides to hash alike."
        )
    return keys


def _get_hot_keys(table: DataFrame, keys: Sequence[str]) -> dict[int, list[int]]:
    """Return the hot key hashes grouped by salt count. Results are cached, so repeated joins sample only once."""
    cache = _hot_key_cache.setdefault(table, {})
    if (
        tuple(keys) not in cache
        and (n_bytes := _input_size_bytes(table)) > MIN_BYTES_TO_SALT
    ):
        uncached = sorted(
            {tuple(keys), *_registered_join_keys.get(table, ())} - cache.keys()
        )
        cache.update(
            zip(uncached, _sample_hot_keys(table, uncached, n_bytes), strict=True)
        )
    return cache.get(tuple(keys), {})


def _sample_hot_keys(
    table: DataFrame, key_lists: list[tuple[str, ...]], n_bytes: int
) -> list[dict[int, list[int]]]:
    n_tasks = get_shuffle_partitions(table.sparkSession)
    hashes = table.select(
        F.array(*(F.xxhash64(*keys) for keys in key_lists)).alias("hashes")
    )
    sample = hashes.sample(min(1.0, SAMPLED_BYTES_PER_TASK * n_tasks / n_bytes), seed=0)
    exploded = sample.select(F.posexplode("hashes").alias("list", "key"))
    # Each key list's subtotal row (null key) holds the sample size.
    counts = exploded.groupingSets([["list", "key"], ["list"]], "list", "key").count()
    most_frequent = counts.filter(F.col("count") > MIN_SAMPLED_ROWS).orderBy(
        F.desc("count"), "list", "key"
    )
    top_counts = most_frequent.take((HOT_KEYS_PER_TASK * n_tasks + 1) * len(key_lists))
    rows_per_salt = (
        max((n for _, _, n in top_counts), default=0) / n_tasks * SLICE_OF_PARTITION
    )
    hot_keys = [defaultdict(list) for _ in key_lists]
    for list_index, key_hash, n in top_counts:
        if key_hash is not None and n > rows_per_salt:
            # Round salt counts up to powers of two so there are few IN lists to check, however many keys are hot.
            hot_keys[list_index][2 ** math.ceil(math.log2(n / rows_per_salt))].append(
                key_hash
            )
    return hot_keys


def _input_size_bytes(table: DataFrame) -> int:
    """Return the total size of a table's source files, taken from Spark's file listing statistics."""
    scans = table._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )
