"""Similarity join of two sets of texts on an edit distance of at most two, without an all-pairs comparison."""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelag.operators.joins import dimension_join, salted_join
from pagelag.session import get_shuffle_partitions
from pagelag.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_and_cleanup,
)

MAX_EDITS = 2
SEGMENTS = 4

# A bucket is split further if it would produce more than this many candidate pairs per text.
PAIRS_PER_TEXT = 64


@materialize_and_cleanup
def edit_distance_join(queries: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each ``query`` and ``text`` in the same ``scope`` within two code point edits, with their ``distance``.

    Both inputs have ``scope`` and ``text`` columns. Each text is split into four segments. Two edits leave at least
    two segments intact, so matching texts share a bucket for some choice of two segments. Templated texts, such as
    titles that differ only by year, produce oversized buckets. Their remaining segments must also be within two
    edits, so they are split recursively until the bucket is small or the remainder is too short to prune any pair.
    """
    length = F.length("text")
    match_lengths = F.explode(
        F.sequence(F.greatest(length - MAX_EDITS, F.lit(0)), length + MAX_EDITS)
    )
    tagged = texts.select(
        "scope", "text", F.lit(False).alias("is_query"), length.alias("n")
    )
    tagged = tagged.union(queries.select("scope", "text", F.lit(True), match_lengths))
    pending = tagged.withColumns(
        {"bucket": F.xxhash64("scope", "n"), "rest": F.col("text")}
    )
    candidates = []
    while True:
        signatures = materialize(
            _split_segments(
                pending.repartition(
                    get_shuffle_partitions(texts.sparkSession), "text", "bucket"
                )
            )
        )
        buckets, n_oversized = materialize_with_count(
            _find_shared_buckets(signatures), F.col("is_crowded")
        )
        bucketed = materialize(dimension_join(signatures, buckets, "bucket"))
        joinable = bucketed.filter("NOT is_crowded")
        query_rows = joinable.filter("is_query").selectExpr(
            "bucket", "scope", "text AS query"
        )
        candidates.append(
            salted_join(
                joinable.filter("NOT is_query"), query_rows, ["bucket", "scope"]
            )
        )
        if not n_oversized:
            break
        pending = bucketed.filter("is_crowded").drop("is_crowded").distinct()
    distance = F.levenshtein("query", "text", MAX_EDITS).alias("distance")
    scored = reduce(DataFrame.unionByName, candidates).select(
        "scope", "query", "text", distance
    )
    return scored.filter("distance >= 0").distinct()


def _split_segments(rows: DataFrame) -> DataFrame:
    """Emit a row for each choice of two segments to keep as ``rest``, hashing the other two into the bucket key.

    Every non-query text in a bucket has a ``rest`` of ``n`` characters. A query's ``rest`` may be longer or shorter,
    and the difference is distributed between the two segments in every way that two edits allow.
    """
    splits = [
        F.struct(
            F.lit(first).alias("first"),
            F.lit(second).alias("second"),
            F.lit(growth).alias("growth"),
        )
        for first, second in combinations(range(SEGMENTS), 2)
        for growth in range(-MAX_EDITS, MAX_EDITS + 1)
    ]
    first = F.col("first")
    second = F.col("second")
    growth = F.col("growth")
    length_diff = F.length("rest") - F.col("n")

    def offset(segment: Column) -> Column:
        return F.floor(segment * F.col("n") / SEGMENTS).cast("int")

    bounds = [
        F.lit(0),
        offset(first),
        offset(first + 1) + growth,
        offset(second) + growth,
        offset(second + 1) + length_diff,
    ]
    parts = [
        F.substr("rest", start + 1, end - start)
        for start, end in zip(bounds, [*bounds[1:], F.length("rest")])
    ]
    within_max_edits = F.abs(growth) + F.abs(length_diff - growth) <= F.when(
        F.col("is_query"), MAX_EDITS
    ).otherwise(0)
    is_valid = within_max_edits & (bounds[1] <= bounds[2]) & (bounds[3] <= bounds[4])
    return (
        rows.select("*", F.inline(F.array(*splits)))
        .filter(is_valid)
        .select(
            *("scope", "text", "is_query"),
            F.xxhash64("bucket", first, second, *parts[::2]).alias("bucket"),
            F.concat(*parts[1::2]).alias("rest"),
            (
                offset(first + 1) - offset(first) + offset(second + 1) - offset(second)
            ).alias("n"),
        )
    )


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    bucket_sizes = signatures.groupBy("bucket").agg(
        F.expr("count_if(is_query) AS n_queries"),
        F.expr("count_if(NOT is_query) AS n_texts"),
        F.expr("min(n) AS n"),
    )
    is_oversized = f"double(n_queries) * n_texts > {PAIRS_PER_TEXT} * (n_queries + n_texts) AND n > {MAX_EDITS}"
    return bucket_sizes.filter("n_queries > 0 AND n_texts > 0").selectExpr(
        "bucket", f"{is_oversized} AS is_crowded"
    )
