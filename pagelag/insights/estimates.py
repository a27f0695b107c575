"""Sketch-based approximations and sampling for metrics that are too expensive to compute exactly."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelag.functions.hashing import uniform_hash
from pagelag.plans.links import rename_link_columns, build_page_edges
from pagelag.plans.pages import (
    select_dated_pages,
    join_member_pages,
    get_distinct_memberships,
)
from pagelag.plans.staleness import compute_link_gaps
from pagelag.sources.tables import Wiki

# 2^13 HyperLogLog registers give a standard error of about 1.2%. Sketches of small sets stay small and nearly exact.
REACH_PRECISION = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# Frequency sketches are pre-merged into this many groups, so no single task merges one sketch per input split.
SKETCH_GROUPS = 256


def estimate_category_reach(wiki: Wiki) -> DataFrame:
    """Estimate the number of distinct pages that link into each category.

    Builds one HyperLogLog sketch of sources per target, then unions the sketches per category. An exact
    count would duplicate every link for each category of its target.
    """
    by_target = build_page_edges(wiki.page, wiki.pagelinks).groupBy(
        F.col("target").alias("page_id")
    )
    sketches = by_target.agg(
        F.hll_sketch_agg("source", REACH_PRECISION).alias("sources")
    )
    members = join_member_pages(
        get_distinct_memberships(wiki, None), sketches, wiki.categorylinks
    )
    by_category = members.groupBy("category_id", "category_title")
    return by_category.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sources")).alias("approx_reach")
    )


def estimate_gap_quantiles(wiki: Wiki) -> DataFrame:
    """Return the exact outdated link count and approximate gap quantiles for each source namespace."""
    gaps = compute_link_gaps(
        rename_link_columns(wiki.pagelinks),
        select_dated_pages(wiki.page),
        "source_page_namespace",
    )
    quantiles = F.percentile_approx(
        "days_outdated", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return gaps.groupBy(F.col("source_page_namespace").alias("page_namespace")).agg(
        F.count("*").alias("n_links"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def find_heavy_hitter_targets(
    pagelinks: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return every target with at least ``min_share`` of all link rows, and none with less than half of that.

    Scans the input once and shuffles only fixed-size frequency sketches, never the long tail of targets.
    The error of a sketch with k counters is at most 3.5 / k of all rows, kept below a quarter of ``min_share``.
    """
    n_counters = math.ceil(16 / min_share)
    max_results = math.ceil(2 / min_share)
    targets = pagelinks.select(
        F.concat_ws(":", "pl_namespace", "pl_title").alias("target")
    )
    accumulate_expr = F.expr(f"approx_top_k_accumulate(target, {n_counters}) AS sketch")
    combine_expr = F.expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch")
    groups = targets.withColumn(
        "group", F.spark_partition_id() % SKETCH_GROUPS
    ).groupBy("group")
    sketches = groups.agg(accumulate_expr, F.count("*").alias("n"))
    # Group by a constant so empty partitions do not emit an empty sketch, which Spark cannot serialize.
    merged_sketch = sketches.groupBy(F.lit("all")).agg(
        combine_expr, F.sum("n").alias("n")
    )
    counts = merged_sketch.selectExpr(
        "n", f"inline(approx_top_k_estimate(sketch, {max_results}))"
    )
    key_parts = F.split("item", ":", 2)
    return counts.filter(F.col("count") >= F.col("n") * min_share * 0.75).select(
        key_parts[0].cast("int").alias("target_namespace"),
        key_parts[1].alias("target_page_title"),
        F.col("count").alias("approx_links"),
    )


def sample_sources(
    pagelinks: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all distinct links for a deterministic, hash-based ``fraction`` of the source pages.

    A source keeps either all of its links or none, so sampling does not change its staleness.
    """
    return pagelinks.filter(uniform_hash("pl_from", seed=seed) < fraction).distinct()
