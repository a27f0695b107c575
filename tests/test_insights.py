"""Tests for audits, worklists and approximate aggregates."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from pagelag.insights import duckdb_sql as sql
from pagelag.insights import estimates, jobs
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    fetch_duckdb_rows,
    bounded_edit_distance,
    get_job_test_id,
    collect_sorted_rows,
)

CASES = [
    (jobs.integrity_audit, sql.INTEGRITY_AUDIT),
    (jobs.category_size_audit, sql.CATEGORY_SIZE_AUDIT),
    (jobs.wanted_pages, sql.WANTED_PAGES),
    (jobs.page_catalog, sql.PAGE_CATALOG),
    (jobs.worst_links_per_page, sql.WORST_LINKS),
    (jobs.staleness_causes, sql.STALENESS_CAUSES),
    (jobs.staleness_rule_impact, sql.RULE_IMPACT),
    (jobs.category_worklist, sql.CATEGORY_WORKLIST),
    (jobs.category_staleness_summary, sql.CATEGORY_STALENESS_SUMMARY),
    (jobs.category_link_flow, sql.CATEGORY_LINK_FLOW),
]


@pytest.mark.parametrize(("job", "statement"), CASES, ids=get_job_test_id)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), data_dir, statement)


def test_approx_category_reach_is_close_to_exact_count(spark, data_dir):
    exact = {
        (category_id, title): n
        for category_id, title, n in fetch_duckdb_rows(
            data_dir, sql.EXACT_CATEGORY_REACH
        )
    }
    estimated = {
        (category_id, title): n
        for category_id, title, n in jobs.approx_category_reach(
            spark, data_dir
        ).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(
        n >= 1 and abs(n - exact[key]) <= max(2, 0.05 * exact[key])
        for key, n in estimated.items()
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    sorted_gaps = dict(fetch_duckdb_rows(data_dir, sql.SORTED_GAPS))
    result = collect_sorted_rows(jobs.approx_gap_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        (namespace, len(gaps)) for namespace, gaps in sorted_gaps.items()
    )
    for namespace, n, *quantiles in result:
        for probability, gap in zip(
            estimates.QUANTILES.values(), quantiles, strict=True
        ):
            min_rank = bisect_left(sorted_gaps[namespace], gap) + 1
            max_rank = bisect_right(sorted_gaps[namespace], gap)
            tolerance = 0.005 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n <= max_rank + tolerance
            )


def assert_heavy_hitters(estimated, exact):
    total = sum(exact.values())
    assert {
        target for target, n in exact.items() if n >= total / 1000
    } <= estimated.keys()
    for target, n in estimated.items():
        assert exact[target] >= total / 2000 and abs(n - exact[target]) <= total / 2000


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    exact = {
        (namespace, title): n
        for namespace, title, n in fetch_duckdb_rows(data_dir, sql.TARGET_COUNTS)
    }
    assert_heavy_hitters(
        {
            row[:2]: row[2]
            for row in jobs.approx_heavy_targets(spark, data_dir).collect()
        },
        exact,
    )


def test_heavy_hitters_are_within_error_bounds_when_sketches_overflow(spark):
    title_expr = "concat('T:', if(id % 3 = 0, floor(exp((id % 9973) / 9973 * 7)), -id))"
    links_df = spark.range(0, 900_000, numPartitions=4).selectExpr(
        "0 AS pl_namespace", f"{title_expr} AS pl_title"
    )
    exact = {
        row[:2]: row[2]
        for row in links_df.groupBy(*links_df.columns)
        .count()
        .filter("count > 1")
        .collect()
    }
    exact |= dict.fromkeys(range(900_000 - sum(exact.values())), 1)
    estimated = {
        row[:2]: row[2]
        for row in estimates.find_heavy_hitter_targets(links_df).collect()
    }
    assert len(estimated) > 40
    assert_heavy_hitters(estimated, exact)


def test_sample_keeps_all_links_of_sampled_sources(spark, data_dir):
    links = fetch_duckdb_rows(data_dir, "SELECT DISTINCT * FROM wiki_pagelinks")
    sample = jobs.sample_link_sources(spark, data_dir).collect()
    sampled_sources = {row.pl_from for row in sample}
    assert_same_rows(sample, [link for link in links if link[0] in sampled_sources])
    sources = sorted({link[0] for link in links})
    for subset in (sources, sources[: len(sources) // 2]):
        assert (
            abs(len(sampled_sources.intersection(subset)) - len(subset) / 10)
            <= 1.5 * math.sqrt(len(subset)) + 1
        )


def test_sample_is_not_biased_by_id_patterns(spark):
    links_df = spark.range(20_000).select((F.col("id") * 10).alias("pl_from"))
    assert estimates.sample_sources(links_df).count() == pytest.approx(2000, abs=150)


def test_broken_links_match_closest_title_by_edit_distance(spark, data_dir):
    pages = fetch_duckdb_rows(
        data_dir, "SELECT page_namespace, page_id, page_title FROM wiki_page"
    )
    expected = []
    for namespace, target, n_sources, _ in fetch_duckdb_rows(
        data_dir, sql.WANTED_PAGES
    ):
        candidates = [
            page
            for page in pages
            if page[0] == namespace and abs(len(page[2]) - len(target)) <= 2
        ]
        matches = sorted(
            (n, -page_id, title)
            for _, page_id, title in candidates
            if (n := bounded_edit_distance(target, title, 2)) <= 2
        )
        if matches:
            distance, negated_id, title = matches[0]
            n_tied = sum(match[0] == distance for match in matches)
            expected.append(
                (namespace, target, -negated_id, title, distance, n_tied, n_sources)
            )
    assert_same_rows(jobs.link_repairs(spark, data_dir).collect(), expected)
