"""Tests for the category report and its derived tables."""

import pytest

from pagelag.plans import duckdb_sql as sql
from pagelag.plans import jobs, links, pages, rebuild, report, stages, staleness
from pagelag.plans.rebuild import bootstrap_warehouse
from pagelag.plans.rules import AS_WRITTEN_RULES, STANDARD_RULES, ReportRules
from pagelag.schemas import DERIVED_TABLES
from pagelag.sources.tables import read_wiki
from pagelag.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    get_job_test_id,
    collect_sorted_rows,
)

CASES = [
    (jobs.top_categories, sql.TOP_CATEGORIES),
    (jobs.page_metadata, sql.PAGE_METADATA),
    (jobs.page_links, sql.PAGE_LINKS),
    (jobs.page_links_as_written, sql.PAGE_LINKS_AS_WRITTEN),
    (jobs.cap_links, sql.CAPPED_LINKS),
    (jobs.outdated_links, sql.OUTDATED_LINKS),
    (jobs.page_staleness, sql.PAGE_STALENESS),
    (jobs.page_staleness_as_written, sql.PAGE_STALENESS_AS_WRITTEN),
    (jobs.preview_staleness, sql.STALENESS_PREVIEW),
    (jobs.category_candidates, sql.CATEGORY_CANDIDATES),
    (jobs.category_report, sql.CATEGORY_REPORT),
    (jobs.category_report_as_written, sql.CATEGORY_REPORT_AS_WRITTEN),
    (jobs.category_report_all, sql.CATEGORY_REPORT_ALL),
    (jobs.rebuild_derived, sql.CONTROL_TOTALS),
]

STAGES = [
    (jobs.outdated_links_as_written, sql.OUTDATED_LINKS_AS_WRITTEN),
    (jobs.category_candidates_as_written, sql.CATEGORY_CANDIDATES_AS_WRITTEN),
    (stages.page_days, sql.PAGE_DAYS),
    (stages.categorised_pages, sql.CATEGORISED_PAGES),
    (stages.top_memberships, sql.TOP_MEMBERSHIPS),
    (stages.sized_memberships, sql.SIZED_MEMBERSHIPS),
    (stages.pages_in_scope, sql.PAGES_IN_SCOPE),
    (stages.link_rows, sql.LINK_ROWS),
    (stages.distinct_links, sql.DISTINCT_LINKS),
    (stages.links_from_scope, sql.LINKS_FROM_SCOPE),
    (stages.links_into_scope, sql.LINKS_INTO_SCOPE),
    (stages.links_to_newer_pages, sql.LINKS_TO_NEWER_PAGES),
    (stages.gaps_in_both_units, sql.GAPS_IN_BOTH_UNITS),
    (stages.largest_gaps, sql.LARGEST_GAPS),
    (stages.outdated_memberships, sql.OUTDATED_MEMBERSHIPS),
    (stages.tied_winners, sql.TIED_WINNERS),
    (stages.winners, sql.WINNERS),
]

GOLDEN_REPORT = [
    (1, "Science", 500, 1, 2, "Boson", 60),
    (3, "History", 300, 2, 4, "Dynasty", 10),
    (4, "Art", 200, 3, 8, "L'été_(1890)", 5),
    (5, "Music", 100, 4, 10, "Jazz", 2),
]
GOLDEN_REPORT_AS_WRITTEN = [
    (1, "Science", 500, 1, 1, "Atom", 8870),
    (3, "History", 300, 2, 4, "Dynasty", 10),
    (3, "History", 300, 3, 4, "Dynasty", 10),
    (4, "Art", 200, 4, 8, "L'été_(1890)", 5),
    (5, "Music", 100, 5, 10, "Jazz", 20),
]


@pytest.mark.parametrize(("job", "statement"), CASES, ids=get_job_test_id)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), data_dir, statement)


@pytest.mark.parametrize(("job", "statement"), STAGES, ids=get_job_test_id)
def test_stage_matches_sql(spark, awkward_dir, job, statement):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, statement)


@pytest.mark.parametrize(
    ("rules", "expected", "counts", "n_outdated_links"),
    [
        (STANDARD_RULES, GOLDEN_REPORT, [13, 15, 6, 6, 4], 8),
        (AS_WRITTEN_RULES, GOLDEN_REPORT_AS_WRITTEN, [13, 15, 7, 7, 5], 9),
    ],
)
def test_golden_wiki(spark, golden_dir, rules, expected, counts, n_outdated_links):
    warehouse = rebuild.bootstrap_warehouse(Warehouse(spark), golden_dir, rules)
    assert collect_sorted_rows(warehouse.read("category_report")) == expected
    assert [warehouse.read(name).count() for name in DERIVED_TABLES] == counts
    in_scope_df = pages.deduplicate_pages(warehouse.read("page_metadata"))
    assert (
        staleness.find_outdated_links(
            warehouse.read("page_links"), in_scope_df, rules
        ).count()
        == n_outdated_links
    )


@pytest.mark.parametrize(
    ("rules", "winners"),
    [
        (
            ReportRules(calendar_days=False),
            [(1, 1, 8870), (2, 4, 10), (3, 8, 5), (4, 10, 2)],
        ),
        (
            ReportRules(match_namespace=False),
            [(1, 2, 60), (2, 4, 10), (3, 8, 5), (4, 10, 20)],
        ),
        (
            ReportRules(repeat_ties=True),
            [(1, 2, 60), (2, 4, 10), (3, 4, 10), (4, 8, 5), (5, 10, 2)],
        ),
        (ReportRules(top_n=1), [(1, 2, 60)]),
        (
            ReportRules(top_n=None, repeat_ties=True),
            [(1, 1, 183), (2, 4, 10), (3, 4, 10), (4, 8, 5), (5, 10, 2)],
        ),
    ],
)
def test_each_rule_in_isolation(spark, golden_dir, rules, winners):
    report_df = report.report_from_wiki(read_wiki(spark, golden_dir), rules)
    assert (
        collect_sorted_rows(
            report_df.select("category_rank", "most_outdated_page_id", "days_outdated")
        )
        == winners
    )


def test_link_limit_can_split_a_title_group(spark, awkward_dir):
    limited_df = links.limit_page_links(
        read_wiki(spark, awkward_dir).pagelinks, 30, AS_WRITTEN_RULES
    )
    assert_matches_sql(
        limited_df, awkward_dir, sql.CAPPED_LINKS.replace("100000", "30")
    )


@pytest.mark.parametrize(
    ("rules", "statement"),
    [(ReportRules(), sql.PAGE_LINKS), (AS_WRITTEN_RULES, sql.PAGE_LINKS_AS_WRITTEN)],
    ids=get_job_test_id,
)
def test_rebuild_stores_all_distinct_links(spark, awkward_dir, rules, statement):
    assert_matches_sql(
        bootstrap_warehouse(Warehouse(spark), awkward_dir, rules).read("page_links"),
        awkward_dir,
        statement,
    )


def test_rebuild_overwrites_instead_of_appending(spark, golden_dir, tmp_path):
    first_run_rows = collect_sorted_rows(
        jobs.rebuild_derived(spark, golden_dir, str(tmp_path))
    )
    assert (
        collect_sorted_rows(jobs.rebuild_derived(spark, golden_dir, str(tmp_path)))
        == first_run_rows
    )
    assert len(Warehouse(spark, str(tmp_path)).superseded_folders()) == len(
        DERIVED_TABLES
    )


def test_report_scans_links_once_and_prunes_columns(spark, sample_dir):
    plan = get_executed_plan(report.report_from_wiki(read_wiki(spark, sample_dir)))
    assert plan.count("FileScan parquet [pl_from") == 1
    for forbidden in (
        "Python",
        "CartesianProduct",
        "NestedLoop",
        "cl_sortkey",
        "page_len",
        "pl_from_namespace",
    ):
        assert forbidden not in plan
