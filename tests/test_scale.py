"""Tests for large-input code paths: sampling, salting and range bucketing, with automatic broadcast joins disabled."""

from pathlib import Path

import pytest
from pagelag.operators import joins
from pagelag.plans import jobs as plans
from pagelag.plans.pages import join_member_pages, select_memberships
from pagelag.refresh import jobs as refresh
from tests.support import (
    get_job_test_id,
    get_largest_partition_share,
    get_physical_plans,
    count_column_scans,
    override_settings,
    spy,
)


@pytest.fixture
def few_tasks(spark, as_if_large):
    """Use the large-input code paths with few shuffle partitions, for jobs that shuffle hundreds of times."""
    with override_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize(
    "job",
    [plans.category_report, plans.category_report_as_written],
    ids=get_job_test_id,
)
def test_report_scans_each_table_once_and_broadcasts_only_bounded_tables(
    spark, as_if_large, sample_dir, written, monkeypatch, job
):
    sampling_calls = spy(monkeypatch, joins, "_sample_hot_keys")
    job(spark, sample_dir)
    plan = get_physical_plans(written)
    assert [
        count_column_scans(column, plan)
        for column in ("pl_from", "page_touched", "cl_to", "cat_title")
    ] == [1] * 4
    assert len(sampling_calls) == 1
    lines = [line for line in plan.splitlines() if "- Filter " not in line]
    broadcast_inputs = [
        lines[i + 1] for i, line in enumerate(lines) if "+- BroadcastExchange" in line
    ]
    # Ranking an unbounded number of tied pages also broadcasts the bucket offsets, whose count has a fixed upper bound.
    bounded_markers = [
        "TakeOrderedAndProject(limit=10,",
        *([" _offset#"] if job is plans.category_report_as_written else []),
    ]
    assert broadcast_inputs and all(
        any(marker in line for marker in bounded_markers) for line in broadcast_inputs
    )


def test_membership_join_spreads_hot_key_without_aqe(spark, as_if_large):
    categorylinks_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS cl_from", "string(id) AS cl_to"
    )
    with override_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        pages_df = spark.range(30_000).toDF("page_id")
        joined_df = join_member_pages(
            select_memberships(categorylinks_df).distinct(), pages_df, categorylinks_df
        )
        assert joined_df.count() == 30_000
        assert get_largest_partition_share(joined_df) < 0.05
