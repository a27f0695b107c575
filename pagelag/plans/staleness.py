"""Compute page staleness: how far pages lag behind the pages they link to.

Throughout, ``links`` has the schema of :func:`pagelag.plans.links.rename_link_columns` and may contain duplicates.
``pages`` has one row per eligible link endpoint, with the schema of :func:`pagelag.plans.pages.select_dated_pages`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelag.operators.numbering import replicate_rows
from pagelag.operators.ranking import max_score_per_group
from pagelag.plans.links import (
    alias_as_source_pages,
    join_link_endpoints,
    join_link_target,
    rename_link_columns,
)
from pagelag.plans.pages import select_dated_pages
from pagelag.plans.rules import STANDARD_RULES, ReportRules

STALENESS_COLUMNS = ["source_page_id", "source_page_title", "days_outdated"]


def filter_newer_targets(
    dated_links: DataFrame, rules: ReportRules = STANDARD_RULES
) -> DataFrame:
    """Keep links whose target was modified on a strictly later date, and add the gap as ``days_outdated``."""
    target_date = F.col("target_last_modified")
    source_date = F.col("source_last_modified")
    return dated_links.filter(target_date > source_date).withColumn(
        "days_outdated", rules.gap(target_date, source_date)
    )


def find_outdated_links(
    links: DataFrame, pages: DataFrame, rules: ReportRules = STANDARD_RULES
) -> DataFrame:
    """Return the distinct links to newer pages, with the gap and the id, title and date of both endpoints."""
    columns = [
        f"{endpoint}_{name}"
        for endpoint in ("source", "target")
        for name in ("page_id", "page_title", "last_modified")
    ]
    outdated_links = filter_newer_targets(
        join_link_endpoints(links, pages, rules), rules
    )
    return outdated_links.select(*columns, "days_outdated").distinct()


def compute_link_gaps(
    links: DataFrame,
    pages: DataFrame,
    *extra_columns: str,
    rules: ReportRules = STANDARD_RULES,
) -> DataFrame:
    """Like :func:`find_outdated_links`, but select only both ids, the gap and ``extra_columns`` to avoid shuffling titles."""
    outdated_links = filter_newer_targets(
        join_link_endpoints(links, pages, rules), rules
    )
    # Filter explicitly: Spark would infer this for only some consumers of the result, then rerun the joins for each.
    resolved_links = outdated_links.filter(F.col("target_page_id").isNotNull())
    return resolved_links.select(
        "source_page_id", "target_page_id", "days_outdated", *extra_columns
    ).distinct()


def compute_page_staleness(
    links: DataFrame, pages: DataFrame, rules: ReportRules = STANDARD_RULES
) -> DataFrame:
    """Return each outdated page with its maximum gap, with one row per tied target if ``rules.repeat_ties`` is set."""
    return explode_ties(compute_staleness_with_tie_counts(links, pages, rules))


def compute_staleness_with_tie_counts(
    links: DataFrame, pages: DataFrame, rules: ReportRules = STANDARD_RULES
) -> DataFrame:
    """Return one row per outdated page. If ``rules.repeat_ties`` is set, ``n_tied`` counts its tied targets.

    The maximum gap is the gap to the newest target. Without ``repeat_ties``, the links are therefore shuffled only
    once, for the target join, and are aggregated to one row per source before the source's date is joined.
    """
    if rules.repeat_ties:
        gaps = compute_link_gaps(links, pages, "source_page_title", rules=rules)
        return max_score_per_group(
            gaps, ["source_page_id", "source_page_title"], "days_outdated"
        )
    by_source = join_link_target(links, pages, rules).groupBy("source_page_id")
    latest_targets = by_source.agg(
        F.max("target_last_modified").alias("target_last_modified")
    )
    return filter_newer_targets(
        latest_targets.join(alias_as_source_pages(pages), "source_page_id"), rules
    ).select(*STALENESS_COLUMNS)


def explode_ties(df: DataFrame) -> DataFrame:
    """Replicate each row ``n_tied`` times and drop that column. Return the input unchanged if the column is absent."""
    return (
        replicate_rows(df, F.col("n_tied"), "copy").drop("n_tied", "copy")
        if "n_tied" in df.columns
        else df
    )


def compute_wiki_staleness(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Return ``page_id`` and ``days_outdated`` for every outdated page in the base tables, categorised or not."""
    staleness = compute_page_staleness(
        rename_link_columns(pagelinks), select_dated_pages(page)
    )
    return staleness.select(F.col("source_page_id").alias("page_id"), "days_outdated")


def compute_staleness_with_cause(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each outdated page with its maximum gap and ``newer_page_id``, the highest target id with that gap."""
    by_source = join_link_target(links, pages).groupBy("source_page_id")
    latest_targets = by_source.agg(
        F.max(F.struct("target_last_modified", "target_page_id")).alias("newest")
    )
    dated_links = latest_targets.select("source_page_id", "newest.*").join(
        alias_as_source_pages(pages), "source_page_id"
    )
    return filter_newer_targets(dated_links).select(
        F.col("source_page_id").alias("page_id"),
        F.col("source_page_title").alias("page_title"),
        "days_outdated",
        F.col("target_page_id").alias("newer_page_id"),
    )
