"""Page-level insights: the page catalog, the most outdated links and the causes of staleness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelag.functions.dates import calendar_gap, numeric_gap
from pagelag.operators.ranking import filter_max_per_group
from pagelag.plans.links import (
    alias_as_source_pages,
    deduplicate_links,
    join_link_source,
    join_link_target,
    rename_link_columns,
)
from pagelag.plans.pages import (
    select_dated_pages,
    select_memberships,
    get_pages_in_scope,
)
from pagelag.plans.rules import ReportRules
from pagelag.plans.staleness import compute_link_gaps
from pagelag.sources.tables import Wiki

_LINK_COUNT_COLUMNS = ["n_links_out", "n_links_broken", "n_links_in"]


def build_page_catalog(wiki: Wiki) -> DataFrame:
    """Return each page's last-modified date, sorted categories, and outgoing, broken and incoming link counts."""
    raw_links = rename_link_columns(wiki.pagelinks)
    pages = select_dated_pages(wiki.page)
    with_sources = join_link_source(deduplicate_links(raw_links), pages, like=raw_links)
    links = join_link_target(with_sources, pages, how="left", like=raw_links)
    # Each link contributes to both its source and its target, so one pass over the links yields all three counts.
    source_values = "source_page_id, 1, int(target_page_id IS NULL), 0"
    target_values = "target_page_id, 0, 0, 1"
    endpoints = links.selectExpr(f"stack(2, {source_values}, {target_values})").toDF(
        "page_id", *_LINK_COUNT_COLUMNS
    )
    link_counts = endpoints.groupBy("page_id").agg(
        *(F.sum(name).alias(name) for name in _LINK_COUNT_COLUMNS)
    )
    categories = (
        select_memberships(wiki.categorylinks)
        .groupBy("page_id")
        .agg(F.collect_set("category_title").alias("set"))
    )
    catalog = (
        pages.join(categories, "page_id", "left")
        .join(link_counts, "page_id", "left")
        .fillna(0, _LINK_COUNT_COLUMNS)
    )
    return catalog.select(
        "page_id",
        "page_namespace",
        "page_title",
        "page_last_modified",
        F.coalesce(F.sort_array("set"), F.array()).alias("categories"),
        *_LINK_COUNT_COLUMNS,
    )


def find_worst_links(wiki: Wiki) -> DataFrame:
    """Return the links with the maximum gap for each outdated page, along with the number of tied links."""
    gaps = compute_link_gaps(
        rename_link_columns(wiki.pagelinks),
        select_dated_pages(wiki.page),
        "target_page_title",
    )
    max_gap_links = filter_max_per_group(gaps, ["source_page_id"], "days_outdated")
    return max_gap_links.select(
        "source_page_id",
        "target_page_id",
        "target_page_title",
        "days_outdated",
        "n_tied",
    )


def find_staleness_causes(wiki: Wiki) -> DataFrame:
    """Return each page that causes staleness, with its affected and sole-cause counts and total and maximum gap."""
    gaps = compute_link_gaps(
        rename_link_columns(wiki.pagelinks), select_dated_pages(wiki.page)
    )
    target_stats = gaps.groupBy("target_page_id").agg(
        F.count("*").alias("n_sources"),
        F.sum("days_outdated").alias("total_days"),
        F.max("days_outdated").alias("max_days"),
    )
    sole_target = F.when(F.count("*") == 1, F.max("target_page_id"))
    sources = gaps.groupBy("source_page_id").agg(sole_target.alias("target_page_id"))
    sole_cause_counts = sources.groupBy("target_page_id").agg(
        F.count("*").alias("n_sole_cause")
    )
    titles = wiki.page.select("page_id", "page_title").toDF(
        "target_page_id", "target_page_title"
    )
    causes = (
        target_stats.join(titles, "target_page_id")
        .join(sole_cause_counts, "target_page_id", "left")
        .fillna(0, "n_sole_cause")
    )
    return causes.select(
        *titles.columns, "n_sources", "n_sole_cause", "total_days", "max_days"
    )


def compute_rule_impact(wiki: Wiki) -> DataFrame:
    """Compute each in-scope page's maximum calendar and numeric gap under strict and title-only matching.

    Strict matches are a subset of the title-only (loose) matches, so one join yields all four metrics.
    """
    pages = get_pages_in_scope(wiki)
    matches = join_link_target(
        rename_link_columns(wiki.pagelinks), pages, ReportRules(match_namespace=False)
    )
    target_day = F.col("target_last_modified")
    source_day = F.col("source_last_modified")
    latest_target_dates = matches.groupBy("source_page_id").agg(
        F.max(
            F.when(F.col("found_namespace") == F.col("target_namespace"), target_day)
        ).alias("strict"),
        F.max(target_day).alias("loose"),
    )
    gap_columns = (
        F.when(
            F.col(match_mode) > source_day, gap_fn(F.col(match_mode), source_day)
        ).alias(f"{unit}_{match_mode}")
        for unit, gap_fn in [("calendar", calendar_gap), ("numeric", numeric_gap)]
        for match_mode in ("strict", "loose")
    )
    outdated_pages = latest_target_dates.join(
        alias_as_source_pages(pages), "source_page_id"
    ).filter(F.col("loose") > source_day)
    return outdated_pages.select(F.col("source_page_id").alias("page_id"), *gap_columns)
