"""Resolve redirect chains to their final target pages."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelag.functions.dates import calendar_gap
from pagelag.operators.joins import dimension_join, salted_join
from pagelag.plans.links import alias_as_source_pages, rename_link_columns
from pagelag.plans.pages import select_dated_pages, page_day
from pagelag.plans.rules import STANDARD_RULES
from pagelag.sources.scratch import materialize, materialize_with_count, release
from pagelag.sources.tables import Wiki

RESOLVED = "resolved"
UNCLEAR = "unclear"
BROKEN = "broken"
LOOP = "loop"

_IS_REDIRECT = "page_is_redirect <=> 1"


def resolve_redirects(wiki: Wiki) -> DataFrame:
    """Return each redirect's ``status`` and, if it is ``resolved``, its final page and hop count.

    A chain is ``unclear`` if it contains a redirect without exactly one target, ``broken`` if it ends at a
    missing page, and a ``loop`` if it enters a cycle. Pointer jumping doubles the distance covered on each
    pass, so a chain of n redirects takes about log2(n) passes. Once a pass terminates no additional chains,
    only loops remain.
    """
    is_pending = F.col("status").isNull()
    redirect_targets = materialize(_get_redirect_targets(wiki))
    state, n_pending = materialize_with_count(
        _resolve_first_hop(wiki, redirect_targets), is_pending
    )
    release(redirect_targets)
    prev_n_pending = math.inf
    while 0 < n_pending < prev_n_pending:
        prev_state, prev_n_pending = state, n_pending
        with_next_hop = salted_join(
            prev_state.filter(is_pending),
            prev_state.toDF("at", "next_status", "next_at", "next_hops"),
            "at",
        )
        advanced = with_next_hop.selectExpr(
            "page_id", "next_status", "next_at", "hops + next_hops"
        )
        state, n_pending = materialize_with_count(
            prev_state.filter(~is_pending).union(advanced), is_pending
        )
        release(prev_state)
    is_resolved = F.col("status") == RESOLVED
    return state.select(
        "page_id",
        F.coalesce("status", F.lit(LOOP)).alias("status"),
        F.when(is_resolved, F.col("at")).alias("final_page_id"),
        F.when(is_resolved, F.col("hops")).alias("hops"),
    )


def compute_staleness_through_redirects(wiki: Wiki) -> DataFrame:
    """Return each page's maximum gap with redirects resolved, the page causing it, and the direct-link gap."""
    content_pages = wiki.page.filter(f"NOT {_IS_REDIRECT}")
    page_dates = content_pages.select(
        F.col("page_id").alias("final_page_id"), page_day().alias("day")
    )
    resolved_redirects = salted_join(
        resolve_redirects(wiki), page_dates, "final_page_id"
    ).join(wiki.page, "page_id")

    # Map each title to its final page first, so the links table is still joined only once.
    title_key = ["page_title", "page_namespace"]
    target_lookup = content_pages.select(
        *title_key, page_day(), "page_id", F.lit(True)
    ).union(resolved_redirects.select(*title_key, "day", "final_page_id", F.lit(False)))
    target_lookup = target_lookup.toDF(
        *STANDARD_RULES.target_key, "day", "landing_id", "is_direct"
    )
    by_source = dimension_join(
        rename_link_columns(wiki.pagelinks), target_lookup, STANDARD_RULES.target_key
    ).groupBy("source_page_id")
    latest_targets = by_source.agg(
        F.max(F.struct("day", "landing_id")).alias("newest"),
        F.max(F.when(F.col("is_direct"), F.col("day"))).alias("direct_day"),
    )
    source_day = F.col("source_last_modified")
    direct_day = F.col("direct_day")
    outdated_pages = latest_targets.join(
        alias_as_source_pages(select_dated_pages(content_pages)), "source_page_id"
    ).filter(F.col("newest.day") > source_day)
    return outdated_pages.select(
        F.col("source_page_id").alias("page_id"),
        calendar_gap(F.col("newest.day"), source_day).alias("days_outdated"),
        F.col("newest.landing_id").alias("newer_page_id"),
        F.when(direct_day > source_day, calendar_gap(direct_day, source_day)).alias(
            "direct_days"
        ),
    )


def _get_redirect_ids(wiki: Wiki) -> DataFrame:
    return wiki.page.filter(_IS_REDIRECT).select("page_id")


def _get_redirect_targets(wiki: Wiki) -> DataFrame:
    """Return the target namespace and title of each redirect that has exactly one distinct target."""
    target = F.struct("pl_namespace", "pl_title")
    all_links = wiki.pagelinks.withColumnRenamed("pl_from", "page_id")
    redirect_links = dimension_join(
        all_links, _get_redirect_ids(wiki), "page_id", "left_semi"
    )
    unique_targets = redirect_links.groupBy("page_id").agg(
        F.when(F.min(target) == F.max(target), F.min(target)).alias("target")
    )
    return unique_targets.dropna().select("page_id", "target.*")


def _resolve_first_hop(wiki: Wiki, redirect_targets: DataFrame) -> DataFrame:
    """Return the page each redirect reaches in one hop as ``at``. Status is null if that is another redirect."""
    pages = wiki.page.selectExpr(
        "page_namespace", "page_title", "page_id", _IS_REDIRECT
    )
    pages = pages.toDF("pl_namespace", "pl_title", "at", "goes_on")
    target_pages = salted_join(
        redirect_targets, pages, ["pl_title", "pl_namespace"], "left"
    )
    status = (
        F.when(F.col("pl_title").isNull(), UNCLEAR)
        .when(F.col("at").isNull(), BROKEN)
        .when(~F.col("goes_on"), RESOLVED)
    )
    first_hops = _get_redirect_ids(wiki).join(target_pages, "page_id", "left")
    return first_hops.select(
        "page_id", status.alias("status"), "at", F.lit(1).alias("hops")
    )
