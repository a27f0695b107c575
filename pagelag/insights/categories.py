"""Category-level insights: editor worklists, staleness statistics and link flow between categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelag.functions.dates import calendar_gap
from pagelag.operators.joins import dimension_join
from pagelag.operators.ranking import top_per_group
from pagelag.plans.links import deduplicate_links, rename_link_columns
from pagelag.plans.pages import (
    select_dated_pages,
    join_member_pages,
    get_largest_categories,
    get_distinct_memberships,
)
from pagelag.plans.rules import STANDARD_RULES
from pagelag.plans.staleness import compute_staleness_with_cause, compute_wiki_staleness
from pagelag.sources.tables import Wiki


def build_worklist(wiki: Wiki, pages_per_category: int = 5) -> DataFrame:
    """Return the most outdated pages per category, each with the newer linked page that causes its staleness."""
    outdated_pages = compute_staleness_with_cause(
        rename_link_columns(wiki.pagelinks), select_dated_pages(wiki.page)
    )
    members = join_member_pages(
        get_distinct_memberships(wiki, None), outdated_pages, wiki.categorylinks
    )
    sort_order = [F.desc("days_outdated"), F.desc("page_id")]
    top_pages = top_per_group(
        members, ["category_id"], sort_order, pages_per_category, "position"
    )
    return top_pages.select("category_id", "position", *outdated_pages.columns)


def summarize_staleness(wiki: Wiki) -> DataFrame:
    """Compute each category's share of outdated members and the mean, exact median and maximum of their gaps."""
    pages = wiki.page.select("page_id").join(
        compute_wiki_staleness(wiki.page, wiki.pagelinks), "page_id", "left"
    )
    by_category = join_member_pages(
        get_distinct_memberships(wiki, None), pages, wiki.categorylinks
    ).groupBy("category_id")
    category_stats = by_category.agg(
        F.count("*").alias("n_pages"),
        F.count("days_outdated").alias("n_outdated"),
        (F.count("days_outdated") / F.count("*")).alias("outdated_share"),
        F.avg("days_outdated").alias("mean_days"),
        # Spark merges partial counts per distinct gap, so the aggregation buffer is bounded by the date range.
        F.median("days_outdated").alias("median_days"),
        F.max("days_outdated").alias("max_days"),
    )
    categories = get_largest_categories(wiki.category, None).select(
        "category_id", "category_title"
    )
    return categories.join(category_stats, "category_id", "left").fillna(
        0, ["n_pages", "n_outdated"]
    )


def compute_link_flow(wiki: Wiki) -> DataFrame:
    """Return link count, outdated link count and mean gap for each ordered pair of the ten largest categories."""
    memberships_by_page = get_distinct_memberships(wiki, STANDARD_RULES.top_n).groupBy(
        "page_id"
    )
    pages = select_dated_pages(wiki.page).join(
        memberships_by_page.agg(
            F.sort_array(F.collect_list("category_id")).alias("categories")
        ),
        "page_id",
    )
    sources = pages.select("page_id", "page_last_modified", "categories")
    targets = pages.select("page_title", "page_namespace", *sources.columns)
    sources = sources.toDF("source_page_id", "source_day", "source_set")
    targets = targets.toDF(
        *STANDARD_RULES.target_key, "target_page_id", "target_day", "target_set"
    )
    links = rename_link_columns(wiki.pagelinks)
    with_targets = dimension_join(
        deduplicate_links(links), targets, STANDARD_RULES.target_key, like=links
    )
    edges = dimension_join(with_targets, sources, "source_page_id", like=links).filter(
        "source_page_id <> target_page_id"
    )

    # Pre-aggregate edges by pair of category sets, so only the aggregates are exploded into category pairs.
    gap = calendar_gap(F.col("target_day"), F.col("source_day"))
    flows = edges.groupBy("source_set", "target_set").agg(
        F.count("*").alias("n_links"),
        F.count_if(gap > 0).alias("n_outdated"),
        F.sum(F.when(gap > 0, gap)).alias("total_days"),
    )
    for side in ("source", "target"):
        flows = flows.withColumn(f"{side}_category_id", F.explode(f"{side}_set"))
    return flows.groupBy("source_category_id", "target_category_id").agg(
        F.sum("n_links").alias("n_links"),
        F.sum("n_outdated").alias("n_outdated"),
        F.try_divide(F.sum("total_days"), F.sum("n_outdated")).alias("mean_days"),
    )
