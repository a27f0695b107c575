"""Jobs that return an intermediate stage of the report, for debugging why a page is included or missing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelag.operators import ranking
from pagelag.plans import links, pages, report, staleness
from pagelag.plans.rules import AS_WRITTEN_RULES, STANDARD_RULES
from pagelag.sources.tables import read_table, read_wiki


def page_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page with the date parsed from ``page_touched``, or null if it is not a valid date."""
    return pages.select_dated_pages(read_table(spark, data_dir, "page"))


def categorised_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per page and category title, before the scope filter is applied."""
    categorylinks = read_table(spark, data_dir, "categorylinks")
    memberships = pages.select_memberships(categorylinks).distinct()
    return pages.join_member_pages(
        memberships, page_days(spark, data_dir), categorylinks
    )


def top_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct memberships of the ten largest categories, whether or not the page exists."""
    return pages.get_distinct_memberships(
        read_wiki(spark, data_dir), STANDARD_RULES.top_n
    )


def sized_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page metadata joined with the stored size of each membership's category."""
    wiki = read_wiki(spark, data_dir)
    return report.join_category_size(pages.page_metadata(wiki), wiki.category)


def pages_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pages that are eligible as a link source or target in the report."""
    return pages.get_pages_in_scope(read_wiki(spark, data_dir))


def link_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link table as the report reads it, with columns renamed and duplicates retained."""
    return links.rename_link_columns(read_table(spark, data_dir, "pagelinks"))


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links deduplicated by source and target."""
    return links.deduplicate_links(link_rows(spark, data_dir))


def links_from_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct links whose source is in scope, with the source's title, namespace and date."""
    links_df = link_rows(spark, data_dir).drop("source_namespace")
    return links.join_link_source(links_df, pages_in_scope(spark, data_dir)).distinct()


def links_into_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct links whose target is in scope, with the target's id and date."""
    links_df = link_rows(spark, data_dir).drop("source_namespace")
    return links.join_link_target(links_df, pages_in_scope(spark, data_dir)).distinct()


def links_to_newer_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every link in the wiki whose target is newer than its source, including out-of-scope links."""
    return staleness.find_outdated_links(
        link_rows(spark, data_dir), page_days(spark, data_dir)
    )


def gaps_in_both_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap of every outdated link, in calendar days and as a difference of ``yyyyMMdd`` numbers."""
    numeric_gap = AS_WRITTEN_RULES.gap(
        F.col("target_last_modified"), F.col("source_last_modified")
    )
    outdated_links = links_to_newer_pages(spark, data_dir)
    return outdated_links.select(
        "source_page_id",
        "target_page_id",
        "days_outdated",
        numeric_gap.alias("numeric_gap"),
    )


def largest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum gap of every outdated page in the wiki."""
    wiki = read_wiki(spark, data_dir)
    return staleness.compute_wiki_staleness(wiki.page, wiki.pagelinks)


def outdated_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top categories' members that link to a newer page, whether or not that page is in scope."""
    outdated_pages = staleness.compute_page_staleness(
        link_rows(spark, data_dir), page_days(spark, data_dir)
    )
    return report.build_category_candidates(
        top_memberships(spark, data_dir), outdated_pages
    )


def tied_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pages tied for the maximum gap in each top category, before tie-breaking."""
    return ranking.filter_max_per_group(
        report.candidates_from_wiki(read_wiki(spark, data_dir)),
        ["category_id"],
        "days_outdated",
    )


def winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single most outdated page of each top category, before the categories are ranked."""
    return report.most_outdated_per_category(
        report.candidates_from_wiki(read_wiki(spark, data_dir))
    )
