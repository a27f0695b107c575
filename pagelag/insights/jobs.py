"""Job entry points for auditing and analyzing the wiki in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pagelag.insights import audits, categories, estimates, pages
from pagelag.sources.tables import read_table, read_wiki
from pagelag.sources.warehouse import Warehouse


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows, invalid dates, ambiguous titles and duplicates in the loaded tables."""
    return audits.audit_integrity(read_wiki(spark, data_dir))


def category_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored category sizes with actual member counts, and show whether drift changes the top ten."""
    return audits.audit_category_sizes(read_wiki(spark, data_dir))


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing link targets with the number of pages that link to each."""
    return audits.find_wanted_pages(read_wiki(spark, data_dir))


def link_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match broken link targets to existing page titles."""
    return audits.suggest_link_repairs(read_wiki(spark, data_dir))


def page_catalog(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write each page's last-modified date, categories and link counts to the warehouse."""
    return Warehouse(spark, warehouse).store(
        "page_catalog", pages.build_page_catalog(read_wiki(spark, data_dir))
    )


def worst_links_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links with the maximum gap for each outdated page, including ties."""
    return pages.find_worst_links(read_wiki(spark, data_dir))


def staleness_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that make other pages outdated, and count how often each is the sole cause."""
    return pages.find_staleness_causes(read_wiki(spark, data_dir))


def staleness_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how numeric date gaps and title-only matching each affect a page's staleness."""
    return pages.compute_rule_impact(read_wiki(spark, data_dir))


def category_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an editor worklist of the five most outdated pages in each category."""
    return categories.build_worklist(read_wiki(spark, data_dir))


def category_staleness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute staleness statistics for each category."""
    return categories.summarize_staleness(read_wiki(spark, data_dir))


def category_link_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and outdated links between the ten largest categories."""
    return categories.compute_link_flow(read_wiki(spark, data_dir))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pages that link into each category."""
    return estimates.estimate_category_reach(read_wiki(spark, data_dir))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of link staleness per namespace."""
    return estimates.estimate_gap_quantiles(read_wiki(spark, data_dir))


def approx_heavy_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find targets that receive at least 0.1% of all links; editing these makes the most pages outdated."""
    return estimates.find_heavy_hitter_targets(read_table(spark, data_dir, "pagelinks"))


def sample_link_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a uniform 10% sample of source pages, each with all of its links, for quick runs."""
    return estimates.sample_sources(read_table(spark, data_dir, "pagelinks"))
