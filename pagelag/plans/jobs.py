"""Jobs that build the report and its derived tables from a data directory.

Jobs that write a table take a warehouse root path, overwrite the table there and return it as read back
from storage. If no path is given, they use a new warehouse in scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from pagelag.operators.ranking import descending_sort_key, top_rows
from pagelag.plans import links, pages, rebuild, report, staleness
from pagelag.plans.rules import ALL_CATEGORIES_RULES, AS_WRITTEN_RULES, STANDARD_RULES
from pagelag.schemas import DERIVED_TABLES
from pagelag.session import run_in_parallel
from pagelag.sources.scratch import materialize, release
from pagelag.sources.tables import read_table, read_wiki
from pagelag.sources.warehouse import Warehouse

QUICK_RUN_LINKS = 100_000
PREVIEW_ROWS = 10


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest categories, ranked by stored page count. They define the scope of the report."""
    category = read_table(spark, data_dir, "category").select(
        "cat_id", "cat_title", "cat_pages"
    )
    return top_rows(
        category,
        [descending_sort_key("cat_pages"), "cat_id"],
        STANDARD_RULES.top_n,
        "size_rank",
    )


def page_metadata(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write page title, namespace and last-modified date for each membership in the ten largest categories."""
    return Warehouse(spark, warehouse).store(
        "page_metadata", pages.page_metadata(read_wiki(spark, data_dir))
    )


def page_links(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write all distinct links, numbered per target."""
    numbered_links = links.page_links(read_table(spark, data_dir, "pagelinks"))
    return Warehouse(spark, warehouse).store("page_links", numbered_links)


def outdated_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links to newer pages within the ten largest categories, with both endpoints and the date gap."""
    wiki = read_wiki(spark, data_dir)
    return staleness.find_outdated_links(
        links.rename_link_columns(wiki.pagelinks), pages.get_pages_in_scope(wiki)
    )


def page_staleness(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the maximum date gap for each outdated page in the ten largest categories."""
    return Warehouse(spark, warehouse).store(
        "page_staleness", report.staleness_from_wiki(read_wiki(spark, data_dir))
    )


def preview_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most outdated pages as a preview of the staleness table."""
    staleness_order = [
        descending_sort_key("days_outdated"),
        descending_sort_key("source_page_id"),
    ]
    top_pages = top_rows(
        report.staleness_from_wiki(read_wiki(spark, data_dir)),
        staleness_order,
        PREVIEW_ROWS,
        "position",
    )
    return top_pages.select("position", *staleness.STALENESS_COLUMNS)


def category_candidates(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the outdated pages in each of the ten largest categories."""
    candidates = report.candidates_from_wiki(read_wiki(spark, data_dir))
    return Warehouse(spark, warehouse).store("category_candidates", candidates)


def category_report(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the main report: the ten largest categories, ranked, each with its most outdated page."""
    return Warehouse(spark, warehouse).store(
        "category_report", report.report_from_wiki(read_wiki(spark, data_dir))
    )


def category_report_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main report for all categories instead of the ten largest."""
    return report.report_from_wiki(read_wiki(spark, data_dir), ALL_CATEGORIES_RULES)


def rebuild_derived(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild and write all five derived tables in one commit, and return their control totals.

    The tables are also registered as views, so Spark SQL can query them by name in this session.
    """
    target_warehouse = Warehouse(spark, warehouse)
    with target_warehouse.transaction() as transaction:
        rebuild.attach_missing_tables(transaction, data_dir)
        rebuild.rebuild_derived(transaction)
    snapshot = target_warehouse.snapshot()
    snapshot.register_views(DERIVED_TABLES)
    return rebuild.compute_control_totals(snapshot)


def page_links_as_written(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write all distinct links, numbered per target title across namespaces."""
    numbered_links = links.page_links(
        read_table(spark, data_dir, "pagelinks"), AS_WRITTEN_RULES
    )
    return Warehouse(spark, warehouse).store("page_links_as_written", numbered_links)


def cap_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100,000 links by title, source and namespace, as a deterministic subset for quick runs."""
    return links.limit_page_links(
        read_table(spark, data_dir, "pagelinks"), QUICK_RUN_LINKS, AS_WRITTEN_RULES
    )


def outdated_links_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outdated links within the ten largest categories, using title-only matches and numeric gaps."""
    wiki = read_wiki(spark, data_dir)
    return staleness.find_outdated_links(
        links.rename_link_columns(wiki.pagelinks),
        pages.get_pages_in_scope(wiki),
        AS_WRITTEN_RULES,
    )


def page_staleness_as_written(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write page staleness using title-only matches and numeric gaps, with one row per tied target."""
    staleness_df = report.staleness_from_wiki(
        read_wiki(spark, data_dir), AS_WRITTEN_RULES
    )
    return Warehouse(spark, warehouse).store("page_staleness_as_written", staleness_df)


def category_candidates_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top category's outdated pages, using title-only matches and numeric gaps and keeping ties."""
    return report.candidates_from_wiki(read_wiki(spark, data_dir), AS_WRITTEN_RULES)


def category_report_as_written(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the candidates and report with title-only matches, numeric gaps and ties kept; return the report."""
    candidates = materialize(
        report.counted_candidates_from_wiki(
            read_wiki(spark, data_dir), AS_WRITTEN_RULES
        )
    )
    with Warehouse(spark, warehouse).transaction() as transaction:
        writes = [
            lambda: transaction.replace(
                "category_candidates_as_written", staleness.explode_ties(candidates)
            ),
            lambda: transaction.replace(
                "category_report_as_written",
                report.category_report(candidates, AS_WRITTEN_RULES),
            ),
        ]
        _, report_df = run_in_parallel(spark, writes)
    release(candidates)
    return report_df
