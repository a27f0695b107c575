"""Jobs that read a table from a data directory as a stream.

Each job processes the files that arrived since its last run against the same warehouse and returns the stored
result. The result is independent of arrival order, batch size and restarts.
"""

from pyspark.sql import DataFrame, SparkSession

from pagelag.dumps.sources import LandingFolder
from pagelag.plans.pages import select_dated_pages
from pagelag.plans.rebuild import attach_missing_tables, get_or_build_report
from pagelag.refresh.daily import get_table_states
from pagelag.schemas import BASE_TABLES, DEFAULT_WIKI
from pagelag.sources.tables import read_wiki, stream_table
from pagelag.sources.warehouse import Warehouse
from pagelag.streaming import dump_pages, polls, totals


def refresh_stream(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    warehouse: str | None = None,
    wiki: str = DEFAULT_WIKI,
) -> DataFrame:
    """Refresh from the gzipped dumps in ``landing_dir`` as index pages arrive; return each base table's state."""
    target_warehouse = Warehouse(spark, warehouse)
    with target_warehouse.transaction() as transaction:
        attach_missing_tables(transaction, data_dir)
    index_pages = stream_table(spark, data_dir, "dump_index")
    polls.refresh_from_polls(
        index_pages, LandingFolder(spark, landing_dir, wiki), target_warehouse
    )
    return get_table_states(target_warehouse.snapshot(), list(BASE_TABLES)).select(
        "table_name", "ledger_date", "n_rows"
    )


def stream_dump_pages(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    wiki: str = DEFAULT_WIKI,
) -> DataFrame:
    """Ingest page dump lines as they arrive, keeping the latest known version of each page."""
    lines = stream_table(spark, data_dir, "dump_lines")
    return dump_pages.ingest_page_dumps(lines, Warehouse(spark, warehouse), wiki)


def stream_page_staleness(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Incrementally update page staleness by joining the link stream to the static page table."""
    links = stream_table(spark, data_dir, "pagelinks")
    wiki = read_wiki(spark, data_dir)
    return totals.track_staleness(
        links,
        select_dated_pages(wiki.page),
        Warehouse(spark, warehouse),
        like=wiki.pagelinks,
    )


def stream_category_growth(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count new members per category and month from an out-of-order stream of memberships."""
    memberships = stream_table(spark, data_dir, "categorylinks")
    return totals.track_category_growth(memberships, Warehouse(spark, warehouse))


def stream_lookup_traffic(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Evaluate a stream of lookup requests and count unfiltered requests and empty responses per hour."""
    target_warehouse = Warehouse(spark, warehouse)
    requests = stream_table(spark, data_dir, "lookup_requests")
    return totals.track_lookup_traffic(
        requests, get_or_build_report(target_warehouse, data_dir), target_warehouse
    )
