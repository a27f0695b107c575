"""Full rebuild of a warehouse's five derived tables from its base tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelag.plans.links import page_links
from pagelag.plans.pages import deduplicate_pages, page_metadata
from pagelag.plans.report import (
    build_category_candidates,
    category_report,
    join_category_size,
    report_from_wiki,
)
from pagelag.plans.rules import STANDARD_RULES, ReportRules
from pagelag.plans.staleness import compute_page_staleness
from pagelag.schemas import BASE_TABLES, DERIVED_TABLES, LEDGER_TABLE
from pagelag.session import run_in_parallel
from pagelag.sources.files import Folder
from pagelag.sources.tables import Wiki, read_wiki, get_table_path, get_table_schema
from pagelag.sources.warehouse import Snapshot, Transaction, Warehouse

_PAGE_ID_COLUMN_BY_TABLE = {
    "page_metadata": "page_id",
    "page_links": "source_page_id",
    "page_staleness": "source_page_id",
    "category_candidates": "page_id",
    "category_report": "most_outdated_page_id",
}


def rebuild_derived(
    transaction: Transaction, rules: ReportRules = STANDARD_RULES
) -> None:
    """Overwrite all five derived tables. They become visible atomically when the transaction commits."""
    wiki = Wiki(transaction.read)

    def write_links() -> DataFrame:
        return transaction.replace(
            "page_links", page_links(wiki.pagelinks, rules)
        ).drop("link_position")

    def write_metadata() -> DataFrame:
        return transaction.replace("page_metadata", page_metadata(wiki, rules))

    links, metadata = run_in_parallel(
        transaction.warehouse.spark, [write_links, write_metadata]
    )
    # The stored links are clustered by target, so shuffling their titles takes far fewer bytes than for raw links.
    staleness = transaction.replace(
        "page_staleness",
        compute_page_staleness(links, deduplicate_pages(metadata), rules),
    )
    candidates = build_category_candidates(
        join_category_size(metadata, wiki.category, rules), staleness
    )
    candidates = transaction.replace("category_candidates", candidates)
    transaction.replace("category_report", category_report(candidates, rules))


def attach_missing_tables(transaction: Transaction, data_dir: str) -> None:
    """Attach any base or ledger tables in ``data_dir`` that are missing from the warehouse, without copying them."""
    for table in (*BASE_TABLES, LEDGER_TABLE):
        path = get_table_path(data_dir, table)
        if (
            table not in transaction
            and Folder(transaction.warehouse.spark, path).exists()
        ):
            transaction.attach(table, path, get_table_schema(table))


def bootstrap_warehouse(
    warehouse: Warehouse, data_dir: str, rules: ReportRules = STANDARD_RULES
) -> Warehouse:
    """Initialize a warehouse from the tables in ``data_dir``. A fully initialized warehouse is left unchanged."""
    with warehouse.transaction() as transaction:
        attach_missing_tables(transaction, data_dir)
        if any(table not in transaction for table in DERIVED_TABLES):
            rebuild_derived(transaction, rules)
    return warehouse


def get_or_build_report(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Return the stored report. If it is missing, build and write only that table from ``data_dir``."""
    if "category_report" in warehouse.snapshot():
        return warehouse.read("category_report")
    return warehouse.store(
        "category_report", report_from_wiki(read_wiki(warehouse.spark, data_dir))
    )


def compute_control_totals(snapshot: Snapshot) -> DataFrame:
    """Return each derived table's row count, distinct page count and total days outdated, to reconcile a rebuild."""

    def compute_table_totals(table_name: str) -> DataFrame:
        df = snapshot.read(table_name)
        days_outdated = (
            F.col("days_outdated")
            if "days_outdated" in df.columns
            else F.lit(None).cast("bigint")
        )
        return df.agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.count_distinct(_PAGE_ID_COLUMN_BY_TABLE[table_name]).alias("n_pages"),
            F.sum(days_outdated).alias("total_days"),
        )

    return reduce(DataFrame.unionByName, map(compute_table_totals, DERIVED_TABLES))
