"""Detect changes to links, staleness and the report between two snapshots of a wiki."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelag.operators.changes import (
    build_changeset,
    compare_by_key,
    symmetric_difference,
)
from pagelag.plans.staleness import compute_wiki_staleness
from pagelag.sources.tables import Wiki
from pagelag.sources.warehouse import Transaction

WIKI_STALENESS_TABLE = "wiki_staleness"


def diff_links(old_pagelinks: DataFrame, new_pagelinks: DataFrame) -> DataFrame:
    """Return the links that were ``added`` or ``removed``, ignoring the denormalised ``pl_from_namespace``."""
    key_columns = ["pl_from", "pl_namespace", "pl_title"]
    return symmetric_difference(
        old_pagelinks.select(*key_columns), new_pagelinks.select(*key_columns)
    )


def update_staleness(transaction: Transaction, new_wiki: Wiki) -> None:
    """Sync the stored ``wiki_staleness`` with a new snapshot, upserting and deleting only the rows that differ.

    Dumps are full snapshots, so finding the changed links would require shuffling both link tables. Recomputing
    every page's gap requires one scan of the new links and none of the old.
    """
    comparison = compare_by_key(
        transaction.read(WIKI_STALENESS_TABLE),
        compute_wiki_staleness(new_wiki.page, new_wiki.pagelinks),
        ["page_id"],
    )
    transaction.merge(
        WIKI_STALENESS_TABLE, build_changeset(comparison, ["page_id"]), ["page_id"]
    )


def diff_reports(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Return each category's old and new rank, most outdated page and gap, along with the change type."""
    column_aliases = {
        "category_rank": "rank",
        "most_outdated_page_id": "page_id",
        "days_outdated": "days",
    }
    change_type = (
        F.when(F.col("action") == "insert", "entered")
        .when(F.col("action") == "delete", "left")
        .when(
            F.col("old.most_outdated_page_id") == F.col("new.most_outdated_page_id"),
            "same_winner",
        )
        .otherwise("new_winner")
    )
    return compare_by_key(old_report, new_report, ["category_id"]).select(
        "category_id",
        change_type.alias("change"),
        *(
            F.col(f"{side}.{column}").alias(f"{side}_{alias}")
            for column, alias in column_aliases.items()
            for side in ("old", "new")
        ),
    )
