"""Track page changes across snapshots, as a merge (SCD Type 1) or as a version history (SCD Type 2)."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelag.dumps.rows import conform_to_schema
from pagelag.operators.changes import build_changeset, compare_by_key
from pagelag.sources.scratch import materialize, release
from pagelag.sources.warehouse import Transaction

HISTORY_TABLE = "page_history"

# Columns used for change detection. The others, such as page_random, are internal metadata.
TRACKED_COLUMNS = ["page_namespace", "page_title", "page_touched"]


def merge_pages(transaction: Transaction, snapshot: DataFrame) -> DataFrame:
    """Merge a full snapshot into the stored ``page`` table, writing only the rows that differ.

    Returns one row per old or new page: its ``action`` based on the tracked columns, their latest
    values, and ``old_title`` if it was renamed.
    """
    stored_pages = transaction.read("page")
    comparison = materialize(
        compare_by_key(
            stored_pages,
            conform_to_schema(snapshot, dict(stored_pages.dtypes)),
            ["page_id"],
        )
    )
    transaction.merge("page", build_changeset(comparison, ["page_id"]), ["page_id"])

    old_values, new_values = (
        F.struct(*(f"{side}.{column}" for column in TRACKED_COLUMNS))
        for side in ("old", "new")
    )
    is_matched = F.col("action").isin("keep", "update")
    is_renamed = is_matched & ~F.col("old.page_title").eqNullSafe(
        F.col("new.page_title")
    )
    return comparison.select(
        "page_id",
        F.when(is_matched & (old_values == new_values), "keep")
        .otherwise(F.col("action"))
        .alias("action"),
        *(F.coalesce("new", "old")[column].alias(column) for column in TRACKED_COLUMNS),
        F.when(is_renamed, F.col("old.page_title")).alias("old_title"),
    )


def get_snapshot_dates(transaction: Transaction) -> list[date]:
    """Return the dates of the snapshots already applied to the stored history, in ascending order."""
    return [
        date.fromisoformat(iso_date)
        for iso_date in transaction.marks.get(HISTORY_TABLE, "").split()
    ]


def record_snapshot(
    transaction: Transaction, snapshot: DataFrame, snapshot_date: date
) -> None:
    """Apply the page snapshot for ``snapshot_date`` to ``page_history``. Snapshots may arrive in any order.

    Dates that were already applied are skipped, so reruns are idempotent. For a late-arriving snapshot, the history
    is rolled back to that date, and the later snapshots, reconstructed from the history itself, are replayed.
    """
    applied_dates = get_snapshot_dates(transaction)
    if snapshot_date in applied_dates:
        return
    snapshots = {snapshot_date: snapshot}
    later_dates = [day for day in applied_dates if day > snapshot_date]
    if later_dates:
        history = transaction.read(HISTORY_TABLE)
        snapshots |= {day: _versions_as_of(history, day) for day in later_dates}
        reopened = history.withColumn(
            "valid_to", F.when(F.col("valid_to") < snapshot_date, F.col("valid_to"))
        )
        transaction.replace(
            HISTORY_TABLE, reopened.filter(F.col("valid_from") < snapshot_date)
        )
    for effective_date, pages in snapshots.items():
        _extend_history(
            transaction, pages.select("page_id", *TRACKED_COLUMNS), effective_date
        )
    transaction.marks[HISTORY_TABLE] = " ".join(
        day.isoformat() for day in sorted([*applied_dates, snapshot_date])
    )


def _extend_history(
    transaction: Transaction, pages: DataFrame, effective_date: date
) -> None:
    """Close the versions that were updated or deleted on ``effective_date``, and open new ones."""
    if HISTORY_TABLE not in transaction:
        transaction.replace(HISTORY_TABLE, _open_versions(pages, effective_date))
        return
    current_versions = transaction.read(HISTORY_TABLE).filter(
        F.col("valid_to").isNull()
    )
    comparison = compare_by_key(
        current_versions.select(*pages.columns), pages, ["page_id"]
    )
    changes = materialize(comparison.filter(F.col("action") != "keep").drop("old"))
    closed_versions = current_versions.join(changes, "page_id", "left_semi").withColumn(
        "valid_to", F.lit(effective_date)
    )
    new_versions = _open_versions(
        changes.filter(F.col("action") != "delete").select("page_id", "new.*"),
        effective_date,
    )
    transaction.merge(
        HISTORY_TABLE,
        closed_versions.unionByName(new_versions),
        ["page_id", "valid_from"],
    )
    release(changes)


def _versions_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    return history.filter(
        (F.col("valid_from") <= as_of_date)
        & (F.col("valid_to").isNull() | (F.col("valid_to") > as_of_date))
    )


def _open_versions(pages: DataFrame, effective_date: date) -> DataFrame:
    validity_columns = F.lit(effective_date).alias("valid_from"), F.lit(None).cast(
        "date"
    ).alias("valid_to")
    return pages.select("page_id", *validity_columns, *TRACKED_COLUMNS)
