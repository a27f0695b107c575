"""Maintain the ledger, an append-only log of the dumps loaded into each table, and compare polls against it."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelag.dumps.listing import (
    get_latest_poll,
    filter_polls_by_wiki,
    get_tracked_dumps,
)
from pagelag.functions.dates import parse_iso_date
from pagelag.functions.file_names import match_tracked_table
from pagelag.schemas import BASE_TABLES, INPUT_TABLES, LEDGER_TABLE
from pagelag.sources.tables import create_small_dataframe
from pagelag.sources.warehouse import Snapshot, Transaction

UNLISTED = "unlisted"
STALE = "stale"
CURRENT = "current"

SIGHTINGS_TABLE = "dump_sightings"

_DUMP_VERSION_KEY = ["wiki_name", "table_name", "dump_date"]


def get_latest_load_dates(ledger: DataFrame) -> DataFrame:
    """Return each table's ``ledger_date``: its maximum date in the ledger, so the value never decreases."""
    return ledger.groupBy("table_name").agg(
        F.max(parse_iso_date(F.col("date_inserted"))).alias("ledger_date")
    )


def load_stored_ledger(snapshot: Snapshot) -> DataFrame:
    """Read the warehouse's ledger, which is empty before the initial load."""
    return snapshot.read_or_empty(LEDGER_TABLE, INPUT_TABLES[LEDGER_TABLE])


def collect_ledger_dates(snapshot: Snapshot) -> dict[str, date]:
    """Collect the ledger date of each base table that has one."""
    return dict(_base_table_ledger(load_stored_ledger(snapshot)).dropna().collect())


def record_loads(transaction: Transaction, dump_dates: Mapping[str, date]) -> None:
    """Append the dump date of each newly loaded table to the ledger."""
    if dump_dates:
        entries = create_small_dataframe(
            transaction.warehouse.spark, dump_dates.items(), INPUT_TABLES[LEDGER_TABLE]
        )
        transaction.append(LEDGER_TABLE, entries.coalesce(1))


def find_stale_tables(polls: DataFrame, ledger: DataFrame, wiki: str) -> DataFrame:
    """For every poll of ``wiki`` and every base table, report whether a newer dump is available.

    The status is ``unlisted`` if the index page has no date, ``stale`` if the table was never loaded or the
    listed date is strictly later than the ledger date, and ``current`` otherwise.
    """
    wiki_polls = filter_polls_by_wiki(polls, wiki)
    expected = wiki_polls.select(
        "fetch_id", F.explode(F.lit(list(BASE_TABLES))).alias("table_name")
    )
    listed = get_tracked_dumps(wiki_polls).select(
        "fetch_id", "table_name", "listed_date"
    )
    by_poll_and_table = listed.unionByName(expected, allowMissingColumns=True).groupBy(
        "fetch_id", "table_name"
    )
    listed_dates = by_poll_and_table.agg(F.max("listed_date").alias("listed_date"))
    status = (
        F.when(F.col("listed_date").isNull(), UNLISTED)
        .when(F.col("listed_date") <= F.col("ledger_date"), CURRENT)
        .otherwise(STALE)
    )
    joined = listed_dates.join(
        F.broadcast(_base_table_ledger(ledger)), "table_name", "left"
    )
    return joined.select(
        "fetch_id", "table_name", "listed_date", "ledger_date", status.alias("status")
    )


def get_latest_poll_status(
    polls: DataFrame, ledger: DataFrame, wiki: str
) -> dict[str, tuple[date | None, str]]:
    """Return each base table's listed date and status in the latest poll. If there is no poll, all are unlisted."""
    rows = find_stale_tables(get_latest_poll(polls, wiki), ledger, wiki).collect()
    status_by_table = {row.table_name: (row.listed_date, row.status) for row in rows}
    return {
        table: status_by_table.get(table, (None, UNLISTED)) for table in BASE_TABLES
    }


def build_dump_inventory(
    polls: DataFrame, validation_results: DataFrame, ledger: DataFrame, wiki: str
) -> DataFrame:
    """Return every listed or landed dump of a wiki's base tables, with its status.

    ``n_polls`` counts the polls that listed the dump. ``condition`` is its validation status, or ``absent``.
    ``is_pending`` is true if it is newer than the table's ledger date, or if the table was never loaded.
    """
    join_keys = ["table_name", "dump_date"]
    listings = get_tracked_dumps(filter_polls_by_wiki(polls, wiki)).withColumnRenamed(
        "listed_date", "dump_date"
    )
    listed = listings.groupBy(*join_keys).agg(F.count("*").alias("n_polls"))
    landed = validation_results.withColumn(
        "table_name", match_tracked_table(F.lit(wiki), F.col("file_name"))
    )
    dumps = listed.join(
        landed.filter(F.col("table_name").isNotNull()), join_keys, "full"
    )
    return dumps.join(
        F.broadcast(_base_table_ledger(ledger)), "table_name", "left"
    ).select(
        *join_keys,
        F.coalesce("n_polls", F.lit(0)).alias("n_polls"),
        F.coalesce("status", F.lit("absent")).alias("condition"),
        F.coalesce(F.col("dump_date") > F.col("ledger_date"), F.lit(True)).alias(
            "is_pending"
        ),
    )


def record_sightings(transaction: Transaction, polls: DataFrame) -> None:
    """Append the first poll that listed each dump date to ``dump_sightings``. Existing rows are never updated."""
    sightings = _deduplicate_sightings(
        get_tracked_dumps(polls).withColumnRenamed("listed_date", "dump_date")
    )
    if SIGHTINGS_TABLE in transaction:
        sightings = sightings.join(
            transaction.read(SIGHTINGS_TABLE), sightings.columns, "left_anti"
        )
    transaction.append(SIGHTINGS_TABLE, sightings)


def build_ledger_history(sightings: DataFrame) -> DataFrame:
    """Return the interval during which each dump was the latest known version for its wiki and table.

    A date first seen after a later one came from a cached index page and was never current. Each window
    partition has one row per dump date, regardless of how often the wiki is polled.
    """
    window = Window.partitionBy("wiki_name", "table_name").orderBy(
        "fetched_at", "fetch_id"
    )
    with_running_max = _deduplicate_sightings(sightings).withColumn(
        "newest", F.max("dump_date").over(window)
    )
    return with_running_max.filter(F.col("dump_date") == F.col("newest")).select(
        *_DUMP_VERSION_KEY,
        "fetch_id",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(window).alias("valid_to"),
    )


def _base_table_ledger(ledger: DataFrame) -> DataFrame:
    """Return the base tables' ledger dates. With at most one row per table, this is safe to broadcast or collect."""
    return get_latest_load_dates(ledger.filter(F.col("table_name").isin(*BASE_TABLES)))


def _deduplicate_sightings(sightings: DataFrame) -> DataFrame:
    first_fetch = F.min(F.struct("fetched_at", "fetch_id"))
    return (
        sightings.groupBy(*_DUMP_VERSION_KEY)
        .agg(first_fetch.alias("first"))
        .select(*_DUMP_VERSION_KEY, "first.*")
    )
