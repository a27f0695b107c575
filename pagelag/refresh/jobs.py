"""Jobs that refresh a warehouse, or compare the loaded tables of a data folder with its archived dumps."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelag.dumps.sources import LandingFolder, LineArchive
from pagelag.dumps.validation import profile_lines, validate_dumps
from pagelag.functions.file_names import dump_file_name
from pagelag.operators.changes import compare_by_key
from pagelag.plans.rebuild import attach_missing_tables, bootstrap_warehouse
from pagelag.plans.report import report_from_wiki
from pagelag.plans.staleness import compute_wiki_staleness
from pagelag.refresh import daily, incremental, ledger, page_versions
from pagelag.schemas import BASE_TABLES, DEFAULT_WIKI, LEDGER_TABLE, REQUIRED_COLUMNS
from pagelag.session import run_in_parallel
from pagelag.sources.scratch import materialize
from pagelag.sources.tables import Wiki, read_table, read_wiki, create_small_dataframe
from pagelag.sources.warehouse import Warehouse

# Fallback snapshot date for a loaded page table that has no ledger entry.
DEFAULT_SNAPSHOT_DATE = date(1970, 1, 1)


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    landing: str,
    warehouse: str | None = None,
    wiki: str = DEFAULT_WIKI,
) -> DataFrame:
    """Reload the stale tables from the gzipped dumps in ``landing``, rebuild, and return the stored report.

    A new warehouse is bootstrapped from the data folder's loaded tables and ledger.
    """
    target = bootstrap_warehouse(Warehouse(spark, warehouse), data_dir)
    daily.refresh(
        target,
        read_table(spark, data_dir, "dump_index"),
        LandingFolder(spark, landing, wiki),
    )
    return target.read("category_report")


def first_load(
    spark: SparkSession,
    data_dir: str,
    landing: str,
    warehouse: str | None = None,
    wiki: str = DEFAULT_WIKI,
) -> DataFrame:
    """Populate an empty warehouse from the gzipped dumps in ``landing``, and return a status per base table."""
    target = Warehouse(spark, warehouse)
    outcomes = daily.refresh(
        target,
        read_table(spark, data_dir, "dump_index"),
        LandingFolder(spark, landing, wiki),
    )
    schema = {
        "table_name": "string",
        "listed_date": "date",
        "status": "string",
        "reason": "string",
    }
    statuses = create_small_dataframe(spark, outcomes, schema).drop("reason")
    return statuses.join(
        daily.get_table_states(target.snapshot(), list(BASE_TABLES)),
        "table_name",
        "left",
    )


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of the latest dump loaded into each table."""
    return ledger.get_latest_load_dates(read_table(spark, data_dir, LEDGER_TABLE))


def stale_tables(
    spark: SparkSession, data_dir: str, wiki: str = DEFAULT_WIKI
) -> DataFrame:
    """For every poll of the wiki, report which base tables have a newer dump upstream than the ledger records."""
    return ledger.find_stale_tables(
        read_table(spark, data_dir, "dump_index"),
        read_table(spark, data_dir, LEDGER_TABLE),
        wiki,
    )


def dump_inventory(
    spark: SparkSession, data_dir: str, wiki: str = DEFAULT_WIKI
) -> DataFrame:
    """Reconcile listed, landed and loaded dumps to show what is blocking a refresh."""
    polls, lines, ledger_df = (
        read_table(spark, data_dir, name)
        for name in ("dump_index", "dump_lines", LEDGER_TABLE)
    )
    wiki_lines = lines.filter(
        F.col("file_name").isin([dump_file_name(wiki, table) for table in BASE_TABLES])
    )
    return ledger.build_dump_inventory(
        polls, validate_dumps(profile_lines(wiki_lines).distinct()), ledger_df, wiki
    )


def update_ledger(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    wiki: str = DEFAULT_WIKI,
) -> DataFrame:
    """Record the latest poll's stale tables as loaded, and return each table's date before and after.

    Use this for tables that were reloaded externally; a refresh updates the ledger itself.
    """
    with Warehouse(spark, warehouse).transaction() as transaction:
        attach_missing_tables(transaction, data_dir)
        previous_ledger = ledger.load_stored_ledger(transaction)
        poll_status = ledger.get_latest_poll_status(
            read_table(spark, data_dir, "dump_index"), previous_ledger, wiki
        )
        reloaded = {
            table: listed_date
            for table, (listed_date, status) in poll_status.items()
            if status == ledger.STALE
        }
        ledger.record_loads(transaction, reloaded)
    previous_dates = ledger.get_latest_load_dates(previous_ledger).toDF(
        "table_name", "previous_date"
    )
    current_dates = ledger.get_latest_load_dates(
        ledger.load_stored_ledger(transaction)
    ).toDF("table_name", "date_inserted")
    return current_dates.join(previous_dates, "table_name", "left").select(
        "table_name",
        "previous_date",
        "date_inserted",
        F.col("table_name").isin(*reloaded).alias("updated"),
    )


def ledger_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Replay all polls into a stored history, and return each dump's validity interval per wiki and table."""
    with Warehouse(spark, warehouse).transaction() as transaction:
        ledger.record_sightings(transaction, read_table(spark, data_dir, "dump_index"))
    return ledger.build_ledger_history(transaction.read(ledger.SIGHTINGS_TABLE))


def page_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    wiki: str = DEFAULT_WIKI,
) -> DataFrame:
    """Merge the latest valid page dump into the stored page table, and return the merge action for each page."""
    archive = _open_archive(spark, data_dir, wiki)
    dump, _ = archive.newest_sound("page")
    with Warehouse(spark, warehouse).transaction() as transaction:
        attach_missing_tables(transaction, data_dir)
        return page_versions.merge_pages(
            transaction, archive.read(dump) if dump else transaction.read("page")
        )


def page_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    wiki: str = DEFAULT_WIKI,
) -> DataFrame:
    """Store one validity interval per page version (SCD Type 2), from the loaded table and all later valid dumps."""
    archive = _open_archive(spark, data_dir, wiki)
    with Warehouse(spark, warehouse).transaction() as transaction:
        if page_versions.HISTORY_TABLE not in transaction:
            attach_missing_tables(transaction, data_dir)
            snapshot_date = ledger.collect_ledger_dates(transaction).get(
                "page", DEFAULT_SNAPSHOT_DATE
            )
            page_versions.record_snapshot(
                transaction, transaction.read("page"), snapshot_date
            )
        first_date, *applied_dates = page_versions.get_snapshot_dates(transaction)
        pending_dates = [
            dump_date
            for dump_date in archive.dates("page")
            if dump_date > first_date and dump_date not in applied_dates
        ]
        for dump in archive.check_all(
            ("page", dump_date) for dump_date in pending_dates
        ):
            if dump.is_sound:
                page_versions.record_snapshot(
                    transaction, archive.read(dump), dump.dump_date
                )
    return transaction.read(page_versions.HISTORY_TABLE)


def link_changes(
    spark: SparkSession, data_dir: str, wiki: str = DEFAULT_WIKI
) -> DataFrame:
    """Return the links added and removed between the loaded link table and the latest valid link dump."""
    archive = _open_archive(spark, data_dir, wiki)
    loaded_links = read_table(spark, data_dir, "pagelinks")
    dump, _ = archive.newest_sound("pagelinks")
    if dump is None:
        return incremental.diff_links(loaded_links.limit(0), loaded_links.limit(0))
    return incremental.diff_links(loaded_links, archive.read(dump))


def staleness_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    wiki: str = DEFAULT_WIKI,
) -> DataFrame:
    """Store the loaded wiki's staleness, update it from the latest dumps, and return the old and new gaps."""
    old_wiki = read_wiki(spark, data_dir)
    target = Warehouse(spark, warehouse)
    staleness = compute_wiki_staleness(old_wiki.page, old_wiki.pagelinks)
    store_old = partial(target.store, incremental.WIKI_STALENESS_TABLE, staleness)
    parse_new = partial(
        _with_latest_dumps,
        old_wiki,
        _open_archive(spark, data_dir, wiki),
        ["page", "pagelinks"],
    )
    old_staleness, new_wiki = run_in_parallel(spark, [store_old, parse_new])
    with target.transaction() as transaction:
        incremental.update_staleness(transaction, new_wiki)
    return compare_by_key(
        old_staleness, target.read(incremental.WIKI_STALENESS_TABLE), ["page_id"]
    ).select(
        "page_id",
        F.col("old.days_outdated").alias("old_days"),
        F.col("new.days_outdated").alias("new_days"),
        "action",
    )


def report_changes(
    spark: SparkSession, data_dir: str, wiki: str = DEFAULT_WIKI
) -> DataFrame:
    """Preview how the latest valid dumps would change the main report, without loading them."""
    old_wiki = read_wiki(spark, data_dir)
    new_wiki = _with_latest_dumps(
        old_wiki, _open_archive(spark, data_dir, wiki), list(BASE_TABLES)
    )
    return incremental.diff_reports(
        report_from_wiki(old_wiki), report_from_wiki(new_wiki)
    )


def _open_archive(spark: SparkSession, data_dir: str, wiki: str) -> LineArchive:
    return LineArchive(read_table(spark, data_dir, "dump_lines"), wiki)


def _with_latest_dumps(loaded: Wiki, archive: LineArchive, tables: list[str]) -> Wiki:
    """Replace each table with its latest valid dump, if any. Dumps are parsed once, into scratch tables."""

    def read_latest(table: str) -> DataFrame:
        dump, _ = archive.newest_sound(table)
        return (
            materialize(archive.read(dump).select(*REQUIRED_COLUMNS[table]))
            if dump
            else loaded.table(table)
        )

    latest_dfs = run_in_parallel(
        archive.spark, [partial(read_latest, table) for table in tables]
    )
    return loaded.with_tables(**dict(zip(tables, latest_dfs, strict=True)))
