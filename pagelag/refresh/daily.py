"""The daily refresh: check the latest index page, reload stale tables and rebuild the report.

Loads, derived tables and ledger rows are published in one atomic commit. If a run fails before the commit,
readers still see the previous state, and the next run finds the same tables stale and retries.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelag.dumps.sources import Dump, DumpSource
from pagelag.plans.rebuild import rebuild_derived
from pagelag.plans.rules import STANDARD_RULES, ReportRules
from pagelag.refresh.ledger import (
    STALE,
    UNLISTED,
    get_latest_poll_status,
    get_latest_load_dates,
    record_loads,
    load_stored_ledger,
)
from pagelag.schemas import BASE_TABLES
from pagelag.sources.tables import create_small_dataframe
from pagelag.sources.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

LOADED, FAILED = "loaded", "failed"


class RefreshOutcome(NamedTuple):
    """The refresh result for one table: ``unlisted``, ``current``, ``loaded``, or ``failed`` with a reason."""

    table_name: str
    listed_date: date | None
    status: str
    reason: str | None = None


def refresh(
    warehouse: Warehouse,
    polls: DataFrame,
    dump_source: DumpSource,
    rules: ReportRules = STANDARD_RULES,
) -> list[RefreshOutcome]:
    """Reload the tables for which the latest poll lists a newer dump, then rebuild the derived tables.

    Stale tables are loaded atomically: one missing or corrupt dump aborts every load. Tables that the index
    page does not list are skipped. If no table is stale, nothing is written. In an empty warehouse
    every listed table is stale, so this also performs the initial load.
    """
    with warehouse.transaction() as transaction:
        poll_status = get_latest_poll_status(
            polls, load_stored_ledger(transaction), dump_source.wiki
        )
        outcomes = {
            table: RefreshOutcome(table, listed_date, status)
            for table, (listed_date, status) in poll_status.items()
        }
        new_dumps = dump_source.load_all(
            transaction,
            [
                (table, listed_date)
                for table, (listed_date, status) in poll_status.items()
                if status == STALE
            ],
        )
        all_valid = all(dump.is_sound for dump in new_dumps)
        if all_valid:
            finalize_loads(transaction, new_dumps, rules)
    for dump in new_dumps:
        reason = (
            None
            if all_valid
            else dump.problem or "called off: another dump was refused"
        )
        outcomes[dump.table] = RefreshOutcome(
            dump.table, dump.dump_date, LOADED if all_valid else FAILED, reason
        )
    for outcome in outcomes.values():
        log.log(
            logging.WARNING if outcome.status in (UNLISTED, FAILED) else logging.INFO,
            "%s",
            outcome,
        )
    return list(outcomes.values())


def finalize_loads(
    transaction: Transaction, dumps: Sequence[Dump], rules: ReportRules
) -> None:
    """After loading ``dumps``, rebuild the derived tables once if all four base tables exist, and update the ledger."""
    if dumps and all(table in transaction for table in BASE_TABLES):
        rebuild_derived(transaction, rules)
    record_loads(transaction, {dump.table: dump.dump_date for dump in dumps})


def get_table_states(snapshot: Snapshot, table_names: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` for each named table in the snapshot, along with ``ledger_date`` for base tables."""
    empty_df = create_small_dataframe(
        snapshot.warehouse.spark, [], {"table_name": "string", "n_rows": "bigint"}
    )
    row_counts = (
        snapshot.read(name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("n_rows")
        )
        for name in table_names
        if name in snapshot
    )
    ledger_dates = get_latest_load_dates(load_stored_ledger(snapshot)).filter(
        F.col("table_name").isin(*BASE_TABLES)
    )
    return reduce(DataFrame.unionByName, row_counts, empty_df).join(
        ledger_dates, "table_name", "left"
    )
