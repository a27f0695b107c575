"""Refresh a warehouse from a stream of polled dump index pages."""

from functools import partial

from pyspark.sql import DataFrame

from pagelag.dumps.listing import filter_polls_by_wiki, get_tracked_dumps
from pagelag.dumps.sources import Dump, DumpSource
from pagelag.plans.rules import STANDARD_RULES, ReportRules
from pagelag.refresh.daily import finalize_loads
from pagelag.refresh.ledger import collect_ledger_dates
from pagelag.schemas import BASE_TABLES
from pagelag.session import run_in_parallel
from pagelag.sources.tables import create_small_dataframe
from pagelag.sources.warehouse import Transaction, Warehouse
from pagelag.streaming.sink import run_available_now

SKIPPED_DUMPS_TABLE = "skipped_dumps"

_SKIPPED_DUMPS_SCHEMA = {
    "table_name": "string",
    "dump_date": "date",
    "problem": "string",
}


def refresh_from_polls(
    polls: DataFrame,
    dump_source: DumpSource,
    warehouse: Warehouse,
    rules: ReportRules = STANDARD_RULES,
) -> None:
    """Load the latest valid dump listed in any poll for each base table, then rebuild the derived tables.

    Only dumps newer than the ledger date are considered, so late and duplicate index pages have no effect.
    Unlike the daily refresh, tables are loaded independently: a missing or corrupt dump is recorded in
    ``skipped_dumps`` and does not block the others. It is retried if a later poll still lists it.
    """

    def load_listed_dumps(transaction: Transaction, batch_df: DataFrame) -> None:
        # Safe to collect: at most one row per base table and date, regardless of the number of polls.
        listed_dumps = (
            get_tracked_dumps(batch_df)
            .select("table_name", "listed_date")
            .distinct()
            .collect()
        )
        ledger_dates = collect_ledger_dates(transaction)

        def load_table(table: str) -> tuple[Dump | None, list[Dump]]:
            candidate_dates = [
                day
                for name, day in listed_dumps
                if name == table
                and (table not in ledger_dates or day > ledger_dates[table])
            ]
            return dump_source.load_newest(transaction, table, candidate_dates)

        load_results = run_in_parallel(
            warehouse.spark, [partial(load_table, table) for table in BASE_TABLES]
        )
        finalize_loads(transaction, [dump for dump, _ in load_results if dump], rules)
        if skipped := [
            (dump.table, dump.dump_date, dump.problem)
            for _, rejected in load_results
            for dump in rejected
        ]:
            skipped_df = create_small_dataframe(
                warehouse.spark, skipped, _SKIPPED_DUMPS_SCHEMA
            )
            transaction.merge(
                SKIPPED_DUMPS_TABLE, skipped_df, ["table_name", "dump_date"]
            )

    run_available_now(
        filter_polls_by_wiki(polls, dump_source.wiki),
        warehouse,
        "refresh",
        load_listed_dumps,
    )
