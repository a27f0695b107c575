"""Ingesting page dumps line by line, in any order, keeping the newest known version of every page.

A data line can only be read with its dump's header, and no header is ever known to be final, because a
late line may still fall into a gap in it. So all lines are kept, and whenever a dump's header changes,
that dump alone is parsed again. The parsed pages of every dump are kept too, since a page that was read with
a wrong header may have displaced the right one of any older dump.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelag.dumps.headers import DUMP_KEY, extract_dump_headers, is_header_candidate
from pagelag.dumps.rows import split_tuples
from pagelag.dumps.validation import bad_lines
from pagelag.functions.dump_syntax import profile_line, cast_field
from pagelag.functions.file_names import dump_file_name
from pagelag.operators.changes import symmetric_difference
from pagelag.operators.joins import dimension_join
from pagelag.schemas import BASE_TABLES, REQUIRED_COLUMNS
from pagelag.session import run_in_parallel, get_shuffle_partitions
from pagelag.sources.warehouse import Transaction, Warehouse
from pagelag.streaming.sink import run_available_now
from pagelag.streaming.totals import AggregateTable

LINES = "page_dump_lines"
HEADER_LINES = "page_dump_header_lines"
HEADERS = "page_dump_headers"
VERSIONS = "page_dump_versions"
QUARANTINE = "page_dump_quarantine"

_PAGE_COLUMNS = {name: BASE_TABLES["page"][name] for name in REQUIRED_COLUMNS["page"]}
_VERSION = ["dump_date", "page_namespace", "page_title", "page_touched"]

LATEST_PAGES = AggregateTable(
    "latest_pages",
    key=["page_id"],
    columns={"page_id": "bigint", "dump_date": "date"} | _PAGE_COLUMNS,
    combine={name: f"max(struct({', '.join(_VERSION)})).{name}" for name in _VERSION},
)


def ingest_page_dumps(lines: DataFrame, warehouse: Warehouse, wiki: str) -> DataFrame:
    """Upsert the pages of a stream of dump lines into ``latest_pages``, and quarantine the bad lines."""
    run_available_now(
        lines.filter(F.col("file_name") == dump_file_name(wiki, "page")),
        warehouse,
        LATEST_PAGES.table,
        _ingest_batch,
    )
    return LATEST_PAGES.read(warehouse)


def _ingest_batch(transaction: Transaction, batch: DataFrame) -> None:
    # The page dumps may lie in just a few of the batch's files, and parsing is the costly part.
    spread = batch.repartition(get_shuffle_partitions(batch.sparkSession))
    arrived = transaction.append(
        LINES, spread.select("*", profile_line(F.col("line_text")))
    )
    changed_dumps = _update_headers(transaction, arrived)
    reread = F.col("dump_date").isin(changed_dumps)
    headers = transaction.read(HEADERS)
    pending = arrived.filter(~reread).unionByName(
        transaction.read(LINES).filter(reread)
    )

    def has_misread_rows(table: str) -> bool:
        return (
            bool(changed_dumps) and not transaction.read(table).filter(reread).isEmpty()
        )

    def store_pages() -> None:
        pages = _pages(pending, headers)
        if has_misread_rows(VERSIONS):
            versions = transaction.replace(
                VERSIONS, transaction.read(VERSIONS).filter(~reread).unionByName(pages)
            )
            transaction.replace(LATEST_PAGES.table, LATEST_PAGES.reduce(versions))
        else:
            LATEST_PAGES.add(transaction, transaction.append(VERSIONS, pages))

    def store_quarantine() -> None:
        bad = bad_lines(pending, headers).distinct()
        if has_misread_rows(QUARANTINE):
            transaction.replace(
                QUARANTINE,
                transaction.read(QUARANTINE).filter(~reread).unionByName(bad),
            )
        else:
            transaction.merge(QUARANTINE, bad, [*DUMP_KEY, "line_no"])

    run_in_parallel(transaction.warehouse.spark, [store_pages, store_quarantine])


def _update_headers(transaction: Transaction, arrived: DataFrame) -> list[date]:
    """Store the headers as now known, and return the dumps whose header differs from the stored one."""
    header_lines = arrived.filter(is_header_candidate(F.col("line_text"))).distinct()
    if HEADERS not in transaction:
        transaction.replace(
            HEADERS,
            extract_dump_headers(transaction.replace(HEADER_LINES, header_lines)),
        )
        return []
    header_lines = transaction.read(HEADER_LINES).unionByName(header_lines).distinct()
    before = transaction.read(HEADERS)
    after = transaction.replace(
        HEADERS, extract_dump_headers(transaction.replace(HEADER_LINES, header_lines))
    )
    return [
        row.dump_date
        for row in symmetric_difference(before, after)
        .select("dump_date")
        .distinct()
        .collect()
    ]


def _pages(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """The pages on the good lines of all dumps that declare the needed columns, each by its own header."""
    places = (
        F.array_position("columns.column_name", name).cast("int")
        for name in _PAGE_COLUMNS
    )
    layouts = headers.select(
        *DUMP_KEY, F.size("columns").alias("width"), F.array(*places).alias("places")
    )
    good_lines = dimension_join(
        lines, layouts.filter(F.array_min("places") > 0), [*DUMP_KEY, "width"]
    )
    typed = (
        cast_field(F.element_at("values", F.col("places")[i]), data_type).alias(name)
        for i, (name, data_type) in enumerate(_PAGE_COLUMNS.items())
    )
    # The generator keeps the filter from being pushed below the parsing, which would then run twice.
    pages = split_tuples(good_lines, "dump_date", "places").select(
        "dump_date", F.inline(F.array(F.struct(*typed)))
    )
    return pages.filter(F.col("page_id").isNotNull())
