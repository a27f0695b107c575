"""Tests for the daily refresh, the ledger, and the jobs that compare loaded tables with newer dumps."""

from datetime import date, datetime
from pathlib import Path

import pytest

from pagelag.dumps.sources import LandingFolder
from pagelag.plans.rebuild import bootstrap_warehouse
from pagelag.plans.staleness import compute_wiki_staleness
from pagelag.refresh import daily, incremental, jobs, ledger
from pagelag.refresh import duckdb_sql as sql
from pagelag.schemas import BASE_TABLES, DERIVED_TABLES, INPUT_TABLES, LEDGER_TABLE
from pagelag.sources.tables import read_wiki, create_small_dataframe
from pagelag.sources.warehouse import Warehouse
from tests import wikis
from tests.support import (
    assert_matches_sql,
    get_job_test_id,
    get_physical_plans,
    collect_sorted_rows,
    count_column_scans,
)

FEBRUARY = date(2020, 2, 1)
JULY = date(2020, 7, 1)
GOLDEN_TABLES = wikis.make_golden_wiki()
CATEGORIES_WITH_LARGER_MUSIC = [
    (*row[:2], 900, *row[3:]) if row[1] == "Music" else row
    for row in GOLDEN_TABLES["wiki_category"]
]

CASES = [
    (jobs.read_ledger, sql.LEDGER_DATES),
    (jobs.stale_tables, sql.STALE_TABLES),
    (jobs.dump_inventory, sql.DUMP_INVENTORY),
    (jobs.update_ledger, sql.UPDATED_LEDGER),
    (jobs.ledger_history, sql.LEDGER_HISTORY),
    (jobs.page_merge, sql.PAGE_MERGE),
    (jobs.page_history, sql.PAGE_HISTORY),
    (jobs.link_changes, sql.LINK_CHANGES),
    (jobs.staleness_incremental, sql.STALENESS_CHANGES),
    (jobs.report_changes, sql.REPORT_CHANGES),
]


@pytest.mark.parametrize(("job", "statement"), CASES, ids=get_job_test_id)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), data_dir, statement)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse with the golden wiki loaded from the 1 February dumps."""
    load_dates = [(table, FEBRUARY) for table in BASE_TABLES]
    folder = wikis.write_data_dir(
        tmp_path / "data", table_dates=load_dates, **GOLDEN_TABLES
    )
    return bootstrap_warehouse(Warehouse(spark, str(tmp_path / "warehouse")), folder)


@pytest.fixture
def landing(tmp_path):
    wikis.write_landing_dump(
        tmp_path / "landing",
        "category",
        JULY,
        wikis.make_dump_lines("category", CATEGORIES_WITH_LARGER_MUSIC),
    )
    return tmp_path / "landing"


def make_poll_rows(**dump_dates):
    return [(1, "demowiki", datetime(2020, 7, 5), wikis.make_index_page(**dump_dates))]


def run_refresh(warehouse, landing, **dump_dates):
    polls_df = create_small_dataframe(
        warehouse.spark, make_poll_rows(**dump_dates), INPUT_TABLES["dump_index"]
    )
    outcomes = daily.refresh(
        warehouse, polls_df, LandingFolder(warehouse.spark, str(landing))
    )
    return [outcome.status for outcome in outcomes]


def read_ranked_titles(warehouse):
    return [
        row.category_title
        for row in warehouse.read("category_report").orderBy("category_rank").collect()
    ]


def list_files(folder):
    return sorted(Path(folder).rglob("*"))


def test_refresh_loads_only_newer_dumps_and_is_idempotent(warehouse, landing, tmp_path):
    tables_before = warehouse.snapshot().tables
    dump_dates = {"page": FEBRUARY, "pagelinks": date(2020, 1, 20), "category": JULY}
    assert run_refresh(warehouse, landing, **dump_dates) == [
        "current",
        "current",
        "loaded",
        "unlisted",
    ]
    snapshot_after = warehouse.snapshot()
    assert {
        name
        for name in tables_before
        if tables_before[name] != snapshot_after.tables[name]
    } == {"category", LEDGER_TABLE, *DERIVED_TABLES}
    assert ledger.collect_ledger_dates(snapshot_after) == dict.fromkeys(
        BASE_TABLES, FEBRUARY
    ) | {"category": JULY}
    assert read_ranked_titles(warehouse) == ["Music", "Science", "History", "Art"]

    files_before = list_files(tmp_path)
    assert run_refresh(warehouse, landing, **dump_dates) == [
        "current",
        "current",
        "current",
        "unlisted",
    ]
    assert list_files(tmp_path) == files_before


@pytest.mark.parametrize(
    "page_dump",
    [None, wikis.cut_short(wikis.make_dump_lines("page", GOLDEN_TABLES["wiki_page"]))],
)
def test_missing_or_corrupt_dump_aborts_all_loads(
    warehouse, landing, tmp_path, caplog, page_dump
):
    if page_dump:
        wikis.write_landing_dump(landing, "page", JULY, page_dump)
    files_before = list_files(tmp_path)
    assert run_refresh(warehouse, landing, page=JULY, category=JULY) == [
        "failed",
        "unlisted",
        "failed",
        "unlisted",
    ]
    assert list_files(tmp_path) == files_before
    assert "Refusing the page dump of 2020-07-01" in caplog.text


@pytest.mark.parametrize("stop", [OSError, KeyboardInterrupt])
def test_interrupted_refresh_commits_nothing_and_retry_succeeds(
    spark, warehouse, landing, stop
):
    class FailingWarehouse(Warehouse):
        def write_files(self, name, rows):
            if name == "category_report":
                raise stop
            return super().write_files(name, rows)

    snapshot_before = warehouse.snapshot()
    with pytest.raises(stop):
        run_refresh(FailingWarehouse(spark, warehouse.root), landing, category=JULY)
    assert warehouse.snapshot() == snapshot_before
    assert read_ranked_titles(warehouse)[0] == "Science"

    assert (
        run_refresh(Warehouse(spark, warehouse.root), landing, category=JULY)[2]
        == "loaded"
    )
    assert read_ranked_titles(warehouse)[0] == "Music"


def test_daily_refresh_bootstraps_from_data_dir(spark, tmp_path, landing):
    folder = wikis.write_data_dir(
        tmp_path / "data",
        dump_index=make_poll_rows(category=JULY),
        table_dates=None,
        **GOLDEN_TABLES,
    )
    report_df = jobs.daily_refresh(spark, folder, str(landing))
    assert collect_sorted_rows(report_df.select("category_rank", "category_title"))[
        0
    ] == (1, "Music")


def test_first_load_builds_derived_tables_once_all_base_tables_exist(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    warehouse_root = str(tmp_path / "warehouse")
    partial_dump_dates = dict.fromkeys(["page", "pagelinks", "category"], JULY)
    partial_dir = wikis.write_data_dir(
        tmp_path / "partial", dump_index=make_poll_rows(**partial_dump_dates)
    )
    complete_dir = wikis.write_data_dir(
        tmp_path / "complete",
        dump_index=make_poll_rows(categorylinks=JULY, **partial_dump_dates),
    )
    for table in partial_dump_dates:
        wikis.write_landing_dump(
            landing_dir,
            table,
            JULY,
            wikis.make_dump_lines(table, GOLDEN_TABLES[f"wiki_{table}"]),
        )

    failed_outcomes = collect_sorted_rows(
        jobs.first_load(spark, complete_dir, landing_dir, warehouse_root)
    )
    assert failed_outcomes == [
        (table, JULY, "failed", None, None) for table in sorted(BASE_TABLES)
    ]
    assert not Path(warehouse_root).exists()

    assert collect_sorted_rows(
        jobs.first_load(spark, partial_dir, landing_dir, warehouse_root)
    ) == [
        ("category", JULY, "loaded", 11, JULY),
        ("categorylinks", None, "unlisted", None, None),
        ("page", JULY, "loaded", 14, JULY),
        ("pagelinks", JULY, "loaded", 15, JULY),
    ]
    assert "category_report" not in Warehouse(spark, warehouse_root).snapshot()

    wikis.write_landing_dump(
        landing_dir,
        "categorylinks",
        JULY,
        wikis.make_dump_lines("categorylinks", GOLDEN_TABLES["wiki_categorylinks"]),
    )
    jobs.first_load(spark, complete_dir, landing_dir, warehouse_root)
    assert read_ranked_titles(Warehouse(spark, warehouse_root)) == [
        "Science",
        "History",
        "Art",
        "Music",
    ]


@pytest.mark.parametrize(
    "job", [jobs.page_history, jobs.ledger_history], ids=get_job_test_id
)
def test_history_jobs_are_idempotent(spark, awkward_dir, tmp_path, job):
    first_run = collect_sorted_rows(job(spark, awkward_dir, str(tmp_path)))
    assert collect_sorted_rows(job(spark, awkward_dir, str(tmp_path))) == first_run


def test_late_arriving_poll_corrects_ledger_history(spark, tmp_path):
    warehouse_root = str(tmp_path / "warehouse")
    jobs.ledger_history(
        spark,
        wikis.write_data_dir(tmp_path / "a", dump_index=make_poll_rows(page=JULY)),
        warehouse_root,
    )
    late_polls = [
        (2, "demowiki", datetime(2020, 7, 2), wikis.make_index_page(page=JULY))
    ]
    history_df = jobs.ledger_history(
        spark,
        wikis.write_data_dir(tmp_path / "b", dump_index=late_polls),
        warehouse_root,
    )
    assert collect_sorted_rows(history_df) == [
        ("demowiki", "page", JULY, 2, datetime(2020, 7, 2), None)
    ]


def test_update_ledger_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = collect_sorted_rows(
        jobs.update_ledger(spark, awkward_dir, str(tmp_path))
    )
    second_run = collect_sorted_rows(
        jobs.update_ledger(spark, awkward_dir, str(tmp_path))
    )
    assert second_run == [
        (table, load_date, load_date, False) for table, _, load_date, _ in first_run
    ]


def test_page_merge_syncs_stored_table_with_dump(spark, awkward_dir, tmp_path):
    jobs.page_merge(spark, awkward_dir, str(tmp_path))
    latest_rows_sql = sql.rows_for_date_sql("page", sql.latest_valid_date_sql("page"))
    assert_matches_sql(
        Warehouse(spark, str(tmp_path)).read("page"),
        awkward_dir,
        f"WITH {sql.DUMP_CTES} {latest_rows_sql}",
    )
    assert collect_sorted_rows(
        jobs.page_merge(spark, awkward_dir, str(tmp_path)).select("action").distinct()
    ) == [("keep",)]


def test_update_staleness_scans_new_links_once_and_writes_only_changed_rows(
    spark, golden_dir, tmp_path, written
):
    renamed_pages = [
        (*row[:2], "Missing", *row[3:]) if row[2] == "Ink" else row
        for row in GOLDEN_TABLES["wiki_page"]
    ]
    old_wiki = read_wiki(spark, golden_dir)
    new_wiki = read_wiki(
        spark,
        wikis.write_data_dir(tmp_path, **GOLDEN_TABLES | {"wiki_page": renamed_pages}),
    )
    old_staleness, new_staleness = (
        dict(compute_wiki_staleness(wiki.page, wiki.pagelinks).collect())
        for wiki in (old_wiki, new_wiki)
    )
    with Warehouse(spark).transaction() as transaction:
        transaction.replace(
            incremental.WIKI_STALENESS_TABLE,
            compute_wiki_staleness(old_wiki.page, old_wiki.pagelinks),
        )
        written.clear()
        incremental.update_staleness(transaction, new_wiki)
    assert (
        dict(transaction.read(incremental.WIKI_STALENESS_TABLE).collect())
        == new_staleness
        != old_staleness
    )
    (changes_df,) = written
    assert {row.page_id for row in changes_df.collect()} == {
        page_id for page_id, _ in old_staleness.items() ^ new_staleness.items()
    }
    assert count_column_scans("pl_from", get_physical_plans(written)) == 1


def test_late_arriving_dump_is_backfilled_into_page_history(spark, tmp_path):
    april, may, june = (date(2020, month, 1) for month in (4, 5, 6))
    titles_by_date = {april: ["B"], may: ["C", "Stays"], june: ["C", "Stays"]}
    initial_tables = {
        "wiki_page": [wikis.page(0, "A"), wikis.page(1, "Stays")],
        "table_dates": [("page", FEBRUARY)],
    }
    for dump_date in (june, april, may):
        pages = [
            wikis.page(page_id, title)
            for page_id, title in enumerate(titles_by_date[dump_date])
        ]
        lines = wikis.make_archive_rows(
            "page", dump_date, wikis.make_dump_lines("page", pages)
        )
        folder = wikis.write_data_dir(
            tmp_path / str(dump_date), dump_lines=lines, **initial_tables
        )
        history_df = jobs.page_history(spark, folder, str(tmp_path / "warehouse"))
    assert collect_sorted_rows(
        history_df.select("page_title", "valid_from", "valid_to")
    ) == [
        ("A", FEBRUARY, april),
        ("B", april, may),
        ("C", may, None),
        ("Stays", FEBRUARY, april),
        ("Stays", may, None),
    ]
