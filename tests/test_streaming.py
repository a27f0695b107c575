"""Tests for the streaming jobs, whose results must not depend on arrival order, batch sizes or restarts."""

import shutil
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from pagelag.schemas import BASE_TABLES
from pagelag.sources.tables import stream_table
from pagelag.sources.warehouse import Warehouse
from pagelag.streaming import duckdb_sql as sql
from pagelag.streaming import dump_pages, jobs, polls, totals
from tests import wikis
from tests.support import (
    assert_matches_sql,
    get_job_test_id,
    collect_sorted_rows,
    override_settings,
)

CASES = [
    (jobs.stream_dump_pages, sql.LATEST_PAGES, "dump_lines"),
    (jobs.stream_page_staleness, sql.LIVE_STALENESS, "wiki_pagelinks"),
    (jobs.stream_category_growth, sql.CATEGORY_GROWTH, "wiki_categorylinks"),
    (jobs.stream_lookup_traffic, sql.LOOKUP_TRAFFIC, "lookup_requests"),
]

MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)
MAY = date(2024, 5, 1)


def append_input_file(folder, table_name, rows):
    """Write the rows as a new Parquet file in the table's input directory."""
    table_dir = folder / f"{table_name}.parquet"
    wikis.write_table(
        table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table_name, rows
    )


@pytest.mark.parametrize(
    ("job", "statement"), [case[:2] for case in CASES], ids=get_job_test_id
)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), data_dir, statement)


@pytest.mark.parametrize(("job", "statement", "table"), CASES, ids=get_job_test_id)
def test_out_of_order_input_with_restarts_matches_batch_result(
    spark, tmp_path, job, statement, table
):
    tables = wikis.make_edge_case_wiki(seed=2)
    input_dir = wikis.write_data_dir(tmp_path / "data", **tables | {table: None})
    for batch_index in range(3):
        append_input_file(tmp_path / "data", table, tables[table][batch_index::3])
        assert_matches_sql(
            job(spark, input_dir, str(tmp_path / "warehouse")), input_dir, statement
        )


@pytest.mark.parametrize("commit_survives", [False, True])
def test_crash_during_commit_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, commit_survives
):
    rows = wikis.make_edge_case_wiki(seed=3)["wiki_categorylinks"]
    input_dir = wikis.write_data_dir(tmp_path / "data", wiki_categorylinks=None)
    for batch_index in range(3):
        append_input_file(tmp_path / "data", "wiki_categorylinks", rows[batch_index::3])
    stream_df = stream_table(spark, input_dir, "categorylinks", files_per_batch=1)

    failing_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    original_publish = failing_warehouse.folder.publish_text

    def fail_on_second_commit(name, text):
        if commit_survives or not name.endswith("2.json"):
            original_publish(name, text)
        if name.endswith("2.json"):
            raise OSError("lost the connection")

    monkeypatch.setattr(failing_warehouse.folder, "publish_text", fail_on_second_commit)
    with pytest.raises(StreamingQueryException):
        totals.track_category_growth(stream_df, failing_warehouse)
    resumed_df = totals.track_category_growth(
        stream_df, Warehouse(spark, failing_warehouse.root)
    )
    assert_matches_sql(resumed_df, input_dir, sql.CATEGORY_GROWTH)


def test_rejects_tables_restored_without_checkpoint(spark, tmp_path):
    rows = wikis.make_edge_case_wiki(seed=3)["wiki_categorylinks"]
    append_input_file(tmp_path, "wiki_categorylinks", rows[::2])
    original_rows = collect_sorted_rows(
        jobs.stream_category_growth(spark, str(tmp_path), str(tmp_path / "original"))
    )
    shutil.copytree(
        tmp_path / "original",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("streams"),
    )
    append_input_file(tmp_path, "wiki_categorylinks", rows[1::2])
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        jobs.stream_category_growth(spark, str(tmp_path), str(tmp_path / "restored"))
    assert (
        collect_sorted_rows(
            totals.CATEGORY_GROWTH.read(Warehouse(spark, str(tmp_path / "restored")))
        )
        == original_rows
    )


def test_deduplication_state_holds_only_outdated_link_keys(
    spark, as_if_large, awkward_dir, monkeypatch
):
    dedup_inputs = []
    original_deduplicate = totals.first_arrivals
    monkeypatch.setattr(
        totals,
        "first_arrivals",
        lambda stream_df: dedup_inputs.append(stream_df)
        or original_deduplicate(stream_df),
    )
    with override_settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        assert_matches_sql(
            jobs.stream_page_staleness(spark, awkward_dir),
            awkward_dir,
            sql.LIVE_STALENESS,
        )
    assert dedup_inputs[0].columns == ["page_id", "newer_page_id", "days_outdated"]


def test_pages_parsed_with_incomplete_header_are_retracted(
    spark, tmp_path, monkeypatch
):
    parsed_dump_dates = []
    original_parse = dump_pages._pages

    def record_and_parse(lines_df, headers):
        parsed_dump_dates.append({line.dump_date for line in lines_df.collect()})
        return original_parse(lines_df, headers)

    monkeypatch.setattr(dump_pages, "_pages", record_and_parse)
    columns = ["page_id", "page_namespace", "page_title", "page_touched", "page_len"]
    march_lines = wikis.make_archive_rows(
        "page", MARCH, wikis.make_dump_lines("page", [wikis.page(1, "Old")], columns)
    )
    # Deliberately malformed: this line is missing one value, so it matches the schema until the last header line arrives.
    malformed_line = "INSERT INTO `page` VALUES (1,0,'Wrong',NULL);"
    april_lines = wikis.make_archive_rows(
        "page",
        APRIL,
        [
            *wikis.make_dump_lines("page", [wikis.page(2, "New")], columns),
            malformed_line,
        ],
    )
    late_lines = [line for line in april_lines if "page_len" in line[-1]]
    warehouse_root = str(tmp_path / "warehouse")

    def ingest_lines(lines):
        append_input_file(tmp_path, "dump_lines", lines)
        pages_df = jobs.stream_dump_pages(spark, str(tmp_path), warehouse_root)
        quarantine_df = Warehouse(spark, warehouse_root).read(dump_pages.QUARANTINE)
        return [row[3] for row in collect_sorted_rows(pages_df)], collect_sorted_rows(
            quarantine_df.select("line_no", "reason")
        )

    early_lines = march_lines + [line for line in april_lines if line not in late_lines]
    assert ingest_lines(early_lines) == (
        ["Wrong"],
        [(april_lines[-2][2], "wrong_field_count")],
    )
    assert ingest_lines(late_lines) == (
        ["Old", "New"],
        [(april_lines[-1][2], "wrong_field_count")],
    )
    assert parsed_dump_dates == [{MARCH, APRIL}, {APRIL}]


def test_polls_refresh_each_table_to_latest_valid_dump(spark, tmp_path):
    golden_tables = wikis.make_golden_wiki()
    table_dates = [(table, MARCH) for table in BASE_TABLES if table != "categorylinks"]
    input_dir = wikis.write_data_dir(
        tmp_path / "data", table_dates=table_dates, dump_index=None, **golden_tables
    )
    landing_dir = str(tmp_path / "landing")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    wikis.write_landing_dump(
        landing_dir,
        "category",
        APRIL,
        wikis.make_dump_lines("category", golden_tables["wiki_category"][:4]),
    )
    wikis.write_landing_dump(
        landing_dir,
        "category",
        MAY,
        wikis.make_dump_lines("category", golden_tables["wiki_category"][:1]),
    )
    wikis.write_landing_dump(
        landing_dir,
        "page",
        APRIL,
        wikis.make_dump_lines("page", golden_tables["wiki_page"][:9]),
    )
    wikis.write_landing_dump(
        landing_dir,
        "page",
        MAY,
        wikis.cut_short(wikis.make_dump_lines("page", golden_tables["wiki_page"])),
    )

    def poll_and_get_state(fetch_id, **dump_dates):
        index_row = (
            fetch_id,
            "demowiki",
            datetime(2024, 5, fetch_id),
            wikis.make_index_page(**dump_dates),
        )
        append_input_file(tmp_path / "data", "dump_index", [index_row, index_row])
        return [
            row[1:]
            for row in collect_sorted_rows(
                jobs.refresh_stream(spark, input_dir, landing_dir, warehouse.root)
            )
        ]

    assert poll_and_get_state(9, page=MAY, pagelinks=MAY, category=MAY) == [
        (MAY, 1),
        (None, 14),
        (MARCH, 14),
        (MARCH, 15),
    ]
    assert collect_sorted_rows(
        warehouse.read("category_report").select("category_title")
    ) == [("Science",)]
    skipped_dumps = [
        (table, reason.split(":")[0])
        for table, _, reason in collect_sorted_rows(
            warehouse.read(polls.SKIPPED_DUMPS_TABLE)
        )
    ]
    assert skipped_dumps == [("page", "bad_lines"), ("pagelinks", "absent")]

    state_after_late_poll = poll_and_get_state(1, page=APRIL, category=APRIL)
    assert state_after_late_poll == [(MAY, 1), (None, 14), (APRIL, 9), (MARCH, 15)]
    tables_before_replay = warehouse.snapshot().tables
    assert poll_and_get_state(1, page=APRIL, category=APRIL) == state_after_late_poll
    assert warehouse.snapshot().tables == tables_before_replay
