"""Tests for parsing, validating and loading dumps. All corrupt dumps here are corrupted on purpose."""

import gzip
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagelag.dumps import duckdb_sql as sql
from pagelag.dumps import jobs, sources, validation
from pagelag.dumps.sources import LandingFolder, LineArchive
from pagelag.functions.dump_syntax import extract_validated_fields
from pagelag.schemas import BASE_TABLES, INPUT_TABLES
from pagelag.sources.tables import read_table, create_small_dataframe
from pagelag.sources.warehouse import Warehouse
from tests import wikis
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_job_test_id,
    get_physical_plans,
    collect_sorted_rows,
)

DAY, LATER = date(2024, 4, 1), date(2024, 4, 20)

CASES = [
    (jobs.dump_listing, sql.DUMP_LISTING),
    (jobs.tracked_dumps, sql.TRACKED_DUMPS),
    (jobs.dump_schema, sql.DUMP_SCHEMA),
    (jobs.dump_schema_drift, sql.DUMP_SCHEMA_DRIFT),
    (jobs.dump_validation, sql.DUMP_VALIDATION),
    (jobs.dumped_rows, sql.VALID_PAGE_DUMPS),
]

CATEGORY_HEADER = wikis.make_dump_lines(
    "category", [], ["cat_id", "cat_title", "cat_pages"]
)


def read_landed_dump(spark, landing_dir, table):
    with Warehouse(spark).transaction() as transaction:
        LandingFolder(spark, str(landing_dir)).load_all(transaction, [(table, DAY)])
    return transaction.read(table)


@pytest.mark.parametrize(("job", "statement"), CASES, ids=get_job_test_id)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), data_dir, statement)


@pytest.mark.parametrize("table", BASE_TABLES)
def test_load_from_archive_matches_sql(spark, data_dir, table):
    loaded_df = jobs.load_dump(
        LineArchive(read_table(spark, data_dir, "dump_lines")), table
    )
    latest_rows_sql = sql.rows_for_date_sql(table, sql.latest_valid_date_sql(table))
    assert_matches_sql(loaded_df, data_dir, f"WITH {sql.DUMP_CTES} {latest_rows_sql}")


def test_quoted_text_is_unescaped(spark, tmp_path):
    lines = [
        r"INSERT INTO `category` VALUES (1,'a),(b',5),(2,'L\'été',-1),(3,NULL,0),(4,'NULL',0),(5,'',0);",
        r"INSERT INTO `category` VALUES (6,'x\\',0),(7,'l\nm',0),(8,'c\\n',0),(9,'it''s',0),(10,'\'\'''',0);",
        r"INSERT INTO `category` VALUES (11,'\0\r\t\Z\b\%\é\\\t$1',0),(12,0xC3A9,0),(13,0xC0,0),(14,'Ā',0);",
    ]
    wikis.write_landing_dump(tmp_path, "category", DAY, CATEGORY_HEADER + lines)
    titles = [
        title
        for _, title, _ in collect_sorted_rows(
            read_landed_dump(spark, tmp_path, "category")
        )
    ]
    assert titles[:10] == [
        "a),(b",
        "L'été",
        None,
        "NULL",
        "",
        "x\\",
        "l\nm",
        "c\\n",
        "it's",
        "'''",
    ]
    assert titles[10:] == ["\0\r\t\x1ab%é\\\t$1", "é", None, "Ā"]


def test_binary_columns_preserve_raw_bytes(spark, tmp_path):
    header = wikis.make_dump_lines(
        "categorylinks", [], ["cl_from", "cl_to", "cl_sortkey"]
    )
    line = b"INSERT INTO `categorylinks` VALUES (1,'a','\xff\xc3\\'\r\x85\xe2'),(2,'\xff',0xC0AF);"
    wikis.write_landing_dump(tmp_path, "categorylinks", DAY, [*header, line])
    expected = [(1, "a", b"\xff\xc3'\r\x85\xe2"), (2, None, b"\xc0\xaf")]
    assert_same_rows(
        read_landed_dump(spark, tmp_path, "categorylinks").collect(), expected
    )


def test_extra_columns_are_cast_to_declared_types_and_invalid_values_become_null(
    spark, tmp_path
):
    declared_types = [
        "bigint(20) unsigned",
        "tinyint(1)",
        "decimal(6,2)",
        "datetime",
        "date",
        "enum('a')",
        "blob",
    ]
    lines = [
        "CREATE TABLE `extra` (",
        *(f"  `c{i}` {sql_type}," for i, sql_type in enumerate(declared_types)),
        ");",
        "INSERT INTO `extra` VALUES (18446744073709551615,'7',1.5,'2024-03-10 02:30:00','2024-02-29','a',12),"
        "('x',99999999999,1e9,'0000-00-00 00:00:00',2024,NULL,NULL);",
    ]
    wikis.write_landing_dump(tmp_path, "extra", DAY, lines)
    valid_row = (
        2**64 - 1,
        7,
        Decimal("1.50"),
        datetime(2024, 3, 10, 2, 30),
        date(2024, 2, 29),
        "a",
        b"12",
    )
    assert_same_rows(
        read_landed_dump(spark, tmp_path, "extra").collect(), [valid_row, (None,) * 7]
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(
            st.integers(-(2**63), 2**63 - 1),
            st.text() | st.text("'\\(),;0nZ\n"),
            st.none() | st.binary(),
            st.datetimes(datetime(1970, 1, 1), datetime(2100, 1, 1)),
            st.none() | st.text("NUL'"),
        ),
        min_size=20,
    ),
    columns=st.permutations(list(BASE_TABLES["categorylinks"])),
    per_line=st.integers(1, 30),
)
def test_dump_round_trip_preserves_rows(
    spark, tmp_path_factory, rows, columns, per_line
):
    landing_dir = tmp_path_factory.mktemp("landing")
    wikis.write_landing_dump(
        landing_dir,
        "categorylinks",
        DAY,
        wikis.make_dump_lines("categorylinks", rows, columns, per_line),
    )
    loaded_df = read_landed_dump(spark, landing_dir, "categorylinks")
    assert_same_rows(loaded_df.select(*BASE_TABLES["categorylinks"]).collect(), rows)


def test_large_file_with_long_lines_is_repartitioned_before_parsing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sources, "MAX_GZIP_BYTES_PER_TASK", 50_000)
    rows = [
        wikis.make_pagelink(i, f"It's),({i}\\" + "_" * 40) for i in range(100_000)
    ] + [wikis.make_pagelink(0, "'" * 300_000)]
    wikis.write_landing_dump(
        tmp_path,
        "pagelinks",
        DAY,
        wikis.make_dump_lines("pagelinks", rows, per_line=20_000),
    )
    loaded_df = read_landed_dump(spark, tmp_path, "pagelinks")
    assert len(loaded_df.inputFiles()) > 1
    assert_same_rows(loaded_df.collect(), rows)


def test_load_is_single_pass_and_repartitions_skewed_part_files(
    spark, tmp_path, written, monkeypatch
):
    monkeypatch.setattr(sources, "MAX_GZIP_BYTES_PER_TASK", 2000)
    monkeypatch.setattr(
        LandingFolder, "_inspect", lambda *_: pytest.fail("a second pass was made")
    )
    rows = [wikis.category(i, f"C{i}", i) for i in range(3000)]
    lines = wikis.make_dump_lines("category", rows)
    folder = tmp_path / str(LATER) / "demowiki-latest-category.sql.gz"
    folder.mkdir(parents=True)
    for part_index, part_lines in enumerate(
        [lines[:-100], *([line] for line in lines[-100:])]
    ):
        (folder / f"part-{part_index:03}.gz").write_bytes(
            gzip.compress("\n".join(part_lines).encode())
        )
    wikis.write_landing_dump(tmp_path, "category", DAY, lines)
    assert (
        collect_sorted_rows(
            jobs.load_dump(LandingFolder(spark, str(tmp_path)), "category")
        )
        == rows
    )
    assert (
        len(written) == 1
        and get_physical_plans(written).count("Exchange") == 1
        and "Python" not in get_physical_plans(written)
    )


def test_part_files_are_read_in_name_order(spark, tmp_path):
    rows = [wikis.category(i, f"C{i}", i) for i in range(30)]
    folder = (
        tmp_path
        / "landing"
        / f"dump_date={DAY}"
        / "file_name=demowiki-latest-category.sql.gz"
    )
    folder.mkdir(parents=True)
    for part_index, line in enumerate(wikis.make_dump_lines("category", rows)):
        (folder / f"part-{part_index:03}.gz").write_bytes(
            gzip.compress(f"{line}\n".encode())
        )
    assert (
        collect_sorted_rows(read_landed_dump(spark, tmp_path / "landing", "category"))
        == rows
    )


def test_classifies_data_line_errors(spark):
    expected_errors = {
        "(1,'a;',2),(-2,'b),(',1.5e-3);": None,
        "(1,'a',2),(2,'b');": "wrong_field_count",
        "(1,'a',2)": "cut_short",
        "(1,'a',2),(2,'b;": "cut_short",
        "(1,'a',2),(2,'b);": "cut_short",
        "(1,'a\\',2);": "cut_short",
        "(1,'a\\": "cut_short",
        "": "cut_short",
        ";": "malformed",
        "(1,'a',2),|,(2,'b',3);": "malformed",
        "();": "malformed",
        "(1,,2);": "malformed",
        "(1, 'a',2);": "malformed",
        "(1,null,2);": "malformed",
        "(1,'a'b,2);": "malformed",
        "(1,0xF,2);": "malformed",
        "(1,'a',2)(2,'b',3);": "malformed",
        "(1,'a',2);(2,'b',3);": "malformed",
        "(1,'a',2); DROP TABLE `page`;": "malformed",
    }
    archive_rows = wikis.make_archive_rows(
        "category",
        DAY,
        [f"INSERT INTO `category` VALUES {text}" for text in expected_errors],
    )
    lines_df = create_small_dataframe(spark, archive_rows, INPUT_TABLES["dump_lines"])
    profiled_df = validation.profile_lines(lines_df)
    assert [
        error
        for _, error in collect_sorted_rows(profiled_df.select("line_no", "fault"))
    ] == list(expected_errors.values())
    validated_df = lines_df.select(
        "line_no", extract_validated_fields(F.col("line_text"), 3)
    )
    assert [
        error
        for _, error in collect_sorted_rows(validated_df.select("line_no", "fault"))
    ] == list(expected_errors.values())


def test_schema_uses_only_first_complete_header(spark, tmp_path):
    two_headers = [
        ")",
        "  `stray` int,",
        "CREATE TABLE `a` (",
        "`x` int unsigned,",
        "  `x` blob",
        ")",
        *CATEGORY_HEADER,
    ]
    lines = wikis.make_archive_rows("a", DAY, two_headers) + wikis.make_archive_rows(
        "a", LATER, CATEGORY_HEADER[:-2]
    )
    folder = wikis.write_data_dir(tmp_path, dump_lines=lines)
    schema_df = jobs.dump_schema(spark, folder).drop("file_name")
    assert collect_sorted_rows(schema_df) == [
        (DAY, "a", 1, "x", "int", True, True),
        (DAY, "a", 2, "x", "blob", False, True),
    ]


def test_bad_lines_are_quarantined_with_reason(spark, awkward_dir, tmp_path):
    jobs.dump_validation(spark, awkward_dir, str(tmp_path))
    quarantine_df = Warehouse(spark, str(tmp_path)).read(jobs.QUARANTINE_TABLE)
    assert quarantine_df.columns == [
        "file_name",
        "dump_date",
        "line_no",
        "reason",
        "line_text",
    ]
    assert ("INSERT INTO `category` VALUES (1,'a');",) in collect_sorted_rows(
        quarantine_df.select("line_text")
    )
    assert collect_sorted_rows(
        quarantine_df.groupBy("file_name", "dump_date", "reason").count()
    ) == [
        ("demowiki-latest-category.sql.gz", LATER, "wrong_field_count", 2),
        ("demowiki-latest-page.sql.gz", LATER, "cut_short", 1),
        ("demowiki-latest-pagelinks.sql.gz", LATER, "no_header", 3),
    ]


def test_corrupt_dumps_are_rejected_entirely_with_reason(spark, tmp_path):
    rows = [wikis.category(i, f"C{i}", i) for i in range(2000)]
    lines = wikis.make_dump_lines("category", rows)
    wikis.write_landing_dump(
        tmp_path,
        "category",
        date(2024, 4, 1),
        wikis.make_dump_lines("category", rows[:3]),
    )
    wikis.write_landing_dump(
        tmp_path, "category", date(2024, 4, 2), wikis.cut_short(lines)
    )
    wikis.write_landing_dump(tmp_path, "category", date(2024, 4, 3), lines[4:])
    wikis.write_landing_dump(
        tmp_path,
        "category",
        date(2024, 4, 4),
        wikis.make_dump_lines("category", rows, ["cat_id", "cat_title"]),
    )
    wikis.write_landing_dump(tmp_path, "category", date(2024, 4, 5), [])
    truncated_path = Path(
        wikis.write_landing_dump(tmp_path, "category", date(2024, 4, 6), lines)
    )
    truncated_path.write_bytes(truncated_path.read_bytes()[:-500])

    source = LandingFolder(spark, str(tmp_path))
    valid_dump, rejected_dumps = source.newest_sound("category")
    assert collect_sorted_rows(source.read(valid_dump)) == rows[:3]
    with Warehouse(spark).transaction() as transaction:
        assert source.load_newest(transaction, "category") == (
            valid_dump,
            rejected_dumps,
        )
    assert (
        collect_sorted_rows(transaction.read("category")) == rows[:3]
        and not transaction.warehouse.superseded_folders()
    )
    error_types = [dump.problem.split(":")[0] for dump in rejected_dumps]
    assert error_types == [
        "unreadable",
        "absent",
        "missing_column",
        "no_header",
        "bad_lines",
    ]
    with pytest.raises(ValueError, match=r"1 of 286 data lines are bad \(cut_short\)"):
        source.read(rejected_dumps[-1])


@pytest.mark.parametrize("offset", [0, 20, 2000, -6, -2])
def test_flipped_byte_makes_file_unreadable(spark, tmp_path, offset):
    rows = [wikis.category(i, f"C{i}", i) for i in range(2000)]
    path = Path(
        wikis.write_landing_dump(
            tmp_path, "category", DAY, wikis.make_dump_lines("category", rows)
        )
    )
    content = bytearray(path.read_bytes())
    content[offset] ^= 0xFF
    path.write_bytes(content)
    assert (
        LandingFolder(spark, str(tmp_path))
        .check("category", DAY)
        .problem.startswith("unreadable")
    )


def test_storage_failure_is_not_reported_as_corrupt_dump(spark, tmp_path):
    folder = wikis.write_data_dir(
        tmp_path, dump_lines=wikis.make_archive_rows("category", DAY, CATEGORY_HEADER)
    )
    archive = LineArchive(read_table(spark, folder, "dump_lines"))
    (tmp_path / "dump_lines.parquet").write_bytes(b"")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        archive.check("category", DAY)


def test_load_overwrites_table_and_keeps_extra_columns(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse_root = str(tmp_path / "warehouse")
    wikis.write_landing_dump(
        landing_dir,
        "category",
        DAY,
        wikis.make_dump_lines("category", [wikis.category(1, "Old", 1)]),
    )
    jobs.load_dump(LandingFolder(spark, str(landing_dir)), "category", warehouse_root)
    header = [*CATEGORY_HEADER[:3], "  `cat_hidden` tinyint(1),", *CATEGORY_HEADER[3:]]
    wikis.write_landing_dump(
        landing_dir,
        "category",
        LATER,
        [*header, "INSERT INTO `category` VALUES (1,2,'New',-3);"],
    )
    loaded_df = jobs.load_dump(
        LandingFolder(spark, str(landing_dir)), "category", warehouse_root
    )
    assert collect_sorted_rows(loaded_df) == [(2, "New", -3, None, None)]
    assert collect_sorted_rows(
        Warehouse(spark, warehouse_root).read("category").select("cat_hidden", "cat_id")
    ) == [(1, 2)]
