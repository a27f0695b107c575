"""Tests for read-only SQL, lookups and JSON output. The malicious queries here are synthetic test inputs."""

import json
from pathlib import Path

import pytest

from pagelag.plans.duckdb_sql import CATEGORY_REPORT, WIKI_CTES
from pagelag.plans.rebuild import bootstrap_warehouse
from pagelag.schemas import INPUT_TABLES
from pagelag.serving import duckdb_sql as sql
from pagelag.serving import jobs, responses, saved_queries
from pagelag.serving import sql as read_only
from pagelag.serving.lookup import lookup_category
from pagelag.serving.sql import QueryError, ReadOnlySql
from pagelag.sources.tables import create_small_dataframe
from pagelag.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    fetch_duckdb_rows,
    get_job_test_id,
    get_largest_partition_share,
    collect_sorted_rows,
    run_duckdb,
    override_settings,
)

CASES = [
    (jobs.category_lookup, sql.CATEGORY_LOOKUP),
    (jobs.served_catalog, sql.SERVED_CATALOG),
    (jobs.sql_namespace_rollup, sql.NAMESPACE_ROLLUP),
    (jobs.sql_maintenance_lists, sql.MAINTENANCE_LISTS),
    (jobs.sql_older_than_category, sql.OLDER_THAN_CATEGORY),
    (jobs.sql_touch_trend, sql.TOUCH_TREND),
]


@pytest.fixture(scope="module")
def warehouse(spark, golden_dir, tmp_path_factory):
    return bootstrap_warehouse(
        Warehouse(spark, str(tmp_path_factory.mktemp("warehouse"))), golden_dir
    )


@pytest.fixture(scope="module")
def reader(warehouse):
    return ReadOnlySql.over_warehouse(warehouse)


@pytest.mark.parametrize(("job", "statement"), CASES, ids=get_job_test_id)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), data_dir, statement)


@pytest.mark.parametrize(
    ("parameters", "ranks"),
    [
        (None, [1, 2, 3, 4]),
        ({"days_outdated": "60", "category_id": None}, [1, 2, 3, 4]),
        ({"category_id": 3}, [2]),
        ({"category_title": "History", "category_rank": " +02 "}, [2]),
        ({"category_id": "3", "category_rank": "1"}, []),
        ({"category_title": "history"}, []),
        ({"category_title": "x' OR '1'='1"}, []),
        ({"category_rank": "2abc"}, []),
    ],
)
def test_single_lookup(warehouse, parameters, ranks):
    result_df = lookup_category(warehouse.read("category_report"), parameters)
    assert [row.category_rank for row in result_df.collect()] == ranks


def test_single_lookup_applies_row_limit(spark):
    assert lookup_category(spark.range(250).toDF("category_rank")).count() == 100


@pytest.mark.parametrize(
    ("text", "n_rows"),
    [
        ("select * from page_metadata limit 10", 10),
        ("SELECT * FROM wiki_page a, wiki_page b", 100),
        (
            "/* DROP; */ SELECT 'a; DROP TABLE page_links;' AS `x;` FROM category_report ; -- done;",
            4,
        ),
        (
            "WITH t AS (SELECT * FROM page_staleness) SELECT * FROM t WHERE days_outdated > 9",
            2,
        ),
        (
            "SELECT page_namespace FROM wiki_page EXCEPT SELECT pl_from_namespace FROM wiki_pagelinks",
            1,
        ),
        (
            "SELECT * FROM wiki_page p WHERE NOT EXISTS (SELECT 1 FROM page_links WHERE source_page_id = page_id)",
            4,
        ),
        ("TABLE table_dates", 0),
        ("SELECT 1 /* a /* b */ ; */;", 1),
        (r"SELECT r'\' AS a, ';' AS b;", 1),
        (
            "SELECT * FROM range(2), VALUES (1), (2) AS t(n), LATERAL explode(array(n, 0)) -- ;\n;",
            8,
        ),
        (
            "WITH RECURSIVE t(n) AS (SELECT 1 UNION ALL SELECT n + 1 FROM t WHERE n < 3) TABLE t",
            3,
        ),
        ("SELECT named_struct('a', 1, 'a', DATE '2020-02-01')", 1),
    ],
)
def test_valid_queries_succeed(reader, text, n_rows):
    result = reader.answer(text)
    assert (result.status, result.n_rows) == ("ok", n_rows)
    assert [len(record) for record in json.loads(result.response)] == [
        result.n_columns
    ] * n_rows


@pytest.mark.parametrize(
    "text",
    [
        " ",
        "-- nothing",
        "SELEKT 1",
        "SELECT colour FROM wiki_page",
        "SELECT 1;;",
        "SELECT 1; /* a /* b */ */ ; -- c",
        "SELECT 1; DROP VIEW page_links",
        "SELECT 1) UNION ALL (SELECT 2",
        "DROP VIEW page_links",
        "CREATE OR REPLACE TEMP VIEW page_links AS SELECT 1",
        "INSERT OVERWRITE page_links SELECT 1, 1, 'a', 1, 1",
        "WITH t AS (TABLE page_links) INSERT INTO page_links TABLE t",
        "FROM page_links INSERT INTO page_links SELECT *",
        "EXECUTE IMMEDIATE 'DROP VIEW page_links'",
        "SET spark.sql.runSQLOnFiles = true",
        "RESET",
        "CACHE TABLE page_links",
        "SELECT TRANSFORM (page_id) USING 'cat' FROM wiki_page",
        "SELECT (SELECT max(java_method('java.lang.System', 'getProperty', 'user.dir')) FROM wiki_page)",
        "SELECT * FROM wiki_page WHERE page_title IN (SELECT reflect('java.util.UUID', 'randomUUID'))",
        "SELECT IDENTIFIER('try_' || 'reflect')('java.util.UUID', 'randomUUID')",
    ],
)
def test_rejects_invalid_or_unsafe_sql(reader, text):
    with pytest.raises(QueryError) as exc_info:
        reader.query(text)
    assert text in str(exc_info.value)
    assert reader.query("TABLE page_links").count() == 15


def test_files_and_caller_temp_views_are_inaccessible(spark, reader, golden_dir):
    spark.range(1).createOrReplaceTempView("private_notes")
    assert reader.answer("SELECT * FROM private_notes").status == "error"
    assert (
        reader.answer(f"SELECT * FROM parquet.`{golden_dir}/wiki_page.parquet`").status
        == "error"
    )
    assert reader.query("SELECT 1").sparkSession is spark


@pytest.fixture(scope="module")
def foreign_tables(spark):
    spark.range(1).toDF("salary").write.saveAsTable("payroll")
    spark.sql("CREATE VIEW payroll_view AS SELECT 1 AS salary")
    spark.range(1).createGlobalTempView("wiki_page")
    yield
    for statement in (
        "DROP TABLE payroll",
        "DROP VIEW payroll_view",
        "DROP VIEW global_temp.wiki_page",
    ):
        spark.sql(statement)


@pytest.mark.parametrize(
    "text",
    [
        "TABLE payroll",
        "TABLE payroll_view",
        "TABLE global_temp.wiki_page",
        "SELECT wage FROM spark_catalog.default.payroll",
        "SELECT * FROM IDENTIFIER('pay' || 'roll')",
        "SELECT (SELECT (SELECT count(*) FROM payroll)) FROM wiki_page",
        "WITH wiki_page AS (TABLE payroll) TABLE wiki_page",
    ],
)
def test_tables_outside_allowlist_are_inaccessible(reader, foreign_tables, text):
    result = reader.answer(text)
    assert result.status == "error" and "salary" not in result.response


def test_only_allowlisted_tables_are_served_and_listed(spark, warehouse):
    warehouse.store("dump_quarantine", spark.range(1))
    reader = ReadOnlySql.over_warehouse(warehouse, {"page": "wiki_page"})
    assert len(reader.tables()) == 10 and "page" not in reader.tables()
    assert [
        reader.answer(f"TABLE {name}").status for name in ("page", "dump_quarantine")
    ] == ["ok", "error"]


def test_invalid_utf8_is_never_returned_as_text(reader):
    result = reader.answer(
        "SELECT X'C0AF' AS a, CAST(X'C0AF' AS STRING) AS b, array(X'C0AF') AS c"
    )
    assert json.loads(result.response) == [{"a": None, "b": None, "c": [None]}]
    assert reader.answer("SELECT map(X'C0AF', 1)").status == "error"


@pytest.mark.parametrize(
    ("text", "statement"),
    [
        (saved_queries.build_maintenance_lists_sql, sql.MAINTENANCE_LISTS),
        (saved_queries.build_older_than_category_sql, sql.OLDER_THAN_CATEGORY),
    ],
    ids=get_job_test_id,
)
def test_salting_hot_keys_preserves_saved_query_results(
    spark, as_if_large, awkward_dir, text, statement
):
    result_df = ReadOnlySql.over_folder(spark, awkward_dir).query(
        text(rows_per_slice=10), max_rows=None
    )
    assert_matches_sql(result_df, awkward_dir, statement)


def test_saved_query_salted_join_spreads_hot_key(spark, as_if_large):
    ctes = "links AS (SELECT if(id % 3 = 0, 0, id) AS key, id FROM range(30000)), pages(key) AS (FROM range(30000))"
    with override_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = spark.sql(
            f"WITH {ctes} FROM ({saved_queries._build_salted_join_sql('links', 'pages', 'key', 'id', 200)})"
        )
        assert get_largest_partition_share(joined_df) < 0.05


def test_environment_variables_are_not_substituted(reader):
    assert json.loads(reader.answer("SELECT '${env:PATH}' AS text").response) == [
        {"text": "${env:PATH}"}
    ]


def test_values_are_serialized_in_response_format(reader):
    query = """SELECT NULL AS n, X'41' AS b, X'FF' AS bad, DATE '2020-02-01' AS d, 1.50 AS `a.b`, 2.5D AS n,
              TIMESTAMP_NTZ '2020-02-01 10:11:12' AS t, array(struct(1.0 AS x)) AS list, map(1, X'42') AS m"""
    assert json.loads(reader.answer(query).response) == [
        {"n": None, "b": "A", "bad": None, "d": "2020-02-01", "a.b": "1.50", "n_2": 2.5}
        | {"t": "2020-02-01 10:11:12", "list": [{"x": "1.0"}], "m": {"1": "B"}}
    ]


def test_failed_request_does_not_abort_batch(spark, reader, monkeypatch):
    monkeypatch.setattr(read_only, "REQUESTS_PER_PAGE", 3)
    queries = [
        "SELECT raise_error(page_title) FROM wiki_page",
        None,
        "SELECT 1 AS a",
        "SELECT 1 AS a",
    ]
    results = collect_sorted_rows(
        reader.answer_all(
            create_small_dataframe(
                spark, enumerate(queries), INPUT_TABLES["sql_requests"]
            )
        )
    )
    assert [result[1:4] for result in results] == [("error", None, None)] * 2 + [
        ("ok", 1, 1)
    ] * 2
    assert queries[0] in results[0][4]


def test_request_batch_answers_all_requests_and_preserves_row_order(spark, sample_dir):
    queries_by_id = dict(fetch_duckdb_rows(sample_dir, "SELECT * FROM sql_requests"))
    results = jobs.sql_request_batch(spark, sample_dir).collect()
    assert sorted(result.request_id for result in results) == sorted(queries_by_id)
    results_by_query = {queries_by_id[result.request_id]: result for result in results}
    report_records = json.loads(
        results_by_query[
            "SELECT * FROM category_report ORDER BY category_rank;"
        ].response
    )
    expected_report = fetch_duckdb_rows(
        sample_dir, f"{CATEGORY_REPORT} ORDER BY category_rank"
    )
    assert [tuple(record.values()) for record in report_records] == expected_report
    valid_request_ids = {2, 7, 8, 9, 10, 11, 14, 15, 18, 19, 23, 26}
    for result in results:
        query = queries_by_id[result.request_id]
        if result.request_id in valid_request_ids:
            columns, rows = run_duckdb(
                sample_dir,
                f"WITH {sql.DERIVED_CTES} FROM ({query.strip('; ')}\n) LIMIT 100",
            )
            assert result[1:4] == ("ok", len(rows), len(columns)) and len(
                json.loads(result.response)
            ) == len(rows)
        else:
            assert (
                result[1:4] == ("error", None, None)
                and (query or "") in result.response
            )


def test_single_query_returns_json_records(spark, golden_dir):
    records = [
        json.loads(row.record) for row in jobs.sql_query(spark, golden_dir).collect()
    ]
    assert [record["category_rank"] for record in records] == [1, 2, 3, 4]
    assert (records[0]["n_outdated"], records[0]["mean_days"]) == (2, "30.5")


def test_export_writes_valid_rows_and_quarantines_undecodable_rows(
    spark, data_dir, tmp_path
):
    memberships_sql = f"""WITH {WIKI_CTES} SELECT DISTINCT cl_from, cl_to, cl_sortkey, cl_timestamp, page_day, page_len
                      FROM wiki_categorylinks LEFT JOIN pages ON cl_from = page_id"""
    expected, undecodable = [], []
    for page_id, title, sort_key, added_at, page_day, page_len in fetch_duckdb_rows(
        data_dir, memberships_sql
    ):
        size_kb = (
            None if page_len is None else f"{page_len // 1000}.{page_len % 1000:03}"
        )
        try:
            decoded_key = None if sort_key is None else sort_key.decode()
            expected.append(
                (
                    page_id,
                    title,
                    decoded_key,
                    f"{added_at:%Y-%m-%d %H:%M:%S}",
                    page_day and str(page_day),
                    size_kb,
                )
            )
        except UnicodeDecodeError:
            undecodable.append((page_id, title, sort_key))

    exported_rows = jobs.json_export(spark, data_dir, str(tmp_path)).collect()
    assert_same_rows([row[:-1] for row in exported_rows], expected)
    part_files = Path(tmp_path, responses.RECORDS).glob("part-*")
    lines = [
        line for part_file in part_files for line in part_file.read_bytes().splitlines()
    ]
    assert_same_rows([json.loads(line).values() for line in lines], expected)
    quarantined_df = spark.read.parquet(str(tmp_path / responses.SET_ASIDE))
    assert_same_rows(
        quarantined_df.select("cl_from", "cl_to", "sort_key").collect(), undecodable
    )
