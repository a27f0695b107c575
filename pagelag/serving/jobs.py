"""Serving jobs. If a warehouse lacks the required tables, it is first bootstrapped from the data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelag.plans.rebuild import bootstrap_warehouse, get_or_build_report
from pagelag.serving import lookup, responses, saved_queries
from pagelag.serving.sql import ReadOnlySql
from pagelag.sources.scratch import create_scratch_folder
from pagelag.sources.tables import read_table
from pagelag.sources.warehouse import Warehouse

_EXPORT_RECORD_SCHEMA = "cl_from bigint, cl_to string, sort_key string, added string, page_day string, page_kb string"


def category_lookup(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Join all logged category lookups to the stored report, returning one row per request and match."""
    requests = lookup.parse_requests(read_table(spark, data_dir, "lookup_requests"))
    report = get_or_build_report(Warehouse(spark, warehouse), data_dir)
    return lookup.join_requests_to_report(
        requests.select("request_id", "filters").distinct(), report
    )


def sql_query(
    spark: SparkSession,
    data_dir: str,
    text: str = saved_queries.REPORT_WITH_BACKLOG,
    warehouse: str | None = None,
) -> DataFrame:
    """Run one read-only query over the base and derived tables; return at most 100 rows as JSON records."""
    reader = ReadOnlySql.over_warehouse(
        bootstrap_warehouse(Warehouse(spark, warehouse), data_dir)
    )
    return responses.to_json_records(reader.query(text))


def sql_request_batch(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Run the logged SQL requests, limiting each result and rejecting anything but a single query."""
    reader = ReadOnlySql.over_warehouse(
        bootstrap_warehouse(Warehouse(spark, warehouse), data_dir)
    )
    return reader.answer_all(read_table(spark, data_dir, "sql_requests"))


def served_catalog(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Profile every column exposed to read-only SQL: its data type and its row, null and distinct counts."""
    return ReadOnlySql.over_warehouse(
        bootstrap_warehouse(Warehouse(spark, warehouse), data_dir)
    ).profile()


def sql_namespace_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page counts, bytes and freshness by namespace and redirect flag, with subtotals."""
    return ReadOnlySql.over_folder(spark, data_dir, "page").query(
        saved_queries.NAMESPACE_ROLLUP, max_rows=None
    )


def sql_maintenance_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphan, dead-end and uncategorised pages, which the report covers poorly or not at all."""
    reader = ReadOnlySql.over_folder(
        spark, data_dir, "page", "pagelinks", "categorylinks"
    )
    return reader.query(saved_queries.build_maintenance_lists_sql(), max_rows=None)


def sql_older_than_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages last modified before their category's mean date, with the difference in days."""
    reader = ReadOnlySql.over_folder(spark, data_dir, "page", "categorylinks")
    return reader.query(saved_queries.build_older_than_category_sql(), max_rows=None)


def sql_touch_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages by namespace and last-modified date, with cumulative and rolling 30-day totals."""
    return ReadOnlySql.over_folder(spark, data_dir, "page").query(
        saved_queries.TOUCH_TREND, max_rows=None
    )


def json_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all memberships as JSON Lines, and return each written record with its parsed fields."""
    folder = folder or create_scratch_folder(spark, "export").path
    categorylinks, page = (
        read_table(spark, data_dir, table) for table in ("categorylinks", "page")
    )
    responses.export_json(
        responses.build_membership_records(categorylinks, page), folder
    )
    records = spark.read.text(f"{folder}/{responses.RECORDS}", lineSep="\n").toDF(
        "record"
    )
    return records.withColumn(
        "members", F.from_json("record", _EXPORT_RECORD_SCHEMA)
    ).select("members.*", "record")
