"""Jobs that inspect, validate and load dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelag.dumps import headers, listing, validation
from pagelag.dumps.rows import conform_to_schema
from pagelag.dumps.sources import DumpSource, LineArchive
from pagelag.schemas import BASE_TABLES, DEFAULT_WIKI
from pagelag.sources.scratch import materialize, release
from pagelag.sources.tables import read_table, create_small_dataframe
from pagelag.sources.warehouse import Warehouse

QUARANTINE_TABLE = "dump_quarantine"


def dump_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file name and date on the fetched directory pages, tagging base table dumps with their table."""
    return listing.parse_dump_listing(read_table(spark, data_dir, "dump_index")).drop(
        "fetched_at"
    )


def tracked_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dated base table dumps that were available to load at each poll."""
    return listing.get_tracked_dumps(read_table(spark, data_dir, "dump_index")).drop(
        "fetched_at"
    )


def dump_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table name and the column names, positions and types declared by each archived dump."""
    return headers.extract_dump_schema(read_table(spark, data_dir, "dump_lines"))


def dump_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return columns that were added, dropped, reordered or changed type between consecutive dumps of a file."""
    return headers.detect_schema_drift(read_table(spark, data_dir, "dump_lines"))


def dump_validation(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Validate every archived dump and write bad lines, with their rejection reasons, to ``dump_quarantine``."""
    lines = read_table(spark, data_dir, "dump_lines")
    line_profiles = materialize(validation.profile_lines(lines).distinct())
    validation_results = materialize(validation.validate_dumps(line_profiles))
    bad_lines = materialize(validation.bad_lines(line_profiles, validation_results))
    Warehouse(spark, warehouse).store(
        QUARANTINE_TABLE, validation.attach_line_text(bad_lines, lines)
    )
    release(line_profiles, bad_lines)
    return validation_results.drop("columns", "reasons")


def dumped_rows(
    spark: SparkSession, data_dir: str, table: str = "page", wiki: str = DEFAULT_WIKI
) -> DataFrame:
    """Return the typed rows of a table's valid archived dumps with ``dump_date``, without writing to the warehouse."""
    archive = LineArchive(read_table(spark, data_dir, "dump_lines"), wiki)
    schema = {"dump_date": "date", **BASE_TABLES[table]}
    rows = create_small_dataframe(spark, [], schema)
    for dump in archive.check_all(
        (table, dump_date) for dump_date in archive.dates(table)
    ):
        if dump.is_sound:
            rows = rows.union(
                conform_to_schema(
                    archive.read(dump).withColumn("dump_date", F.lit(dump.dump_date)),
                    schema,
                )
            )
    return rows


def load_dump(
    source: DumpSource, table: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite a base table with its latest valid dump and read it back, conformed to the base table schema.

    The stored table keeps every declared column. Invalid dumps are rejected in full and logged with the
    reason. If there is no valid dump, the stored table is unchanged and an empty DataFrame is returned.
    """
    with Warehouse(source.spark, warehouse).transaction() as transaction:
        dump, _ = source.load_newest(transaction, table)
    if dump is None:
        return create_small_dataframe(source.spark, [], BASE_TABLES[table])
    return conform_to_schema(transaction.read(table), BASE_TABLES[table])
