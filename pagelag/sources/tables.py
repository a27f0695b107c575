"""Batch and streaming readers for the Parquet tables in a data folder."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagelag.schemas import INPUT_TABLES, to_ddl, public_table_name


class Wiki:
    """A snapshot of the four base tables. Each is loaded lazily by ``loader``, so unused tables may be missing."""

    def __init__(self, loader: Callable[[str], DataFrame]):
        self.table = cache(loader)

    @property
    def page(self) -> DataFrame:
        return self.table("page")

    @property
    def pagelinks(self) -> DataFrame:
        return self.table("pagelinks")

    @property
    def category(self) -> DataFrame:
        return self.table("category")

    @property
    def categorylinks(self) -> DataFrame:
        return self.table("categorylinks")

    def with_tables(self, **tables: DataFrame) -> "Wiki":
        """Return a copy of this snapshot with the given tables replaced."""
        return Wiki(lambda name: tables[name] if name in tables else self.table(name))


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` in a data folder: a single Parquet file or a folder of them."""
    return f"{data_dir}/{public_table_name(table)}.parquet"


def get_table_schema(table: str) -> str:
    return to_ddl(INPUT_TABLES[public_table_name(table)])


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(get_table_schema(table)).parquet(
        get_table_path(data_dir, table)
    )


def read_wiki(spark: SparkSession, data_dir: str) -> Wiki:
    return Wiki(partial(read_table, spark, data_dir))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream that processes each new file once."""
    # The file source accepts a single file only if its path is a glob pattern, hence the braces.
    pattern = f"{data_dir}/{{{public_table_name(table)}.parquet}}"
    reader = spark.readStream.schema(get_table_schema(table)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark skips files a week older than the newest one, but late-arriving files must be processed.
    return reader.option("maxFileAge", "36500d").parquet(pattern)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame with known size statistics from a few local rows, such as statuses."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
