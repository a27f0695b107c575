"""File naming convention for published dumps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagelag.schemas import BASE_TABLES

# Formatted with (wiki, table). Upstream reuses the same name for every new dump.
_FILE_NAME_TEMPLATE = "%s-latest-%s.sql.gz"


def dump_file_name(wiki: str, table: str) -> str:
    return _FILE_NAME_TEMPLATE % (wiki, table)


def match_tracked_table(wiki: Column, file_name: Column) -> Column:
    """Return the base table whose dump file for ``wiki`` exactly matches ``file_name``, or null if none does."""
    matches = (
        F.when(
            file_name == F.format_string(_FILE_NAME_TEMPLATE, wiki, F.lit(table)), table
        )
        for table in BASE_TABLES
    )
    return F.coalesce(*matches)
