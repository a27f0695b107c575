"""Parsing of request parameters, which arrive as unvalidated strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_integer(text: Column) -> Column:
    """Parse an integer with an optional sign and surrounding spaces. Return null for any other input."""
    return F.when(text.rlike(r"^ *+[+-]?[0-9]++ *+\z"), text.try_cast("bigint"))
