"""Parsing and arithmetic for wiki date formats. Invalid dates become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reject year 0000, which Spark accepts but the civil calendar does not have.
_YEAR = "(?!0000)[0-9]{4}"


def parse_touched_date(touched: Column) -> Column:
    """Parse the date from a ``yyyyMMddHHmmss`` string, using only the first eight characters."""
    parts = (
        F.substring(touched, 1, 4),
        F.substring(touched, 5, 2),
        F.substring(touched, 7, 2),
    )
    return F.when(
        touched.rlike(f"^{_YEAR}[0-9]{{4}}"), F.concat_ws("-", *parts).try_cast("date")
    )


def parse_listing_date(text: Column) -> Column:
    """Parse the date, such as ``05-Jul-2020``, at the start of a directory entry, ignoring leading whitespace."""
    date_str = F.regexp_extract(
        text, rf"^(?U:\s*)([0-9]{{2}}-[A-Za-z]{{3}}-{_YEAR})", 1
    )
    return F.try_to_date(F.nullif(date_str, F.lit("")), "dd-MMM-yyyy")


def parse_iso_date(value: Column) -> Column:
    """Parse a ledger date stored as either a date or a ``yyyy-MM-dd`` string."""
    return value.try_cast("date")


def calendar_gap(later: Column, earlier: Column) -> Column:
    """Return the number of calendar days between two dates."""
    return F.datediff(later, earlier).cast("bigint")


def numeric_gap(later: Column, earlier: Column) -> Column:
    """Subtract two dates as ``yyyyMMdd`` integers, matching MySQL's date subtraction.

    The result is not a day count: 31 December to 1 January gives 8870.
    """
    return _to_yyyymmdd(later) - _to_yyyymmdd(earlier)


def _to_yyyymmdd(date_col: Column) -> Column:
    return (
        F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
    ).cast("bigint")
