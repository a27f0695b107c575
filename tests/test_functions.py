"""Tests for column expressions, run with Spark's ANSI mode enabled and disabled."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from pagelag.functions import dates
from pagelag.functions.file_names import match_tracked_table
from pagelag.functions.json_values import decode_bytes
from pagelag.functions.parameters import parse_integer
from pagelag.sources.tables import create_small_dataframe
from tests.support import override_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    def assert_outputs(column_fn, expected, data_type="string"):
        input_df = create_small_dataframe(
            spark, [(value,) for value in expected], {"value": data_type}
        ).repartition(1)
        assert (
            dict(input_df.select("value", column_fn(F.col("value"))).collect())
            == expected
        )

    with override_settings(
        spark,
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": "Asia/Tokyo",
        },
    ):
        yield assert_outputs


def test_parse_touched_date(check):
    valid_cases = dict.fromkeys(
        ["20240229235959", "20240229", "20240229996100", "20240229x"], date(2024, 2, 29)
    )
    invalid_inputs = [
        None,
        "",
        "2024022",
        "20230229000000",
        "00000000000000",
        "00000101",
        "2024-02-29",
        " 2024022",
    ]
    check(
        dates.parse_touched_date,
        valid_cases | dict.fromkeys([*invalid_inputs, "+2024022", "２０２４０２２９"]),
    )


def test_parse_listing_date(check):
    valid_cases = dict.fromkeys(
        ["05-Jul-2020", " \t\n05-JUL-2020 10:11  4096", "05-jul-20209"],
        date(2020, 7, 5),
    )
    invalid_inputs = [
        None,
        "",
        "-  4096",
        "31-Feb-2020",
        "5-Jul-2020 ",
        "05-July-2020",
        "05-Mai-2020",
        "x 05-Jul-2020",
    ]
    check(dates.parse_listing_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_iso_date(check):
    check(
        dates.parse_iso_date,
        {"2020-02-01": date(2020, 2, 1), "2020-02-30": None, "soon": None},
    )


def test_calendar_and_numeric_gaps_differ_across_months_and_years(check):
    new_years_eve = F.lit(date(2019, 12, 31))
    later_dates = [date(2020, 1, 1), date(2020, 3, 1)]
    check(
        lambda day: dates.calendar_gap(day, new_years_eve),
        dict(zip(later_dates, [1, 61], strict=True)),
        "date",
    )
    check(
        lambda day: dates.numeric_gap(day, new_years_eve),
        dict(zip(later_dates, [8870, 9070], strict=True)),
        "date",
    )


def test_match_tracked_table(check):
    untracked_names = [
        "a.b-latest-page.sql.gz-rss.xml",
        "axb-latest-page.sql.gz",
        "a.b-latest-page_props.sql.gz",
        None,
    ]
    expected = {
        "a.b-latest-page.sql.gz": "page",
        "a.b-latest-pagelinks.sql.gz": "pagelinks",
    }
    check(
        lambda name: match_tracked_table(F.lit("a.b"), name),
        expected | dict.fromkeys(untracked_names),
    )


def test_parse_integer(check):
    invalid_inputs = [
        None,
        "",
        " ",
        "+",
        "3abc",
        "3.0",
        "1e2",
        "3\n",
        "\t3",
        "- 3",
        "٣",
        str(2**63),
    ]
    check(
        parse_integer,
        {"3": 3, " +03 ": 3, "-0": 0, "0" * 40 + "7": 7, str(-(2**63)): -(2**63)}
        | dict.fromkeys(invalid_inputs),
    )


def test_decode_bytes(check):
    check(
        decode_bytes,
        {b"": "", "é\0".encode(): "é\0", b"\xc0\xaf": None, b"\xed\xa0\x80": None},
        "binary",
    )
