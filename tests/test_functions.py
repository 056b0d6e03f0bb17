from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanloom import layouts
from loanloom.functions import dates, lending, numbers, parsing, text
from tests.support import evaluate, settings


def assert_evaluates_to(spark, data_type, column_fn, expected: dict):
    assert (
        dict(zip(expected, evaluate(spark, data_type, expected, column_fn))) == expected
    )


def test_bucket_boundaries(spark):
    expected = {
        **dict.fromkeys([None, -1, 0], "Current"),
        **dict.fromkeys([1, 29], "1-29 Days"),
        **dict.fromkeys([30, 59], "30-59 Days"),
        **dict.fromkeys([60, 89], "60-89 Days"),
        **dict.fromkeys([90, 2**31 - 1], "90+ Days"),
    }
    assert_evaluates_to(spark, "int", lending.delinquency_bucket, expected)


def test_rating_boundaries(spark):
    expected = {
        None: "Poor",
        -2.0: "Good",
        0.0: "Excellent",
        0.01: "Good",
        30.0: "Good",
        30.01: "Fair",
        90.0: "Fair",
        90.01: "Poor",
    }
    assert_evaluates_to(spark, "double", lending.customer_rating, expected)


def test_status_match_ignores_case_but_not_whitespace(spark):
    expected = {
        "Late": True,
        "LATE": True,
        "lAtE": True,
        "Late ": False,
        "": False,
        None: None,
    }
    assert_evaluates_to(
        spark, "string", lambda _: lending.is_in_ignore_case("value", "Late"), expected
    )


def test_instalments_round_half_away_from_zero(spark):
    cases = {"0.06": "0.01", "-0.06": "-0.01", "0.05": "0", "1000": "83.33"}
    cases["99999999.99"] = "8333333.33"
    expected = {
        Decimal(amount): Decimal(instalment) for amount, instalment in cases.items()
    }
    assert_evaluates_to(spark, "decimal(10,2)", lending.instalment_amount, expected)


@pytest.mark.parametrize("ansi", [True, False])
def test_percentage_rounding_is_exact_at_and_near_ties(spark, ansi):
    expected = {
        (201, 20_000): 1.01,
        (-201, 20_000): -1.01,
        (201 * 10**13 - 1, 2 * 10**17): 1.0,
        (1, 3): 33.33,
        (3, 2): 150.0,
        (1, 0): None,
        (None, 1): None,
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        data_type = "struct<part: bigint, whole: bigint>"
        assert_evaluates_to(
            spark,
            data_type,
            lambda pair: numbers.percentage(pair.part, pair.whole),
            expected,
        )


def test_parse_money_requires_plain_decimal_within_range(spark):
    expected = {
        "12": Decimal("12"),
        "12.": Decimal("12"),
        "-12.345": Decimal("-12.35"),
        "0." + "0" * 60 + "9": Decimal("0"),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(
            ["99999999.995", "9" * 60, ".5", "1e3", " 7", "+7", "7\n", "$7", "٣", ""]
        ),
    }
    assert_evaluates_to(
        spark, "string", lambda value: parsing.parse(value, layouts.MONEY), expected
    )


def test_parse_date_requires_valid_full_iso_date(spark):
    invalid_dates = [
        "2025-02-29",
        "2025-1-1",
        "2025",
        "2025-01-01 ",
        "2025-01-01T0",
        "0000-01-01",
    ]
    expected = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)}
    assert_evaluates_to(
        spark, "string", lambda value: parsing.parse(value, layouts.DATE), expected
    )


def test_parse_migrated_date_accepts_three_formats(spark):
    expected = {
        **dict.fromkeys(
            ["2024-03-01", "03/01/2024", "2024-03-01 23:59:59"], date(2024, 3, 1)
        ),
        **dict.fromkeys(
            ["3/1/2024", "2024-03-01 24:00:00", "1582-12-31", "03/01/2024 10:00:00"]
        ),
    }
    assert_evaluates_to(spark, "string", parsing.parse_migrated_date, expected)


def test_parses_quoted_csv_lines(spark):
    expected = {
        "a,,b,": ["a", None, "b", None],
        '"a,b","say ""hi""","", c ': ["a,b", 'say "hi"', None, " c "],
        '""""': ['"'],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
        **dict.fromkeys(['"open', 'a"b', '"a"b', ' "a"']),
    }
    actual = evaluate(
        spark,
        "string",
        expected,
        lambda line: F.transform(parsing.split_quoted(line), parsing.quoted_value),
    )
    assert actual == list(expected.values())


def test_lowercasing_and_whitespace_stripping_are_ascii_only(spark):
    assert_evaluates_to(
        spark, "string", text.ascii_lower, {"AbC": "abc", "ÄB": "Äb", None: None}
    )
    assert_evaluates_to(
        spark,
        "string",
        text.strip_white_space,
        {"\x0b\t a  b\r\n": "a  b", "\xa0a": "\xa0a"},
    )


def test_formats_dollar_amounts(spark):
    expected = {
        Decimal("1234.5"): "$1,234.50",
        Decimal(-20): "$-20.00",
        Decimal(0): "$0.00",
    }
    assert_evaluates_to(spark, "decimal(10,2)", text.dollars, {**expected, None: None})


def test_utc_labels_ignore_session_time_zone(spark):
    expected = {
        datetime(2025, 3, 9, 2, 30, 59, tzinfo=UTC): "2025-03-09-02-30",
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC): "1969-12-31-23-59",
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_evaluates_to(spark, "timestamp", dates.utc_minute_label, expected)
