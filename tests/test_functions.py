from datetime import date

import pytest
from pyspark.sql.functions import col

from estate_audit.functions.blobs import is_blank
from estate_audit.functions.dates import (
    parse_date_prefix,
    format_month,
    utc_day,
    utc_month,
)
from estate_audit.functions.numbers import parse_digits_or_default, parse_truncated_int
from estate_audit.functions.strength import (
    priority_symbol,
    result_priority,
    symbol_priority,
)
from estate_audit.functions.text import WHITE_SPACE, fold, is_white_space
from tests.support import at, make_dataframe


@pytest.fixture
def check(spark):
    """Assert that an expression on column ``value`` maps each key of ``expected`` to its value."""

    def assert_expression(
        expression, expected: dict, data_type: str = "string"
    ) -> None:
        df = make_dataframe(
            spark, f"value {data_type}", [(value,) for value in expected]
        )
        actual = [row[0] for row in df.select(expression).collect()]
        assert dict(zip(expected, actual)) == expected

    return assert_expression


def test_fold_lowercases_and_trims_only_unicode_whitespace(check):
    expected = {f"{space}A{space}b{space}": f"a{space}b" for space in WHITE_SPACE}
    expected |= {"BÜRO": "büro", "É": "é", "x ": "x", "\u200bx": "\u200bx"}
    expected |= {"\t ": "", "": "", None: None}
    check(fold("value"), expected)


def test_is_white_space_includes_null_and_empty(check):
    check(is_white_space("value"), {None: True, "": True, "\xa0\n": True, " x ": False})


def test_parse_truncated_int_truncates_toward_zero(check):
    valid = {
        "8": 8,
        " 8.7 ": 8,
        "-2.9": -2,
        "+007": 7,
        "9223372036854775807": 2**63 - 1,
    }
    invalid = [
        "8d",
        "1e3",
        "n/a",
        "",
        "nan",
        ".5",
        "8\n",
        "٣",
        "9223372036854775808",
        None,
    ]
    check(parse_truncated_int("value"), valid | dict.fromkeys(invalid))


def test_parse_digits_returns_default_for_non_digit_input(check):
    invalid = ["2.0", "-2", " 2", "", None]
    check(
        parse_digits_or_default("value", 1),
        {"24": 24, "0": 0} | dict.fromkeys(invalid, 1),
    )


def test_is_blank_depends_on_data_type(check):
    check(is_blank("value", "string"), {None: True, "": True, " ": False, "0": False})
    check(is_blank("value", "bigint"), {None: True, 0: True, -1: False}, "bigint")


def test_result_priority_ignores_case_but_not_padding(check):
    valid = {"USED": 4, "Historical": 3, "cloned": 2, "verify": 1}
    check(
        result_priority("value"),
        valid | dict.fromkeys(["used ", "not used", "", None], 0),
    )


def test_converts_between_symbols_and_priorities(check):
    check(
        symbol_priority("value"),
        {"+": 4, "~": 3, "#": 2, "^": 1, "": 0, "?": 0, None: 0},
    )
    check(
        priority_symbol("value"),
        {4: "+", 3: "~", 2: "#", 1: "^", 0: "", None: ""},
        "int",
    )


def test_parse_date_prefix_accepts_only_valid_iso_dates(check):
    valid = {"2024-02-29": date(2024, 2, 29), "2025-01-02 99:99": date(2025, 1, 2)}
    invalid = [
        "2025-02-29",
        "0000-01-01",
        "02/01/2025",
        "2025-1-2",
        " 2025-01-02",
        "nan",
        None,
    ]
    check(parse_date_prefix("value"), valid | dict.fromkeys(invalid))


def test_day_and_month_boundaries_use_utc(check):
    end_of_year = at(microseconds=-1)
    before_epoch = at(days=-20089, microseconds=-1)
    days = {
        at(): date(2025, 1, 1),
        end_of_year: date(2024, 12, 31),
        before_epoch: date(1969, 12, 31),
    }
    check(utc_day("value"), days | {None: None}, "timestamp")
    months = {at(): "2025-01", end_of_year: "2024-12"}
    check(format_month(utc_month(col("value"))), months, "timestamp")
