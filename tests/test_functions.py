from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from quejario.functions import dates, numbers, text
from tests.builders import make_df


@pytest.fixture
def check(spark):
    """Assert that an expression on the column `value` maps each key of a dict to its value."""

    def assert_mapping(expression, expected: dict, data_type: str = "string") -> None:
        df = make_df(spark, f"value {data_type}", [(value,) for value in expected])
        assert dict(df.repartition(1).select("value", expression).collect()) == expected

    return assert_mapping


def test_null_tokens_require_exact_match(check):
    non_null = ["na", " NA ", "NA,", "Null", "0", " ", "N/A\n"]
    expected = dict.fromkeys([None, *text.NULL_TOKENS]) | {
        value: value for value in non_null
    }
    assert len(text.NULL_TOKENS) == 19
    check(text.null_if_token("value"), expected)
    check(
        text.is_missing("value"),
        {value: result is None for value, result in expected.items()},
    )


def test_strip_matches_python_str_strip(check):
    characters = [*map(chr, range(0x3100)), "\ufeff", "\U0001f641"]
    values = [
        pattern.format(c) for c in characters for pattern in ("{}", "{}a  b", "a  b{}")
    ]
    values += ["", text.WHITE_SPACE + "é à" + text.WHITE_SPACE]
    assert len(text.WHITE_SPACE) == 29
    check(
        text.strip("value"), {value: value.strip() for value in values} | {None: None}
    )


def test_normalize_text_standardizes_case_accents_and_punctuation(check):
    expected = {
        "Compañía Sol, S.A. de C.V.": "COMPANIA SOL SA DE CV",
        " compan\u0303i\u0301a--SOL ": "COMPANIA SOL",
        "PINGÜINO 24/7": "PINGUINO 24 7",
        "Straße à": "STRA E",
        "...": None,
        "": None,
        None: None,
    }
    check(text.normalize_text("value"), expected)


def test_parse_integer_returns_null_instead_of_truncating(check):
    valid = {
        "2022": 2022,
        "2022.0": 2022,
        "\u00a0+07.000\n": 7,
        "-3.": -3,
        "9" * 18: int("9" * 18),
    }
    invalid = [
        "2022.5",
        "2e3",
        "abc",
        "",
        " ",
        "9" * 19,
        "1 2",
        ".0",
        "２０２２",
        "2,025",
        None,
    ]
    check(numbers.parse_integer("value"), valid | dict.fromkeys(invalid))


def test_to_megabytes_rounds_half_up(check):
    expected = {
        0: 0.0,
        4_999: 0.0,
        5_000: 0.01,
        1_005_000: 1.01,
        10**14: 1e8,
        None: None,
    }
    check(numbers.to_megabytes(F.col("value")), expected, "bigint")


def test_wilson_lower_bound_is_between_zero_and_observed_rate(spark):
    counts_df = make_df(
        spark, "hits bigint, trials bigint", [(0, 0), (0, 9), (1, 1), (8, 10)]
    )
    bounds = counts_df.select(
        numbers.wilson_lower_bound(F.col("hits"), F.col("trials"))
    ).collect()
    assert [row[0] for row in bounds] == pytest.approx(
        [None, 0.0, 0.206543, 0.490157], abs=1e-6
    )


def test_parse_filing_time_requires_valid_date_in_default_format(check):
    valid = {
        "2022-2-3": datetime(2022, 2, 3),
        "2022-03-13": datetime(2022, 3, 13),
        "2024-02-29": datetime(2024, 2, 29),
        "1582-10-10": datetime(1582, 10, 10),
    }
    invalid = [
        "2022-02-30",
        "03/02/2022",
        " 2022-02-03",
        "2022-02-03\n",
        "2022-02",
        "0000-01-01",
    ]
    check(dates.parse_filing_time(F.col("value")), valid | dict.fromkeys(invalid))


def test_parse_filing_time_accepts_custom_format(check):
    expected = {
        "3/2/2022 10:30": datetime(2022, 2, 3, 10, 30),
        "13/3/2022 00:30": datetime(2022, 3, 13, 0, 30),
        "31/12/9999 23:59": datetime(9999, 12, 31, 23, 59),
        "30/2/2022 10:30": None,
        "2022-02-03": None,
    }
    check(dates.parse_filing_time(F.col("value"), "d/M/yyyy HH:mm"), expected)


def test_detects_supported_date_formats_and_rejects_month_first(check):
    expected = {
        "2024-3-7": ("iso", date(2024, 3, 7)),
        "2024-03-07T23:59:59": ("iso_time", date(2024, 3, 7)),
        "7/3/2024": ("day_first", date(2024, 3, 7)),
        "2024/03/07": ("year_first", date(2024, 3, 7)),
    }
    invalid = [
        "12/31/2024",
        "2024-03-07 24:00:00",
        "30/2/2024",
        "2024-03-07Z",
        "7/3/24",
        "",
    ]
    expected |= dict.fromkeys(invalid, ("none", None))
    check(dates.parse_date_any_layout(F.col("value")), expected)
