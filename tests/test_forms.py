"""Test field formats against Python's own parsers. The malformed values are synthetic."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from tallyhouse.functions.forms import (
    INTEGER,
    MONEY,
    OPTIONAL_TIME,
    TIME,
    ZIP,
    TextFormat,
)
from tests.support import create_dataframe, override_spark_conf

TIMESTAMP_LIKE_PATTERN = r"[012][059]0[04]-[01][0-3]-[0-3][019] [02][0-4]:[056]0:[056]9"

few_large_examples = search_settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def parse(spark, field_format, texts):
    df = create_dataframe(spark, "text string", [(text,) for text in texts])
    parsed = df.select(field_format.value("text"), field_format.fault("text")).collect()
    return [error or value for value, error in parsed]


EXAMPLES = [
    (TextFormat(2), {"": "", "  ": "  ", "🏠🏠": "🏠🏠", "ab ": "too_long"}),
    (
        INTEGER,
        {
            " +007 ": 7,
            "-2147483648": -(2**31),
            "2147483648": "out_of_range",
            "": "missing",
            **dict.fromkeys(
                [" ", "1.0", "1e2", "١", "1\n", "\t1", "NULL"], "malformed"
            ),
        },
    ),
    (
        ZIP,
        {
            "": None,
            "NULL": None,
            "01037": 1037,
            "null": "malformed",
            " NULL": "malformed",
        },
    ),
    (
        MONEY,
        {
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "0.00499999999999999999999999999999999999999999": Decimal(0),
            "0e99": Decimal(0),
            "1e-999999999": Decimal(0),
            "99999999.994": Decimal("99999999.99"),
            **dict.fromkeys(["99999999.995", "-1e8", "1e99999999999"], "out_of_range"),
            **dict.fromkeys(
                ["NaN", "Infinity", "12,50", "1d", "0x1p3", ".", "e1"], "malformed"
            ),
        },
    ),
    (
        TIME,
        {
            "1000-01-01": datetime(1000, 1, 1),
            "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
            "": "missing",
            **dict.fromkeys(
                ["2018", "2023-02-29", "0999-01-01", "2024-1-1"], "malformed"
            ),
            **dict.fromkeys(
                ["2024-01-01 24:00:00", "2024-01-01 10:00:00Z"], "malformed"
            ),
        },
    ),
    (OPTIONAL_TIME, {"": None, " ": "malformed", "NULL": "malformed"}),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("form, examples", EXAMPLES)
def test_parsing_returns_expected_value_or_error(spark, form, examples, ansi):
    with override_spark_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(examples, parse(spark, form, examples))) == examples


@few_large_examples
@given(st.lists(st.text("0159.-+ e", max_size=7), min_size=150, max_size=200))
def test_money_parsing_matches_python_decimal(spark, texts):
    def get_expected(text: str):
        try:
            amount = Decimal(text)
        except ArithmeticError:
            return "malformed" if text else "missing"
        if abs(amount) >= Decimal("99999999.995"):
            return "out_of_range"
        return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)

    assert parse(spark, MONEY, texts) == [get_expected(text) for text in texts]


@few_large_examples
@given(
    st.lists(
        st.from_regex(TIMESTAMP_LIKE_PATTERN, fullmatch=True), min_size=50, max_size=80
    )
)
def test_timestamp_parsing_matches_python_datetime(spark, texts):
    def get_expected(text: str):
        try:
            timestamp = datetime(*map(int, re.findall(r"\d+", text)))
        except ValueError:
            return "malformed"
        return timestamp if timestamp.year >= 1000 else "malformed"

    assert parse(spark, TIME, texts) == [get_expected(text) for text in texts]
