"""Tests for column expressions. The malformed inputs are intentionally synthetic."""

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimhouse.functions.dates import calendar_attributes
from claimhouse.functions.defaults import typed_defaults
from claimhouse.functions.money import log2_bucket
from claimhouse.functions.parsing import local_timestamp, whole_number
from tests.support import make_df, rows_of


def evaluate_on_texts(spark, expression, texts):
    df = make_df(spark, text=pa.array(list(texts), pa.string()))
    return dict(df.select("text", expression).collect())


def test_valid_numbers_are_rounded_half_away_from_zero(spark):
    expected = {
        "7": 7,
        "007": 7,
        " 7 ": 7,
        "+3": 3,
        "2.000": 2,
        "1.5": 2,
        "2.5": 3,
        "-2.5": -3,
        "0.49999999999999999999": 0,
        ".5": 1,
        "5.": 5,
        "1e2": 100,
        "25E-1": 3,
        "0e99": 0,
        "1e-999999999": 0,
        "0" * 50 + "1": 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.4": -(2**63),
    }
    assert evaluate_on_texts(spark, whole_number("text"), expected) == expected


def test_plain_numbers_are_rounded_by_first_decimal_digit(spark):
    expected = {
        "0": 0,
        "9": 9,
        "/": None,
        ":": None,
        "57": 57,
        "7.05": 7,
        "0.499": 0,
        "0.50": 1,
    }
    expected |= {"9" * 18 + ".5": 10**18, "1.2.3": None}
    assert evaluate_on_texts(spark, whole_number("text"), expected) == expected


def test_invalid_numbers_parse_to_null(spark):
    malformed = [
        None,
        "",
        " ",
        "-",
        ".",
        "1,200",
        "2 EA",
        "NaN",
        "Infinity",
        "½",
        "٣",
        "1e",
    ]
    near_valid = ["0x1F", "1d", "\t1", "1\n", "- 1", "1_000"]
    overflowing = [
        "9223372036854775808",
        "9223372036854775807.5",
        "9" * 40,
        "1e99999999999",
    ]
    texts = malformed + near_valid + overflowing
    assert set(evaluate_on_texts(spark, whole_number("text"), texts).values()) == {None}


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{1,21}(\.[0-9]{0,25})?(e[+-]?[0-9]{1,2})?", fullmatch=True
        ),
        min_size=40,
        max_size=60,
    )
)
def test_parsed_numbers_match_exact_decimal_arithmetic(spark, texts):
    def parse_exact(text):
        number = int(Decimal(text).to_integral_value(ROUND_HALF_UP))
        return number if -(2**63) <= number < 2**63 else None

    assert evaluate_on_texts(spark, whole_number("text"), texts) == {
        text: parse_exact(text) for text in texts
    }


def test_iso_timestamp_parsing_ignores_time_zone(spark):
    timestamp = datetime(2022, 3, 1, 10, 15)
    expected = {
        "2022-03-01": datetime(2022, 3, 1),
        " 2020-02-29 ": datetime(2020, 2, 29),
        "2022-03-01 10:15": timestamp,
        "2022-03-01T10:15Z": timestamp,
        "2022-03-01T10:15:00-05:00": timestamp,
        "2022-03-01 10:15:00+0230": timestamp,
        "2022-03-01 10:15:00.250": timestamp.replace(microsecond=250_000),
        "2022-03-01 10:15:00.123456789Z": timestamp.replace(microsecond=123_456),
        "2022-03-13 02:30:00": datetime(2022, 3, 13, 2, 30),
    }
    assert evaluate_on_texts(spark, local_timestamp("text"), expected) == expected


def test_invalid_timestamps_parse_to_null(spark):
    malformed = [None, "", "pending", "now", "epoch", "1641376800", "01/05/2022"]
    incomplete = [
        "2022",
        "2022-03",
        "2022-3-1",
        "2022-03-01T",
        "2022-03-01 10",
        "10:15:00",
    ]
    out_of_range = [
        "2022-02-30",
        "0000-00-00 00:00:00",
        "2022-03-01 24:00",
        "2022-03-01 10:15:60",
    ]
    invalid_suffix = ["2022-03-01Z", "2022-03-01 10:15:00 UTC", "2022-03-01\n"]
    texts = malformed + incomplete + out_of_range + invalid_suffix
    assert set(evaluate_on_texts(spark, local_timestamp("text"), texts).values()) == {
        None
    }


def test_fallback_timestamp_formats_are_tried_in_order(spark):
    expected = {
        "2022-01-05": datetime(2022, 1, 5),
        "03/13/2022 02:30": datetime(2022, 3, 13, 2, 30),
        "05-Jan-2022": datetime(2022, 1, 5),
        "31-Feb-2022": None,
        'said "soon"': None,
    }
    expression = local_timestamp("text", ["MM/dd/yyyy HH:mm", "dd-MMM-yyyy"])
    assert evaluate_on_texts(spark, expression, expected) == expected


def test_calendar_attributes_match_python_datetime(spark):
    days = [date(2019, 12, 25) + timedelta(days=n) for n in range(800)]
    assert rows_of(make_df(spark, d=days).withColumns(calendar_attributes("d"))) == [
        (
            d,
            d.day,
            d.isoweekday() % 7,
            d.strftime("%A"),
            d.month,
            d.strftime("%B"),
            d.year,
            d.isocalendar().week,
            (d.month + 2) // 3,
        )
        for d in days
    ]


def test_log2_buckets_are_exact_at_boundaries(spark):
    expected = {Decimal("0.01"): -7, Decimal("0.30"): -2}
    for bucket in range(-2, 54):
        expected[Decimal(2) ** bucket] = bucket
        expected[Decimal(2) ** bucket - Decimal("0.01")] = bucket - 1
    amounts = make_df(spark, amount=pa.array(list(expected), pa.decimal128(18, 2)))
    assert dict(amounts.select("amount", log2_bucket("amount")).collect()) == expected


def test_defaults_are_cast_to_column_type(spark):
    df = make_df(spark, beds=["100-199", None], floors=[None, 3])
    defaults = typed_defaults(df, {"beds": 0, "floors": 0})
    assert tuple(df.withColumns(defaults).first()) == ("0", 0)
