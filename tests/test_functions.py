"""Test column expressions against Python's parsers and exact arithmetic."""

import csv
import io
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.functions import money
from orderloom.functions.csv import (
    first_line,
    has_unclosed_quote,
    split_fields,
    split_lines,
)
from orderloom.functions.parsing import (
    parse,
    parse_extended_double,
    parse_json_object,
    parse_month_first_time,
)
from orderloom.functions.times import hour_start, whole_seconds_between
from tests.support import parse_timestamp, make_df, values


def apply_to_texts(spark, column_func, texts) -> dict:
    """Apply a column function to each string and return an input-to-result mapping."""
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", column_func(F.col("text"))).collect())


# The malformed inputs in this file are synthetic.
@pytest.mark.parametrize(
    "data_type, readable, unreadable",
    [
        (
            "int",
            {"+3": 3, "\t007 ": 7, "-2147483648": -(2**31)},
            ["3.0", "2147483648", "٣", "-"],
        ),
        (
            "bigint",
            {"4294967296": 2**32},
            ["20417.0", "1e2", "9223372036854775808", ""],
        ),
        (
            "double",
            {".5": 0.5, "5.": 5.0, " -1e2": -100.0},
            ["3,5", "2d", "0x10", "NaN", "¤2"],
        ),
        (
            "timestamp_ntz",
            {"2025-03-09 02:30:00.25": parse_timestamp("2025-03-09 02:30:00.250")},
            [
                "2025",
                "2025-02-30 01:00:00",
                "2025-01-01T01:00:00",
                "2025-01-01 24:00:00",
            ],
        ),
        ("boolean", {"TRUE": True, "false": False}, ["yes", "1"]),
    ],
)
def test_parse_accepts_only_valid_formats_for_each_type(
    spark, data_type, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, None])
    assert (
        apply_to_texts(spark, lambda text: parse(text, data_type), expected) == expected
    )


def test_extended_doubles_include_nan_and_infinity(spark):
    actual = apply_to_texts(
        spark, parse_extended_double, ["NaN", " -Infinity", "inf", "1.5"]
    )
    assert math.isnan(actual.pop("NaN"))
    assert actual == {" -Infinity": -math.inf, "inf": None, "1.5": 1.5}


def test_invoice_timestamps_parse_month_first_and_ignore_session_time_zone(spark):
    valid = {
        "1/2/2025 3:04": parse_timestamp("2025-01-02 03:04"),
        "02/29/2024 00:00": parse_timestamp("2024-02-29 00:00"),
        "3/9/2025 2:30": parse_timestamp("2025-03-09 02:30"),
    }
    invalid = [
        *(
            "2/29/2025 1:00",
            "13/1/2025 1:00",
            "1/1/25 1:00",
            "1/1/2025 1:00:00",
            "1/1/2025",
        ),
        *(
            " 1/1/2025 1:00",
            "1/1/2025 1:00\n",
            "1/1/2025 24:00",
            "2025-01-01 01:00",
            "",
            None,
        ),
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply_to_texts(spark, parse_month_first_time, expected) == expected


def test_json_parsing_requires_single_complete_object(spark):
    valid = {' {"a":"x","n":7,"z":null} ': {"a": "x", "n": "7", "z": None}, "{}": {}}
    invalid = ['{"a":', '{"a":1} x', '{"a":1},{"b":2}', "{'a':1}", "[1]", "null", ""]
    expected = valid | dict.fromkeys(invalid)
    assert apply_to_texts(spark, parse_json_object, expected) == expected


def test_json_parsing_preserves_number_formatting(spark):
    long_string = '7\\"' * 50_000
    valid = {
        '{"a":1.50,"b": 1e3 ,"c":-0,"d":true}': {
            "a": "1.50",
            "b": "1e3",
            "c": "-0",
            "d": "true",
        },
        '{"1,":"x\\":2.0,","n":[0.10,{"m":2E+1}]}': {
            "1,": 'x":2.0,',
            "n": '[0.10,{"m":2E+1}]',
        },
        f'{{"a":"{long_string}","b":1e999}}': {"a": '7"' * 50_000, "b": "1e999"},
    }
    invalid = [
        "{1:2}",
        '{"a":01}',
        '{"a":1.}',
        '{"a":.5}',
        '{"a":+1}',
        '{"a":--1}',
        '{"a":1 2}',
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply_to_texts(spark, parse_json_object, expected) == expected


def test_line_splitting_strips_line_endings_and_bom(spark):
    expected = {
        "\N{BOM}a\r\n\r\nb\rc\n\n \nd": ["a", "b\rc", " ", "d"],
        "": [],
        "\N{BOM}": [],
    }
    assert apply_to_texts(spark, split_lines, expected) == expected
    expected_first_lines = {
        "\N{BOM}\r\n\nb\rc\r\nd": "b\rc",
        "a": "a",
        "\N{BOM}": None,
        "\r\n": None,
    }
    assert (
        apply_to_texts(spark, first_line, expected_first_lines) == expected_first_lines
    )


def test_only_quoted_fields_are_unescaped(spark):
    expected = {'a"",""""",B""",Q"",""': ['a""', '"",B"', 'Q""', ""]}
    assert apply_to_texts(spark, split_fields, expected) == expected


_FIELDS = st.lists(st.text('a,"$\\ é', max_size=6), min_size=1, max_size=5)


@given(records=st.lists(_FIELDS, min_size=100, max_size=100))
def test_csv_round_trip_preserves_fields(spark, records):
    expected = {}
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        for fields in [*records, ['",' * 50_000, "long"]]:
            buffer = io.StringIO()
            csv.writer(buffer, quoting=quoting).writerow(fields)
            expected[buffer.getvalue().removesuffix("\r\n")] = fields
    assert apply_to_texts(spark, split_fields, expected) == expected


def test_detects_unclosed_quotes(spark):
    expected = {'a,"b': True, 'a,"b""': True, 'a,"b"""': False, "a,b": False}
    assert apply_to_texts(spark, has_unclosed_quote, expected) == expected


def round_half_up(value: Fraction) -> float:
    return math.floor(value * 100 + Fraction(1, 2)) / 100


def test_money_arithmetic_avoids_floating_point_errors(spark):
    rng = random.Random(3)
    prices = [0.1, 0.005, 1.005, 2.675, 4.35, 0.0049999999, 1234567.89]
    groups = [rng.choices(prices, k=rng.randint(1, 6)) for _ in range(300)]
    rows = [
        (i, price, round(price, 2)) for i, group in enumerate(groups) for price in group
    ]
    aggregated_df = (
        make_df(spark, "id int, price double, amount double", rows)
        .groupBy("id")
        .agg(
            money.total("amount").alias("total"),
            money.mean_price("price"),
            F.count("*"),
        )
        .toDF("id", "total", "mean", "items")
    )
    expected = []
    for i, group in enumerate(groups):
        total = sum(Fraction(Decimal(repr(round(price, 2)))) for price in group)
        mean = sum(Fraction(Decimal(repr(price))) for price in group) / len(group)
        expected.append(
            (i, float(total), round_half_up(mean), round_half_up(total / len(group)))
        )
    assert (
        values(aggregated_df.withColumn("items", money.divide_amount("total", "items")))
        == expected
    )


@pytest.mark.parametrize("step", [1, -1])
def test_large_amounts_aggregate_exactly_in_any_order(spark, step):
    def aggregate_amounts(amounts: list[float], agg_func) -> float:
        df = make_df(spark, "amount double", [(amount,) for amount in amounts[::step]])
        return df.coalesce(1).agg(agg_func("amount")).first()[0]

    assert aggregate_amounts([1e13] + [0.01] * 100, money.total) == 10_000_000_000_001.0
    assert aggregate_amounts([1e25, 0.07, -1e25], money.total) == 0.07
    assert (
        aggregate_amounts([1_000_000_000.03, 0.04], money.mean_price) == 500_000_000.04
    )


def test_total_handles_non_finite_huge_and_null_amounts(spark):
    rows = [
        (1, math.nan),
        (2, math.inf),
        (3, 1e300),
        *((key, 1.0) for key in (1, 2, 3)),
        (4, None),
    ]
    amounts_df = make_df(spark, "id int, amount double", rows)
    nan_row, *other_rows = values(amounts_df.groupBy("id").agg(money.total("amount")))
    assert math.isnan(nan_row[1])
    assert other_rows == [(2, math.inf), (3, 1e300), (4, 0.0)]


def test_timestamp_arithmetic_ignores_dst(spark):
    rows = [
        (parse_timestamp("2025-03-09 02:30:00.5"), parse_timestamp("2025-03-09 01:30"))
    ]
    df = make_df(spark, "start timestamp_ntz, end timestamp_ntz", rows)
    result_df = df.select(
        hour_start("start"), whole_seconds_between(F.col("start"), F.col("end"))
    )
    assert values(result_df) == [(parse_timestamp("2025-03-09 02:00"), -3601)]
