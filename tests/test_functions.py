"""Tests for column expressions against plain Python. Malformed inputs are synthetic."""

import csv
import itertools
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import partial

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col, struct, when

from ledgermart.functions import text
from ledgermart.functions.csv import (
    count_fields,
    has_broken_quote,
    join_fields,
    split_fields,
)
from ledgermart.functions.dates import (
    microseconds_between,
    truncate_timestamp_ntz,
    timestamp_ntz_literal,
)
from ledgermart.functions.money import MONEY_TYPE, convert_amount
from tests.builders import make_df, money


def evaluate_expression(spark, expression, inputs) -> dict:
    df = make_df(spark, "value string", [(value,) for value in inputs])
    return dict(df.select("value", expression(col("value"))).collect())


def convert_amounts(spark, pairs) -> list[Decimal]:
    df = make_df(
        spark,
        f"amount {MONEY_TYPE}, rate {MONEY_TYPE}",
        [map(money, pair) for pair in pairs],
    )
    return [
        row[0]
        for row in df.select(convert_amount(col("amount"), col("rate"))).collect()
    ]


def test_conversion_rounds_half_away_from_zero(spark):
    pairs = [
        ("1.00000001", "1.5"),
        ("-1.00000001", "1.5"),
        ("0.00000001", "0.49999999"),
        (None, 2),
    ]
    assert convert_amounts(spark, pairs) == [
        money("1.50000002"),
        money("-1.50000002"),
        0,
        None,
    ]


def test_conversion_is_exact_across_amount_and_rate_magnitudes(spark):
    rng = random.Random(1)
    context = Context(prec=60, rounding=ROUND_HALF_UP)

    def random_decimal(integer_digits: int) -> Decimal:
        limit = 10 ** (integer_digits + 8) - 1
        return Decimal(rng.randint(-limit, limit)).scaleb(-8)

    pairs = [
        (random_decimal(digits), random_decimal(15 - digits))
        for digits in range(16)
        for _ in range(60)
    ]
    expected = [
        context.quantize(context.multiply(*pair), Decimal("1e-8")) for pair in pairs
    ]
    assert convert_amounts(spark, pairs) == expected


@pytest.mark.parametrize("pair", [("1e14", 10), ("1e8", "1e7")])
def test_conversion_raises_on_decimal_overflow(spark, pair):
    with pytest.raises(ArithmeticException):
        convert_amounts(spark, [pair])


def test_parses_integers(spark):
    valid = {
        " 007 ": 7,
        "+5": 5,
        "-0": 0,
        "9223372036854775807": 2**63 - 1,
        "0" * 30 + "1": 1,
    }
    invalid = [
        "",
        " ",
        "3.0",
        "1e3",
        "1 2",
        "\t1",
        "1\n",
        "٣",
        "--1",
        "9223372036854775808",
        None,
    ]
    assert evaluate_expression(
        spark, text.read_integer, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parses_amounts(spark):
    valid = {
        " 1. ": "1",
        "-.5": "-0.5",
        "15e-02": "0.15",
        "+1E3": "1000",
        "0.000000005": "0.00000001",
        "-0.000000005": "-0.00000001",
        "0.00000000" + "4" + "9" * 40: "0",
        "999999999999999.99999999": "999999999999999.99999999",
        "0e50": "0",
        "-0.e+99999999999": "0",
        "7e-99999": "0",
        "7e-0000000001": "0.7",
        "1e-99999999999": "0",
        "0." + "0" * 40 + "1e41": "1",
    }
    invalid = [
        "",
        ".",
        "1,5",
        "1 000",
        "NaN",
        "e3",
        "1e",
        "1d",
        "1e15",
        "999999999999999.999999995",
    ]
    invalid += ["1e99999999999", "1e99999", "1e2147483647", "+-0e1", "0..e1", "1\n"]
    expected = {
        raw_value: money(value) for raw_value, value in valid.items()
    } | dict.fromkeys(invalid)
    assert evaluate_expression(spark, text.read_amount, expected) == expected


def test_parses_year_first_dates(spark):
    valid = {
        " 2018-1-5 ": date(2018, 1, 5),
        "2016-02-29": date(2016, 2, 29),
        "0001-01-01": date.min,
    }
    invalid = ["", "2018", "2018-01", "2018-02-29", "18-01-05", "0000-01-01"]
    invalid += ["2018-01-05T00", "5-1-2018"]
    assert evaluate_expression(
        spark, text.read_year_first_date, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parses_day_first_dates(spark):
    valid = {"31.12.2017": date(2017, 12, 31), " 1.2.2018": date(2018, 2, 1)}
    invalid = ["31.02.2018", "31-12-2017", "31x12x2017", "12.31.2017", "2017.12.31"]
    invalid += ["1.2.18", "001.2.2018", "1. 2.2018", "1.2.0000"]
    parse_date = partial(text.read_day_first_date, separator=".")
    assert evaluate_expression(
        spark, parse_date, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_split_fields_matches_strict_csv_reader_on_all_short_lines(spark):
    def parse_line(line: str) -> list[str] | None:
        try:
            return next(csv.reader([line], delimiter=";", strict=True))
        except csv.Error:
            return None

    def split_expr(line):
        return when(
            ~has_broken_quote(line), struct(split_fields(line), count_fields(line))
        )

    lines = [
        "".join(chars)
        for n in range(1, 7)
        for chars in itertools.product('я;" ', repeat=n)
    ]
    expected = {
        line: parse_line(line) and (parse_line(line), len(parse_line(line)))
        for line in lines
    }
    assert evaluate_expression(spark, split_expr, lines) == expected


def test_long_quoted_field_is_not_truncated(spark):
    value = 'a";' * 200_000
    line = '"' + value.replace('"', '""') + '"' + ";x" * 50_000
    fields = evaluate_expression(
        spark, lambda c: when(~has_broken_quote(c), split_fields(c)), [line]
    )[line]
    assert fields == [value] + ["x"] * 50_000


def test_fields_are_quoted_only_where_needed(spark):
    expected = {
        " a ": " a ",
        "a;b": '"a;b"',
        'a"b': '"a""b"',
        "a\nb": '"a\nb"',
        "": "",
        None: "",
    }
    assert (
        evaluate_expression(spark, lambda value: join_fields([value]), expected)
        == expected
    )


def test_timestamp_ntz_arithmetic_ignores_session_timezone_dst_gap(spark):
    earlier = timestamp_ntz_literal(datetime(2018, 3, 11, 1, 30))
    later = timestamp_ntz_literal(datetime(2018, 3, 11, 2, 30, 5, 7))
    df = spark.range(1).select(
        microseconds_between(earlier, later), truncate_timestamp_ntz("hour", later)
    )
    assert tuple(df.first()) == (3_605_000_007, datetime(2018, 3, 11, 2))
