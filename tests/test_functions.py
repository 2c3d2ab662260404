"""Tests for type parsing and field splitting of raw text. The malformed values are synthetic."""

import csv
import io
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saldo.functions.delimited import (
    exact_text,
    join_fields,
    split_fields,
    trimmed_text,
)
from saldo.functions.money import MONEY_TYPE, RATE_TYPE, TOTAL_TYPE, convert_to_rubles
from saldo.functions.parsing import parse_as, parse_report_amount
from saldo.periods import Period
from tests.support import frame, rows


def evaluate(spark, column_func, texts):
    df = frame(spark, {"text": "string"}, [(text,) for text in texts]).repartition(1)
    return dict(df.select("text", column_func(F.col("text"))).collect())


PARSE_CASES = {
    "date": {
        "2018-01-31": date(2018, 1, 31),
        "01.02.2018": date(2018, 2, 1),
        "29.02.2016": date(2016, 2, 29),
        "31.12.2999": date(2999, 12, 31),
        "0001-01-01": date(1, 1, 1),
        **dict.fromkeys(
            ["31.02.2018", "2018-1-5", "1.2.2018", "0000-01-01", "2018-01-05\n", ""]
        ),
    },
    "bigint": {
        "-1 000": -1000,
        "+007": 7,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(["9223372036854775808", "1.0", "1\t", "١٢", "-"]),
    },
    MONEY_TYPE: {
        "1 234,56": Decimal("1234.56"),
        "0.000000005": Decimal("0.00000001"),
        "-0.000000005": Decimal("-0.00000001"),
        "0.00000000" + "4" + "9" * 60: 0,
        **dict.fromkeys(
            ["1.204,50", "1e3", "5.", ".5", "NaN", "999999999999999.999999995"]
        ),
    },
    RATE_TYPE: {"57,1234565": Decimal("57.123457"), "100000000": None},
    TOTAL_TYPE: {
        "9" * 30 + ".12345678": Decimal("9" * 30 + ".12345678"),
        "9" * 31: None,
    },
    "string": {"007": "007", "a b, c": "a b, c", None: None},
}


@pytest.mark.parametrize("sql_type", PARSE_CASES)
def test_parses_text_as_declared_type(spark, sql_type):
    expected = PARSE_CASES[sql_type]
    assert evaluate(spark, lambda text: parse_as(text, sql_type), expected) == expected


def test_parses_report_amounts_exactly(spark):
    expected = {
        "0E-8": 0,
        "1.5e6": 1_500_000,
        "123456789012345.12345678": Decimal("123456789012345.12345678"),
        "-2.5E-8": Decimal("-0.00000003"),
        "0e+99": 0,
        "1e-999999999": 0,
        **dict.fromkeys(["1,5", "1 000", "1e15", "1e999999999999", "check"]),
    }
    assert evaluate(spark, parse_report_amount, expected) == expected


def test_split_fields_requires_valid_quoting(spark):
    long_field = '""x;' * 50_000
    expected = {
        " a ;;b;": ["a", None, "b", None],
        '"a;b";" ""c"" ";""': ["a;b", '"c"', None],
        '"a\\";b\\': ["a\\", "b\\"],
        f'"{long_field}";1': [long_field.replace('""', '"'), "1"],
        **dict.fromkeys(['a"b;c', '"a"b;c', ' "a";c', '"a;c', '"a""']),
    }

    def parse_fields(line):
        return F.transform(split_fields(line, F.lit(";")), trimmed_text)

    assert evaluate(spark, parse_fields, expected) == expected


@pytest.mark.parametrize("separator", ";,")
def test_joined_fields_round_trip_through_split_fields_and_csv_reader(spark, separator):
    random_choices = random.Random(0).choices
    records = [
        tuple("".join(random_choices('a;," \\\n\rЖ', k=n % 5)) for _ in "abc")
        for n in range(200)
    ]
    schema = dict.fromkeys("abc", "string")
    line_col = join_fields(schema, separator, quote_empty=True)
    parsed_col = F.transform(split_fields(line_col, F.lit(separator)), exact_text)

    for *record, text, fields in rows(
        frame(spark, schema, records), "*", line_col, parsed_col
    ):
        assert fields == record
        assert list(csv.reader(io.StringIO(text, newline=""), delimiter=separator)) == [
            record
        ]


def test_currency_conversion_rounds_once_half_away_from_zero(spark):
    cases = [
        ("-0.00000001", "0.5"),
        ("0.00000001", "0.499999"),
        ("7", None),
        (None, "2"),
    ]
    amounts_df = frame(spark, {"amount": MONEY_TYPE, "rate": RATE_TYPE}, cases)
    assert rows(amounts_df, convert_to_rubles("amount", "rate")) == [
        (None,),
        (Decimal("-1e-8"),),
        (0,),
        (7,),
    ]


@pytest.mark.parametrize(
    ("report_date", "period"),
    [
        (date(2018, 2, 1), "2018-01-01..2018-01-31"),
        (date(2018, 1, 1), "2017-12-01..2017-12-31"),
        (date(2018, 2, 4), "2018-01-01..2018-02-03"),
    ],
)
def test_derives_period_from_report_date(report_date, period):
    assert Period.reported_on(report_date) == Period.parse(period)


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="ends before"):
        Period.parse("2018-02-01..2018-01-31")
