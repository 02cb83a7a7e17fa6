"""Tests for column expressions on inputs where Spark's built-in functions behave differently."""

from __future__ import annotations

import csv
import io
from datetime import date
from fractions import Fraction
from random import Random

from pyspark.sql import functions as F

from ledgermill.functions import dates, numbers, text
from ledgermill.functions.numbers import WEI
from tests.ledgers import make_dataframe


def assert_function_results(
    spark, function, expected: dict, input_type: str = "string"
) -> None:
    input_df = make_dataframe(spark, f"x {input_type}", [(x,) for x in expected])
    assert dict(input_df.select("x", function("x")).collect()) == expected


def test_parse_integer(spark):
    valid = {"+7": 7, "007": 7, " \t-7 ": -7, str(2**63 - 1): 2**63 - 1}
    invalid = [
        "7.0",
        "",
        "null",
        "0x5f3a",
        "1_000",
        "12 500",
        "\x0b7",
        "7\n",
        "٣",
        str(2**63),
        None,
    ]
    assert_function_results(
        spark, numbers.parse_integer, {**valid, **dict.fromkeys(invalid)}
    )


def test_parse_amount(spark):
    valid = {"1.5e+18": 15 * 10**17, "2E3": 2000, "7.": 7, " 9" + "9" * 37: 10**38 - 1}
    rounded = {".5": 1, "2.5": 3, "-2.5": -3, "0.49": 0, "5e-1": 1}
    zeros = {"0e50": 0, ".0e99999999999": 0, "1e-400": 0, "1e-999999999": 0}
    invalid = [
        "",
        ".",
        "e5",
        "NaN",
        "Infinity",
        "5d",
        "1e38",
        "9" * 38 + ".5",
        "1e999999999",
        None,
    ]
    assert_function_results(
        spark,
        numbers.parse_amount,
        {**valid, **rounded, **zeros, **dict.fromkeys(invalid)},
    )


def test_long_division_is_exact_and_preserves_sort_order(spark):
    rng = Random(0)
    max_wei = 10**38 - 1
    pairs = [
        (max_wei, 1),
        (max_wei, 2**63 - 1),
        (max_wei - 1, 2**63 - 1),
        (0, 5),
        (1, 3),
        (2, 6),
    ]
    pairs += [(10**30 * n + rng.randrange(3), n) for n in range(1, 40)]
    rows = (
        make_dataframe(spark, f"total {WEI}, n bigint", pairs)
        .withColumn(
            "whole", numbers.quotient_digits("total", F.col("n"), fraction=False)
        )
        .withColumn("key", numbers.quotient_digits("total", F.col("n"), fraction=True))
        .collect()
    )
    quotients = {row.key: Fraction(int(row.total), row.n) for row in rows}
    assert all(int(row.whole) == int(row.total) // row.n for row in rows)
    assert [quotients[key] for key in sorted(quotients)] == sorted(
        {Fraction(*pair) for pair in pairs}
    )


def test_month_boundaries_use_utc(spark):
    months = {
        0: "1970-01",
        788_918_399: "1994-12",
        788_918_400: "1995-01",
        253_402_300_799: "9999-12",
    }
    assert_function_results(spark, dates.utc_month, {**months, None: None}, "bigint")


def test_month_start_returns_null_for_invalid_month(spark):
    invalid = ["2020-13", "2020-1", "2020-01-05", " 2020-01", "0000-01", "2020", ""]
    assert_function_results(
        spark,
        dates.month_start,
        {"2020-02": date(2020, 2, 1), **dict.fromkeys(invalid)},
    )


def test_split_fields_ignores_quotes_and_keeps_empty_fields(spark):
    assert_function_results(
        spark,
        text.split_fields,
        {"": [""], " a,,": [" a", "", ""], '"a,b"': ['"a', 'b"']},
    )


def test_split_quoted_fields_round_trips_csv_writer_output(spark):
    rng = Random(0)
    expected = {}
    for _ in range(300):
        fields = [
            "".join(rng.choices('a ,"\\😀', k=rng.randrange(4))) for _ in range(3)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = fields
    expected['"' + 'a""' * 50_000 + '"'] = ['a"' * 50_000]
    assert_function_results(spark, text.split_quoted_fields, expected)


def test_split_quoted_fields_returns_null_for_malformed_quoting(spark):
    assert_function_results(
        spark,
        text.split_quoted_fields,
        dict.fromkeys(['a"b', '"a', '"a"b', ' "a"', '"a"",b', '"']),
    )


def test_text_cleaning_preserves_negative_exponents(spark):
    body = '\n[["4", [9e-05, 2.1e+19, "«é»"]]] \t'
    assert_function_results(
        spark, text.strip_punctuation, {body: "4, 9e-05, 2.1e19, «é»"}
    )
    assert_function_results(
        spark, text.strip_tokens, {body: "\n4, 9e-05, 2.1e+19, «é» \t"}
    )


def test_url_hosts(spark):
    hosts = {
        "https://WWW.Shop.test:80/a": "shop.test",
        "x://www.www.a?b://c": "www.a",
        "http://me@É.test#top": "me@É.test",
        "shop.test/a": "",
        None: None,
    }
    assert_function_results(spark, text.url_host, hosts)
