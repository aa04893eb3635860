"""Parsers of raw text, one case per rule, on invented values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from velomart.functions import cleaning as C
from velomart.schema import NULL_TOKENS


def _one(spark, values, *cols):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [tuple(r) for r in df.select(*[c(F.col("v")) for c in cols]).collect()]


def test_every_null_token_becomes_null_and_other_text_stays(spark):
    kept = [" NULL", "Null", "nul", " ", "x", "Café "]
    out = _one(spark, list(NULL_TOKENS) + kept + [None], C.null_if_token)
    assert [r[0] for r in out] == [None] * len(NULL_TOKENS) + kept + [None]


def test_null_rule_is_idempotent(spark):
    vals = list(NULL_TOKENS) + ["a", " NULL"]
    once = _one(spark, vals, C.null_if_token)
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    twice = [tuple(r) for r in df.select(C.null_if_token(C.null_if_token(F.col("v")))).collect()]
    assert once == twice


@pytest.mark.parametrize(
    "text,value,ok",
    [
        ("1", True, True),
        ("0", False, True),
        ("2", True, True),
        ("0.0", False, True),
        ("no", False, True),
        ("YES ", True, True),
        (" t", True, True),
        ("false", False, True),
        ("", None, True),
        ("NULL", None, True),
        (None, None, True),
        ("maybe", None, False),
        (" NULL", None, False),
    ],
)
def test_boolean(spark, text, value, ok):
    assert _one(spark, [text], C.to_boolean, C.boolean_ok) == [(value, ok)]


@pytest.mark.parametrize(
    "text,value,ok",
    [
        ("1.0", 1, True),
        ("-2.9", -2, True),
        ("123.0", 123, True),
        ("3000000000", 3000000000, True),
        ("99999999999999999999", None, False),
        ("abc", None, False),
        ("1e3", None, False),
        ("", None, True),
        ("NULL", None, True),
    ],
)
def test_integer(spark, text, value, ok):
    assert _one(spark, [text], C.to_integer, C.integer_ok) == [(value, ok)]


@pytest.mark.parametrize(
    "text,value",
    [
        ("2016-01-02 10:00:00", dt.date(2016, 1, 2)),
        ("2016-01-02T05:00", dt.date(2016, 1, 2)),
        ("20160102", dt.date(2016, 1, 2)),
        ("1/2/2016", dt.date(2016, 1, 2)),
        (" 2016-1-2 ", dt.date(2016, 1, 2)),
        ("2016-02-30", None),
        ("2022-13-01", None),
        ("2016010", None),
        ("00000101", None),
        ("12/31/2016", dt.date(2016, 12, 31)),
        ("1/2/16", None),
        ("unknown", None),
        ("N/A", None),
        (None, None),
    ],
)
def test_dates(spark, text, value):
    assert _one(spark, [text], C.to_date) == [(value,)]


def _price_ok(c):
    return C.decimal_ok(c, "decimal(12,2)")


def _discount_ok(c):
    return C.decimal_ok(c, "decimal(5,4)")


def _fit10(c):
    return C.fit_length(c, 10)


def _fits10(c):
    return C.length_ok(c, 10)


@pytest.mark.parametrize(
    "text,value,ok",
    [
        ("1549", Decimal("1549.00"), True),
        ("1.005", Decimal("1.01"), True),
        ("-1.005", Decimal("-1.01"), True),
        (" 8.995", Decimal("9.00"), True),
        (".1", Decimal("0.10"), True),
        ("abc", None, False),
        ("12,50", None, False),
        ("$5.00", None, False),
        ("7%", None, False),
        ("12345678901", None, False),
        ("", None, True),
        ("n/a", None, True),
    ],
)
def test_price(spark, text, value, ok):
    assert _one(spark, [text], C.to_price, _price_ok) == [(value, ok)]


def test_discount_must_fit_its_type(spark):
    out = _one(spark, ["0.075", "10.5", ".1"], C.to_discount, _discount_ok)
    assert out == [(Decimal("0.0750"), True), (None, False), (Decimal("0.1000"), True)]


def test_length_cuts_only_trailing_blanks(spark):
    fits = "a" * 10 + "   "
    too_long = "a" * 11
    inner_blank = "a" * 9 + " b"
    out = _one(spark, [fits, too_long, inner_blank, "é" * 10], _fit10, _fits10)
    assert out == [("a" * 10, True), (too_long[:10], False), (inner_blank[:10], False), ("é" * 10, True)]


def test_a_date_is_parsed_once_by_the_parser_of_its_layout():
    """Each failed attempt costs more than a date that is read."""
    assert str(C.to_date("v")).count("try_to_date") == len(C.DATE_LAYOUTS)
