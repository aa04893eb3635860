"""Column expressions that turn raw extract text into typed values.

Every function returns a Spark `Column` built from built-in expressions only, so cleaning
runs inside whole-stage code generation and never leaves the JVM. Each parser comes in two
parts: the value (NULL when the text cannot be read) and an `*_ok` flag that is false only
when the text was present but unreadable, which is what the type check rejects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from velomart.schema import DISCOUNT_TYPE, NULL_TOKENS, PRICE_TYPE

# Plain decimal text: optional sign, digits with an optional fraction, or a fraction alone.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Integer text: optional sign, digits, optional fraction (truncated away).
INTEGER_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?$"

TRUE_WORDS = ("t", "true", "y", "yes")
FALSE_WORDS = ("f", "false", "n", "no")

# Accepted date layouts once any time of day is cut off, each with the pattern that reads it. There is no year 0.
DATE_LAYOUTS = (
    (r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^(?!0000)[0-9]{8}$", "yyyyMMdd"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}$", "M/d/yyyy"),
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_if_token(col: Column | str) -> Column:
    """NULL when the text is NULL or exactly one of the missing-value tokens."""
    c = _c(col)
    return F.when(~c.isin(*NULL_TOKENS), c)


def is_null_or_token(col: Column | str) -> Column:
    c = _c(col)
    return c.isNull() | c.isin(*NULL_TOKENS)


def _present(col: Column | str) -> Column:
    """Trimmed text after the NULL-token rule; NULL when missing."""
    return F.trim(null_if_token(col))


def to_boolean(col: Column | str) -> Column:
    """Flag text as a nullable boolean: yes/no words, or a number that is non-zero."""
    t = F.lower(_present(col))
    return (
        F.when(t.isin(*TRUE_WORDS), F.lit(True))
        .when(t.isin(*FALSE_WORDS), F.lit(False))
        .when(t.rlike(DECIMAL_TEXT), t.try_cast("double") != 0)
    )


def boolean_ok(col: Column | str) -> Column:
    t = _present(col)
    return t.isNull() | to_boolean(col).isNotNull()


def to_integer(col: Column | str) -> Column:
    """Integer text truncated toward zero; NULL when it is not a number or exceeds 64 bits."""
    t = _present(col)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(INTEGER_TEXT), whole.try_cast("bigint"))


def integer_ok(col: Column | str) -> Column:
    t = _present(col)
    return t.isNull() | to_integer(col).isNotNull()


def to_decimal(col: Column | str, decimal_type: str) -> Column:
    """Plain decimal text rounded half away from zero to the type's scale; NULL if it does not fit."""
    t = _present(col)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(decimal_type))


def decimal_ok(col: Column | str, decimal_type: str) -> Column:
    t = _present(col)
    return t.isNull() | to_decimal(col, decimal_type).isNotNull()


def to_price(col: Column | str) -> Column:
    return to_decimal(col, PRICE_TYPE)


def to_discount(col: Column | str) -> Column:
    return to_decimal(col, DISCOUNT_TYPE)


def to_date(col: Column | str) -> Column:
    """Date text in one of three layouts, with any time of day cut off; NULL when unreadable.

    The text is trimmed and cut at the first blank or 'T'. What is left must have the layout of
    `yyyy-M-d`, `yyyyMMdd` or `M/d/yyyy` in full and name a real calendar date from year 1 on. Only
    the parser of its own layout sees it, as a parser that fails takes many times as long.
    """
    day = F.substring_index(F.substring_index(_present(col), " ", 1), "T", 1)
    return F.coalesce(*[F.when(day.rlike(layout), F.try_to_date(day, pattern)) for layout, pattern in DATE_LAYOUTS])


def fit_length(col: Column | str, n: int) -> Column:
    """Text after the NULL-token rule, cut to `n` characters when only blanks lie beyond."""
    v = null_if_token(col)
    return F.when(F.char_length(v) > n, F.substring(v, 1, n)).otherwise(v)


def length_ok(col: Column | str, n: int) -> Column:
    """False when the text is longer than `n` characters even after trailing blanks are cut."""
    v = null_if_token(col)
    return v.isNull() | (F.char_length(F.rtrim(v)) <= n)
