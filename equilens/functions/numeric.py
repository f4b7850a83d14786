"""Exact numeric helpers.

Prices are carried as integer cents inside the indicators so that averages,
percentages and band tests are exact: a double average of 10.00 and 10.01 can
land a hair below 10.005 and round the wrong way, integer cents cannot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def to_cents(price: Column | str) -> Column:
    """A two-decimal price as integer cents."""
    return F.round(_col(price) * 100).cast("long")


def from_cents(cents: Column | str, scale: int = 100) -> Column:
    return (_col(cents) / F.lit(scale)).cast("double")


def round_half_away_ratio(num: Column, den: Column) -> Column:
    """round(num / den) to an integer, halves away from zero; null when den is 0 or null."""
    q = idiv(F.abs(num) * 2 + F.abs(den), F.abs(den) * 2)
    signed = F.when((num < 0) != (den < 0), -q).otherwise(q)
    return F.when(den.isNotNull() & (den != 0), signed)


def mean_cents(sum_cents: Column, count: Column) -> Column:
    """Mean of ``count`` cent values, rounded half away from zero to a cent."""
    return F.when(count > 0, round_half_away_ratio(sum_cents, count))


def pct_change_2dp(value_cents: Column, base_cents: Column) -> Column:
    """(value - base) / base * 100 rounded half away from zero to 2 decimals."""
    hundredths = round_half_away_ratio((value_cents - base_cents) * 10000, base_cents)
    return from_cents(hundredths)


def round_price(price: Column | str) -> Column:
    """Two decimals, halves to even as NumPy rounds a float (``rint(x * 100) / 100``)."""
    return F.rint(_col(price) * 100) / 100


INT_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def parse_int_text(text: Column | str) -> Column:
    """Optional minus and digits to int; anything else (``12.5``, empty) is null."""
    t = _col(text)
    return F.when(t.rlike(INT_TEXT), t.try_cast("int"))


def parse_long_text(text: Column | str) -> Column:
    t = _col(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))


def parse_double_text(text: Column | str) -> Column:
    """A double, or null for ``null`` and other unparseable text."""
    return _col(text).try_cast("double")


def parse_rating(text: Column | str, na_value: int = 0) -> Column:
    """Rating text to int: ``N/A`` becomes ``na_value``, integers parse, the rest is null."""
    t = _col(text)
    return F.when(t == "N/A", F.lit(na_value)).otherwise(parse_int_text(t))


def parse_amount(text: Column | str) -> Column:
    """Amount text to double: empty is 0, commas are dropped, non-numbers are null."""
    t = _col(text)
    bare = F.regexp_replace(t, ",", "")
    return (
        F.when(t == "", F.lit(0.0))
        .when(bare.rlike(DECIMAL_TEXT), bare.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )
