"""The trend template and the CANSLIM tests against plain Python over the tables they join."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from fractions import Fraction

import pytest

from equilens.operators import ratings
from tests.test_breakout import _cents, _round_ratio, _week

AS_OF = dt.date(2024, 6, 14)


def expected_measures(bars):
    closes = defaultdict(dict)
    for stock, date, close in bars:
        if close is not None and date <= AS_OF:
            closes[stock][date] = max(close, closes[stock].get(date, close))
    found = {}
    for stock, days in closes.items():
        if (max(days).year, _week(max(days))) != (AS_OF.year, _week(AS_OF)):
            continue
        c = [_cents(days[d]) for d in sorted(days, reverse=True)]
        mean = lambda n, skip=0: _round_ratio(sum(c[skip : skip + n]), n) if len(c) >= skip + n else None
        year = [_cents(v) for d, v in days.items() if d > dt.date(2023, 6, 14)]
        found[stock] = (c[0], mean(50), mean(150), mean(200), mean(200, 21), min(year), max(year))
    return found


def number(text):
    text = (text or "").replace(",", "").removesuffix("%")
    try:
        return Fraction(text) if text.lstrip("-")[:1].isdigit() and text[-1:].isdigit() else None
    except ValueError:
        return None


def test_trend_template_on_a_steady_rise(spark):
    """Made-up closes that rise by a cent a day pass; one close fewer than the test needs fails."""
    days = [AS_OF - dt.timedelta(days=i) for i in range(221)]
    rise = lambda n: [(f"UP{n}", d, 10.0 - i * 0.03) for i, d in enumerate(days[:n])]
    bars = spark.createDataFrame(
        [*rise(221), *rise(220), ("UP221", days[3], None), ("OLD", dt.date(2024, 6, 8), 5.0)], "stock string, date date, close double"
    )
    summary = spark.createDataFrame([("UP221", 70), ("UP220", 99)], "stock_name string, price_strength int")
    found = {r.stock: r for r in ratings.trend_template(ratings.trend_measures(bars, AS_OF), summary).collect()}
    assert found.keys() == {"UP221", "UP220"}
    assert found["UP221"].passes and not found["UP220"].passes
    assert found["UP220"].sma_200 is not None
