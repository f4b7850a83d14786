"""Breakout screen and daily week marks against plain-Python brute force.

The weekly bars and relative strength feeding the brute force are themselves
checked against reference SQL elsewhere; here the window frames, lags and the
exact band test are recomputed row by row per stock.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from equilens.operators import screens, weekly
from equilens.plans import weekly as jobs
from equilens.sources.tables import read_table
from tests.oracle import assert_same_bag, rows


def _week(d):
    # Sunday-start week of the year; 1 January is always in week 1.
    return (d.timetuple().tm_yday - 1 + dt.date(d.year, 1, 1).isoweekday() % 7) // 7 + 1


def _cents(x):
    if x is None:
        return None
    return int(Decimal(repr(x * 100)).quantize(Decimal(1), ROUND_HALF_UP))


def _round_ratio(num, den):
    # Integer num / den rounded half away from zero.
    if den is None or den == 0 or num is None:
        return None
    q = (abs(num) * 2 + abs(den)) // (abs(den) * 2)
    return -q if (num < 0) != (den < 0) else q


def _brute_breakout(weekly_rows, range_weeks, max_range_pct):
    by_stock = defaultdict(list)
    for r in weekly_rows:
        by_stock[r["stock"]].append(r)
    out = []
    for stock, items in by_stock.items():
        items.sort(key=lambda r: (r["current_year"], r["current_week_of_year"]))
        close = [_cents(r["week_close"]) for r in items]
        high = [_cents(r["week_high"]) for r in items]
        low = [_cents(r["week_low"]) for r in items]
        sma = []
        for i in range(len(items)):
            window = [c for c in close[max(0, i - 29): i + 1] if c is not None]
            sma.append(_round_ratio(sum(window), len(window)) if window else None)
        for i, r in enumerate(items):
            prior = range(max(0, i - range_weeks), i)
            highs = [high[j] for j in prior if high[j] is not None]
            lows = [low[j] for j in prior if low[j] is not None]
            hi = max(highs) if highs else None
            lo = min(lows) if lows else None
            ok = (
                len(prior) >= range_weeks
                and lo is not None and hi is not None and lo != 0
                and Decimal((hi - lo) * 100) <= Decimal(str(max_range_pct)) * lo
                and close[i] is not None and sma[i] is not None and close[i] > sma[i]
                and i > 0 and close[i - 1] is not None and sma[i - 1] is not None
                and close[i - 1] <= sma[i - 1]
            )
            if ok:
                pct = _round_ratio((hi - lo) * 10000, lo)
                out.append((
                    stock, r["current_year"], r["current_week_of_year"], r["week_close"],
                    sma[i] / 100, pct / 100, r["relative_strength"],
                ))
    return out


def _weekly_rows(bars):
    rs = screens.relative_strength(weekly.weekly_bars(bars))
    return [r.asDict() for r in rs.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_breakout_history_matches_brute_force(spark, data_root, folder):
    bars = read_table(spark, f"{data_root}/{folder}", "daily_prices")
    weekly_rows = _weekly_rows(bars)
    found = 0
    for range_weeks, max_range_pct in [(10, 15), (3, 40), (1, 100), (26, 60)]:
        got = screens.breakout_screen_history(bars, range_weeks, max_range_pct)
        want = _brute_breakout(weekly_rows, range_weeks, max_range_pct)
        assert_same_bag(rows(got), want)
        found += len(want)
    assert found > 0


def test_breakout_as_of_is_history_cut_at_that_day(spark, sf_dir):
    bars = read_table(spark, sf_dir, "daily_prices")
    day = dt.date(2022, 6, 15)
    cut = _weekly_rows(bars.where(bars.date <= day))
    want = [r for r in _brute_breakout(cut, 3, 40) if (r[1], r[2]) == (day.year, _week(day))]
    got = screens.breakout_screen(bars, "15/06/2022", 3, 40)
    assert_same_bag(rows(got), want)
    assert [r.stock for r in got.collect()] == sorted(r[0] for r in want)


def test_breakout_rejects_out_of_range_lengths(spark, sf_dir):
    bars = read_table(spark, sf_dir, "daily_prices")
    for bad in (0, 101):
        with pytest.raises(ValueError):
            screens.breakout_screen_history(bars, bad)


def _brute_week_marks(bar_rows):
    distinct = {(r["stock"], r["date"], r["open"], r["high"], r["low"], r["close"]) for r in bar_rows}
    weeks = defaultdict(list)
    for row in distinct:
        weeks[(row[0], row[1].year, _week(row[1]))].append(row)
    out = []
    for (stock, year, week), items in weeks.items():
        first_day = min(r[1] for r in items)
        last_day = max(r[1] for r in items)
        opens = [r[2] for r in items if r[1] == first_day and r[2] is not None]
        closes = [r[5] for r in items if r[1] == last_day and r[5] is not None]
        highs = [r[3] for r in items if r[3] is not None]
        lows = [r[4] for r in items if r[4] is not None]
        marks = (
            min(opens) if opens else None,
            max(highs) if highs else None,
            min(lows) if lows else None,
            max(closes) if closes else None,
        )
        for r in items:
            out.append((*r, year, week, *marks))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_week_marks_match_brute_force(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    bar_rows = [r.asDict() for r in read_table(spark, d, "daily_prices").collect()]
    assert_same_bag(rows(jobs.daily_week_marks(spark, d)), _brute_week_marks(bar_rows))
