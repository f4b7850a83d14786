"""Sheets that grow by appending, views over stored tables, and the screen's record, against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from equilens.functions.text import INDEX_ALIAS, INDEX_SYMBOL
from equilens.plans import symbols, weekly
from equilens.sources.tables import read_table
from tests.oracle import assert_same_bag, rows


def test_new_entries_follow_the_sheets(spark, sf_dir):
    found = symbols.update_url_stores(spark, sf_dir)
    resolved = symbols.resolve_price_urls(spark, sf_dir).orderBy("ordinal").collect()
    expected = []
    for store, table, entries in [
        ("saved", "saved_urls", [(r.symbol, r.url) for r in resolved if r.resolved]),
        ("invalid", "invalid_symbols", [(r.symbol, None) for r in resolved if not r.resolved and r.symbol != INDEX_SYMBOL]),
    ]:
        old = [(r.sheet_row, r.stock_name, r.stock_url if store == "saved" else None) for r in read_table(spark, sf_dir, table).collect()]
        last = max((r[0] for r in old), default=0)
        expected += [(store, *r) for r in old]
        expected += [(store, last + i, *entry) for i, entry in enumerate(entries, 1)]
    assert_same_bag(rows(found), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_backtest(spark, data_root, folder):
    history = weekly.weekly_screen_history(spark, f"{data_root}/{folder}").collect()
    weeks = defaultdict(list)
    for r in history:
        weeks[r.STOCKNAME].append((r.CURRENTYEAR, r.CURRENTWEEK_OF_YEAR, r.WEEK_CLOSE, r.passes))
    benchmark = {w[:2]: w[2] for w in weeks[INDEX_ALIAS]}
    years = defaultdict(list)
    gain = lambda a, b: None if a is None or b is None or a == 0 else (b - a) / a * 100
    for stock, found in weeks.items():
        found.sort(key=lambda w: w[:2])
        for i, (year, week, close, passes) in enumerate(found):
            if passes and stock != INDEX_ALIAS:
                later = found[i + 13] if i + 13 < len(found) else (None, None, None)
                own, other = gain(close, later[2]), gain(benchmark.get((year, week)), benchmark.get(later[:2]))
                years[year].append(None if own is None or other is None else (own, other))
    expected = []
    for year, picks in years.items():
        told = [p for p in picks if p]
        mean = lambda values: sum(values) / len(told) if told else None
        expected.append((year, len(picks), len(told), mean([p[0] for p in told]), mean([p[1] for p in told]), mean([100.0 * (p[0] > p[1]) for p in told])))
    assert expected or folder != "sf0.1"
    assert_same_bag(rows(weekly.screen_backtest(spark, f"{data_root}/{folder}")), expected)
