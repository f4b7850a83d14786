"""Fundamentals extraction: round trips through rendered pages and a brute-force check on the page tables."""

from __future__ import annotations

import datetime as dt
import html as htmllib
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from equilens.functions.text import GENERIC_PAGE_TITLE
from equilens.operators import fundamentals as fx
from equilens.operators.html_pages import page_parts, parse_page
from equilens.schemas import LISTINGS, STOCK_PAGES
from tests.oracle import rows

T0 = dt.datetime(2024, 6, 16)


def render(title, pairs, owners=None, earnings=None, extra=""):
    """An invented fundamentals page in the site's layout."""
    cells = "".join(
        f'<div class="cell"><div class="details">\n\t{lab}\xa0</div>'
        + ("" if val is None else f'<div class="value"> {val} \t</div>')
        + "</div>"
        for lab, val in pairs
    )
    out = [f"<html><head><title>\n {title}\n</title><script>var t='<title>x</title><div class=\"details\">';</script></head><body>"]
    out.append('<div class="ad"><p>ad<p>more</div>')
    out.append(f'<div class="summary">{cells}</div>')
    if owners is not None:
        head = "".join(f"<th>{h}</th>" for h in owners[0])
        body = "".join("<tr>" + "".join(f"<td>\n {c} </td>" for c in r) + "</tr>" for r in owners[1:])
        out.append(f'<table class="grid" id="chartTable"><tr>{head}</tr>{body}</table>')
    if earnings is not None:
        head = "<tr><th>Date(Transcript )</th><th>EPS</th><th>%Chg</th><th>Sales(Cr)</th><th>%Chg</th><th></th></tr>"
        body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + '<td><a href="#">Transcript</a></td></tr>' for r in earnings)
        out.append(f'<table id="formattedSalesAndEarningTable">{head}{body}</table>')
    out.append(extra + '<div class="footer"><p>end</body></html>')
    return "".join(out)


def test_parser_tolerates_scripts_entities_and_unclosed_tags():
    page = render("A &amp; B", [("Sales", "1"), ("Yield", "2%")], extra="<div><span>open")
    parts = parse_page(page)
    assert parts["title"] == "A & B"
    assert parts["labels"] == ["Sales", "Yield"] and parts["values"] == ["1", "2%"]
    assert parse_page("<html><body>no title</body></html>")["title"] is None
    assert parse_page(None)["has_html"] is False


def _pages(spark, items):
    data = [(i + 1, key, f"https://example.test/{key}", T0 + dt.timedelta(hours=i), h) for i, (key, h) in enumerate(items)]
    return spark.createDataFrame(data, STOCK_PAGES)


def _universe(spark, items):
    return spark.createDataFrame([(o, s, c, None, None, None) for o, s, c in items], LISTINGS).select(
        "ordinal", "symbol", "security_code"
    )


SUMMARY = [(label, str(i)) for i, (label, _) in enumerate(fx.SUMMARY_LABELS)]


def test_round_trip_with_fallbacks_and_odd_values(spark):
    pairs = list(SUMMARY)
    pairs[0] = ("Market Capitalization", "INR 1,200 Cr")
    pairs[11] = ("Master Score", "N/A")
    pairs[15] = ("Group Rank", "12 of 197")
    pairs[18] = ("P/E Ratio", "12.5")
    pairs[12] = ("EPS Rating", "")
    pairs.insert(3, ("Sales", "second"))
    owners = [
        ["Owner Name", "Mar-24", "Dec-23"],
        ["Promoters", "50", ""],
        ["Mutual Funds", "10"],
        ["Financial Institutions/Banks", "5", "6", "7"],
        ["Promoters", "99", "98"],
        ["Someone Else", "1", "2"],
    ]
    earnings = [["Mar-24", "1.5", "10%", "1,000.5", "5%"], ["Dec-23", "", "N/A", "900", "-1%"], ["Mar-24", "9", "9", "9", "9"]]
    pages = _pages(
        spark,
        [
            ("AAA", render(GENERIC_PAGE_TITLE, [])),  # generic symbol page
            ("500001", render("AAA Ltd", pairs, owners, earnings)),  # code page used instead
            ("BBB", render("BBB Ltd", SUMMARY, [["Owner Name", "No Data"]], earnings[:1])),
            ("BBB", render("BBB Ltd again", SUMMARY[:3], None, None)),  # later load loses
            ("CCC", render("CCC Ltd", [("Sales", "1"), ("Yield", None)], None, None)),  # mismatch
            ("DDD", None),
        ],
    )
    universe = _universe(spark, [(0, "^NSEI", None), (1, "AAA", "500001"), (2, "BBB", "500002"), (3, "CCC", None), (4, "DDD", None)])
    parts = page_parts(pages).cache()
    resolved = sorted(rows(fx.resolve_pages(universe, parts)))
    assert resolved == [(1, "AAA", 2, "code"), (2, "BBB", 3, "symbol"), (3, "CCC", 5, "symbol")]
    rejects = sorted(rows(fx.page_rejects(parts)))
    assert rejects == [(1, "AAA", "generic_title"), (4, "BBB", "no_earnings_table"), (5, "CCC", "label_value_mismatch"), (6, "DDD", "no_html")]
    assert sorted(rows(fx.usable_pages(parts))) == [(2, "500001", False), (3, "BBB", True), (4, "BBB", True), (5, "CCC", True)]

    chosen = fx.chosen_pages(fx.resolve_pages(universe, parts))
    summary = {r.stock_name: r for r in fx.extract_summary(chosen, parts).collect()}
    assert set(summary) == {"AAA", "BBB"}
    a = summary["AAA"]
    assert (a.market_capitalization, a.sales, a.master_score, a.group_rank_out_of_197, a.pe_ratio, a.eps_rating) == (
        "1,200 Cr", "1", 0, 12, None, None)

    earn = sorted(rows(fx.extract_earnings(chosen, parts)))
    assert earn == [("AAA", "Dec-23", "", "N/A", "900", "-1%"), ("AAA", "Mar-24", "1.5", "10%", "1,000.5", "5%"), ("BBB", "Mar-24", "1.5", "10%", "1,000.5", "5%")]
    amounts = sorted(rows(fx.earnings_amounts(fx.extract_earnings(chosen, parts))))
    assert amounts[0] == ("AAA", "Dec-23", 0.0, 900.0) and amounts[1] == ("AAA", "Mar-24", 1.5, 1000.5)

    cells = fx.ownership_cells(chosen, parts)
    long = sorted(rows(fx.ownership_long(cells)))
    assert long == sorted([
        ("AAA", "Promoters", "Mar-24", "50"), ("AAA", "Promoters", "Dec-23", ""), ("AAA", "Mutual Funds", "Mar-24", "10"),
        ("AAA", "Financial Institutions/Banks", "Mar-24", "5"), ("AAA", "Financial Institutions/Banks", "Dec-23", "6"),
        ("AAA", "Someone Else", "Mar-24", "1"), ("AAA", "Someone Else", "Dec-23", "2"),
    ])
    wide = {r.Quarter: r for r in fx.ownership_table(cells).collect()}
    assert wide["Mar-24"].Promoters == "50" and wide["Dec-23"].Promoters == ""
    assert wide["Mar-24"].MutualFunds == "10" and wide["Dec-23"].MutualFunds is None
    assert wide["Dec-23"].FinancialInstitutions_Banks == "6" and wide["Mar-24"].Others is None


# -- brute force over the stored page tables ------------------------------

SCRIPT = re.compile(r"<(script|style)\b.*?</\1\s*>", re.S | re.I)
TAG = re.compile(r"<[^>]+>")


def _text(fragment):
    return htmllib.unescape(TAG.sub("", fragment)).strip()


def _brute_parts(h):
    s = SCRIPT.sub("", h)
    t = re.search(r"<title[^>]*>(.*?)</title>", s, re.S)
    labels = [_text(x) for x in re.findall(r'<div class="details">(.*?)</div>', s, re.S)]
    values = [_text(x) for x in re.findall(r'<div class="value">(.*?)</div>', s, re.S)]

    def grid(table_id):
        m = re.search(rf'<table[^>]*id="{table_id}"[^>]*>(.*?)</table>', s, re.S)
        if not m:
            return None
        return [[_text(c) for c in re.findall(r"<t[dh][^>]*>(.*?)</t[dh]>", r, re.S)] for r in re.findall(r"<tr[^>]*>(.*?)</tr>", m.group(1), re.S)]

    return (_text(t.group(1)) if t else None), labels, values, grid("chartTable"), grid("formattedSalesAndEarningTable")


def _brute_force(folder):
    con = duckdb.connect()
    pages = con.execute(f"SELECT load_seq, page_key, html FROM '{folder}/stock_pages.parquet'").fetchall()
    listings = con.execute(f"SELECT ordinal, symbol, security_code FROM '{folder}/listings.parquet'").fetchall()
    parts = {seq: (key, _brute_parts(h)) for seq, key, h in pages if h is not None}
    usable = {seq: v for seq, v in parts.items() if v[1][0] != GENERIC_PAGE_TITLE}
    best = {}
    for seq, (key, _) in usable.items():
        best[key] = min(seq, best.get(key, seq))
    chosen = {}
    for ordinal, symbol, code in listings:
        if symbol == "^NSEI":
            continue
        pick = (1, best[symbol]) if symbol in best else ((2, best[code]) if code in best else None)
        if pick and (symbol not in chosen or pick < chosen[symbol]):
            chosen[symbol] = pick
    label_values, earnings, owners = [], {}, {}
    for seq, (key, (_, labels, values, _, _)) in usable.items():
        if len(labels) == len(values):
            label_values += [(seq, key, i + 1, lab, val) for i, (lab, val) in enumerate(zip(labels, values))]
    for symbol, (_, seq) in chosen.items():
        _, (_, _, _, own, earn) = usable[seq]
        for r in (earn or [])[1:]:
            kept = (r[:-1] + [None] * 5)[:5]
            earnings.setdefault((symbol, kept[0]), tuple([symbol] + kept))
        if own and not (len(own[0]) > 1 and own[0][1] == "No Data"):
            for r in own[1:]:
                for k in range(1, min(len(own[0]), len(r))):
                    owners.setdefault((symbol, r[0], own[0][k]), (symbol, r[0], own[0][k], r[k]))
    return label_values, list(earnings.values()), list(owners.values())
