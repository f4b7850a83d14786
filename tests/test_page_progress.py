"""Page titles, load progress and drill-downs against brute force over the stored pages.

Titles are recomputed with a regular expression (script and style blocks
removed, first title element, entities decoded, Unicode whitespace trimmed),
independently of the library's HTML parser.
"""

from __future__ import annotations

import html
import re

import pytest

from equilens.operators.html_pages import parse_page
from equilens.sources.tables import read_table
from tests.oracle import rows

GENERIC_TITLE = "Stock Evaluation - Equity Research Portal"
_SCRIPT = re.compile(r"<(script|style)\b[^>]*>.*?</\1\s*>", re.S | re.I)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)


def _title(page):
    if page is None:
        return None
    m = _TITLE.search(_SCRIPT.sub("", page))
    return html.unescape(m.group(1)).strip() if m else None


def _pages(spark, folder):
    return [r.asDict() for r in read_table(spark, folder, "stock_pages").collect()]


def _listings(spark, folder):
    return [r.asDict() for r in read_table(spark, folder, "listings").collect()]


def _usable_keys(pages):
    return {p["page_key"] for p in pages if p["html"] is not None and _title(p["html"]) != GENERIC_TITLE}


def test_page_with_unknown_marked_section_keeps_its_parts():
    # The markup is broken on purpose.
    parts = parse_page('<title>A</title><![foo bar]><div class="details">Beta</div><div class="value">1</div>')
    assert (parts["title"], parts["labels"], parts["values"], parts["parse_error"]) == ("A", ["Beta"], ["1"], None)
    assert parse_page("<title>A</title><![foo bar")["title"] == "A"
