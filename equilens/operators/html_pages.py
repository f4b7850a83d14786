"""One Arrow-batched pass that turns each rendered page into its raw parts.

The pass is the only Python on the fundamentals path.  For every page it
emits the first title's text, the texts of ``div.details`` and ``div.value``
elements in document order, and the cell texts of the ownership
(``table#chartTable``) and earnings (``table#formattedSalesAndEarningTable``)
grids.  Everything after it -- page choice, pairing, pivots, casts, dedupe --
is native Spark over these small arrays, so the page HTML is read and parsed
exactly once and never shuffled.

An element's text is its text content (descendants included, script and
style contents excluded) with Unicode whitespace trimmed at both ends.
Unclosed tags are tolerated: a ``div`` closes at its matching end tag, a cell
at the next cell, row or table boundary, and anything still open at the end
of the page closes there.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser
from typing import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

OWNERSHIP_TABLE_ID = "chartTable"
EARNINGS_TABLE_ID = "formattedSalesAndEarningTable"
LABEL_CLASS = "details"
VALUE_CLASS = "value"

PAGE_PARTS = StructType(
    [
        StructField("load_seq", LongType()),
        StructField("page_key", StringType()),
        StructField("has_html", BooleanType()),
        StructField("title", StringType()),
        StructField("labels", ArrayType(StringType())),
        StructField("values", ArrayType(StringType())),
        StructField("has_ownership_table", BooleanType()),
        StructField("ownership_rows", ArrayType(ArrayType(StringType()))),
        StructField("has_earnings_table", BooleanType()),
        StructField("earnings_rows", ArrayType(ArrayType(StringType()))),
        StructField("parse_error", StringType()),
    ]
)

_ARROW_PARTS = pa.schema(
    [
        ("load_seq", pa.int64()),
        ("page_key", pa.string()),
        ("has_html", pa.bool_()),
        ("title", pa.string()),
        ("labels", pa.list_(pa.string())),
        ("values", pa.list_(pa.string())),
        ("has_ownership_table", pa.bool_()),
        ("ownership_rows", pa.list_(pa.list_(pa.string()))),
        ("has_earnings_table", pa.bool_()),
        ("earnings_rows", pa.list_(pa.list_(pa.string()))),
        ("parse_error", pa.string()),
    ]
)

_RAW_TEXT = {"script", "style"}
_CELLS = {"td", "th"}


class _Capture:
    __slots__ = ("depth", "parts")

    def __init__(self) -> None:
        self.depth = 1
        self.parts: list[str] = []

    def text(self) -> str:
        return "".join(self.parts).strip()


class PageParser(HTMLParser):
    """Collects the title, summary divs and the two grids of one page."""

    def __init__(self, table_ids: tuple[str, ...] = (OWNERSHIP_TABLE_ID, EARNINGS_TABLE_ID)) -> None:
        super().__init__(convert_charrefs=True)
        self.table_ids = table_ids
        self.title: str | None = None
        self._title: _Capture | None = None
        self.divs: dict[str, list[str | None]] = {LABEL_CLASS: [], VALUE_CLASS: []}
        self._open_divs: list[tuple[str, int, _Capture]] = []
        self.tables: dict[str, list[list[str]]] = {}
        self._tables: list[dict] = []
        self._raw_depth = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip sections such as ``<![foo bar]>`` that the standard parser refuses."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            end = self.rawdata.find(">", i)
            return end + 1 if end >= 0 else -1

    # -- text routing -------------------------------------------------
    def handle_data(self, data: str) -> None:
        if self._raw_depth:
            return
        if self._title is not None:
            self._title.parts.append(data)
        for _, _, cap in self._open_divs:
            cap.parts.append(data)
        for table in self._tables:
            if table["cell"] is not None:
                table["cell"].parts.append(data)

    # -- tags ---------------------------------------------------------
    def handle_starttag(self, tag: str, attrs) -> None:
        if tag in _RAW_TEXT:
            self._raw_depth += 1
            return
        if tag == "title" and self.title is None and self._title is None:
            self._title = _Capture()
        elif tag == "div":
            for _, _, cap in self._open_divs:
                cap.depth += 1
            classes = (dict(attrs).get("class") or "").split()
            for kind in (LABEL_CLASS, VALUE_CLASS):
                if kind in classes:
                    slot = len(self.divs[kind])
                    self.divs[kind].append(None)
                    self._open_divs.append((kind, slot, _Capture()))
        elif tag == "table":
            self._tables.append({"id": dict(attrs).get("id"), "rows": [], "row": None, "cell": None})
        elif self._tables and tag == "tr":
            self._end_row(self._tables[-1])
            self._tables[-1]["row"] = []
        elif self._tables and tag in _CELLS:
            table = self._tables[-1]
            self._end_cell(table)
            if table["row"] is None:
                table["row"] = []
            table["cell"] = _Capture()

    def handle_startendtag(self, tag: str, attrs) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in ("table", "tr") and tag not in _CELLS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in _RAW_TEXT:
            self._raw_depth = max(0, self._raw_depth - 1)
            return
        if tag == "title" and self._title is not None:
            self.title = self._title.text()
            self._title = None
        elif tag == "div":
            still_open = []
            for kind, slot, cap in self._open_divs:
                cap.depth -= 1
                if cap.depth == 0:
                    self.divs[kind][slot] = cap.text()
                else:
                    still_open.append((kind, slot, cap))
            self._open_divs = still_open
        elif self._tables and tag in _CELLS:
            self._end_cell(self._tables[-1])
        elif self._tables and tag == "tr":
            self._end_row(self._tables[-1])
        elif self._tables and tag == "table":
            self._end_table(self._tables.pop())

    # -- closing helpers ----------------------------------------------
    @staticmethod
    def _end_cell(table: dict) -> None:
        if table["cell"] is not None:
            if table["row"] is None:
                table["row"] = []
            table["row"].append(table["cell"].text())
            table["cell"] = None

    def _end_row(self, table: dict) -> None:
        self._end_cell(table)
        if table["row"] is not None:
            table["rows"].append(table["row"])
            table["row"] = None

    def _end_table(self, table: dict) -> None:
        self._end_row(table)
        if table["id"] in self.table_ids and table["id"] not in self.tables:
            self.tables[table["id"]] = table["rows"]

    def close(self) -> None:
        super().close()
        if self._title is not None:
            self.title = self._title.text()
            self._title = None
        for kind, slot, cap in self._open_divs:
            self.divs[kind][slot] = cap.text()
        self._open_divs = []
        while self._tables:
            self._end_table(self._tables.pop())


def parse_page(html: str | None) -> dict:
    """Parts of one page; a page with null HTML has no parts."""
    empty = {
        "has_html": html is not None,
        "title": None,
        "labels": [],
        "values": [],
        "has_ownership_table": False,
        "ownership_rows": [],
        "has_earnings_table": False,
        "earnings_rows": [],
        "parse_error": None,
    }
    if html is None:
        return empty
    parser = PageParser()
    try:
        parser.feed(html)
        parser.close()
    except Exception as exc:  # a page that breaks the parser is kept and reported
        empty["parse_error"] = f"{type(exc).__name__}: {exc}"
        return empty
    return {
        "has_html": True,
        "title": parser.title,
        "labels": [t or "" for t in parser.divs[LABEL_CLASS]],
        "values": [t or "" for t in parser.divs[VALUE_CLASS]],
        "has_ownership_table": OWNERSHIP_TABLE_ID in parser.tables,
        "ownership_rows": parser.tables.get(OWNERSHIP_TABLE_ID, []),
        "has_earnings_table": EARNINGS_TABLE_ID in parser.tables,
        "earnings_rows": parser.tables.get(EARNINGS_TABLE_ID, []),
        "parse_error": None,
    }


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cols = batch.to_pydict()
        out: dict[str, list] = {f.name: [] for f in _ARROW_PARTS}
        for seq, key, html in zip(cols["load_seq"], cols["page_key"], cols["html"]):
            parts = parse_page(html)
            out["load_seq"].append(seq)
            out["page_key"].append(key)
            for name, value in parts.items():
                out[name].append(value)
        yield pa.RecordBatch.from_pydict(out, schema=_ARROW_PARTS)


def page_parts(pages: DataFrame) -> DataFrame:
    """Parse every page once (Arrow batches, stdlib parser) into its raw parts."""
    return pages.select("load_seq", "page_key", "html").mapInArrow(_parse_batches, PAGE_PARTS)


# The parser runs inside Python workers: ship this module's code with the task
# so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
