"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's symbol for the benchmark index and the name it is stored under.
INDEX_SYMBOL = "^NSEI"
INDEX_ALIAS = "NIFTY_50"

# Title of the fundamentals site's page for an unknown stock.
GENERIC_PAGE_TITLE = "Stock Evaluation - Equity Research Portal"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(text: Column | str) -> Column:
    """Trim Unicode whitespace (tabs, newlines, no-break spaces) at both ends.

    ``trim`` only removes ASCII spaces; ``(?U)\\s`` also covers the others.
    """
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def remove_spaces(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), " ", "")


def alias_index(stock: Column | str) -> Column:
    """Rename the benchmark symbol; an exact match, not a pattern (``^`` is literal)."""
    s = _col(stock)
    return F.when(s == INDEX_SYMBOL, F.lit(INDEX_ALIAS)).otherwise(s)


def strip_affix(text: Column | str, token: str) -> Column:
    """Remove every occurrence of a literal token, keeping the result as text."""
    return F.replace(_col(text), F.lit(token), F.lit(""))
