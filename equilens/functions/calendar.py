"""Calendar columns used by the weekly roll-up.

Weeks start on Sunday and 1 January is always in week 1, so a year can have
a week 54 and a week that spans New Year becomes two weeks.  This is not the
ISO week (``weekofyear``), which starts on Monday and crosses year ends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday(date: Column | str) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(_col(date))


def week_of_year(date: Column | str) -> Column:
    """Sunday-start week of the calendar year: (doy + weekday(1 Jan) - 2) div 7 + 1."""
    d = _col(date)
    offset = F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2
    return (F.call_function("div", offset, F.lit(7)) + 1).cast("int")


def calendar_year(date: Column | str) -> Column:
    return F.year(_col(date)).cast("int")


def with_calendar_week(df, date_col: str = "date"):
    """Add ``current_year`` and ``current_week_of_year`` for ``date_col``."""
    return df.withColumns(
        {
            "current_year": calendar_year(date_col),
            "current_week_of_year": week_of_year(date_col),
        }
    )


def parse_trade_date(text: Column | str) -> Column:
    """ISO ``yyyy-MM-dd`` text to a date; anything else is null."""
    return F.try_to_date(_col(text), "yyyy-MM-dd")


def format_as_of(date: Column | str) -> Column:
    """The dashboard's ``dd/MM/yyyy`` rendering of a date."""
    return F.date_format(_col(date), "dd/MM/yyyy")


def parse_as_of(text: Column | str) -> Column:
    """Inverse of :func:`format_as_of`."""
    return F.try_to_date(_col(text), "dd/MM/yyyy")
