"""URL building and rewriting for the price feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query string the price feed expects after the period bounds.
PRICE_QUERY_TAIL = "&interval=1d&events=history&includeAdjustedClose=true"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(date: Column | str, tz: str = "Asia/Kolkata") -> Column:
    """Unix seconds of local midnight in ``tz`` on ``date``."""
    d = _col(date)
    ts = F.make_timestamp(
        F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), F.lit(tz)
    )
    return F.unix_seconds(ts)


def local_midnight_epoch(day: dt.date, tz: str = "Asia/Kolkata") -> int:
    """Driver-side constant: Unix seconds of local midnight of ``day`` in ``tz``."""
    from zoneinfo import ZoneInfo

    return int(dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(tz)).timestamp())


def percent_encode(text: Column | str) -> Column:
    """Percent-encode every UTF-8 byte except A-Z, a-z, 0-9 and ``-._~``.

    ``url_encode`` is form encoding: it writes a space as ``+``, leaves ``*``
    and encodes ``~``; the three replacements turn it into RFC 3986 encoding.
    """
    e = F.url_encode(_col(text))
    e = F.replace(e, F.lit("+"), F.lit("%20"))
    e = F.replace(e, F.lit("*"), F.lit("%2A"))
    return F.replace(e, F.lit("%7E"), F.lit("~"))


def price_url(base: str, symbol: Column | str, suffix: Column | str, period1, period2) -> Column:
    """Download URL of one symbol and exchange suffix for a period."""
    return F.concat(
        F.lit(base),
        percent_encode(symbol),
        _col(suffix),
        F.lit("?period1="),
        F.lit(period1).cast("string") if not isinstance(period1, Column) else period1.cast("string"),
        F.lit("&period2="),
        F.lit(period2).cast("string") if not isinstance(period2, Column) else period2.cast("string"),
        F.lit(PRICE_QUERY_TAIL),
    )


def set_query_param(url: Column | str, name: str, value) -> Column:
    """Replace the value of query parameter ``name``, matched by name, not by value."""
    v = str(value).replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(_col(url), rf"([?&]{name}=)[^&#]*", "$1" + v)


def retarget_period(url: Column | str, period1, period2) -> Column:
    """Rewrite ``period1`` and ``period2`` of a saved download URL."""
    return set_query_param(set_query_param(url, "period1", period1), "period2", period2)
