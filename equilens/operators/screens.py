"""Market screens over weekly bars.

* Range-bound screen: stocks within ``band`` percent of their 30-week average
  that closed above it in at least ``min_weeks`` of the last 13 weekly rows.
* Breakout screen (this library's own definition): stocks whose last ``N``
  weekly rows stayed inside a ``max_range_pct`` high-low range and whose close
  crosses above the 30-week average in the current row.

Both are evaluated either for every weekly row (history) or for the week that
contains an as-of date, after dropping later bars.  All tests are exact: the
average is in integer cents and the band and range limits are compared as
decimals, so a close displaying as 3.50% away can still fail a 3.5% band.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilens.functions.calendar import calendar_year, parse_as_of, week_of_year
from equilens.functions.numeric import pct_change_2dp, to_cents
from equilens.functions.text import INDEX_ALIAS
from equilens.operators.weekly import (
    by_stock_in_week_order,
    drop_after,
    weekly_bars,
    with_pct_diff,
    with_range_pct,
    with_sma,
    with_weeks_above,
)

SCREEN_COLUMNS = {
    "stock": "STOCKNAME",
    "current_year": "CURRENTYEAR",
    "current_week_of_year": "CURRENTWEEK_OF_YEAR",
    "weeks_above": "CONSECUTIVE_WEEKS_Above_SMA",
    "week_open": "WEEK_OPEN",
    "week_high": "WEEK_HIGH",
    "week_low": "WEEK_LOW",
    "week_close": "WEEK_CLOSE",
    "sma_30": "30_WEEK_SMA",
    "pct_diff": "30_WEEK_PCT_DIFF",
    "range_pct": "WEEKLY_ATR_PCT_RANGE",
}

BREAKOUT_COLUMNS = [
    "stock",
    "current_year",
    "current_week_of_year",
    "week_close",
    "sma_30",
    "range_pct",
    "relative_strength",
]


def to_date(as_of) -> dt.date:
    """Accept a date, ISO text or the dashboard's dd/MM/yyyy text."""
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    text = str(as_of).strip()
    for fmt in ("%Y-%m-%d", "%d/%m/%Y"):
        try:
            return dt.datetime.strptime(text, fmt).date()
        except ValueError:
            pass
    raise ValueError(f"unrecognised as-of date: {as_of!r}")


def _exact(value) -> Column:
    return F.lit(Decimal(str(value)))


def in_week_of(df: DataFrame, as_of) -> DataFrame:
    """Keep rows of the calendar year and Sunday-start week containing ``as_of``."""
    day = F.lit(to_date(as_of))
    return df.where(
        (F.col("current_year") == calendar_year(day))
        & (F.col("current_week_of_year") == week_of_year(day))
    )


def range_bound_indicators(weekly: DataFrame, sma_weeks: int = 30, count_weeks: int = 13) -> DataFrame:
    """Average, distance, weekly range and weeks-above count for every weekly row."""
    ind = with_sma(weekly, sma_weeks)
    ind = with_pct_diff(ind)
    ind = with_range_pct(ind)
    return with_weeks_above(ind, count_weeks)


def range_bound_flag(band: float = 3.5, min_weeks: int = 6) -> Column:
    """SMA > 0, |close - SMA| <= band% of SMA (exact, inclusive) and enough weeks above."""
    sma, close = F.col("sma_c"), F.col("close_c")
    passes = (
        (sma > 0)
        & (F.abs(close - sma) * 100 <= _exact(band) * sma)
        & (F.col("weeks_above") >= min_weeks)
    )
    return F.coalesce(passes, F.lit(False))


def screen_projection(ind: DataFrame, *extra: str) -> DataFrame:
    return ind.select(*[F.col(k).alias(v) for k, v in SCREEN_COLUMNS.items()], *extra)


def weekly_screen_history(bars: DataFrame, band: float = 3.5, min_weeks: int = 6) -> DataFrame:
    """Every stock and weekly row with the screen's columns and a ``passes`` flag."""
    ind = range_bound_indicators(weekly_bars(bars))
    return screen_projection(ind.withColumn("passes", range_bound_flag(band, min_weeks)), "passes")


def weekly_screen(bars: DataFrame, as_of, band: float = 3.5, min_weeks: int = 6) -> DataFrame:
    """The range-bound screen for the week containing ``as_of``, sorted by stock.

    Bars after ``as_of`` are dropped first so a mid-week date sees the partial
    week.  The week filter stays above the windows (the windows need up to
    42 earlier weekly rows), while the date bound reaches the scan.
    """
    ind = range_bound_indicators(weekly_bars(drop_after(bars, to_date(as_of))))
    ind = in_week_of(ind, as_of).where(range_bound_flag(band, min_weeks))
    return screen_projection(ind).orderBy("STOCKNAME")


def benchmark_closes(weekly: DataFrame, benchmark: str = INDEX_ALIAS) -> DataFrame:
    """The benchmark's close per (year, week): at most 54 rows per calendar year."""
    return weekly.where(F.col("stock") == benchmark).select(
        "current_year", "current_week_of_year", F.col("week_close").alias("benchmark_close")
    )


def relative_strength(weekly: DataFrame, benchmark: str = INDEX_ALIAS) -> DataFrame:
    """Each weekly row's close divided by the benchmark's close of the same week.

    The benchmark side has one row per calendar week, a bound that does not
    grow with the number of stocks or daily rows, so it is broadcast.
    """
    bench = F.broadcast(benchmark_closes(weekly, benchmark))
    joined = weekly.join(bench, ["current_year", "current_week_of_year"], "left")
    return joined.withColumn(
        "relative_strength",
        F.when(F.col("benchmark_close") != 0, F.col("week_close") / F.col("benchmark_close")),
    )


def breakout_indicators(weekly: DataFrame, range_weeks: int, max_range_pct: float = 15) -> DataFrame:
    """Add the consolidation range over the ``range_weeks`` preceding rows and the breakout flag."""
    if not 1 <= int(range_weeks) <= 100:
        raise ValueError("range_weeks must be between 1 and 100")
    n = int(range_weeks)
    ind = with_sma(weekly)
    order = by_stock_in_week_order()
    prior = order.rowsBetween(-n, -1)
    high_c, low_c = to_cents("week_high"), to_cents("week_low")
    ind = ind.withColumns(
        {
            "prior_rows": F.count(F.lit(1)).over(prior),
            "prior_high_c": F.max(high_c).over(prior),
            "prior_low_c": F.min(low_c).over(prior),
            "prev_close_c": F.lag("close_c").over(order),
            "prev_sma_c": F.lag("sma_c").over(order),
        }
    )
    hi, lo = F.col("prior_high_c"), F.col("prior_low_c")
    passes = (
        (F.col("prior_rows") >= n)
        & (lo != 0)
        & ((hi - lo) * 100 <= _exact(max_range_pct) * lo)
        & (F.col("close_c") > F.col("sma_c"))
        & (F.col("prev_close_c") <= F.col("prev_sma_c"))
    )
    return ind.withColumns(
        {
            "range_pct": F.when(lo != 0, pct_change_2dp(hi, lo)),
            "breakout": F.coalesce(passes, F.lit(False)),
        }
    )


def breakout_screen_history(
    bars: DataFrame, range_weeks: int = 10, max_range_pct: float = 15, benchmark: str = INDEX_ALIAS
) -> DataFrame:
    """Every stock and weekly row that passes the breakout screen."""
    weekly = relative_strength(weekly_bars(bars), benchmark)
    ind = breakout_indicators(weekly, range_weeks, max_range_pct)
    return ind.where("breakout").select(*BREAKOUT_COLUMNS)


def breakout_screen(
    bars: DataFrame,
    as_of,
    range_weeks: int = 10,
    max_range_pct: float = 15,
    benchmark: str = INDEX_ALIAS,
) -> DataFrame:
    """Stocks breaking out in the week containing ``as_of`` (a date or dd/MM/yyyy text)."""
    day = to_date(as_of)
    weekly = relative_strength(weekly_bars(drop_after(bars, day)), benchmark)
    ind = breakout_indicators(weekly, range_weeks, max_range_pct)
    return in_week_of(ind, day).where("breakout").select(*BREAKOUT_COLUMNS).orderBy("stock")


__all__ = [
    "breakout_screen",
    "breakout_screen_history",
    "parse_as_of",
    "relative_strength",
    "weekly_screen",
    "weekly_screen_history",
]


def screen_backtest(bars: DataFrame, hold_weeks: int = 13, band: float = 3.5, min_weeks: int = 6) -> DataFrame:
    """Per year: did the range-bound screen's picks beat the benchmark over the next ``hold_weeks`` weekly rows?

    A pick counts as measured when the stock's own return and the benchmark's
    return between the same two weeks both exist.
    """
    week = ["current_year", "current_week_of_year"]
    ind = range_bound_indicators(weekly_bars(bars)).withColumn("passes", range_bound_flag(band, min_weeks))
    in_order = Window.partitionBy("stock").orderBy(*week)
    held = ind.select(
        "stock", "passes", *week, "week_close", *[F.lead(c, hold_weeks).over(in_order).alias(f"exit_{c}") for c in [*week, "week_close"]]
    )
    signals = held.where(F.col("passes") & ~F.col("stock").eqNullSafe(INDEX_ALIAS))
    benchmark = benchmark_closes(weekly_bars(bars.where(F.col("stock") == INDEX_ALIAS)))
    at_exit = benchmark.select(*[F.col(c).alias(f"exit_{c}") for c in benchmark.columns])
    # One row per calendar week, so both sides are small at any scale.
    priced = signals.join(F.broadcast(benchmark), week, "left").join(
        F.broadcast(at_exit), [f"exit_{c}" for c in week], "left"
    )

    def gain(close: str) -> Column:
        start = F.col(close)
        return F.when(start != 0, (F.col(f"exit_{close}") - start) / F.when(start != 0, start) * 100)

    both = priced.select("current_year", gain("week_close").alias("own"), gain("benchmark_close").alias("benchmark"))
    measured = F.col("own").isNotNull() & F.col("benchmark").isNotNull()
    return both.groupBy(F.col("current_year").alias("CURRENTYEAR")).agg(
        F.count(F.lit(1)).alias("signals"),
        F.count_if(measured).alias("measured"),
        F.avg(F.when(measured, F.col("own"))).alias("mean_return_pct"),
        F.avg(F.when(measured, F.col("benchmark"))).alias("mean_benchmark_pct"),
        F.avg(F.when(measured, F.when(F.col("own") > F.col("benchmark"), 100.0).otherwise(0.0))).alias("beat_pct"),
    )
