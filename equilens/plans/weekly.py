"""Weekly roll-up and screening jobs over the stored daily price table.

Each job takes a session and the folder that holds the stored tables and
returns a lazy DataFrame; nothing is collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.functions.calendar import calendar_year, week_of_year, weekday
from equilens.operators import screens, weekly
from equilens.sources.tables import read_table

DEFAULT_AS_OF = "2022-06-15"


def _bars(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "daily_prices")


def calendar_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct trading date with its year, Sunday-start week and weekday."""
    dates = _bars(spark, source_dir).select("date").distinct()
    return dates.select(
        "date",
        calendar_year("date").alias("current_year"),
        week_of_year("date").alias("current_week_of_year"),
        weekday("date").cast("int").alias("weekday"),
    )


def distinct_daily_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored daily rows collapsed on stock, date and the four prices."""
    return weekly.distinct_bars(_bars(spark, source_dir))


def weekly_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """One weekly bar per stock and Sunday-start week over the whole history."""
    return weekly.weekly_bars(_bars(spark, source_dir))


def daily_week_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collapsed daily rows carrying their week's open, high, low and close."""
    return weekly.daily_week_marks(_bars(spark, source_dir))


def weekly_sma30(spark: SparkSession, source_dir: str) -> DataFrame:
    """30-row moving average of weekly closes and the close's distance from it."""
    ind = weekly.with_pct_diff(weekly.with_sma(weekly.weekly_bars(_bars(spark, source_dir))))
    return ind.select(*weekly.WEEK_KEYS, "week_close", "sma_30", "pct_diff")


def weeks_above_sma(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of the last 13 weekly rows closed above their own 30-row average."""
    ind = weekly.with_weeks_above(weekly.with_sma(weekly.weekly_bars(_bars(spark, source_dir))))
    return ind.select(*weekly.WEEK_KEYS, "weeks_above")


def weekly_screen(
    spark: SparkSession,
    source_dir: str,
    as_of=DEFAULT_AS_OF,
    band: float = 3.5,
    min_weeks: int = 6,
) -> DataFrame:
    """Range-bound screen for the week containing ``as_of``, sorted by stock."""
    return screens.weekly_screen(_bars(spark, source_dir), as_of, band, min_weeks)


def weekly_screen_history(
    spark: SparkSession, source_dir: str, band: float = 3.5, min_weeks: int = 6
) -> DataFrame:
    """Range-bound screen evaluated for every stock and weekly row."""
    return screens.weekly_screen_history(_bars(spark, source_dir), band, min_weeks)


def screen_backtest(spark: SparkSession, source_dir: str, hold_weeks: int = 13) -> DataFrame:
    """How the range-bound screen's picks of each year did against the benchmark."""
    return screens.screen_backtest(_bars(spark, source_dir), hold_weeks)


def relative_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly close of every stock over the benchmark's weekly close."""
    rs = screens.relative_strength(weekly.weekly_bars(_bars(spark, source_dir)))
    return rs.select(*weekly.WEEK_KEYS, "week_close", "benchmark_close", "relative_strength")


def breakout_screen(
    spark: SparkSession,
    source_dir: str,
    as_of="15/06/2022",
    range_weeks: int = 10,
    max_range_pct: float = 15,
) -> DataFrame:
    """Breakout screen for the week containing ``as_of``."""
    return screens.breakout_screen(_bars(spark, source_dir), as_of, range_weeks, max_range_pct)


def breakout_screen_history(
    spark: SparkSession, source_dir: str, range_weeks: int = 10, max_range_pct: float = 15
) -> DataFrame:
    """Breakout screen evaluated for every stock and weekly row."""
    return screens.breakout_screen_history(_bars(spark, source_dir), range_weeks, max_range_pct)


__all__ = [name for name in dir() if not name.startswith("_") and name not in {"F", "DataFrame", "SparkSession"}]
