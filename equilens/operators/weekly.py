"""Daily bars to Sunday-start weekly bars, and the per-stock weekly indicators.

Plan shape: daily rows are first combined per ``(stock, date)`` by a hash
aggregate with map-side partial aggregation, so repeated copies of a row, or a
stock holding a large share of all rows, are reduced before the first shuffle.
What is left has one row per stock and trading day, so a stock's share is
bounded by the calendar, not by the data volume; those rows are hash
partitioned by stock once, and the weekly aggregate and every indicator window
run inside that partitioning without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilens.functions.calendar import with_calendar_week
from equilens.functions.numeric import from_cents, mean_cents, pct_change_2dp, to_cents

WEEK_KEYS = ["stock", "current_year", "current_week_of_year"]
PRICE_KEYS = ["stock", "date", "open", "high", "low", "close"]


def by_stock_in_week_order() -> Window:
    """Weekly rows of one stock in (year, week) order; frames count rows, not weeks."""
    return Window.partitionBy("stock").orderBy("current_year", "current_week_of_year")


def distinct_bars(bars: DataFrame) -> DataFrame:
    """Collapse rows equal on stock, date and the four prices (nulls equal); volume is ignored."""
    return bars.select(*PRICE_KEYS).distinct()


def drop_after(bars: DataFrame, as_of) -> DataFrame:
    """Drop bars dated after ``as_of``; the filter reaches the Parquet scan."""
    return bars.where(F.col("date") <= F.lit(as_of).cast("date"))


def _week_open(open_: Column) -> Column:
    # Earliest date wins; on that date the smallest non-null open, null only if all are null.
    return F.min_by(open_, F.struct(F.col("date"), open_.isNull(), open_))


def _week_close(close: Column) -> Column:
    # Latest date wins; on that date the largest non-null close, null only if all are null.
    return F.max_by(close, F.struct(F.col("date"), close.isNotNull(), close))


def weekly_bars(bars: DataFrame) -> DataFrame:
    """One bar per stock and Sunday-start week: first open, max high, min low, last close.

    Two hash aggregates with primitive buffers.  Per (stock, date): the
    smallest open and largest close (nulls ignored, null only if all are
    null), highest high, lowest low; this step combines rows map-side, so
    repeated daily rows collapse before any shuffle.  The day rows are then
    partitioned by stock (at most one row per stock and calendar day), and per
    (stock, week) the open of the earliest day and the close of the latest day
    (``min_by``/``max_by`` on the date, unique after the first step) and the
    week's high and low are taken without a further exchange.  The result
    stays partitioned by stock, which the indicator windows reuse.
    """
    per_day = bars.select(*PRICE_KEYS).groupBy("stock", "date").agg(
        F.min("open").alias("day_open"),
        F.max("high").alias("day_high"),
        F.min("low").alias("day_low"),
        F.max("close").alias("day_close"),
    )
    by_stock = with_calendar_week(per_day).repartition("stock")
    return by_stock.groupBy(*WEEK_KEYS).agg(
        F.min_by("day_open", "date").alias("week_open"),
        F.max("day_high").alias("week_high"),
        F.min("day_low").alias("week_low"),
        F.max_by("day_close", "date").alias("week_close"),
    )


def daily_week_marks(bars: DataFrame) -> DataFrame:
    """Every collapsed daily row with its week and that week's open, high, low and close."""
    week = Window.partitionBy(*WEEK_KEYS)
    days = with_calendar_week(distinct_bars(bars))
    return days.select(
        *PRICE_KEYS,
        "current_year",
        "current_week_of_year",
        _week_open(F.col("open")).over(week).alias("week_open"),
        F.max("high").over(week).alias("week_high"),
        F.min("low").over(week).alias("week_low"),
        _week_close(F.col("close")).over(week).alias("week_close"),
    )


def with_sma(weekly: DataFrame, weeks: int = 30) -> DataFrame:
    """Add ``close_c``, ``sma_c`` (cents) and ``sma_30``: the rounded mean of the last ``weeks`` closes.

    Frames count rows, not calendar weeks, and the first rows average what exists.
    """
    frame = by_stock_in_week_order().rowsBetween(-(weeks - 1), 0)
    close_c = to_cents("week_close")
    return (
        weekly.withColumn("close_c", close_c)
        .withColumn(
            "sma_c", mean_cents(F.sum("close_c").over(frame), F.count("close_c").over(frame))
        )
        .withColumn("sma_30", from_cents("sma_c"))
    )


def with_pct_diff(ind: DataFrame) -> DataFrame:
    """Add ``pct_diff``: distance of the close from its rounded average, in percent, 2 decimals."""
    return ind.withColumn(
        "pct_diff", F.when(F.col("sma_c") != 0, pct_change_2dp(F.col("close_c"), F.col("sma_c")))
    )


def with_range_pct(ind: DataFrame) -> DataFrame:
    """Add ``range_pct``: the week's high-low range as a percentage of the low, 2 decimals."""
    high_c, low_c = to_cents("week_high"), to_cents("week_low")
    return ind.withColumn("range_pct", F.when(low_c != 0, pct_change_2dp(high_c, low_c)))


def with_weeks_above(ind: DataFrame, weeks: int = 13) -> DataFrame:
    """Add ``weeks_above``: rows among this and the previous ``weeks - 1`` that closed above their own average."""
    frame = by_stock_in_week_order().rowsBetween(-(weeks - 1), 0)
    above = F.when(F.col("close_c") > F.col("sma_c"), 1)
    return ind.withColumn("weeks_above", F.count(above).over(frame).cast("int"))
