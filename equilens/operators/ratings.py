"""Stock ratings that join prices with fundamentals: the trend template and the CANSLIM tests.

Prices are reduced to one close per stock and date first.  Everything a rating needs
lies in a stock's last 366 closes, so those are ranked and summed inside one
partitioning by stock.  Averages and comparisons are in whole cents, so they are
exact; a missing value fails its test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilens.functions.calendar import with_calendar_week
from equilens.functions.numeric import from_cents, mean_cents, to_cents
from equilens.operators.fundamentals import NO_DATA
from equilens.operators.screens import in_week_of, to_date
from equilens.operators.weekly import drop_after

AVERAGES = (50, 150, 200)
#: How many closes back the longest average must have been lower.
RISING_OVER = 21
#: A year has no more dates, and no average reaches further back.
CLOSES = 366


def daily_closes(bars: DataFrame) -> DataFrame:
    """The largest close of each stock and date, in cents; dates without a close are left out."""
    closes = bars.groupBy("stock", "date").agg(F.max("close").alias("close"))
    return closes.where("close IS NOT NULL").select("stock", "date", to_cents("close").alias("close_c"))


def trend_measures(bars: DataFrame, as_of) -> DataFrame:
    """Latest close, averages and yearly range of each stock that has a close in the week of ``as_of``, in cents.

    ``sma_50_c`` and its like are null for stocks with fewer closes;
    ``earlier_c`` is the longest average as it was 21 closes ago.
    """
    day = to_date(as_of)
    recent = Window.partitionBy("stock").orderBy(F.desc("date"))
    closes = daily_closes(drop_after(bars, day)).withColumn("n", F.row_number().over(recent)).where(F.col("n") <= CLOSES)

    def average(count: int, skipped: int = 0) -> Column:
        inside = F.when((F.col("n") > skipped) & (F.col("n") <= skipped + count), F.col("close_c"))
        return F.when(F.count(inside) == count, mean_cents(F.sum(inside), F.lit(count)))

    in_year = F.when(F.col("date") > F.add_months(F.lit(day), -12), F.col("close_c"))
    measures = closes.groupBy("stock").agg(
        F.max("date").alias("date"),
        F.max(F.when(F.col("n") == 1, F.col("close_c"))).alias("close_c"),
        *[average(count).alias(f"sma_{count}_c") for count in AVERAGES],
        average(AVERAGES[-1], RISING_OVER).alias("earlier_c"),
        F.min(in_year).alias("low_c"),
        F.max(in_year).alias("high_c"),
    )
    return in_week_of(with_calendar_week(measures), day).drop("date", "current_year", "current_week_of_year")


def trend_template(measures: DataFrame, summary: DataFrame) -> DataFrame:
    """The trend template for each stock of ``measures``, with its price strength from the summary table.

    A stock passes if its close is above its 50-, 150- and 200-close averages and
    those lie above one another, the longest is rising, the close is at least 30%
    above the year's low and at most 25% below its high, and its price strength is 70
    or more.
    """
    strength = summary.select(F.col("stock_name").alias("stock"), "price_strength")
    close, short, middle, long = (F.col(c) for c in ("close_c", "sma_50_c", "sma_150_c", "sma_200_c"))
    passes = (
        (close > short)
        & (short > middle)
        & (middle > long)
        & (long > F.col("earlier_c"))
        & (close * 10 >= F.col("low_c") * 13)
        & (close * 4 >= F.col("high_c") * 3)
        & (F.col("price_strength") >= 70)
    )
    prices = {"close": close, "sma_50": short, "sma_150": middle, "sma_200": long, "low_52w": "low_c", "high_52w": "high_c"}
    return measures.join(strength, "stock", "left").select(
        "stock",
        *[from_cents(cents).alias(name) for name, cents in prices.items()],
        "price_strength",
        F.coalesce(passes, F.lit(False)).alias("passes"),
    )


def _number(text: Column | str) -> Column:
    """Text such as ``1,234.5`` or ``-12%`` as a number; null for anything else."""
    bare = F.regexp_replace(F.regexp_replace(text, ",", ""), "%$", "")
    return F.when(bare.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), bare.try_cast("double"))


def latest_quarters(chosen: DataFrame, parts: DataFrame) -> DataFrame:
    """The first quarter in the header of each stock's ownership grid, and the next different one."""
    pages = chosen.join(parts.select("load_seq", "ownership_rows"), "load_seq")
    header = F.get("ownership_rows", F.lit(0))
    quarters = F.slice(header, 2, F.greatest(F.size(header), F.lit(1)))
    found = pages.select("stock_name", quarters.alias("quarters")).where(~F.get("quarters", F.lit(0)).eqNullSafe(NO_DATA))
    latest = F.get("quarters", F.lit(0))
    return found.select("stock_name", latest.alias("latest"), F.get(F.filter("quarters", lambda q: q != latest), F.lit(0)).alias("previous"))


def canslim(
    summary: DataFrame, earnings: DataFrame, quarters: DataFrame, ownership: DataFrame, measures: DataFrame, market_rises: bool
) -> DataFrame:
    """The seven CANSLIM tests for every row of the summary table.

    c: earnings of the latest quarter up 25% or more.  a: yearly earnings growth of
    25 or more.  n: close within 15% of the year's high.  s: accumulation rated A or
    B.  l: price strength of 80 or more.  i: funds hold more than a quarter before.
    m: the market is above its long average.  ``earnings`` carries the row's place on
    the page, ``row_pos``; ``measures`` are those of ``trend_measures``.
    """
    first = earnings.groupBy("stock_name").agg(F.min_by("eps_pct_chg", "row_pos").alias("quarter_growth"))
    held = ownership.select(F.col("StockName").alias("stock_name"), F.col("Quarter").alias("quarter"), _number("MutualFunds").alias("held"))
    funds = quarters.join(held, "stock_name").groupBy("stock_name").agg(
        F.max(F.when(F.col("quarter") == F.col("latest"), F.col("held"))).alias("held_now"),
        F.max(F.when(F.col("quarter") == F.col("previous"), F.col("held"))).alias("held_before"),
    )
    prices = measures.select(F.col("stock").alias("stock_name"), "close_c", "high_c")
    rated = summary
    for found in (first, funds, prices):
        rated = rated.join(found, "stock_name", "left")
    tests = {
        "c": _number("quarter_growth") >= 25,
        "a": _number("eps_growth_rate") >= 25,
        "n": F.col("close_c") * 100 >= F.col("high_c") * 85,
        "s": F.substring("buyers_demand", 1, 1).isin("A", "B"),
        "l": F.col("price_strength") >= 80,
        "i": F.col("held_now") > F.col("held_before"),
        "m": F.lit(market_rises),
    }
    rated = rated.select("stock_name", *[F.coalesce(test, F.lit(False)).alias(name) for name, test in tests.items()])
    met = sum(F.col(name).cast("int") for name in tests)
    return rated.withColumns({"tests_met": met, "passes": met == len(tests)})
