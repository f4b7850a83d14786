"""The listed-stock universe: symbol resolution, URL candidates and request planning.

These tables are universe-sized (one row per listed symbol or saved URL),
but every step is still a join or aggregate, never a driver-side loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilens.functions.text import INDEX_SYMBOL
from equilens.functions.urls import epoch_seconds, price_url, retarget_period
from equilens.operators.ordering import with_sequence

# Base of the price feed's download URLs.
PRICE_FEED_BASE = "https://quotes.feed-example.test/v7/finance/download/"
# Exchange suffixes, in the order they are tried.
EXCHANGE_SUFFIXES = [(".NS", 1), (".BO", 2)]


def candidates(symbol: Column) -> Column:
    """Array of (suffix, priority): the benchmark has one candidate with no suffix."""
    index = F.array(F.struct(F.lit("").alias("suffix"), F.lit(1).alias("priority")))
    listed = F.array(*[F.struct(F.lit(s).alias("suffix"), F.lit(p).alias("priority")) for s, p in EXCHANGE_SUFFIXES])
    return F.when(symbol == INDEX_SYMBOL, index).otherwise(listed)


def candidate_price_urls(
    universe: DataFrame, start: dt.date, end: dt.date, base: str = PRICE_FEED_BASE, tz: str = "Asia/Kolkata"
) -> DataFrame:
    """Every listed symbol's download URL per exchange suffix for a period."""
    p1, p2 = epoch_seconds(F.lit(start), tz), epoch_seconds(F.lit(end), tz)
    exploded = universe.select("ordinal", "symbol", F.explode(candidates(F.col("symbol"))).alias("c"))
    return exploded.select(
        "ordinal",
        "symbol",
        F.col("c.suffix").alias("suffix"),
        F.col("c.priority").cast("int").alias("priority"),
        price_url(base, F.col("symbol"), F.col("c.suffix"), p1, p2).alias("url"),
    )


def resolve_symbols(universe: DataFrame, probes: DataFrame) -> DataFrame:
    """Each listed row's first candidate answering 200 (``.NS`` before ``.BO``), or unresolved.

    A candidate's URL is that of its latest 200 probe.  One row per listed
    row, so repeated symbols repeat.
    """
    answered = (
        probes.where(F.col("status") == 200)
        .groupBy("symbol", "suffix")
        .agg(F.max_by("url", F.struct("probed_at", "probe_id")).alias("url"))
    )
    cands = universe.select("ordinal", "symbol", F.explode(candidates(F.col("symbol"))).alias("c")).select(
        "ordinal", "symbol", F.col("c.suffix").alias("suffix"), F.col("c.priority").alias("priority")
    )
    good = cands.join(answered, ["symbol", "suffix"], "inner")
    best = good.groupBy("ordinal").agg(F.min_by(F.struct("suffix", "url"), F.col("priority")).alias("best"))
    joined = universe.select("ordinal", "symbol").join(best, "ordinal", "left")
    return joined.select(
        "ordinal",
        "symbol",
        F.col("best").isNotNull().alias("resolved"),
        F.col("best.suffix").alias("suffix"),
        F.col("best.url").alias("url"),
    )


def valid_symbols(universe: DataFrame, invalid: DataFrame) -> DataFrame:
    """Listed rows whose symbol is not listed as invalid; repeats and order are kept."""
    bad = invalid.select(F.col("stock_name").alias("symbol"))
    return universe.join(bad, "symbol", "left_anti").select("ordinal", "symbol")


def common_symbols(universe: DataFrame, invalid: DataFrame) -> DataFrame:
    """Distinct symbols present in both sheets (exact text)."""
    return universe.select("symbol").intersect(invalid.select(F.col("stock_name").alias("symbol")))


def stale_saved_urls(saved: DataFrame, universe: DataFrame) -> DataFrame:
    """Saved URL rows whose stock is no longer listed."""
    listed = universe.select(F.col("symbol").alias("stock_name"))
    return saved.join(listed, "stock_name", "left_anti").select("sheet_row", "stock_name", "stock_url")


def plan_requests(saved: DataFrame, period1: int, period2: int, batch_size: int = 70) -> DataFrame:
    """This run's requests: period bounds rewritten by name, cut into batches in sheet order."""
    requests = saved.select(
        "sheet_row",
        F.col("stock_name").alias("stock"),
        retarget_period(F.col("stock_url"), period1, period2).alias("url"),
    )
    numbered = with_sequence(requests, ["sheet_row"], "seq")
    return numbered.withColumn("batch_no", F.call_function("div", F.col("seq"), F.lit(batch_size)).cast("int"))


def slice_universe(universe: DataFrame, skip: int = 1, take: int = 50) -> DataFrame:
    """Skip the first ``skip`` rows in sheet order and keep the next ``take``, numbered from 1."""
    part = universe.orderBy("ordinal").offset(skip).limit(take)
    numbered = with_sequence(part, ["ordinal"], "position", start=1)
    return numbered.select("ordinal", F.col("position").cast("int"), "symbol", "security_code")


def load_counts(universe: DataFrame, saved: DataFrame, invalid: DataFrame) -> DataFrame:
    """One row of resolution progress counts, each an independent scalar aggregate."""
    spark = universe.sparkSession
    return spark.range(1).select(
        universe.select(F.count(F.lit(1))).scalar().alias("listed"),
        universe.select(F.count_distinct("symbol")).scalar().alias("listed_distinct"),
        saved.select(F.count(F.lit(1))).scalar().alias("saved"),
        saved.select(F.count_distinct("stock_name")).scalar().alias("saved_distinct"),
        invalid.select(F.count_distinct("stock_name")).scalar().alias("invalid_distinct"),
    )
