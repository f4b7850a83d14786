"""Ratings and forecasts: stored prices, the newest downloads and fundamentals pages together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.functions.text import INDEX_ALIAS
from equilens.operators import fundamentals as fx
from equilens.operators import forecast, prices, ratings
from equilens.plans.fundamentals import parsed_pages
from equilens.sources.tables import read_table, table_path
from equilens.sources.universe import scan_universe

DEFAULT_AS_OF = "2024-06-14"


def _updated_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored bars with those of new downloads in place of their own dates'."""
    new = prices.clean_bars(read_table(spark, source_dir, "price_payloads"))
    return prices.upsert_bars(read_table(spark, source_dir, "daily_prices"), new)


def _pages(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The page of each listed stock, and the parsed pages."""
    parts = parsed_pages(spark, source_dir)
    universe = scan_universe(spark, table_path(source_dir, "listings"))
    return fx.chosen_pages(fx.resolve_pages(universe, parts)), parts


def trend_template_screen(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Which stocks are in a confirmed uptrend in the week of ``as_of``, with the figures behind it."""
    measures = ratings.trend_measures(_updated_bars(spark, source_dir), as_of)
    return ratings.trend_template(measures, fx.extract_summary(*_pages(spark, source_dir)))


def canslim_screen(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many of the seven CANSLIM tests each stock with fundamentals meets in the week of ``as_of``."""
    measures = ratings.trend_measures(_updated_bars(spark, source_dir), as_of).checkpoint(eager=True)
    market = measures.where(F.col("stock") == INDEX_ALIAS).select(F.col("close_c") > F.col("sma_200_c")).first()
    chosen, parts = _pages(spark, source_dir)
    return ratings.canslim(
        fx.extract_summary(chosen, parts),
        fx.first_earnings(chosen, parts),
        ratings.latest_quarters(chosen, parts),
        fx.ownership_table(fx.ownership_cells(chosen, parts)),
        measures,
        market_rises=bool(market and market[0]),
    )


def price_forecast(spark: SparkSession, source_dir: str, steps: int = 10) -> DataFrame:
    """The next ``steps`` closes of every stock by both kinds of model."""
    closes = read_table(spark, source_dir, "daily_prices").select("stock", "date", "close")
    plain, seasonal = (forecast.price_forecast(closes, model, steps) for model in (forecast.ARIMA, forecast.SARIMA))
    return plain.unionByName(seasonal)
