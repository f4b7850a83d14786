"""Dashboard jobs over the stored daily price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equilens.functions.text import INDEX_ALIAS
from equilens.operators import dashboard
from equilens.sources.tables import read_table


def _bars(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "daily_prices")


def stock_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct stocks for the stock picker, numbered in ascending order."""
    return dashboard.stock_list(_bars(spark, source_dir))


def price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stored daily prices for charting, ordered by stock and date."""
    return dashboard.price_history(_bars(spark, source_dir))


def stock_price_drilldown(spark: SparkSession, source_dir: str, stock: str = INDEX_ALIAS) -> DataFrame:
    """One stock's daily chart series, ordered by date."""
    rows = dashboard.for_stock(_bars(spark, source_dir), stock)
    return rows.select(*dashboard.HISTORY_COLUMNS).orderBy("date")


def price_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-stock chart bounds."""
    return dashboard.price_bounds(_bars(spark, source_dir))


def price_data_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-stock validation counts of the stored price table."""
    return dashboard.price_data_quality(_bars(spark, source_dir))
