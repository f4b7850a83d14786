"""Per-stock views the dashboard serves: stock picker, chart series and bounds, data checks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilens.operators.ordering import with_sequence

HISTORY_COLUMNS = ["stock", "date", "open", "high", "low", "close", "volume"]


def stock_list(bars: DataFrame) -> DataFrame:
    """Distinct stocks in binary string order, numbered from 1."""
    return with_sequence(bars.select("stock").distinct(), ["stock"], "position", start=1).select("position", "stock")


def price_history(bars: DataFrame) -> DataFrame:
    """Seven chart columns ordered by stock and date (a range-partitioned sort)."""
    return bars.select(*HISTORY_COLUMNS).orderBy("stock", "date")


def for_stock(df: DataFrame, stock: str, column: str = "stock") -> DataFrame:
    """Rows of one stock; the equality filter reaches the Parquet scan."""
    return df.where(F.col(column) == F.lit(stock))


def price_bounds(bars: DataFrame) -> DataFrame:
    """Chart bounds per stock: close range and a volume axis 30% above peak volume."""
    agg = bars.groupBy("stock").agg(
        F.min("close").alias("min_close"), F.max("close").alias("max_close"), F.max("volume").alias("max_volume")
    )
    # Exact decimal product, rounded once to a double.
    axis = F.col("max_volume").cast("decimal(20,0)") * F.lit(Decimal("1.3"))
    return agg.withColumn("volume_axis_max", axis.cast("double"))


def price_data_quality(bars: DataFrame) -> DataFrame:
    """Per-stock checks: repeated, conflicting, null and zero-volume rows and the date span.

    Exact copies are combined first by a hash aggregate with map-side partial
    aggregation, so a row repeated any number of times costs one row before
    the first shuffle.  The distinct rows are then partitioned by stock and date,
    so a stock with many conflicting rows is spread over the cluster; the
    days are combined before the last, small exchange by stock.  Nulls compare equal throughout, as in a distinct count of rows.
    """
    prices4 = ["open", "high", "low", "close"]
    all_cols = ["stock", "date", *prices4, "adj_close", "volume"]
    any_price_null = F.greatest(*[F.col(c).isNull().cast("int") for c in prices4])
    bad_range = (F.col("high") < F.col("low")) | (F.col("low") <= 0)
    copies = F.col("copies")
    exact = bars.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("copies")).repartition("stock", "date")
    per_day = exact.groupBy("stock", "date").agg(
        F.sum(copies).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.struct(*prices4)).alias("variants"),
        F.sum(any_price_null * copies).alias("null_price_rows"),
        F.sum(F.when(F.col("volume") == 0, copies)).alias("zero_volume_rows"),
        F.sum(F.when(F.col("volume").isNull(), copies)).alias("null_volume_rows"),
        F.sum(F.when(bad_range, copies)).alias("bad_range_rows"),
    )
    per_stock = per_day.groupBy("stock").agg(
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.when(F.col("variants") > 1, 1)).alias("conflicting_dates"),
        *[
            F.coalesce(F.sum(c), F.lit(0)).alias(c)
            for c in ["null_price_rows", "zero_volume_rows", "null_volume_rows", "bad_range_rows"]
        ],
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    counts = ["rows", "distinct_rows", "conflicting_dates", "null_price_rows", "zero_volume_rows", "null_volume_rows", "bad_range_rows"]
    typed = per_stock.select("stock", *[F.col(c).cast("long").alias(c) for c in counts], "first_date", "last_date")
    return typed.select(
        "stock",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        *counts[2:],
        "first_date",
        "last_date",
    )
