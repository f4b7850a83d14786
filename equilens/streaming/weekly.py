"""Weekly bars maintained from daily rows arriving as files, late rows included.

Each micro-batch rolls its own rows up and merges them into the weekly table at
once, rewriting only the years it has rows for.  A stored week keeps, beside its
four prices, the keys that decide its open and close: the smallest ``(date, open is
null, open)`` and the largest ``(date, close is not null, close)``.  Smallest and
largest values can be merged in any order and any number of times, so rows may come
late or twice, and no state is held between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.functions.calendar import with_calendar_week
from equilens.operators.weekly import PRICE_KEYS, WEEK_KEYS
from equilens.schemas import DAILY_PRICES
from equilens.streaming.common import drain, file_stream
from equilens.streaming.merge import merge_batch

WEEK_PRICES = ["week_open", "week_high", "week_low", "week_close"]


def merged_weeks(weeks: DataFrame) -> DataFrame:
    """One row per stock and week from any number of partial ones."""
    whole = weeks.groupBy(*WEEK_KEYS).agg(
        F.min("open_key").alias("open_key"),
        F.max("week_high").alias("week_high"),
        F.min("week_low").alias("week_low"),
        F.max("close_key").alias("close_key"),
    )
    return whole.withColumns({"week_open": F.col("open_key.open"), "week_close": F.col("close_key.close")})


def partial_weeks(daily: DataFrame) -> DataFrame:
    """The weeks of some daily rows, with the keys that let them merge with others."""
    days = with_calendar_week(daily.select(*PRICE_KEYS))
    keyed = days.select(
        *WEEK_KEYS,
        F.struct(F.col("date"), F.col("open").isNull().alias("missing"), F.col("open")).alias("open_key"),
        F.col("high").alias("week_high"),
        F.col("low").alias("week_low"),
        F.struct(F.col("date"), F.col("close").isNotNull().alias("given"), F.col("close")).alias("close_key"),
    )
    return merged_weeks(keyed)


def ingest_weekly_bars(
    spark: SparkSession,
    landing: str,
    state_root: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Drain the landing folder of daily rows batch by batch into the weekly table at ``target``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(partial_weeks(batch), batch_id, target, state_root, "current_year", merged_weeks)

    drain(file_stream(spark, landing, DAILY_PRICES, max_files_per_trigger=max_files_per_trigger), checkpoint, handle)
    return spark.read.parquet(target).select(*WEEK_KEYS, *WEEK_PRICES)
