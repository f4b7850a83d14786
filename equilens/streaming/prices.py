"""Incremental price loading: download responses arriving as files, merged into the daily table.

Each micro-batch parses its good responses exactly as the batch loader does and
merges the bars into the daily table at once.  A stored bar keeps the rank
``(fetched_at, request_id, line_no)`` of the response it came from, so the latest
response seen so far wins in whatever order files arrive, and a replayed batch
changes nothing.  After every batch the table equals the batch load over the
responses read so far.  Rejected responses go to a quarantine folder of their batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.operators import prices
from equilens.schemas import PRICE_PAYLOADS
from equilens.streaming.common import batch_path, drain, file_stream
from equilens.streaming.merge import merge_batch, stock_group

REJECTS = "rejects"
VALUES = [c for c in prices.BAR_COLUMNS if c not in ("stock", "date")]


def latest_bars(bars: DataFrame) -> DataFrame:
    """One bar per stock and date, the one of the highest rank."""
    best = bars.groupBy("stock", "date").agg(
        F.max_by(F.struct(*VALUES, "stock_group"), "rank").alias("bar"), F.max("rank").alias("rank")
    )
    return best.select("stock", "date", "bar.*", "rank")


def ingest_prices(
    spark: SparkSession,
    landing: str,
    state_root: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Drain the landing folder batch by batch into the daily table at ``target``.

    ``state_root`` keeps the log of applied batches and the quarantine.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ranked = prices.ranked_bars(batch).select("stock", "date", "bar.*", "rank", stock_group().alias("stock_group"))
        merge_batch(ranked, batch_id, target, state_root, "stock_group", latest_bars)
        prices.payload_rejects(batch).write.mode("overwrite").parquet(batch_path(f"{state_root}/{REJECTS}", batch_id))
        batch.unpersist()

    drain(file_stream(spark, landing, PRICE_PAYLOADS, max_files_per_trigger=max_files_per_trigger), checkpoint, handle)
    return spark.read.parquet(target).select(prices.BAR_COLUMNS)


def quarantine(spark: SparkSession, state_root: str) -> DataFrame:
    """All rejected responses seen so far."""
    return spark.read.parquet(f"{state_root}/{REJECTS}").drop("batch_id")
