"""Download jobs: send the planned price requests, repeat the unanswered ones, load the daily table."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.operators import prices
from equilens.plans.symbols import plan_price_requests
from equilens.schemas import DAILY_PRICES, PRICE_PAYLOADS
from equilens.session import shared_path
from equilens.sources.fetch import Feed
from equilens.sources.tables import publish_table, write_parquet


def landed_payloads(spark: SparkSession, landed: str) -> DataFrame:
    """All responses that ``land_payloads`` wrote to the ``landed`` folder."""
    return spark.read.schema(PRICE_PAYLOADS).parquet(landed).select(PRICE_PAYLOADS.fieldNames())


def land_payloads(requests: DataFrame, feed: Feed, landed: str, attempt: int = 1) -> DataFrame:
    """Send ``requests`` and add the responses to the ``landed`` folder; returns this call's rows only."""
    path = f"{landed}/call={uuid.uuid4().hex}"
    feed(requests, attempt).write.parquet(path)
    return requests.sparkSession.read.schema(PRICE_PAYLOADS).parquet(path)


def retry_pending(requests: DataFrame, feed: Feed, landed: str, pause_seconds: float = 30.0) -> DataFrame:
    """Repeat requests, after a pause, until each has a good response or a definite refusal.

    Failed requests, server errors, rate limits and unusable bodies are tried
    again, however often that takes; a refusal such as 404 is an answer.  Each
    round sends only the requests that are left.  Returns the requests without
    a good response, with their response count and last status.
    """
    spark = requests.sparkSession
    attempt = 2
    while True:
        unanswered = prices.unanswered_requests(requests, landed_payloads(spark, landed))
        todo = unanswered.where(~prices.is_refusal(F.col("last_status"))).select("request_id", "stock", "url")
        if todo.isEmpty():
            return unanswered.drop("request_id")
        time.sleep(pause_seconds)
        land_payloads(todo, feed, landed, attempt)
        attempt += 1


def download_daily_prices(
    spark: SparkSession,
    source_dir: str,
    feed: Feed,
    target: str | None = None,
    report_root: str | None = None,
    pause_seconds: float = 30.0,
) -> DataFrame:
    """From the saved URLs to the daily table: plan, download, repeat, parse, clean and store.

    ``report_root`` receives the responses, a snapshot of their uncleaned lines
    (``raw_prices``) and the requests that got no good response
    (``unanswered``).  ``target`` is replaced once the new table is complete.
    """
    target = target or shared_path(spark, "downloaded_prices")
    report_root = report_root or shared_path(spark, "download_reports")
    landed = f"{report_root}/responses/{uuid.uuid4().hex}"
    requests = plan_price_requests(spark, source_dir).select(
        F.col("sheet_row").alias("request_id"), "stock", "url", "batch_no"
    )
    land_payloads(requests, feed, landed)
    write_parquet(retry_pending(requests, feed, landed, pause_seconds), f"{report_root}/unanswered")
    payloads = landed_payloads(spark, landed)
    write_parquet(prices.raw_snapshot(payloads), f"{report_root}/raw_prices")
    publish_table(prices.clean_bars(payloads), target)
    return spark.read.schema(DAILY_PRICES).parquet(target)
