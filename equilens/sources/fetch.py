"""Downloading price CSVs for a request table, in batches, on the executors.

The caller supplies the transport: a picklable callable ``url -> (status,
body, error)``.  Requests are grouped into batches of ``batch_size``.  All
requests of a batch are sent at once, so a batch takes about as long as its slowest
answer; every task sends its batches one after another, with a pause between them.
Each request is tried once per call, and a failing request yields a row with a null
status and the error text instead of failing the task, so one failure never
stops the others.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

Transport = Callable[[str], tuple]
#: Answers requests (request_id, stock, url[, batch_no]) of a given attempt with payload rows.
Feed = Callable[[DataFrame, int], DataFrame]

FETCHED = StructType(
    [
        StructField("request_id", LongType()),
        StructField("stock", StringType()),
        StructField("url", StringType()),
        StructField("batch_no", IntegerType()),
        StructField("attempt", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
        StructField("error", StringType()),
    ]
)


def _fetcher(transport: Transport, attempt: int, pause_seconds: float):
    def answer(url: str) -> tuple:
        try:
            response = transport(url)
        except Exception as exc:
            response = None, None, f"{type(exc).__name__}: {exc}"
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), *response

    def fetch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_batch = None
        # An Arrow frame can hold several batches, and a batch can go on in the next frame.
        for batch_no, frame in ((no, part) for frame in frames for no, part in frame.groupby("batch_no")):
            if pause_seconds and last_batch is not None and batch_no != last_batch:
                time.sleep(pause_seconds)
            last_batch = batch_no
            with ThreadPoolExecutor(max_workers=len(frame)) as senders:
                answers = pd.DataFrame(senders.map(answer, frame["url"]), columns=["fetched_at", "status", "body", "error"])
            result = frame.reset_index(drop=True).join(answers).assign(attempt=attempt)[FETCHED.fieldNames()]
            result["status"] = result["status"].astype("Int32")
            yield result

    return fetch


def fetch_payloads(
    requests: DataFrame,
    transport: Transport,
    batch_size: int = 70,
    attempt: int = 1,
    pause_seconds: float = 0.0,
    parallel: int | None = None,
) -> DataFrame:
    """Map requests ``(request_id, stock, url[, batch_no])`` to download responses.

    Without a ``batch_no`` column the requests are numbered in ``request_id``
    order and cut into batches of ``batch_size``.  ``parallel`` tasks (as many
    as the session has cores by default) send batches side by side.  The result
    is lazy and the transport runs when it is evaluated, so land it (write it)
    before reuse.
    """
    if "batch_no" not in requests.columns:
        from equilens.operators.ordering import with_sequence

        requests = with_sequence(requests, ["request_id"], "seq").withColumn(
            "batch_no", F.call_function("div", F.col("seq"), F.lit(batch_size)).cast("int")
        )
    staged = requests.select("request_id", "stock", "url", F.col("batch_no").cast("int"))
    # Partitions named by id are not merged at run time, so the tasks stay side by side.
    tasks = parallel or requests.sparkSession.sparkContext.defaultParallelism
    staged = staged.repartitionById(tasks, F.pmod("batch_no", F.lit(tasks))).sortWithinPartitions("batch_no", "request_id")
    return staged.mapInPandas(_fetcher(transport, attempt, pause_seconds), FETCHED)


def transport_feed(
    transport: Transport, batch_size: int = 70, pause_seconds: float = 0.0, parallel: int | None = None
) -> Feed:
    """A feed that sends every request through ``transport``."""
    return lambda requests, attempt: fetch_payloads(requests, transport, batch_size, attempt, pause_seconds, parallel)


# Fetching runs inside Python workers: ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
