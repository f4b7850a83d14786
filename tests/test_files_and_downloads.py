"""Landed-file readers and the download jobs, on files and responses the tests make themselves."""

from __future__ import annotations

import datetime as dt
import os
import sys
import time

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from equilens.plans import downloads
from equilens.sources import tables
from equilens.sources.fetch import fetch_payloads, transport_feed
from tests.oracle import rows

HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"

# The test transport below runs inside Python workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


class FlakyTransport:
    """Made-up responses: one URL fails four times in different ways, one always answers 404."""

    def __init__(self, marker_dir):
        self.marker_dir = marker_dir

    def __call__(self, url):
        if url.endswith("/bad"):
            return 404, "Not Found", None
        if url.endswith("/flaky"):
            seen = len(os.listdir(self.marker_dir))
            open(os.path.join(self.marker_dir, str(seen)), "w").close()
            if seen == 0:
                raise ConnectionError("reset by peer")
            if seen < 4:
                return [(429, "slow down", None), (500, "error", None), (200, "<html>", None)][seen - 1]
        return 200, HEADER + "\n2024-01-01,1,1,1,1,1,1\n", None


def test_fetch_isolates_failures_and_retry_goes_on_until_answered(spark, scratch):
    marker_dir = f"{scratch}/transport"
    os.makedirs(marker_dir, exist_ok=True)
    reqs = spark.createDataFrame(
        [(i, f"S{i}", f"https://feed.test/{kind}") for i, kind in enumerate(["ok", "flaky", "bad", "ok2"])],
        "request_id long, stock string, url string",
    )
    landed = f"{scratch}/landed_payloads"
    feed = transport_feed(FlakyTransport(marker_dir), batch_size=2)
    first = {r.stock: (r.status, r.error) for r in downloads.land_payloads(reqs, feed, landed).collect()}
    assert first["S0"][0] == 200 and first["S2"][0] == 404
    assert first["S1"][0] is None and "reset by peer" in first["S1"][1]
    left = downloads.retry_pending(reqs, feed, landed, pause_seconds=0)
    assert [(r.stock, r.responses, r.last_status) for r in left.collect()] == [("S2", 1, 404)]
    tries = downloads.landed_payloads(spark, landed).where("stock = 'S1'").orderBy("attempt").collect()
    assert [r.status for r in tries] == [None, 429, 500, 200, 200]
    # A later call returns its own rows only.
    again = downloads.land_payloads(reqs.where("stock = 'S0'"), feed, landed)
    assert [r.stock for r in again.collect()] == ["S0"]


def test_a_batch_of_slow_answers_takes_about_as_long_as_one(spark):
    reqs = spark.range(70).selectExpr("id AS request_id", "'S' AS stock", "concat('https://feed.test/', id) AS url", "0 AS batch_no")

    def slow(url):
        started = time.time()
        time.sleep(1)
        if url.endswith("/13"):
            raise TimeoutError("no answer")
        return 200, str(started), None

    got = {r.request_id: r for r in fetch_payloads(reqs, slow).collect()}
    assert len(got) == 70 and "no answer" in got[13].error and got[13].status is None
    started = [float(r.body) for r in got.values() if r.status == 200]
    assert len(started) == 69 and max(started) - min(started) < 1


def test_batches_run_side_by_side_with_a_pause_between(spark):
    reqs = spark.range(12).selectExpr("id AS request_id", "'S' AS stock", "'https://feed.test/ok' AS url")
    fetched = fetch_payloads(reqs, lambda url: (200, "", None), batch_size=2, pause_seconds=0.4, parallel=2)
    got = fetched.select("batch_no", "fetched_at", F.spark_partition_id().alias("task")).collect()
    assert {r.task: None for r in got}.keys() == {0, 1}
    for task in (0, 1):
        times = {}
        for r in got:
            if r.task == task:
                times.setdefault(r.batch_no, []).append(r.fetched_at)
        assert len(times) == 3 and all(len(x) == 2 for x in times.values())
        ordered = [times[k] for k in sorted(times)]
        assert all((min(b) - max(a)).total_seconds() >= 0.4 for a, b in zip(ordered, ordered[1:]))


def test_failed_publish_leaves_the_old_table(spark, scratch, monkeypatch):
    path = f"{scratch}/published"
    tables.publish_table(spark.range(3), path)
    real = tables.hadoop_path

    class Failing:
        """Renames everything but the new table."""

        def __init__(self, store):
            self.store = store

        def exists(self, p):
            return self.store.exists(p)

        def rename(self, a, b):
            return False if ".staging-" in a.toString() else self.store.rename(a, b)

    monkeypatch.setattr(tables, "hadoop_path", lambda s, p: (real(s, p)[0], Failing(real(s, p)[1])))
    with pytest.raises(OSError):
        tables.publish_table(spark.range(9), path)
    assert spark.read.parquet(path).count() == 3
