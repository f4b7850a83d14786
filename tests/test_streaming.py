"""File-stream loaders: stop and restart mid-way, replay a batch, and end equal to the batch jobs."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F
from equilens.operators import weekly
from equilens.sources.tables import read_table
from equilens.streaming.merge import applied_batches, merge_batch
from equilens.streaming.weekly import ingest_weekly_bars
from tests.oracle import assert_same_bag, rows


def _land(df, order, landing, slices, files=5):
    cut = df.withColumn("_slice", F.ntile(files).over(Window.orderBy(*order)))
    for i in slices:
        cut.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(landing)


class Stopped(Exception):
    """Stands for a driver that is lost in the middle of a batch."""


@pytest.mark.parametrize("lost_step", ["partitions", "log"])
def test_stopped_batch_is_finished_on_replay(spark, scratch, monkeypatch, lost_step):
    root = f"{scratch}/stopped_{lost_step}"
    table, log = f"{root}/table", f"{root}/log"
    biggest = lambda df: df.groupBy("key").agg(F.max("value").alias("value"), F.max("part").alias("part"))
    merge = lambda items, n: merge_batch(spark.createDataFrame(items, "key int, value int, part int"), n, table, log, "part", biggest)
    stored = lambda: sorted(tuple(r) for r in spark.read.parquet(table).select("key", "value", "part").collect())
    merge([(1, 5, 0), (2, 5, 1)], 0)

    real = DataFrameWriter.parquet

    def failing(writer, path, *args, **kwargs):
        if lost_step == "partitions" and path == table:
            shutil.rmtree(f"{table}/part=0")  # the old partition is gone, the new one not there yet
            raise Stopped
        if lost_step == "log" and "/applied/" in path:
            raise Stopped
        return real(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)
    with pytest.raises(Stopped):
        merge([(1, 7, 0), (3, 1, 0)], 1)
    monkeypatch.setattr(DataFrameWriter, "parquet", real)
    for _ in range(2):  # the replay, and one more
        merge([(1, 7, 0), (3, 1, 0)], 1)
        assert stored() == [(1, 7, 0), (2, 5, 1), (3, 1, 0)]
    merge([], 2)
    assert stored() == [(1, 7, 0), (2, 5, 1), (3, 1, 0)]
    log_rows = {r.batch_id: (r.rows, r.partitions) for r in applied_batches(spark, log).collect()}
    assert log_rows == {0: (2, 2), 1: (2, 1), 2: (0, 0)}


def test_weekly_stream_with_late_rows_matches_batch(spark, sf_dir, scratch):
    daily = read_table(spark, sf_dir, "daily_prices")
    # Deliver the newest rows first so older weeks arrive late.
    order = [F.col("date").desc()]
    root = f"{scratch}/weekly_stream"
    run = lambda: ingest_weekly_bars(spark, f"{root}/landing", f"{root}/state", f"{root}/weekly", f"{root}/ckpt")
    _land(daily, order, f"{root}/landing", [1, 2, 3])
    run()
    _land(daily, order, f"{root}/landing", [4, 5])
    assert_same_bag(rows(run()), rows(weekly.weekly_bars(daily)))
