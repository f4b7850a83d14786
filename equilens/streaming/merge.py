"""Merging the batches of a stream into a stored table, one after another.

The table is partitioned, and a batch rewrites only the partitions that it has rows
for.  Each batch goes through three steps: the merged partitions are written to a
folder of their own, then copied over the table's, then the batch is entered in the
log of applied batches.  A batch that is replayed after a stop finds out how far it
got: one in the log is left alone, and one whose merged rows are complete is only
copied again, so that a copy broken off midway loses nothing.

Readers who need a table that never changes under them should read between batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.sources.tables import hadoop_path, table_exists

APPLIED = "applied"
MERGED = "merged"


def applied_batches(spark: SparkSession, log: str) -> DataFrame:
    """The batches merged so far, with the rows and partitions that each rewrote."""
    return spark.read.parquet(f"{log}/{APPLIED}")


def stock_group(stock: str = "stock", groups: int = 64) -> Column:
    """A partition number for a stock; a batch of a few stocks then touches a few partitions."""
    return F.pmod(F.xxhash64(stock), F.lit(groups)).cast("int")


def merge_batch(
    rows: DataFrame,
    batch_id: int,
    target: str,
    log: str,
    partition: str,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge ``rows`` into the table at ``target``, which is partitioned by the column ``partition``.

    ``combine`` takes stored and new rows together and returns those that stay, in
    the same columns.  It has to give the same result when rows come twice.
    """
    spark = rows.sparkSession
    entry, merged = f"{log}/{APPLIED}/batch_id={batch_id}", f"{log}/{MERGED}/batch_id={batch_id}"
    if table_exists(spark, f"{entry}/_SUCCESS"):
        return
    resumed = table_exists(spark, f"{merged}/_SUCCESS")
    if not resumed:
        rows = rows.persist()
        together = rows
        if table_exists(spark, target):
            # At most as many values as the table has partitions.
            touched = [row[0] for row in rows.select(partition).distinct().collect()]
            stored = spark.read.schema(rows.schema).parquet(target)
            together = stored.where(F.col(partition).isin(touched)).unionByName(rows)
        combine(together).select(*rows.columns).write.mode("overwrite").parquet(merged)
        rows.unpersist()
    complete = spark.read.schema(rows.schema).parquet(merged)
    complete.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition
    ).parquet(target)
    complete.agg(
        F.count("*").alias("rows"), F.count_distinct(partition).alias("partitions"), F.current_timestamp().alias("applied_at")
    ).write.mode("overwrite").parquet(entry)
    if not resumed:  # written above, so it is this call's to remove
        folder, store = hadoop_path(spark, merged)
        store.delete(folder, True)
