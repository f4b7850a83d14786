"""Positions in a global order without funnelling rows through one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a single
partition.  ``with_sequence`` instead sorts with a range-partitioned shuffle,
counts the rows of each sorted partition, and adds to every row its
partition's offset (the rows of all earlier partitions) and its index inside
the partition.  Everything stays in JVM expressions; only the per-partition
counts (one row per partition) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() keeps the partition index above this bit.
_PARTITION_SHIFT = 33


def with_sequence(df: DataFrame, order_by: list[str | Column], name: str = "seq", start: int = 0) -> DataFrame:
    """Append a consecutive position (from ``start``) in ``order_by`` order.

    Ties in ``order_by`` are numbered in an arbitrary but consistent order;
    pass a unique key to make positions reproducible.  The sorted rows are
    checkpointed to the session's checkpoint folder before numbering, so the
    counting pass and the numbering pass see the same rows in the same
    partitions even when tied rows arrive in another order on a re-run.
    """
    columns = df.columns
    marked = (
        df.orderBy(*order_by)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    counts = marked.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    index = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT)
    numbered = marked.join(F.broadcast(offsets), "_part")
    position = (F.col("_offset") + index + F.lit(int(start))).cast("long")
    return numbered.select(*columns, position.alias(name))
