"""Shared pieces of the incremental (file stream) loaders.

Each loader reads a landing folder as a file stream with a declared schema and a
checkpoint, and merges every micro-batch into its tables in ``foreachBatch``.  The
checkpoint makes a restart pick up exactly the unprocessed files; a batch that was
cut off comes again under its old number, which the merge step recognises.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def file_stream(
    spark: SparkSession, landing: str, schema: StructType, fmt: str = "parquet", max_files_per_trigger: int = 1
) -> DataFrame:
    """A file stream over ``landing``, files taken oldest first."""
    return (
        spark.readStream.format(fmt)
        .schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .load(landing)
    )


def drain(stream: DataFrame, checkpoint: str, handle_batch: Callable[[DataFrame, int], None], output_mode: str = "append") -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
