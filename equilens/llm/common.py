"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.session import shared_path

#: A run of what separates words: the space and the ASCII control spaces.
SPACES = r"[\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder, read through Spark."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


_shipped: set[str] = set()


def mapped(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` for functions of this package, which executors need not have installed.

    The first call of an application sends them the package.
    """
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).parents[1]
        name = f"{tempfile.mkdtemp(prefix='equilens-package-')}/{package.name}-package"
        context.addPyFile(shutil.make_archive(name, "zip", package.parent, package.name))
        _shipped.add(context.applicationId)
    return df.mapInArrow(function, schema)


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that run inside hand Python at most so many rows at once, which bounds their memory for long texts."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint root and read it back.

    Cuts the lineage, so a lost executor costs its own tasks only, and lets
    several later steps read the rows without computing them again.
    """
    spark = df.sparkSession
    path = shared_path(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text, split at ``SPACES``; null gives no words."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A lambda that names an outer expression computes it again for each array
    element; binding it as a lambda variable avoids that.
    """
    return F.transform(F.array(value), body)[0]


def shingle_hashes(word_hashes: Column, k: int) -> Column:
    """A 64-bit hash of each run of ``k`` consecutive entries; none if there are fewer."""
    return let(
        word_hashes,
        lambda h: F.when(F.size(h) < k, F.array().cast("array<bigint>")).otherwise(
            F.transform(
                F.slice(h, 1, F.greatest(F.size(h) - (k - 1), F.lit(0))),
                lambda x, i: F.xxhash64(x, *[F.get(h, i + j) for j in range(1, k)]),
            )
        ),
    )


def text_key(text: Column) -> list[Column]:
    """Two independent 64-bit hashes and the length, which together name a text."""
    return [
        F.xxhash64(text).alias("text_hash"),
        F.xxhash64(F.lit("second"), text).alias("text_hash2"),
    ]
