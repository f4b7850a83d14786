"""Reading the stored tables of a data folder with their declared schemas."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from equilens.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table of ``base_dir`` with its declared schema.

    The declared schema means no schema inference and no sampling pass; the
    Parquet scan still prunes columns and pushes filters.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Snapshot a table as Parquet; ``overwrite`` replaces what is at ``path``."""
    df.write.mode(mode).parquet(path)


def write_tables(tables: dict[str, Callable[[str], None]], root: str) -> dict[str, str]:
    """Run independent table writes concurrently; returns each table's folder under ``root``.

    ``tables`` maps a table name to a function that writes that table to the
    folder it is given.  Each write is its own Spark job submitted from its own
    thread, so small tables do not wait for each other and a large one keeps
    the cluster busy while the others finish.  The first failure is raised.
    """
    folders = {name: f"{root.rstrip('/')}/{name}" for name in tables}
    if not tables:
        return folders
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = [pool.submit(write, folders[name]) for name, write in tables.items()]
        for future in futures:
            future.result()
    return folders


def hadoop_path(spark: SparkSession, path: str):
    """A path as Hadoop names it, and the file system it is in."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def publish_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as the Parquet table at ``path`` so no reader sees a partial write.

    The rows are first written to a new sibling folder; only a complete write
    is renamed into place.  A table already at ``path`` is renamed aside (to
    ``<path>.replaced-<id>``) rather than deleted, so the previous version
    stays recoverable, and is renamed back if the new one cannot be
    published.  This also allows replacing a table the plan reads.
    """
    spark = df.sparkSession
    token = uuid.uuid4().hex
    staging = f"{path.rstrip('/')}.staging-{token}"
    df.write.parquet(staging)
    target, fs = hadoop_path(spark, path)
    staged, _ = hadoop_path(spark, staging)
    replaces = fs.exists(target)
    aside, _ = hadoop_path(spark, f"{path.rstrip('/')}.replaced-{token}")
    if replaces and not fs.rename(target, aside):
        raise OSError(f"could not move the previous table at {path} aside")
    published = False
    try:
        published = fs.rename(staged, target)
    finally:
        if not published and replaces:
            fs.rename(aside, target)
    if not published:
        raise OSError(f"could not publish the new table at {path}; the previous one is back in place")
    return path


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``."""
    found, fs = hadoop_path(spark, path)
    return fs.exists(found)
