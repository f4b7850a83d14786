"""Incremental fundamentals loading from rendered pages arriving as files.

Each micro-batch parses its own pages once, finds the stocks that they belong to and
merges the summary, earnings and ownership rows of those stocks into the three tables
at once.  Stored rows keep the rank of their page: a symbol page comes before a code
page, then the lower ``load_seq``.  A stock's rows are those of its best page seen so
far.  A stock whose best page has no rows for a table keeps one marked empty row
there, so that no worse page can come back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilens.operators import fundamentals as fx
from equilens.operators.html_pages import PAGE_PARTS, page_parts
from equilens.schemas import STOCK_PAGES
from equilens.streaming.common import batch_path, drain, file_stream
from equilens.streaming.merge import merge_batch, stock_group

PARTS = "parts"
REJECTS = "rejects"
#: The tables and the column that names the stock in each.
STOCK_COLUMN = {"summary": "stock_name", "earnings": "stock_name", "ownership": "StockName"}
BOOKKEEPING = ["page_rank", "has_rows", "stock_group"]


def _ranked_pages(resolved: DataFrame) -> DataFrame:
    """The best page of each stock, with the rank that compares it with those of other batches."""
    rank = F.struct(F.when(F.col("via") == "symbol", 1).otherwise(2).alias("key"), F.col("load_seq"))
    return resolved.groupBy(F.col("symbol").alias("stock_name")).agg(F.min(rank).alias("page_rank"))


def _best_pages_only(stock: str):
    def combine(rows: DataFrame) -> DataFrame:
        best = F.min("page_rank").over(Window.partitionBy(stock))
        return rows.distinct().withColumn("_best", best).where(F.col("page_rank") == F.col("_best")).drop("_best")

    return combine


def ingest_pages(
    spark: SparkSession,
    landing: str,
    universe: DataFrame,
    state_root: str,
    target_root: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> dict[str, DataFrame]:
    """Drain the landing folder batch by batch into ``summary``, ``earnings`` and ``ownership`` under ``target_root``.

    Pages are looked up in the ``universe`` as it is when their batch is read.
    ``state_root`` keeps the logs of applied batches, the parsed pages and the rejects.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = batch_path(f"{state_root}/{PARTS}", batch_id)
        page_parts(batch).write.mode("overwrite").parquet(out)
        parts = spark.read.schema(PAGE_PARTS).parquet(out)
        ranked = _ranked_pages(fx.resolve_pages(universe, parts)).persist()
        chosen = ranked.select("stock_name", "page_rank.load_seq")
        found = {
            "summary": fx.extract_summary(chosen, parts),
            "earnings": fx.extract_earnings(chosen, parts),
            "ownership": fx.ownership_table(fx.ownership_cells(chosen, parts)),
        }

        def merge(name: str) -> None:
            stock = STOCK_COLUMN[name]
            rows = ranked.withColumnRenamed("stock_name", stock).join(found[name].withColumn("has_rows", F.lit(True)), stock, "left")
            rows = rows.withColumns({"has_rows": F.coalesce("has_rows", F.lit(False)), "stock_group": stock_group(stock)})
            merge_batch(rows, batch_id, f"{target_root}/{name}", f"{state_root}/{name}", "stock_group", _best_pages_only(stock))

        with ThreadPoolExecutor(len(STOCK_COLUMN)) as pool:
            list(pool.map(merge, STOCK_COLUMN))
        ranked.unpersist()
        fx.page_rejects(parts).write.mode("overwrite").parquet(batch_path(f"{state_root}/{REJECTS}", batch_id))

    drain(file_stream(spark, landing, STOCK_PAGES, max_files_per_trigger=max_files_per_trigger), checkpoint, handle)
    tables = {name: stored_table(spark, target_root, name) for name in STOCK_COLUMN}
    return tables | {"page_rejects": spark.read.parquet(f"{state_root}/{REJECTS}").drop("batch_id")}


def stored_table(spark: SparkSession, target_root: str, name: str) -> DataFrame:
    """One of the three tables as merged so far."""
    return spark.read.parquet(f"{target_root}/{name}").where("has_rows").drop(*BOOKKEEPING)
