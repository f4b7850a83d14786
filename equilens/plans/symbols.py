"""Universe and symbol-resolution jobs over the listing, probe and saved-URL sheets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from equilens.functions.text import INDEX_SYMBOL
from equilens.functions.urls import local_midnight_epoch
from equilens.operators import symbols
from equilens.operators.ordering import with_sequence
from equilens.schemas import INVALID_SYMBOLS, SAVED_URLS
from equilens.session import shared_path
from equilens.sources.tables import read_table, table_exists, table_path, write_parquet
from equilens.sources.universe import scan_universe

PERIOD_START = dt.date(2022, 1, 1)
PERIOD_END = dt.date(2024, 6, 15)


def _universe(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_universe(spark, table_path(source_dir, "listings"))


def read_universe(spark: SparkSession, source_dir: str) -> DataFrame:
    """The listed-stock sheet with symbols and codes kept exactly as text."""
    return _universe(spark, source_dir)


def valid_symbols(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed rows not named in the invalid-symbol sheet."""
    return symbols.valid_symbols(_universe(spark, source_dir), read_table(spark, source_dir, "invalid_symbols"))


def common_symbols(spark: SparkSession, source_dir: str) -> DataFrame:
    """Symbols both listed and marked invalid."""
    return symbols.common_symbols(_universe(spark, source_dir), read_table(spark, source_dir, "invalid_symbols"))


def stale_saved_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Saved URLs whose stock is no longer listed."""
    return symbols.stale_saved_urls(read_table(spark, source_dir, "saved_urls"), _universe(spark, source_dir))


def load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed, saved and invalid symbol counts in one row."""
    return symbols.load_counts(
        _universe(spark, source_dir),
        read_table(spark, source_dir, "saved_urls"),
        read_table(spark, source_dir, "invalid_symbols"),
    )


def slice_universe(spark: SparkSession, source_dir: str, skip: int = 1, take: int = 50) -> DataFrame:
    """The symbols one fundamentals run covers."""
    return symbols.slice_universe(_universe(spark, source_dir), skip, take)


def candidate_price_urls(
    spark: SparkSession, source_dir: str, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END
) -> DataFrame:
    """Download URL of every listed symbol and exchange suffix."""
    return symbols.candidate_price_urls(_universe(spark, source_dir), start, end)


def plan_price_requests(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
    batch_size: int = 70,
) -> DataFrame:
    """Saved URLs retargeted to this run's period, numbered and cut into batches."""
    p1, p2 = local_midnight_epoch(start), local_midnight_epoch(end)
    return symbols.plan_requests(read_table(spark, source_dir, "saved_urls"), p1, p2, batch_size)


def _resolved(spark: SparkSession, source_dir: str) -> DataFrame:
    # Written once, so the probes are joined a single time and both sheets agree.
    path = shared_path(spark, "resolved_symbols")
    write_parquet(
        symbols.resolve_symbols(_universe(spark, source_dir), read_table(spark, source_dir, "symbol_probes")), path
    )
    return spark.read.parquet(path)


def _append_entries(entries: DataFrame, sheet: str, schema: StructType) -> None:
    """Append ``entries`` in ``ordinal`` order; their rows follow the sheet's greatest ``sheet_row``."""
    spark = entries.sparkSession
    last = 0
    if table_exists(spark, sheet):
        last = spark.read.schema(schema).parquet(sheet).agg(F.max("sheet_row")).first()[0] or 0
    numbered = with_sequence(entries, ["ordinal"], "sheet_row", start=last + 1)
    numbered.select(schema.fieldNames()).write.mode("append").parquet(sheet)


def _append_outcome(resolved: DataFrame, saved_store: str, invalid_store: str) -> None:
    named = resolved.withColumn("stock_name", F.col("symbol")).withColumn("stock_url", F.col("url"))
    _append_entries(named.where("resolved"), saved_store, SAVED_URLS)
    # The benchmark is never recorded as invalid.
    unresolved = named.where(~F.col("resolved") & ~F.col("symbol").eqNullSafe(INDEX_SYMBOL))
    _append_entries(unresolved, invalid_store, INVALID_SYMBOLS)


def resolve_price_urls(
    spark: SparkSession,
    source_dir: str,
    saved_store: str | None = None,
    invalid_store: str | None = None,
) -> DataFrame:
    """Resolve every listed symbol's price URL and append the outcome to the two stores.

    New entries are numbered on from the last row of each store.
    """
    resolved = _resolved(spark, source_dir)
    _append_outcome(
        resolved, saved_store or shared_path(spark, "saved_urls"), invalid_store or shared_path(spark, "invalid_symbols")
    )
    return resolved


def update_url_stores(
    spark: SparkSession, source_dir: str, saved_store: str | None = None, invalid_store: str | None = None
) -> DataFrame:
    """Add this run's resolved URLs and unresolved symbols to the two sheets; returns both read back.

    A store that is not given starts as a copy of the sheet in ``source_dir``.
    """
    stores = {"saved_urls": saved_store, "invalid_symbols": invalid_store}
    for name, store in stores.items():
        if store is None:
            stores[name] = shared_path(spark, name)
            write_parquet(read_table(spark, source_dir, name), stores[name])
    _append_outcome(_resolved(spark, source_dir), stores["saved_urls"], stores["invalid_symbols"])
    saved = spark.read.schema(SAVED_URLS).parquet(stores["saved_urls"])
    invalid = spark.read.schema(INVALID_SYMBOLS).parquet(stores["invalid_symbols"])
    return (
        saved.withColumn("store", F.lit("saved"))
        .unionByName(invalid.withColumn("store", F.lit("invalid")), allowMissingColumns=True)
        .select("store", *SAVED_URLS.fieldNames())
    )
