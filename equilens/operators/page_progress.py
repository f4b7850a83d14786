"""How far a page load got: the last loaded symbol and the symbols still pending."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilens.functions.text import INDEX_SYMBOL
from equilens.operators.fundamentals import is_usable


def last_loaded_stock(universe: DataFrame, parts: DataFrame) -> DataFrame:
    """The greatest listed symbol whose symbol or code has a usable page; no row when none."""
    usable_keys = parts.where(is_usable()).select(F.col("page_key").alias("key")).distinct()
    keys = universe.select("symbol", F.explode(F.array("symbol", "security_code")).alias("key"))
    loaded = keys.where(F.col("key").isNotNull()).join(usable_keys, "key", "left_semi")
    top = loaded.agg(F.max("symbol").alias("stock"))
    return top.where(F.col("stock").isNotNull())


def pending_page_loads(universe: DataFrame, pages: DataFrame, resolved: DataFrame) -> DataFrame:
    """Listed rows (benchmark aside) without a resolved page, and the key to load next.

    The next key is the symbol if no page was ever loaded under it, else the
    security code.
    """
    listed = universe.where(F.col("symbol") != INDEX_SYMBOL)
    pending = listed.join(resolved.select("ordinal"), "ordinal", "left_anti")
    tried = pages.select(F.col("page_key").alias("symbol")).distinct().withColumn("tried", F.lit(True))
    with_tried = pending.join(tried, "symbol", "left")
    next_key = F.when(F.col("tried").isNull(), F.col("symbol")).otherwise(F.col("security_code"))
    return with_tried.select("ordinal", "symbol", "security_code", next_key.alias("next_key"))
