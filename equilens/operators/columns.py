"""Generic table-shaping operators used around the loaders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Feed and page column names mapped to stored names.
PRICE_RENAMES = {"Adj Close": "adj_close", "Adj_Close": "adj_close"}


def tag_stock(df: DataFrame, stock: Column | str) -> DataFrame:
    """Prepend the owning symbol as ``stock`` to every row."""
    value = F.lit(stock) if isinstance(stock, str) else stock
    return df.select(value.alias("stock"), *[c for c in df.columns if c != "stock"])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the mapped columns; unmapped columns pass through."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def normalize_names(df: DataFrame, lower: bool = False, strip_spaces: bool = False) -> DataFrame:
    """Lower-case column names and/or remove their spaces."""
    names = df.columns
    if strip_spaces:
        names = [n.replace(" ", "") for n in names]
    if lower:
        names = [n.lower() for n in names]
    return df.toDF(*names)


def conform_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep exactly ``columns`` by name (missing ones as null strings); stray columns are dropped."""
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns])


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing from a batch become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def dedupe_by_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """Keep the first row per key in ``order``.

    ``row_number() == 1`` is planned with a partial per-key limit before the
    shuffle (WindowGroupLimit), so repeated copies are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def reset_tables(spark: SparkSession, names: list[str]) -> None:
    """Drop catalog tables before an append-mode reload (absent tables are ignored)."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
