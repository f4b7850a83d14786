"""Reading the listed-stock sheet with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equilens.schemas import LISTINGS

UNIVERSE_COLUMNS = ["ordinal", "symbol", "security_code"]


def scan_universe(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Symbols and security codes exactly as text: no inference, no trimming, no merging.

    ``fmt`` is ``parquet`` or ``csv`` (a header row in the sheet's column order).
    """
    reader = spark.read.schema(LISTINGS)
    if fmt == "csv":
        df = reader.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False
        ).csv(path)
    elif fmt == "parquet":
        df = reader.parquet(path)
    else:
        raise ValueError(f"unsupported universe format: {fmt}")
    return df.select(*UNIVERSE_COLUMNS)
