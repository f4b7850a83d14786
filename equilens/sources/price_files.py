"""Reading landed price CSV files (one file per download response) as one typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

# The feed's CSV columns in file order, with the types they are read as.
PRICE_FILE_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("adj_close", DoubleType()),
        StructField("volume", LongType()),
    ]
)


def scan_price_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """One row per non-empty data line of every CSV file in ``folder``.

    The declared schema means no inference pass; a field that does not parse
    (``null``, a fractional volume, a bad date) becomes null while the rest of
    the line is kept, and fields past the seventh are ignored.  ``request_id``
    comes from the file name's stem.
    """
    df = (
        spark.read.schema(PRICE_FILE_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("nullValue", "null")
        .option("dateFormat", "yyyy-MM-dd")
        .option("pathGlobFilter", pattern)
        .csv(folder)
    )
    name = F.col("_metadata.file_name")
    stem = F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)
    return df.select(
        F.when(stem.rlike(r"^[0-9]+$"), stem.cast("long")).alias("request_id"),
        *[f.name for f in PRICE_FILE_SCHEMA.fields],
        name.alias("file_name"),
    )
