"""Declared schemas of the input tables and of the tables the jobs write.

Reading with a declared schema keeps symbols and security codes as text
(leading zeros, case and spaces survive) and makes a schema drift fail loudly
instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LISTINGS = _schema(
    ("ordinal", LongType()),
    ("symbol", StringType()),
    ("security_code", StringType()),
    ("company_name", StringType()),
    ("series", StringType()),
    ("listed_on", DateType()),
)

SYMBOL_PROBES = _schema(
    ("probe_id", LongType()),
    ("symbol", StringType()),
    ("suffix", StringType()),
    ("url", StringType()),
    ("probed_at", TimestampType()),
    ("status", IntegerType()),
)

SAVED_URLS = _schema(
    ("sheet_row", LongType()),
    ("stock_name", StringType()),
    ("stock_url", StringType()),
)

INVALID_SYMBOLS = _schema(
    ("sheet_row", LongType()),
    ("stock_name", StringType()),
)

PRICE_PAYLOADS = _schema(
    ("request_id", LongType()),
    ("stock", StringType()),
    ("url", StringType()),
    ("batch_no", IntegerType()),
    ("attempt", IntegerType()),
    ("fetched_at", TimestampType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("error", StringType()),
)

DAILY_PRICES = _schema(
    ("stock", StringType()),
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
)

STOCK_PAGES = _schema(
    ("load_seq", LongType()),
    ("page_key", StringType()),
    ("url", StringType()),
    ("loaded_at", TimestampType()),
    ("html", StringType()),
)

WEEKLY_BARS = _schema(
    ("stock", StringType()),
    ("current_year", IntegerType()),
    ("current_week_of_year", IntegerType()),
    ("week_open", DoubleType()),
    ("week_high", DoubleType()),
    ("week_low", DoubleType()),
    ("week_close", DoubleType()),
)

RAW_PRICE_LINES = _schema(
    ("request_id", LongType()),
    ("stock", StringType()),
    ("line_no", IntegerType()),
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
    ("corrupt", StringType()),
)

PAYLOAD_REJECTS = _schema(
    ("request_id", LongType()),
    ("stock", StringType()),
    ("status", IntegerType()),
    ("error", StringType()),
    ("reason", StringType()),
)

TABLES: dict[str, StructType] = {
    "listings": LISTINGS,
    "symbol_probes": SYMBOL_PROBES,
    "saved_urls": SAVED_URLS,
    "invalid_symbols": INVALID_SYMBOLS,
    "price_payloads": PRICE_PAYLOADS,
    "daily_prices": DAILY_PRICES,
    "stock_pages": STOCK_PAGES,
}
