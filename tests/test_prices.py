"""Price response parsing and daily table jobs against DuckDB reference SQL and small cases."""

from __future__ import annotations

import datetime as dt
from importlib import resources

import pytest
from pyspark.sql import functions as F

from equilens.functions.numeric import round_price
from equilens.schemas import PRICE_PAYLOADS
from equilens.sources.tables import publish_table
from tests.oracle import  rows


def sql(name: str) -> str:
    return resources.files("equilens.plans").joinpath(f"{name}.sql").read_text()


HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"
T0 = dt.datetime(2024, 6, 15, 3, 30)


def _payloads(spark, data):
    full = [(i + 1, s, f"u{i}", 0, 1, T0 + dt.timedelta(seconds=sec), st, body, None) for i, (s, sec, st, body) in enumerate(data)]
    return spark.createDataFrame(full, PRICE_PAYLOADS)


def test_load_rounding_follows_half_to_even_on_the_float(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,)], "x double")
    assert [r[0] for r in df.select(round_price("x")).collect()] == [0.12, 1.01, 2.68]


def test_publish_replaces_a_table_it_reads(spark, scratch):
    path = f"{scratch}/published_over_itself"
    spark.range(3).write.parquet(path)
    publish_table(spark.read.parquet(path).withColumn("id", F.col("id") + 10), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [10, 11, 12]
