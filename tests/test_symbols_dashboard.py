"""Universe, symbol resolution and dashboard jobs against DuckDB reference SQL and small cases."""

from __future__ import annotations

from importlib import resources

import pytest
from pyspark.sql import functions as F

from equilens.functions.urls import percent_encode, retarget_period
from equilens.operators import symbols
from equilens.plans import dashboard, symbols as symbol_jobs
from tests.oracle import assert_same_bag, duck, rows


def sql(name: str) -> str:
    return resources.files("equilens.plans").joinpath(f"{name}.sql").read_text()


SYMBOL_JOBS = [
    "read_universe",
    "valid_symbols",
    "common_symbols",
    "stale_saved_urls",
    "load_counts",
    "slice_universe",
    "candidate_price_urls",
    "plan_price_requests",
    "resolve_price_urls",
]
DASHBOARD_JOBS = ["stock_list", "price_history", "stock_price_drilldown", "price_bounds", "price_data_quality"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", SYMBOL_JOBS)
def test_symbol_jobs_match_reference_sql(spark, data_root, folder, name):
    d = f"{data_root}/{folder}"
    assert_same_bag(rows(getattr(symbol_jobs, name)(spark, d)), duck(d, sql(name)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", DASHBOARD_JOBS)
def test_dashboard_jobs_match_reference_sql(spark, data_root, folder, name):
    d = f"{data_root}/{folder}"
    assert_same_bag(rows(getattr(dashboard, name)(spark, d)), duck(d, sql(name)))


def test_ordered_views_come_back_ordered(spark, sf_dir):
    got = [(r.stock, r.date) for r in dashboard.price_history(spark, sf_dir).select("stock", "date").collect()]
    assert got == sorted(got)
    got = [r.date for r in dashboard.stock_price_drilldown(spark, sf_dir).collect()]
    assert got == sorted(got)


def test_percent_encoding(spark):
    df = spark.createDataFrame([("^NSEI",), ("M&M",), ("A B*~-._",), ("Ü",)], "s string")
    assert [r[0] for r in df.select(percent_encode("s")).collect()] == ["%5ENSEI", "M%26M", "A%20B%2A~-._", "%C3%9C"]


def test_period_rewrite_by_name_not_value(spark):
    df = spark.createDataFrame([("u?period1=100&period2=200&x=1",)], "u string")
    assert df.select(retarget_period("u", 200, 300)).first()[0] == "u?period1=200&period2=300&x=1"


def test_anti_join_keeps_repeats(spark):
    uni = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "ordinal long, symbol string")
    bad = spark.createDataFrame([(1, "B"), (2, "B")], "sheet_row long, stock_name string")
    assert sorted(rows(symbols.valid_symbols(uni, bad))) == [(1, "A"), (2, "A")]


def test_resolution_appends_to_both_stores(spark, sf_dir, scratch):
    saved, invalid = f"{scratch}/saved_store", f"{scratch}/invalid_store"
    resolved = symbol_jobs.resolve_price_urls(spark, sf_dir, saved, invalid)
    n_ok = resolved.where("resolved").count()
    n_bad = resolved.where(~F.col("resolved")).count()
    symbol_jobs.resolve_price_urls(spark, sf_dir, saved, invalid)
    assert spark.read.parquet(saved).count() == 2 * n_ok
    assert spark.read.parquet(invalid).count() == 2 * n_bad
