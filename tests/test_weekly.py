"""Weekly roll-up and screens against DuckDB reference SQL and hand-computed cases."""

from __future__ import annotations

import datetime as dt
from importlib import resources

import pytest
from pyspark.sql import functions as F

from equilens.functions.calendar import format_as_of, parse_as_of, week_of_year
from equilens.operators import screens, weekly
from equilens.plans import weekly as jobs
from equilens.schemas import DAILY_PRICES
from tests.oracle import  rows


def sql(name: str) -> str:
    return resources.files("equilens.plans").joinpath(f"{name}.sql").read_text()


def _bars(spark, data):
    return spark.createDataFrame(data, DAILY_PRICES)


def test_sunday_start_weeks(spark):
    days = [dt.date(2022, 1, 1), dt.date(2022, 1, 2), dt.date(2024, 1, 6), dt.date(2024, 1, 7), dt.date(2000, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(week_of_year("d")).collect()] == [1, 2, 1, 2, 54]


def test_week_spanning_new_year_gives_two_bars(spark):
    data = [("S", dt.date(2024, 12, 30) + dt.timedelta(days=i), 1.0, 2.0, 0.5, 1.5, 1.5, 10) for i in range(5)]
    got = sorted((r.current_year, r.current_week_of_year) for r in weekly.weekly_bars(_bars(spark, data)).collect())
    assert got == [(2024, 53), (2025, 1)]


def test_null_first_open_stays_null_and_ties_take_smallest_open(spark):
    data = [
        ("S", dt.date(2024, 1, 8), None, 11.0, 9.0, 10.0, 10.0, 1),
        ("S", dt.date(2024, 1, 9), 10.0, 11.0, 9.0, 10.0, 10.0, 1),
        ("T", dt.date(2024, 1, 8), 7.0, 11.0, 9.0, 10.0, 10.0, 1),
        ("T", dt.date(2024, 1, 8), None, 11.0, 9.0, 12.0, 10.0, 1),
        ("T", dt.date(2024, 1, 8), 6.0, 11.0, 9.0, None, 10.0, 1),
    ]
    got = {r.stock: (r.week_open, r.week_close) for r in weekly.weekly_bars(_bars(spark, data)).collect()}
    assert got == {"S": (None, 10.0), "T": (6.0, 12.0)}


def _weekly(spark, closes):
    data = [("S", 2024, i + 1, c, c, c, c) for i, c in enumerate(closes)]
    return spark.createDataFrame(
        data,
        "stock string, current_year int, current_week_of_year int, week_open double, week_high double, week_low double, week_close double",
    )


def test_short_history_and_half_cent_ties(spark):
    got = [r.sma_30 for r in weekly.with_sma(_weekly(spark, [10.0, 20.0, 30.0])).orderBy("current_week_of_year").collect()]
    assert got == [10.0, 15.0, 20.0]
    got = [r.sma_30 for r in weekly.with_sma(_weekly(spark, [10.0, 10.01])).orderBy("current_week_of_year").collect()]
    assert got == [10.0, 10.01]


def test_count_not_streak(spark):
    closes = [100.0 if i % 2 == 0 else 102.0 for i in range(13)]
    ind = screens.range_bound_indicators(_weekly(spark, closes))
    last = ind.where("current_week_of_year = 13").withColumn("ok", screens.range_bound_flag()).first()
    assert (last.sma_30, last.pct_diff, last.weeks_above, last.ok) == (100.92, -0.91, 6, True)


def test_band_edge_is_exact(spark):
    df = spark.createDataFrame([(103500, 100000), (103504, 100000)], "close_c long, sma_c long")
    df = df.withColumn("weeks_above", F.lit(6))
    assert [r[0] for r in df.select(screens.range_bound_flag()).collect()] == [True, False]


def test_zero_low_gives_null_range(spark):
    df = _weekly(spark, [5.0]).withColumn("week_low", F.lit(0.0))
    assert weekly.with_range_pct(weekly.with_sma(df)).first().range_pct is None


def test_later_bars_do_not_change_earlier_screen(spark, sf_dir):
    bars = jobs._bars(spark, sf_dir)
    early = screens.weekly_screen(bars, "2021-06-16")
    cut = screens.weekly_screen(bars.where(F.col("date") <= "2021-06-16"), "2021-06-16")
    assert rows(early) == rows(cut)


def test_screen_ignores_repeated_rows_and_partitioning(spark, sf_dir):
    bars = jobs._bars(spark, sf_dir)
    base = rows(screens.weekly_screen(bars, "2022-06-15"))
    doubled = rows(screens.weekly_screen(bars.unionByName(bars).repartition(3), "2022-06-15"))
    assert base == doubled


def test_screen_plan_has_no_python_and_pushes_date_filter(spark, sf_dir):
    plan = screens.weekly_screen(jobs._bars(spark, sf_dir), "2022-06-15")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters" in plan and "LessThanOrEqual(date" in plan


def test_screen_plan_combines_days_before_shuffling_and_shuffles_stock_once(spark, sf_dir):
    plan = screens.weekly_screen(jobs._bars(spark, sf_dir), "2022-06-15")._jdf.queryExecution().executedPlan().toString()
    # Repeated daily rows are reduced map-side before the first exchange.
    assert "partial_min(open" in plan and "partial_max(close" in plan
    # One exchange to combine days, one to group by stock, one for the final sort;
    # the weekly aggregate and the indicator windows reuse the stock partitioning.
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("Exchange rangepartitioning") == 1
    assert "SortAggregate" not in plan


def test_as_of_dates_read_back_as_the_dashboard_shows_them(spark):
    dates = spark.createDataFrame([(dt.date(2022, 6, 5),), (dt.date(1999, 12, 31),), (None,)], "day date")
    shown = dates.select("day", format_as_of("day").alias("shown"))
    assert [r.shown for r in shown.collect()] == ["05/06/2022", "31/12/1999", None]
    assert shown.where(~parse_as_of("shown").eqNullSafe(F.col("day"))).isEmpty()
