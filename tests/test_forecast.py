"""Forecast models on made-up series: known coefficients come back, and forecasts follow them."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from equilens.operators import forecast

START = dt.date(2000, 1, 3)


def closes_of(changes):
    return 1000 + np.cumsum(changes)


def arma(rng, n, ar, ma, constant=0.0):
    """Changes with the given terms, as {lag: weight}."""
    e, y = rng.normal(size=n + 50), np.zeros(n + 50)
    for t in range(10, n + 50):
        y[t] = constant + e[t] + sum(w * y[t - lag] for lag, w in ar.items()) + sum(w * e[t - lag] for lag, w in ma.items())
    return y[50:]


def frame(spark, series):
    rows = [(s, START + dt.timedelta(days=i), float(c)) for s, values in series.items() for i, c in enumerate(values)]
    return spark.createDataFrame(rows, "stock string, date date, close double")


def test_known_coefficients_are_recovered(spark):
    # Terms that nearly cancel out could not be told apart, so none of these do.
    rng = np.random.default_rng(1)
    series = {
        "AR": closes_of(arma(rng, 6000, {1: 0.5, 2: -0.3}, {})),
        "MA": closes_of(arma(rng, 6000, {}, {1: 0.6}, constant=0.2)),
        "BOTH": closes_of(arma(rng, 6000, {1: 0.6, 2: -0.3}, {1: 0.5})),
    }
    fitted = {r.stock: forecast.coefficients(r.products, forecast.ARIMA) for r in forecast.fit_models(frame(spark, series), forecast.ARIMA).collect()}
    wanted = {"AR": (0, 0.5, -0.3, 0), "MA": (0.2, 0, 0, 0.6), "BOTH": (0, 0.6, -0.3, 0.5)}
    for stock, values in wanted.items():
        assert list(fitted[stock].values()) == pytest.approx(values, abs=0.12), stock
    weekly = {"WEEKLY": closes_of(arma(rng, 6000, {5: 0.6}, {}))}
    row = forecast.fit_models(frame(spark, weekly), forecast.SARIMA).first()
    assert forecast.coefficients(row.products, forecast.SARIMA)["ar_5"] == pytest.approx(0.6, abs=0.12)


def test_forecasts_beat_the_last_close_and_ranges_hold(spark):
    rng = np.random.default_rng(2)
    whole = {f"S{i}": closes_of(arma(rng, 710, {1: 0.7}, {})) for i in range(60)}
    found = forecast.price_forecast(frame(spark, {s: v[:700] for s, v in whole.items()}), steps=10).collect()
    assert len(found) == 600 and {r.model for r in found} == {"ARIMA"}
    error = np.mean([abs(r.close - whole[r.stock][699 + r.step]) for r in found])
    naive = np.mean([abs(whole[r.stock][699] - whole[r.stock][699 + r.step]) for r in found])
    inside = np.mean([r.low_95 <= whole[r.stock][699 + r.step] <= r.high_95 for r in found])
    assert error < naive and 0.88 < inside <= 1
    first = min((r for r in found if r.stock == "S0"), key=lambda r: r.step)
    assert first.date > START + dt.timedelta(days=699) and first.date.weekday() < 5


def test_odd_series(spark):
    rows = frame(spark, {"FLAT": [5.0] * 200, "SHORT": range(50), "RISING": range(1, 301)}).collect()
    extra = [("FLAT", START, None), ("FLAT", START, 5.0), ("EMPTY", START, None)]
    found = forecast.price_forecast(spark.createDataFrame([*rows, *extra], "stock string, date date, close double"), steps=3).collect()
    closes = {(r.stock, r.step): r.close for r in found}
    assert {s for s, _ in closes} == {"FLAT", "RISING"}
    assert closes["FLAT", 3] == pytest.approx(5) and closes["RISING", 3] == pytest.approx(303)
    none = forecast.price_forecast(spark.createDataFrame([], "stock string, date date, close double"))
    assert none.collect() == []
