"""Forecasts of closing prices by ARIMA and seasonal ARIMA models, one model for each stock.

A model explains a stock's price changes by earlier changes (the autoregressive
terms) and by earlier surprises (the moving-average terms).  Surprises cannot be
observed, so fitting takes two regressions: a long purely autoregressive one, whose
errors stand for the surprises, and then the model itself on both.

Both regressions need no more than sums of products of lagged values, which Spark
adds up for all stocks at once.  What is left to solve is one small system of
equations for each stock, and a forecast needs only the latest few values beside it.

A stock's closes are put in order of date, one for each trading day (the largest, if
there are more).  Stocks with fewer than ``MIN_CLOSES`` closes get no forecast, since
two regressions on less would follow chance.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_CLOSES = 120
#: Two-sided 95% of a normal distribution.
WIDTH_95 = 1.96


@dataclass(frozen=True)
class Model:
    """Orders of a model.  ``season`` adds both kinds of terms at that many trading days back."""

    name: str
    ar: int = 2
    differences: int = 1
    ma: int = 1
    season: int | None = None

    @property
    def ar_lags(self) -> list[int]:
        return sorted({*range(1, self.ar + 1), *([self.season] if self.season else [])})

    @property
    def ma_lags(self) -> list[int]:
        return sorted({*range(1, self.ma + 1), *([self.season] if self.season else [])})

    @property
    def longest(self) -> int:
        return max([*self.ar_lags, *self.ma_lags, 1])


ARIMA = Model("ARIMA")
#: A trading week has five days.
SARIMA = Model("SARIMA", season=5)


def _lagged(column: str, lags: list[int]) -> list[Column]:
    by_date = Window.partitionBy("stock").orderBy("date")
    return [F.lag(column, lag).over(by_date) for lag in lags]


def _sums(rows: DataFrame, size: int, *latest: str) -> DataFrame:
    """What a regression of ``y`` on the ``size`` entries of ``x`` needs, added up by stock.

    ``products`` holds the sums of all products of two entries of ``x``, row by row of
    the upper triangle, then of each with ``y``, then of ``y`` with itself.  The
    columns ``latest`` are those of the last date.
    """
    x = [F.get("x", F.lit(i)) for i in range(size)]
    products = [x[i] * x[j] for i in range(size) for j in range(i, size)] + [v * F.col("y") for v in x] + [F.col("y") * F.col("y")]
    known = F.forall("x", lambda v: v.isNotNull()) & F.col("y").isNotNull()
    return rows.groupBy("stock").agg(
        F.array(*[F.sum(F.when(known, p)) for p in products]).alias("products"),
        F.count(F.when(known, 1)).alias("n"),
        F.max_by(F.struct("date", *latest), "date").alias("latest"),
    )


def solve(products: np.ndarray, terms: int) -> tuple[np.ndarray, float]:
    """Coefficients of a regression and the sum of its squared errors, from its sums of products."""
    upper = np.triu_indices(terms)
    square = np.zeros((terms, terms))
    square[upper] = products[: len(upper[0])]
    square = square + np.triu(square, 1).T
    with_y = products[len(upper[0]) : -1]
    # Terms are brought to one scale, but for those that are nothing but rounding errors.
    sizes = np.diag(square)
    scale = np.where(sizes > 1e-16 * sizes.max(initial=0), np.sqrt(np.maximum(sizes, 0)), np.inf)
    # A series that always changes by the same amount has a singular system.
    found = np.linalg.lstsq(square / np.outer(scale, scale), with_y / scale, rcond=1e-10)[0] / scale
    return found, max(float(products[-1] - found @ with_y), 0.0)


def _long_regression(size: int):
    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"stock": frame["stock"], "weights": [solve(np.array(p), size)[0] for p in frame["products"]]})

    return fit


def fit_models(closes: DataFrame, model: Model) -> DataFrame:
    """The sums that decide each stock's model, and the latest values that its forecast starts from.

    ``closes`` has a ``stock``, a ``date`` and a ``close``.
    """
    series = closes.groupBy("stock", "date").agg(F.max("close").alias("level_0")).where("level_0 IS NOT NULL")
    for i in range(model.differences):
        series = series.withColumn(f"level_{i + 1}", F.col(f"level_{i}") - _lagged(f"level_{i}", [1])[0])
    series = series.withColumnRenamed(f"level_{model.differences}", "y")
    levels = [F.col(f"level_{i}") for i in range(model.differences)]

    long = list(range(1, 2 * model.longest + 6))
    rows = series.select("stock", "date", "y", F.array(*levels).alias("levels"), F.array(F.lit(1.0), *_lagged("y", long)).alias("x"))
    weights = _sums(rows, len(long) + 1).where(F.col("n") >= MIN_CLOSES - len(long) - model.differences)
    weights = weights.select("stock", "products").mapInPandas(_long_regression(len(long) + 1), "stock string, weights array<double>")
    expected = F.aggregate(F.zip_with("x", "weights", lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)
    surprised = rows.join(weights, "stock").select("stock", "date", "y", "levels", (F.col("y") - expected).alias("e"))

    terms = [F.lit(1.0), *_lagged("y", model.ar_lags), *_lagged("e", model.ma_lags)]
    past = [F.array(*_lagged(c, list(range(model.longest)))).alias(f"past_{c}") for c in ("y", "e")]
    return _sums(surprised.select("stock", "date", "y", "levels", F.array(*terms).alias("x"), *past), len(terms), "levels", "past_y", "past_e")


def coefficients(products: np.ndarray, model: Model) -> dict[str, float]:
    """A fitted model's terms by name: ``constant``, ``ar_1`` ..., ``ma_1`` ..."""
    names = ["constant", *[f"ar_{lag}" for lag in model.ar_lags], *[f"ma_{lag}" for lag in model.ma_lags]]
    return dict(zip(names, solve(np.asarray(products), len(names))[0]))


def _continued(weights: np.ndarray, model: Model, y: list[float], e: list[float], steps: int) -> np.ndarray:
    """The next values of a series, whose latest values come first in ``y`` and ``e``."""
    y, e, found = list(y), list(e), []
    for _ in range(steps):
        terms = [1.0, *[y[lag - 1] for lag in model.ar_lags], *[e[lag - 1] for lag in model.ma_lags]]
        found.append(float(np.dot(weights, terms)))
        y.insert(0, found[-1])
        e.insert(0, 0.0)
    return np.array(found)


def _forecaster(model: Model, steps: int):
    size = 1 + len(model.ar_lags) + len(model.ma_lags)

    def forecast(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                weights, errors = solve(np.array(row.products), size)
                latest = row.latest
                values = _continued(weights, model, latest["past_y"], latest["past_e"], steps)
                # What one surprise does to the days after it, without the constant.
                quiet = np.r_[0.0, weights[1:]]
                rest = [0.0] * (model.longest - 1)
                echo = np.r_[1.0, _continued(quiet, model, [1.0, *rest], [1.0, *rest], steps - 1)]
                for level in reversed(latest["levels"]):
                    values, echo = level + np.cumsum(values), np.cumsum(echo)
                spread = WIDTH_95 * np.sqrt(errors / max(row.n - size, 1) * np.cumsum(echo**2))
                dates = pd.bdate_range(latest["date"], periods=steps + 1)[-steps:].date
                if pd.Timestamp(latest["date"]).dayofweek >= 5:  # a weekend session
                    dates = pd.bdate_range(latest["date"], periods=steps).date
                out.append(
                    pd.DataFrame(
                        {"stock": row.stock, "model": model.name, "step": range(1, steps + 1), "date": dates,
                         "close": values, "low_95": values - spread, "high_95": values + spread}
                    )
                )
            yield pd.concat(out) if out else pd.DataFrame(columns=["stock", "model", "step", "date", "close", "low_95", "high_95"])

    return forecast


def price_forecast(closes: DataFrame, model: Model = ARIMA, steps: int = 10) -> DataFrame:
    """The next ``steps`` closes of each stock, with the range that holds 95% of outcomes.

    Dates are the next weekdays; holidays are not known.
    """
    schema = "stock string, model string, step int, date date, close double, low_95 double, high_95 double"
    return fit_models(closes, model).mapInPandas(_forecaster(model, steps), schema)


# Solving runs inside Python workers: ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
