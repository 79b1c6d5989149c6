"""Learns each place's yearly temperature curve and forecasts from it.

A curve is a level and two harmonics of the year, fitted by least squares. Each
place's fit is pulled towards the curve of all places of similar latitude, so a
place with few readings gets the season of its neighbours, and one with many its
own.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.functions.columns import utc_date
from meteolake.session import share_package_path

BAND_DEGREES = 10
# For each term of a curve, the number of readings that the pull weighs as much as.
PULL = np.array([0.5, 10.0, 10.0, 10.0, 10.0])


def _terms(day: Column) -> list[Column]:
    angle = F.dayofyear(day) * F.lit(2 * math.pi / 365.25)
    return [F.lit(1.0), F.cos(angle), F.sin(angle), F.cos(angle * 2), F.sin(angle * 2)]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _fit(squares: pd.Series, products: pd.Series, towards: pd.Series) -> pd.Series:
    """Least squares from sums of products, each row pulled towards a given curve."""
    left = np.stack(squares).reshape(-1, len(PULL), len(PULL)) + np.diag(PULL)
    right = np.stack(products) + PULL * np.stack(towards)
    return pd.Series(list(np.linalg.solve(left, right[..., None])[..., 0]))


def train_curves(curated: DataFrame, places: DataFrame, first_day: dt.date) -> DataFrame:
    """The model: place_id, curve and mean_temperature of every place with
    readings on UTC dates before ``first_day``.

    One aggregation reduces the readings to a few sums per place; all fitting
    works on these, a row per place.
    """
    share_package_path(curated.sparkSession)
    day, n = utc_date("timestamp"), len(PULL)
    x = _terms(F.col("day"))
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    sums = (
        curated.select("place_id", "temp", day.alias("day")).where(F.col("day") < F.lit(first_day))
        .groupBy("place_id")
        .agg(*[F.sum(x[i] * x[j]).alias(f"s{i}{j}") for i, j in pairs],
             *[F.sum(x[i] * F.col("temp")).alias(f"p{i}") for i in range(n)])
        .join(places.select("place_id", F.floor(F.col("latitude") / BAND_DEGREES).alias("band")), "place_id")
    )
    squares = F.array(*[F.col(f"s{min(i, j)}{max(i, j)}") for i in range(n) for j in range(n)])
    products = F.array(*[F.col(f"p{i}") for i in range(n)])
    names = [f"s{i}{j}" for i, j in pairs] + [f"p{i}" for i in range(n)]
    bands = sums.groupBy("band").agg(*[F.sum(c).alias(c) for c in names])
    flat = F.array(F.col("p0") / F.col("s00"), *[F.lit(0.0)] * (n - 1))
    shared = bands.select("band", _fit(squares, products, flat).alias("shared"))
    return sums.join(shared, "band").select(
        "place_id", _fit(squares, products, F.col("shared")).alias("curve"), (F.col("p0") / F.col("s00")).alias("mean_temperature")
    )


def forecast_temperatures(model: DataFrame, first_day: dt.date, days: int) -> DataFrame:
    """The temperature to expect at each place on each date: place_id, day, forecast_temperature."""
    dates = F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(days=days - 1)))
    terms = _terms(F.col("day"))
    value = sum((F.col("curve")[i] * term for i, term in enumerate(terms)), F.lit(0.0))
    return model.withColumn("day", F.explode(dates)).select("place_id", "day", value.alias("forecast_temperature"))


def forecast_error(forecasts: DataFrame, model: DataFrame, curated: DataFrame) -> DataFrame:
    """One row: how many readings the forecasts can be held against, their
    root-mean-square error, and that of each place's mean temperature."""
    read = curated.select("place_id", utc_date("timestamp").alias("day"), "temp")
    held = read.join(forecasts, ["place_id", "day"]).join(model.select("place_id", "mean_temperature"), "place_id")
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col("temp") - F.col(guess), 2)))
    return held.agg(
        F.count("*").alias("readings"), error("forecast_temperature").alias("error"), error("mean_temperature").alias("error_of_mean")
    )
