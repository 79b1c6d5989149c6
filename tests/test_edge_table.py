"""A small made-up table with ties, NULLs, a repeated row and two years,
and the answers worked out for it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteolake.operators import readings
from meteolake.streaming import daily

LANDED = dt.datetime(2024, 3, 2, 12, 0)
# Row number, time, temp, temp_max, temp_min, city.
EDGE = [
    (1, dt.datetime(2023, 3, 1, 6), 10.0, 12.0, 8.0, "Alder"),
    (2, dt.datetime(2023, 3, 1, 6), 10.0, 12.0, 8.0, "Alder"),
    (3, dt.datetime(2023, 3, 1, 18), 11.0, 12.0, 9.0, "Alder"),
    (4, dt.datetime(2024, 3, 1, 6), 14.0, 15.0, 13.0, "Alder"),
    (5, dt.datetime(2023, 3, 1, 7), -2.0, 12.0, -5.0, "Birch"),
    (6, dt.datetime(2023, 3, 1, 8), 1.0, 3.0, -5.0, "Cedar"),
    (7, dt.datetime(2023, 3, 1, 9), None, None, None, "Dogwood"),
    (8, dt.datetime(2023, 4, 1, 0), 20.0, 21.0, 19.0, "Birch"),
]
BY_ROW = {r[0]: r for r in EDGE}


@pytest.fixture(scope="module")
def obs(spark):
    rows = [(t, a, b, c, None, None, city, "city", LANDED) for _, t, a, b, c, city in EDGE]
    return spark.createDataFrame(rows, "timestamp timestamp, temp float, temp_max float, temp_min float, "
                                       "latitude float, longitude float, city string, mode string, "
                                       "landed_at timestamp")


def _reading(n):
    _, t, a, b, c, city = BY_ROW[n]
    return (city, t, a, b, c)


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_distinct_readings(obs):
    assert readings.distinct_readings(obs).count() == 7


def test_incremental_daily_summary_closes_only_old_days(obs):
    days = sorted(r.day for r in daily.incremental_daily_summary(obs).collect())
    assert days == [dt.date(2023, 3, 1), dt.date(2023, 4, 1)]
