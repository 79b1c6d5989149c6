"""Bad readings and failed lookups, guarded loads, daily series, temperature map, forecasts."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, lake, rows_of_duck, rows_of_spark
from meteolake.operators import daily_loads, follow_up, forecast, temperature_map
from meteolake.plans import lake_reports, retries
from meteolake.sources import tables
from meteolake.sources.weather_service import fetch_replies

DAY = dt.timedelta(days=1)
REQUESTS = "request_id long, mode string, city string, latitude double, longitude double, requested_at timestamp"
REPLIES = "request_id long, attempt int, status int, body string, error string, received_at timestamp"
CURATED = "place_id long, city string, timestamp timestamp, temp float, temp_max float, temp_min float, landed_at timestamp"
PLACES = "place_id long, city string, latitude double, longitude double"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_reports_equal_their_statements(spark, scale):
    con, folder = duck(lake(scale)), lake(scale)
    failed = follow_up.failed_lookups(*[read(spark, folder) for read in (tables.lookup_requests, tables.api_responses, tables.places)])
    for actual, sql in (
        (lake_reports.run_trace_bad_readings(spark, folder), follow_up.TRACE_BAD_READINGS_SQL),
        (failed, follow_up.FAILED_LOOKUPS_SQL),
        (lake_reports.run_guard_daily_load(spark, folder), daily_loads.GUARD_DAILY_LOAD_SQL),
    ):
        expected = rows_of_duck(con, sql)
        assert expected
        assert_same_rows(rows_of_spark(actual), expected)


def test_failed_lookups_are_sent_again_once(spark, tmp_path):
    # Requests, replies, service and key are made up for the test.
    at = dt.datetime(2024, 1, 2, 3)
    requests = spark.createDataFrame(
        [(1, "city", "Aa", None, None, at), (2, " City", " Aa ", None, None, at), (3, "location", None, 1.0, 2.0, at),
         (4, "city", "Bb", None, None, at), (5, "city", "Nowhere", None, None, at), (6, "location", None, 3.0, 4.0, at)], REQUESTS)
    replies = spark.createDataFrame(
        [(1, 1, 503, "{}", None, at), (2, 1, 200, "{cut", None, at), (2, 1, 200, "{cut", None, at), (3, 1, None, None, "timeout", at),
         (4, 1, 429, "{}", None, at), (4, 2, 200, "{}", None, at), (6, 1, 429, "{}", None, at)], REPLIES)
    places = spark.createDataFrame([(1, "Aa", 1.0, 2.0), (2, "Bb", 3.0, 4.0)], PLACES)

    def transport():
        answer = json.dumps({"dt": 1_600_000_000, "name": "Aa", "main": {"temp": 4.5}})
        return lambda url, timeout: (500, "{}") if "lat=3" in url else (200, answer)

    look_up = lambda asked: fetch_replies(asked, "http://service.invalid", lambda: "made-up-key", transport, backoff=0)
    sent = retries.retry_failed_lookups(requests, replies, places, look_up, f"{tmp_path}/landing", f"{tmp_path}/work")
    assert {(r.request_id, r.city, r.reason) for r in sent.collect()} == {
        (2, "Aa", "unreadable_body"), (3, None, "transport_error"), (6, None, "rate_limit")}
    assert spark.read.json(f"{tmp_path}/landing/*/*").count() == 2
    log = spark.read.parquet(f"{tmp_path}/work/run=*/raw_replies").select(replies.columns)
    assert "made-up-key" not in str(log.collect())
    later = log.withColumn("attempt", F.col("attempt") + 10).union(replies)
    assert [(r.request_id, r.reason) for r in follow_up.failed_lookups(requests, later, places).collect()] == [(6, "server_error")]


def test_loads_are_filed_whole_and_once(spark, tmp_path):
    observations = tables.observations(spark, lake("sf0.001"))
    judged = daily_loads.guard_daily_load(observations, window=3).persist()
    first = judged.where("load_day < '2021-06-01'")
    for part in (first, judged, judged):
        daily_loads.file_loads(observations, part, f"{tmp_path}/reporting", f"{tmp_path}/held")
    for name, held in (("reporting", False), ("held", True)):
        expected = judged.where(F.col("held") == held).select("load_day", "readings")
        filed = spark.read.parquet(f"{tmp_path}/{name}").groupBy("load_day").count()
        assert expected.count()
        assert_same_rows(rows_of_spark(filed), rows_of_spark(expected))


def test_temperature_map_equals_a_search_of_the_whole_grid(spark):
    # Made-up places: on a grid point, twice in one spot, at the 180th meridian, near and at the poles.
    spots = [(1, 10.0, 20.0), (2, 10.3, 20.4), (3, 10.3, 20.4), (4, -17.2, 179.9), (5, -17.0, -180.0), (6, 88.7, 31.5), (7, -90.0, 0.0), (8, 52.5, -0.3)]
    places = spark.createDataFrame([(i, "Aa", lat, lon) for i, lat, lon in spots], PLACES)
    at = dt.datetime(2023, 5, 6)
    readings = [(i, "Aa", at.replace(year=year), i + float(year - 2020), None, None, at) for i, _, _ in spots for year in (2021, 2023)]
    actual = rows_of_spark(temperature_map.normal_temperature_map(spark.createDataFrame(readings, CURATED), places))

    lat, lon = np.meshgrid(np.arange(-89, 90), np.arange(-180, 180), indexing="ij")
    vector = lambda a, b: np.stack([np.cos(np.radians(a)) * np.cos(np.radians(b)), np.cos(np.radians(a)) * np.sin(np.radians(b)), np.sin(np.radians(a))])
    grid, near = vector(lat, lon), defaultdict(list)
    for i, a, b in spots:
        there = vector(a, b)[:, None, None]
        away = 6371 * 2 * np.arcsin(np.minimum(np.sqrt(((grid - there) ** 2).sum(axis=0)) / 2, 1))
        for y, x in zip(*np.nonzero(away <= 500)):
            near[int(lat[y, x]), int(lon[y, x])].append((away[y, x], i + 2.0))
    expected = []
    for point, of in near.items():
        here = [v for d, v in of if d < 1e-6]
        value = mean(here) if here else sum(v / d**2 for d, v in of) / sum(1 / d**2 for d, _ in of)
        expected.append((*point, 5, len(of), float(value)))
    assert_same_rows(actual, expected)


def test_forecasts_follow_the_seasons(spark):
    places = tables.places(spark, lake("sf0.01"))
    curated = lake_reports.run_curate_readings(spark, lake("sf0.01"))
    start = dt.date(2024, 1, 1)
    model = forecast.train_curves(curated, places, start).persist()
    forecasts = forecast.forecast_temperatures(model, start, 366)
    error = forecast.forecast_error(forecasts, model, curated).first()
    assert error.readings > 1000 and error.error <= 0.6 * error.error_of_mean
    history = curated.where("timestamp < '2024-01-01'")
    assert forecasts.count() == 366 * history.select("place_id").distinct().count()
    assert all(math.isfinite(r[0]) for r in forecasts.select("forecast_temperature").collect())
    assert_same_rows(rows_of_spark(forecast.train_curves(history, places, start)), rows_of_spark(model))
