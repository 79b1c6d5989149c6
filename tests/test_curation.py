"""The clean readings table and its reports against plain Python versions."""

from __future__ import annotations

import datetime as dt
import math
import re
import unicodedata
from collections import defaultdict
from itertools import groupby
from statistics import mean

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, lake, rows_of_spark
from meteolake.functions.columns import utc_date
from meteolake.plans import lake_reports

DAY = dt.timedelta(days=1)


def rows_of(folder: str, table: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    result = con.execute(f"SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    names = [d[0] for d in result.description]
    utc = lambda v: v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v
    return [dict(zip(names, map(utc, row))) for row in result.fetchall()]


def plain_curated(folder: str) -> list[tuple]:
    """Place_id, city, timestamp, three temperatures and first landing time."""
    norm = lambda s: unicodedata.normalize("NFC", s).strip().lower()
    by_name = defaultdict(list)
    for p in rows_of(folder, "places"):
        by_name[norm(p["city"])].append(p)
    null = lambda x: None if x is None or math.isnan(x) else x
    found = {}
    for r in rows_of(folder, "observations"):
        t, hi, lo = (null(r[c]) for c in ("temp", "temp_max", "temp_min"))
        lat, lon = r["latitude"], r["longitude"]
        bad = (
            lat is None or lon is None or not (-90 <= lat <= 90 and -180 <= lon <= 180)
            or any(x is not None and not -95 <= x <= 65 for x in (t, hi, lo))
            or (lo is not None and hi is not None and lo > hi) or t is None or r["timestamp"] is None
            or r["city"] is None or re.fullmatch(r"\s*", r["city"])
        )
        near = [] if bad else [(max(abs(lat - p["latitude"]), abs(lon - p["longitude"])), p["place_id"], p["city"]) for p in by_name[norm(r["city"])]]
        if near:
            key = (*min(near)[1:], r["timestamp"], t, hi, lo)
            found[key] = min(found.get(key, r["landed_at"]), r["landed_at"])
    return [(*key, landed) for key, landed in found.items()]


def zone(places: list[dict]) -> dict[int, dt.timedelta]:
    """Offset of each place; the sign in an Etc zone's name is inverted."""
    return {p["place_id"]: dt.timedelta(hours=-int(p["tz"].removeprefix("Etc/GMT") or 0)) for p in places}


def runs(days: list[dt.date]) -> list[list[dt.date]]:
    numbered = groupby(enumerate(sorted(days)), key=lambda x: x[1] - x[0] * DAY)
    return [[day for _, day in run] for _, run in numbered]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request):
    return lake(request.param)


@pytest.fixture(scope="module")
def expected(folder):
    return plain_curated(folder)


def test_reading_gaps(spark, folder, expected):
    dates = defaultdict(set)
    for place, _, time, *_ in expected:
        dates[place].add(time.date())
    gaps = []
    for place, of in dates.items():
        missing = [min(of) + i * DAY for i in range((max(of) - min(of)).days) if min(of) + i * DAY not in of]
        gaps += [(place, run[0], run[-1], len(run)) for run in runs(missing) if len(run) >= 7]
    assert_same_rows(rows_of_spark(lake_reports.run_reading_gaps(spark, folder)), gaps)


def test_monthly_anomalies(spark, folder, expected):
    temps = defaultdict(list)
    for place, _, time, temp, *_ in expected:
        temps[place, f"{time:%Y-%m}"].append(temp)
    rows = []
    for (place, month), of in temps.items():
        years = [mean(v) for (p, m), v in temps.items() if p == place and m[-2:] == month[-2:]]
        normal = mean(years) if len(years) > 1 else None
        rows.append((place, month, len(of), mean(of), normal, None if normal is None else mean(of) - normal))
    assert_same_rows(rows_of_spark(lake_reports.run_monthly_anomalies(spark, folder)), rows)


def test_last_microsecond_belongs_to_its_day(spark):
    times = spark.sql("SELECT timestamp'2327-12-30 23:59:59.999999' AS t UNION ALL SELECT timestamp'1900-01-01 00:00:00'")
    assert [str(r[0]) for r in times.select(utc_date("t")).collect()] == ["2327-12-30", "1900-01-01"]
