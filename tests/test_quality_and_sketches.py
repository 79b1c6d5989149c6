"""Quality checks, sketches and site grouping against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata

import pytest

from conftest import assert_same_rows, duck, lake, rows_of_duck, rows_of_spark
from meteolake.operators import formatting, quality, sites, sketches
from meteolake.plans import lake_reports as jobs


@pytest.fixture(scope="module")
def odd_rows(spark):
    return spark.read.parquet(f"{lake('odd')}/observations.parquet").collect()


def _bad(x):
    return x is None or math.isnan(x)


def test_validate_observations_brute_force(spark, odd_rows):
    def issues(r):
        out = []
        lat, lon = r.latitude, r.longitude
        if lat is None or lon is None or not (-90 <= lat <= 90) or not (-180 <= lon <= 180):
            out.append("bad_coordinates")
        if any(not _bad(v) and (v < -95 or v > 65) for v in (r.temp, r.temp_max, r.temp_min)):
            out.append("implausible")
        if not _bad(r.temp_min) and not _bad(r.temp_max) and r.temp_min > r.temp_max:
            out.append("min_above_max")
        if r.city is None or r.city.strip(" \t\n\r\f\v") == "":
            out.append("no_city")
        if _bad(r.temp):
            out.append("no_temperature")
        if r.timestamp is None:
            out.append("no_timestamp")
        return out

    expected = [tuple(r) + (tuple(issues(r)),) for r in odd_rows if issues(r)]
    actual = rows_of_spark(jobs.run_validate_observations(spark, lake("odd")))
    assert_same_rows(actual, [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in e)
                              for e in expected])


def test_write_validated_splits_rows(spark, scratch):
    obs = spark.read.parquet(f"{lake('sf0.001')}/observations.parquet")
    clean, bad = f"{scratch}/clean", f"{scratch}/quarantine"
    quality.write_validated(obs, clean, bad)
    n_clean = spark.read.parquet(clean).count()
    n_bad = spark.read.parquet(bad).count()
    assert n_clean + n_bad == obs.count()
    assert n_bad == quality.validate_observations(obs).count()


def test_city_name_variants_brute_force(spark, odd_rows):
    groups: dict[str, set] = {}
    counts: dict[str, int] = {}
    for r in odd_rows:
        if r.city is None:
            continue
        norm = unicodedata.normalize("NFC", r.city).strip().lower()
        groups.setdefault(norm, set()).add(r.city)
        counts[norm] = counts.get(norm, 0) + 1
    expected = [(n, tuple(sorted(v)), counts[n]) for n, v in groups.items() if len(v) >= 2]
    actual = rows_of_spark(jobs.run_city_name_variants(spark, lake("odd")))
    assert expected, "the odd table has name variants"
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("job,sql", [
    (jobs.run_same_name_distinct_sites, quality.SAME_NAME_DISTINCT_SITES_SQL),
    (jobs.run_late_arrivals, quality.LATE_ARRIVALS_SQL),
])
def test_quality_oracles(spark, job, sql):
    folder = lake("odd")
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))


def test_approx_distinct_locations_within_bounds(spark):
    folder = lake("sf0.01")
    exact = dict(rows_of_duck(duck(folder), """
        SELECT CAST(timezone('UTC', "timestamp") AS DATE), count(DISTINCT city)
        FROM observations WHERE "timestamp" IS NOT NULL GROUP BY 1"""))
    est = dict(rows_of_spark(jobs.run_approx_distinct_locations_per_day(spark, folder)))
    assert set(est) == {d.date() if isinstance(d, dt.datetime) else d for d in exact}
    for day, n in exact.items():
        day = day.date() if isinstance(day, dt.datetime) else day
        if n < 10:
            assert est[day] == n
        else:
            assert abs(est[day] - n) <= 0.15 * n


def test_approx_percentiles_rank_tolerance(spark):
    folder = lake("odd")
    groups = {}
    for loc, ym, t in rows_of_duck(duck(folder), """
        SELECT city, strftime(timezone('UTC', "timestamp"), '%Y-%m'), temp FROM observations
        WHERE "timestamp" IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)"""):
        groups.setdefault((loc, ym), []).append(t)
    actual = rows_of_spark(jobs.run_approx_temperature_percentiles(spark, folder))
    assert len(actual) == len(groups)
    for loc, ym, n, p50, p95 in actual:
        values = sorted(groups[(loc, ym)])
        assert n == len(values)
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, p50), (0.95, p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, rel_tol=1e-6)]
            assert any(abs(r - target) <= tol for r in ranks), (loc, ym, q, v)


def _brute_sites(points):
    """All-pairs union-find, for checking the sweep on small inputs."""
    parent = list(range(len(points)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, (la, lo) in enumerate(points):
        for j, (lb, lob) in enumerate(points):
            if abs(la - lb) <= 1.0 + 1e-9 and abs(lo - lob) <= 1.0 + 1e-9:
                parent[find(i)] = find(j)
    comps = {}
    for i, p in enumerate(points):
        comps.setdefault(find(i), []).append(p)
    return {p: min(c) for c in comps.values() for p in c}


def test_split_same_named_cities_small(spark):
    # Made-up points: a chain linked pairwise, a far point, and a diagonal near-miss.
    pts = [("A", 10.0, 10.0), ("A", 10.5, 10.9), ("A", 11.4, 11.8), ("A", 30.0, 30.0),
           ("B", 0.0, 0.0), ("B", 1.5, 0.5), ("B", 0.9, 0.95), ("C", -5.0, 2.0),
           # Diagonal neighbours: linked, then just too far apart in latitude.
           ("D", 0.2, 0.2), ("D", 1.1, 1.15), ("E", 0.2, 0.2), ("E", 1.3, 1.1),
           # Anti-diagonal neighbours, and a chain through three cells.
           ("F", 0.5, 1.2), ("F", 1.4, 0.9), ("G", 0.5, 0.5), ("G", 1.25, 1.25), ("G", 2.0, 2.2),
           ("G", -0.4, 1.3), ("G", 5.0, 5.0), ("G", 5.5, 5.5)]
    rows = [(dt.datetime(2024, 1, 1), 1.0, 2.0, 0.0, la, lo, c, "city", dt.datetime(2024, 1, 1))
            for c, la, lo in pts] + [(None, 1.0, 2.0, 0.0, 10.0, 10.0, "A", "city", dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "timestamp timestamp, temp float, temp_max float, temp_min float, "
                                     "latitude float, longitude float, city string, mode string, landed_at timestamp")
    actual = rows_of_spark(sites.split_same_named_cities(df))
    expected = []
    for city in "ABCDEFG":
        points = sorted({(la, lo) for c, la, lo in pts if c == city})
        labels = _brute_sites(points)
        for p in points:
            n = sum(1 for r in rows if r[6] == city and (r[4], r[5]) == p)
            expected.append((city, p[0], p[1], labels[p][0], labels[p][1], n))
    assert_same_rows(actual, expected)


def test_split_same_named_cities_lake(spark):
    actual = rows_of_spark(jobs.run_split_same_named_cities(spark, lake("odd")))
    by_city = {}
    for city, la, lo, sla, slo, n in actual:
        by_city.setdefault(city, {})[(la, lo)] = (sla, slo)
    for city, labels in by_city.items():
        assert labels == _brute_sites(sorted(labels)), city


def test_format_report_made_up_rows(spark):
    rows = [(dt.datetime(2024, 3, 1, 6, 0, 5), 0.125, -0.0, float("nan"), 51.31275, -7.5, "Alder"),
            (None, None, -2.5, 10.0, None, 0.0, None)]
    df = spark.createDataFrame(rows, "timestamp timestamp, temp float, temp_max float, temp_min float, "
                                     "latitude float, longitude float, city string")
    got = [r.report for r in formatting.format_report(df).collect()]
    # 51.31275 is stored as the float 51.3127518..., which rounds up.
    assert got[0] == ("Timestamp : 2024-03-01 06:00:05\nTemperature : 0.13 degree celcius\n"
                      "Temperature MAX : 0.00 degree celcius\nTemperature MIN : n/a degree celcius\n"
                      "Latitude : 51.3128\nLongitude : -7.5000\nCity : Alder")
    assert got[1] == ("Timestamp : n/a\nTemperature : n/a degree celcius\n"
                      "Temperature MAX : -2.50 degree celcius\nTemperature MIN : 10.00 degree celcius\n"
                      "Latitude : n/a\nLongitude : 0.0000\nCity : n/a")


def test_sketch_distinct_exact_for_small_days(spark):
    rows = [(dt.datetime(2024, 1, 1, h), f"c{h % 7}") for h in range(24)]
    df = spark.createDataFrame(rows, "timestamp timestamp, city string")
    assert sketches.approx_distinct_locations_per_day(df).collect()[0]["locations"] == 7


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validate_observations_matches_sql(spark, scale):
    folder = lake(scale)
    assert_same_rows(rows_of_spark(jobs.run_validate_observations(spark, folder)),
                     rows_of_duck(duck(folder), quality.VALIDATE_OBSERVATIONS_SQL))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_format_report_matches_sql(spark, scale):
    folder = lake(scale)
    assert_same_rows(rows_of_spark(jobs.run_format_report(spark, folder)),
                     rows_of_duck(duck(folder), formatting.FORMAT_REPORT_SQL))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_same_named_cities_matches_sql(spark, scale):
    folder = lake(scale)
    assert_same_rows(rows_of_spark(jobs.run_split_same_named_cities(spark, folder)),
                     rows_of_duck(duck(folder), sites.SPLIT_SAME_NAMED_CITIES_SQL))
