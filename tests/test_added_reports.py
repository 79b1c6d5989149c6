"""Hourly profile, stale locations and the lookup failure report."""

from __future__ import annotations

import collections

import pytest

from conftest import assert_same_rows, duck, lake, rows_of_duck, rows_of_spark
from meteolake.operators import lookup, quality
from meteolake.plans import lake_reports as jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stale_locations_matches_sql(spark, scale):
    folder = lake(scale)
    assert_same_rows(rows_of_spark(jobs.run_stale_locations(spark, folder)),
                     rows_of_duck(duck(folder), quality.STALE_LOCATIONS_SQL))


def test_stale_locations_finds_silent_names(spark):
    import datetime as dt

    places = spark.createDataFrame([("Alder",), ("Birch",), ("Cedar",)], "city string")
    obs = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1), "Alder"), (dt.datetime(2024, 3, 1), "Birch"), (None, "Cedar")],
        "timestamp timestamp, city string")
    got = {r.city: r.age_days for r in quality.stale_locations(places, obs, 30).collect()}
    assert got == {"Alder": 60, "Cedar": None}


def test_lookup_failure_report_brute_force(spark):
    folder = lake("odd")
    batch = {r.request_id: r for r in jobs.run_lookup_batch(spark, folder).collect()}
    requested = {r.request_id: r.requested_at.date()
                 for r in spark.read.parquet(f"{folder}/lookup_requests.parquet").collect()}
    counts = collections.defaultdict(lambda: [0, 0])
    for rid, r in batch.items():
        if r.error in ("unknown mode", "no reply"):
            outcome = r.error
        elif r.status is not None:
            outcome = f"status {r.status}"
        else:
            outcome = "error " + (r.error.split(":", 1)[0].strip() if r.error else "unknown")
        c = counts[(requested[rid], outcome)]
        c[0] += 1
        c[1] += r.attempts
    expected = [(d, o, n, a) for (d, o), (n, a) in counts.items()]
    assert_same_rows(rows_of_spark(jobs.run_lookup_failure_report(spark, folder)), expected)


def test_reply_latency_report_rank_tolerance(spark):
    import math

    folder = lake("odd")
    groups = {}
    for day, mode, secs in rows_of_duck(duck(folder), """
        WITH f AS (SELECT request_id, arg_max(received_at, attempt) AS received_at
                   FROM api_responses GROUP BY request_id)
        SELECT CAST(timezone('UTC', r.requested_at) AS DATE), lower(trim(r.mode, ' \t\n\r')),
               (epoch_us(f.received_at) - epoch_us(r.requested_at)) / 1000000.0
        FROM lookup_requests r JOIN f USING (request_id)
        WHERE lower(trim(r.mode, ' \t\n\r')) IN ('city', 'location')"""):
        groups.setdefault((day, mode), []).append(float(secs))
    actual = rows_of_spark(jobs.run_reply_latency_report(spark, folder))
    assert len(actual) == len(groups)
    for day, mode, n, p50, p95 in actual:
        values = sorted(groups[(day, mode)])
        assert n == len(values)
        for q, v in ((0.5, p50), (0.95, p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, rel_tol=1e-9, abs_tol=1e-6)]
            assert any(abs(r - target) <= max(1, 0.01 * n) for r in ranks), (day, mode, q, v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_coordinate_drift_matches_sql(spark, scale):
    folder = lake(scale)
    assert_same_rows(rows_of_spark(jobs.run_coordinate_drift_report(spark, folder)),
                     rows_of_duck(duck(folder), quality.COORDINATE_DRIFT_REPORT_SQL))


def test_site_readings_summary_adds_up(spark):
    from pyspark.sql import functions as F

    from meteolake.operators import sites

    folder = lake("odd")
    obs = spark.read.parquet(f"{folder}/observations.parquet")
    got = jobs.run_site_readings_summary(spark, folder)
    located = obs.where(F.col("city").isNotNull() & F.col("latitude").isNotNull()
                        & F.col("longitude").isNotNull())
    assert got.agg(F.sum("readings")).first()[0] == located.count()
    labels = sites.split_same_named_cities(obs)
    per_site = labels.groupBy("city", "site_latitude", "site_longitude").agg(F.sum("readings").alias("r"))
    assert_same_rows(rows_of_spark(got.select("city", "site_latitude", "site_longitude", "readings")),
                     rows_of_spark(per_site))
    temps = located.where(~F.isnan("temp")).groupBy("city").agg(F.max("temp").alias("hi"))
    merged = got.groupBy("city").agg(F.max("maximum_temperature").alias("hi"))
    assert_same_rows(rows_of_spark(merged.where(F.col("hi").isNotNull())), rows_of_spark(temps.where(F.col("hi").isNotNull())))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.run_city_name_variants, quality.CITY_NAME_VARIANTS_SQL),
    (jobs.run_validate_requests, lookup.VALIDATE_REQUESTS_SQL),
    (jobs.run_lookup_failure_report, lookup.LOOKUP_FAILURE_REPORT_SQL),
], ids=["variants", "validate_requests", "failure_report"])
def test_more_statements(spark, scale, job, sql):
    folder = lake(scale)
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_site_monthly_peak_matches_sql(spark, scale):
    from meteolake.operators import sites

    folder = lake(scale)
    assert_same_rows(rows_of_spark(jobs.run_site_monthly_peak(spark, folder)),
                     rows_of_duck(duck(folder), sites.SITE_MONTHLY_PEAK_SQL))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_site_readings_summary_matches_sql(spark, scale):
    from meteolake.operators import sites

    folder = lake(scale)
    assert_same_rows(rows_of_spark(jobs.run_site_readings_summary(spark, folder)),
                     rows_of_duck(duck(folder), sites.SITE_READINGS_SUMMARY_SQL))
