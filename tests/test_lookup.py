"""Lookup operators against brute-force versions over the request and reply tables."""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, lake, rows_of_duck, rows_of_spark
from meteolake.functions.columns import plain_number
from meteolake.operators.lookup import is_json_object
from meteolake.operators import lookup
from meteolake.plans import lake_reports as jobs


@pytest.fixture(scope="module")
def tables(spark):
    folder = lake("odd")
    req = spark.read.parquet(f"{folder}/lookup_requests.parquet").collect()
    rep = spark.read.parquet(f"{folder}/api_responses.parquet").collect()
    places = spark.read.parquet(f"{folder}/places.parquet").collect()
    return req, rep, places


def _mode(m):
    return None if m is None else m.strip().lower()


def test_lookup_batch_matches_sql(spark):
    folder = lake("odd")
    assert_same_rows(rows_of_spark(jobs.run_lookup_batch(spark, folder)),
                     rows_of_duck(duck(folder), lookup.LOOKUP_BATCH_SQL))


def test_lookup_by_city_and_coordinates_partition_usable(spark, tables):
    req, _, _ = tables
    folder = lake("odd")
    by_city = jobs.run_lookup_by_city(spark, folder).collect()
    by_coord = jobs.run_lookup_by_coordinates(spark, folder).collect()
    assert len(by_city) == sum(1 for r in req if _mode(r.mode) == "city")
    assert len(by_coord) == sum(1 for r in req if _mode(r.mode) == "location")
    cities = {r.request_id: r.city for r in req}
    for r in by_city:
        assert r.city == (None if cities[r.request_id] is None else cities[r.request_id].strip())
    for r in by_coord:
        expected = None
        if r.status == 200:
            try:
                body = json.loads(r.body)
                if isinstance(body, dict) and isinstance(body.get("name"), str):
                    expected = body["name"]
            except (TypeError, ValueError):
                pass
        assert r.reply_city == expected, r.request_id


def _ok_replies(req, rep):
    usable = {r.request_id: _mode(r.mode) for r in req if _mode(r.mode) in ("city", "location")}
    best = {}
    for r in rep:
        if r.status == 200 and r.request_id in usable:
            if r.request_id not in best or r.attempt > best[r.request_id].attempt:
                best[r.request_id] = r
    return usable, best


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def test_acquire_and_quarantine_brute_force(spark, tables):
    req, rep, _ = tables
    usable, best = _ok_replies(req, rep)
    expected_obs, expected_bad = [], []
    for rid, r in best.items():
        try:
            body = json.loads(r.body)
        except (TypeError, ValueError):
            body = None
        if not isinstance(body, dict):
            expected_bad.append((rid, r.attempt, r.body))
            continue
        main = body.get("main") if isinstance(body.get("main"), dict) else {}
        coord = body.get("coord") if isinstance(body.get("coord"), dict) else {}
        d = _num(body.get("dt"))
        ts = None if d is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=d)
        name = body.get("name") if isinstance(body.get("name"), str) else None
        expected_obs.append((rid, usable[rid], ts, _num(main.get("temp")), _num(main.get("temp_max")),
                             _num(main.get("temp_min")), _num(coord.get("lat")), _num(coord.get("lon")), name))
    folder = lake("odd")
    assert_same_rows(rows_of_spark(jobs.run_acquire_observations(spark, folder)), expected_obs)
    assert_same_rows(rows_of_spark(jobs.run_quarantine_bad_replies(spark, folder)), expected_bad)


def test_epoch_to_local_time_shifts_with_zone(spark):
    folder = lake("odd")
    utc = {(r.request_id, r.attempt): r for r in jobs.run_epoch_to_local_time(spark, folder).collect()}
    east = {(r.request_id, r.attempt): r
            for r in jobs.run_epoch_to_local_time(spark, folder, "Etc/GMT-5").collect()}
    assert utc.keys() == east.keys() and utc
    fmt = "%Y-%m-%d %H:%M:%S"
    for key, r in utc.items():
        if r.dt is None:
            assert r.local_time is None and east[key].local_time is None
            continue
        expected = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=r.dt)
        assert r.local_time == expected.strftime(fmt)
        assert east[key].local_time == (expected + dt.timedelta(hours=5)).strftime(fmt)


def test_build_request_urls_brute_force(spark, tables):
    req, _, _ = tables
    expected = []
    for r in req:
        m = _mode(r.mode)
        if m == "city":
            q = None if r.city is None else (
                "q=" + urllib.parse.quote_plus(r.city.strip(), safe="*") + "&units=metric")
        elif m == "location":
            q = None if r.latitude is None or r.longitude is None else (
                f"lat={r.latitude!r}&lon={r.longitude!r}&units=metric")
        else:
            continue
        expected.append((r.request_id, m, q))
    assert_same_rows(rows_of_spark(jobs.run_build_request_urls(spark, lake("odd"))), expected)


def test_validate_requests_brute_force(spark, tables):
    req, _, places = tables
    known = {p.city for p in places}
    expected = []
    for r in req:
        m = _mode(r.mode)
        issues = []
        lat, lon = r.latitude, r.longitude
        if m == "location" and ((lat is not None and not -90 <= lat <= 90)
                                or (lon is not None and not -180 <= lon <= 180)):
            issues.append("bad_coordinates")
        if m == "city" and (r.city is None or r.city.strip() == ""):
            issues.append("no_city")
        if m == "location" and (lat is None or lon is None):
            issues.append("no_coordinates")
        if m == "city" and (r.city is None or r.city.strip() not in known):
            issues.append("unknown_city")
        if m not in ("city", "location"):
            issues.append("unknown_mode")
        if issues:
            expected.append((r.request_id, tuple(issues)))
    assert_same_rows(rows_of_spark(jobs.run_validate_requests(spark, lake("odd"))), expected)


def test_requests_from_places(spark, tables):
    _, _, places = tables
    city = jobs.run_requests_from_places(spark, lake("odd"), "city").collect()
    loc = jobs.run_requests_from_places(spark, lake("odd"), "location").collect()
    assert sorted(r.city for r in city) == sorted({p.city for p in places})
    assert len({r.request_id for r in city}) == len(city)
    assert sorted((r.latitude, r.longitude) for r in loc) == sorted((p.latitude, p.longitude) for p in places)
    assert len({r.request_id for r in loc}) == len(loc)


def test_absurd_epoch_gives_null_not_failure(spark):
    # Made-up replies: one with an impossible reading time.
    requests = spark.createDataFrame([(1, "city", "A", None, None), (2, "city", "B", None, None)],
                                     "request_id bigint, mode string, city string, latitude double, longitude double")
    replies = spark.createDataFrame(
        [(1, 1, 200, '{"dt": 1e30, "name": "A"}', None), (2, 1, 200, '{"dt": 1700000000, "name": "B"}', None)],
        "request_id bigint, attempt int, status int, body string, error string")
    got = {r.request_id: r.timestamp for r in lookup.acquire_observations(requests, replies).collect()}
    assert got[1] is None and got[2] is not None
    local = {r.request_id: r.local_time for r in lookup.epoch_to_local_time(replies).collect()}
    assert local[1] is None and local[2] == "2023-11-14 22:13:20"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lookup_by_city_matches_sql(spark, scale):
    folder = lake(scale)
    assert_same_rows(rows_of_spark(jobs.run_lookup_by_city(spark, folder)),
                     rows_of_duck(duck(folder), lookup.LOOKUP_BY_CITY_SQL))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.run_lookup_by_coordinates, lookup.LOOKUP_BY_COORDINATES_SQL),
    (jobs.run_epoch_to_local_time, lookup.EPOCH_TO_LOCAL_TIME_SQL),
], ids=["by_coordinates", "epoch"])
def test_reply_reading_matches_sql(spark, scale, job, sql):
    folder = lake(scale)
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.run_acquire_observations, lookup.ACQUIRE_OBSERVATIONS_SQL),
    (jobs.run_quarantine_bad_replies, lookup.QUARANTINE_BAD_REPLIES_SQL),
], ids=["acquire", "quarantine"])
def test_acquisition_matches_sql(spark, scale, job, sql):
    folder = lake(scale)
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_build_request_urls_matches_sql(spark, scale):
    folder = lake(scale)
    assert_same_rows(rows_of_spark(jobs.run_build_request_urls(spark, folder)),
                     rows_of_duck(duck(folder), lookup.BUILD_REQUEST_URLS_SQL))


@pytest.mark.parametrize(
    "body, whole",
    [('{"a": 1}', True), (" {} ", True), ("{'a': 1}", False), ('{"a": 1} x', False), ('{"a": 1}, {}', False), ("[1]", False), ("", False)],
)
def test_only_one_whole_json_object_counts_as_a_reply(spark, body, whole):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(is_json_object(df["body"])).first()[0] is whole


def test_numbers_keep_all_digits_in_plain_text(spark):
    values = [1e20, -1.25e-7, 1234567890.1, 12.0, -7.5, 1e-20]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    texts = [r[0] for r in df.select(plain_number("x")).collect()]
    assert [float(t) for t in texts] == values and not any("E" in t for t in texts)


def test_body_that_repeats_a_key_is_unreadable(spark):
    # Made-up replies.
    bodies = ['{"dt": 1, "name": "A"}', '{"dt": 1, "dt": 2, "name": "A"}', '{"dt": 1} {}', "[1]"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in df.select(lookup.is_json_object(F.col("body"))).collect()] == [True, False, False, False]
