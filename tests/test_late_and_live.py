"""Answers from the lake, record alerts and restated summaries against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, lake, rows_of_spark
from meteolake.operators.lake_answers import answer_from_lake
from meteolake.operators.quality import with_issues
from meteolake.operators.readings import distinct_readings
from meteolake.sources import tables
from meteolake.streaming import alerts, daily


@pytest.fixture(scope="module")
def observations(spark):
    return tables.observations(spark, lake("sf0.001"))


@pytest.fixture(scope="module")
def valid(observations):
    """Valid readings as dictionaries, NaN as None."""
    rows = with_issues(observations).where(F.size("issues") == 0).collect()
    return [{k: None if v != v else v for k, v in r.asDict().items()} for r in rows]


@pytest.mark.parametrize("hours", [6, 2000])
def test_answers_equal_a_search_through_all_readings(spark, observations, valid, hours):
    requests = tables.lookup_requests(spark, lake("sf0.001"))
    by_city = defaultdict(list)
    for r in valid:
        by_city[r["city"]].append(r)
    low = lambda x: float("-inf") if x is None else x
    expected = []
    for q in requests.collect():
        if (q.mode or "").strip().lower() != "city":
            continue
        city, age = q.city and q.city.strip(), dt.timedelta(hours=hours)
        found = [r for r in by_city[city] if r["landed_at"] <= q.requested_at and dt.timedelta(0) <= q.requested_at - r["timestamp"] <= age]
        best = max(found, key=lambda r: (r["timestamp"], *map(low, (r["temp"], r["temp_max"], r["temp_min"]))), default=None)
        values = [best[c] for c in ("timestamp", "temp", "temp_max", "temp_min")] if best else [None] * 4
        expected.append((q.request_id, city, best is not None, *values))
    assert any(e[2] for e in expected)
    assert_same_rows(rows_of_spark(answer_from_lake(requests, observations, hours * 3600)), expected)


def test_alerts_are_the_same_however_the_stream_is_cut(spark, observations, valid, tmp_path):
    instants = defaultdict(dict)
    for r in valid:
        if r["temp_max"] is not None:
            of = instants[r["city"]]
            of[r["landed_at"]] = min(of.get(r["landed_at"], (1e9,)), (-r["temp_max"], r["timestamp"]))
    expected = []
    for city, of in instants.items():
        record = None
        for landed, (low, time) in sorted(of.items()):
            if record is not None and -low > record:
                expected.append((city, landed, time, -low, record))
            record = -low if record is None else max(record, -low)
    assert expected
    # Cuts fall within landing instants too.
    order = observations.orderBy("landed_at", "city", "temp").toPandas()
    for parts in (1, 7):
        source, out = f"{tmp_path}/{parts}", f"{tmp_path}/out{parts}"
        for i in range(parts):
            part = order.iloc[len(order) * i // parts : len(order) * (i + 1) // parts]
            spark.createDataFrame(part, observations.schema).coalesce(1).write.mode("append").parquet(source)
            stream = spark.readStream.schema(observations.schema).parquet(source)
            alerts.start_record_alerts(stream, out, f"{out}/checkpoint").awaitTermination()
        assert_same_rows(rows_of_spark(alerts.read_record_alerts(spark, out)), expected)


def test_an_instant_cut_in_two_gives_one_alert(spark, tmp_path):
    at = lambda hour: dt.datetime(2024, 5, 1, hour)
    row = lambda landed, high, time: (at(time), 1.0, high, 0.0, 1.0, 1.0, "A", "city", at(landed))
    schema = "timestamp timestamp, temp float, temp_max float, temp_min float, latitude float, longitude float, city string, mode string, landed_at timestamp"
    batches = [[row(1, 10.0, 0), row(2, 11.0, 1)], [row(2, 12.0, 1), row(2, 12.0, 0)], [row(3, 12.0, 2)]]
    for i, rows in enumerate(batches):
        alerts.record_alerts_batch(spark.createDataFrame(rows, schema), i, str(tmp_path))
    expected = [("A", at(2), at(0), 12.0, 10.0)]
    assert_same_rows(rows_of_spark(alerts.read_record_alerts(spark, str(tmp_path))), expected)


@pytest.mark.parametrize("parts", [2, 9])
def test_landing_days_may_be_cut_between_batches(spark, observations, tmp_path, parts):
    order = observations.orderBy("landed_at", "city", "temp").toPandas()
    for i in range(parts):
        part = order.iloc[len(order) * i // parts : len(order) * (i + 1) // parts]
        daily.daily_runs_batch(spark.createDataFrame(part, observations.schema), i, str(tmp_path))
    found = daily.read_daily_runs(spark, str(tmp_path))
    assert_same_rows(rows_of_spark(found["days"]), rows_of_spark(daily.incremental_daily_summary(observations)))
    assert_same_rows(rows_of_spark(found["distinct"].drop("landed_at")), rows_of_spark(daily.kept_distinct_readings(observations).drop("landed_at")))
    assert_same_rows(rows_of_spark(found["late"]), rows_of_spark(daily.late_rows(observations)))


def test_a_day_closed_by_half_a_landing_day_waits_for_the_rest(spark, observations, tmp_path):
    def row(time, temp, landed):
        return (time, temp, temp, temp, 1.0, 1.0, "A", "city", landed)

    day = lambda d, h=0: dt.datetime(2024, 5, d, h)
    first = [row(day(1, 5), 1.0, day(1, 6)), row(day(4), 2.0, day(4, 1))]
    # Both landed on the fourth; the second half still belongs to the first of May.
    second = [row(day(1, 9), 9.0, day(4, 2))]
    for i, rows in enumerate((first, second)):
        daily.daily_runs_batch(spark.createDataFrame(rows, observations.schema), i, str(tmp_path))
    days = rows_of_spark(daily.read_daily_runs(spark, str(tmp_path))["days"])
    assert [(r[0].day, r[1]) for r in days] == [(1, 5.0)]
