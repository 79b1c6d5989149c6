"""Repeatable backfills, schemas given as text, and archive arrays with odd elements."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import lake
from meteolake.operators.lookup import acquire_observations
from meteolake.plans import backfill
from meteolake.sources.weather_service import fetch_replies

DAY = dt.date


def test_backfill_from_a_live_service_keeps_the_key_out(spark, tmp_path):
    # The service and its key are made up for the test.
    def transport():
        return lambda url, timeout: (200, json.dumps({"dt": 1_600_000_000, "name": "Aa", "main": {"temp": 4.5}, "echo": url}))

    requests = spark.createDataFrame(
        [(1, "city", "Aa", None, None, dt.datetime(2024, 1, 2, 3))],
        "request_id long, mode string, city string, latitude double, longitude double, requested_at timestamp",
    )
    look_up = lambda asked: fetch_replies(asked, "http://service.invalid", lambda: "made-up-key", transport, backoff=0)
    backfill.backfill_lookups(requests, look_up, str(tmp_path), DAY(2024, 1, 2), DAY(2024, 1, 2))
    row = backfill.read_backfilled(spark, str(tmp_path)).first()
    assert (row.run_day, row.temp, row.city) == (DAY(2024, 1, 2), 4.5, "Aa")
    assert "made-up-key" not in str(spark.read.parquet(f"{tmp_path}/raw_replies").collect())


def _write(path, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)


def test_backfill_writes_few_files_per_day(spark, tmp_path):
    days = 40
    requests = spark.range(days * 20).select(
        F.col("id").alias("request_id"), F.lit("city").alias("mode"), F.lit("Aa").alias("city"),
        F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") % days * 86_400).alias("requested_at"),
    )
    # The replies are made up for the test.
    body = json.dumps({"dt": 1_700_000_000, "name": "Aa", "main": {"temp": 4.5}})
    replies = requests.select(
        "request_id", F.lit(1).alias("attempt"), F.lit(200).alias("status"), F.lit(body).alias("body"),
        F.lit(None).cast("string").alias("error"), F.col("requested_at").alias("received_at"),
    )
    # As with much data, where Spark has no small partitions to join.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        backfill.backfill_lookups(requests, backfill.recorded(replies), str(tmp_path), DAY(2023, 1, 1), DAY(2024, 12, 31))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert backfill.read_backfilled(spark, str(tmp_path)).count() == days * 20
    assert len(list((tmp_path / "landing").rglob("*.json"))) <= days + int(spark.conf.get("spark.sql.shuffle.partitions"))
