"""Sends failed lookups again and lands what they bring."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from meteolake.operators.follow_up import failed_lookups
from meteolake.plans.backfill import LookUp
from meteolake.plans.daily_job import run_acquisition
from meteolake.session import use_utc


def retry_failed_lookups(requests: DataFrame, replies: DataFrame, places: DataFrame, look_up: LookUp,
                         landing_root: str, work_dir: str) -> DataFrame:
    """Send :func:`failed_lookups` again, land their readings, and return the requests sent.

    ``look_up`` sends requests and returns one row per attempt, for the live
    service ``lambda requests: fetch_replies(requests, url, key_provider)``: a
    request that fails again is a row of that log, not an error, and the key is
    in no column. The requests sent, the raw replies and the unreadable ones stay
    in a folder of this run under ``work_dir``. Append the raw replies to the reply
    log, or else the next run sends the same requests once more.
    """
    spark = use_utc(requests.sparkSession)
    run = f"{work_dir.rstrip('/')}/run={uuid.uuid4().hex}"
    failed_lookups(requests, replies, places).write.parquet(f"{run}/requests")
    again = spark.read.parquet(f"{run}/requests")
    run_acquisition(spark, again, look_up(again), landing_root, run)
    return again
