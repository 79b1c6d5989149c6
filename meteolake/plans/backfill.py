"""Runs lookups and landing for a span of past days, as often as needed.

Every run writes to a folder of its own: the raw replies, those that can't be
read, and the readings as JSON Lines by lookup mode and day. Its last step puts
a row into the table of finished runs. A day's landed readings are those of the
last finished run that covers the day, so a repeated run replaces the days that
it covers, a failed one changes nothing, and no file is ever removed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.columns import utc_date
from meteolake.operators.lookup import acquire_observations, unreadable_replies
from meteolake.schemas import LANDING_TIMESTAMP_FORMAT, OBSERVATION_DDL, OBSERVATION_FIELDS
from meteolake.session import use_utc

# Sends requests and returns the reply log, or finds their replies in a recorded one.
LookUp = Callable[[DataFrame], DataFrame]

# Tasks that may share the readings of one day and lookup mode.
WRITERS_PER_DAY = 8

_RUNS_SCHEMA = "run string, finished_at long, first_day date, last_day date"


def recorded(replies: DataFrame) -> LookUp:
    """Answers requests from a recorded reply log."""
    return lambda requests: replies.join(requests.select("request_id"), "request_id", "left_semi")


def backfill_lookups(requests: DataFrame, look_up: LookUp, root: str, first_day: dt.date, last_day: dt.date) -> None:
    """Look up and land the requests made from ``first_day`` to ``last_day`` (UTC dates, both included).

    ``look_up`` is :func:`recorded`, or for the live service
    ``lambda requests: fetch_replies(requests, url, key_provider)``, which keeps
    the key out of all columns and errors. Any failed step raises.
    """
    if last_day < first_day:
        raise ValueError("last_day is before first_day")
    spark = use_utc(requests.sparkSession)
    run, root = uuid.uuid4().hex, root.rstrip("/")
    day = utc_date("requested_at")
    asked = requests.where(day.between(F.lit(first_day), F.lit(last_day)))

    look_up(asked).write.parquet(f"{root}/raw_replies/run={run}")
    replies = spark.read.parquet(f"{root}/raw_replies/run={run}")
    unreadable_replies(asked, replies).write.parquet(f"{root}/unreadable_replies/run={run}")
    landed = acquire_observations(asked, replies).join(asked.select("request_id", day.alias("run_day")), "request_id")
    # Days in a row go to one task, so the files grow with the days rather than
    # with days times tasks. A number of tasks keeps Spark from joining them
    # into a few, as opening files takes longer than filling them.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod("request_id", F.lit(WRITERS_PER_DAY))
    (
        landed.repartitionByRange(tasks, "run_day", "mode", share)
        .write.partitionBy("mode", "run_day")
        .option("timestampFormat", LANDING_TIMESTAMP_FORMAT).option("timeZone", "UTC")
        .json(f"{root}/landing/run={run}")
    )
    finished = spark.createDataFrame([(run, time.time_ns(), first_day, last_day)], _RUNS_SCHEMA)
    finished.write.mode("append").parquet(f"{root}/runs")


def read_backfilled(spark: SparkSession, root: str) -> DataFrame:
    """Landed readings of every day's last finished run: run_day, request_id, mode and the seven fields."""
    root = root.rstrip("/")
    runs = spark.read.schema(_RUNS_SCHEMA).parquet(f"{root}/runs")
    # One row per run and day at first, then one per day: bounded by the calendar.
    current = (
        runs.select(F.explode(F.sequence("first_day", "last_day")).alias("run_day"), "run", "finished_at")
        .groupBy("run_day").agg(F.max_by("run", F.struct("finished_at", "run")).alias("run"))
    )
    schema = f"request_id BIGINT, {OBSERVATION_DDL}, run STRING, mode STRING, run_day DATE"
    try:
        landed = (
            spark.read.schema(schema).option("timestampFormat", LANDING_TIMESTAMP_FORMAT).option("timeZone", "UTC")
            .json(f"{root}/landing")
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        landed = spark.createDataFrame([], schema)
    return landed.join(current, ["run_day", "run"]).select("run_day", "request_id", "mode", *OBSERVATION_FIELDS)


def main(argv: list[str] | None = None) -> int:
    """Command line: backfills days from the recorded replies of a lake folder."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--lake", required=True, help="folder with lookup_requests and api_responses")
    parser.add_argument("--out", required=True)
    parser.add_argument("--first-day", required=True, type=dt.date.fromisoformat)
    parser.add_argument("--last-day", required=True, type=dt.date.fromisoformat)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("backfill-lookups").getOrCreate()
    try:
        requests = spark.read.parquet(f"{args.lake}/lookup_requests.parquet")
        replies = spark.read.parquet(f"{args.lake}/api_responses.parquet")
        backfill_lookups(requests, recorded(replies), args.out, args.first_day, args.last_day)
        return 0
    except Exception as error:
        print(f"backfill failed: {type(error).__name__}: {error}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
