"""Daily incremental runs: the Structured Streaming job equals the replay.

The readings below are made up; each landing day is one file and one run.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, lake, rows_of_duck, rows_of_spark
from meteolake.streaming import daily

SCHEMA = ("timestamp timestamp, temp float, temp_max float, temp_min float, latitude float, "
          "longitude float, city string, mode string, landed_at timestamp")


def T(day, hour=0, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


def _rows():
    rows = []
    # Run on 3 March: readings of 1 to 3 March, one repeated.
    for d in (1, 2, 3):
        for h in (6, 12):
            rows.append((T(d, h), float(d + h), float(d + h + 1), float(d + h - 1), 1.0, 2.0, f"c{h}", "city", T(3, 23)))
    rows.append(rows[0])
    # Run on 5 March: a late reading of 1 March, new ones of 4 and 5 March, a NaN.
    rows.append((T(1, 9), 5.0, 6.0, 4.0, 1.0, 2.0, "late", "city", T(5, 22)))
    rows.append((T(4, 10), float("nan"), 9.0, 3.0, 1.0, 2.0, "c4", "location", T(5, 22)))
    rows.append((T(5, 1), 7.0, 8.0, 6.0, 1.0, 2.0, None, "city", T(5, 22)))
    # Run on 6 March: a repeat of a 4 March reading, a NULL time, and 6 March.
    rows.append((T(4, 10), float("nan"), 9.0, 3.0, 1.0, 2.0, "c4", "city", T(6, 8)))
    rows.append((None, 1.0, 1.0, 1.0, 1.0, 2.0, "x", "city", T(6, 8)))
    rows.append((T(6, 7), -3.0, -2.0, -4.0, 1.0, 2.0, "c6", "city", T(6, 8)))
    # Run on 8 March: pushes the watermark to 7 March 12:00.
    rows.append((T(8, 12), 0.0, 1.0, -1.0, 1.0, 2.0, "c8", "city", T(8, 13)))
    rows.append((T(6, 8), 2.0, 3.0, 1.0, 1.0, 2.0, "c6b", "city", T(8, 13)))
    return rows


def test_replay_watermarks_and_late_rows(spark):
    obs = spark.createDataFrame(_rows(), SCHEMA)
    late = daily.late_rows(obs).collect()
    # Watermark before the 5 March run: 3 March 12:00 minus one day.
    assert [(r.city, r.watermark) for r in late] == [("late", T(2, 12))]
    kept = daily.replay_daily_runs(obs).where(~F.col("late")).count()
    assert kept + len(late) == obs.where(F.col("timestamp").isNotNull()).count()
    distinct = daily.kept_distinct_readings(obs)
    # Six from the first run, two from the second, one from the third, two from the last.
    assert distinct.count() == 6 + 2 + 1 + 2
    c4 = distinct.where(F.col("location") == "c4").collect()
    assert len(c4) == 1 and c4[0].landed_at == T(5, 22) and c4[0].temperature is None
    days = sorted(r.day for r in daily.incremental_daily_summary(obs).collect())
    # Final watermark is 7 March 12:00, so days up to 6 March are closed.
    assert days == [dt.date(2024, 3, d) for d in (1, 2, 3, 4, 5, 6)]


def test_stream_equals_replay_across_restart(spark, scratch):
    rows = _rows()
    obs = spark.createDataFrame(rows, SCHEMA)
    work = tempfile.mkdtemp(dir=scratch, prefix="daily-")
    staged = os.path.join(work, "staged")
    runs = sorted({r[8].date() for r in rows})
    files = []
    for i, day in enumerate(runs):
        part = spark.createDataFrame([r for r in rows if r[8].date() == day], SCHEMA)
        folder = os.path.join(staged, f"run{i}")
        part.coalesce(1).write.parquet(folder)
        name = [n for n in os.listdir(folder) if n.endswith(".parquet")][0]
        stamp = dt.datetime.combine(day, dt.time()).timestamp()
        os.utime(os.path.join(folder, name), (stamp, stamp))
        files.append(os.path.join(folder, name))
    source = os.path.join(work, "source")
    os.makedirs(source)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    dout, dckpt = os.path.join(work, "distinct"), os.path.join(work, "dckpt")
    lout, lruns, lckpt = (os.path.join(work, n) for n in ("late", "runs", "lckpt"))
    for batch in (files[:2], files[2:]):
        for path in batch:
            shutil.copy2(path, os.path.join(source, os.path.basename(os.path.dirname(path)) + ".parquet"))
        stream = daily.observation_stream(spark, source, obs.schema)
        daily.start_daily_summary_stream(stream, out, ckpt).awaitTermination()
        stream = daily.observation_stream(spark, source, obs.schema)
        daily.start_distinct_readings_stream(stream, dout, dckpt).awaitTermination()
        stream = daily.observation_stream(spark, source, obs.schema)
        daily.start_late_rows_stream(stream, lout, lruns, lckpt).awaitTermination()
    got = spark.read.parquet(out)
    expected = daily.incremental_daily_summary(obs)
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))
    got_distinct = spark.read.parquet(dout).drop("landed_at")
    assert_same_rows(rows_of_spark(got_distinct),
                     rows_of_spark(daily.kept_distinct_readings(obs).drop("landed_at")))
    got_late = spark.read.parquet(lout).drop("batch_id")
    assert_same_rows(rows_of_spark(got_late), rows_of_spark(daily.late_rows(obs)))


def test_daily_runs_job_equals_replay_for_any_batching(spark, scratch):
    rows = _rows()
    obs = spark.createDataFrame(rows, SCHEMA)
    expected = {
        "days": rows_of_spark(daily.incremental_daily_summary(obs)),
        "distinct": rows_of_spark(daily.kept_distinct_readings(obs)),
        "late": rows_of_spark(daily.late_rows(obs)),
    }
    runs = sorted({r[8].date() for r in rows})
    for files_per_batch in (1, 3):
        work = tempfile.mkdtemp(dir=scratch, prefix="runs-")
        source = os.path.join(work, "source")
        os.makedirs(source)
        for i, day in enumerate(runs):
            part = spark.createDataFrame([r for r in rows if r[8].date() == day], SCHEMA)
            part.coalesce(1).write.parquet(os.path.join(work, f"staged{i}"))
        halves = (runs[:2], runs[2:])
        for half in halves:
            for day in half:
                i = runs.index(day)
                folder = os.path.join(work, f"staged{i}")
                name = [n for n in os.listdir(folder) if n.endswith(".parquet")][0]
                dst = os.path.join(source, f"run{i}.parquet")
                shutil.copy2(os.path.join(folder, name), dst)
                stamp = dt.datetime.combine(day, dt.time()).timestamp()
                os.utime(dst, (stamp, stamp))
            stream = daily.observation_stream(spark, source, obs.schema, files_per_batch)
            daily.start_daily_runs(stream, os.path.join(work, "out"), os.path.join(work, "ckpt")).awaitTermination()
        got = daily.read_daily_runs(spark, os.path.join(work, "out"))
        for name, rows_expected in expected.items():
            assert_same_rows(rows_of_spark(got[name]), rows_expected)


def test_replayed_batch_leaves_the_same_outputs(spark, scratch):
    rows = _rows()
    obs = spark.createDataFrame(rows, SCHEMA)
    runs = sorted({r[8].date() for r in rows})
    batches = [runs[:1], runs[1:3], runs[3:]]
    out = tempfile.mkdtemp(dir=scratch, prefix="replay-")
    for batch_id, days in enumerate(batches):
        part = spark.createDataFrame([r for r in rows if r[8].date() in days], SCHEMA)
        daily.daily_runs_batch(part, batch_id, out)
    # The last batch is delivered again, as after a failure before its commit.
    last = spark.createDataFrame([r for r in rows if r[8].date() in batches[-1]], SCHEMA)
    daily.daily_runs_batch(last, len(batches) - 1, out)
    got = daily.read_daily_runs(spark, out)
    assert_same_rows(rows_of_spark(got["days"]), rows_of_spark(daily.incremental_daily_summary(obs)))
    assert_same_rows(rows_of_spark(got["distinct"]), rows_of_spark(daily.kept_distinct_readings(obs)))
    assert_same_rows(rows_of_spark(got["late"]), rows_of_spark(daily.late_rows(obs)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("op,sql", [
    (daily.late_rows, daily.LATE_ROWS_SQL),
    (daily.kept_distinct_readings, daily.KEPT_DISTINCT_READINGS_SQL),
    (daily.incremental_daily_summary, daily.INCREMENTAL_DAILY_SUMMARY_SQL),
], ids=["late", "distinct", "days"])
def test_daily_runs_match_sql(spark, scale, op, sql):
    folder = lake(scale)
    obs = spark.read.parquet(f"{folder}/observations.parquet")
    assert_same_rows(rows_of_spark(op(obs)), rows_of_duck(duck(folder), sql))
