"""Keeps suspicious daily loads out of the reports.

A load is everything that landed on one UTC date. ``guard_daily_load`` judges
each by the loads before it; ``file_loads`` adds the good ones to the reporting
table and sets the others aside.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.columns import utc_date
from meteolake.operators.quality import observation_issues


def guard_daily_load(observations: DataFrame, window: int = 7, least_share: float = 0.5, bad_share: float = 0.1) -> DataFrame:
    """One row per load day: load_day, readings, bad_readings, usual_readings, held.

    ``usual_readings`` is the mean over the ``window`` load days before, NULL if
    there are fewer. A load is held if it has less than ``least_share`` of that,
    or if more than ``bad_share`` of its readings break a validation rule.
    Shares are compared as decimals, so that a load exactly at a limit passes.

    Readings are counted per day first; the window that has no partitions thus
    orders one row per calendar day.
    """
    days = observations.groupBy(utc_date("landed_at").alias("load_day")).agg(
        F.count("*").alias("readings"), F.count_if(F.size(observation_issues()) > 0).alias("bad_readings")
    )
    before = Window.orderBy("load_day").rowsBetween(-window, -1)
    full = F.count("*").over(before) == window
    total = F.when(full, F.sum("readings").over(before))
    few = F.col("readings") * window < F.lit(Decimal(str(least_share))) * total
    dirty = F.col("bad_readings") > F.lit(Decimal(str(bad_share))) * F.col("readings")
    return days.select(
        "load_day", "readings", "bad_readings", F.when(full, F.avg("readings").over(before)).alias("usual_readings"),
        (F.coalesce(few, F.lit(False)) | dirty).alias("held"),
    )


def _filed_days(like: DataFrame, path: str) -> DataFrame:
    try:
        return like.sparkSession.read.parquet(path).select(F.col("load_day").cast("date").alias("load_day")).distinct()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return like.select("load_day").limit(0)


def file_loads(observations: DataFrame, judged: DataFrame, reporting_path: str, held_path: str) -> None:
    """Append each load, whole, to the reporting table or to the table of held loads.

    ``judged`` is the result of :func:`guard_daily_load`; pass only days whose
    load is complete. Both tables are Parquet, partitioned by load_day. Days that
    a table already has are left alone, so a repeated run adds nothing.
    """
    loads = observations.withColumn("load_day", utc_date("landed_at"))
    for path, held in ((reporting_path, False), (held_path, True)):
        days = judged.where(F.col("held") == held).select("load_day")
        # One row per calendar day, small enough for every task.
        new = F.broadcast(days.join(_filed_days(days, path), "load_day", "left_anti"))
        # A few files per day; a day with very many rows is split over several tasks.
        loads.join(new, "load_day", "left_semi").hint("rebalance", "load_day").write.mode("append").partitionBy("load_day").parquet(path)


# Load days with their verdict under the default limits, as DuckDB SQL.
GUARD_DAILY_LOAD_SQL = """
WITH days AS (
  SELECT CAST(timezone('UTC', landed_at) AS DATE) AS load_day, count(*) AS readings,
         count(*) FILTER (
           latitude IS NULL OR longitude IS NULL OR NOT latitude BETWEEN -90 AND 90 OR NOT longitude BETWEEN -180 AND 180
           OR (NOT isnan(temp) AND NOT temp BETWEEN -95 AND 65) OR (NOT isnan(temp_max) AND NOT temp_max BETWEEN -95 AND 65)
           OR (NOT isnan(temp_min) AND NOT temp_min BETWEEN -95 AND 65)
           OR (NOT isnan(temp_min) AND NOT isnan(temp_max) AND temp_min > temp_max)
           OR city IS NULL OR regexp_full_match(city, '\\s*') OR temp IS NULL OR isnan(temp) OR "timestamp" IS NULL
         ) AS bad_readings
  FROM observations GROUP BY 1),
usual AS (
  SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(readings) OVER w END AS usual_readings
  FROM days WINDOW w AS (ORDER BY load_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT *, coalesce(2 * readings < usual_readings, false) OR 10 * bad_readings > readings AS held FROM usual
"""
