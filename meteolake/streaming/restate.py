"""Corrects the published daily summary for readings that came too late for it.

The published table is Parquet with one folder per day, so that a correction
replaces the folders of its own days and touches no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.columns import nan_to_null, utc_date
from meteolake.operators.summaries import SUMMARY_COLUMNS, summary_measures
from meteolake.schemas import READING_COLUMNS
from meteolake.streaming.daily import DAY_MICROS, replay_daily_runs

_PUBLISHED_SCHEMA = (
    "average_temperature double, minimum_temperature float, loc_min_temperature string, loc_max_temperature string, day date"
)


def restated_days(observations: DataFrame, lateness_seconds: int = 86_400) -> DataFrame:
    """Closed days for which the daily runs left out some reading as late.

    Columns: day, added_readings (distinct late readings that are not among the
    kept ones) and the four summary measures over all the day's distinct readings.
    """
    marked = replay_daily_runs(observations, lateness_seconds)
    readings = marked.select(
        F.col("city").alias("location"), F.col("timestamp").alias("date_time"), nan_to_null("temp").alias("temperature"),
        nan_to_null("temp_max").alias("max_temperature"), nan_to_null("temp_min").alias("min_temperature"), "late",
    )
    distinct = readings.groupBy(*READING_COLUMNS).agg(F.every("late").alias("added"))
    closed_until = observations.agg(F.unix_micros(F.max("timestamp")) - lateness_seconds * 1_000_000).scalar()
    day_end = (F.unix_date("day").cast("long") + 1) * DAY_MICROS
    return (
        distinct.groupBy(utc_date("date_time").alias("day"))
        .agg(F.count_if("added").alias("added_readings"), *summary_measures())
        .where((F.col("added_readings") > 0) & (day_end <= closed_until))
    )


def publish_days(days: DataFrame, path: str) -> None:
    """Replace or add the given days in the published table at ``path``; other days stay untouched."""
    (
        days.select(*SUMMARY_COLUMNS, "day").repartition("day")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_PUBLISHED_SCHEMA).parquet(path).select("day", *SUMMARY_COLUMNS)
