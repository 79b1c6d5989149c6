"""Reports over the observations table agree with their DuckDB statements."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, lake, rows_of_spark
from meteolake.operators import readings
from meteolake.plans import lake_reports as jobs


def test_rank_within_month_agrees_with_peaks(spark):
    from pyspark.sql import functions as F

    folder = lake("odd")
    ranked = jobs.run_rank_within_month(spark, folder)
    obs = spark.read.parquet(f"{folder}/observations.parquet")
    assert ranked.count() == obs.count()
    firsts = ranked.where(F.col("rank") == 1).drop("rank")
    assert_same_rows(rows_of_spark(firsts), rows_of_spark(jobs.run_monthly_peak(spark, folder)))
    # Ranks within a group are 1..n without gaps.
    gaps = (
        ranked.groupBy("location", "month_only")
        .agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("top"), F.countDistinct("rank").alias("d"))
        .where((F.col("n") != F.col("top")) | (F.col("n") != F.col("d")))
    )
    assert gaps.count() == 0


def test_stack_reports_counts(spark):
    folder = lake("odd")
    stacked = jobs.run_stack_reports(spark, folder)
    n_distinct = jobs.run_distinct_readings(spark, folder).count()
    n_peaks = jobs.run_monthly_peak(spark, folder).count()
    by_report = {r["report"]: r["count"] for r in stacked.groupBy("report").count().collect()}
    assert by_report == {"reading": n_distinct, "monthly_peak": n_peaks, "summary": 1}
