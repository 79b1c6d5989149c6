"""Plan properties: top-1 windows limit rows before the shuffle, report
plans run no Python, scans read only the needed columns, and results do not
depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, lake, rows_of_spark
from meteolake.operators import readings
from meteolake.plans import lake_reports as jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.run_monthly_peak, jobs.run_dedup_by_location, jobs.run_final_dataset])
def test_top_one_windows_limit_before_shuffle(spark, job):
    plan = _plan(job(spark, lake("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", [
    "monthly_peak", "overall_summary", "daily_summary", "distinct_readings", "final_dataset",
    "validate_observations", "format_report", "lookup_batch", "acquire_observations",
    "build_request_urls", "late_arrivals", "incremental_daily_summary",
])
def test_reports_run_no_python(spark, name):
    plan = _plan(getattr(jobs, f"run_{name}")(spark, lake("sf0.001")))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.run_overall_summary(spark, lake("sf0.001")))
    assert "ReadSchema: struct<temp:float,temp_max:float,temp_min:float,city:string>" in plan


@pytest.mark.parametrize("op", [
    
    readings.distinct_readings, readings.dedup_by_location,
])
def test_results_ignore_partitioning(spark, op):
    obs = spark.read.parquet(f"{lake('odd')}/observations.parquet")
    one = rows_of_spark(op(obs.coalesce(1)))
    many = rows_of_spark(op(obs.repartition(7)))
    assert_same_rows(many, one)
