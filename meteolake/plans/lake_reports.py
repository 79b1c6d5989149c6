"""Report jobs over a lake folder.

Each ``run_*`` function takes a session and the lake folder, reads the
tables it needs and returns the report as a lazy DataFrame; writing or
collecting it is left to the caller. Sessions are pinned to UTC so that
timestamps render as UTC wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from meteolake.operators import (
    curation, daily_loads, follow_up, forecast, formatting, lookup, peaks, quality, readings, reports, sites,
    sketches, summaries, temperature_map,
)
from meteolake.operators.lake_answers import answer_from_lake
from meteolake.plans.daily_job import run_acquisition
from meteolake.session import use_utc, work_folder
from meteolake.sources import tables
from meteolake.sources.tables import observations
from meteolake.streaming import daily


def _obs(spark: SparkSession, lake: str) -> DataFrame:
    return observations(use_utc(spark), lake)


def run_monthly_peak(spark: SparkSession, lake: str) -> DataFrame:
    return peaks.monthly_peak(_obs(spark, lake))


def run_monthly_peak_by_year(spark: SparkSession, lake: str) -> DataFrame:
    return peaks.monthly_peak_by_year(_obs(spark, lake))


def run_rank_within_month(spark: SparkSession, lake: str) -> DataFrame:
    return peaks.rank_within_month(_obs(spark, lake))


def run_overall_summary(spark: SparkSession, lake: str) -> DataFrame:
    return summaries.overall_summary(_obs(spark, lake))


def run_daily_summary(spark: SparkSession, lake: str) -> DataFrame:
    return summaries.daily_summary(_obs(spark, lake))


def run_daily_summary_in_zone(spark: SparkSession, lake: str, zone: str = "Etc/GMT-10") -> DataFrame:
    return summaries.daily_summary_in_zone(_obs(spark, lake), zone)


def run_monthly_summary(spark: SparkSession, lake: str) -> DataFrame:
    return summaries.monthly_summary(_obs(spark, lake))


def run_location_summary(spark: SparkSession, lake: str) -> DataFrame:
    return summaries.location_summary(_obs(spark, lake))


def run_location_daily_summary(spark: SparkSession, lake: str) -> DataFrame:
    return summaries.location_daily_summary(_obs(spark, lake))


def run_distinct_readings(spark: SparkSession, lake: str) -> DataFrame:
    return readings.distinct_readings(_obs(spark, lake))


def run_dedup_by_location(spark: SparkSession, lake: str) -> DataFrame:
    return readings.dedup_by_location(_obs(spark, lake))


def run_coldest_reading(spark: SparkSession, lake: str, k: int = 1) -> DataFrame:
    return readings.coldest_reading(_obs(spark, lake), k)


def run_hottest_reading(spark: SparkSession, lake: str, k: int = 1) -> DataFrame:
    return readings.hottest_reading(_obs(spark, lake), k)


def run_duplicate_readings_report(spark: SparkSession, lake: str) -> DataFrame:
    return readings.duplicate_readings_report(_obs(spark, lake))


def run_stack_reports(spark: SparkSession, lake: str) -> DataFrame:
    return reports.stack_reports(_obs(spark, lake))


def run_final_dataset(spark: SparkSession, lake: str) -> DataFrame:
    return reports.final_dataset(_obs(spark, lake))


def run_format_report(spark: SparkSession, lake: str) -> DataFrame:
    return formatting.format_report(_obs(spark, lake))


def run_validate_observations(spark: SparkSession, lake: str) -> DataFrame:
    """Writes passing and failing readings to tables of their own and returns
    the failing ones."""
    folder = work_folder(spark, "validated-observations")
    quality.write_validated(_obs(spark, lake), f"{folder}/clean", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def run_city_name_variants(spark: SparkSession, lake: str) -> DataFrame:
    return quality.city_name_variants(_obs(spark, lake))


def run_same_name_distinct_sites(spark: SparkSession, lake: str) -> DataFrame:
    return quality.same_name_distinct_sites(_obs(spark, lake))


def run_late_arrivals(spark: SparkSession, lake: str, lateness_seconds: int = 86_400) -> DataFrame:
    return quality.late_arrivals(_obs(spark, lake), lateness_seconds)


def run_approx_distinct_locations_per_day(spark: SparkSession, lake: str) -> DataFrame:
    return sketches.approx_distinct_locations_per_day(_obs(spark, lake))


def run_approx_temperature_percentiles(spark: SparkSession, lake: str) -> DataFrame:
    return sketches.approx_temperature_percentiles(_obs(spark, lake))


def run_split_same_named_cities(spark: SparkSession, lake: str) -> DataFrame:
    return sites.split_same_named_cities(_obs(spark, lake))


def _requests_and_replies(spark: SparkSession, lake: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return tables.lookup_requests(spark, lake), tables.api_responses(spark, lake)


def run_lookup_batch(spark: SparkSession, lake: str) -> DataFrame:
    return lookup.lookup_batch(*_requests_and_replies(spark, lake))


def run_lookup_by_city(spark: SparkSession, lake: str) -> DataFrame:
    return lookup.lookup_by_city(*_requests_and_replies(spark, lake))


def run_lookup_by_coordinates(spark: SparkSession, lake: str) -> DataFrame:
    return lookup.lookup_by_coordinates(*_requests_and_replies(spark, lake))


def run_acquire_observations(spark: SparkSession, lake: str) -> DataFrame:
    """Keeps the raw replies, quarantines unreadable ones, lands the readings
    as JSON Lines per mode and returns them."""
    folder = work_folder(spark, "acquisition")
    return run_acquisition(spark, *_requests_and_replies(spark, lake), f"{folder}/landing", folder)


def run_quarantine_bad_replies(spark: SparkSession, lake: str) -> DataFrame:
    return lookup.unreadable_replies(*_requests_and_replies(spark, lake))


def run_epoch_to_local_time(spark: SparkSession, lake: str, zone: str = "UTC") -> DataFrame:
    return lookup.epoch_to_local_time(tables.api_responses(use_utc(spark), lake), zone)


def run_build_request_urls(spark: SparkSession, lake: str) -> DataFrame:
    return lookup.build_request_urls(tables.lookup_requests(use_utc(spark), lake))


def run_validate_requests(spark: SparkSession, lake: str) -> DataFrame:
    use_utc(spark)
    return lookup.validate_requests(tables.lookup_requests(spark, lake), tables.places(spark, lake))


def run_requests_from_places(spark: SparkSession, lake: str, mode: str = "city") -> DataFrame:
    return lookup.requests_from_places(tables.places(use_utc(spark), lake), mode)


def run_incremental_daily_summary(spark: SparkSession, lake: str) -> DataFrame:
    return daily.incremental_daily_summary(_obs(spark, lake))


def run_streaming_distinct_readings(spark: SparkSession, lake: str) -> DataFrame:
    return daily.kept_distinct_readings(_obs(spark, lake))


def run_streaming_late_rows(spark: SparkSession, lake: str) -> DataFrame:
    return daily.late_rows(_obs(spark, lake))


def run_hourly_temperature_profile(spark: SparkSession, lake: str) -> DataFrame:
    return summaries.hourly_temperature_profile(_obs(spark, lake))


def run_lookup_failure_report(spark: SparkSession, lake: str) -> DataFrame:
    return lookup.lookup_failure_report(*_requests_and_replies(spark, lake))


def run_stale_locations(spark: SparkSession, lake: str, max_age_days: int = 30) -> DataFrame:
    return quality.stale_locations(tables.places(use_utc(spark), lake), _obs(spark, lake), max_age_days)


def run_reply_latency_report(spark: SparkSession, lake: str) -> DataFrame:
    return lookup.reply_latency_report(*_requests_and_replies(spark, lake))


def run_coordinate_drift_report(spark: SparkSession, lake: str) -> DataFrame:
    return quality.coordinate_drift_report(tables.places(use_utc(spark), lake), _obs(spark, lake))


def run_site_readings_summary(spark: SparkSession, lake: str) -> DataFrame:
    return sites.site_readings_summary(_obs(spark, lake))


def run_site_monthly_peak(spark: SparkSession, lake: str) -> DataFrame:
    return sites.site_monthly_peak(_obs(spark, lake))


def _curated(spark: SparkSession, lake: str) -> DataFrame:
    return curation.curate_readings(_obs(spark, lake), tables.places(spark, lake))


def run_curate_readings(spark: SparkSession, lake: str) -> DataFrame:
    """Writes the clean table and its quarantine; returns the former."""
    folder = work_folder(spark, "curated")
    curation.write_curated(_obs(spark, lake), tables.places(spark, lake), f"{folder}/clean", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/clean")


def run_hot_spells(spark: SparkSession, lake: str) -> DataFrame:
    return curation.hot_spells(_curated(spark, lake), tables.places(spark, lake))


def run_reading_gaps(spark: SparkSession, lake: str) -> DataFrame:
    return curation.reading_gaps(_curated(spark, lake))


def run_monthly_anomalies(spark: SparkSession, lake: str) -> DataFrame:
    return curation.monthly_anomalies(_curated(spark, lake))


def run_answer_from_lake(spark: SparkSession, lake: str) -> DataFrame:
    return answer_from_lake(tables.lookup_requests(use_utc(spark), lake), _obs(spark, lake))


def run_trace_bad_readings(spark: SparkSession, lake: str) -> DataFrame:
    return follow_up.trace_bad_readings(*_requests_and_replies(spark, lake))


def run_guard_daily_load(spark: SparkSession, lake: str) -> DataFrame:
    """Judges every load day, files the loads by it and returns the verdicts."""
    folder = work_folder(spark, "daily-loads")
    loads = _obs(spark, lake)
    daily_loads.guard_daily_load(loads).write.parquet(f"{folder}/verdicts")
    judged = spark.read.parquet(f"{folder}/verdicts")
    daily_loads.file_loads(loads, judged, f"{folder}/reporting", f"{folder}/held")
    return judged


def run_complete_daily_series(spark: SparkSession, lake: str) -> DataFrame:
    return curation.complete_daily_series(_curated(spark, lake))


def run_normal_temperature_map(spark: SparkSession, lake: str, radius_km: float = 500.0) -> DataFrame:
    return temperature_map.normal_temperature_map(_curated(spark, lake), tables.places(spark, lake), radius_km)


def run_forecast_temperatures(spark: SparkSession, lake: str, first_day: dt.date = dt.date(2024, 1, 1), days: int = 366) -> DataFrame:
    """Saves the trained model, and the forecasts' error as far as readings exist; returns the forecasts."""
    folder = work_folder(spark, "forecast")
    curated = _curated(spark, lake)
    forecast.train_curves(curated, tables.places(spark, lake), first_day).write.parquet(f"{folder}/model")
    model = spark.read.parquet(f"{folder}/model")
    forecasts = forecast.forecast_temperatures(model, first_day, days)
    forecast.forecast_error(forecasts, model, curated).write.parquet(f"{folder}/error")
    return forecasts
