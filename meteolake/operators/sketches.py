"""Approximate aggregates backed by mergeable sketches.

* Distinct locations per day use an HLL sketch (``hll_sketch_agg``). Small
  counts are held as exact coupon lists, so days with few locations are
  counted exactly; large ones are estimated with about 1.6 % error at
  ``lg_config_k = 12``. Sketches merge across partitions, so a busy day is
  combined map-side.
* Temperature percentiles use ``percentile_approx``, whose quantile
  summaries are bounded in size whatever the group's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.columns import readings, utc_date, year_month


def approx_distinct_locations_per_day(observations: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated number of distinct non-NULL city strings per UTC day.

    Sketches leave out empty strings, so each name gets a letter before it.
    """
    city = F.concat(F.lit("c"), F.col("city"))
    return (
        observations.where(F.col("timestamp").isNotNull())
        .groupBy(utc_date("timestamp").alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(city, lg_config_k)).alias("locations"))
    )


def approx_temperature_percentiles(observations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of temperature per location and month.

    ``accuracy`` bounds the rank error to ``readings / accuracy``.
    """
    r = readings(observations).where(
        F.col("date_time").isNotNull() & F.col("temperature").isNotNull()
    )
    q = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    return (
        r.groupBy("location", year_month("date_time").alias("year_month"))
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select(
            "location", "year_month", "readings",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
        )
    )
