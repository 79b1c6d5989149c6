"""Reports kept up to date while readings stream in.

One stateful aggregation per (location, month) holds everything the three
live reports need:

* the month's peak reading, as the least struct of sort keys (NULLs last
  encoded by ``IS NULL`` flags, descending keys negated);
* partial summary measures: sum and count of temperature, its minimum, the
  least minimum temperature and the greatest maximum temperature.

State is one row per location and month, bounded by the gazetteer times
twelve however many readings arrive, and no row is dropped for lateness.
After every micro-batch the complete state table is handed to
``foreachBatch``, which derives the monthly peaks, the overall summary and
the final dataset from it and replaces the result tables. Replaying a batch
rewrites the same tables, so the results stay exact across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteolake.functions.columns import month_of_year, nan_to_null
from meteolake.operators.peaks import top_per_group
from meteolake.schemas import REPORT_COLUMNS, REPORT_TYPES



def _peak_key() -> Column:
    hi, t, ts = F.col("max_temperature"), F.col("temperature"), F.col("date_time")
    return F.struct(
        hi.isNull().alias("k1"), (-hi).alias("k2"),
        ts.isNull().alias("k3"), ts.alias("k4"),
        t.isNull().alias("k5"), (-t).alias("k6"),
        ts.alias("date_time"), t.alias("temperature"), hi.alias("max_temperature"),
    )


def location_month_state(observations: DataFrame) -> DataFrame:
    """Per (location, month): the peak struct and partial summary measures.

    Works on batch and streaming frames alike.
    """
    r = observations.select(
        F.col("city").alias("location"),
        F.col("timestamp").alias("date_time"),
        nan_to_null("temp").alias("temperature"),
        nan_to_null("temp_max").alias("max_temperature"),
        nan_to_null("temp_min").alias("min_temperature"),
    ).withColumn("month_only", month_of_year("date_time"))
    return r.groupBy("location", "month_only").agg(
        F.min(_peak_key()).alias("peak"),
        F.sum(F.col("temperature").cast("double")).alias("t_sum"),
        F.count("temperature").alias("t_count"),
        F.min("temperature").alias("t_min"),
        F.min("min_temperature").alias("lo_min"),
        F.max("max_temperature").alias("hi_max"),
    )


def peaks_from_state(state: DataFrame) -> DataFrame:
    return state.select(
        "location", F.col("peak.date_time").alias("date_time"),
        F.col("peak.temperature").alias("temperature"),
        F.col("peak.max_temperature").alias("max_temperature"), "month_only",
    )


def _argmin_location(measure: Column) -> Column:
    loc = F.col("location")
    return F.min_by(loc, F.when(measure.isNotNull(), F.struct(measure, loc.isNull(), loc)))


def summary_from_state(state: DataFrame) -> DataFrame:
    """The overall summary row, combined from the per-group partials."""
    return state.agg(
        F.try_divide(F.sum("t_sum"), F.sum("t_count")).alias("average_temperature"),
        F.min("t_min").alias("minimum_temperature"),
        _argmin_location(F.col("lo_min")).alias("loc_min_temperature"),
        _argmin_location(-F.col("hi_max")).alias("loc_max_temperature"),
    )


def final_from_state(state: DataFrame) -> DataFrame:
    """Final dataset: each location's top peak, then the summary row."""
    peaks = top_per_group(peaks_from_state(state), ["location"]).withColumn("report", F.lit("monthly_peak"))
    summary = summary_from_state(state).withColumn("report", F.lit("summary"))
    out = peaks.unionByName(summary, allowMissingColumns=True)
    return out.select(*[
        F.col(c) if c in out.columns else F.lit(None).cast(REPORT_TYPES[c]).alias(c) for c in REPORT_COLUMNS
    ])


def start_live_reports(source: DataFrame, checkpoint: str,
                       publish: Callable[[str, DataFrame], None], once: bool = True) -> StreamingQuery:
    """Maintain the live reports from a stream of observations.

    ``publish(name, frame)`` is called after every micro-batch for
    ``monthly_peak``, ``overall_summary`` and ``final_dataset`` and must
    replace that result (for example an overwrite of a table); it runs on the
    driver with frames computed from the small state table.
    """
    def handle(state: DataFrame, _batch_id: int) -> None:
        state = state.persist()
        try:
            publish("monthly_peak", peaks_from_state(state))
            publish("overall_summary", summary_from_state(state))
            publish("final_dataset", final_from_state(state))
        finally:
            state.unpersist()

    writer = (
        location_month_state(source).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint).foreachBatch(handle)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def parquet_publisher(out_root: str) -> Callable[[str, DataFrame], None]:
    """Publish each live report by overwriting ``<out_root>/<name>`` (Parquet)."""
    def publish(name: str, frame: DataFrame) -> None:
        frame.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/{name}")

    return publish
