"""Answers lookup requests from readings that the lake already holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.columns import nan_to_null, normalized_mode, trim_blanks
from meteolake.operators.quality import with_issues

_VALUES = ["date_time", "temperature", "max_temperature", "min_temperature"]


def answer_from_lake(requests: DataFrame, observations: DataFrame, max_age_seconds: int = 21_600) -> DataFrame:
    """The latest valid reading of the requested city for each city lookup.

    A reading counts if it had landed when the request was made and was then at
    most ``max_age_seconds`` old; of several with the latest time, the highest
    temp, then temp_max and temp_min, is taken. Requests without one have
    ``from_lake`` false and must be sent. Columns: request_id, city, from_lake,
    date_time, temperature, max_temperature, min_temperature.

    Requests and readings are put in one order by time per city and stretch of
    ``max_age_seconds``, and a running maximum carries the latest reading along.
    No request is paired with a city's readings, and a busy city is spread over
    as many tasks as it has stretches.
    """
    if max_age_seconds < 1:
        raise ValueError("max_age_seconds must be at least 1")
    width = max_age_seconds * 1_000_000

    def stretch(micros):
        return (micros - F.pmod(micros, F.lit(width))) / width

    asked = requests.where(normalized_mode("mode") == "city").select(
        "request_id", trim_blanks("city").alias("city"), F.unix_micros("requested_at").alias("at")
    )
    reading = F.struct(
        F.unix_micros("timestamp").alias("micros"),
        F.col("timestamp").alias("date_time"),
        nan_to_null("temp").alias("temperature"),
        nan_to_null("temp_max").alias("max_temperature"),
        nan_to_null("temp_min").alias("min_temperature"),
    )
    known = (
        with_issues(observations).where(F.size("issues") == 0)
        .select("city", reading.alias("reading"), F.unix_micros(F.greatest("landed_at", "timestamp")).alias("at"))
        .join(asked.select("city").distinct(), "city", "left_semi")
    )
    # A reading serves requests of its own stretch and of the next one.
    own = stretch(F.col("reading.micros"))
    events = known.withColumn("stretch", F.explode(F.array(own, own + 1))).unionByName(
        asked.withColumn("stretch", stretch(F.col("at"))).withColumn("asking", F.lit(True)), allowMissingColumns=True
    )
    # Readings come before requests of the same instant.
    so_far = (
        Window.partitionBy("city", "stretch").orderBy("at", F.col("asking").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = F.max("reading").over(so_far)
    fresh = F.coalesce(F.col("latest.micros") >= F.col("at") - width, F.lit(False))
    return (
        events.withColumn("latest", latest).where("asking")
        .select("request_id", "city", fresh.alias("from_lake"), *[F.when(fresh, F.col(f"latest.{c}")).alias(c) for c in _VALUES])
    )
