"""Alerts for readings that beat their location's highest temperature so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteolake.functions.columns import nan_to_null, utc_date
from meteolake.operators.quality import with_issues

ALERTS_SCHEMA = "location string, landed_at timestamp, date_time timestamp, max_temperature float, previous_record float"
# Per location: its record before the newest instant, and what landed at that instant.
_STATE_SCHEMA = "location string, record float, landed_at timestamp, max_temperature float, date_time timestamp"


def _highest_by_instant(events: DataFrame) -> DataFrame:
    """Per location and landing instant: the greatest value and the earliest time that had it."""
    best = F.min(F.struct((-F.col("max_temperature")).alias("low"), "date_time", "max_temperature"))
    return events.groupBy("location", "landed_at").agg(best.alias("best")).select(
        "location", "landed_at", "best.max_temperature", "best.date_time"
    )


def with_previous_record(instants: DataFrame, records: DataFrame) -> DataFrame:
    """``instants`` with the greatest value of earlier ones, ``records`` included.

    Days are compared first and instants within their day, so a busy location
    is spread over its days.
    """
    by_day = instants.withColumn("day", utc_date("landed_at"))
    earlier = Window.partitionBy("location").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        by_day.groupBy("location", "day").agg(F.max("max_temperature").alias("highest"))
        .join(records.where("record IS NOT NULL").select("location", "record"), "location", "left")
        .select("location", "day", F.greatest("record", F.max("highest").over(earlier)).alias("before_day"))
    )
    in_day = Window.partitionBy("location", "day").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    return (
        by_day.withColumn("before", F.max("max_temperature").over(in_day)).join(days, ["location", "day"])
        .select("location", "landed_at", "date_time", "max_temperature", F.greatest("before", "before_day").alias("previous_record"))
    )


def _alerts(compared: DataFrame) -> DataFrame:
    return compared.where(F.col("max_temperature") > F.col("previous_record"))


def _state(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The state after a batch; none before the first."""
    if batch_id < 0:
        return spark.createDataFrame([], _STATE_SCHEMA)
    return spark.read.schema(_STATE_SCHEMA).parquet(f"{root}/state/batch_id={batch_id}")


def record_alerts_batch(batch: DataFrame, batch_id: int, out_root: str) -> None:
    """Process one micro-batch (see :func:`start_record_alerts`).

    Both outputs of a batch are overwritten when it is repeated, and only the
    state of the batch before is read.
    """
    spark, root = batch.sparkSession, out_root.rstrip("/")
    state = _state(spark, root, batch_id - 1)
    fresh = (
        with_issues(batch).where(F.size("issues") == 0)
        .select(F.col("city").alias("location"), "landed_at", nan_to_null("temp_max").alias("max_temperature"), F.col("timestamp").alias("date_time"))
        .where("max_temperature IS NOT NULL")
    )
    waiting = state.where("landed_at IS NOT NULL").select(*fresh.columns)
    instants = _highest_by_instant(fresh.unionByName(waiting)).persist()
    try:
        newest = instants.agg(F.max("landed_at")).scalar()
        complete = instants.where(F.col("landed_at") < newest)
        _alerts(with_previous_record(complete, state)).write.mode("overwrite").parquet(f"{root}/alerts/batch_id={batch_id}")
        records = (
            complete.select("location", F.col("max_temperature").alias("record")).union(state.select("location", "record"))
            .groupBy("location").agg(F.max("record").alias("record"))
        )
        # The newest instant may go on in the next batch.
        last = instants.where(F.col("landed_at") == newest)
        records.join(last, "location", "full").select(
            "location", "record", "landed_at", "max_temperature", "date_time"
        ).write.mode("overwrite").parquet(f"{root}/state/batch_id={batch_id}")
    finally:
        instants.unpersist()


def start_record_alerts(observations: DataFrame, out_root: str, checkpoint: str) -> StreamingQuery:
    """Keep alerts up to date while observations stream in, in ``landed_at`` order.

    Valid readings with a temp_max count. Of all that land for a location at
    one instant, the greatest counts; it is an alert if the location has
    earlier readings and it beats them all. Each alert is written once, when a
    later reading of any location has landed, so batches may cut the stream
    anywhere. :func:`read_record_alerts` also gives those of the newest instant.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        record_alerts_batch(batch, batch_id, out_root)

    return (
        observations.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
        .trigger(availableNow=True).start()
    )


def read_record_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """All alerts so far: location, landed_at, date_time, max_temperature, previous_record."""
    root = out_root.rstrip("/")
    written = spark.read.schema(ALERTS_SCHEMA + ", batch_id long").parquet(f"{root}/alerts")
    states = spark.read.schema(_STATE_SCHEMA + ", batch_id long").parquet(f"{root}/state")
    newest = states.where(F.col("batch_id") == states.agg(F.max("batch_id")).scalar()).where("landed_at IS NOT NULL")
    waiting = _alerts(newest.withColumnRenamed("record", "previous_record"))
    return written.drop("batch_id").unionByName(waiting.select(*[c.split()[0] for c in ALERTS_SCHEMA.split(", ")]))
