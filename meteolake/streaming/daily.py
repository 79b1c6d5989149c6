"""Daily incremental runs with a lateness watermark.

Readings land continuously and a job runs once per landing day. Run r takes
the rows that landed on the r-th landing date. Its watermark is the greatest
reading time taken by earlier runs minus the allowed lateness; a row older
than its run's watermark is late and left out. Kept rows count once per
distinct reading, and a day's summary is emitted once the watermark after
some run reaches the day's end.

Several ways to compute the same thing:

* :func:`start_daily_summary_stream` and :func:`start_distinct_readings_stream`
  are Structured Streaming jobs (``withWatermark``, ``dropDuplicates``, a
  one-day event-time window, append mode, ``availableNow`` trigger, one
  landing file per micro-batch). State lives in the checkpoint, so a restart
  neither repeats nor skips rows, and each closed day is appended once.
* :func:`start_daily_runs` applies the same rule exactly whatever the
  micro-batch boundaries (a batch may hold many landing days), keeping small
  state tables of per-run maxima, distinct readings and emitted days.
* :func:`start_late_rows_stream` is the side output the native stream lacks:
  a ``foreachBatch`` job that keeps each run's maximum reading time in a
  small table and writes the run's late rows with its watermark.
* :func:`replay_daily_runs` recomputes every run's watermark declaratively
  over a whole table, for backfills and audits. The per-run maxima form a
  table with one row per landing day, which is the only thing ranked in a
  single partition; the rows themselves are only filtered and aggregated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteolake.functions.columns import nan_to_null, utc_date
from meteolake.operators.summaries import SUMMARY_COLUMNS, summary_measures
from meteolake.schemas import READING_COLUMNS

DAY_MICROS = 86_400_000_000


def _raise_unless_missing(error: AnalysisException) -> None:
    """Only a table that isn't written yet counts as empty."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def replay_daily_runs(observations: DataFrame, lateness_seconds: int = 86_400) -> DataFrame:
    """Observations with non-NULL time, each with its run's ``watermark`` and a
    ``late`` flag. Runs are the UTC landing dates, in order."""
    rows = observations.where(F.col("timestamp").isNotNull()).withColumn("run", utc_date("landed_at"))
    runs = rows.groupBy("run").agg(F.max("timestamp").alias("run_max"))
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "run",
        F.timestamp_micros(
            F.unix_micros(F.max("run_max").over(earlier)) - F.lit(lateness_seconds * 1_000_000)
        ).alias("watermark"),
    )
    # One row per landing day: small enough to ship to every task.
    marked = rows.join(F.broadcast(runs), "run")
    late = F.coalesce(F.col("timestamp") < F.col("watermark"), F.lit(False))
    return marked.withColumn("late", late)


def _final_watermark_micros(observations: DataFrame, lateness_seconds: int):
    """The watermark after the last run, in epoch microseconds, as a scalar subquery."""
    return observations.where(F.col("timestamp").isNotNull()).agg(
        F.unix_micros(F.max("timestamp")) - F.lit(lateness_seconds * 1_000_000)
    ).scalar()


def _readings_with_landing(observations: DataFrame) -> DataFrame:
    """Report-named readings (NaN as NULL) with their ``landed_at``."""
    return observations.select(
        F.col("city").alias("location"),
        F.col("timestamp").alias("date_time"),
        nan_to_null("temp").alias("temperature"),
        nan_to_null("temp_max").alias("max_temperature"),
        nan_to_null("temp_min").alias("min_temperature"),
        "landed_at",
    )


def kept_distinct_readings(observations: DataFrame, lateness_seconds: int = 86_400) -> DataFrame:
    """Distinct readings among the rows kept by the daily runs, each with the
    earliest ``landed_at`` among its kept copies."""
    kept = replay_daily_runs(observations, lateness_seconds).where(~F.col("late"))
    return (
        _readings_with_landing(kept)
        .groupBy(*READING_COLUMNS).agg(F.min("landed_at").alias("landed_at"))
    )


def incremental_daily_summary(observations: DataFrame, lateness_seconds: int = 86_400) -> DataFrame:
    """Per closed UTC day, the summary measures over its kept distinct readings."""
    distinct = kept_distinct_readings(observations, lateness_seconds).drop("landed_at")
    closed_until = _final_watermark_micros(observations, lateness_seconds)
    per_day = distinct.groupBy(utc_date("date_time").alias("day")).agg(*summary_measures())
    day_end_micros = (F.unix_date("day").cast("long") + F.lit(1)) * F.lit(DAY_MICROS)
    return per_day.where(day_end_micros <= closed_until)


def late_rows(observations: DataFrame, lateness_seconds: int = 86_400) -> DataFrame:
    """Rows the daily runs leave out as late, with their run's watermark."""
    return (
        replay_daily_runs(observations, lateness_seconds)
        .where("late")
        .select("city", "timestamp", "landed_at", "watermark")
    )


def _stream_readings(source: DataFrame, lateness: str) -> DataFrame:
    # Test rows for lateness against the watermark of the current run, as the daily
    # rule says; Spark's default for chained stateful operators uses the
    # previous run's watermark.
    source.sparkSession.conf.set("spark.sql.streaming.statefulOperator.allowMultiple", "false")
    return (
        _readings_with_landing(source.where(F.col("timestamp").isNotNull()))
        .withWatermark("date_time", lateness)
        .dropDuplicates(READING_COLUMNS)
    )


def observation_stream(spark: SparkSession, source_dir: str, schema, files_per_run: int = 1) -> DataFrame:
    """Parquet observation files as a stream, ``files_per_run`` files per micro-batch
    in modification-time order (one landing file per daily run)."""
    return (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_run)
        .parquet(source_dir)
    )


def start_daily_summary_stream(source: DataFrame, out_dir: str, checkpoint: str,
                               lateness: str = "1 day") -> StreamingQuery:
    """Append each closed day's summary to Parquet at ``out_dir``, exactly once."""
    deduped = _stream_readings(source, lateness)
    daily = (
        deduped.groupBy(F.window("date_time", "1 day").alias("w"))
        .agg(*summary_measures())
        .select(utc_date(F.col("w.start")).alias("day"), *SUMMARY_COLUMNS)
    )
    return (
        daily.writeStream.outputMode("append").format("parquet")
        .option("path", out_dir).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def start_distinct_readings_stream(source: DataFrame, out_dir: str, checkpoint: str,
                                   lateness: str = "1 day") -> StreamingQuery:
    """Append each distinct kept reading once, at its first arrival."""
    return (
        _stream_readings(source, lateness)
        .writeStream.outputMode("append").format("parquet")
        .option("path", out_dir).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def start_late_rows_stream(source: DataFrame, out_dir: str, runs_dir: str, checkpoint: str,
                           lateness_seconds: int = 86_400) -> StreamingQuery:
    """Side output of the daily runs: every late row with its run's watermark.

    Each micro-batch is one run. The greatest reading time of every run is
    kept in a small Parquet table at ``runs_dir`` (one row per run); a run's
    watermark is the greatest time of the runs before it minus the lateness.
    Late rows go to ``out_dir/batch_id=<id>`` and the run's maximum to
    ``runs_dir/batch_id=<id>``, both overwritten when a batch is replayed, so
    a restart neither repeats nor skips a run.
    """
    spark = source.sparkSession
    lateness_micros = lateness_seconds * 1_000_000

    def handle(batch: DataFrame, batch_id: int) -> None:
        try:
            earlier = spark.read.parquet(runs_dir).where(F.col("batch_id") < batch_id)
        except AnalysisException as error:
            _raise_unless_missing(error)
            earlier = None
        rows = batch.where(F.col("timestamp").isNotNull())
        if earlier is None:
            late = rows.limit(0).select("city", "timestamp", "landed_at",
                                        F.lit(None).cast("timestamp").alias("watermark"))
        else:
            mark = earlier.agg(
                F.timestamp_micros(F.unix_micros(F.max("run_max")) - F.lit(lateness_micros))
            ).scalar()
            late = (
                rows.where(F.col("timestamp") < mark)
                .select("city", "timestamp", "landed_at", mark.alias("watermark"))
            )
        late.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}")
        rows.agg(F.max("timestamp").alias("run_max")).write.mode("overwrite").parquet(
            f"{runs_dir.rstrip('/')}/batch_id={batch_id}"
        )

    return (
        source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
        .trigger(availableNow=True).start()
    )


_RUNS_SCHEMA = "run date, run_max timestamp, batch_id long"
_DISTINCT_SCHEMA = (
    "location string, date_time timestamp, temperature float, max_temperature float, "
    "min_temperature float, landed_at timestamp, day date, batch_id long"
)
_DAYS_SCHEMA = (
    "day date, average_temperature double, minimum_temperature float, "
    "loc_min_temperature string, loc_max_temperature string, batch_id long"
)
_LATE_SCHEMA = "city string, timestamp timestamp, landed_at timestamp, watermark timestamp, batch_id long"


def _state(spark: SparkSession, path: str, schema: str, before: int) -> DataFrame:
    """Rows of a state table written by batches before ``before``; empty if none yet."""
    try:
        table = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        _raise_unless_missing(error)
        return spark.createDataFrame([], schema)
    return table.where(F.col("batch_id") < before)


def _null_safe_anti(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    return left.join(right, cond, "left_anti")


def _complete(runs: DataFrame) -> DataFrame:
    """All runs but the newest."""
    return runs.where(F.col("run") < runs.agg(F.max("run")).scalar())


def _closing_days(distinct: DataFrame, before: DataFrame, after: DataFrame, lateness_seconds: int) -> DataFrame:
    """Summaries of the days whose end the watermark passes between two sets of runs."""
    def watermark(runs: DataFrame):
        return runs.agg(F.unix_micros(F.max("run_max")) - F.lit(lateness_seconds * 1_000_000)).scalar()

    day_end = (F.unix_date("day").cast("long") + F.lit(1)) * F.lit(DAY_MICROS)
    earlier = watermark(before)
    return (
        distinct.where(day_end <= watermark(after)).where(earlier.isNull() | (day_end > earlier))
        .select(*READING_COLUMNS, "day").groupBy("day").agg(*summary_measures())
    )


def daily_runs_batch(batch: DataFrame, batch_id: int, out_root: str, lateness_seconds: int = 86_400) -> None:
    """Process one micro-batch of the daily runs (see :func:`start_daily_runs`).

    Every output of batch ``batch_id`` is overwritten, and state is read only
    from earlier batch ids, so replaying a batch gives the same tables.
    """
    spark = batch.sparkSession
    root = out_root.rstrip("/")
    late_micros = F.lit(lateness_seconds * 1_000_000)
    rows = batch.where(F.col("timestamp").isNotNull()).withColumn("run", utc_date("landed_at")).persist()
    try:
        earlier_runs = _state(spark, f"{root}/runs", _RUNS_SCHEMA, batch_id).select("run", "run_max")
        batch_runs = rows.groupBy("run").agg(F.max("timestamp").alias("run_max"))
        all_runs = earlier_runs.unionByName(batch_runs).groupBy("run").agg(F.max("run_max").alias("run_max"))
        before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
        marks = all_runs.select(
            "run",
            F.timestamp_micros(F.unix_micros(F.max("run_max").over(before)) - late_micros).alias("watermark"),
        )
        # One row per landing day: bounded by the calendar.
        marked = rows.join(F.broadcast(marks), "run")
        is_late = F.coalesce(F.col("timestamp") < F.col("watermark"), F.lit(False))

        (marked.where(is_late).select("city", "timestamp", "landed_at", "watermark")
         .write.mode("overwrite").parquet(f"{root}/late/batch_id={batch_id}"))

        kept = (
            _readings_with_landing(marked.where(~is_late))
            .groupBy(*READING_COLUMNS).agg(F.min("landed_at").alias("landed_at"))
        )
        # Kept rows are never older than the lowest watermark of the batch's
        # runs, so only state from that day on can hold their repeats.
        batch_marks = marks.join(batch_runs.select("run"), "run")
        from_day = batch_marks.agg(
            F.when(F.count(F.lit(1)) == F.count("watermark"), F.min(utc_date("watermark")))
        ).scalar()
        known = (
            _state(spark, f"{root}/distinct", _DISTINCT_SCHEMA, batch_id)
            .where(from_day.isNull() | (F.col("day") >= from_day))
            .select(*READING_COLUMNS)
        )
        fresh = _null_safe_anti(kept, known, READING_COLUMNS).withColumn("day", utc_date("date_time"))
        fresh.write.mode("overwrite").parquet(f"{root}/distinct/batch_id={batch_id}")

        # The newest landing day may go on in the next batch, so it closes no days yet.
        closing = _closing_days(
            _state(spark, f"{root}/distinct", _DISTINCT_SCHEMA, batch_id + 1),
            _complete(earlier_runs), _complete(all_runs), lateness_seconds,
        )
        emitted = _state(spark, f"{root}/days", _DAYS_SCHEMA, batch_id).select("day")
        closing.join(emitted, "day", "left_anti").write.mode("overwrite").parquet(f"{root}/days/batch_id={batch_id}")
        batch_runs.write.mode("overwrite").parquet(f"{root}/runs/batch_id={batch_id}")
    finally:
        rows.unpersist()


def start_daily_runs(source: DataFrame, out_root: str, checkpoint: str,
                     lateness_seconds: int = 86_400) -> StreamingQuery:
    """Incremental daily runs over a stream of observations.

    Micro-batches may cut the stream anywhere, within a landing day too, as
    long as rows come in the order of their landing days. Every row is tested
    against the watermark of its own run (the greatest reading time of earlier
    runs minus the lateness), using a small state table of per-run maxima.
    Outputs under ``out_root``, each partitioned by batch id and overwritten
    when a batch is replayed:

    * ``late``: late rows with their run's watermark;
    * ``distinct``: each distinct kept reading once, at its first arrival;
    * ``days``: each day's summary over its kept distinct readings, written
      once, when a complete run has moved the watermark past the day's end. A
      run is complete when a later landing day has begun;
      :func:`read_daily_runs` adds the days that the newest run closes.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        daily_runs_batch(batch, batch_id, out_root, lateness_seconds)

    return (
        source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
        .trigger(availableNow=True).start()
    )


def read_daily_runs(spark: SparkSession, out_root: str, lateness_seconds: int = 86_400) -> dict[str, DataFrame]:
    """The outputs of :func:`start_daily_runs`, as if the newest run were complete."""
    root = out_root.rstrip("/")
    runs = spark.read.schema(_RUNS_SCHEMA).parquet(f"{root}/runs")
    distinct = spark.read.schema(_DISTINCT_SCHEMA).parquet(f"{root}/distinct")
    written = spark.read.schema(_DAYS_SCHEMA).parquet(f"{root}/days").drop("batch_id")
    closing = _closing_days(distinct, _complete(runs), runs, lateness_seconds)
    return {
        "days": written.unionByName(closing),
        "distinct": distinct.drop("batch_id", "day"),
        "late": spark.read.schema(_LATE_SCHEMA).parquet(f"{root}/late").drop("batch_id"),
    }


# Rows of each daily run with its watermark and lateness, as a DuckDB CTE.
_DAILY_RUNS_CTE = """
WITH rows AS (
  SELECT *, CAST(timezone('UTC', landed_at) AS DATE) AS run FROM observations
  WHERE "timestamp" IS NOT NULL),
runs AS (SELECT run, max("timestamp") AS run_max FROM rows GROUP BY run),
marks AS (
  SELECT run, max(run_max) OVER (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 1 DAY AS watermark
  FROM runs),
marked AS (
  SELECT rows.*, marks.watermark, coalesce(rows."timestamp" < marks.watermark, false) AS late
  FROM rows JOIN marks USING (run)),
kept AS (
  SELECT city AS location, "timestamp" AS date_time,
         CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temperature,
         CASE WHEN isnan(temp_max) THEN NULL ELSE temp_max END AS max_temperature,
         CASE WHEN isnan(temp_min) THEN NULL ELSE temp_min END AS min_temperature,
         landed_at
  FROM marked WHERE NOT late)"""

# Rows left out as late by the daily runs, with their run's watermark, as DuckDB SQL.
LATE_ROWS_SQL = _DAILY_RUNS_CTE + """
SELECT city, "timestamp", landed_at, watermark FROM marked WHERE late
"""

# Distinct kept readings with their first landing time, as DuckDB SQL.
KEPT_DISTINCT_READINGS_SQL = _DAILY_RUNS_CTE + """
SELECT location, date_time, temperature, max_temperature, min_temperature, min(landed_at) AS landed_at
FROM kept GROUP BY ALL
"""

# Closed days' summaries over kept distinct readings, as DuckDB SQL.
INCREMENTAL_DAILY_SUMMARY_SQL = _DAILY_RUNS_CTE + """,
r AS (SELECT DISTINCT location, date_time, temperature, max_temperature, min_temperature FROM kept),
b AS (SELECT *, CAST(timezone('UTC', date_time) AS DATE) AS day FROM r),
lo AS (
  SELECT day, location AS loc_min_temperature FROM (
    SELECT day, location, row_number() OVER (
      PARTITION BY day ORDER BY min_temperature, location NULLS LAST) AS rk
    FROM b WHERE min_temperature IS NOT NULL) WHERE rk = 1),
hi AS (
  SELECT day, location AS loc_max_temperature FROM (
    SELECT day, location, row_number() OVER (
      PARTITION BY day ORDER BY max_temperature DESC, location NULLS LAST) AS rk
    FROM b WHERE max_temperature IS NOT NULL) WHERE rk = 1),
m AS (
  SELECT day, avg(CAST(temperature AS DOUBLE)) AS average_temperature,
         min(temperature) AS minimum_temperature
  FROM b GROUP BY day),
closed AS (SELECT max("timestamp") - INTERVAL 1 DAY AS closed_until FROM rows)
SELECT m.day, average_temperature, minimum_temperature, loc_min_temperature, loc_max_temperature
FROM m LEFT JOIN lo USING (day) LEFT JOIN hi USING (day), closed
WHERE timezone('UTC', closed_until) >= CAST(m.day + INTERVAL 1 DAY AS TIMESTAMP)
"""
