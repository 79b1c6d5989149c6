"""Reading-level reports: distinct readings, latest per location, the k
coldest and hottest readings, and how many rows only repeat a reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.columns import readings
from meteolake.schemas import READING_COLUMNS


def distinct_readings(observations: DataFrame) -> DataFrame:
    """Each different (location, date_time, three temperatures) once.

    Coordinates, mode and landing time do not count. A partial aggregate
    removes repeats map-side before the shuffle.
    """
    return readings(observations).distinct()


def dedup_by_location(observations: DataFrame) -> DataFrame:
    """One reading per location: its latest, then the highest temperature,
    maximum and minimum, NULLs last in each key.

    Planned as ``WindowGroupLimit`` + shuffle + window, so a busy location
    sends one row per map task across the network.
    """
    order = [
        F.col("date_time").desc_nulls_last(),
        F.col("temperature").desc_nulls_last(),
        F.col("max_temperature").desc_nulls_last(),
        F.col("min_temperature").desc_nulls_last(),
    ]
    w = Window.partitionBy("location").orderBy(*order)
    return (
        readings(observations)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def _top_k(observations: DataFrame, k: int, measure: str, descending: bool) -> DataFrame:
    if k < 1:
        raise ValueError("k must be at least 1")
    first = F.col(measure).desc() if descending else F.col(measure).asc()
    rest = [c for c in ["location", "date_time", "temperature", "max_temperature", "min_temperature"]
            if c != measure]
    order = [first] + [F.col(c).asc_nulls_last() for c in rest]
    top = (
        readings(observations)
        .where(F.col(measure).isNotNull())
        .orderBy(*order)
        .limit(k)
    )
    # The limit leaves at most k rows, so numbering them in one partition is cheap.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def coldest_reading(observations: DataFrame, k: int = 1) -> DataFrame:
    """The k readings with the lowest minimum temperature, numbered by ``rank``."""
    return _top_k(observations, k, "min_temperature", descending=False).select(*READING_COLUMNS, "rank")


def hottest_reading(observations: DataFrame, k: int = 1) -> DataFrame:
    """The k readings with the highest maximum temperature, numbered by ``rank``."""
    return _top_k(observations, k, "max_temperature", descending=True).select(*READING_COLUMNS, "rank")


def duplicate_readings_report(observations: DataFrame) -> DataFrame:
    """Per location: rows, distinct readings, and rows that only repeat one.

    Two partial aggregations: first per reading, then per location, so the
    second shuffle carries one row per distinct reading at most.
    """
    per_reading = readings(observations).groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_reading.groupBy("location")
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_readings"))
        .withColumn("repeats", F.col("row_count") - F.col("distinct_readings"))
    )


# Observations under their report names with NaN as NULL, as a DuckDB CTE.
READINGS_CTE = """
WITH r AS (
  SELECT city AS location,
         "timestamp" AS date_time,
         CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temperature,
         CASE WHEN isnan(temp_max) THEN NULL ELSE temp_max END AS max_temperature,
         CASE WHEN isnan(temp_min) THEN NULL ELSE temp_min END AS min_temperature
  FROM observations
)"""

# Distinct readings, as DuckDB SQL.
DISTINCT_READINGS_SQL = READINGS_CTE + "\nSELECT DISTINCT * FROM r\n"

# Latest reading per location, as DuckDB SQL.
DEDUP_BY_LOCATION_SQL = READINGS_CTE + """
SELECT location, date_time, temperature, max_temperature, min_temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY date_time DESC NULLS LAST,
    temperature DESC NULLS LAST, max_temperature DESC NULLS LAST,
    min_temperature DESC NULLS LAST) AS rk FROM r) WHERE rk = 1
"""

# The single coldest reading (k = 1), as DuckDB SQL.
COLDEST_READING_SQL = READINGS_CTE + """
SELECT *, CAST(row_number() OVER (ORDER BY min_temperature, location NULLS LAST,
  date_time NULLS LAST, temperature NULLS LAST, max_temperature NULLS LAST) AS INTEGER) AS rank
FROM r WHERE min_temperature IS NOT NULL
ORDER BY rank LIMIT 1
"""

# The single hottest reading (k = 1), as DuckDB SQL.
HOTTEST_READING_SQL = READINGS_CTE + """
SELECT *, CAST(row_number() OVER (ORDER BY max_temperature DESC, location NULLS LAST,
  date_time NULLS LAST, temperature NULLS LAST, min_temperature NULLS LAST) AS INTEGER) AS rank
FROM r WHERE max_temperature IS NOT NULL
ORDER BY rank LIMIT 1
"""

# Rows, distinct readings and repeats per location, as DuckDB SQL.
DUPLICATE_READINGS_REPORT_SQL = READINGS_CTE + """
SELECT location, count(*) AS row_count, count(DISTINCT r) AS distinct_readings,
       count(*) - count(DISTINCT r) AS repeats
FROM r GROUP BY location
"""
