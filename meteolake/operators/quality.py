"""Data-quality checks over observations.

* ``validate_observations`` tags every reading with the rules it breaks;
  ``write_validated`` splits a table into clean and quarantine outputs.
* ``city_name_variants`` finds names that differ only in case, outer white
  space or Unicode form.
* ``same_name_distinct_sites`` finds names reported at several coordinates.
* ``late_arrivals`` lists readings that reached the lake too late.

Every check is a row-level expression or a two-level partial aggregation;
the only Python is Unicode normalisation, applied to distinct names only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.functions.columns import is_blank

OBSERVATION_COLUMNS = [
    "timestamp", "temp", "temp_max", "temp_min", "latitude", "longitude", "city", "mode", "landed_at",
]

# Plausible temperature range in degrees Celsius.
PLAUSIBLE_LOW, PLAUSIBLE_HIGH = -95.0, 65.0


def _present(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def _implausible(c: Column) -> Column:
    return _present(c) & ((c < PLAUSIBLE_LOW) | (c > PLAUSIBLE_HIGH))


def observation_issues() -> Column:
    """Names of the broken rules, sorted; empty when the row passes."""
    t, hi, lo = F.col("temp"), F.col("temp_max"), F.col("temp_min")
    lat, lon = F.col("latitude"), F.col("longitude")
    # Listed in sorted order, so the compacted array stays sorted.
    rules = [
        ("bad_coordinates", lat.isNull() | lon.isNull() | (lat < -90) | (lat > 90)
         | (lon < -180) | (lon > 180)),
        ("implausible", _implausible(t) | _implausible(hi) | _implausible(lo)),
        ("min_above_max", _present(lo) & _present(hi) & (lo > hi)),
        ("no_city", is_blank("city")),
        ("no_temperature", ~_present(t)),
        ("no_timestamp", F.col("timestamp").isNull()),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def with_issues(observations: DataFrame) -> DataFrame:
    return observations.select(*OBSERVATION_COLUMNS, observation_issues().alias("issues"))


def validate_observations(observations: DataFrame) -> DataFrame:
    """Rows breaking at least one rule, as stored, with their ``issues``."""
    return with_issues(observations).where(F.size("issues") > 0)


def write_validated(observations: DataFrame, clean_path: str, quarantine_path: str,
                    mode: str = "overwrite") -> None:
    """Write passing rows to ``clean_path`` and failing rows, with their
    issues, to ``quarantine_path`` (both Parquet).

    The checked table is persisted so that the source is read once for both outputs.
    """
    checked = with_issues(observations).persist()
    try:
        checked.where(F.size("issues") == 0).drop("issues").write.mode(mode).parquet(clean_path)
        checked.where(F.size("issues") > 0).write.mode(mode).parquet(quarantine_path)
    finally:
        checked.unpersist()


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Unicode NFC form, outer white space removed, lower case."""
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower()
    )


def city_name_variants(observations: DataFrame) -> DataFrame:
    """Normalised names shared by two or more different city strings.

    Rows are first counted per exact name, so the normaliser runs once per
    distinct name rather than once per reading.
    """
    per_name = (
        observations.where(F.col("city").isNotNull())
        .groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_name.withColumn("norm", name_key("city"))
        .groupBy("norm")
        .agg(F.array_sort(F.collect_list("city")).alias("variants"), F.sum("n").alias("readings"))
        .where(F.size("variants") >= 2)
    )


def same_name_distinct_sites(observations: DataFrame) -> DataFrame:
    """City strings seen at two or more distinct coordinate pairs."""
    located = observations.where(
        F.col("city").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    per_point = located.groupBy("city", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_point.groupBy("city")
        .agg(F.count(F.lit(1)).alias("sites"), F.sum("n").alias("readings"))
        .where(F.col("sites") >= 2)
    )


def late_arrivals(observations: DataFrame, lateness_seconds: int = 86_400) -> DataFrame:
    """Readings whose ``landed_at`` is later than ``timestamp`` plus the lateness.

    ``delay_seconds`` is the whole seconds from reading to landing, rounded down.
    """
    delay_micros = F.unix_micros("landed_at") - F.unix_micros("timestamp")
    return (
        observations.where(F.col("timestamp").isNotNull())
        .where(delay_micros > F.lit(lateness_seconds * 1_000_000))
        .select(
            "city", "timestamp", "landed_at",
            F.floor(delay_micros / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
        )
    )


# Names at two or more coordinate pairs, as DuckDB SQL.
SAME_NAME_DISTINCT_SITES_SQL = """
SELECT city, count(*) AS sites, sum(n) AS readings FROM (
  SELECT city, latitude, longitude, count(*) AS n FROM observations
  WHERE city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY 1, 2, 3)
GROUP BY city HAVING count(*) >= 2
"""

# Readings landed more than one day after they were taken, as DuckDB SQL.
LATE_ARRIVALS_SQL = """
SELECT city, "timestamp", landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS delay_seconds
FROM observations
WHERE "timestamp" IS NOT NULL AND epoch_us(landed_at) - epoch_us("timestamp") > 86400000000
"""


def stale_locations(places: DataFrame, observations: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Gazetteer names whose latest reading is older than ``max_age_days``
    before the newest reading of all, or that have no reading at all.

    Readings are reduced to one latest time per name before the join, so the
    join sees one row per name on each side; the newest reading of all is a
    scalar subquery. Columns: city, latest_reading, age_days (NULL when the
    name has no reading).
    """
    latest = (
        observations.where(F.col("timestamp").isNotNull() & F.col("city").isNotNull())
        .groupBy("city").agg(F.max("timestamp").alias("latest_reading"))
    )
    as_of = observations.agg(F.unix_micros(F.max("timestamp"))).scalar()
    names = places.select("city").distinct()
    age = F.floor((as_of - F.unix_micros("latest_reading")) / F.lit(86_400_000_000)).cast("bigint")
    return (
        names.join(latest, "city", "left")
        .select("city", "latest_reading", age.alias("age_days"))
        .where(F.col("latest_reading").isNull() | (F.col("age_days") > F.lit(max_age_days)))
    )


# Names without a reading in the last 30 days before the newest reading, as DuckDB SQL.
STALE_LOCATIONS_SQL = """
WITH latest AS (
  SELECT city, max("timestamp") AS latest_reading FROM observations
  WHERE "timestamp" IS NOT NULL AND city IS NOT NULL GROUP BY city),
as_of AS (SELECT max("timestamp") AS as_of FROM observations),
names AS (SELECT DISTINCT city FROM places)
SELECT names.city, latest_reading,
       CAST(floor((epoch_us(as_of) - epoch_us(latest_reading)) / 86400000000) AS BIGINT) AS age_days
FROM names LEFT JOIN latest USING (city), as_of
WHERE latest_reading IS NULL
   OR floor((epoch_us(as_of) - epoch_us(latest_reading)) / 86400000000) > 30
"""


def coordinate_drift_report(places: DataFrame, observations: DataFrame) -> DataFrame:
    """Per gazetteer place: readings attributed to it and how far their
    reported coordinates drift from the place's own, in degrees (the larger
    of the latitude and longitude differences).

    Readings are first reduced to distinct reported points per name with row
    counts. Each point goes to the nearest place of the same name (ties to
    the least place id); the join's fan-out is the number of places sharing
    a name, set by the gazetteer. Places without readings get 0 and NULLs.
    Columns: place_id, city, readings, mean_drift, max_drift.
    """
    points = (
        observations.where(
            F.col("city").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        )
        .groupBy("city", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    )
    p = places.select("place_id", "city", F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"))
    drift = F.greatest(F.abs(F.col("latitude").cast("double") - F.col("p_lat")),
                       F.abs(F.col("longitude").cast("double") - F.col("p_lon")))
    nearest = (
        points.join(p, "city")
        .withColumn("drift", drift)
        .groupBy("city", "latitude", "longitude", "n")
        .agg(F.min(F.struct("drift", "place_id")).alias("best"))
        .select("n", F.col("best.drift").alias("drift"), F.col("best.place_id").alias("place_id"))
    )
    per_place = nearest.groupBy("place_id").agg(
        F.sum("n").alias("readings"),
        (F.sum(F.col("drift") * F.col("n")) / F.sum("n")).alias("mean_drift"),
        F.max("drift").alias("max_drift"),
    )
    return (
        places.select("place_id", "city").join(per_place, "place_id", "left")
        .select("place_id", "city", F.coalesce("readings", F.lit(0)).alias("readings"),
                "mean_drift", "max_drift")
    )


# Coordinate drift per gazetteer place, as DuckDB SQL.
COORDINATE_DRIFT_REPORT_SQL = """
WITH pts AS (
  SELECT city, latitude, longitude, count(*) AS n FROM observations
  WHERE city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY 1, 2, 3),
cand AS (
  SELECT pts.*, p.place_id,
         greatest(abs(CAST(pts.latitude AS DOUBLE) - p.latitude),
                  abs(CAST(pts.longitude AS DOUBLE) - p.longitude)) AS drift
  FROM pts JOIN places p USING (city)),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city, latitude, longitude
                                              ORDER BY drift, place_id) AS rk FROM cand)
  WHERE rk = 1),
agg AS (
  SELECT place_id, sum(n) AS readings, sum(drift * n) / sum(n) AS mean_drift, max(drift) AS max_drift
  FROM best GROUP BY place_id)
SELECT places.place_id, places.city, coalesce(agg.readings, 0) AS readings, mean_drift, max_drift
FROM places LEFT JOIN agg USING (place_id)
"""


# Rows breaking a rule, with the sorted names of the rules, as DuckDB SQL.
VALIDATE_OBSERVATIONS_SQL = """
WITH c AS (
  SELECT *,
    list_filter([
      CASE WHEN latitude IS NULL OR longitude IS NULL OR latitude < -90 OR latitude > 90
                OR longitude < -180 OR longitude > 180 THEN 'bad_coordinates' END,
      CASE WHEN (temp IS NOT NULL AND NOT isnan(temp) AND (temp < -95 OR temp > 65))
             OR (temp_max IS NOT NULL AND NOT isnan(temp_max) AND (temp_max < -95 OR temp_max > 65))
             OR (temp_min IS NOT NULL AND NOT isnan(temp_min) AND (temp_min < -95 OR temp_min > 65))
           THEN 'implausible' END,
      CASE WHEN temp_min IS NOT NULL AND NOT isnan(temp_min) AND temp_max IS NOT NULL
                AND NOT isnan(temp_max) AND temp_min > temp_max THEN 'min_above_max' END,
      CASE WHEN city IS NULL OR regexp_matches(city, '^[ \\t\\n\\r\\f\\v]*$') THEN 'no_city' END,
      CASE WHEN temp IS NULL OR isnan(temp) THEN 'no_temperature' END,
      CASE WHEN "timestamp" IS NULL THEN 'no_timestamp' END
    ], lambda x: x IS NOT NULL) AS issues
  FROM observations)
SELECT * FROM c WHERE len(issues) > 0
"""


# Normalised names shared by two or more city strings, as DuckDB SQL.
CITY_NAME_VARIANTS_SQL = """
WITH per_name AS (
  SELECT city, count(*) AS n FROM observations WHERE city IS NOT NULL GROUP BY city),
normed AS (SELECT lower(trim(nfc_normalize(city), ' \t\n\r')) AS norm, city, n FROM per_name)
SELECT norm, list_sort(list(city)) AS variants, sum(n) AS readings
FROM normed GROUP BY norm HAVING count(*) >= 2
"""
