"""Telling apart same-named places by grouping coordinates into sites.

For each exact city string, its distinct (latitude, longitude) pairs are
points; two points are linked when both coordinates differ by at most
``max_degrees``, and a site is a connected group of points. Each point is
labelled with its site's least point (by latitude, then longitude).

The work is done on a grid of ``max_degrees``-sized cells:

* rows are reduced to distinct points with their row counts (a partial
  aggregation), so nothing below depends on the reading volume;
* two points in one cell are always linked, so a cell is a unit;
* side-by-side cells are linked exactly when their facing extremes are
  close enough (one row per cell);
* diagonal cells are linked when some point of one dominates a shifted
  point of the other, found with a running maximum (or minimum) in a window
  over the two cells' points, never by pairing points;
* components are then found per name over cells with a union-find; a name
  has at most 180 x 360 one-degree cells, whatever the data volume.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.columns import month_of_year, nan_to_null
from meteolake.operators.peaks import top_per_group

_LABEL_SCHEMA = "city string, ci long, cj long, site_latitude float, site_longitude float"


def _cell(c: str, size: float) -> Column:
    return F.floor(F.col(c).cast("double") / F.lit(size)).cast("long")


def _points(observations: DataFrame, size: float) -> DataFrame:
    return (
        observations.where(
            F.col("city").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        )
        .groupBy("city", "latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("readings"))
        .withColumn("ci", _cell("latitude", size))
        .withColumn("cj", _cell("longitude", size))
        .withColumn("lat", F.col("latitude").cast("double"))
        .withColumn("lon", F.col("longitude").cast("double"))
    )


def _side_links(cells: DataFrame, size: float) -> DataFrame:
    a, b = cells.alias("a"), cells.alias("b")
    same_city = F.col("a.city") == F.col("b.city")
    horizontal = a.join(b, same_city & (F.col("b.ci") == F.col("a.ci")) & (F.col("b.cj") == F.col("a.cj") + 1)
                        & (F.col("b.min_lon") - F.col("a.max_lon") <= size))
    vertical = a.join(b, same_city & (F.col("b.ci") == F.col("a.ci") + 1) & (F.col("b.cj") == F.col("a.cj"))
                      & (F.col("b.min_lat") - F.col("a.max_lat") <= size))
    cols = [F.col("a.city").alias("city"), F.col("a.ci").alias("ci"), F.col("a.cj").alias("cj"),
            F.col("b.ci").alias("bci"), F.col("b.cj").alias("bcj")]
    return horizontal.select(*cols).unionByName(vertical.select(*cols))


def _diagonal_links(points: DataFrame, cells: DataFrame, size: float, step: int) -> DataFrame:
    """Links between cell (ci, cj) and cell (ci + 1, cj + step), step = +1 or -1.

    A point p of the lower cell and q of the upper one are linked when
    p.lat >= q.lat - size and, for step +1, p.lon >= q.lon - size (for step
    -1, p.lon <= q.lon + size). Walking both cells' points by that latitude
    key, highest first, a running extreme of p.lon decides each q.
    """
    # Upper-cell points, keyed by their lower partner cell, kept only where that cell exists.
    upper = (
        points.select("city", (F.col("ci") - 1).alias("ci"), (F.col("cj") - step).alias("cj"),
                      (F.col("lat") - F.lit(size)).alias("key"),
                      (F.col("lon") - F.lit(step * size)).alias("val"), F.lit(1).alias("tag"))
        .join(cells.select("city", "ci", "cj"), ["city", "ci", "cj"], "left_semi")
    )
    lower = (
        points.select("city", "ci", "cj", F.col("lat").alias("key"), F.col("lon").alias("val"),
                      F.lit(0).alias("tag"))
        .join(upper.select("city", "ci", "cj").distinct(), ["city", "ci", "cj"], "left_semi")
    )
    rows = lower.unionByName(upper)
    walk = (
        Window.partitionBy("city", "ci", "cj").orderBy(F.col("key").desc(), F.col("tag").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    lower_val = F.when(F.col("tag") == 0, F.col("val"))
    best = F.max(lower_val).over(walk) if step > 0 else F.min(lower_val).over(walk)
    hit = (F.col("tag") == 1) & (best >= F.col("val") if step > 0 else best <= F.col("val"))
    return (
        rows.withColumn("_hit", hit).where("_hit")
        .select("city", "ci", "cj", (F.col("ci") + 1).alias("bci"), (F.col("cj") + step).alias("bcj"))
        .distinct()
    )


def _label_cells(graph: pd.DataFrame) -> pd.DataFrame:
    nodes = graph[graph["kind"] == "cell"]
    index = {(ci, cj): k for k, (ci, cj) in enumerate(zip(nodes["ci"], nodes["cj"]))}
    parent = list(range(len(index)))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = graph[graph["kind"] == "link"]
    for ci, cj, bci, bcj in zip(links["ci"], links["cj"], links["bci"], links["bcj"]):
        a, b = find(index[(ci, cj)]), find(index[(bci, bcj)])
        if a != b:
            parent[a] = b
    reps = list(zip(nodes["rep_lat"], nodes["rep_lon"]))
    least: dict[int, tuple] = {}
    for k, rep in enumerate(reps):
        root = find(k)
        if root not in least or rep < least[root]:
            least[root] = rep
    labels = [least[find(k)] for k in range(len(reps))]
    return pd.DataFrame({
        "city": nodes["city"].to_numpy(),
        "ci": nodes["ci"].to_numpy(),
        "cj": nodes["cj"].to_numpy(),
        "site_latitude": [lab[0] for lab in labels],
        "site_longitude": [lab[1] for lab in labels],
    })


def split_same_named_cities(observations: DataFrame, max_degrees: float = 1.0) -> DataFrame:
    """One row per city string and coordinate pair, labelled with its site.

    The distinct points feed five branches, so they are checkpointed once
    (to the folder named by ``spark.checkpoint.dir``) instead of being
    re-aggregated from the readings by each branch.
    """
    points = _points(observations, max_degrees).checkpoint()
    cells = points.groupBy("city", "ci", "cj").agg(
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
        F.min(F.struct("latitude", "longitude")).alias("rep"),
    )
    links = (
        _side_links(cells, max_degrees)
        .unionByName(_diagonal_links(points, cells, max_degrees, 1))
        .unionByName(_diagonal_links(points, cells, max_degrees, -1))
    )
    graph = cells.select(
        "city", F.lit("cell").alias("kind"), "ci", "cj",
        F.lit(None).cast("long").alias("bci"), F.lit(None).cast("long").alias("bcj"),
        F.col("rep.latitude").alias("rep_lat"), F.col("rep.longitude").alias("rep_lon"),
    ).unionByName(links.select(
        "city", F.lit("link").alias("kind"), "ci", "cj", "bci", "bcj",
        F.lit(None).cast("float").alias("rep_lat"), F.lit(None).cast("float").alias("rep_lon"),
    ))
    labels = graph.groupBy("city").applyInPandas(_label_cells, schema=_LABEL_SCHEMA)
    return points.join(labels, ["city", "ci", "cj"]).select(
        "city", "latitude", "longitude", "site_latitude", "site_longitude", "readings"
    )


def site_readings_summary(observations: DataFrame, max_degrees: float = 1.0) -> DataFrame:
    """Per city string and site: row count and average, lowest and highest
    temperature, so that same-named places are reported apart.

    Readings are aggregated per point before they meet the site labels, so a
    busy point is one row in the join.
    Columns: city, site_latitude, site_longitude, readings,
    average_temperature, minimum_temperature, maximum_temperature.
    """
    labels = split_same_named_cities(observations, max_degrees).select(
        "city", "latitude", "longitude", "site_latitude", "site_longitude"
    )
    temperature = F.when(F.isnan("temp"), F.lit(None)).otherwise(F.col("temp"))
    rows = observations.where(
        F.col("city").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("city", "latitude", "longitude", temperature.alias("temperature"))
    per_point = rows.groupBy("city", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("temperature").alias("known"),
        F.sum("temperature").alias("total"),
        F.min("temperature").alias("low"),
        F.max("temperature").alias("high"),
    )
    return (
        per_point.join(labels, ["city", "latitude", "longitude"])
        .groupBy("city", "site_latitude", "site_longitude")
        .agg(
            F.sum("n").alias("readings"),
            F.try_divide(F.sum("total"), F.sum("known")).alias("average_temperature"),
            F.min("low").alias("minimum_temperature"),
            F.max("high").alias("maximum_temperature"),
        )
    )


def site_monthly_peak(observations: DataFrame, max_degrees: float = 1.0) -> DataFrame:
    """Per city string, site and calendar month, the hottest reading.

    Readings without a city or coordinates have no site; those of one location
    form one group. Each point's own peak is found first, so the join with the
    site labels has one row per point and month.
    Columns: location, site_latitude, site_longitude, date_time, temperature,
    max_temperature, month_only.
    """
    point = ["location", "latitude", "longitude"]
    rows = observations.select(
        F.col("city").alias("location"), "latitude", "longitude", F.col("timestamp").alias("date_time"),
        nan_to_null("temp").alias("temperature"), nan_to_null("temp_max").alias("max_temperature"),
        month_of_year("timestamp").alias("month_only"),
    )
    labels = split_same_named_cities(observations, max_degrees).select(
        F.col("city").alias("location"), "latitude", "longitude", "site_latitude", "site_longitude"
    )
    per_point = top_per_group(rows, [*point, "month_only"]).join(labels, point, "left")
    return top_per_group(per_point, ["location", "site_latitude", "site_longitude", "month_only"]).select(
        "location", "site_latitude", "site_longitude", "date_time", "temperature", "max_temperature", "month_only"
    )


# Each name's distinct points and their site's least point, as a DuckDB CTE
# (a recursive closure over linked pairs, fine for checking small tables).
_SITE_LABELS_CTE = """
WITH RECURSIVE pts AS (
  SELECT city, latitude, longitude, count(*) AS readings FROM observations
  WHERE city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY city, latitude, longitude),
links AS (
  SELECT a.city, a.latitude AS la, a.longitude AS loa, b.latitude AS lb, b.longitude AS lob
  FROM pts a JOIN pts b ON a.city = b.city
   AND abs(CAST(a.latitude AS DOUBLE) - CAST(b.latitude AS DOUBLE)) <= 1.0
   AND abs(CAST(a.longitude AS DOUBLE) - CAST(b.longitude AS DOUBLE)) <= 1.0),
reach(city, la, loa, lb, lob) AS (
  SELECT * FROM links
  UNION
  SELECT r.city, r.la, r.loa, l.lb, l.lob FROM reach r
  JOIN links l ON r.city = l.city AND r.lb = l.la AND r.lob = l.loa),
least AS (
  SELECT city, la, loa, lb AS site_latitude, lob AS site_longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY city, la, loa ORDER BY lb, lob) AS rk FROM reach)
  WHERE rk = 1),
labels AS (
  SELECT pts.city, pts.latitude, pts.longitude, least.site_latitude, least.site_longitude, pts.readings
  FROM pts JOIN least ON pts.city = least.city AND pts.latitude = least.la AND pts.longitude = least.loa)"""

# Each name's points labelled with their site's least point, as DuckDB SQL.
SPLIT_SAME_NAMED_CITIES_SQL = _SITE_LABELS_CTE + """
SELECT * FROM labels
"""

# Readings and temperature range per name and site, as DuckDB SQL.
SITE_READINGS_SUMMARY_SQL = _SITE_LABELS_CTE + """
SELECT o.city, labels.site_latitude, labels.site_longitude, count(*) AS readings,
       avg(CAST(CASE WHEN isnan(o.temp) THEN NULL ELSE o.temp END AS DOUBLE)) AS average_temperature,
       min(CASE WHEN isnan(o.temp) THEN NULL ELSE o.temp END) AS minimum_temperature,
       max(CASE WHEN isnan(o.temp) THEN NULL ELSE o.temp END) AS maximum_temperature
FROM observations o JOIN labels
  ON o.city = labels.city AND o.latitude = labels.latitude AND o.longitude = labels.longitude
GROUP BY o.city, labels.site_latitude, labels.site_longitude
"""

# Hottest reading per name, site and calendar month, as DuckDB SQL.
SITE_MONTHLY_PEAK_SQL = _SITE_LABELS_CTE + """
SELECT location, site_latitude, site_longitude, date_time, temperature, max_temperature, month_only
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY location, site_latitude, site_longitude, month_only
           ORDER BY max_temperature DESC NULLS LAST, date_time ASC NULLS LAST,
                    temperature DESC NULLS LAST) AS rk
  FROM (
    SELECT o.city AS location, labels.site_latitude, labels.site_longitude, o."timestamp" AS date_time,
           CASE WHEN isnan(o.temp) THEN NULL ELSE o.temp END AS temperature,
           CASE WHEN isnan(o.temp_max) THEN NULL ELSE o.temp_max END AS max_temperature,
           CAST(month(timezone('UTC', o."timestamp")) AS INTEGER) AS month_only
    FROM observations o LEFT JOIN labels
      ON o.city = labels.city AND o.latitude = labels.latitude AND o.longitude = labels.longitude))
WHERE rk = 1
"""
