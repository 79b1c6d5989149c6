"""A worldwide map of normal temperatures, estimated from places nearby."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.operators.curation import monthly_anomalies

EARTH_RADIUS_KM = 6371.0


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance between two points given in degrees (haversine)."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    chord = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _points_nearby(places: DataFrame, radius_km: float) -> DataFrame:
    """Each place with the whole-degree grid points within ``radius_km``.

    A place makes its own candidates: the latitudes that the circle around it
    spans and, on each, the longitudes between the circle's two sides. No place
    is compared with the rest of the grid.
    """
    lat, lon, row = F.col("place_latitude"), F.col("place_longitude"), F.col("latitude")
    reach = radius_km / EARTH_RADIUS_KM
    degrees = F.degrees(F.lit(reach)) + 1e-6
    rows = F.sequence(F.greatest(F.ceil(lat - degrees), F.lit(-89)).cast("int"), F.least(F.floor(lat + degrees), F.lit(89)).cast("int"))
    # Cosine of the angle between the place's meridian and the circle's side at
    # this latitude; at -1 and less the circle holds the pole and all longitudes.
    across = F.cos(F.radians(lat)) * F.cos(F.radians(row))
    cosine = (F.cos(F.lit(reach)) - F.sin(F.radians(lat)) * F.sin(F.radians(row))) / across
    side = F.when((across < 1e-12) | (cosine <= -1), 180.0).otherwise(F.degrees(F.acos(F.least(cosine, F.lit(1.0)))) + 1e-6)
    columns = F.when(side >= 178, F.sequence(F.lit(-180), F.lit(179))).otherwise(
        F.sequence(F.floor(lon - side).cast("int"), F.ceil(lon + side).cast("int"))
    )
    points = (
        places.select("place_id", F.col("latitude").alias("place_latitude"), F.col("longitude").alias("place_longitude"))
        .where(lat.between(-90, 90) & lon.between(-180, 180))
        .withColumn("latitude", F.explode(F.when(F.abs(lat) <= 89 + degrees, rows)))
        .withColumn("column", F.explode(columns))
        .withColumn("longitude", (F.pmod(F.col("column") + 180, F.lit(360)) - 180).cast("int"))
    )
    away = distance_km(row.cast("double"), F.col("longitude").cast("double"), lat, lon)
    same = (lat == row) & (F.pmod(lon - F.col("longitude"), F.lit(360.0)) == 0)
    return (
        points.select("place_id", "latitude", "longitude", F.when(same, 0.0).otherwise(away).alias("distance"))
        .where(F.col("distance") <= radius_km)
    )


def normal_temperature_map(curated: DataFrame, places: DataFrame, radius_km: float = 500.0) -> DataFrame:
    """Normal temperature of each calendar month at each whole-degree grid point.

    Columns: latitude (-89 to 89), longitude (-180 to 179), month, places (how
    many lie within ``radius_km``), normal_temperature: the mean of their
    normals, each weighing 1 / distance², or that of the places exactly on the
    point. A place's normal is the mean of its monthly averages over all years.
    Points without a place nearby give no row.
    """
    month = F.substring("year_month", -2, 2).cast("int").alias("month")
    normals = monthly_anomalies(curated).groupBy("place_id", month).agg(F.avg("average_temperature").alias("normal"))
    here = F.col("distance") == 0
    weight = F.when(~here, 1 / (F.col("distance") * F.col("distance")))
    return (
        _points_nearby(places, radius_km).join(normals, "place_id")
        .groupBy("latitude", "longitude", "month")
        .agg(F.count("*").cast("int").alias("places"),
             F.coalesce(F.avg(F.when(here, F.col("normal"))), F.sum(weight * F.col("normal")) / F.sum(weight)).alias("normal_temperature"))
    )
