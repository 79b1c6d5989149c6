"""Reading the Parquet tables of a weather lake.

A lake folder holds one Parquet dataset per table (``observations``,
``lookup_requests``, ``api_responses``, ``landing_lines``, ``places``).
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(lake: str, name: str) -> str:
    return f"{lake.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, lake: str, name: str) -> DataFrame:
    """One table of the lake as a DataFrame."""
    return spark.read.parquet(table_path(lake, name))


def observations(spark: SparkSession, lake: str) -> DataFrame:
    """Typed readings: timestamp, temp, temp_max, temp_min, latitude,
    longitude, city, mode, landed_at."""
    return read_table(spark, lake, "observations")


def lookup_requests(spark: SparkSession, lake: str) -> DataFrame:
    return read_table(spark, lake, "lookup_requests")


def api_responses(spark: SparkSession, lake: str) -> DataFrame:
    return read_table(spark, lake, "api_responses")


def landing_lines(spark: SparkSession, lake: str) -> DataFrame:
    return read_table(spark, lake, "landing_lines")


def places(spark: SparkSession, lake: str) -> DataFrame:
    return read_table(spark, lake, "places")
