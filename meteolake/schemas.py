"""Declared schemas.

The observation record has seven fields and is applied on read, never
inferred. The payload schema names the parts of a service reply that become
an observation.
"""

from pyspark.sql import types as T

# The seven fields of a landed observation, in landing order.
OBSERVATION_FIELDS = ["timestamp", "temp", "temp_max", "temp_min", "latitude", "longitude", "city"]

OBSERVATION_DDL = (
    "timestamp TIMESTAMP, temp FLOAT, temp_max FLOAT, temp_min FLOAT, "
    "latitude FLOAT, longitude FLOAT, city STRING"
)
OBSERVATION_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("temp", T.FloatType()),
    T.StructField("temp_max", T.FloatType()),
    T.StructField("temp_min", T.FloatType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("city", T.StringType()),
])

# Landed timestamps are UTC wall-clock text with second precision.
LANDING_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Report names of the reading columns (location, time and three temperatures).
READING_COLUMNS = ["location", "date_time", "temperature", "max_temperature", "min_temperature"]

# The parts of a successful service reply that make an observation.
PAYLOAD_DDL = (
    "dt BIGINT, name STRING, "
    "main STRUCT<temp: FLOAT, temp_max: FLOAT, temp_min: FLOAT>, "
    "coord STRUCT<lat: FLOAT, lon: FLOAT>"
)

# Columns shared by the stacked reports and the final dataset.
REPORT_COLUMNS = [
    "report", "location", "date_time", "temperature", "max_temperature", "min_temperature",
    "month_only", "average_temperature", "minimum_temperature",
    "loc_min_temperature", "loc_max_temperature",
]

REPORT_TYPES = {
    "report": "string", "location": "string", "date_time": "timestamp", "temperature": "float",
    "max_temperature": "float", "min_temperature": "float", "month_only": "int",
    "average_temperature": "double", "minimum_temperature": "float",
    "loc_min_temperature": "string", "loc_max_temperature": "string",
}
