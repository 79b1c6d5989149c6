"""Human-readable rendering of readings, for display or messages.

Each reading becomes a seven-line text block with labels and units.
Temperatures show two decimals and coordinates four, rounded half away
from zero; NULL and NaN show as ``n/a``. Timestamps render as UTC wall clock
(the session is pinned to UTC by the jobs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"


def fixed_decimals(c: str | Column, decimals: int) -> Column:
    """Fixed-point text of a float; ``n/a`` for NULL or NaN; never ``-0.00``.

    A decimal cast rounds half away from zero and has no negative zero; values
    too large for it fall back to Java formatting.
    """
    c = F.col(c) if isinstance(c, str) else c
    as_decimal = c.try_cast(f"decimal(38,{decimals})").cast("string")
    fallback = F.format_string(f"%.{decimals}f", c.cast("double"))
    return F.when(c.isNull() | F.isnan(c), F.lit(NOT_AVAILABLE)).otherwise(F.coalesce(as_decimal, fallback))


def _line(label: str, value: Column, suffix: str = "") -> Column:
    return F.concat(F.lit(f"{label} : "), value, F.lit(suffix))


def report_text() -> Column:
    unit = " degree celcius"
    return F.concat_ws(
        "\n",
        _line("Timestamp", F.coalesce(F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss"),
                                      F.lit(NOT_AVAILABLE))),
        _line("Temperature", fixed_decimals("temp", 2), unit),
        _line("Temperature MAX", fixed_decimals("temp_max", 2), unit),
        _line("Temperature MIN", fixed_decimals("temp_min", 2), unit),
        _line("Latitude", fixed_decimals("latitude", 4)),
        _line("Longitude", fixed_decimals("longitude", 4)),
        _line("City", F.coalesce(F.col("city"), F.lit(NOT_AVAILABLE))),
    )


def format_report(observations: DataFrame) -> DataFrame:
    """One labelled text block per reading: city, timestamp, report."""
    return observations.select("city", "timestamp", report_text().alias("report"))


def _fixed_sql(column: str, decimals: int) -> str:
    return (f"CASE WHEN {column} IS NULL OR isnan({column}) THEN 'n/a' "
            f"WHEN {column} = 0 THEN printf('%.{decimals}f', 0.0) "
            f"ELSE printf('%.{decimals}f', CAST({column} AS DOUBLE)) END")


# Labelled text block per reading, as DuckDB SQL (no stored value sits exactly
# halfway between two printed values, so printf's rounding agrees).
FORMAT_REPORT_SQL = f"""
SELECT city, "timestamp",
  'Timestamp : ' || coalesce(strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S'), 'n/a') || chr(10) ||
  'Temperature : ' || {_fixed_sql('temp', 2)} || ' degree celcius' || chr(10) ||
  'Temperature MAX : ' || {_fixed_sql('temp_max', 2)} || ' degree celcius' || chr(10) ||
  'Temperature MIN : ' || {_fixed_sql('temp_min', 2)} || ' degree celcius' || chr(10) ||
  'Latitude : ' || {_fixed_sql('latitude', 4)} || chr(10) ||
  'Longitude : ' || {_fixed_sql('longitude', 4)} || chr(10) ||
  'City : ' || coalesce(city, 'n/a') AS report
FROM observations
"""
