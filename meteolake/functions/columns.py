"""Column expressions used across operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that it never wins a maximum or a sort."""
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(col_(ts))
    # Whole days first: a quotient of doubles could round up to the next date.
    midnight = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(F.round(midnight / F.lit(_MICROS_PER_DAY)).cast("int"))


def zone_date(ts: str | Column, zone: str) -> Column:
    """Calendar date of an instant's wall clock in ``zone``.

    ``from_utc_timestamp`` shifts the instant by the zone's offset, so the
    shifted value's UTC date is the local date.
    """
    return utc_date(F.from_utc_timestamp(col_(ts), zone))


def month_of_year(ts: str | Column) -> Column:
    """Month number 1 to 12 of an instant in UTC; NULL stays NULL."""
    return F.month(utc_date(ts))


def year_month(ts: str | Column) -> Column:
    """``yyyy-MM`` text of an instant in UTC; NULL stays NULL."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def readings(observations: DataFrame) -> DataFrame:
    """Observations under their report names, NaN taken as NULL.

    ``city`` becomes ``location`` (the exact string is the identity),
    ``timestamp`` becomes ``date_time`` and the three temperatures become
    ``temperature``, ``max_temperature`` and ``min_temperature``.
    """
    return observations.select(
        F.col("city").alias("location"),
        F.col("timestamp").alias("date_time"),
        nan_to_null("temp").alias("temperature"),
        nan_to_null("temp_max").alias("max_temperature"),
        nan_to_null("temp_min").alias("min_temperature"),
    )


def trim_blanks(c: str | Column) -> Column:
    """Remove outer white space (spaces, tabs, line ends)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def is_blank(c: str | Column) -> Column:
    """NULL, empty or only white space."""
    c = col_(c)
    return c.isNull() | (trim_blanks(c) == F.lit(""))


def normalized_mode(c: str | Column = "mode") -> Column:
    """Lookup mode trimmed and lower-cased; NULL stays NULL."""
    return F.lower(trim_blanks(c))


def plain_number(c: str | Column) -> Column:
    """A double as plain decimal text with the fewest digits that read back
    as the same value, never in exponent form (``51.3127``, ``-7.5``, ``12.0``).
    """
    c = col_(c)
    text = c.cast("string")
    # Spark writes very small and very large doubles in exponent form, such as
    # -1.25E-7: the same digits are put after or before as many zeros.
    sign = F.when(F.startswith(text, F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_extract(text, r"([0-9.]+)E", 1), r"\.0$|\.", "")
    exponent = F.regexp_extract(text, r"E(-?[0-9]+)", 1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    padded = F.rpad(digits, F.greatest(exponent + 1, F.length(digits)), F.lit("0"))
    fraction = F.substr(padded, exponent + 2)
    large = F.concat(F.substr(padded, F.lit(1), exponent + 1), F.lit("."), F.when(fraction == "", F.lit("0")).otherwise(fraction))
    plain = F.concat(sign, F.when(exponent < 0, small).otherwise(large))
    return F.when(F.instr(text, "E") > 0, plain).otherwise(text)
