"""Reusable column expressions and small vectorised helpers."""

from meteolake.functions.columns import (
    is_blank,
    month_of_year,
    nan_to_null,
    normalized_mode,
    plain_number,
    readings,
    trim_blanks,
    utc_date,
    year_month,
    zone_date,
)

__all__ = [
    "is_blank",
    "month_of_year",
    "nan_to_null",
    "normalized_mode",
    "plain_number",
    "readings",
    "trim_blanks",
    "utc_date",
    "year_month",
    "zone_date",
]
