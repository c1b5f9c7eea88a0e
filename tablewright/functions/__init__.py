"""Column -> Column transforms. All are built-in Spark expressions (no Python UDFs)."""

from tablewright.functions.dates import format_utc, offset_text, parse_date, utc_hour
from tablewright.functions.numbers import (band, celsius_from_kelvin, lenient_double,
                                           lenient_int, to_years)

__all__ = [
    "band", "celsius_from_kelvin", "format_utc",
    "lenient_double", "lenient_int", "offset_text", "parse_date", "to_years",
    "utc_hour",
]
