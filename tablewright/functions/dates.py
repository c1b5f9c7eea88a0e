"""Date and time Column transforms."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts: Spark pattern and the regular expression its text must match
# as a whole, so partial or padded input is never accepted.
DATE_LAYOUTS = {
    "dd.MM.yyyy": r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "dd/MM/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, patterns: Sequence[str] = ("dd.MM.yyyy", "yyyy-MM-dd")) -> Column:
    """Text -> date by the first pattern that matches the whole text and names a real day.

    Anything else (``'31.02.2024'``, ``'н/д'``, ``''``, surrounding spaces) is NULL.
    """
    x = _col(c)
    expr = None
    for pattern in patterns:
        shape = DATE_LAYOUTS.get(pattern)
        parsed = F.try_to_date(x, pattern)
        guarded = F.when(x.rlike(shape), parsed) if shape else parsed
        expr = guarded if expr is None else F.coalesce(expr, guarded)
    return expr


_UTC_FIELDS = re.compile(r"(yyyy|MM|dd|HH|mm|ss)")


def format_utc(ts: Column | str, pattern: str) -> Column:
    """Format a timestamp as UTC wall-clock text, whatever the session time zone.

    ``pattern`` may use yyyy, MM, dd, HH, mm and ss; anything else is literal text. The
    fields come from the epoch seconds by arithmetic (day number -> calendar date,
    seconds of the day -> clock), so no zone rule, daylight saving included, takes part.
    """
    secs = F.unix_seconds(_col(ts))
    days = F.floor(secs / F.lit(86400))
    clock = secs - days * F.lit(86400)
    day = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    fields = {
        "yyyy": F.lpad(F.year(day).cast("string"), 4, "0"),
        "MM": F.lpad(F.month(day).cast("string"), 2, "0"),
        "dd": F.lpad(F.dayofmonth(day).cast("string"), 2, "0"),
        "HH": F.lpad((clock / 3600).cast("int").cast("string"), 2, "0"),
        "mm": F.lpad(((clock % 3600) / 60).cast("int").cast("string"), 2, "0"),
        "ss": F.lpad((clock % 60).cast("int").cast("string"), 2, "0"),
    }
    parts = [fields[p] if p in fields else F.lit(p) for p in _UTC_FIELDS.split(pattern) if p]
    return F.when(_col(ts).isNotNull(), F.concat(*parts))


def utc_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to its UTC hour (hours are whole in every zone offset used here)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def offset_seconds(text: Column | str) -> Column:
    """``'+HH:MM'`` / ``'-HH:MM'`` -> signed seconds; anything else is NULL."""
    x = _col(text)
    seconds = (F.substring(x, 2, 2).try_cast("int") * 60 + F.substring(x, 5, 2).try_cast("int")) * 60
    return F.when(x.rlike(r"^[+-][0-9]{2}:[0-9]{2}$"), F.when(x.startswith("-"), -seconds).otherwise(seconds))


def offset_text(seconds: Column | str) -> Column:
    """Signed seconds -> ``'+HH:MM'`` / ``'-HH:MM'``; 0 gives ``'+00:00'``; NULL stays NULL."""
    s = _col(seconds).cast("long")
    a = F.abs(s)
    text = F.format_string("%s%02d:%02d", F.when(s < 0, F.lit("-")).otherwise(F.lit("+")),
                           (a / 3600).cast("long"), ((a % 3600) / 60).cast("long"))
    return F.when(s.isNotNull(), text)
