"""Report-day parsing, per row, with no time-zone shift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.config import DEFAULT_DATE_FORMATS

# A day written as ISO text, optionally followed by a time and an offset.
_ISO_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$"

# Regex that a whole text must match before a declared pattern is tried on it.
_FORMAT_SHAPES = {
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "d/M/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "MM/dd/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
    "yyyyMMdd": r"^[0-9]{8}$",
}


def parse_report_date(
    col: Column | str,
    dtype: T.DataType = T.StringType(),
    formats: Sequence[str] = DEFAULT_DATE_FORMATS,
) -> Column:
    """The calendar day of a report line, or NULL when it has none.

    Dates pass through; timestamps are cut to their written day (a
    ``timestamp_ntz`` never moves). Text must start with a valid ``yyyy-MM-dd``,
    optionally followed by a time and an offset whose day is taken as written,
    or match one of ``formats`` whole. ``Total``, ``2026``, ``2026-02-30``, blank
    and NULL give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.DateType):
        return c
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return c.cast("date")
    text = c.cast("string")
    parsed = F.when(text.rlike(_ISO_PREFIX), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
    for fmt in formats:
        shape = _FORMAT_SHAPES.get(fmt)
        guard = text.rlike(shape) if shape else text.isNotNull()
        parsed = F.coalesce(parsed, F.when(guard, F.try_to_date(text, fmt)))
    return parsed


def day_start(date: Column | str) -> Column:
    """00:00 of a day as a ``timestamp_ntz``."""
    d = F.col(date) if isinstance(date, str) else date
    return F.to_timestamp_ntz(F.date_format(d, "yyyy-MM-dd"), F.lit("yyyy-MM-dd"))
