"""Date and duration expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400


def utc_day(instant: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return elapsed seconds with microsecond precision, or null if a timestamp is null or ``start`` is after ``end``."""
    micros = unix_micros(end) - unix_micros(start)
    return when(micros >= 0, micros / 1e6)
