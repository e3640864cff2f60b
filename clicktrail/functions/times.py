"""Time conversions of epoch-microsecond event timestamps.

Dates are computed arithmetically from the microseconds, so the results do not
depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_ts(micros: str | Column = "event_timestamp") -> Column:
    """Epoch microseconds as a timestamp (an instant)."""
    return F.timestamp_micros(_c(micros))


def utc_date(micros: str | Column = "event_timestamp") -> Column:
    """UTC calendar date of epoch microseconds."""
    return F.date_from_unix_date(F.floor(_c(micros) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_date(micros: str | Column = "event_timestamp", offset_hours: int = -5) -> Column:
    """Calendar date at a fixed offset from UTC."""
    shifted = _c(micros) + F.lit(offset_hours * MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(shifted / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(micros: str | Column = "event_timestamp") -> Column:
    """Start of the UTC clock hour containing the instant."""
    hour = F.floor(_c(micros) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hour * F.lit(MICROS_PER_HOUR))


def as_date(value) -> dt.date | None:
    """A date from 'YYYY-MM-DD', 'YYYYMMDD' or a ``datetime.date``; None stays None."""
    return value if value is None or isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def parse_day(value) -> Column:
    """The same as a literal."""
    return F.lit(as_date(value))
