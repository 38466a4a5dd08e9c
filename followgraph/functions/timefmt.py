"""Epoch-millisecond times: UTC days and formatted text.

Both helpers are independent of the session time zone: they work on zone-free
``timestamp_ntz`` values counted from the UTC epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Default pattern for event times: year-month-day hour:minute:second.millisecond.
DEFAULT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"

_MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_ntz(epoch_ms: Column | str) -> Column:
    """An epoch-millisecond time as a zone-free UTC wall-clock timestamp."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", _col(epoch_ms), epoch)


def utc_day(epoch_ms: Column | str) -> Column:
    """UTC calendar day of an epoch-millisecond time."""
    return F.date_from_unix_date(F.floor(_col(epoch_ms) / F.lit(_MS_PER_DAY)).cast("int"))


def timestamp_utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return utc_day(F.unix_millis(_col(ts)))


def format_epoch_ms(epoch_ms: Column | str, pattern: str = DEFAULT_TIME_PATTERN) -> Column:
    """An epoch-millisecond time as UTC date-time text in a Spark datetime pattern."""
    return F.date_format(utc_ntz(epoch_ms), pattern)
