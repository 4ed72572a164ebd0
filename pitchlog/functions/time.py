"""Time arithmetic kept in integer microseconds until the last step."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(end: str | Column, start: str | Column) -> Column:
    """``end - start`` in seconds as a double, null when either side is null."""
    e = F.col(end) if isinstance(end, str) else end
    s = F.col(start) if isinstance(start, str) else start
    return (F.unix_micros(e) - F.unix_micros(s)).cast("double") / F.lit(1e6)


def utc_day(time: str | Column) -> Column:
    """The calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def utc_timestamp(text: Column, pattern: str) -> Column:
    """A timestamp from text that gives a time in UTC; null when it does not fit ``pattern``."""
    return F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
