"""Time-of-day helpers. Times are integer seconds since midnight."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Last accepted time of day, 23:59:00, in seconds.
LAST_TIME_OF_DAY = 23 * 3600 + 59 * 60

_HMS = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_HMS_FRACTION = r"^([0-9]{1,2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hour_of_day(col: str | Column) -> Column:
    """Hour of a time of day (seconds div 3600); NULL stays NULL."""
    return F.floor(_c(col) / 3600).cast("int")


def time_in_day(col: str | Column, last: int = LAST_TIME_OF_DAY) -> Column:
    """The time lies within 00:00:00..``last``; NULL for a NULL time."""
    c = _c(col)
    return (c >= 0) & (c <= last)


def parse_time_of_day(text: str | Column, strict: bool = False) -> Column:
    """``HH:mm:ss`` text to seconds since midnight, NULL when it does not parse.

    Hours must be 0-23, minutes and seconds 0-59. With ``strict``, the text must be exactly
    ``HH:mm:ss``; otherwise one digit for the hour is accepted, and a fraction of a second
    (``12:50:00.0000000``) is dropped.
    """
    t = F.trim(_c(text))
    pattern = _HMS if strict else _HMS_FRACTION
    h = F.regexp_extract(t, pattern, 1)
    m = F.regexp_extract(t, pattern, 2)
    s = F.regexp_extract(t, pattern, 3)
    ok = t.rlike(pattern) & (h.try_cast("int") <= 23) & (m.try_cast("int") <= 59) & (s.try_cast("int") <= 59)
    seconds = h.try_cast("int") * 3600 + m.try_cast("int") * 60 + s.try_cast("int")
    return F.when(ok, seconds).cast("int")
