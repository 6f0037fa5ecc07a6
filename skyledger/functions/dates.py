"""Calendar helpers.

Year filters are written as half-open date ranges (``d >= 'Y-01-01' AND d < 'Y+1-01-01'``) rather
than ``year(d) = Y``: Catalyst pushes the range into the Parquet scan, where row groups whose
min/max statistics miss it are skipped; ``year(d)`` is not pushed down.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The fixed clock of the reports that read "now": ages, rule checks and defaults use it, so a
#: rerun gives the same answer.
AS_OF = dt.datetime(2020, 1, 1, 12, 0, 0)


def as_of_literal(as_of: dt.datetime | dt.date | None = None) -> Column:
    """The report clock as a timestamp literal; ``None`` means the fixed :data:`AS_OF`."""
    value = as_of or AS_OF
    if isinstance(value, dt.datetime):
        return wall_clock(value)
    return F.lit(value)


def wall_clock(value: dt.datetime) -> Column:
    """A timestamp-without-time-zone literal. Built from ISO text, so the session time zone does
    not shift it."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def _as_date(value: dt.datetime | dt.date) -> dt.date:
    return value.date() if isinstance(value, dt.datetime) else value


def in_years(col: str | Column, first_year: int, last_year: int) -> Column:
    """``col`` lies in the calendar years first..last inclusive; NULL dates do not."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(dt.date(first_year, 1, 1))) & (c < F.lit(dt.date(last_year + 1, 1, 1)))


def in_year(col: str | Column, year: int) -> Column:
    return in_years(col, year, year)


def year_diff(start: str | Column, end: str | Column | dt.date | dt.datetime) -> Column:
    """Calendar-year boundaries crossed from ``start`` to ``end``: someone born on 1952-12-31
    is 65 on 2017-01-01. This is the age rule of the airline's reports."""
    s = F.col(start) if isinstance(start, str) else start
    if isinstance(end, (dt.date, dt.datetime)):
        e = F.lit(_as_date(end).year)
    else:
        e = F.year(F.col(end) if isinstance(end, str) else end)
    return e - F.year(s)


def sunday_first_weekday(col: str | Column) -> Column:
    """Day of week of a date, Sunday = 1 to Saturday = 7."""
    return F.dayofweek(F.col(col) if isinstance(col, str) else col)


def iso_weekday(col: str | Column) -> Column:
    """Day of week of a date, Monday = 1 to Sunday = 7 (the ``weekday_id`` numbering)."""
    return F.weekday(F.col(col) if isinstance(col, str) else col) + 1
