"""Text helpers.

Names and codes in the airline data are compared the way the airline's database compares them:
case-insensitively and ignoring trailing spaces. ``norm_text`` gives the comparison key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def norm_text(col: str | Column) -> Column:
    """Comparison key of a text value: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(_c(col)))


def text_length(col: str | Column) -> Column:
    """Length in characters without trailing spaces."""
    return F.char_length(F.rtrim(_c(col)))


def to_text(col: str | Column, data_type: T.DataType) -> Column:
    """A value as audit text: integers plain, dates yyyy-MM-dd, decimals with their scale,
    NULL stays NULL."""
    c = _c(col)
    if isinstance(data_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")
