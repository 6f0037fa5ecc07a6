"""Column expressions shared by the jobs.

All helpers return built-in Spark expressions, so they stay inside whole-stage code generation and
let Catalyst push predicates into the Parquet scans.
"""

from skyledger.functions.dates import (
    AS_OF,
    as_of_literal,
    in_year,
    in_years,
    iso_weekday,
    sunday_first_weekday,
    year_diff,
)
from skyledger.functions.text import norm_text, text_length, to_text
from skyledger.functions.times import hour_of_day, parse_time_of_day, time_in_day

__all__ = [
    "AS_OF",
    "as_of_literal",
    "hour_of_day",
    "in_year",
    "in_years",
    "iso_weekday",
    "norm_text",
    "parse_time_of_day",
    "sunday_first_weekday",
    "text_length",
    "time_in_day",
    "to_text",
    "year_diff",
]
