"""Parsing the flight landing feed.

Flight files land as raw lines (``file_name``, ``line_no``, ``line``, ``received_at``); one delivery
is one (file_name, received_at). Two kinds of file arrive:

* ``.csv``: line 1 is a header naming the columns in any order; fields are comma-separated and a
  double-quoted field may hold commas, with ``""`` for a quote. Fields are split by a
  regular expression inside the JVM, and matched to columns by the delivery's header, which is
  joined to its data lines by (file_name, received_at).
* ``.sql``: one ``INSERT [dbo].[<table>] (<columns>) VALUES (<values>)`` statement per line, each
  followed by ``GO``; values are ``NULL``, numbers, ``N'text'`` or ``CAST(N'text' AS Date|Time)``.
  Lines are routed by the table they name; values are matched to the listed column names.

Exact copies of a line (a file loaded twice) count once; a redelivery (new ``received_at``) is a new
delivery. All parsing is built-in Spark expressions, so it runs per partition without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import parse_time_of_day
from skyledger.schema import FLIGHT_COLUMNS, FLIGHTS

#: Text date formats accepted when loading flights: ISO first, then US month/day/year.
DATE_FORMATS = ["yyyy-MM-dd", "MM/dd/yyyy"]

SOURCE_COLUMNS = ["file_name", "line_no", "received_at"]


def feed_lines(feed: DataFrame, suffix: str) -> DataFrame:
    """Lines of files ending in ``suffix``, each exact copy once."""
    return feed.where(F.col("file_name").endswith(suffix)).dropDuplicates(
        ["file_name", "line_no", "received_at"]
    )


#: One field and the comma after it: in double quotes, with "" for a quote, or plain. Possessive, so that a long
#: field takes no stack.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'\s*{_QUOTED}[^,]*,|[^,]*,'


def split_csv(line: str | Column) -> Column:
    """A CSV line as an array of trimmed fields, however many; empty fields are NULL. Commas inside
    double quotes do not split, also where spaces stand before the opening quote."""
    c = F.col(line) if isinstance(line, str) else line
    found = F.regexp_extract_all(F.concat(c, F.lit(",")), F.lit(_FIELD), F.lit(0))

    def text(field: Column) -> Column:
        quoted = F.regexp_extract(field, r'^\s*"([^"]*+(?:""[^"]*+)*+)"', 1)
        plain = F.regexp_replace(field, ",$", "")
        return F.nullif(F.trim(F.when(field.rlike(rf'^\s*{_QUOTED}'), F.replace(quoted, F.lit('""'), F.lit('"'))).otherwise(plain)), F.lit(""))

    return F.transform(found, text)


def named_fields(header: Column, cells: Column) -> Column:
    """A map from each column name of a header line to the line's field; of a name that repeats, the
    first column counts. Missing fields are NULL."""
    pairs = F.arrays_zip(header.alias("k"), cells.alias("v"))
    first = F.filter(pairs, lambda p, i: p["k"].isNotNull() & (F.array_position(header, p["k"]) == i + 1))
    return F.map_from_entries(first)


def csv_fields(feed: DataFrame) -> DataFrame:
    """Data lines of CSV deliveries with their fields keyed by header name:
    (file_name, line_no, received_at, fields: map<column, text>)."""
    lines = feed_lines(feed, ".csv").withColumn("_cells", split_csv("line"))
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", "received_at", F.col("_cells").alias("_header")
    )
    data = lines.where(F.col("line_no") > 1)
    joined = data.join(headers, ["file_name", "received_at"])
    fields = named_fields(F.col("_header"), F.col("_cells"))
    return joined.select(*SOURCE_COLUMNS, fields.alias("fields"))


def parse_date(text: str | Column, formats=DATE_FORMATS) -> Column:
    """Text to date in the first matching format; NULL when none matches."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])


def _to_int(text: Column, type_name: str) -> Column:
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(type_name))


def typed_flight(values: Column, dates=DATE_FORMATS) -> list[Column]:
    """The six flight columns from a map of column name to text."""
    return [
        _to_int(values["flight_id"], "bigint").alias("flight_id"),
        parse_date(values["date"], dates).alias("date"),
        parse_time_of_day(values["start_time_actual"]).alias("start_time_actual"),
        parse_time_of_day(values["end_time_actual"]).alias("end_time_actual"),
        _to_int(values["route_id"], "int").alias("route_id"),
        _to_int(values["plane_id"], "int").alias("plane_id"),
    ]


def csv_flights(feed: DataFrame, dates=DATE_FORMATS) -> DataFrame:
    """Flight rows of the CSV deliveries, typed, with their source line; no date filter."""
    fields = csv_fields(feed)
    return fields.select(*typed_flight(F.col("fields"), dates), *SOURCE_COLUMNS, F.col("fields")["date"].alias("_date_text"))


# ---------------------------------------------------------------- INSERT dumps

_INSERT = r"(?s)^\s*INSERT\s+(?:INTO\s+)?\[dbo\]\.\[([A-Za-z0-9_]+)\]\s*\(([^)]*+(?:\)(?!\s*VALUES\s*\()[^)]*+)*+)\)\s*VALUES\s*\((.*)\)\s*;?\s*$"
_VALUE = r"(CAST\(\s*N?'[^']*+(?:''[^']*+)*+'\s+AS\s+\w+(?:\([^)]*\))?\s*\)|N?'[^']*+(?:''[^']*+)*+'|NULL|[+-]?[0-9]+(?:\.[0-9]+)?)"


def _unquote(token: Column) -> Column:
    """The text of one dump value: the literal inside N'..' or CAST(N'..' AS ..), NULL for NULL."""
    inner = F.regexp_extract(token, r"'([^']*+(?:''[^']*+)*+)'", 1)
    text = F.replace(inner, F.lit("''"), F.lit("'"))
    return F.when(token == "NULL", F.lit(None)).when(token.contains("'"), text).otherwise(token)


def parse_statements(rows: DataFrame, text: str, *keep: str) -> DataFrame:
    """The INSERT statements in the column ``text``: ``keep``, the table each names (``table_name``) and a map of
    column to value text (``values``). Other rows are skipped."""
    parsed = rows.select(*keep, *[F.regexp_extract(text, _INSERT, i).alias(name) for i, name in ((1, "table_name"), (2, "_cols"), (3, "_vals"))])
    columns = F.split(F.translate(F.trim("_cols"), "[]", ""), " *, *")
    values = F.transform(F.regexp_extract_all("_vals", F.lit(_VALUE), 1), _unquote)
    return parsed.where(F.col("table_name") != "").select(*keep, "table_name", F.map_from_arrays(columns, F.slice(values, 1, F.size(columns))).alias("values"))


def dump_statements(feed: DataFrame) -> DataFrame:
    """INSERT lines of ``.sql`` deliveries: the table they name and a map of column to value text."""
    return parse_statements(feed_lines(feed, ".sql"), "line", *SOURCE_COLUMNS)


def dump_flights(feed: DataFrame) -> DataFrame:
    """Flight rows of the INSERT dumps (lines of other tables skipped), typed, with source line."""
    stmts = dump_statements(feed).where(F.lower("table_name") == "flights")
    return stmts.select(
        *typed_flight(F.col("values"), ["yyyy-MM-dd"]), *SOURCE_COLUMNS, F.col("values")["date"].alias("_date_text")
    )


def feed_flights(feed: DataFrame) -> DataFrame:
    """Every flight record of the feed, CSV and dump, typed, with its source line."""
    return csv_flights(feed).unionByName(dump_flights(feed))


FLIGHT_ROW_COLUMNS = FLIGHT_COLUMNS + SOURCE_COLUMNS
__all__ = ["FLIGHTS", "FLIGHT_ROW_COLUMNS", "csv_fields", "csv_flights", "dump_flights", "dump_statements", "feed_flights"]
