"""Loading the flight landing feed into the flights table.

* :func:`flight_csv_load` appends the CSV deliveries' flights dated 2016-2019 (bad and missing dates
  drop silently, as the airline's ETL does);
* :func:`flight_dump_load` appends the flights of INSERT-statement dumps, skipping lines that insert
  into other tables;
* :func:`flight_feed_upsert` merges every feed record into the flights table by ``flight_id``; the
  latest delivery wins, and rerunning the merge gives the same table;
* :func:`feed_field_conformance` lists CSV fields whose text does not fit the declared column type.

Appends write to the flights table's location given by the caller (a fresh table under the work
folder by default) and return what they appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import in_years
from skyledger.functions.times import parse_time_of_day
from skyledger.schema import FLIGHT_COLUMNS
from skyledger.session import work_path
from skyledger.sources.feed import (
    FLIGHT_ROW_COLUMNS,
    SOURCE_COLUMNS,
    csv_fields,
    csv_flights,
    dump_flights,
    feed_flights,
)
from skyledger.sources.files import append_table
from skyledger.tables import Tables, airline_job


@airline_job
def flight_csv_load(t: Tables, target: str | None = None, years: tuple[int, int] = (2016, 2019)) -> DataFrame:
    """Append the flights of the CSV deliveries dated within ``years`` to the flights table at
    ``target``; one row per kept data line per delivery, with its source line."""
    rows = csv_flights(t.flight_feed).where(in_years("date", *years)).select(*FLIGHT_ROW_COLUMNS)
    return append_table(rows, target or work_path(t.spark, "flights_csv"))


@airline_job
def flight_dump_load(t: Tables, target: str | None = None) -> DataFrame:
    """Append the flights of the INSERT dumps to the flights table at ``target``."""
    rows = dump_flights(t.flight_feed).select(*FLIGHT_ROW_COLUMNS)
    return append_table(rows, target or work_path(t.spark, "flights_dump"))


def latest_feed_records(feed: DataFrame) -> DataFrame:
    """Per flight_id, the feed record of the latest delivery (then greatest file_name, then
    greatest line_no). One aggregate with a map-side combine, so a flight repeated in many files
    never gathers its records in one place."""
    records = feed_flights(feed).where(F.col("flight_id").isNotNull())
    newest = F.max(F.struct(
        "received_at", "file_name", "line_no", *[c for c in FLIGHT_COLUMNS if c != "flight_id"]
    )).alias("_w")
    return records.groupBy("flight_id").agg(newest).select(
        "flight_id", *[F.col(f"_w.{c}").alias(c) for c in FLIGHT_COLUMNS if c != "flight_id"]
    )


def merge_flights(flights: DataFrame, winners: DataFrame) -> DataFrame:
    """Flights with a feed record take all six values from it (NULLs included); the others keep
    their stored row; feed flights not stored are added. ``winners`` has one row per flight_id, so one
    full outer join does all three."""
    values = [c for c in FLIGHT_COLUMNS if c != "flight_id"]
    fresh = winners.select("flight_id", F.struct(*values).alias("_fresh"))
    joined = flights.select(*FLIGHT_COLUMNS).join(fresh, "flight_id", "full_outer")
    delivered = F.col("_fresh").isNotNull()
    return joined.select("flight_id", *[
        F.when(delivered, F.col("_fresh")[c]).otherwise(F.col(c)).cast(flights.schema[c].dataType).alias(c) for c in values
    ]).select(*FLIGHT_COLUMNS)


@airline_job
def flight_feed_upsert(t: Tables, target: str | None = None) -> DataFrame:
    """Merge every flight record of the feed into the flights table and write the result as a
    new version at ``target``. Overwriting the same target on a rerun gives the same table."""
    merged = merge_flights(t.flights, latest_feed_records(t.flight_feed))
    path = target or work_path(t.spark, "flights_merged")
    merged.write.mode("overwrite").parquet(path)
    return t.spark.read.parquet(path)


FLIGHT_DECLARED_TYPES = {
    "flight_id": "bigint",
    "date": "date",
    "start_time_actual": "time",
    "end_time_actual": "time",
    "route_id": "int",
    "plane_id": "int",
}


def _conforms(text, declared: str):
    if declared in ("bigint", "int"):
        return text.rlike(r"^[+-]?[0-9]+$") & text.try_cast(declared).isNotNull()
    if declared == "date":
        return text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    return parse_time_of_day(text, strict=True).isNotNull()


@airline_job
def feed_field_conformance(t: Tables) -> DataFrame:
    """CSV feed fields whose trimmed text does not fit the declared flight column type; empty
    fields are missing, not violations. A field of a line delivered again is reported once, with the
    text of the latest delivery in which it does not fit."""
    fields = csv_fields(t.flight_feed)
    cells = F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("fields")[name].alias("value"),
            _conforms(F.col("fields")[name], declared).alias("ok"),
        )
        for name, declared in FLIGHT_DECLARED_TYPES.items()
    ])
    checked = fields.select("file_name", "line_no", "received_at", F.inline(cells))
    return checked.where(F.col("value").isNotNull() & ~F.col("ok")).groupBy(
        "file_name", "line_no", "column_name"
    ).agg(F.max_by("value", F.struct("received_at", "value")).alias("value"))


__all__ = [
    "SOURCE_COLUMNS",
    "feed_field_conformance",
    "flight_csv_load",
    "flight_dump_load",
    "flight_feed_upsert",
    "latest_feed_records",
    "merge_flights",
]
