"""Write guards of the airline tables, as checks on a proposed change.

Each guard returns the violating rows of a change and carries the message a rejected write reports;
:func:`skyledger.operators.changes.apply_all_or_nothing` turns violations into a rejection of the
whole batch. Guards that compare with stored data (first-name lengths, list fares) read the stored
table for every batch.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import in_years, text_length
from skyledger.operators.changes import (
    Change,
    ChangeRejected,
    Guard,
    apply_all_or_nothing,
    delete,
    insert,
    update_where,
)
from skyledger.operators.quality import still_referenced
from skyledger.session import work_path
from skyledger.tables import Tables, airline_job

FLIGHT_DATE_MESSAGE = "Flight dates must be between 2016 and 2019"
READ_ONLY_MESSAGE = "Insertion, modification, or deletion of rows not allowed"
FARE_MESSAGE = "Final price cannot deviate more than 20%"
NAME_LENGTH_MESSAGE = "Input or update of first_name values is restricted"
PURGE_MESSAGE = "Flights still referenced by tickets cannot be deleted"


# ---------------------------------------------------------------- flight dates


def flight_date_violations(rows: DataFrame, years: tuple[int, int] = (2016, 2019)) -> DataFrame:
    """Flights dated outside ``years``; a NULL date passes."""
    return rows.where(F.col("date").isNotNull() & ~in_years("date", *years)).select("flight_id", "date")


def flight_date_guard_for(rows: DataFrame, years: tuple[int, int] = (2016, 2019)) -> Guard:
    return Guard("flight_date", FLIGHT_DATE_MESSAGE, flight_date_violations(rows, years))


def record_rejection(spark, target: str, rule: str, message: str) -> None:
    """Record a rejected write (rule and message) in the rejection log at ``target``."""
    spark.createDataFrame([(rule, message)], "rule string, message string").write.mode("append").parquet(target)


@airline_job
def flight_date_guard(t: Tables, years: tuple[int, int] = (2016, 2019), target: str | None = None) -> DataFrame:
    """The flights table offered as one write to ``target``: written whole when every date lies
    within ``years`` (a NULL date passes), else rejected whole with the flight-date message and the
    rejection recorded. Returns the violating rows."""
    target = target or work_path(t.spark, "flights_guarded")
    try:
        write_flights_guarded(t.flights, target, years)
    except ChangeRejected as rejected:
        record_rejection(t.spark, f"{target}_rejections", rejected.rule, rejected.message)
    return flight_date_violations(t.flights, years)


FLIGHT_DATE_GUARD_SQL = """
SELECT flight_id, date FROM flights
WHERE date IS NOT NULL AND (date < DATE '2016-01-01' OR date > DATE '2019-12-31')
"""


def write_flights_guarded(batch: DataFrame, target: str, years: tuple[int, int] = (2016, 2019)) -> DataFrame:
    """Append-style load of a flights batch: written whole to ``target`` or rejected whole."""
    change = Change("flights", "INSERT", batch, None, batch)
    return apply_all_or_nothing(change, [flight_date_guard_for(batch, years)], target)


# ---------------------------------------------------------------- read-only planes


def read_only_violations(change: Change) -> DataFrame:
    """Every row touched by a change of a read-only table, and one row with a NULL key when the
    change touches no row: the table refuses the statement itself, not only its rows."""
    images = [img for img in (change.before, change.after) if img is not None]
    touched = images[0]
    for img in images[1:]:
        touched = touched.unionByName(img)
    keyed = touched.select(F.col(touched.columns[0]).alias("row_key")).distinct()
    statement = keyed.sparkSession.range(1).select(F.lit(None).cast(keyed.schema[0].dataType).alias("row_key"))
    rows = keyed.unionByName(statement)
    return rows.select(
        F.lit(change.table).alias("table_name"), F.lit(change.operation).alias("operation"), "row_key",
        F.lit(READ_ONLY_MESSAGE).alias("message"),
    )


def read_only_guard_for(change: Change) -> Guard:
    return Guard("read_only", READ_ONLY_MESSAGE, read_only_violations(change))


@airline_job
def plane_read_only_guard(t: Tables) -> DataFrame:
    """The planes table is read-only: this job proposes the routine changes a fleet team makes
    (fill missing brands with the declared default, move first-use dates that precede fabrication
    to the fabrication date, retire planes without a usable capacity, an insert of no rows) and
    returns what the guard rejects for each: every touched row, and the statement itself even when
    it touches no row."""
    planes = t.planes
    changes = [
        update_where("planes", planes, F.col("brand").isNull(), {"brand": F.lit("Unknown")}),
        update_where(
            "planes", planes, F.col("first_use_date") < F.col("fabrication_date"),
            {"first_use_date": F.col("fabrication_date")},
        ),
        delete("planes", planes, F.coalesce(F.col("capacity"), F.lit(0)) <= 0),
        insert("planes", planes, planes.where(F.lit(False))),
    ]
    found = [read_only_violations(c) for c in changes]
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- first-name length


def name_length_violations(batch: DataFrame, stored: DataFrame, column: str = "first_name") -> DataFrame:
    """Batch rows whose name length (trailing spaces removed) lies outside the range of lengths
    already stored; with no stored name nothing violates, and a NULL name passes."""
    bounds = stored.where(F.col(column).isNotNull()).agg(
        F.min(text_length(column)).alias("lo"), F.max(text_length(column)).alias("hi")
    )
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    length = text_length(column)
    return batch.where((length < lo) | (length > hi)).select(
        "customer_id", column, length.cast("int").alias("name_length")
    )


@airline_job
def customer_name_length_guard(
    t: Tables, stored_before: dt.date = dt.date(2019, 1, 1), target: str | None = None
) -> DataFrame:
    """Customers registered on or after ``stored_before`` (or with no start date) are the batch;
    earlier ones are stored. The batch is inserted into the customers table at ``target`` unless a
    first name is shorter or longer than every stored first name; then the insert is rejected whole
    with the name-length message and the rejection recorded. Returns the violating rows."""
    c = t.customers
    stored = c.where(F.col("start_date") < F.lit(stored_before))
    batch = c.where(~F.coalesce(F.col("start_date") < F.lit(stored_before), F.lit(False)))
    found = name_length_violations(batch, stored)
    target = target or work_path(t.spark, "customers_guarded")
    change = insert("customers", stored, batch)
    try:
        apply_all_or_nothing(change, [Guard("name_length", NAME_LENGTH_MESSAGE, found)], target)
    except ChangeRejected as rejected:
        record_rejection(t.spark, f"{target}_rejections", rejected.rule, rejected.message)
    return found


CUSTOMER_NAME_LENGTH_GUARD_SQL = """
WITH s AS (SELECT MIN(length(rtrim(first_name))) AS lo, MAX(length(rtrim(first_name))) AS hi
           FROM customers WHERE start_date < DATE '2019-01-01' AND first_name IS NOT NULL)
SELECT customer_id, first_name, CAST(length(rtrim(first_name)) AS INT) AS name_length
FROM customers, s
WHERE NOT COALESCE(start_date < DATE '2019-01-01', false)
  AND (length(rtrim(first_name)) < s.lo OR length(rtrim(first_name)) > s.hi)
"""


# ---------------------------------------------------------------- list fares


def fare_guard_violations(updates: DataFrame, flights: DataFrame, fares: DataFrame, tolerance: str = "0.2") -> DataFrame:
    """Ticket updates (``change_id``, ``before``, ``after`` images) whose new price deviates more
    than ``tolerance`` x price from some list fare of the stored route and cabin, whatever the
    fare's dates. Exactly ``tolerance``, a NULL new price, an unknown flight or no fare passes."""
    per_key = (
        fares.where(F.col("price").isNotNull())
        .groupBy("route_id", "cabin_type_id")
        .agg(
            F.collect_list("price").alias("prices"),
            F.min("price").alias("min_fare"), F.max("price").alias("max_fare"),
        )
    )
    stored = updates.select(
        "change_id",
        F.col("before.ticket_id").alias("ticket_id"),
        F.col("before.flight_id").alias("flight_id"),
        F.col("before.cabin_type_id").alias("cabin_type_id"),
        F.col("after.final_price").alias("new_price"),
    ).where(F.col("new_price").isNotNull())
    tol = F.lit(Decimal(tolerance))
    priced = (
        stored.join(flights.select("flight_id", "route_id"), "flight_id")
        .join(per_key, ["route_id", "cabin_type_id"])
        .where(F.exists("prices", lambda p: F.abs(F.col("new_price") - p) > tol * p))
    )
    return priced.select("change_id", "ticket_id", "new_price", "min_fare", "max_fare")


def ticket_updates(changes: DataFrame) -> DataFrame:
    """UPDATE records of the ticket change feed, each change once."""
    return changes.where(F.col("operation") == "UPDATE").dropDuplicates(["change_id"])


@airline_job
def ticket_fare_guard(t: Tables, tolerance: str = "0.2", target: str | None = None) -> DataFrame:
    """Ticket price updates of the change feed that the list-fare guard rejects. Each rejected
    change is recorded with the fare message in the rejection log at ``target``."""
    found = fare_guard_violations(ticket_updates(t.ticket_changes), t.flights, t.routes_cabin_types, tolerance)
    log = found.select("change_id", "ticket_id", "new_price", F.lit(FARE_MESSAGE).alias("message"))
    log.write.mode("append").parquet(target or work_path(t.spark, "fare_rejections"))
    return found


TICKET_FARE_GUARD_SQL = """
WITH u AS (SELECT DISTINCT change_id, before.ticket_id AS ticket_id, before.flight_id AS flight_id,
                  before.cabin_type_id AS cabin_type_id, after.final_price AS new_price
           FROM ticket_changes WHERE operation = 'UPDATE' AND after.final_price IS NOT NULL),
j AS (SELECT u.change_id, u.ticket_id, u.new_price, rc.price
      FROM u JOIN flights f ON f.flight_id = u.flight_id
      JOIN routes_cabin_types rc ON rc.route_id = f.route_id AND rc.cabin_type_id = u.cabin_type_id
      WHERE rc.price IS NOT NULL)
SELECT change_id, ticket_id, new_price,
       CAST(MIN(price) AS DECIMAL(10,2)) AS min_fare, CAST(MAX(price) AS DECIMAL(10,2)) AS max_fare
FROM j GROUP BY change_id, ticket_id, new_price
HAVING SUM(CASE WHEN abs(new_price - price) > 0.2 * price THEN 1 ELSE 0 END) > 0
"""


# ---------------------------------------------------------------- purging old flights


def old_flights(flights: DataFrame, years: tuple[int, int] = (2016, 2019)) -> DataFrame:
    return flights.where(F.col("date").isNotNull() & ~in_years("date", *years))


def purge_blockers(t: Tables, years: tuple[int, int] = (2016, 2019)) -> DataFrame:
    """Flights dated outside ``years`` that tickets still reference, with how many distinct
    tickets do."""
    removed = old_flights(t.flights, years).select("flight_id", "date")
    blocking = still_referenced(removed, "flight_id", t.tickets, "flight_id")
    counts = (
        t.tickets.join(blocking.select("flight_id"), "flight_id", "left_semi")
        .groupBy("flight_id")
        .agg(F.count_distinct("ticket_id").alias("referencing_tickets"))
    )
    return blocking.join(counts, "flight_id")


@airline_job
def flight_purge_blocked(t: Tables, years: tuple[int, int] = (2016, 2019), target: str | None = None) -> DataFrame:
    """Try to purge the flights dated outside ``years``: a flight still referenced by a ticket
    blocks the delete (no key cascades), and then the whole delete is rejected and recorded;
    otherwise the new flights table is written to ``target``. Returns the blocking flights."""
    target = target or work_path(t.spark, "flights_purged")
    try:
        purge_old_flights(t, target, years)
    except ChangeRejected as rejected:
        record_rejection(t.spark, f"{target}_rejections", rejected.rule, rejected.message)
    return purge_blockers(t, years)


FLIGHT_PURGE_BLOCKED_SQL = """
SELECT f.flight_id, f.date, CAST(COUNT(DISTINCT t.ticket_id) AS BIGINT) AS referencing_tickets
FROM flights f JOIN tickets t ON t.flight_id = f.flight_id
WHERE f.date IS NOT NULL AND (f.date < DATE '2016-01-01' OR f.date > DATE '2019-12-31')
GROUP BY f.flight_id, f.date
"""


def purge_old_flights(t: Tables, target: str | None = None, years: tuple[int, int] = (2016, 2019)) -> DataFrame:
    """Delete flights dated outside ``years``, all or nothing: if any is still referenced by a
    ticket the delete is rejected whole; otherwise the new flights table is written to ``target``."""
    change = delete("flights", t.flights, F.col("date").isNotNull() & ~in_years("date", *years))
    blockers = purge_blockers(t, years)
    guard = Guard("restrict_delete", PURGE_MESSAGE, blockers)
    return apply_all_or_nothing(change, [guard], target or work_path(t.spark, "flights"))


__all__ = [
    "ChangeRejected",
    "customer_name_length_guard",
    "fare_guard_violations",
    "flight_date_guard",
    "flight_purge_blocked",
    "name_length_violations",
    "plane_read_only_guard",
    "purge_old_flights",
    "read_only_guard_for",
    "ticket_fare_guard",
    "write_flights_guarded",
]
