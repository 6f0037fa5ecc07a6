"""Edits of stored tables that return the changed table, the added rows or their audit entries.

* :func:`ticket_price_updates_apply` sets the prices that pass the list-fare guard;
* :func:`missing_customers_insert` creates the customers that tickets name but nobody registered;
* :func:`unsold_flights_purge` deletes flights outside the reporting years that no ticket needs;
* :func:`flight_merge_audit` logs, column by column, what merging the landing feed changes in flights.

A changed table is written as a new version; the stored one is left as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.audit import audit_entries, log_entries
from skyledger.plans.guards import FARE_MESSAGE, fare_guard_violations, old_flights, ticket_updates
from skyledger.plans.landing import latest_feed_records
from skyledger.plans.rules import fill_defaults
from skyledger.schema import FLIGHT_COLUMNS, FLIGHTS, TICKET_COLUMNS
from skyledger.session import work_path
from skyledger.sources.files import append_table
from skyledger.tables import Tables, airline_job


def priced_tickets(tickets: DataFrame, latest: DataFrame) -> DataFrame:
    """Distinct tickets with the prices of ``latest`` (``ticket_id`` and a struct ``_latest`` with ``new_price``).
    Tickets are shuffled once, by their id, both to leave out copies and to meet their prices."""
    stored = tickets.select(*TICKET_COLUMNS).repartition("ticket_id").distinct()
    price = F.when(F.col("_latest").isNotNull(), F.col("_latest.new_price")).otherwise(F.col("final_price"))
    return stored.join(latest, "ticket_id", "left").withColumn("final_price", price).select(*TICKET_COLUMNS)


@airline_job
def ticket_price_updates_apply(
    t: Tables, tolerance: str = "0.2", target: str | None = None, rejected_target: str | None = None
) -> DataFrame:
    """Set the prices that the change feed's updates ask for and return the new tickets table.

    An update is judged alone, by the flight and cabin stored for its ticket. Those that deviate too far
    from a list fare are rejected and recorded with the fare message at ``rejected_target``. Of a
    ticket's accepted updates the latest sets its price, also to NULL; nothing else changes. Repeated
    ticket rows become one. ``target`` must be a new folder."""
    asked = ticket_updates(t.ticket_changes).select(
        "change_id", F.col("after.ticket_id").alias("ticket_id"), F.col("after.final_price").alias("new_price")
    )
    sold = t.tickets.select("ticket_id", "flight_id", "cabin_type_id")
    judged = asked.join(sold, "ticket_id").distinct().select(
        "change_id",
        F.struct("ticket_id", "flight_id", "cabin_type_id").alias("before"),
        F.struct(F.col("new_price").alias("final_price")).alias("after"),
    )
    found = fare_guard_violations(judged, t.flights, t.routes_cabin_types, tolerance)
    rejected = append_table(
        found.select("change_id", "ticket_id", "new_price", F.lit(FARE_MESSAGE).alias("message")),
        rejected_target or work_path(t.spark, "price_rejections"),
    )
    latest = (
        asked.join(rejected.select("change_id"), "change_id", "left_anti")
        .groupBy("ticket_id").agg(F.max_by(F.struct("new_price"), "change_id").alias("_latest"))
    )
    path = target or work_path(t.spark, "tickets_priced")
    priced_tickets(t.tickets, latest).write.parquet(path)
    return t.spark.read.parquet(path)


TICKET_PRICE_UPDATES_APPLY_SQL = """
WITH t AS (SELECT DISTINCT * FROM tickets),
u AS (SELECT DISTINCT change_id, after.ticket_id AS ticket_id, after.final_price AS new_price
      FROM ticket_changes WHERE operation = 'UPDATE' AND after IS NOT NULL),
rejected AS (
  SELECT u.change_id FROM u JOIN t ON t.ticket_id = u.ticket_id JOIN flights f ON f.flight_id = t.flight_id
  JOIN routes_cabin_types r ON r.route_id = f.route_id AND r.cabin_type_id = t.cabin_type_id
  WHERE abs(u.new_price - r.price) > 0.2 * r.price),
latest AS (SELECT ticket_id, MAX(change_id) AS change_id FROM u
           WHERE change_id NOT IN (SELECT change_id FROM rejected) GROUP BY ticket_id)
SELECT t.* REPLACE (CASE WHEN l.change_id IS NULL THEN t.final_price ELSE u.new_price END AS final_price)
FROM t LEFT JOIN latest l ON l.ticket_id = t.ticket_id LEFT JOIN u ON u.change_id = l.change_id
"""


@airline_job
def missing_customers_insert(t: Tables, target: str | None = None) -> DataFrame:
    """Append to the customers table at ``target`` a row for every customer that tickets name but the
    table lacks, its omitted columns filled with their declared defaults; returns the new rows.

    Ticket references are reduced to distinct ids before the join, so a busy account is one row."""
    named = t.tickets.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    missing = named.join(t.customers.select("customer_id"), "customer_id", "left_anti")
    return append_table(fill_defaults("customers", missing), target or work_path(t.spark, "customers_added"))


MISSING_CUSTOMERS_INSERT_SQL = """
SELECT DISTINCT customer_id, CAST(NULL AS VARCHAR) AS first_name, CAST(NULL AS VARCHAR) AS last_name,
       CAST(NULL AS DATE) AS birth_date, CAST(NULL AS DATE) AS start_date, CAST(NULL AS VARCHAR) AS email,
       CAST(NULL AS VARCHAR) AS gender, 'N/A' AS phone1, CAST(NULL AS VARCHAR) AS phone2,
       CAST(NULL AS VARCHAR) AS address_line1, CAST(NULL AS VARCHAR) AS address_line2,
       CAST(NULL AS INT) AS zipcode_id, -1 AS city_state_id
FROM tickets t
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = t.customer_id)
"""


@airline_job
def unsold_flights_purge(t: Tables, years: tuple[int, int] = (2016, 2019), target: str | None = None) -> DataFrame:
    """Delete the flights dated outside ``years`` that no ticket references and return the new flights
    table, written to the new folder ``target``. Undated flights stay."""
    old = old_flights(t.flights, years)
    sold = t.tickets.where(F.col("flight_id").isNotNull()).select("flight_id").distinct()
    dated_within = t.flights.where(F.col("date").isNull() | F.year("date").between(*years))
    kept = dated_within.unionByName(old.join(sold, "flight_id", "left_semi")).select(*FLIGHT_COLUMNS)
    path = target or work_path(t.spark, "flights_kept")
    kept.write.parquet(path)
    return t.spark.read.parquet(path)


UNSOLD_FLIGHTS_PURGE_SQL = """
SELECT flight_id, date, start_time_actual, end_time_actual, route_id, plane_id FROM flights
WHERE date IS NULL OR date BETWEEN DATE '2016-01-01' AND DATE '2019-12-31'
   OR flight_id IN (SELECT flight_id FROM tickets WHERE flight_id IS NOT NULL)
"""


@airline_job
def flight_merge_audit(t: Tables, table: str = "flight_audit", station: str = "flight feed") -> DataFrame:
    """Log what merging the landing feed changes in the flights table: every column of an added flight,
    and each column of a stored one whose old and new values are both present and differ.

    The images before and after meet in one join on the flight. Entries are numbered on from those in the
    catalog table ``table`` and appended to it; if it does not exist, it is created in the work folder.
    Returns the new entries without their number, station, user and time."""
    spark = t.spark
    image = F.struct(*FLIGHT_COLUMNS).cast(FLIGHTS)
    # Written first, so that the feed is parsed once and apart from the comparison's filters.
    path = work_path(spark, "feed_flights")
    latest_feed_records(t.flight_feed).write.parquet(path)
    fresh = spark.read.parquet(path).select("flight_id", image.alias("after"))
    stored = t.flights.select("flight_id", image.alias("before"))
    changes = fresh.join(stored, "flight_id", "left").select(
        F.col("flight_id").alias("change_id"), "before", "after",
        F.when(F.col("before").isNull(), "INSERT").otherwise("UPDATE").alias("operation"),
        F.lit(station).alias("station"), F.current_user().alias("username"), F.localtimestamp().alias("changed_at"),
    )
    return log_entries(audit_entries(changes, FLIGHTS, "flights").distinct(), table)
