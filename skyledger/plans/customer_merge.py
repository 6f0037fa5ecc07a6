"""Merging customers who are registered twice under one email.

Emails that differ by case or trailing spaces only are one person's. The smallest customer_id of such a group
stays; the others are deleted and their tickets pass to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.changes import Guard
from skyledger.plans.audit import audit_entries, log_entries
from skyledger.schema import CUSTOMERS, TICKET_COLUMNS
from skyledger.session import work_path
from skyledger.sources.releases import Release
from skyledger.tables import Tables, airline_job


def merged_into(customers: DataFrame) -> DataFrame:
    """(customer_id, keeper_id) of every customer that is deleted. Customers without an email match nobody."""
    email = F.upper(F.rtrim("email"))
    named = customers.select("customer_id", email.alias("email")).where("email != ''")
    keepers = named.groupBy("email").agg(F.min("customer_id").alias("keeper_id"), F.count("*").alias("n")).where("n > 1")
    return named.join(keepers, "email").where("customer_id != keeper_id").select("customer_id", "keeper_id")


def _moved(tickets: DataFrame, merges: DataFrame) -> DataFrame:
    """All tickets, repeated rows too, with ``keeper_id`` where their customer was merged. Tickets without a
    customer stay out of the join, where they would all have one key."""
    named = tickets.where("customer_id is not null").join(merges, "customer_id", "left")
    return named.unionByName(tickets.where("customer_id is null").withColumn("keeper_id", F.lit(None).cast("long")))


def _stored_merges(customers: DataFrame) -> DataFrame:
    path = work_path(customers.sparkSession, "customer_merges")
    merged_into(customers).write.parquet(path)
    return customers.sparkSession.read.parquet(path)


def _customers_left(customers: DataFrame, merges: DataFrame) -> DataFrame:
    return customers.join(merges, "customer_id", "left_anti").select(*CUSTOMERS.names)


def _tickets_passed(tickets: DataFrame, merges: DataFrame) -> DataFrame:
    moved = _moved(tickets.select(*TICKET_COLUMNS), merges)
    return moved.withColumn("customer_id", F.coalesce("keeper_id", "customer_id")).select(*TICKET_COLUMNS)


def _holdings(customers: DataFrame, tickets: DataFrame, merges: DataFrame) -> DataFrame:
    """The customers with how many were merged into each and how many distinct tickets it holds."""
    held = tickets.where("customer_id is not null").groupBy("customer_id").agg(F.count_distinct("ticket_id").alias("tickets"))
    merged = merges.groupBy(F.col("keeper_id").alias("customer_id")).agg(F.count("*").alias("merged_customers"))
    found = customers.join(merged, "customer_id", "left").join(held, "customer_id", "left")
    return found.select(*CUSTOMERS.names, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("merged_customers", "tickets")])


@airline_job
def customer_email_merge(t: Tables, customers_target: str | None = None, tickets_target: str | None = None) -> DataFrame:
    """Write the merged customers table and the tickets table with its new owners, both to new folders, and
    return the customers that stay with how many were merged into each and how many distinct tickets it holds.
    Merging the written tables again changes nothing."""
    spark = t.spark
    merges = _stored_merges(t.customers)
    customers_path = customers_target or work_path(spark, "customers_merged")
    _customers_left(t.customers, merges).write.parquet(customers_path)
    tickets_path = tickets_target or work_path(spark, "tickets_merged")
    _tickets_passed(t.tickets, merges).write.parquet(tickets_path)
    return _holdings(spark.read.parquet(customers_path), spark.read.parquet(tickets_path), merges)


@airline_job
def customer_merge_release(t: Tables, folder: str | None = None) -> DataFrame:
    """Merge customers as :func:`customer_email_merge` does, and publish both tables in the release folder
    ``folder`` at once: no reader ever finds a ticket whose owner is merged away already, or the reverse.

    The tables released there last are merged; where there are none, those of ``t``. Nothing is published if a
    written ticket belongs to a merged customer or an email still stands twice."""
    release = Release(t.spark, folder or work_path(t.spark, "customer_release"))
    before, sold = release.read("customers"), release.read("tickets")
    before, sold = t.customers if before is None else before, t.tickets if sold is None else sold
    merges = _stored_merges(before)
    customers = release.write("customers", _customers_left(before, merges))
    tickets = release.write("tickets", _tickets_passed(sold, merges))
    release.publish([
        Guard("owner_kept", "A ticket belongs to a customer who was merged", tickets.join(merges, "customer_id", "left_semi")),
        Guard("email_once", "Two customers share an email", merged_into(customers)),
    ])
    return _holdings(customers, tickets, merges)


_MERGES = """
WITH named AS (SELECT customer_id, upper(rtrim(email, ' ')) AS e FROM customers WHERE rtrim(email, ' ') <> ''),
keepers AS (SELECT e, min(customer_id) AS keeper_id FROM named GROUP BY e),
merges AS (SELECT customer_id, keeper_id FROM named JOIN keepers USING (e) WHERE customer_id <> keeper_id),
"""

CUSTOMER_EMAIL_MERGE_SQL = _MERGES + """
held AS (SELECT coalesce(keeper_id, t.customer_id) AS customer_id, count(DISTINCT ticket_id) AS n
         FROM tickets t LEFT JOIN merges m ON m.customer_id = t.customer_id GROUP BY 1)
SELECT c.*, (SELECT count(*) FROM merges m WHERE m.keeper_id = c.customer_id) AS merged_customers, coalesce(h.n, 0) AS tickets
FROM customers c LEFT JOIN held h ON h.customer_id = c.customer_id
WHERE c.customer_id NOT IN (SELECT customer_id FROM merges)
"""


@airline_job
def customer_merge_audit(t: Tables, table: str = "customer_merge_audit", station: str = "customer merge") -> DataFrame:
    """Log the merge column by column in the catalog table ``table``: all columns of each deleted customer, and
    the owner of each distinct ticket that changes it. Returns the entries logged now."""
    merges = merged_into(t.customers)
    stamps = [F.lit(station).alias("station"), F.current_user().alias("username"), F.localtimestamp().alias("changed_at")]
    deleted = t.customers.join(merges, "customer_id", "left_semi").select(
        F.col("customer_id").alias("change_id"), F.struct(*CUSTOMERS.names).cast(CUSTOMERS).alias("before"),
        F.lit(None).cast(CUSTOMERS).alias("after"), F.lit("DELETE").alias("operation"), *stamps,
    )
    # Only the owner changes, so an image of two columns is enough.
    owner = "struct<ticket_id: bigint, customer_id: bigint>"
    passed = t.tickets.select("ticket_id", "customer_id").join(merges, "customer_id").dropDuplicates(["ticket_id"]).select(
        F.col("ticket_id").alias("change_id"), F.struct("ticket_id", "customer_id").cast(owner).alias("before"),
        F.struct("ticket_id", F.col("keeper_id").alias("customer_id")).cast(owner).alias("after"), F.lit("UPDATE").alias("operation"), *stamps,
    )
    entries = audit_entries(deleted, CUSTOMERS, "customers").unionByName(audit_entries(passed, passed.schema["after"].dataType, "tickets"))
    return log_entries(entries, table)


CUSTOMER_MERGE_AUDIT_SQL = _MERGES + """
cells AS (UNPIVOT (SELECT customer_id AS id, """ + ", ".join(f"coalesce(CAST({c} AS VARCHAR), chr(1)) AS {c}" for c in CUSTOMERS.names) + """
          FROM customers WHERE customer_id IN (SELECT customer_id FROM merges))
          ON """ + ", ".join(CUSTOMERS.names) + """ INTO NAME col VALUE v)
SELECT 'DELETE' AS aud_operation, 'customers' AS aud_table, CAST(id AS VARCHAR) AS aud_identifier_id, col AS aud_column,
       nullif(v, chr(1)) AS aud_before, CAST(NULL AS VARCHAR) AS aud_after FROM cells
UNION ALL
SELECT DISTINCT 'UPDATE', 'tickets', CAST(ticket_id AS VARCHAR), 'customer_id', CAST(t.customer_id AS VARCHAR), CAST(keeper_id AS VARCHAR)
FROM tickets t JOIN merges m ON m.customer_id = t.customer_id
"""
