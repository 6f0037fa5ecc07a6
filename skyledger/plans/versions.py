"""The version history of tickets: which row a ticket had between which changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.plans.audit import unique_changes
from skyledger.plans.sales import unique_tickets
from skyledger.schema import TICKET_COLUMNS
from skyledger.tables import Tables, airline_job

#: Changes of one ticket are sorted in blocks of this many change ids, so that a ticket that changes all the
#: time is spread over tasks.
BLOCK_CHANGES = 1_000_000

_VERSION = ["begin_change_id", "end_change_id", "valid_from", "valid_to"]


@airline_job
def ticket_versions(t: Tables, block: int = BLOCK_CHANGES) -> DataFrame:
    """Every version of every ticket with the changes that begin and end it (NULL: it was stored before all
    changes; it is current) and their times.

    A change concerns the ticket it names and the one its new row names; it ends the versions of both that hold
    until then. A new row of an insert or update begins a version of its ticket, also if it alters nothing. To
    see the sales as they stood right after change c, take the versions with ``begin_change_id`` NULL or <= c
    and ``end_change_id`` NULL or > c."""
    touched = F.array_distinct(F.array("ticket_id", F.coalesce("after.ticket_id", "ticket_id")))
    events = unique_changes(t.ticket_changes).select(
        F.explode(touched).alias("id"), "change_id", "changed_at", F.expr(f"change_id div {int(block)}").alias("block"),
        F.when(F.col("operation").isin("INSERT", "UPDATE"), F.col("after")).alias("after"),
    )
    at = F.struct("change_id", "changed_at")
    firsts = events.groupBy("id", "block").agg(F.min(at).alias("first"))
    later = firsts.withColumn("next_block", F.lead("first").over(Window.partitionBy("id").orderBy("block"))).where("next_block is not null")
    follows = F.lead(at).over(Window.partitionBy("id", "block").orderBy("change_id"))
    changed = (
        events.withColumn("following", follows).join(later.select("id", "block", "next_block"), ["id", "block"], "left")
        .where(F.col("after.ticket_id") == F.col("id")).withColumn("end", F.coalesce("following", "next_block"))
        .select("after.*", F.col("change_id").alias("begin_change_id"), F.col("end.change_id").alias("end_change_id"),
                F.col("changed_at").alias("valid_from"), F.col("end.changed_at").alias("valid_to"))
    )
    ends = firsts.groupBy(F.col("id").alias("ticket_id")).agg(F.min("first").alias("end"))
    stored = unique_tickets(t.tickets, TICKET_COLUMNS).join(ends, "ticket_id", "left").select(
        *TICKET_COLUMNS, F.lit(None).cast("long").alias("begin_change_id"), F.col("end.change_id").alias("end_change_id"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.col("end.changed_at").alias("valid_to"),
    )
    return stored.unionByName(changed.select(*TICKET_COLUMNS, *_VERSION))


TICKET_VERSIONS_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM ticket_changes),
e AS (SELECT ticket_id AS id, change_id, changed_at FROM c
      UNION SELECT after.ticket_id, change_id, changed_at FROM c WHERE after.ticket_id IS NOT NULL),
n AS (SELECT *, lead(change_id) OVER w AS end_id, lead(changed_at) OVER w AS end_at FROM e WINDOW w AS (PARTITION BY id ORDER BY change_id))
SELECT t.*, CAST(NULL AS BIGINT) AS begin_change_id, f.change_id AS end_change_id, CAST(NULL AS TIMESTAMP) AS valid_from, f.changed_at AS valid_to
FROM (SELECT DISTINCT * FROM tickets) t
LEFT JOIN (SELECT id, min(change_id) AS change_id, arg_min(changed_at, change_id) AS changed_at FROM e GROUP BY id) f ON f.id = t.ticket_id
UNION ALL
SELECT c.after.ticket_id, c.after.flight_id, c.after.customer_id, c.after.employee_id, c.after.purchase_date, c.after.purchase_time,
       c.after.boarding_date, c.after.boarding_time, c.after.purchase_location_id, c.after.cabin_type_id, c.after.discount_id,
       c.after.final_price, c.after.payment_type_id, c.change_id, n.end_id, c.changed_at, n.end_at
FROM c JOIN n ON n.change_id = c.change_id AND n.id = c.after.ticket_id
WHERE c.operation IN ('INSERT', 'UPDATE')
"""
