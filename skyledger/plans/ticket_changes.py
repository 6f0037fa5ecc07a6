"""Applying the ticket change feed to the tickets table.

Changes apply in ``change_id`` order: INSERT adds its after row unless the ticket_id exists; UPDATE
replaces the row with ``before.ticket_id`` by the after row (whose ticket_id may differ); DELETE
removes the row with ``before.ticket_id``. A change whose target is absent, or whose new ticket_id is
already taken, is skipped and reported; so is a record that lacks the image it needs (an INSERT
without an after row, a DELETE without a before row, an UPDATE without either).

The feed is applied per ticket without any global ordering:

* Most tickets are only ever changed under their own id. For those, whether a ticket exists before a
  change depends only on its latest earlier INSERT or DELETE (an INSERT leaves the ticket present
  whether or not it applied; a DELETE leaves it absent; an UPDATE changes nothing about presence).
  Windows over change_id blocks of each ticket give that state with built-in expressions (a busy
  ticket's history is split across tasks), and the final row is the after image of the last
  applied INSERT or UPDATE.
* Updates that rewrite a ticket_id link two ids. The ids linked by such updates form connected
  components (found with iterative label propagation). Their changes are hash-partitioned by
  component and sorted, and one pass per partition replays each component in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.operators.graph import connected_components
from skyledger.plans.audit import unique_changes
from skyledger.plans.sales import unique_tickets
from skyledger.schema import TICKET_COLUMNS, TICKETS
from skyledger.session import work_path
from skyledger.tables import Tables, airline_job

SKIPPED = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("operation", T.StringType()),
    T.StructField("ticket_id", T.LongType()),
    T.StructField("reason", T.StringType()),
])


def _prepared(changes: DataFrame) -> DataFrame:
    op = F.col("operation")
    src = F.col("before.ticket_id")
    dst = F.col("after.ticket_id")
    complete = (
        F.when(op == "INSERT", dst.isNotNull())
        .when(op == "DELETE", src.isNotNull())
        .when(op == "UPDATE", src.isNotNull() & dst.isNotNull())
        .otherwise(F.lit(False))
    )
    return unique_changes(changes).select(
        "change_id", "operation",
        src.alias("src"), dst.alias("dst"),
        F.when(op == "INSERT", dst).otherwise(src).alias("key"),
        ((op == "UPDATE") & ~src.eqNullSafe(dst)).alias("rewrite"),
        complete.alias("complete"),
        "after",
    )


#: Width of the change_id blocks that split one ticket's history across tasks.
BLOCK = 1_000_000


def _presence_before(changes: DataFrame) -> DataFrame:
    """Adds ``_marker``, whether the ticket exists after the change if the change alone tells it (an INSERT
    leaves it present, a DELETE absent), and ``_known``, the marker of the ticket's latest earlier change that
    has one. NULL means that the ticket exists if it did before the feed.

    A ticket's history is cut into change_id blocks: each block is scanned by its own task, and
    starts from the last marker of the ticket's earlier blocks, taken from one summary row per
    (ticket, block). A ticket changed a billion times is therefore still spread over many tasks."""
    marker = F.when(F.col("operation") == "INSERT", F.lit(True)).when(F.col("operation") == "DELETE", F.lit(False))
    blocked = changes.withColumn("_blk", F.floor(F.col("change_id") / BLOCK)).withColumn("_marker", marker)
    summary = blocked.groupBy("key", "_blk").agg(
        F.max_by("_marker", F.when(F.col("_marker").isNotNull(), F.col("change_id"))).alias("_blk_last")
    )
    carried = summary.withColumn(
        "_carry",
        F.last("_blk_last", ignorenulls=True).over(
            Window.partitionBy("key").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select("key", "_blk", "_carry")
    within = F.last("_marker", ignorenulls=True).over(
        Window.partitionBy("key", "_blk").orderBy("change_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    return blocked.join(carried, ["key", "_blk"]).withColumn("_known", F.coalesce(within, "_carry")).drop("_blk", "_carry")


def _applies(present: Column) -> Column:
    """Whether a change takes effect, given whether its ticket exists just before it."""
    return F.when(F.col("operation") == "INSERT", ~present).otherwise(present)


def _outcomes(stated: DataFrame) -> DataFrame:
    """What the feed makes of each ticket, for both cases: that it was in the table before (``_if_there``)
    and that it was not (``_if_absent``). Each holds whether the ticket exists in the end and its last new row."""

    def outcome(there: bool) -> Column:
        writes = _applies(F.coalesce("_known", F.lit(there))) & F.col("operation").isin("INSERT", "UPDATE")
        last = F.max_by("_marker", F.when(F.col("_marker").isNotNull(), F.col("change_id")))
        return F.struct(F.coalesce(last, F.lit(there)).alias("exists"), F.max_by("after", F.when(writes, F.col("change_id"))).alias("row"))

    return stated.groupBy("key").agg(outcome(True).alias("_if_there"), outcome(False).alias("_if_absent"))


def _skipped(stated: DataFrame, tickets: DataFrame) -> DataFrame:
    """Changes without effect. Only those before a ticket's first INSERT or DELETE, and that one itself, need
    a look at which tickets there were."""
    undecided = stated.where(F.col("_known").isNull())
    there = tickets.select(F.col("ticket_id").alias("key")).join(undecided.select("key"), "key", "left_semi").distinct()
    looked_up = undecided.drop("_known").join(there.withColumn("_found", F.lit(True)), "key", "left")
    decided = stated.where(F.col("_known").isNotNull()).unionByName(
        looked_up.withColumn("_known", F.col("_found").isNotNull()).drop("_found")
    )
    return decided.where(~_applies(F.col("_known"))).select(
        "change_id", "operation", F.col("key").alias("ticket_id"),
        F.when(F.col("operation") == "INSERT", F.lit("ticket_id exists")).otherwise(F.lit("target absent")).alias("reason"),
    )


_REPLAYED = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("operation", T.StringType()),
    T.StructField("ticket_id", T.LongType()), T.StructField("reason", T.StringType()), T.StructField("row", TICKETS),
])


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay the changes of linked tickets. Rows arrive sorted by component, the stored tickets of each before
    its changes in their order. Gives the skipped changes and, without a ``change_id``, the resulting tickets."""
    schema = to_arrow_schema(_REPLAYED)
    component, state, out = None, {}, []

    def close() -> None:
        out.extend({"row": row} for row in state.values())
        state.clear()

    for batch in batches:
        for at, change_id, op, src, dst, row in zip(*(c.to_pylist() for c in batch.columns)):
            if at != component:
                close()
                component = at
            if op is None:
                state[row["ticket_id"]] = row
                continue
            there = src in state
            if op == "INSERT":
                ok = dst not in state
            else:
                ok = there and (op == "DELETE" or dst == src or dst not in state)
            if ok:
                if op != "INSERT":
                    del state[src]
                if op != "DELETE":
                    state[dst] = row
            else:
                reason = "ticket_id exists" if op == "INSERT" or there else "target absent"
                out.append({"change_id": change_id, "operation": op, "ticket_id": dst if op == "INSERT" else src, "reason": reason})
        yield pa.RecordBatch.from_pylist(out, schema)
        out.clear()
    close()
    yield pa.RecordBatch.from_pylist(out, schema)


def _linked_apply(tickets: DataFrame, changes: DataFrame, components: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Final rows and skipped changes for ids linked by rewriting updates. Both come from one replay, which is
    written to the work folder."""
    spark = tickets.sparkSession
    comp = components.select(F.col("node").alias("key"), "component")
    touched = changes.join(comp, "key").select("component", "change_id", "operation", "src", "dst", F.col("after").cast(TICKETS).alias("row"))
    none = F.lit(None).cast("bigint")
    initial = tickets.join(comp.withColumnRenamed("key", "ticket_id"), "ticket_id").dropDuplicates(["ticket_id"]).select(
        "component", none.alias("change_id"), F.lit(None).cast("string").alias("operation"), none.alias("src"), none.alias("dst"),
        F.struct(*TICKET_COLUMNS).cast(TICKETS).alias("row"),
    )
    # Nulls sort first: a component's stored tickets come before its changes.
    path = work_path(spark, "replayed_changes")
    touched.unionByName(initial).repartition("component").sortWithinPartitions("component", "change_id").mapInArrow(_replay, _REPLAYED).write.parquet(path)
    replayed = spark.read.schema(_REPLAYED).parquet(path)
    return replayed.where("change_id is null").select("row.*"), replayed.where("change_id is not null").drop("row")


def apply_ticket_changes(tickets: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tickets table after the change feed, and the changes that were skipped.

    The feed is reduced to one outcome a ticket, which meets the table in one join; tickets whose ids are
    linked leave the table there and come back as replayed."""
    spark = tickets.sparkSession
    path = work_path(spark, "prepared_changes")
    _prepared(changes).write.parquet(path)
    everything = spark.read.parquet(path)
    malformed = everything.where(~F.col("complete")).select(
        "change_id", "operation", F.coalesce("src", "dst").alias("ticket_id"), F.lit("image missing").alias("reason")
    )
    prepared = everything.where("complete")
    found = connected_components(prepared.where("rewrite").select("src", "dst"), "src", "dst")
    # Written, so that its size is known: few linked ids are sent to the tickets instead of all tickets to them.
    links = work_path(spark, "linked_tickets")
    found.write.parquet(links)
    components = spark.read.schema(found.schema).parquet(links)
    linked = components.select(F.col("node").alias("key"))
    stated = _presence_before(prepared.join(linked, "key", "left_anti"))

    gone = F.struct(F.lit(False).alias("exists"), F.lit(None).cast(prepared.schema["after"].dataType).alias("row"))
    outcomes = _outcomes(stated).unionByName(linked.select("key", gone.alias("_if_there"), gone.alias("_if_absent")))
    base = unique_tickets(tickets, TICKET_COLUMNS)
    # Rows without an id match no change and stay.
    met = base.withColumn("_stored", F.lit(True)).join(outcomes, F.col("ticket_id") == F.col("key"), "full")
    outcome = F.when(F.col("_stored"), F.col("_if_there")).otherwise(F.col("_if_absent"))
    stored = F.struct(*TICKET_COLUMNS).cast(TICKETS)
    settled = met.select(F.col("key").isNull().alias("untouched"), outcome.alias("outcome"), stored.alias("stored"))
    new_row = F.when(F.col("untouched") | F.col("outcome.row").isNull(), F.col("stored"))
    rows = settled.where("untouched or outcome.exists").select(
        F.coalesce(new_row, F.col("outcome.row").cast(TICKETS)).alias("row")
    ).select("row.*")

    linked_rows, linked_skips = _linked_apply(tickets, prepared.join(linked, "key", "left_semi"), components)
    return rows.unionByName(linked_rows), _skipped(stated, tickets).unionByName(linked_skips).unionByName(malformed)


@airline_job
def ticket_changes_apply(t: Tables, target: str | None = None, skipped_target: str | None = None) -> DataFrame:
    """Apply the change feed and write the new tickets table to ``target`` and the skipped changes
    to ``skipped_target`` (fresh tables under the work folder by default); returns the new table."""
    new_tickets, skipped = apply_ticket_changes(t.tickets, t.ticket_changes)
    path = target or work_path(t.spark, "tickets")
    new_tickets.write.mode("overwrite").parquet(path)
    skipped.write.mode("overwrite").parquet(skipped_target or work_path(t.spark, "tickets_skipped"))
    return t.spark.read.parquet(path)


# ---------------------------------------------------------------- day batches, all or nothing

NEGATIVE_PRICE_MESSAGE = "Final price cannot be negative"
PAYMENT_TYPE_MESSAGE = "Payment type must be between 1 and 10"
DISCOUNT_MESSAGE = "Discount must be between 0 and 5"


def change_violations(changes: DataFrame, flights: DataFrame, fares: DataFrame) -> DataFrame:
    """Per change (each once): its batch date and the message of the first rule it breaks, NULL
    when it breaks none. Rules: the list-fare guard on updates, then the after row's price,
    payment type and discount checks (NULLs pass)."""
    from skyledger.plans.guards import FARE_MESSAGE, fare_guard_violations, ticket_updates

    unique = unique_changes(changes)
    fare_hits = fare_guard_violations(ticket_updates(unique), flights, fares).select(
        "change_id", F.lit(True).alias("_fare")
    )
    after = F.col("after")
    message = F.coalesce(
        F.when(F.col("_fare"), F.lit(FARE_MESSAGE)),
        F.when(after["final_price"] < 0, F.lit(NEGATIVE_PRICE_MESSAGE)),
        F.when(~after["payment_type_id"].between(1, 10), F.lit(PAYMENT_TYPE_MESSAGE)),
        F.when(~after["discount_id"].between(0, 5), F.lit(DISCOUNT_MESSAGE)),
    )
    return unique.join(fare_hits, "change_id", "left").select(
        "change_id", F.to_date("changed_at").alias("batch_date"), message.alias("message")
    )


def day_batches(violations: DataFrame) -> DataFrame:
    """Per batch date: changes, violating changes, whether the batch is accepted, and the first
    violation's message (by change_id)."""
    bad = F.col("message").isNotNull()
    return violations.groupBy("batch_date").agg(
        F.count("*").alias("changes"),
        F.count_if(bad).alias("violations"),
        F.min_by("message", F.when(bad, F.col("change_id"))).alias("first_violation"),
    ).withColumn("accepted", F.col("violations") == 0)


def apply_day_batches(t: Tables, target: str, rejected_target: str) -> DataFrame:
    """Apply the accepted days' changes to the tickets table (written to ``target``), record the
    rejected days with their first violation message (``rejected_target``); returns the batches."""
    violations = change_violations(t.ticket_changes, t.flights, t.routes_cabin_types).cache()
    batches = day_batches(violations).cache()
    accepted_ids = violations.join(batches.where("accepted").select("batch_date"), "batch_date", "left_semi")
    accepted = unique_changes(t.ticket_changes).join(accepted_ids.select("change_id"), "change_id", "left_semi")
    new_tickets, skipped = apply_ticket_changes(t.tickets, accepted)
    new_tickets.write.mode("overwrite").parquet(target)
    batches.where(~F.col("accepted")).select("batch_date", "changes", "violations", "first_violation").write.mode(
        "overwrite"
    ).parquet(rejected_target)
    return batches


@airline_job
def daily_change_batches_guarded(t: Tables, target: str | None = None, rejected_target: str | None = None) -> DataFrame:
    """One batch per calendar day of the change feed, applied all or nothing: a day with any
    violating change is rejected whole and recorded; accepted days change the tickets table."""
    batches = apply_day_batches(
        t, target or work_path(t.spark, "tickets_daily"), rejected_target or work_path(t.spark, "rejected_days")
    )
    return batches.select("batch_date", "changes", "violations", "accepted")


DAILY_CHANGE_BATCHES_GUARDED_SQL = """
WITH c AS (SELECT DISTINCT * FROM ticket_changes),
fare AS (
  SELECT DISTINCT c.change_id FROM c
  JOIN flights f ON f.flight_id = c.before.flight_id
  JOIN routes_cabin_types rc ON rc.route_id = f.route_id AND rc.cabin_type_id = c.before.cabin_type_id
  WHERE c.operation = 'UPDATE' AND c.after.final_price IS NOT NULL AND rc.price IS NOT NULL
    AND abs(c.after.final_price - rc.price) > 0.2 * rc.price
),
v AS (
  SELECT c.change_id, CAST(c.changed_at AS DATE) AS batch_date,
         (c.change_id IN (SELECT change_id FROM fare)
          OR COALESCE(c.after.final_price < 0, false)
          OR COALESCE(c.after.payment_type_id NOT BETWEEN 1 AND 10, false)
          OR COALESCE(c.after.discount_id NOT BETWEEN 0 AND 5, false)) AS bad
  FROM c
)
SELECT batch_date, CAST(COUNT(*) AS BIGINT) AS changes,
       CAST(SUM(CASE WHEN bad THEN 1 ELSE 0 END) AS BIGINT) AS violations,
       SUM(CASE WHEN bad THEN 1 ELSE 0 END) = 0 AS accepted
FROM v GROUP BY batch_date
"""


def _ship_by_value() -> None:
    """Functions of this module run on executors; pickle them by value so executors need not have
    the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
