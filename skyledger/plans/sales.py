"""Shared steps over the ticket fact table.

``tickets`` may hold exact copies of a row (the same ``ticket_id`` loaded twice), so every measure
counts a ticket once. Two patterns keep that exact without a separate full-table dedup pass:

* counts use ``count_distinct(ticket_id)``, which Spark plans as a two-level aggregation with a
  map-side combine on (group, ticket_id);
* sums first reduce to one row per (group, ticket_id) and then aggregate; both levels combine
  partially before their shuffles.

Measures are aggregated to the flight or customer grain **before** joining dimensions. The join
input then shrinks by the tickets-per-flight factor, and a hot key (one corporate customer holds
about a tenth of all tickets; unregistered sales have a NULL customer) becomes a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unique_tickets(tickets: DataFrame, columns: Sequence[str], where: Column | None = None) -> DataFrame:
    """One row per ticket_id with the given columns. Copies of a ticket are equal rows, so the
    kept values do not depend on which copy survives.

    Nearly all rows are unique, so they are dealt and sorted by ticket, which can spill and serves a join that
    follows, rather than held in hash tables."""
    selected = tickets if where is None else tickets.where(where)
    cols = ["ticket_id"] + [c for c in columns if c != "ticket_id"]
    copy = F.row_number().over(Window.partitionBy("ticket_id").orderBy("ticket_id"))
    return selected.select(*cols).repartition("ticket_id").withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def tickets_per_flight(tickets: DataFrame, where: Column | None = None) -> DataFrame:
    """(flight_id, tickets_sold): distinct tickets per non-NULL flight_id."""
    selected = tickets.where(F.col("flight_id").isNotNull())
    if where is not None:
        selected = selected.where(where)
    return selected.groupBy("flight_id").agg(F.count_distinct("ticket_id").alias("tickets_sold"))


def sales_per_group(tickets: DataFrame, keys: Sequence[str], where: Column | None = None) -> DataFrame:
    """Per group of ``keys``: distinct tickets, revenue (sum of non-NULL prices, NULL when none)
    and the number of non-NULL prices."""
    selected = tickets if where is None else tickets.where(where)
    per_ticket = selected.groupBy(*keys, "ticket_id").agg(F.max("final_price").alias("final_price"))
    return per_ticket.groupBy(*keys).agg(
        F.count("*").alias("tickets"),
        F.sum("final_price").alias("revenue"),
        F.count("final_price").alias("priced"),
    )
