"""Rebooking the excess passengers of overbooked flights.

The passengers who bought last are bumped and wait for the next flight between the same cities that has a free
seat. Each city pair is a queue: a flight either adds passengers or offers seats, and seats that nobody waits
for are lost. The length of such a queue follows from running totals alone, so no loop over the flights is
needed: with P the passengers added minus the seats offered so far, it is P less the lowest value that P has
had (0 included). Passengers and used seats are numbered in the same order and meet in a join on that number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.plans.sales import tickets_per_flight, unique_tickets
from skyledger.tables import Tables, airline_job

_PAIR = ["origin", "destination"]


def _queues(flights: DataFrame) -> DataFrame:
    """For each flight the numbers of passengers added (``bumped_until``) and of seats used (``used_until``)
    on its city pair up to it, and the ``used`` seats of its own.

    Totals run within a day first; the days' totals carry them on, so that the flights of a busy pair are
    spread over tasks."""
    day = Window.partitionBy(*_PAIR, "date").orderBy("start_time_actual", "flight_id")
    until = day.rowsBetween(Window.unboundedPreceding, 0)
    before = day.rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("bumped") - F.col("free")
    rows = flights.withColumns({"net": F.sum(change).over(until), "added": F.sum("bumped").over(until)})
    rows = rows.withColumn("low", F.min("net").over(before))

    days = rows.groupBy(*_PAIR, "date").agg(F.sum(change).alias("day_net"), F.min("net").alias("day_low"), F.sum("bumped").alias("day_added"))
    earlier = Window.partitionBy(*_PAIR).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    days = days.withColumns({
        "net_before": F.coalesce(F.sum("day_net").over(earlier), zero), "added_before": F.coalesce(F.sum("day_added").over(earlier), zero),
    })
    days = days.withColumn("low_before", F.least(zero, F.min(F.col("net_before") + F.col("day_low")).over(earlier)))

    net = F.col("net") + F.col("net_before")
    low = F.least("low_before", F.col("low") + F.col("net_before"))
    waiting, waiting_before = net - F.least(low, net), net - change - low
    added = F.col("added") + F.col("added_before")
    return rows.join(days.select(*_PAIR, "date", "net_before", "added_before", "low_before"), [*_PAIR, "date"]).select(
        *_PAIR, "flight_id", "bumped", added.alias("bumped_until"), (added - waiting).alias("used_until"),
        F.when(F.col("free") > 0, waiting_before - waiting).otherwise(zero).alias("used"),
    )


@airline_job
def overbooked_rebooking(t: Tables) -> DataFrame:
    """One row per bumped ticket with its flight and the flight it is rebooked to, NULL if none later has a
    seat left. Of an overbooked flight's tickets, those bought last are bumped; those of the earliest flight
    are rebooked first. Flights without a date, start time, capacity or both cities take no part."""
    routes = t.routes.select("route_id", F.col("city_state_id_origin").alias("origin"), F.col("city_state_id_destination").alias("destination"))
    flights = (
        t.flights.select("flight_id", "date", "start_time_actual", "route_id", "plane_id")
        .join(t.planes.select("plane_id", "capacity"), "plane_id").join(routes, "route_id")
        .dropna(subset=["date", "start_time_actual", "capacity", *_PAIR])
        .join(tickets_per_flight(t.tickets), "flight_id", "left")
    )
    excess = F.coalesce("tickets_sold", F.lit(0)) - F.col("capacity")
    zero = F.lit(0).cast("long")
    queues = _queues(flights.select(
        "flight_id", "date", "start_time_actual", "capacity", *_PAIR,
        F.greatest(excess, zero).alias("bumped"), F.greatest(-excess, zero).alias("free"),
    ))

    seats = queues.where("used > 0").select(
        *_PAIR, F.col("flight_id").alias("new_flight_id"), F.explode(F.sequence(F.col("used_until") - F.col("used") + 1, "used_until")).alias("number")
    )
    # Numbered from the last ticket backwards, the first of a flight's tickets are the bumped ones.
    sold = unique_tickets(t.tickets, ["flight_id", "purchase_date", "purchase_time"])
    last = Window.partitionBy("flight_id").orderBy(
        F.col("purchase_date").desc_nulls_first(), F.col("purchase_time").desc_nulls_first(), F.col("ticket_id").desc()
    )
    bumped = (
        sold.join(queues.where("bumped > 0").select("flight_id", "bumped", "bumped_until", *_PAIR), "flight_id")
        .withColumn("from_last", F.row_number().over(last)).where(F.col("from_last") <= F.col("bumped"))
        .select(*_PAIR, "ticket_id", "flight_id", (F.col("bumped_until") - F.col("from_last") + 1).alias("number"))
    )
    return bumped.join(seats, [*_PAIR, "number"], "left").select("ticket_id", "flight_id", "new_flight_id")
