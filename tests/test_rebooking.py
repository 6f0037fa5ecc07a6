"""Rebooking equals a replay that goes through the flights one by one."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque

from skyledger.plans.rebooking import overbooked_rebooking
from skyledger.schema import FLIGHTS, TICKETS
from skyledger.tables import Tables


def replay(tickets, flights, routes, planes):
    """(ticket, flight, new flight) of every bumped ticket."""
    sold = defaultdict(dict)
    for r in tickets:
        sold[r.flight_id][r.ticket_id] = (r.purchase_date is None, r.purchase_date, r.purchase_time is None, r.purchase_time, r.ticket_id)
    capacity = {r.plane_id: r.capacity for r in planes}
    cities = {r.route_id: (r.city_state_id_origin, r.city_state_id_destination) for r in routes}
    waiting, found = defaultdict(deque), {}
    flown = [f for f in flights if f.date and f.start_time_actual is not None and capacity.get(f.plane_id) is not None
             and None not in cities.get(f.route_id, (None,))]
    for f in sorted(flown, key=lambda f: (f.date, f.start_time_actual, f.flight_id)):
        queue, seats = waiting[cities[f.route_id]], capacity[f.plane_id]
        order = sorted(sold[f.flight_id].values(), key=lambda k: tuple((v is None, v) if v is not None else (True, 0) for v in k))
        for _ in range(min(len(queue), max(0, seats - len(order)))):
            ticket, flight = queue.popleft()
            found[ticket] = (flight, f.flight_id)
        for *_, ticket in order[seats:]:
            queue.append((ticket, f.flight_id))
            found[ticket] = (f.flight_id, None)
    return sorted((t, *v) for t, v in found.items())


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: r[0])


def test_sample_tables(spark, sf001):
    t = Tables(spark, sf001)
    want = replay(*(getattr(t, n).collect() for n in ("tickets", "flights", "routes", "planes")))
    assert want and in_order(overbooked_rebooking(t).collect()) == want


def test_crowded_flights(spark):
    """Made-up flights on two city pairs, many on one day, that are overbooked as often as they have room."""
    rng = random.Random(2)
    day = dt.date(2017, 1, 1)
    flights = [(i, day + dt.timedelta(rng.randint(0, 4)) if i % 20 else None, rng.choice([None, *range(9)]), 0, rng.randint(1, 4), rng.randint(1, 4))
               for i in range(120)]
    tickets = []
    for i in range(700):
        row = dict.fromkeys(TICKETS.names) | {"ticket_id": i, "flight_id": rng.choice([None, *range(120)]),
                                              "purchase_date": rng.choice([None, day]), "purchase_time": rng.choice([None, 1, 2])}
        tickets += [tuple(row.values())] * rng.choice([1, 1, 2])
    t = Tables(spark, None, {
        "flights": spark.createDataFrame(flights, FLIGHTS), "tickets": spark.createDataFrame(tickets, TICKETS),
        "routes": spark.createDataFrame([(1, 1, 2), (2, 1, 2), (3, 2, 1), (4, None, 1)], "route_id int, city_state_id_origin int, city_state_id_destination int"),
        "planes": spark.createDataFrame([(1, 3), (2, 9), (3, 0), (4, None)], "plane_id int, capacity int"),
    })
    want = replay(*(getattr(t, n).collect() for n in ("tickets", "flights", "routes", "planes")))
    assert in_order(overbooked_rebooking(t).collect()) == want
    assert {new is None for _, _, new in want} == {True, False}
