from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyledger.plans import edits, landing
from skyledger.schema import FLIGHT_COLUMNS, FLIGHTS, ROUTES_CABIN_TYPES, TICKET_CHANGES, TICKETS
from skyledger.tables import Tables
from tests.oracle import assert_matches_sql

CASES = [
    (edits.ticket_price_updates_apply, edits.TICKET_PRICE_UPDATES_APPLY_SQL),
    (edits.missing_customers_insert, edits.MISSING_CUSTOMERS_INSERT_SQL),
    (edits.unsold_flights_purge, edits.UNSOLD_FLIGHTS_PURGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


def ticket(number: int, price: str | None, flight: int | None = 1, cabin: int = 1) -> tuple:
    values = dict.fromkeys(TICKETS.fieldNames())
    values |= {"ticket_id": number, "flight_id": flight, "cabin_type_id": cabin, "final_price": price and Decimal(price)}
    return tuple(values.values())


def test_latest_accepted_price_holds(spark):
    """List fare 100: 120 is just allowed, 121 is not; a null price and an unknown flight pass."""
    def update(number: int, after: tuple) -> tuple:
        return (number, "UPDATE", after[0], None, None, None, ticket(after[0], "1"), after)

    changes = [
        update(1, ticket(1, "120")), update(2, ticket(1, "121")), update(2, ticket(1, "121")),
        update(3, ticket(2, "90")), update(4, ticket(2, None)), update(5, ticket(3, "900", flight=1)), update(6, ticket(9, "100")),
    ]
    tables = Tables(spark, None, {
        "tickets": spark.createDataFrame([ticket(1, "100"), ticket(1, "100"), ticket(2, "100"), ticket(3, "7", flight=5), ticket(4, "8")], TICKETS),
        "ticket_changes": spark.createDataFrame(changes, TICKET_CHANGES),
        "flights": spark.createDataFrame([(1, None, None, None, 1, None)], FLIGHTS),
        "routes_cabin_types": spark.createDataFrame([(1, 1, 1, Decimal(100), None, None), (2, 1, 1, None, None, None)], ROUTES_CABIN_TYPES),
    })
    found = {r.ticket_id: r.final_price for r in edits.ticket_price_updates_apply(tables).collect()}
    assert found == {1: 120, 2: None, 3: 900, 4: 8}


def test_tickets_are_shuffled_once_to_set_prices(spark, sf0001):
    tickets = spark.read.parquet(os.path.join(sf0001, "tickets.parquet"))
    latest = spark.range(5).selectExpr("id AS ticket_id", "struct(CAST(1 AS DECIMAL(10,2)) AS new_price) AS _latest")
    plan = edits.priced_tickets(tickets, latest.hint("merge"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_second_insert_adds_no_customer(spark, sf0001, scratch):
    tables = Tables(spark, sf0001)
    target = os.path.join(scratch, "customers")
    tables.customers.write.parquet(target)
    assert edits.missing_customers_insert(tables, target=target).count() > 0
    again = tables.with_tables(customers=spark.read.parquet(target))
    assert edits.missing_customers_insert(again, target=target).count() == 0


def test_merge_audit_equals_a_comparison_of_both_tables(spark, sf0001):
    def as_text(value) -> str | None:
        return None if value is None else value.isoformat() if isinstance(value, dt.date) else str(value)

    tables = Tables(spark, sf0001)
    merged = landing.flight_feed_upsert(tables)
    before = {r.flight_id: r for r in tables.flights.collect()}
    want = set()
    for row in merged.collect():
        old = before.get(row.flight_id)
        for name in FLIGHT_COLUMNS:
            a, b = as_text(old[name]) if old else None, as_text(row[name])
            if not old or (a is not None and b is not None and a != b):
                want.add(("UPDATE" if old else "INSERT", "flights", str(row.flight_id), name, a, b))
    found = edits.flight_merge_audit(tables, table="audit_of_merge").collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want
    # Merging once more changes nothing, and numbers stay unique.
    assert edits.flight_merge_audit(tables.with_tables(flights=merged), table="audit_of_merge").count() == 0
    edits.flight_merge_audit(tables, table="audit_of_merge")
    stored = spark.table("audit_of_merge").agg(F.count("*"), F.count_distinct("aud_id"), F.max("aud_id")).first()
    assert tuple(stored) == (2 * len(want),) * 3
