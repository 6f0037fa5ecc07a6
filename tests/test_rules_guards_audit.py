from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyledger.operators.quality import not_null, unique
from skyledger.plans import audit, guards, rules
from skyledger.tables import Tables
from tests.oracle import assert_matches_sql, run_duckdb

CASES = [
    (rules.rules_employees, rules.RULES_EMPLOYEES_SQL),
    (rules.rules_customers, rules.RULES_CUSTOMERS_SQL),
    (rules.rules_tickets, rules.RULES_TICKETS_SQL),
    (rules.rules_flights, rules.RULES_FLIGHTS_SQL),
    (rules.rules_routes, rules.RULES_ROUTES_SQL),
    (rules.rules_planes, rules.RULES_PLANES_SQL),
    (rules.rules_locations, rules.RULES_LOCATIONS_SQL),
    (rules.rules_discounts, rules.RULES_DISCOUNTS_SQL),
    (rules.rules_draft, rules.RULES_DRAFT_SQL),
    (rules.primary_key_check, rules.PRIMARY_KEY_CHECK_SQL),
    (rules.foreign_key_orphans, rules.FOREIGN_KEY_ORPHANS_SQL),
    (guards.flight_date_guard, guards.FLIGHT_DATE_GUARD_SQL),
    (guards.customer_name_length_guard, guards.CUSTOMER_NAME_LENGTH_GUARD_SQL),
    (guards.ticket_fare_guard, guards.TICKET_FARE_GUARD_SQL),
    (guards.flight_purge_blocked, guards.FLIGHT_PURGE_BLOCKED_SQL),
    (audit.ticket_audit_log, audit.TICKET_AUDIT_LOG_SQL),
    (audit.ticket_history_lookup, audit.TICKET_HISTORY_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    # At this scale every new first name fits the stored range, so the guard finds nothing.
    allowed_empty = {"customer_name_length_guard"}
    assert_matches_sql(job(spark, sf001), sql, sf001, min_rows=0 if job.__name__ in allowed_empty else 1)


def test_rules_on_odd_tables(spark):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_sql(rules.rules_tickets(spark, odd), rules.RULES_TICKETS_SQL, odd)
    assert_matches_sql(rules.primary_key_check(spark, odd), rules.PRIMARY_KEY_CHECK_SQL, odd)


def test_check_semantics(spark):
    """A NULL gender passes, two NULL emails collide, case and trailing spaces are ignored."""
    customers = spark.createDataFrame(
        [(1, None, None, 5), (2, "m", None, 0), (3, "X", "A@x ", None), (4, "F", "a@x", 1)],
        "customer_id long, gender string, email string, zipcode_id int",
    )
    got = {(r.rule_name, r.row_key) for r in rules.rules_customers(Tables(spark, None, {"customers": customers})).collect()}
    assert got == {
        ("email_unique", "1"), ("email_unique", "2"), ("email_unique", "3"), ("email_unique", "4"),
        ("gender_check", "3"), ("zipcode_check", "2"),
    }


def test_time_checks(spark):
    flights = spark.createDataFrame(
        [(1, 86340, 100), (2, 86370, 100), (3, None, -5)], "flight_id long, start_time_actual int, end_time_actual int"
    )
    got = {(r.rule_name, r.row_key) for r in rules.rules_flights(Tables(spark, None, {"flights": flights})).collect()}
    assert got == {("start_time_check", "2"), ("end_time_check", "3")}


def test_fare_guard_boundaries(spark):
    """Fare 160.00: new prices 128.00, 192.00 and NULL pass; 127.99 and 192.01 violate."""
    row = dict(ticket_id=456, flight_id=9, cabin_type_id=1)
    prices = [("128.00", 1), ("192.00", 2), (None, 3), ("127.99", 4), ("192.01", 5)]
    schema = "change_id long, operation string, before struct<ticket_id:long,flight_id:long,cabin_type_id:int,final_price:decimal(10,2)>, after struct<ticket_id:long,flight_id:long,cabin_type_id:int,final_price:decimal(10,2)>"
    data = [
        (cid, "UPDATE", (456, 9, 1, Decimal("150.00")), (456, 9, 1, Decimal(p) if p else None))
        for p, cid in prices
    ]
    changes = spark.createDataFrame(data, schema)
    flights = spark.createDataFrame([(9, 77)], "flight_id long, route_id int")
    fares = spark.createDataFrame([(77, 1, Decimal("160.00"))], "route_id int, cabin_type_id int, price decimal(10,2)")
    got = sorted(r.change_id for r in guards.fare_guard_violations(changes, flights, fares).collect())
    assert got == [4, 5]


def test_name_length_guard(spark):
    stored = spark.createDataFrame([(1, "Ann  "), (2, "Bartholomew"[:10])], "customer_id long, first_name string")
    batch = spark.createDataFrame(
        [(10, "Abc"), (11, "ABCDEFGHIJ"), (12, "Ab"), (13, "ABCDEFGHIJK"), (14, None)],
        "customer_id long, first_name string",
    )
    got = sorted(r.customer_id for r in guards.name_length_violations(batch, stored).collect())
    assert got == [12, 13]
    empty = stored.where("false")
    assert guards.name_length_violations(batch, empty).count() == 0


def test_flight_date_guard_rejects_whole_batch(spark, scratch):
    batch = spark.createDataFrame(
        [(123, dt.date(2021, 1, 1)), (124, dt.date(2017, 5, 1)), (125, None)], "flight_id long, date date"
    )
    with pytest.raises(guards.ChangeRejected, match="Flight dates must be between 2016 and 2019"):
        guards.write_flights_guarded(batch, f"{scratch}/flights")
    ok = batch.where("flight_id <> 123")
    assert guards.write_flights_guarded(ok, f"{scratch}/flights").count() == 2


def test_read_only_guard_rejects_empty_change(spark):
    from skyledger.operators.changes import update_where

    planes = spark.createDataFrame([(1, "A", 16)], "plane_id int, model string, capacity int")
    change = update_where("planes", planes, F.col("plane_id") == 321, {"model": F.lit("B")})
    found = guards.read_only_guard_for(change).violations.collect()
    assert len(found) == 1 and found[0].row_key is None
    assert "not allowed" in found[0].message


def test_row_images_are_compact_json(spark, sf001):
    rows = audit.ticket_audit_row_images(spark, sf001)
    sample = rows.where("operation = 'UPDATE'").first()
    before = json.loads(sample.before_row)
    assert list(before) == [f.name for f in audit.TICKETS.fields]
    assert " " not in sample.before_row
    ins = rows.where("operation = 'INSERT'").first()
    assert ins.before_row is None and ins.after_row.startswith('{"ticket_id":')
    want = run_duckdb("SELECT COUNT(DISTINCT change_id) AS n FROM ticket_changes", sf001).n[0]
    assert rows.count() == want


def test_audit_null_safe_logs_null_transitions(spark):
    schema = "change_id long, operation string, changed_at timestamp_ntz, station string, username string, before struct<plane_id:int,brand:string,capacity:int>, after struct<plane_id:int,brand:string,capacity:int>"
    ts = dt.datetime(2019, 3, 1, 8, 30, 5)
    changes = spark.createDataFrame(
        [(1, "UPDATE", ts, "st", "u", (321, None, 16), (321, "A", 18))], schema
    )
    row_schema = changes.schema["before"].dataType
    plain = audit.audit_entries(changes, row_schema, "planes").collect()
    assert [(r.aud_column, r.aud_before, r.aud_after) for r in plain] == [("capacity", "16", "18")]
    assert plain[0].aud_time == 8 * 3600 + 30 * 60 + 5
    safe = audit.audit_entries(changes, row_schema, "planes", null_safe=True).collect()
    assert sorted(r.aud_column for r in safe) == ["brand", "capacity"]


def _json_value(v):
    import datetime as _dt
    from decimal import Decimal as _D

    if v is None or v != v:
        return "null"
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, _D):
        return f"{v:.2f}"
    if isinstance(v, (_dt.date, _dt.datetime)):
        return '"' + v.strftime("%Y-%m-%d") + '"'
    return str(int(v))


def test_row_images_match_brute_force(spark, sf001):
    from skyledger.schema import TICKET_COLUMNS

    changes = run_duckdb("SELECT DISTINCT change_id, operation, ticket_id, before, after FROM ticket_changes", sf001)

    def image(img):
        if img is None:
            return None
        return "{" + ",".join(f'"{c}":{_json_value(img[c])}' for c in TICKET_COLUMNS) + "}"

    want = {r.change_id: (r.operation, r.ticket_id, image(r.before), image(r.after)) for r in changes.itertuples()}
    got = {r.change_id: (r.operation, r.ticket_id, r.before_row, r.after_row)
           for r in audit.ticket_audit_row_images(spark, sf001).collect()}
    assert got == want


def test_guard_jobs_perform_their_writes(spark, sf001, scratch):
    t = Tables(spark, sf001)
    blockers = guards.flight_purge_blocked(t, target=f"{scratch}/purged")
    assert blockers.count() > 0
    log = spark.read.parquet(f"{scratch}/purged_rejections").collect()
    assert [r.message for r in log] == [guards.PURGE_MESSAGE]
    violations = guards.flight_date_guard(t, target=f"{scratch}/dated")
    assert violations.count() > 0
    assert spark.read.parquet(f"{scratch}/dated_rejections").first().message == guards.FLIGHT_DATE_MESSAGE
    import os

    assert not os.path.exists(f"{scratch}/dated") or not any(f.endswith(".parquet") for f in os.listdir(f"{scratch}/dated"))
    found = guards.ticket_fare_guard(t, target=f"{scratch}/fares")
    assert spark.read.parquet(f"{scratch}/fares").count() == found.count()


def test_repeats_are_found_with_and_without_values(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "A "), (3, None), (4, None), (4, "b"), (None, "c")], "id int, email string")

    def found(*args, **options):
        return sorted(r.row_key for r in unique(rows, "t", "r", *args, **options).collect())

    assert found("id", "id") == ["4"]
    assert found("email", "id", case_insensitive=True) == ["1", "2", "3", "4"]
    assert found("email", "id", nulls_collide=False) == []
    assert [r.row_key for r in unique(rows.where("id <> 4"), "t", "r", "email", "id").collect()] == []


def test_missing_values_are_planted_and_found(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, None, None)], "id int, a string, b string")
    found = not_null(rows, "t", ["a", "b"], "id").collect()
    assert sorted((r.rule_name, r.row_key) for r in found) == [("a_not_null", "2"), ("b_not_null", "1"), ("b_not_null", "2")]
