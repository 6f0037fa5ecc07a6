"""Hand-computed cases on small tables built here; every row below is made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.functions import iso_weekday, norm_text, sunday_first_weekday, text_length
from skyledger.plans import loads, rules, views
from skyledger.schema import AIRLINE_SCHEMAS
from skyledger.tables import Tables


def frame(spark, table, rows):
    """A DataFrame of ``table``'s schema from dicts naming some of its columns."""
    schema = AIRLINE_SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def test_weekday_numberings(spark):
    row = spark.range(1).select(
        sunday_first_weekday(F.lit(dt.date(2017, 1, 1))).alias("a"), iso_weekday(F.lit(dt.date(2017, 1, 1))).alias("b")
    ).first()
    assert (row.a, row.b) == (1, 7)


def test_trailing_spaces_and_case(spark):
    row = spark.range(1).select(
        text_length(F.lit("Ann  ")).alias("n"), (norm_text(F.lit("tampa ")) == norm_text(F.lit("Tampa"))).alias("eq")
    ).first()
    assert row.n == 3 and row.eq


@pytest.fixture()
def capacity_16(spark):
    """Capacity 16; 2017 flights with 0, 3, 4, 8, 9, 16 and 17 tickets."""
    counts = [0, 3, 4, 8, 9, 16, 17]
    flights = [{"flight_id": i, "date": dt.date(2017, 3, 1), "plane_id": 1, "route_id": 1} for i in range(len(counts))]
    tickets, tid = [], 0
    for fid, n in enumerate(counts):
        for _ in range(n):
            tid += 1
            tickets.append({"ticket_id": tid, "flight_id": fid})
    tickets.append({"ticket_id": 1, "flight_id": 1})  # an exact copy counts once
    return Tables(spark, None, {
        "flights": frame(spark, "flights", flights),
        "tickets": frame(spark, "tickets", [dict(t, **({"flight_id": 1} if t["ticket_id"] == 1 else {})) for t in tickets]),
        "planes": frame(spark, "planes", [{"plane_id": 1, "capacity": 16}]),
    })


def test_load_thresholds(capacity_16):
    t = capacity_16
    assert loads.high_load_flight_count(t).first().flight_count == 3
    assert loads.low_load_flight_count(t).first().flight_count == 1
    assert sorted(r.num_tickets_sold for r in loads.low_load_flights(t).collect()) == [0, 3]
    assert [r.sold_tickets for r in loads.full_flights(t).collect()] == [16]
    assert [r.excess for r in loads.overbooked_flights(t).collect()] == [1]


@pytest.fixture()
def two_cities(spark):
    """Two city ids share one name (one spelled with a trailing space); one M and one F buyer of
    the first city fly the same flight in 2016; a third city has only a 2015 ticket."""
    cities = frame(spark, "cities_states", [
        {"city_state_id": 1, "name": "Tamberlin"}, {"city_state_id": 2, "name": "tamberlin "},
        {"city_state_id": 3, "name": "Orvanne"},
    ])
    customers = frame(spark, "customers", [
        {"customer_id": 10, "gender": "M", "city_state_id": 1, "birth_date": dt.date(1990, 1, 1)},
        {"customer_id": 11, "gender": "f", "city_state_id": 2, "birth_date": None},
        {"customer_id": 12, "gender": "F", "city_state_id": 3, "birth_date": dt.date(2001, 6, 1)},
    ])
    tickets = frame(spark, "tickets", [
        {"ticket_id": 1, "flight_id": 100, "customer_id": 10, "purchase_date": dt.date(2016, 5, 1)},
        {"ticket_id": 2, "flight_id": 100, "customer_id": 11, "purchase_date": dt.date(2016, 5, 2)},
        {"ticket_id": 3, "flight_id": 101, "customer_id": 12, "purchase_date": dt.date(2015, 5, 2)},
    ])
    flights = frame(spark, "flights", [{"flight_id": 100, "date": dt.date(2016, 6, 1)}, {"flight_id": 101, "date": dt.date(2015, 6, 1)}])
    return Tables(spark, None, {"cities_states": cities, "customers": customers, "tickets": tickets, "flights": flights})


def test_gender_labels(two_cities):
    letters = {r.city_name: tuple(r)[1:] for r in views.flights_by_city_gender(two_cities).collect()}
    assert letters == {"Tamberlin": (1, 1, 1), "Orvanne": (0, 0, 0)}
    words = {r.city_name: tuple(r)[1:] for r in views.flights_by_city_gender(two_cities, genders=("Male", "Female")).collect()}
    assert words == {"Tamberlin": (1, 0, 0), "Orvanne": (0, 0, 0)}


def test_unknown_birth_date_is_youngest(two_cities):
    first = views.youngest_customers(two_cities).orderBy("position").first()
    assert first.customer_id == 11 and first.current_age is None


def test_rank_keeps_ties(spark):
    """Four cities tied for first in one band: RANK keeps all four."""
    cities = frame(spark, "cities_states", [{"city_state_id": i, "name": f"City {i}"} for i in range(1, 5)])
    customers = frame(spark, "customers", [
        {"customer_id": i, "city_state_id": i, "birth_date": dt.date(1999, 1, 1)} for i in range(1, 5)
    ])
    tickets = frame(spark, "tickets", [{"ticket_id": i, "flight_id": 100, "customer_id": i} for i in range(1, 5)])
    flights = frame(spark, "flights", [{"flight_id": 100, "date": dt.date(2017, 2, 2)}])
    t = Tables(spark, None, {"cities_states": cities, "customers": customers, "tickets": tickets, "flights": flights})
    assert views.top_cities_by_age_band(t).count() == 4
    assert views.city_age_by_year(t).count() == 3


def test_route_without_sales_is_absent(spark):
    cities = frame(spark, "cities_states", [{"city_state_id": 1, "name": "A"}, {"city_state_id": 2, "name": "B"}])
    routes = frame(spark, "routes", [
        {"route_id": 7, "city_state_id_origin": 1, "city_state_id_destination": 2, "weekday_id": 1},
        {"route_id": 8, "city_state_id_origin": 2, "city_state_id_destination": 1, "weekday_id": 1},
    ])
    flights = frame(spark, "flights", [{"flight_id": 1, "route_id": 7}])
    tickets = frame(spark, "tickets", [{"ticket_id": i, "flight_id": 1, "purchase_date": dt.date(2016, 1, 2)} for i in range(5)])
    t = Tables(spark, None, {"cities_states": cities, "routes": routes, "flights": flights, "tickets": tickets})
    rows = views.top_routes_by_weekday(t).collect()
    assert [(r.route_id, r.num_flights, r.weekday_name) for r in rows] == [(7, 5, "Monday")]


def test_time_rules(spark):
    flights = frame(spark, "flights", [
        {"flight_id": 1, "start_time_actual": 86340, "end_time_actual": 100},
        {"flight_id": 2, "start_time_actual": 86370, "end_time_actual": 100},
    ])
    routes = frame(spark, "routes", [{"route_id": 5, "start_time": 23 * 3600, "end_time": 1800}])
    t = Tables(spark, None, {"flights": flights, "routes": routes})
    assert {(r.rule_name, r.row_key) for r in rules.rules_flights(t).collect()} == {("start_time_check", "2")}
    assert {(r.rule_name, r.row_key) for r in rules.rules_routes(t).collect()} == {("time_order_check", "5")}
