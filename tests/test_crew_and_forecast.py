"""Crew coverage, discount usage and demand forecasts."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.plans import analytics, crew, forecast
from skyledger.tables import Tables
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (crew.crew_assignment_coverage, crew.CREW_ASSIGNMENT_COVERAGE_SQL),
    (analytics.discount_usage_by_period, analytics.DISCOUNT_USAGE_BY_PERIOD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_the_mean_of_each_route(spark, scale):
    t = Tables(spark, os.path.join(data_dir(), scale))
    rows = t.flights.join(t.tickets.select("ticket_id", "flight_id").distinct(), "flight_id").groupBy(
        "route_id", F.year("date").alias("y"), F.month("date").alias("m")
    ).count().collect()
    truth = {(r.route_id, r.m): r["count"] for r in rows if r.y == 2019}
    mean = Counter()
    for r in rows:
        if r.y in (2016, 2017, 2018):
            mean[r.route_id] += r["count"] / 36
    found = {(r.route_id, r.month): r.tickets_forecast for r in forecast.route_demand_forecast(t).collect()}
    assert len(found) == 12 * t.routes.count() and min(found.values()) >= 0
    ours = sum((f - truth.get(k, 0)) ** 2 for k, f in found.items())
    plain = sum((mean[k[0]] - truth.get(k, 0)) ** 2 for k in found)
    total = sum(n for k, n in truth.items() if k in found)
    assert ours <= plain, (ours, plain)
    assert 0.7 * total < sum(found.values()) < 1.3 * total


def test_forecast_ignores_later_flights_and_covers_routes_never_flown(spark, sf0001):
    t = Tables(spark, sf0001)
    early = t.with_tables(flights=t.flights.where("date < '2019-01-01'"))
    assert sorted(forecast.route_demand_forecast(early).collect()) == sorted(forecast.route_demand_forecast(t).collect())
    none = t.with_tables(flights=t.flights.limit(0))
    assert {r.tickets_forecast for r in forecast.route_demand_forecast(none).collect()} == {0.0}
