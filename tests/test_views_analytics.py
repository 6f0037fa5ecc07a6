from __future__ import annotations

import math

import pytest

from skyledger.plans import analytics as a
from skyledger.plans import views as v
from tests.oracle import assert_matches_sql, run_duckdb

CASES = [
    (v.youngest_customers, v.YOUNGEST_CUSTOMERS_SQL),
    (v.top_routes_by_weekday, v.TOP_ROUTES_BY_WEEKDAY_SQL),
    (v.flights_by_city_gender, v.FLIGHTS_BY_CITY_GENDER_SQL),
    (v.top_cities_by_age_band, v.TOP_CITIES_BY_AGE_BAND_SQL),
    (v.city_age_by_year, v.CITY_AGE_BY_YEAR_SQL),
    (a.route_monthly_revenue, a.ROUTE_MONTHLY_REVENUE_SQL),
    (a.customer_spend_summary, a.CUSTOMER_SPEND_SUMMARY_SQL),
    (a.seller_monthly_sales, a.SELLER_MONTHLY_SALES_SQL),
    (a.fare_deviation_by_route, a.FARE_DEVIATION_BY_ROUTE_SQL),
    (a.plane_utilisation, a.PLANE_UTILISATION_SQL),
    (a.customer_registration_cohorts, a.CUSTOMER_REGISTRATION_COHORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


def test_approx_route_customers_within_bounds(spark, sf001):
    got = a.approx_route_customers(spark, sf001).toPandas()
    exact = run_duckdb(a.APPROX_ROUTE_CUSTOMERS_EXACT_SQL, sf001)
    merged = got.merge(exact, on=["route_id", "year", "month"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    small = merged[merged.customers_exact <= 100]
    assert (small.customers_approx == small.customers_exact).all()
    rel = (merged.customers_approx - merged.customers_exact).abs() / merged.customers_exact
    assert rel.max() <= 0.05


def test_approx_price_quantiles_within_rank_bounds(spark, sf001):
    got = a.approx_price_quantiles(spark, sf001).toPandas()
    exact = run_duckdb(a.APPROX_PRICE_QUANTILES_EXACT_SQL, sf001)
    merged = got.merge(exact, on=["route_id", "cabin_type_id"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    for row in merged.itertuples():
        n = row.tickets_x
        assert n == row.tickets_y
        prices = list(row.prices)
        slack = max(1, math.floor(0.01 * n))
        for value, q in ((row.median_price, 0.5), (row.p90_price, 0.9)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks, f"{value} is not a price of the group"
            assert min(abs(r - target) for r in ranks) <= slack


def test_views_keep_null_ages_in_oldest_band(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    df = spark.createDataFrame([(None,), (dt.date(1995, 1, 1),), (dt.date(1940, 6, 1),)], "b date")
    bands = df.select(v.age_band(F.lit(2020) - F.year("b")).alias("g")).collect()
    assert [r.g for r in bands] == ["71<", "25>", "71<"]


def test_route_on_time_performance(spark, sf001):
    assert_matches_sql(a.route_on_time_performance(spark, sf001), a.ROUTE_ON_TIME_PERFORMANCE_SQL, sf001)


def test_on_time_delay_wraps_midnight(spark):
    import datetime as dt

    from skyledger.tables import Tables

    # Made-up slot and flights for the test: a 23:50 slot left at 00:05 (late) and at 23:45 (early).
    routes = spark.createDataFrame([(1, 23 * 3600 + 50 * 60)], "route_id int, start_time int")
    flights = spark.createDataFrame(
        [(1, dt.date(2017, 1, 2), 5 * 60), (1, dt.date(2017, 1, 3), 23 * 3600 + 45 * 60)],
        "route_id int, date date, start_time_actual int",
    )
    row = a.route_on_time_performance(Tables(spark, None, {"routes": routes, "flights": flights})).first()
    assert (row.flights, row.late_flights, row.avg_delay_minutes, row.on_time_ratio) == (2, 0, 5.0, 1.0)


def test_fare_revenue_leakage(spark, sf001):
    assert_matches_sql(a.fare_revenue_leakage(spark, sf001), a.FARE_REVENUE_LEAKAGE_SQL, sf001)


def test_seat_revenue_per_plane(spark, sf001):
    assert_matches_sql(a.seat_revenue_per_plane(spark, sf001), a.SEAT_REVENUE_PER_PLANE_SQL, sf001)
