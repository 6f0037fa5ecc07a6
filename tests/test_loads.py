from __future__ import annotations

from skyledger.plans import loads
from tests.oracle import assert_matches_sql


def test_flight_load_factors(spark, sf001):
    assert_matches_sql(loads.flight_load_factors(spark, sf001), loads.FLIGHT_LOAD_FACTORS_SQL, sf001)


def test_high_load_flight_count(spark, sf001):
    assert_matches_sql(loads.high_load_flight_count(spark, sf001), loads.HIGH_LOAD_FLIGHT_COUNT_SQL, sf001)


def test_low_load_flight_count(spark, sf001):
    assert_matches_sql(loads.low_load_flight_count(spark, sf001), loads.LOW_LOAD_FLIGHT_COUNT_SQL, sf001)


def test_low_load_flights(spark, sf001):
    assert_matches_sql(loads.low_load_flights(spark, sf001), loads.LOW_LOAD_FLIGHTS_SQL, sf001)


def test_full_flights(spark, sf001):
    assert_matches_sql(loads.full_flights(spark, sf001), loads.FULL_FLIGHTS_SQL, sf001)


def test_low_load_rows_are_count_plus_empty_flights(spark, sf001):
    listed = loads.low_load_flights(spark, sf001)
    counted = loads.low_load_flight_count(spark, sf001).first()["flight_count"]
    empty = listed.where("num_tickets_sold = 0").count()
    assert listed.count() == counted + empty


def test_overbooked_flights(spark, sf001):
    assert_matches_sql(loads.overbooked_flights(spark, sf001), loads.OVERBOOKED_FLIGHTS_SQL, sf001)


def test_fare_period_overlaps(spark, sf001):
    from skyledger.plans import rules

    assert_matches_sql(rules.fare_period_overlaps(spark, sf001), rules.FARE_PERIOD_OVERLAPS_SQL, sf001, min_rows=0)


def test_reports_from_written_load_table_match(spark, sf001, scratch, capsys):
    from skyledger.tables import Tables

    t = Tables(spark, sf001)
    loads.write_flight_load(t, f"{scratch}/load")
    written = spark.read.parquet(f"{scratch}/load")
    for job in (loads.high_load_flight_count, loads.low_load_flight_count, loads.low_load_flights,
                loads.full_flights, loads.overbooked_flights):
        a = sorted(map(tuple, job(t).collect()), key=repr)
        b = sorted(map(tuple, job(t, load=written).collect()), key=repr)
        assert a == b, job.__name__
    capsys.readouterr()
    loads.low_load_flights(t, load=written).explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(flight_year" in plan and "(flight_year#" in plan
