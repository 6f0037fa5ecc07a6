from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from skyledger.plans import etl, guards, rules
from skyledger.schema import FLIGHTS
from skyledger.sources.files import read_csv
from skyledger.sources.json_api import read_json_api
from skyledger.tables import Tables
from tests.oracle import assert_matches_sql, run_duckdb


def test_customer_name_truncate_matches_sql(spark, sf001):
    assert_matches_sql(etl.customer_name_truncate(spark, sf001), etl.CUSTOMER_NAME_TRUNCATE_SQL, sf001)


def test_truncation_counts_code_points_and_trailing_spaces(spark):
    # Made-up names for the test: a 60-letter surname, accents and a non-Latin script.
    long = "Ä" * 55 + "  "
    df = spark.createDataFrame([(1, long, "Ж" * 51), (2, None, "Ann  ")], "customer_id long, first_name string, last_name string")
    rows = {r.customer_id: r for r in etl.clean_customers(df).collect()}
    assert rows[1].first_name == "Ä" * 50 and rows[1].last_name == "Ж" * 50
    assert rows[2].first_name is None and rows[2].last_name == "Ann  "


def test_custom_transform_matches_pandas(spark, sf001, scratch):
    got = etl.custom_transform_step(spark, sf001, target=f"{scratch}/c").toPandas().sort_values("customer_id")
    source = run_duckdb("SELECT * FROM customers", sf001)
    want = etl.tidy_customer_names(source).sort_values("customer_id")
    for col in ("first_name", "last_name"):
        g = got[col].where(got[col].notna(), None).tolist()
        w = want[col].where(want[col].notna(), None).tolist()
        assert g == w
    assert len(got) == len(source)


def test_clean_flights_keeps_2016_to_2019(spark):
    df = spark.createDataFrame(
        [(1, "2015-12-31"), (2, "2016-01-01"), (3, "2019-12-31"), (4, "2020-01-01"), (5, "junk"), (6, None), (7, "01/04/2016")],
        "flight_id long, date string",
    )
    assert sorted(r.flight_id for r in etl.clean_flights(df).collect()) == [2, 3, 7]


def test_strict_parse_fails_the_load(spark):
    df = spark.createDataFrame([(1, "2017-01-01"), (2, None), (3, "junk")], "plane_id int, fabrication_date string")
    df = df.withColumn("first_use_date", F.lit(None).cast("string"))
    with pytest.raises(Exception):
        etl.clean_planes(df).collect()
    ok = etl.clean_planes(df.where("plane_id < 3")).collect()
    assert [r.fabrication_date for r in ok] == [dt.date(2017, 1, 1), None]


def test_read_csv_matches_columns_by_header(spark, scratch):
    path = f"{scratch}/flights.csv"
    with open(path, "w") as fh:
        fh.write('date,flight_id,remarks,route_id\n2017-05-01,7,"late, crew",12\n,8,,x\n')
    got = read_csv(spark, path, FLIGHTS).orderBy("flight_id").collect()
    assert [tuple(r) for r in got] == [
        (7, dt.date(2017, 5, 1), None, None, 12, None),
        (8, None, None, None, None, None),
    ]


def test_json_api_reads_records_and_column_arrays(spark, scratch):
    # Made-up endpoint bodies for the test, served from files.
    records = [{"flight_id": 1, "date": "2017-01-02", "start_time_actual": 3600, "end_time_actual": None,
                "route_id": 5, "plane_id": 9}]
    columns = {"flight_id": [2, 3], "date": ["2018-03-04", None], "start_time_actual": [1, 2],
               "end_time_actual": [3, 4], "route_id": [6, 7], "plane_id": [None, 8]}
    for name, body in (("a.json", records), ("b.json", columns)):
        with open(f"{scratch}/{name}", "w") as fh:
            json.dump(body, fh)
    urls = spark.createDataFrame([(f"file://{scratch}/a.json",), (f"file://{scratch}/b.json",)], "url string")
    got = sorted(tuple(r) for r in read_json_api(urls, FLIGHTS).collect())
    assert got == [
        (1, dt.date(2017, 1, 2), 3600, None, 5, 9),
        (2, dt.date(2018, 3, 4), 1, 3, 6, None),
        (3, None, 2, 4, 7, 8),
    ]


def test_broken_json_body_fails_the_load(spark, scratch):
    # A made-up body that is cut off inside its second record.
    with open(f"{scratch}/cut.json", "w") as fh:
        fh.write('[{"flight_id": 1, "route_id": 2}, {"flight_id": 3, "rou')
    urls = spark.createDataFrame([(f"file://{scratch}/cut.json",)], "url string")
    with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
        read_json_api(urls, FLIGHTS).collect()


def test_defaults_fill_only_omitted_columns(spark):
    rows = spark.createDataFrame([(1, "Ann", None)], "customer_id long, first_name string, phone1 string")
    filled = rules.fill_defaults("customers", rows).first()
    assert filled.phone1 is None and filled.city_state_id == -1 and filled.address_line1 is None
    routes = spark.createDataFrame([(5, 1, 2)], "route_id int, city_state_id_origin int, city_state_id_destination int")
    assert rules.fill_defaults("routes", routes).first().weekday_id == 1


def test_plane_guard_rejects_every_change(spark, sf001):
    got = guards.plane_read_only_guard(spark, sf001)
    statements = got.where("row_key is null").count()
    assert statements == 4
    nulls = Tables(spark, sf001).planes.where("brand is null").count()
    assert got.where("operation = 'UPDATE' and row_key is not null").count() >= nulls
