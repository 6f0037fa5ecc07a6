"""CSV files, appends and landing order, on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from skyledger.schema import FLIGHT_FEED, FLIGHTS
from skyledger.sources.feed import split_csv
from skyledger.sources.files import append_table, read_csv
from skyledger.streaming import jobs


def test_each_csv_file_is_read_by_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("flight_id,date,route_id\n1,2017-01-02,10\n")
    (tmp_path / "b.csv").write_text("route_id, flight_id,note,flight_id\n20,2,\"x, y\",9\n")
    rows = read_csv(spark, str(tmp_path), FLIGHTS).select("flight_id", "date", "route_id").orderBy("flight_id").collect()
    assert [tuple(r) for r in rows] == [(1, dt.date(2017, 1, 2), 10), (2, None, 20)]


def test_csv_lines_of_any_width(spark):
    lines = [",".join(map(str, range(1, 60))), 'a, "b, ""c""" ,,d', ""]
    cells = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "line string").select(split_csv("line")).collect()]
    assert cells == [[str(i) for i in range(1, 60)], ["a", 'b, "c"', None, "d"], [None]]


@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_append_keeps_the_columns_of_the_table(spark, tmp_path, kind):
    target = str(tmp_path / "t") if kind == "folder" else "append_keeps_columns"
    first = append_table(spark.createDataFrame([(1, "a")], "id long, name string"), target)
    more = append_table(spark.createDataFrame([("x", 2)], "extra string, id int"), target)
    table = spark.read.parquet(target) if kind == "folder" else spark.table(target)
    assert (first.count(), more.count(), table.columns) == (1, 1, ["id", "name"])
    assert sorted(map(tuple, table.collect())) == [(1, "a"), (2, None)]
    if kind == "catalog":
        spark.sql(f"DROP TABLE {target}")


def test_split_and_late_deliveries(spark, tmp_path):
    """A bad line lands after the rest of its delivery, in another run, and after a later delivery."""
    early, late = dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 2)
    header = ("f.csv", 1, "flight_id,date,route_id")
    runs = [
        [(*header, late), ("f.csv", 2, "1,2017-01-01,", late)],
        [(*header, early), ("f.csv", 2, "1,2017-01-01,", early)],
        [("f.csv", 3, "2,2031-01-01,", early)],
    ]
    root = tmp_path / "in"
    spark.createDataFrame([(1,)], "route_id int").write.parquet(str(root / "routes.parquet"))
    spark.createDataFrame([(1,)], "plane_id int").write.parquet(str(root / "planes.parquet"))
    for rows in runs:
        spark.createDataFrame(rows, FLIGHT_FEED).write.mode("append").parquet(str(root / "flight_feed.parquet"))
        decided = jobs.flight_guarded_ingest_stream(spark, str(root), str(tmp_path / "ingest"))
        passed = jobs.feed_delivery_dedup_stream(spark, str(root), str(tmp_path / "dedup"))
    assert sorted(map(tuple, decided.collect())) == [("f.csv", early, False, 2, 1), ("f.csv", late, True, 1, 0)]
    flights = jobs.ingested(spark, str(tmp_path / "ingest"), "flights", "flight_id long, received_at timestamp_ntz")
    held = jobs.ingested(spark, str(tmp_path / "ingest"), "quarantine", "line_no int")
    assert [tuple(r) for r in flights.collect()] == [(1, late)] and held.count() == 3
    assert sorted((r.line_no, r.received_at) for r in passed.collect()) == [(1, early), (2, early), (3, early)]
