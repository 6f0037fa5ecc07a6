"""CSV files cut anywhere give the records that Python's csv module reads from them whole."""

from __future__ import annotations

import csv
import random

import pytest

from skyledger.sources.csv_records import ends_inside, read_records
from skyledger.sources.feed import dump_statements, split_csv

PIECES = ["a", "b c", ",", '"', '""', "\n", "\r\n", "\r", " ", "ü", '","', "long text " * 3, "1"]


@pytest.fixture()
def small_splits(spark):
    """Splits of a few bytes, so that they start everywhere, also inside quoted fields."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(n) for n in names]
    spark.conf.set(names[0], "97b")
    spark.conf.set(names[1], "0")
    yield
    for name, value in zip(names, before, strict=True):
        spark.conf.set(name, value)


def expected(path, columns):
    with open(path, newline="", encoding="utf-8") as file:
        rows = [r for r in csv.reader(file) if r and (len(r) > 1 or r[0].strip())]
    header = rows[0]
    return [tuple(r[header.index(c)] if c in header and header.index(c) < len(r) else None for c in columns) for r in rows[1:]]


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


def test_files_cut_anywhere(spark, tmp_path, small_splits):
    rng = random.Random(3)
    columns, want = ["x", "y", "missing"], []
    for n in range(4):
        path = tmp_path / f"{n}.csv"
        with open(path, "w", newline="", encoding="utf-8") as file:
            out = csv.writer(file, lineterminator=rng.choice(["\n", "\r\n"]))
            out.writerow(rng.choice([["x", "y"], ["y", "z", "x"]]))
            for _ in range(25):
                out.writerow(["".join(rng.choices(PIECES, k=rng.randint(0, 12))) for _ in range(3)])
        want += expected(path, columns)
    assert in_order(read_records(spark, str(tmp_path), columns).collect()) == in_order(want)


def test_stray_quotes_blank_lines_and_an_open_end(spark, tmp_path, small_splits):
    path = tmp_path / "odd.csv"
    path.write_text('\nx,y\n5" pipe,"a"b"c\n\n  \n "q", "r"\nx,y\nonly one\n"open\n' + "more text\n" * 30, encoding="utf-8")
    assert in_order(read_records(spark, str(path), ["y", "x"]).collect()) == in_order(expected(path, ["y", "x"]))


def test_states_follow_the_csv_module():
    rng = random.Random(5)
    for _ in range(3000):
        line = "".join(rng.choices(['"', '""', ",", "a", " "], k=rng.randint(0, 9)))
        for before, inside in (("", False), ('"', True)):
            try:
                # A mark after the line stands in its own record, or within the open field.
                is_open = len(list(csv.reader([before + line + "\n", "mark"]))) == 1
            except csv.Error:
                continue
            if inside and line.startswith('"'):
                continue
            assert ends_inside(line + "\n", inside) == is_open, (before, line)


def test_fields_of_a_megabyte(spark, tmp_path):
    long = "x" * 1_000_000 + '"' + "y, " * 10
    (tmp_path / "a.csv").write_text('x\n"' + long.replace('"', '""') + '"\n')
    assert [r.x for r in read_records(spark, str(tmp_path), ["x"]).collect()] == [long]
    line = spark.createDataFrame([('a,"' + long.replace('"', '""') + '"',)], "line string")
    assert line.select(split_csv("line").alias("c")).first().c == ["a", long.strip()]
    sql = "INSERT [dbo].[t] ([a], [b]) VALUES (N'" + "it''s " * 200_000 + "', 1)"
    feed = spark.createDataFrame([("f.sql", 2, sql, None)], "file_name string, line_no int, line string, received_at timestamp_ntz")
    assert dump_statements(feed).first()["values"] == {"a": "it's " * 200_000, "b": "1"}
