"""Dump files restore every table as it was."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import types as T

from skyledger.plans import backup
from tests.oracle import assert_matches_sql

ODD = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("price", T.DecimalType(10, 2)),
])
ROWS = [
    (1, "it's, (1) [x] NULL", dt.date(2017, 2, 28), Decimal("-0.50")), (1, "it's, (1) [x] NULL", dt.date(2017, 2, 28), Decimal("-0.50")),
    (2, "", None, None), (3, None, dt.date(1969, 1, 1), Decimal("12345678.90")), (None, " two\nlines\r\n, '' ', N'x') \n", None, Decimal(0)),
    (5, "GO", None, None), (6, "日本語 🙂'", None, None), (7, ")\nVALUES (1", None, None), (8, "'", None, None), (9, "a''b" * 50_000, None, None),
]


def test_odd_values_come_back(spark, scratch):
    tables = {"odd": spark.createDataFrame(ROWS, ODD), "numbers": spark.createDataFrame([(i,) for i in range(50)], "id long")}
    schemas = {name: rows.schema for name, rows in tables.items()}
    backup.write_dump(tables, schemas, scratch + "/dump")
    found = backup.restore_dump(spark, scratch + "/dump", schemas, scratch + "/restored")
    assert Counter(map(tuple, found["odd"].collect())) == Counter(ROWS)
    assert sorted(r.id for r in found["numbers"].collect()) == list(range(50))
    with pytest.raises(Exception, match="already exists"):
        backup.restore_dump(spark, scratch + "/dump", schemas, scratch + "/restored")


def test_a_text_that_would_be_cut_is_refused(spark, scratch):
    rows = spark.createDataFrame([(1, "a\nGO\nb", None, None)], ODD)
    with pytest.raises(Exception, match="line GO"):
        backup.write_dump({"odd": rows}, {"odd": ODD}, scratch + "/dump")


def test_dump_files_are_packed_and_small_enough_to_share(spark, scratch, monkeypatch):
    monkeypatch.setattr(backup, "FILE_STATEMENTS", 1_000)
    rows = spark.range(5_000).coalesce(1)
    backup.write_dump({"numbers": rows}, {"numbers": rows.schema}, scratch + "/dump")
    files = list(Path(scratch, "dump").glob("part-*"))
    plain = backup.insert_statements(rows, "numbers", rows.schema).selectExpr("sum(length(value))").first()[0]
    assert len(files) == 5 and sum(f.stat().st_size for f in files) < plain / 5
    assert backup.restore_dump(spark, scratch + "/dump", {"numbers": rows.schema}, scratch + "/restored")["numbers"].distinct().count() == 5_000


def test_all_tables(spark, sf001):
    assert_matches_sql(backup.database_dump_restore(spark, sf001), backup.DATABASE_DUMP_RESTORE_SQL, sf001)
