"""Property tests of the text parsers, against Python's csv module and arithmetic."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.functions.times import parse_time_of_day
from skyledger.sources.feed import split_csv

FIELD = st.text(alphabet=st.sampled_from(list('ab1 ,"-:')), max_size=8)
ROW = st.lists(FIELD, min_size=1, max_size=6)


def _python_split(line: str) -> list:
    cells = next(csv.reader(io.StringIO(line)))
    return [c.strip() or None for c in cells]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=30, max_size=30))
def test_split_csv_matches_python_csv(spark, rows):
    lines = []
    for row in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(row)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.cells for r in df.select("i", split_csv("line").alias("cells")).collect()}
    for i, line in enumerate(lines):
        want = _python_split(line)
        assert got[i][: len(want)] == want, line
        assert all(c is None for c in got[i][len(want):])


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 70), st.integers(0, 70)), min_size=40, max_size=40))
def test_time_parse_matches_arithmetic(spark, times):
    texts = [f"{h:02d}:{m:02d}:{s:02d}" for h, m, s in times]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        parse_time_of_day("t").alias("lenient"), parse_time_of_day(F.col("t"), strict=True).alias("strict")
    ).collect()
    for (h, m, s), row in zip(times, got):
        want = h * 3600 + m * 60 + s if h <= 23 and m <= 59 and s <= 59 else None
        assert row.lenient == want and row.strict == want
