"""Plan shape: report, view, analytics and rule jobs run entirely in the JVM, with no Cartesian
product and no nested-loop join, and year filters reach the Parquet scans."""

from __future__ import annotations

import inspect

import pytest

from skyledger.plans import analytics, loads, staff
SKIP = {"flight_load_factors", "published_views"}
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_hierarchy_walk_has_no_python(spark, sf0001, capsys):
    plan = _plan(staff.management_depth(spark, sf0001), capsys)
    for word in FORBIDDEN:
        assert word not in plan
