from __future__ import annotations

import pytest

from skyledger.plans import staff
from skyledger.tables import Tables
from tests.oracle import assert_matches_sql


def test_management_depth_matches_sql(spark, sf001):
    assert_matches_sql(staff.management_depth(spark, sf001), staff.MANAGEMENT_DEPTH_SQL, sf001)


def test_reporting_cycles_matches_sql(spark, sf001):
    assert_matches_sql(staff.reporting_cycles(spark, sf001), staff.REPORTING_CYCLES_SQL, sf001)


@pytest.fixture()
def chain(spark):
    # 1 <- 2 <- 3 <- 4 <- 5 (1 reports to an unknown id), a loop 6 -> 7 -> 8 -> 6 with 9 leading in,
    # 10 manages itself, 11 has no manager.
    rows = [(1, 99), (2, 1), (3, 2), (4, 3), (5, 4), (6, 7), (7, 8), (8, 6), (9, 6), (10, 10), (11, None)]
    return Tables(spark, None, {"employees": spark.createDataFrame(rows, "employee_id int, employee_id_reports_to int")})


def test_depth_on_hand_made_chain(chain):
    got = {r.employee_id: (r.depth, r.top_id) for r in staff.management_depth(chain).collect()}
    assert got == {
        1: (0, 1), 2: (1, 1), 3: (2, 1), 4: (3, 1), 5: (4, 1), 11: (0, 11),
        6: (None, None), 7: (None, None), 8: (None, None), 9: (None, None), 10: (None, None),
    }


def test_cycles_on_hand_made_chain(chain):
    got = {r.employee_id: (r.cycle_length, r.cycle_min_id) for r in staff.reporting_cycles(chain).collect()}
    assert got == {6: (3, 6), 7: (3, 6), 8: (3, 6), 10: (1, 10)}
