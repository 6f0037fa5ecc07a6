"""The management hierarchy of employees.

``employee_id_reports_to`` links each employee to a manager. The airline's data has chains that end at
no one (a NULL or unknown manager) and a few that loop (two employees managing each other, one
managing itself). Both jobs walk the links with iterative pointer jumping, O(log depth) rounds of
joins, never collecting the hierarchy in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.graph import cycle_members, walk_to_root
from skyledger.tables import Tables, airline_job


@airline_job
def management_depth(t: Tables) -> DataFrame:
    """Per employee: manager steps to the top of its chain and the employee at the top. A NULL or
    unknown manager ends a chain (depth 0, the employee itself); chains that loop get NULLs."""
    walked = walk_to_root(t.employees.select("employee_id", "employee_id_reports_to"), "employee_id", "employee_id_reports_to")
    return walked.select("employee_id", "depth", F.col("root").cast("int").alias("top_id"))


MANAGEMENT_DEPTH_SQL = """
WITH RECURSIVE e AS (
  SELECT x.employee_id, CASE WHEN m.employee_id IS NULL THEN NULL ELSE x.employee_id_reports_to END AS mgr
  FROM employees x LEFT JOIN employees m ON m.employee_id = x.employee_id_reports_to
),
walk(employee_id, cur, depth) AS (
  SELECT employee_id, employee_id, 0 FROM e
  UNION ALL
  SELECT w.employee_id, e.mgr, w.depth + 1 FROM walk w JOIN e ON e.employee_id = w.cur
  WHERE e.mgr IS NOT NULL AND w.depth < (SELECT COUNT(*) FROM employees)
),
ends AS (
  SELECT w.employee_id, w.cur, w.depth FROM walk w JOIN e ON e.employee_id = w.cur WHERE e.mgr IS NULL
)
SELECT x.employee_id, CAST(ends.depth AS INT) AS depth, CAST(ends.cur AS INT) AS top_id
FROM employees x LEFT JOIN ends ON ends.employee_id = x.employee_id
"""


@airline_job
def reporting_cycles(t: Tables) -> DataFrame:
    """Employees whose chain of managers loops back to themselves, with the loop's length and
    smallest employee_id. Employees that only lead into a loop are not listed."""
    members = cycle_members(
        t.employees.select("employee_id", "employee_id_reports_to"), "employee_id", "employee_id_reports_to"
    )
    return members.select(
        F.col("employee_id").cast("int"), "cycle_length", F.col("cycle_min").cast("int").alias("cycle_min_id")
    )


REPORTING_CYCLES_SQL = """
WITH RECURSIVE e AS (SELECT employee_id, employee_id_reports_to AS mgr FROM employees),
walk(start_id, cur, steps) AS (
  SELECT employee_id, mgr, 1 FROM e WHERE mgr IS NOT NULL
  UNION ALL
  SELECT w.start_id, e.mgr, w.steps + 1 FROM walk w JOIN e ON e.employee_id = w.cur
  WHERE w.cur <> w.start_id AND e.mgr IS NOT NULL AND w.steps < (SELECT COUNT(*) FROM employees)
),
loops AS (SELECT start_id, MIN(steps) AS len FROM walk WHERE cur = start_id GROUP BY start_id),
members AS (
  SELECT l.start_id, w.cur FROM loops l JOIN walk w ON w.start_id = l.start_id AND w.steps <= l.len
)
SELECT CAST(start_id AS INT) AS employee_id, CAST(COUNT(DISTINCT cur) AS INT) AS cycle_length,
       CAST(MIN(cur) AS INT) AS cycle_min_id
FROM members GROUP BY start_id
"""
