"""Crew assignments of flights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.tables import Tables, airline_job

PILOT, SERVICE = 1, 2


@airline_job
def crew_assignment_coverage(t: Tables) -> DataFrame:
    """Flights whose crew lacks a pilot, service staff or both, with how many of each they have. A crew
    member counts once per flight, in the role that the employees table gives them; unknown employees don't."""
    roles = t.employees.select("employee_id", "flight_role_id").where(F.col("flight_role_id").isin(PILOT, SERVICE))
    crews = t.flights_employees.select("flight_id", "employee_id").join(roles, "employee_id").groupBy("flight_id").agg(*[
        F.count_distinct(F.when(F.col("flight_role_id") == role, F.col("employee_id"))).alias(name)
        for role, name in ((PILOT, "pilots"), (SERVICE, "service_staff"))
    ])
    found = t.flights.select("flight_id", "date").join(crews, "flight_id", "left").fillna(0, ["pilots", "service_staff"])
    return found.where("pilots = 0 or service_staff = 0")


CREW_ASSIGNMENT_COVERAGE_SQL = """
SELECT f.flight_id, f.date, count(DISTINCT e.employee_id) FILTER (flight_role_id = 1) AS pilots,
       count(DISTINCT e.employee_id) FILTER (flight_role_id = 2) AS service_staff
FROM flights f LEFT JOIN flights_employees a ON a.flight_id = f.flight_id LEFT JOIN employees e ON e.employee_id = a.employee_id
GROUP BY 1, 2 HAVING pilots = 0 OR service_staff = 0
"""
