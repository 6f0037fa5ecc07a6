"""Integrity rules of the airline tables, run as data-quality jobs.

The airline's database declares keys, unique columns, check constraints and defaults. Parquet tables
cannot enforce them, so each rule set is a job that lists every violation as
``(table_name, rule_name, row_key)``. Text compares ignoring case and trailing spaces; a check passes
on NULL; rules that read the clock use a fixed ``as_of``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import as_of_literal, norm_text, text_length, year_diff
from skyledger.functions.dates import AS_OF
from skyledger.functions.times import LAST_TIME_OF_DAY
from skyledger.operators.quality import (
    Reference,
    check,
    checks,
    orphans_of,
    primary_key,
    union_all,
    unique,
)
from skyledger.tables import Tables, airline_job

#: Gender codes accepted by the check constraints.
GENDERS = ["m", "f"]


@airline_job
def rules_employees(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Unique id and ssn; gender M or F; hired before ``as_of``; phone1 at most 50 characters;
    positive zip code id; job position 1-50."""
    e = t.employees
    key = "employee_id"
    return union_all([
        unique(e, "employees", "employee_id_unique", "employee_id", key),
        unique(e, "employees", "ssn_unique", "ssn", key, nulls_collide=True, case_insensitive=True),
        checks(e, "employees", {
            "gender_check": norm_text("gender").isin(GENDERS),
            "hire_date_check": F.col("hire_date").cast("timestamp_ntz") < as_of_literal(as_of),
            "phone1_length": text_length("phone1") <= 50,
            "zipcode_check": F.col("zipcode_id") > 0,
            "job_position_check": F.col("job_position_id").between(1, 50),
        }, key),
    ])


_EMP_RULES_SQL = """
WITH e AS (SELECT *, lower(rtrim(ssn)) AS nssn FROM employees)
SELECT 'employees' AS table_name, 'employee_id_unique' AS rule_name, CAST(employee_id AS VARCHAR) AS row_key
FROM employees WHERE employee_id IN (SELECT employee_id FROM employees GROUP BY 1 HAVING COUNT(*) > 1)
UNION SELECT 'employees', 'ssn_unique', CAST(employee_id AS VARCHAR) FROM e
WHERE nssn IN (SELECT nssn FROM e GROUP BY 1 HAVING COUNT(*) > 1)
   OR (nssn IS NULL AND (SELECT COUNT(*) FROM e WHERE nssn IS NULL) > 1)
UNION SELECT 'employees', 'gender_check', CAST(employee_id AS VARCHAR) FROM employees WHERE lower(rtrim(gender)) NOT IN ('m', 'f')
UNION SELECT 'employees', 'hire_date_check', CAST(employee_id AS VARCHAR) FROM employees WHERE CAST(hire_date AS TIMESTAMP) >= TIMESTAMP '2020-01-01 12:00:00'
UNION SELECT 'employees', 'phone1_length', CAST(employee_id AS VARCHAR) FROM employees WHERE length(rtrim(phone1)) > 50
UNION SELECT 'employees', 'zipcode_check', CAST(employee_id AS VARCHAR) FROM employees WHERE zipcode_id <= 0
UNION SELECT 'employees', 'job_position_check', CAST(employee_id AS VARCHAR) FROM employees WHERE job_position_id NOT BETWEEN 1 AND 50
"""
RULES_EMPLOYEES_SQL = _EMP_RULES_SQL


@airline_job
def rules_customers(t: Tables) -> DataFrame:
    """Unique id and email (case and trailing spaces ignored; two NULL emails collide); gender M
    or F; positive zip code id."""
    c = t.customers
    key = "customer_id"
    return union_all([
        unique(c, "customers", "customer_id_unique", "customer_id", key),
        unique(c, "customers", "email_unique", "email", key, nulls_collide=True, case_insensitive=True),
        checks(c, "customers", {
            "gender_check": norm_text("gender").isin(GENDERS),
            "zipcode_check": F.col("zipcode_id") > 0,
        }, key),
    ])


RULES_CUSTOMERS_SQL = """
WITH c AS (SELECT *, lower(rtrim(email)) AS nemail FROM customers)
SELECT 'customers' AS table_name, 'customer_id_unique' AS rule_name, CAST(customer_id AS VARCHAR) AS row_key
FROM customers WHERE customer_id IN (SELECT customer_id FROM customers GROUP BY 1 HAVING COUNT(*) > 1)
UNION SELECT 'customers', 'email_unique', CAST(customer_id AS VARCHAR) FROM c
WHERE nemail IN (SELECT nemail FROM c GROUP BY 1 HAVING COUNT(*) > 1)
   OR (nemail IS NULL AND (SELECT COUNT(*) FROM c WHERE nemail IS NULL) > 1)
UNION SELECT 'customers', 'gender_check', CAST(customer_id AS VARCHAR) FROM customers WHERE lower(rtrim(gender)) NOT IN ('m', 'f')
UNION SELECT 'customers', 'zipcode_check', CAST(customer_id AS VARCHAR) FROM customers WHERE zipcode_id <= 0
"""


@airline_job
def rules_tickets(t: Tables, as_of: dt.date = AS_OF.date()) -> DataFrame:
    """Unique ticket_id (exact repeats included); purchase not after ``as_of``; non-negative
    price; discount 0-5; payment type 1-10. One row per rule and ticket_id."""
    tk = t.tickets
    key = "ticket_id"
    return union_all([
        unique(tk, "tickets", "ticket_id_unique", "ticket_id", key),
        checks(tk, "tickets", {
            "purchase_date_check": F.col("purchase_date") <= F.lit(as_of),
            "final_price_check": F.col("final_price") >= 0,
            "discount_check": F.col("discount_id").between(0, 5),
            "payment_type_check": F.col("payment_type_id").between(1, 10),
        }, key),
    ])


RULES_TICKETS_SQL = """
SELECT DISTINCT * FROM (
SELECT 'tickets' AS table_name, 'ticket_id_unique' AS rule_name, CAST(ticket_id AS VARCHAR) AS row_key
FROM tickets GROUP BY ticket_id HAVING COUNT(*) > 1
UNION ALL SELECT 'tickets', 'purchase_date_check', CAST(ticket_id AS VARCHAR) FROM tickets WHERE purchase_date > DATE '2020-01-01'
UNION ALL SELECT 'tickets', 'final_price_check', CAST(ticket_id AS VARCHAR) FROM tickets WHERE final_price < 0
UNION ALL SELECT 'tickets', 'discount_check', CAST(ticket_id AS VARCHAR) FROM tickets WHERE discount_id NOT BETWEEN 0 AND 5
UNION ALL SELECT 'tickets', 'payment_type_check', CAST(ticket_id AS VARCHAR) FROM tickets WHERE payment_type_id NOT BETWEEN 1 AND 10
)
"""


@airline_job
def rules_flights(t: Tables, last_time: int = LAST_TIME_OF_DAY) -> DataFrame:
    """Unique flight_id; actual start and end times from 00:00:00 to 23:59:00."""
    f = t.flights
    key = "flight_id"
    return union_all([
        unique(f, "flights", "flight_id_unique", "flight_id", key),
        checks(f, "flights", {
            "start_time_check": F.col("start_time_actual").between(0, last_time),
            "end_time_check": F.col("end_time_actual").between(0, last_time),
        }, key),
    ])


RULES_FLIGHTS_SQL = """
SELECT 'flights' AS table_name, 'flight_id_unique' AS rule_name, CAST(flight_id AS VARCHAR) AS row_key
FROM flights GROUP BY flight_id HAVING COUNT(*) > 1
UNION SELECT 'flights', 'start_time_check', CAST(flight_id AS VARCHAR) FROM flights WHERE start_time_actual NOT BETWEEN 0 AND 86340
UNION SELECT 'flights', 'end_time_check', CAST(flight_id AS VARCHAR) FROM flights WHERE end_time_actual NOT BETWEEN 0 AND 86340
"""


@airline_job
def rules_routes(t: Tables) -> DataFrame:
    """Unique route_id; start_time before end_time (overnight slots violate, as declared)."""
    r = t.routes
    return union_all([
        unique(r, "routes", "route_id_unique", "route_id", "route_id"),
        check(r, "routes", "time_order_check", F.col("start_time") < F.col("end_time"), "route_id"),
    ])


RULES_ROUTES_SQL = """
SELECT 'routes' AS table_name, 'route_id_unique' AS rule_name, CAST(route_id AS VARCHAR) AS row_key
FROM routes GROUP BY route_id HAVING COUNT(*) > 1
UNION SELECT 'routes', 'time_order_check', CAST(route_id AS VARCHAR) FROM routes WHERE start_time >= end_time
"""


@airline_job
def rules_planes(t: Tables) -> DataFrame:
    """Unique plane_id; fabrication no later than first use."""
    p = t.planes
    return union_all([
        unique(p, "planes", "plane_id_unique", "plane_id", "plane_id"),
        check(p, "planes", "date_order_check", F.col("fabrication_date") <= F.col("first_use_date"), "plane_id"),
    ])


RULES_PLANES_SQL = """
SELECT 'planes' AS table_name, 'plane_id_unique' AS rule_name, CAST(plane_id AS VARCHAR) AS row_key
FROM planes GROUP BY plane_id HAVING COUNT(*) > 1
UNION SELECT 'planes', 'date_order_check', CAST(plane_id AS VARCHAR) FROM planes WHERE fabrication_date > first_use_date
"""


#: Location types: 1 kiosk, 2 office, 3 online.
LOCATION_TYPES = [1, 2, 3]


@airline_job
def rules_locations(t: Tables) -> DataFrame:
    """Unique location_id; location type 1, 2 or 3."""
    lo = t.locations
    return union_all([
        unique(lo, "locations", "location_id_unique", "location_id", "location_id"),
        check(lo, "locations", "location_type_check", F.col("location_type_id").isin(LOCATION_TYPES), "location_id"),
    ])


RULES_LOCATIONS_SQL = """
SELECT 'locations' AS table_name, 'location_id_unique' AS rule_name, CAST(location_id AS VARCHAR) AS row_key
FROM locations GROUP BY location_id HAVING COUNT(*) > 1
UNION SELECT 'locations', 'location_type_check', CAST(location_id AS VARCHAR) FROM locations WHERE location_type_id NOT IN (1, 2, 3)
"""


@airline_job
def rules_discounts(t: Tables) -> DataFrame:
    """Unique discount_id; a positive rate."""
    d = t.discounts
    return union_all([
        unique(d, "discounts", "discount_id_unique", "discount_id", "discount_id"),
        check(d, "discounts", "percentage_check", F.col("percentage") > 0, "discount_id"),
    ])


RULES_DISCOUNTS_SQL = """
SELECT 'discounts' AS table_name, 'discount_id_unique' AS rule_name, CAST(discount_id AS VARCHAR) AS row_key
FROM discounts GROUP BY discount_id HAVING COUNT(*) > 1
UNION SELECT 'discounts', 'percentage_check', CAST(discount_id AS VARCHAR) FROM discounts WHERE percentage <= 0
"""


@airline_job
def rules_draft(t: Tables, as_of: dt.datetime = AS_OF, adult_age: int = 18) -> DataFrame:
    """The draft rule sets that fit the real schema: adult staff, nobody managing themselves,
    unique staff email (NULLs never collide), no purchase after the flight date, positive plane
    capacity, departure not after arrival, non-negative fares, rates within 0-100 and ordered
    discount dates."""
    e, tk, f = t.employees, t.tickets, t.flights
    flight_dates = f.select("flight_id", F.col("date").alias("_flight_date"))
    late_purchase = tk.select("ticket_id", "flight_id", "purchase_date").join(flight_dates, "flight_id")
    return union_all([
        checks(e, "employees", {
            "adult_check": year_diff("birth_date", as_of) >= adult_age,
            "self_manager_check": F.col("employee_id_reports_to") != F.col("employee_id"),
        }, "employee_id"),
        unique(e, "employees", "email_unique", "email", "employee_id", nulls_collide=False, case_insensitive=True),
        check(late_purchase, "tickets", "purchase_before_flight",
              F.col("purchase_date") <= F.col("_flight_date"), "ticket_id"),
        check(t.planes, "planes", "capacity_check", F.col("capacity") > 0, "plane_id"),
        check(f, "flights", "time_order_check", F.col("start_time_actual") <= F.col("end_time_actual"), "flight_id"),
        check(t.routes_cabin_types, "routes_cabin_types", "fare_check", F.col("price") >= 0, "route_cabin_type_id"),
        checks(t.discounts, "discounts", {
            "percentage_range": F.col("percentage").between(F.lit(Decimal(0)), F.lit(Decimal(100))),
            "date_order_check": F.col("start_date") <= F.col("end_date"),
        }, "discount_id"),
    ])


RULES_DRAFT_SQL = """
WITH e AS (SELECT *, lower(rtrim(email)) AS nemail FROM employees)
SELECT 'employees' AS table_name, 'adult_check' AS rule_name, CAST(employee_id AS VARCHAR) AS row_key
FROM employees WHERE 2020 - year(birth_date) < 18
UNION SELECT 'employees', 'self_manager_check', CAST(employee_id AS VARCHAR) FROM employees WHERE employee_id_reports_to = employee_id
UNION SELECT 'employees', 'email_unique', CAST(employee_id AS VARCHAR) FROM e
  WHERE nemail IN (SELECT nemail FROM e WHERE nemail IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
UNION SELECT 'tickets', 'purchase_before_flight', CAST(t.ticket_id AS VARCHAR) FROM tickets t JOIN flights f ON f.flight_id = t.flight_id
  WHERE t.purchase_date > f.date
UNION SELECT 'planes', 'capacity_check', CAST(plane_id AS VARCHAR) FROM planes WHERE capacity <= 0
UNION SELECT 'flights', 'time_order_check', CAST(flight_id AS VARCHAR) FROM flights WHERE start_time_actual > end_time_actual
UNION SELECT 'routes_cabin_types', 'fare_check', CAST(route_cabin_type_id AS VARCHAR) FROM routes_cabin_types WHERE price < 0
UNION SELECT 'discounts', 'percentage_range', CAST(discount_id AS VARCHAR) FROM discounts WHERE percentage NOT BETWEEN 0 AND 100
UNION SELECT 'discounts', 'date_order_check', CAST(discount_id AS VARCHAR) FROM discounts WHERE start_date > end_date
"""


# ---------------------------------------------------------------- keys across all tables

#: Airline tables whose first column is the primary key.
KEYED_TABLES = [
    ("tickets", "ticket_id"),
    ("flights", "flight_id"),
    ("customers", "customer_id"),
    ("employees", "employee_id"),
    ("locations", "location_id"),
    ("discounts", "discount_id"),
    ("routes", "route_id"),
    ("routes_cabin_types", "route_cabin_type_id"),
    ("planes", "plane_id"),
    ("cities_states", "city_state_id"),
]


@airline_job
def primary_key_check(t: Tables) -> DataFrame:
    """Null or repeated primary keys in every airline table, with how many rows carry each."""
    return union_all([primary_key(t.table(name), name, key) for name, key in KEYED_TABLES])


PRIMARY_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST({key} AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows "
    f"FROM {name} GROUP BY {key} HAVING {key} IS NULL OR COUNT(*) > 1"
    for name, key in [
        ("tickets", "ticket_id"), ("flights", "flight_id"), ("customers", "customer_id"),
        ("employees", "employee_id"), ("locations", "location_id"), ("discounts", "discount_id"),
        ("routes", "route_id"), ("routes_cabin_types", "route_cabin_type_id"), ("planes", "plane_id"),
        ("cities_states", "city_state_id"),
    ]
)

#: Foreign keys of the airline schema.
REFERENCES = [
    Reference("tickets", "flight_id", "flights", "flight_id"),
    Reference("tickets", "customer_id", "customers", "customer_id"),
    Reference("tickets", "employee_id", "employees", "employee_id"),
    Reference("tickets", "purchase_location_id", "locations", "location_id"),
    Reference("tickets", "discount_id", "discounts", "discount_id"),
    Reference("flights", "route_id", "routes", "route_id"),
    Reference("flights", "plane_id", "planes", "plane_id"),
    Reference("routes", "city_state_id_origin", "cities_states", "city_state_id"),
    Reference("routes", "city_state_id_destination", "cities_states", "city_state_id"),
    Reference("routes_cabin_types", "route_id", "routes", "route_id"),
    Reference("customers", "city_state_id", "cities_states", "city_state_id"),
    Reference("employees", "city_state_id", "cities_states", "city_state_id"),
    Reference("locations", "city_state_id", "cities_states", "city_state_id"),
    Reference("employees", "employee_id_reports_to", "employees", "employee_id"),
]

_FIRST_COLUMN = dict(KEYED_TABLES)


@airline_job
def foreign_key_orphans(t: Tables) -> DataFrame:
    """Every row whose reference points at a missing parent, across the airline relations; NULL
    references pass. ``row_key`` is the child's key as text, ``missing_value`` the dangling value."""
    names = {r.child_table for r in REFERENCES} | {r.parent_table for r in REFERENCES}
    return orphans_of({n: t.table(n) for n in names}, REFERENCES, _FIRST_COLUMN)


FOREIGN_KEY_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{c}' AS child_table, '{cc}' AS child_column, CAST(x.{ck} AS VARCHAR) AS row_key, "
    f"CAST(x.{cc} AS BIGINT) AS missing_value FROM {c} x "
    f"WHERE x.{cc} IS NOT NULL AND x.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    for c, cc, p, pc, ck in [
        ("tickets", "flight_id", "flights", "flight_id", "ticket_id"),
        ("tickets", "customer_id", "customers", "customer_id", "ticket_id"),
        ("tickets", "employee_id", "employees", "employee_id", "ticket_id"),
        ("tickets", "purchase_location_id", "locations", "location_id", "ticket_id"),
        ("tickets", "discount_id", "discounts", "discount_id", "ticket_id"),
        ("flights", "route_id", "routes", "route_id", "flight_id"),
        ("flights", "plane_id", "planes", "plane_id", "flight_id"),
        ("routes", "city_state_id_origin", "cities_states", "city_state_id", "route_id"),
        ("routes", "city_state_id_destination", "cities_states", "city_state_id", "route_id"),
        ("routes_cabin_types", "route_id", "routes", "route_id", "route_cabin_type_id"),
        ("customers", "city_state_id", "cities_states", "city_state_id", "customer_id"),
        ("employees", "city_state_id", "cities_states", "city_state_id", "employee_id"),
        ("locations", "city_state_id", "cities_states", "city_state_id", "location_id"),
        ("employees", "employee_id_reports_to", "employees", "employee_id", "employee_id"),
    ]
)


# ---------------------------------------------------------------- declared defaults


def declared_defaults(as_of: dt.datetime = AS_OF) -> dict[str, dict[str, Column]]:
    """Column defaults of the airline tables: applied to inserted rows that omit the column."""
    today = F.lit(as_of.date())
    now_seconds = F.lit(as_of.hour * 3600 + as_of.minute * 60 + as_of.second)
    return {
        "employees": {"employee_id_reports_to": F.lit(-1)},
        "customers": {"phone1": F.lit("N/A"), "city_state_id": F.lit(-1)},
        "tickets": {"purchase_time": now_seconds},
        "locations": {"address_line2": F.lit("N/A")},
        "planes": {"brand": F.lit("Unknown")},
        "flights": {"date": today},
        "routes": {"weekday_id": F.lit(1)},
        "discounts": {"start_date": today},
    }


def fill_defaults(table: str, rows: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Inserted rows of ``table`` with omitted columns filled by their declared default (NULL when
    none is declared); columns that are present keep their values, NULLs included. Rows come back
    in the table's schema and types."""
    from skyledger.operators.quality import with_defaults
    from skyledger.schema import AIRLINE_SCHEMAS

    schema = AIRLINE_SCHEMAS[table]
    filled = with_defaults(rows, declared_defaults(as_of).get(table, {}), schema.fieldNames())
    return filled.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def applied_defaults(table: str, rows: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Which defaults filling ``rows`` applies: (table_name, row_key, column_name, value), one row
    per filled cell of an inserted row."""
    defaults = declared_defaults(as_of).get(table, {})
    omitted = [c for c in defaults if c not in rows.columns]
    filled = fill_defaults(table, rows, as_of)
    key = filled.columns[0]
    if not omitted:
        return filled.sparkSession.createDataFrame([], "table_name string, row_key string, column_name string, value string")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in omitted])
    return filled.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"), F.inline(cells))


@airline_job
def fare_period_overlaps(t: Tables) -> DataFrame:
    """List-fare rows whose period overlaps the previous period of the same route and cabin (by
    start date): two fares in force on one day make the fare of a sale ambiguous. A window over the
    periods sorted by start date compares each with the furthest end seen so far, so no pairs of
    rows are formed."""
    from pyspark.sql import Window

    fares = t.routes_cabin_types.where(F.col("start_date").isNotNull())
    w = Window.partitionBy("route_id", "cabin_type_id").orderBy("start_date", "route_cabin_type_id")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    scanned = fares.withColumns({
        "_open_before": F.max(F.col("end_date").isNull().cast("int")).over(earlier),
        "_furthest_end": F.max("end_date").over(earlier),
    })
    overlaps = (F.col("_open_before") == 1) | (F.col("start_date") <= F.col("_furthest_end"))
    return scanned.where(overlaps).select(
        "route_cabin_type_id", "route_id", "cabin_type_id", "start_date", "end_date"
    )


FARE_PERIOD_OVERLAPS_SQL = """
WITH f AS (
  SELECT *, MAX(CASE WHEN end_date IS NULL THEN 1 ELSE 0 END) OVER w AS open_before,
         MAX(end_date) OVER w AS furthest_end
  FROM routes_cabin_types WHERE start_date IS NOT NULL
  WINDOW w AS (PARTITION BY route_id, cabin_type_id ORDER BY start_date, route_cabin_type_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT route_cabin_type_id, route_id, cabin_type_id, start_date, end_date FROM f
WHERE open_before = 1 OR start_date <= furthest_end
"""
