"""Schemas of the airline tables.

Ids are 64-bit in the growing tables (tickets, flights, customers, change feeds) and 32-bit in the
dimension tables. Times of day are integer seconds since midnight; money is decimal(10,2) and never
passes through floating point.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

TICKETS = T.StructType(
    [
        T.StructField("ticket_id", T.LongType()),
        T.StructField("flight_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("employee_id", T.IntegerType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("purchase_time", T.IntegerType()),
        T.StructField("boarding_date", T.DateType()),
        T.StructField("boarding_time", T.IntegerType()),
        T.StructField("purchase_location_id", T.IntegerType()),
        T.StructField("cabin_type_id", T.IntegerType()),
        T.StructField("discount_id", T.IntegerType()),
        T.StructField("final_price", MONEY),
        T.StructField("payment_type_id", T.IntegerType()),
    ]
)

#: Ticket columns in schema order; audit rows and row images follow this order.
TICKET_COLUMNS: list[str] = TICKETS.fieldNames()

FLIGHTS = T.StructType(
    [
        T.StructField("flight_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("start_time_actual", T.IntegerType()),
        T.StructField("end_time_actual", T.IntegerType()),
        T.StructField("route_id", T.IntegerType()),
        T.StructField("plane_id", T.IntegerType()),
    ]
)

FLIGHT_COLUMNS: list[str] = FLIGHTS.fieldNames()

PLANES = T.StructType(
    [
        T.StructField("plane_id", T.IntegerType()),
        T.StructField("fabrication_date", T.DateType()),
        T.StructField("first_use_date", T.DateType()),
        T.StructField("brand", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("capacity", T.IntegerType()),
    ]
)

_PERSON = [
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("birth_date", T.DateType()),
]
_CONTACT = [
    T.StructField("email", T.StringType()),
    T.StructField("gender", T.StringType()),
]
_ADDRESS = [
    T.StructField("phone1", T.StringType()),
    T.StructField("phone2", T.StringType()),
    T.StructField("address_line1", T.StringType()),
    T.StructField("address_line2", T.StringType()),
    T.StructField("zipcode_id", T.IntegerType()),
    T.StructField("city_state_id", T.IntegerType()),
]

CUSTOMERS = T.StructType(
    [T.StructField("customer_id", T.LongType())]
    + _PERSON
    + [T.StructField("start_date", T.DateType())]
    + _CONTACT
    + _ADDRESS
)

EMPLOYEES = T.StructType(
    [T.StructField("employee_id", T.IntegerType())]
    + _PERSON
    + [T.StructField("hire_date", T.DateType())]
    + _CONTACT
    + [T.StructField("ssn", T.StringType())]
    + _ADDRESS
    + [
        T.StructField("job_position_id", T.IntegerType()),
        T.StructField("employee_id_reports_to", T.IntegerType()),
        T.StructField("flight_role_id", T.IntegerType()),
    ]
)

ROUTES = T.StructType(
    [
        T.StructField("route_id", T.IntegerType()),
        T.StructField("city_state_id_origin", T.IntegerType()),
        T.StructField("city_state_id_destination", T.IntegerType()),
        T.StructField("start_time", T.IntegerType()),
        T.StructField("end_time", T.IntegerType()),
        T.StructField("weekday_id", T.IntegerType()),
    ]
)

ROUTES_CABIN_TYPES = T.StructType(
    [
        T.StructField("route_cabin_type_id", T.IntegerType()),
        T.StructField("route_id", T.IntegerType()),
        T.StructField("cabin_type_id", T.IntegerType()),
        T.StructField("price", MONEY),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

CITIES_STATES = T.StructType(
    [
        T.StructField("city_state_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("state_id", T.IntegerType()),
    ]
)

LOCATIONS = T.StructType(
    [
        T.StructField("location_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("location_type_id", T.IntegerType()),
        T.StructField("address_line1", T.StringType()),
        T.StructField("address_line2", T.StringType()),
        T.StructField("zipcode_id", T.IntegerType()),
        T.StructField("city_state_id", T.IntegerType()),
    ]
)

DISCOUNTS = T.StructType(
    [
        T.StructField("discount_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("percentage", T.DecimalType(5, 2)),
        T.StructField("observations", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

TICKET_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("ticket_id", T.LongType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("station", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("before", TICKETS),
        T.StructField("after", TICKETS),
    ]
)

FLIGHT_FEED = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

FLIGHTS_EMPLOYEES = T.StructType([T.StructField("flight_id", T.LongType()), T.StructField("employee_id", T.IntegerType())])

PLANES_MAINTENANCES = T.StructType(
    [
        T.StructField("plane_maintenance_id", T.LongType()),
        T.StructField("plane_id", T.IntegerType()),
        T.StructField("maintenance_id", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("observations", T.StringType()),
        T.StructField("employee_id", T.IntegerType()),
    ]
)

#: Every airline table with its schema; the first column of each is its primary key.
AIRLINE_SCHEMAS: dict[str, T.StructType] = {
    "tickets": TICKETS,
    "flights": FLIGHTS,
    "customers": CUSTOMERS,
    "employees": EMPLOYEES,
    "locations": LOCATIONS,
    "discounts": DISCOUNTS,
    "routes": ROUTES,
    "routes_cabin_types": ROUTES_CABIN_TYPES,
    "planes": PLANES,
    "cities_states": CITIES_STATES,
    "ticket_changes": TICKET_CHANGES,
    "flight_feed": FLIGHT_FEED,
}

#: Audit trail layout: one row per audited column of a changed row.
AUDIT = T.StructType(
    [
        T.StructField("aud_id", T.LongType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("aud_station", T.StringType()),
        T.StructField("aud_operation", T.StringType()),
        T.StructField("aud_date", T.DateType()),
        T.StructField("aud_time", T.IntegerType()),
        T.StructField("aud_username", T.StringType()),
        T.StructField("aud_table", T.StringType()),
        T.StructField("aud_identifier_id", T.StringType()),
        T.StructField("aud_column", T.StringType()),
        T.StructField("aud_before", T.StringType()),
        T.StructField("aud_after", T.StringType()),
    ]
)
