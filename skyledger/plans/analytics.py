"""Revenue, customer and fleet analytics for dashboards and planning.

All jobs aggregate tickets at the flight, customer or seller grain before joining dimensions, so the
fact table is shuffled once with map-side combining and the joins move aggregated rows. The two
approximate jobs use mergeable sketches with bounded memory per group:

* distinct buyers: DataSketches HLL (``hll_sketch_agg``); exact while a group is small, about
  0.8% relative standard error at lgK = 14 otherwise;
* price quantiles: Greenwald-Khanna (``percentile_approx``), which returns actual prices whose rank
  is within n / accuracy of the requested rank.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.sales import sales_per_group, tickets_per_flight, unique_tickets
from skyledger.tables import Tables, airline_job

MONEY_TOTAL = "decimal(20,2)"


def _average(revenue: str, priced: str):
    return F.when(F.col(priced) > 0, F.col(revenue).cast("double") / F.col(priced))


@airline_job
def route_monthly_revenue(t: Tables) -> DataFrame:
    """Tickets, revenue and average price per route and month flown, over the whole history."""
    per_flight = sales_per_group(t.tickets.where(F.col("flight_id").isNotNull()), ["flight_id"])
    flights = t.flights.where(F.col("date").isNotNull()).select(
        "flight_id", "route_id",
        F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month"),
    )
    per_route = (
        per_flight.join(flights, "flight_id")
        .groupBy("route_id", "year", "month")
        .agg(
            F.sum("tickets").cast("bigint").alias("tickets"),
            F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
            F.sum("priced").alias("priced"),
        )
    )
    return per_route.select(
        "route_id", "year", "month", "tickets", "revenue", _average("revenue", "priced").alias("average_price")
    )


ROUTE_MONTHLY_REVENUE_SQL = """
WITH tk AS (SELECT DISTINCT ticket_id, flight_id, final_price FROM tickets)
SELECT f.route_id, CAST(year(f.date) AS INT) AS year, CAST(month(f.date) AS INT) AS month,
       CAST(COUNT(*) AS BIGINT) AS tickets, CAST(SUM(tk.final_price) AS DECIMAL(20,2)) AS revenue,
       CAST(SUM(tk.final_price) AS DOUBLE) / NULLIF(COUNT(tk.final_price), 0) AS average_price
FROM tk JOIN flights f ON f.flight_id = tk.flight_id
WHERE f.date IS NOT NULL
GROUP BY 1, 2, 3
"""


@airline_job
def customer_spend_summary(t: Tables) -> DataFrame:
    """Per registered customer: tickets bought (0 if none), money spent and the first and last
    purchase dates."""
    per_ticket = (
        t.tickets.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "ticket_id")
        .agg(F.max("final_price").alias("final_price"), F.max("purchase_date").alias("purchase_date"))
    )
    per_customer = per_ticket.groupBy("customer_id").agg(
        F.count("*").alias("tickets"),
        F.sum("final_price").cast(MONEY_TOTAL).alias("total_spent"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
    )
    return (
        t.customers.select("customer_id")
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
            "total_spent", "first_purchase", "last_purchase",
        )
    )


CUSTOMER_SPEND_SUMMARY_SQL = """
WITH tk AS (SELECT DISTINCT ticket_id, customer_id, final_price, purchase_date FROM tickets),
s AS (SELECT customer_id, COUNT(*) AS n, SUM(final_price) AS spent,
             MIN(purchase_date) AS f, MAX(purchase_date) AS l FROM tk GROUP BY 1)
SELECT c.customer_id, CAST(COALESCE(s.n, 0) AS BIGINT) AS tickets,
       CAST(s.spent AS DECIMAL(20,2)) AS total_spent, s.f AS first_purchase, s.l AS last_purchase
FROM customers c LEFT JOIN s ON s.customer_id = c.customer_id
"""


@airline_job
def seller_monthly_sales(t: Tables) -> DataFrame:
    """Tickets and revenue per selling employee and purchase month; online sales (no employee)
    are their own seller."""
    tickets = t.tickets.where(F.col("purchase_date").isNotNull()).select(
        "ticket_id", "employee_id", "final_price",
        F.year("purchase_date").cast("int").alias("year"),
        F.month("purchase_date").cast("int").alias("month"),
    )
    sales = sales_per_group(tickets, ["employee_id", "year", "month"])
    return sales.select(
        "employee_id", "year", "month", F.col("tickets").cast("bigint"),
        F.col("revenue").cast(MONEY_TOTAL).alias("revenue"),
    )


SELLER_MONTHLY_SALES_SQL = """
WITH tk AS (SELECT DISTINCT ticket_id, employee_id, purchase_date, final_price FROM tickets
            WHERE purchase_date IS NOT NULL)
SELECT employee_id, CAST(year(purchase_date) AS INT) AS year, CAST(month(purchase_date) AS INT) AS month,
       CAST(COUNT(*) AS BIGINT) AS tickets, CAST(SUM(final_price) AS DECIMAL(20,2)) AS revenue
FROM tk GROUP BY 1, 2, 3
"""


def fares_by_route_cabin(t: Tables) -> DataFrame:
    """One row per (route_id, cabin_type_id) with its priced fare periods as an array of
    (start_date, end_date, price) structs. The fare list is a fixed-size dimension; keyed this way
    it joins each ticket to a single row, and the period in force is picked inside the row."""
    return (
        t.routes_cabin_types.where(F.col("price").isNotNull())
        .groupBy("route_id", "cabin_type_id")
        .agg(F.collect_list(F.struct("start_date", "end_date", "price")).alias("fares"))
    )


def fare_in_force(fares: str, day: str):
    """Price of the period covering ``day`` (start <= day, end NULL or >= day); the latest
    start wins when periods overlap; NULL when none covers it."""
    covering = F.filter(
        F.col(fares),
        lambda p: (p["start_date"] <= F.col(day)) & (p["end_date"].isNull() | (p["end_date"] >= F.col(day))),
    )
    latest = F.element_at(F.array_sort(covering), -1)
    return F.when(F.size(covering) > 0, latest["price"])


@airline_job
def fare_deviation_by_route(t: Tables, tolerance: str = "0.2") -> DataFrame:
    """Per route and cabin: tickets priced against the fare in force on their purchase date, and
    how many of them deviate more than ``tolerance`` x fare from it (exact decimals)."""
    tickets = unique_tickets(
        t.tickets,
        ["flight_id", "cabin_type_id", "purchase_date", "final_price"],
        F.col("final_price").isNotNull() & F.col("purchase_date").isNotNull(),
    )
    priced = (
        tickets.join(t.flights.select("flight_id", "route_id"), "flight_id")
        .join(fares_by_route_cabin(t), ["route_id", "cabin_type_id"])
        .withColumn("fare", fare_in_force("fares", "purchase_date"))
        .where(F.col("fare").isNotNull())
    )
    deviates = F.abs(F.col("final_price") - F.col("fare")) > F.lit(Decimal(tolerance)) * F.col("fare")
    return priced.groupBy("route_id", "cabin_type_id").agg(
        F.count("*").alias("tickets"), F.count_if(deviates).alias("deviating")
    )


FARE_DEVIATION_BY_ROUTE_SQL = """
WITH tk AS (SELECT DISTINCT ticket_id, flight_id, cabin_type_id, purchase_date, final_price FROM tickets
            WHERE final_price IS NOT NULL AND purchase_date IS NOT NULL),
m AS (
  SELECT tk.ticket_id, f.route_id, tk.cabin_type_id, tk.final_price, rc.price,
         row_number() OVER (PARTITION BY tk.ticket_id ORDER BY rc.start_date DESC, rc.end_date DESC NULLS LAST, rc.price DESC) AS rn
  FROM tk JOIN flights f ON f.flight_id = tk.flight_id
  JOIN routes_cabin_types rc ON rc.route_id = f.route_id AND rc.cabin_type_id = tk.cabin_type_id
  WHERE rc.price IS NOT NULL AND rc.start_date <= tk.purchase_date
    AND (rc.end_date IS NULL OR rc.end_date >= tk.purchase_date)
)
SELECT route_id, cabin_type_id, CAST(COUNT(*) AS BIGINT) AS tickets,
       CAST(SUM(CASE WHEN abs(final_price - price) > 0.2 * price THEN 1 ELSE 0 END) AS BIGINT) AS deviating
FROM m WHERE rn = 1 GROUP BY 1, 2
"""


@airline_job
def plane_utilisation(t: Tables) -> DataFrame:
    """Flights flown, seats offered and tickets sold per plane and year."""
    flights = (
        t.flights.where(F.col("date").isNotNull())
        .select("flight_id", "plane_id", F.year("date").cast("int").alias("year"))
        .join(t.planes.select("plane_id", "capacity"), "plane_id")
        .join(tickets_per_flight(t.tickets), "flight_id", "left")
    )
    return flights.groupBy("plane_id", "year").agg(
        F.count("*").alias("flights"),
        F.sum("capacity").cast("bigint").alias("seats"),
        F.coalesce(F.sum("tickets_sold"), F.lit(0)).cast("bigint").alias("tickets"),
    )


PLANE_UTILISATION_SQL = """
WITH c AS (SELECT flight_id, COUNT(DISTINCT ticket_id) AS n FROM tickets GROUP BY 1)
SELECT f.plane_id, CAST(year(f.date) AS INT) AS year, CAST(COUNT(*) AS BIGINT) AS flights,
       CAST(SUM(p.capacity) AS BIGINT) AS seats, CAST(COALESCE(SUM(c.n), 0) AS BIGINT) AS tickets
FROM flights f JOIN planes p ON p.plane_id = f.plane_id
LEFT JOIN c ON c.flight_id = f.flight_id
WHERE f.date IS NOT NULL GROUP BY 1, 2
"""


@airline_job
def customer_registration_cohorts(t: Tables) -> DataFrame:
    """Per registration (start_date) year of customers: how many of them bought tickets in each
    purchase year, and how many tickets."""
    per_customer_year = (
        t.tickets.where(F.col("customer_id").isNotNull() & F.col("purchase_date").isNotNull())
        .select("ticket_id", "customer_id", F.year("purchase_date").cast("int").alias("purchase_year"))
        .groupBy("customer_id", "purchase_year")
        .agg(F.count_distinct("ticket_id").alias("n"))
    )
    cohorts = t.customers.where(F.col("start_date").isNotNull()).select(
        "customer_id", F.year("start_date").cast("int").alias("cohort_year")
    )
    return (
        per_customer_year.join(cohorts, "customer_id")
        .groupBy("cohort_year", "purchase_year")
        .agg(F.count("*").alias("active_customers"), F.sum("n").cast("bigint").alias("tickets"))
    )


CUSTOMER_REGISTRATION_COHORTS_SQL = """
WITH tk AS (SELECT DISTINCT ticket_id, customer_id, purchase_date FROM tickets WHERE purchase_date IS NOT NULL)
SELECT CAST(year(c.start_date) AS INT) AS cohort_year, CAST(year(tk.purchase_date) AS INT) AS purchase_year,
       CAST(COUNT(DISTINCT c.customer_id) AS BIGINT) AS active_customers, CAST(COUNT(*) AS BIGINT) AS tickets
FROM tk JOIN customers c ON c.customer_id = tk.customer_id
WHERE c.start_date IS NOT NULL GROUP BY 1, 2
"""


@airline_job
def approx_route_customers(t: Tables, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct registered buyers per route and flight month. Each (route, month)
    keeps an HLL sketch of bounded size; sketches are mergeable, so daily sketches can be rolled up
    into months or years without rescanning tickets."""
    flights = t.flights.where(F.col("date").isNotNull()).select(
        "flight_id", "route_id",
        F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month"),
    )
    per_flight = (
        t.tickets.where(F.col("customer_id").isNotNull() & F.col("flight_id").isNotNull())
        .groupBy("flight_id")
        .agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch"))
    )
    return (
        per_flight.join(flights, "flight_id")
        .groupBy("route_id", "year", "month")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("route_id", "year", "month", F.hll_sketch_estimate("sketch").alias("customers_approx"))
    )


APPROX_ROUTE_CUSTOMERS_EXACT_SQL = """
SELECT f.route_id, CAST(year(f.date) AS INT) AS year, CAST(month(f.date) AS INT) AS month,
       CAST(COUNT(DISTINCT t.customer_id) AS BIGINT) AS customers_exact
FROM tickets t JOIN flights f ON f.flight_id = t.flight_id
WHERE f.date IS NOT NULL AND t.customer_id IS NOT NULL GROUP BY 1, 2, 3
"""


@airline_job
def approx_price_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of ticket prices per route and cabin, with the
    exact number of priced tickets."""
    tickets = unique_tickets(
        t.tickets, ["flight_id", "cabin_type_id", "final_price"], F.col("final_price").isNotNull()
    )
    priced = tickets.join(t.flights.select("flight_id", "route_id"), "flight_id")
    quantiles = F.percentile_approx("final_price", [0.5, 0.9], accuracy)
    return (
        priced.groupBy("route_id", "cabin_type_id")
        .agg(F.count("*").alias("tickets"), quantiles.alias("_q"))
        .select(
            "route_id", "cabin_type_id", "tickets",
            F.col("_q")[0].cast("decimal(10,2)").alias("median_price"),
            F.col("_q")[1].cast("decimal(10,2)").alias("p90_price"),
        )
    )


APPROX_PRICE_QUANTILES_EXACT_SQL = """
WITH tk AS (SELECT DISTINCT ticket_id, flight_id, cabin_type_id, final_price FROM tickets WHERE final_price IS NOT NULL),
g AS (SELECT f.route_id, tk.cabin_type_id, tk.final_price,
             row_number() OVER (PARTITION BY f.route_id, tk.cabin_type_id ORDER BY tk.final_price) AS rk,
             COUNT(*) OVER (PARTITION BY f.route_id, tk.cabin_type_id) AS n
      FROM tk JOIN flights f ON f.flight_id = tk.flight_id)
SELECT route_id, cabin_type_id, CAST(n AS BIGINT) AS tickets, LIST(final_price ORDER BY rk) AS prices
FROM g GROUP BY route_id, cabin_type_id, n
"""


#: A departure more than this many minutes after its timetable slot counts as late.
LATE_AFTER_MINUTES = 15


@airline_job
def route_on_time_performance(t: Tables, late_after_minutes: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Per route and month flown: flights with both times known, how many departed more than
    ``late_after_minutes`` after the route's timetable slot, their average delay in minutes and the
    on-time share. The delay is the actual minus the scheduled departure wrapped into
    [-12 h, +12 h), so a slot at 23:50 left at 00:05 is 15 minutes late, not 23 hours early."""
    slots = t.routes.select("route_id", F.col("start_time").alias("_slot"))
    flights = t.flights.where(
        F.col("date").isNotNull() & F.col("start_time_actual").isNotNull()
    ).select(
        "route_id", "start_time_actual",
        F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month"),
    )
    half_day = 12 * 3600
    delay = F.pmod(F.col("start_time_actual") - F.col("_slot") + half_day, 2 * half_day) - half_day
    timed = flights.join(slots.where(F.col("_slot").isNotNull()), "route_id").withColumn("_delay", delay)
    late = F.col("_delay") > late_after_minutes * 60
    return timed.groupBy("route_id", "year", "month").agg(
        F.count("*").alias("flights"),
        F.count_if(late).alias("late_flights"),
        (F.avg("_delay") / 60).alias("avg_delay_minutes"),
        (1 - F.count_if(late) / F.count("*")).alias("on_time_ratio"),
    )


ROUTE_ON_TIME_PERFORMANCE_SQL = """
WITH d AS (
  SELECT f.route_id, CAST(year(f.date) AS INT) AS year, CAST(month(f.date) AS INT) AS month,
         (((f.start_time_actual - r.start_time + 43200) % 86400) + 86400) % 86400 - 43200 AS delay
  FROM flights f JOIN routes r ON r.route_id = f.route_id
  WHERE f.date IS NOT NULL AND f.start_time_actual IS NOT NULL AND r.start_time IS NOT NULL
)
SELECT route_id, year, month, CAST(COUNT(*) AS BIGINT) AS flights,
       CAST(SUM(CASE WHEN delay > 900 THEN 1 ELSE 0 END) AS BIGINT) AS late_flights,
       AVG(delay) / 60 AS avg_delay_minutes,
       1 - SUM(CASE WHEN delay > 900 THEN 1 ELSE 0 END) / COUNT(*) AS on_time_ratio
FROM d GROUP BY 1, 2, 3
"""


@airline_job
def fare_revenue_leakage(t: Tables) -> DataFrame:
    """Per route and purchase month: priced tickets with a fare in force on their purchase date,
    how many sold below that fare after their own discount, and the money lost. The expected price
    is fare x (1 - rate), where the rate is the ticket's discount (stored as a fraction) when that
    discount is valid on the purchase date, else 0; the loss of a ticket is expected - price when
    positive. Fares and discounts are small dimensions joined by key; the period checks happen in
    the joined row."""
    tickets = unique_tickets(
        t.tickets,
        ["flight_id", "cabin_type_id", "purchase_date", "final_price", "discount_id"],
        F.col("final_price").isNotNull() & F.col("purchase_date").isNotNull(),
    )
    discounts = t.discounts.select("discount_id", "percentage", F.col("start_date").alias("_d_start"), F.col("end_date").alias("_d_end"))
    priced = (
        tickets.join(t.flights.select("flight_id", "route_id"), "flight_id")
        .join(fares_by_route_cabin(t), ["route_id", "cabin_type_id"])
        .withColumn("fare", fare_in_force("fares", "purchase_date"))
        .where(F.col("fare").isNotNull())
        .join(discounts, "discount_id", "left")
    )
    valid = (F.col("_d_start") <= F.col("purchase_date")) & (
        F.col("_d_end").isNull() | (F.col("_d_end") >= F.col("purchase_date"))
    )
    rate = F.when(valid, F.col("percentage")).otherwise(F.lit(Decimal("0")))
    expected = F.col("fare") * (F.lit(Decimal("1")) - rate)
    loss = F.when(expected > F.col("final_price"), expected - F.col("final_price"))
    return (
        priced.withColumn("_loss", loss)
        .groupBy(
            "route_id",
            F.year("purchase_date").cast("int").alias("year"),
            F.month("purchase_date").cast("int").alias("month"),
        )
        .agg(
            F.count("*").alias("tickets"),
            F.count("_loss").alias("underpriced"),
            F.coalesce(F.sum("_loss"), F.lit(Decimal("0"))).cast("decimal(20,4)").alias("revenue_lost"),
        )
    )


FARE_REVENUE_LEAKAGE_SQL = """
WITH tk AS (SELECT DISTINCT ticket_id, flight_id, cabin_type_id, purchase_date, final_price, discount_id FROM tickets
            WHERE final_price IS NOT NULL AND purchase_date IS NOT NULL),
m AS (
  SELECT tk.*, f.route_id, rc.price AS fare,
         row_number() OVER (PARTITION BY tk.ticket_id ORDER BY rc.start_date DESC, rc.end_date DESC NULLS LAST, rc.price DESC) AS rn
  FROM tk JOIN flights f ON f.flight_id = tk.flight_id
  JOIN routes_cabin_types rc ON rc.route_id = f.route_id AND rc.cabin_type_id = tk.cabin_type_id
  WHERE rc.price IS NOT NULL AND rc.start_date <= tk.purchase_date
    AND (rc.end_date IS NULL OR rc.end_date >= tk.purchase_date)
),
e AS (
  SELECT m.route_id, m.purchase_date, m.final_price,
         m.fare * (1 - CASE WHEN d.start_date <= m.purchase_date AND (d.end_date IS NULL OR d.end_date >= m.purchase_date)
                            THEN d.percentage ELSE 0 END) AS expected
  FROM m LEFT JOIN discounts d ON d.discount_id = m.discount_id
  WHERE m.rn = 1
)
SELECT route_id, CAST(year(purchase_date) AS INT) AS year, CAST(month(purchase_date) AS INT) AS month,
       CAST(COUNT(*) AS BIGINT) AS tickets,
       CAST(SUM(CASE WHEN expected > final_price THEN 1 ELSE 0 END) AS BIGINT) AS underpriced,
       CAST(COALESCE(SUM(CASE WHEN expected > final_price THEN expected - final_price END), 0) AS DECIMAL(20,4)) AS revenue_lost
FROM e GROUP BY 1, 2, 3
"""


@airline_job
def seat_revenue_per_plane(t: Tables) -> DataFrame:
    """Per plane and year flown: flights, seats offered, tickets sold, revenue and revenue per
    offered seat, for fleet planning. Sales are summed per flight before the join to flights."""
    per_flight = sales_per_group(t.tickets.where(F.col("flight_id").isNotNull()), ["flight_id"])
    flights = (
        t.flights.where(F.col("date").isNotNull())
        .select("flight_id", "plane_id", F.year("date").cast("int").alias("year"))
        .join(t.planes.select("plane_id", "capacity"), "plane_id")
        .join(per_flight, "flight_id", "left")
    )
    per_plane = flights.groupBy("plane_id", "year").agg(
        F.count("*").alias("flights"),
        F.sum("capacity").cast("bigint").alias("seats"),
        F.coalesce(F.sum("tickets"), F.lit(0)).cast("bigint").alias("tickets"),
        F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
    )
    per_seat = F.when(F.col("seats") > 0, F.col("revenue").cast("double") / F.col("seats"))
    return per_plane.withColumn("revenue_per_seat", per_seat)


SEAT_REVENUE_PER_PLANE_SQL = """
WITH tk AS (SELECT DISTINCT ticket_id, flight_id, final_price FROM tickets WHERE flight_id IS NOT NULL),
s AS (SELECT flight_id, COUNT(*) AS n, SUM(final_price) AS revenue FROM tk GROUP BY 1)
SELECT f.plane_id, CAST(year(f.date) AS INT) AS year, CAST(COUNT(*) AS BIGINT) AS flights,
       CAST(SUM(p.capacity) AS BIGINT) AS seats, CAST(COALESCE(SUM(s.n), 0) AS BIGINT) AS tickets,
       CAST(SUM(s.revenue) AS DECIMAL(20,2)) AS revenue,
       CASE WHEN SUM(p.capacity) > 0 THEN CAST(SUM(s.revenue) AS DOUBLE) / SUM(p.capacity) END AS revenue_per_seat
FROM flights f JOIN planes p ON p.plane_id = f.plane_id
LEFT JOIN s ON s.flight_id = f.flight_id
WHERE f.date IS NOT NULL GROUP BY 1, 2
"""


@airline_job
def discount_usage_by_period(t: Tables) -> DataFrame:
    """Per discount and purchase month: distinct tickets bought within its validity period and outside of it,
    and the discount granted, the sum of the fare in force times the discount's rate. Tickets without a known
    fare or rate add no amount; ``tickets_valued`` counts the others."""
    discounts = t.discounts.select("discount_id", "percentage", F.col("start_date").alias("_from"), F.col("end_date").alias("_to"))
    bought = unique_tickets(t.tickets, ["discount_id", "purchase_date", "flight_id", "cabin_type_id"], F.col("purchase_date").isNotNull())
    sold = bought.join(discounts, "discount_id").join(t.flights.select("flight_id", "route_id"), "flight_id", "left")
    date = F.col("purchase_date")
    inside = F.coalesce(date >= F.col("_from"), F.lit(True)) & F.coalesce(date <= F.col("_to"), F.lit(True))

    # Fares hold for a route, cabin and day; sales are counted at that grain before they meet the fare periods.
    grain = ["discount_id", "percentage", "route_id", "cabin_type_id", "purchase_date"]
    counted = sold.groupBy(*grain).agg(F.count_if(inside).alias("inside"), F.count("*").alias("n"))
    period = F.struct("start_date", "route_cabin_type_id", "price", "end_date")
    fares = t.routes_cabin_types.where("price is not null and start_date is not null").groupBy("route_id", "cabin_type_id").agg(F.collect_list(period).alias("_fares"))
    valid = F.filter("_fares", lambda f: (f["start_date"] <= date) & F.coalesce(f["end_date"] >= date, F.lit(True)))
    fare = F.array_max(valid)["price"]
    amount = (fare * F.col("percentage")).cast("decimal(16,4)") * F.col("n")
    priced = counted.join(fares, ["route_id", "cabin_type_id"], "left").withColumn("_amount", amount)
    return priced.groupBy("discount_id", F.year(date).alias("year"), F.month(date).alias("month")).agg(
        F.sum("inside").alias("tickets_inside"), F.sum(F.col("n") - F.col("inside")).alias("tickets_outside"),
        F.coalesce(F.sum(F.when(F.col("_amount").isNotNull(), F.col("n"))), F.lit(0)).alias("tickets_valued"),
        F.sum("_amount").cast("decimal(26,4)").alias("discount_granted"),
    )


DISCOUNT_USAGE_BY_PERIOD_SQL = """
WITH s AS (SELECT DISTINCT ON (ticket_id) * FROM tickets WHERE purchase_date IS NOT NULL),
p AS (SELECT s.ticket_id, c.price FROM s JOIN flights f ON f.flight_id = s.flight_id
      JOIN routes_cabin_types c ON c.route_id = f.route_id AND c.cabin_type_id = s.cabin_type_id AND c.price IS NOT NULL
       AND c.start_date <= s.purchase_date AND (c.end_date IS NULL OR c.end_date >= s.purchase_date)
      QUALIFY row_number() OVER (PARTITION BY s.ticket_id ORDER BY c.start_date DESC, c.route_cabin_type_id DESC) = 1),
r AS (SELECT s.*, d.percentage * p.price AS amount,
             (d.start_date IS NULL OR purchase_date >= d.start_date) AND (d.end_date IS NULL OR purchase_date <= d.end_date) AS inside
      FROM s JOIN discounts d ON d.discount_id = s.discount_id LEFT JOIN p ON p.ticket_id = s.ticket_id)
SELECT discount_id, CAST(year(purchase_date) AS INT) AS year, CAST(month(purchase_date) AS INT) AS month, count(*) FILTER (inside) AS tickets_inside,
       count(*) FILTER (NOT inside) AS tickets_outside, count(amount) AS tickets_valued, CAST(sum(amount) AS DECIMAL(26,4)) AS discount_granted
FROM r GROUP BY 1, 2, 3
"""
