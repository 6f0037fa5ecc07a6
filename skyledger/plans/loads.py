"""Flight loads: how full each flight was, and the reports built on it.

The flight load table (one row per flight with capacity, tickets sold and load factor) is the shared
step of four reports. Tickets are counted per flight before the join to ``flights``, so the join
moves one row per flight instead of one per ticket; ``planes`` is a fixed-size dimension that
Spark broadcasts after checking its size.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import in_year
from skyledger.plans.sales import tickets_per_flight
from skyledger.session import work_path
from skyledger.tables import Tables, airline_job


def flight_load(t: Tables) -> DataFrame:
    """Every flight with capacity (NULL if its plane is NULL or unknown), tickets sold (0 if
    none) and load factor (NULL when capacity is NULL or 0; above 1 when overbooked)."""
    counts = tickets_per_flight(t.tickets)
    planes = t.planes.select("plane_id", "capacity")
    load = (
        t.flights.select("flight_id", "date", "route_id", "plane_id")
        .join(counts, "flight_id", "left")
        .join(planes, "plane_id", "left")
        .withColumn("tickets_sold", F.coalesce("tickets_sold", F.lit(0)).cast("bigint"))
    )
    factor = F.when(F.col("capacity") != 0, F.col("tickets_sold") / F.col("capacity"))
    return load.select(
        "flight_id", "date", "route_id", "plane_id", "capacity", "tickets_sold",
        factor.cast("double").alias("load_factor"),
    )


def write_flight_load(t: Tables, path: str) -> None:
    """Write the flight load table to ``path`` as Parquet partitioned by flight year, so reports
    for one year read one folder. Rows are range-partitioned by date first: each task writes a
    contiguous run of dates, so files stay few and no year is funnelled through one task."""
    (
        flight_load(t)
        .withColumn("flight_year", F.year("date"))
        .repartitionByRange("date", "flight_id")
        .sortWithinPartitions("date")
        .write.mode("overwrite")
        .partitionBy("flight_year")
        .parquet(path)
    )


@airline_job
def flight_load_factors(t: Tables, path: str | None = None) -> DataFrame:
    """Write the flight load table partitioned by flight year and return what was written."""
    target = path or work_path(t.spark, "flight_load")
    write_flight_load(t, target)
    return t.spark.read.parquet(target).select(
        "flight_id", "date", "route_id", "plane_id", "capacity", "tickets_sold", "load_factor"
    )


FLIGHT_LOAD_FACTORS_SQL = """
WITH counts AS (
  SELECT flight_id, COUNT(DISTINCT ticket_id) AS n FROM tickets
  WHERE flight_id IS NOT NULL GROUP BY flight_id
)
SELECT f.flight_id, f.date, f.route_id, f.plane_id, p.capacity,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS tickets_sold,
       CASE WHEN p.capacity <> 0 THEN CAST(COALESCE(c.n, 0) AS DOUBLE) / p.capacity END AS load_factor
FROM flights f LEFT JOIN counts c ON c.flight_id = f.flight_id
LEFT JOIN planes p ON p.plane_id = f.plane_id
"""


def _loaded_flights(t: Tables, year: int | None = None, load: DataFrame | None = None) -> DataFrame:
    """Flights whose plane is in ``planes`` with tickets sold (0 if none), optionally of one year.

    With ``load``, a flight load table written by :func:`write_flight_load`, the counts come from
    it: a year filter then prunes to that year's partition and no ticket is read."""
    if load is not None:
        rows = load.where(F.col("capacity").isNotNull() | F.col("plane_id").isNotNull())
        if year is not None:
            rows = rows.where((F.col("flight_year") == year) & in_year("date", year))
        known = t.planes.select("plane_id")
        return rows.join(known, "plane_id", "left_semi").select("flight_id", "date", "plane_id", "capacity", "tickets_sold")
    flights = t.flights.select("flight_id", "date", "plane_id")
    if year is not None:
        flights = flights.where(in_year("date", year))
    counts = tickets_per_flight(t.tickets)
    return (
        flights.join(t.planes.select("plane_id", "capacity"), "plane_id", "inner")
        .join(counts, "flight_id", "left")
        .withColumn("tickets_sold", F.coalesce("tickets_sold", F.lit(0)).cast("bigint"))
    )


@airline_job
def high_load_flight_count(t: Tables, ratio: str = "0.5", load: DataFrame | None = None) -> DataFrame:
    """Flights of all years that sold strictly more tickets than ``ratio`` x capacity."""
    flights = _loaded_flights(t, load=load)
    threshold = F.col("capacity") * F.lit(Decimal(ratio))
    qualifies = (F.col("tickets_sold") > 0) & (F.col("tickets_sold") > threshold)
    return flights.where(qualifies).agg(F.count("*").alias("flight_count"))


HIGH_LOAD_FLIGHT_COUNT_SQL = """
WITH counts AS (
  SELECT flight_id, COUNT(DISTINCT ticket_id) AS n FROM tickets
  WHERE flight_id IS NOT NULL GROUP BY flight_id
)
SELECT CAST(COUNT(*) AS BIGINT) AS flight_count
FROM counts c JOIN flights f ON f.flight_id = c.flight_id
JOIN planes p ON p.plane_id = f.plane_id
WHERE c.n > p.capacity * 0.5
"""


@airline_job
def low_load_flight_count(t: Tables, year: int = 2017, ratio: str = "0.25", load: DataFrame | None = None) -> DataFrame:
    """Flights of ``year`` that sold at least one ticket but fewer than ``ratio`` x capacity.
    Empty flights are not counted; :func:`low_load_flights` lists them too."""
    flights = _loaded_flights(t, year, load)
    threshold = F.col("capacity") * F.lit(Decimal(ratio))
    qualifies = (F.col("tickets_sold") > 0) & (F.col("tickets_sold") < threshold)
    return flights.where(qualifies).agg(F.count("*").alias("flight_count"))


LOW_LOAD_FLIGHT_COUNT_SQL = """
WITH counts AS (
  SELECT flight_id, COUNT(DISTINCT ticket_id) AS n FROM tickets
  WHERE flight_id IS NOT NULL GROUP BY flight_id
)
SELECT CAST(COUNT(*) AS BIGINT) AS flight_count
FROM counts c JOIN flights f ON f.flight_id = c.flight_id
JOIN planes p ON p.plane_id = f.plane_id
WHERE f.date >= DATE '2017-01-01' AND f.date < DATE '2018-01-01'
  AND c.n < p.capacity * 0.25
"""


@airline_job
def low_load_flights(t: Tables, year: int = 2017, ratio: str = "0.25", load: DataFrame | None = None) -> DataFrame:
    """Flights of ``year`` below ``ratio`` x capacity, empty flights included."""
    flights = _loaded_flights(t, year, load)
    required = F.col("capacity") * F.lit(Decimal(ratio))
    return flights.where(F.col("tickets_sold") < required).select(
        "flight_id",
        F.col("date").alias("departure_date"),
        F.col("tickets_sold").alias("num_tickets_sold"),
        F.col("capacity").alias("plane_capacity"),
        required.alias("min_required_tickets"),
    )


LOW_LOAD_FLIGHTS_SQL = """
WITH counts AS (
  SELECT flight_id, COUNT(DISTINCT ticket_id) AS n FROM tickets
  WHERE flight_id IS NOT NULL GROUP BY flight_id
)
SELECT f.flight_id, f.date AS departure_date,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS num_tickets_sold,
       p.capacity AS plane_capacity,
       CAST(p.capacity * 0.25 AS DECIMAL(13,2)) AS min_required_tickets
FROM flights f JOIN planes p ON p.plane_id = f.plane_id
LEFT JOIN counts c ON c.flight_id = f.flight_id
WHERE f.date >= DATE '2017-01-01' AND f.date < DATE '2018-01-01'
  AND COALESCE(c.n, 0) < p.capacity * 0.25
"""


@airline_job
def full_flights(t: Tables, load: DataFrame | None = None) -> DataFrame:
    """Flights of all years whose tickets sold exactly equal capacity; overbooked ones are not
    listed, and a capacity of 0 matches an empty flight."""
    flights = _loaded_flights(t, load=load)
    return flights.where(F.col("tickets_sold") == F.col("capacity")).select(
        "flight_id",
        F.col("capacity").alias("plane_capacity"),
        F.col("tickets_sold").alias("sold_tickets"),
    )


FULL_FLIGHTS_SQL = """
WITH counts AS (
  SELECT flight_id, COUNT(DISTINCT ticket_id) AS n FROM tickets
  WHERE flight_id IS NOT NULL GROUP BY flight_id
)
SELECT f.flight_id, p.capacity AS plane_capacity, CAST(COALESCE(c.n, 0) AS BIGINT) AS sold_tickets
FROM flights f JOIN planes p ON p.plane_id = f.plane_id
LEFT JOIN counts c ON c.flight_id = f.flight_id
WHERE COALESCE(c.n, 0) = p.capacity
"""


@airline_job
def overbooked_flights(t: Tables, load: DataFrame | None = None) -> DataFrame:
    """Flights that sold more tickets than their plane has seats, with the excess. The full-flights
    report leaves these out; they are the ones needing rebooking."""
    flights = _loaded_flights(t, load=load)
    return flights.where(F.col("tickets_sold") > F.col("capacity")).select(
        "flight_id", "date",
        F.col("capacity").alias("plane_capacity"),
        F.col("tickets_sold").alias("sold_tickets"),
        (F.col("tickets_sold") - F.col("capacity")).cast("bigint").alias("excess"),
    )


OVERBOOKED_FLIGHTS_SQL = """
WITH counts AS (
  SELECT flight_id, COUNT(DISTINCT ticket_id) AS n FROM tickets
  WHERE flight_id IS NOT NULL GROUP BY flight_id
)
SELECT f.flight_id, f.date, p.capacity AS plane_capacity, CAST(c.n AS BIGINT) AS sold_tickets,
       CAST(c.n - p.capacity AS BIGINT) AS excess
FROM flights f JOIN planes p ON p.plane_id = f.plane_id
JOIN counts c ON c.flight_id = f.flight_id
WHERE c.n > p.capacity
"""
