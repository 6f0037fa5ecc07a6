"""Analytic views: customers by age and home city, routes by weekday.

City views group cities by name, ignoring case and trailing spaces, so namesakes merge and are shown
by their smallest stored spelling. Distinct counts are taken after reducing tickets to distinct
(customer, flight) pairs, so the corporate account's many tickets on one flight count once before any
join; the joins to ``customers`` then carry pairs, not tickets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import in_years, norm_text, year_diff
from skyledger.functions.dates import AS_OF
from skyledger.operators import top_n, top_n_per_group
from skyledger.tables import Tables, airline_job

#: English day names for weekday_id 1-7 (Monday = 1).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

#: Age bands of the city views: (upper age bound inclusive, label); older and unknown ages fall in
#: the last label.
AGE_BANDS = [(25, "25>"), (40, "26 to 40"), (55, "41 to 55"), (70, "56 to 70")]
AGE_BAND_REST = "71<"
AGE_BANDS_LONG = [(25, "25 or younger"), (40, "26 to 40"), (55, "41 to 55"), (70, "56 to 70")]
AGE_BAND_LONG_REST = "71 or older"


def age_band(age: Column, bands=AGE_BANDS, rest: str = AGE_BAND_REST) -> Column:
    """The first band whose upper bound is at least ``age``; NULL ages fall in ``rest``."""
    expr = None
    for upper, label in bands:
        expr = F.when(age <= upper, label) if expr is None else expr.when(age <= upper, label)
    return expr.otherwise(rest)


def _ranked_cities(t: Tables) -> DataFrame:
    """The city dimension with each stored spelling's rank in name order (``_name_rank``). Large
    aggregations carry the integer rank instead of the name, so they stay hash aggregations; the
    smallest spelling of a group is the name of its smallest rank."""
    from pyspark.sql import Window

    return t.cities_states.select(
        "city_state_id", "name", F.dense_rank().over(Window.orderBy("name")).alias("_name_rank")
    )


def _names_by_rank(t: Tables) -> DataFrame:
    return _ranked_cities(t).select("_name_rank", "name").distinct()


def _customer_cities(t: Tables, as_of, bands, rest) -> DataFrame:
    """Customers with a known home city: customer_id, gender, age band, the city's name key and
    the rank of its spelling."""
    cities = _ranked_cities(t)
    return t.customers.select(
        "customer_id", "gender", "city_state_id",
        age_band(year_diff("birth_date", as_of), bands, rest).alias("age_group"),
    ).join(cities, "city_state_id").withColumn("_city_key", norm_text("name")).drop("name")


# ---------------------------------------------------------------- youngest customers


@airline_job
def youngest_customers(t: Tables, as_of=AS_OF, n: int = 100) -> DataFrame:
    """The ``n`` youngest customers with a known home city and their age on ``as_of``. Unknown
    birth dates come first, then age ascending, birth date descending, customer_id."""
    cities = t.cities_states.select("city_state_id", F.col("name").alias("city_name"))
    people = t.customers.select(
        "customer_id", "first_name", "last_name", "birth_date", "city_state_id",
        year_diff("birth_date", as_of).cast("int").alias("current_age"),
    ).join(cities, "city_state_id")
    order = [F.asc_nulls_first("current_age"), F.desc("birth_date"), F.asc("customer_id")]
    return top_n(people, n, order, position="position").select(
        F.col("position").cast("int"), "customer_id", "first_name", "last_name", "birth_date",
        "current_age", "city_name",
    )


YOUNGEST_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY current_age ASC NULLS FIRST, birth_date DESC NULLS LAST, customer_id) AS INT) AS position,
       customer_id, first_name, last_name, birth_date, current_age, city_name
FROM (
  SELECT c.customer_id, c.first_name, c.last_name, c.birth_date,
         CAST(2020 - year(c.birth_date) AS INT) AS current_age, s.name AS city_name
  FROM customers c JOIN cities_states s ON s.city_state_id = c.city_state_id
) ORDER BY current_age ASC NULLS FIRST, birth_date DESC NULLS LAST, customer_id LIMIT 100
"""


# ---------------------------------------------------------------- routes by weekday


@airline_job
def top_routes_by_weekday(t: Tables, years: tuple[int, int] = (2016, 2017), n: int = 3) -> DataFrame:
    """For each scheduled weekday (routes.weekday_id, Monday = 1), the ``n`` routes with the most
    tickets bought in ``years``. ``num_flights`` counts tickets, the name the airline's view uses."""
    per_flight = (
        t.tickets.where(in_years("purchase_date", *years) & F.col("flight_id").isNotNull())
        .groupBy("flight_id")
        .agg(F.count_distinct("ticket_id").alias("n"))
    )
    per_route = (
        per_flight.join(t.flights.select("flight_id", "route_id"), "flight_id")
        .groupBy("route_id")
        .agg(F.sum("n").alias("num_flights"))
    )
    origin = t.cities_states.select(
        F.col("city_state_id").alias("city_state_id_origin"), F.col("name").alias("origin_city_name")
    )
    dest = t.cities_states.select(
        F.col("city_state_id").alias("city_state_id_destination"),
        F.col("name").alias("destination_city_name"),
    )
    named = (
        t.routes.select("route_id", "city_state_id_origin", "city_state_id_destination", "weekday_id")
        .join(origin, "city_state_id_origin")
        .join(dest, "city_state_id_destination")
        .join(per_route, "route_id")
    )
    names = F.array(*[F.lit(d) for d in WEEKDAY_NAMES])
    best = top_n_per_group(named, ["weekday_id"], [F.desc("num_flights"), F.asc("route_id")], n)
    return best.select(
        "route_id", "origin_city_name", "destination_city_name", "weekday_id",
        F.try_element_at(names, F.col("weekday_id")).alias("weekday_name"),
        F.col("num_flights").cast("bigint"),
    )


TOP_ROUTES_BY_WEEKDAY_SQL = """
WITH tk AS (SELECT DISTINCT ticket_id, flight_id FROM tickets
            WHERE purchase_date >= DATE '2016-01-01' AND purchase_date < DATE '2018-01-01'),
per_route AS (
  SELECT r.route_id, o.name AS origin_city_name, d.name AS destination_city_name, r.weekday_id,
         CAST(COUNT(*) AS BIGINT) AS num_flights
  FROM tk JOIN flights f ON f.flight_id = tk.flight_id
  JOIN routes r ON r.route_id = f.route_id
  JOIN cities_states o ON o.city_state_id = r.city_state_id_origin
  JOIN cities_states d ON d.city_state_id = r.city_state_id_destination
  GROUP BY 1, 2, 3, 4
)
SELECT route_id, origin_city_name, destination_city_name, weekday_id,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][weekday_id] AS weekday_name,
       num_flights
FROM (SELECT *, row_number() OVER (PARTITION BY weekday_id ORDER BY num_flights DESC, route_id) AS rn FROM per_route)
WHERE rn <= 3
"""


# ---------------------------------------------------------------- cities by buyer gender


@airline_job
def flights_by_city_gender(
    t: Tables,
    years: tuple[int, int] = (2016, 2017),
    n: int = 20,
    genders: tuple[str, str] = ("M", "F"),
    offset: int = 0,
) -> DataFrame:
    """The ``n`` customer home cities with most distinct flights bought in ``years``, with the
    same count for male and female buyers. Cities whose tickets all lie in other years stay, with
    zeros. The airline's own view tests for 'Male' and 'Female', which never match its one-letter
    gender codes; pass ``genders=("Male", "Female")`` to reproduce its zeros."""
    male, female = (g.lower() for g in genders)
    pairs = (
        t.tickets.where(F.col("customer_id").isNotNull())
        .select("customer_id", "flight_id", in_years("purchase_date", *years).alias("_in"))
        .groupBy("customer_id", "flight_id")
        .agg(F.max(F.coalesce("_in", F.lit(False))).alias("_in"))
    )
    people = _customer_cities(t, AS_OF, AGE_BANDS, AGE_BAND_REST).select(
        "customer_id", "_name_rank", "_city_key", norm_text("gender").alias("_g")
    )
    joined = pairs.join(people, "customer_id")
    counted = F.col("_in") & F.col("flight_id").isNotNull()
    per_flight = joined.groupBy("_city_key", "flight_id").agg(
        F.min("_name_rank").alias("_name_rank"),
        F.max(counted).alias("_any"),
        F.max(counted & (F.col("_g") == male)).alias("_m"),
        F.max(counted & (F.col("_g") == female)).alias("_f"),
    )
    per_city = per_flight.groupBy("_city_key").agg(
        F.min("_name_rank").alias("_name_rank"),
        F.count_if(F.coalesce("_any", F.lit(False))).alias("total_flights"),
        F.count_if(F.coalesce("_m", F.lit(False))).alias("male_flights"),
        F.count_if(F.coalesce("_f", F.lit(False))).alias("female_flights"),
    )
    best = top_n(per_city, n, [F.desc("total_flights"), F.asc("_city_key")], offset=offset)
    named = best.join(_names_by_rank(t), "_name_rank").select(
        F.col("name").alias("city_name"), "total_flights", "male_flights", "female_flights", "_city_key"
    )
    return named.orderBy(F.desc("total_flights"), F.asc("_city_key")).drop("_city_key")


FLIGHTS_BY_CITY_GENDER_SQL = """
WITH tk AS (SELECT DISTINCT ticket_id, customer_id, flight_id, purchase_date FROM tickets),
j AS (
  SELECT lower(rtrim(s.name)) AS k, s.name, tk.flight_id,
         COALESCE(tk.purchase_date >= DATE '2016-01-01' AND tk.purchase_date < DATE '2018-01-01', false) AS inr,
         lower(rtrim(c.gender)) AS g
  FROM tk JOIN customers c ON c.customer_id = tk.customer_id
  JOIN cities_states s ON s.city_state_id = c.city_state_id
)
SELECT MIN(name) AS city_name,
       CAST(COUNT(DISTINCT CASE WHEN inr THEN flight_id END) AS BIGINT) AS total_flights,
       CAST(COUNT(DISTINCT CASE WHEN inr AND g = 'm' THEN flight_id END) AS BIGINT) AS male_flights,
       CAST(COUNT(DISTINCT CASE WHEN inr AND g = 'f' THEN flight_id END) AS BIGINT) AS female_flights
FROM j GROUP BY k ORDER BY total_flights DESC, k LIMIT 20
"""


# ---------------------------------------------------------------- cities by age band


def _flown_pairs(t: Tables, years: tuple[int, int]) -> DataFrame:
    """Distinct (customer_id, flight_id, flight_year) of tickets on flights dated in ``years``."""
    flights = t.flights.where(in_years("date", *years)).select(
        "flight_id", F.year("date").alias("flight_year")
    )
    return (
        t.tickets.where(F.col("customer_id").isNotNull())
        .select("customer_id", "flight_id")
        .join(flights, "flight_id")
        .distinct()
    )


@airline_job
def top_cities_by_age_band(
    t: Tables, as_of=AS_OF, years: tuple[int, int] = (2016, 2017), n: int = 3
) -> DataFrame:
    """For each customer age band, home cities ranked by distinct customers and then distinct
    flights flown in ``years``; cities sharing both counts share a rank (ties kept, gaps after)."""
    people = _customer_cities(t, as_of, AGE_BANDS, AGE_BAND_REST).select(
        "customer_id", "age_group", "_name_rank", "_city_key"
    )
    joined = _flown_pairs(t, years).join(people, "customer_id")
    per_city = joined.groupBy("age_group", "_city_key").agg(
        F.min("_name_rank").alias("_name_rank"),
        F.count_distinct("customer_id").alias("number_of_customers"),
        F.count_distinct("flight_id").alias("number_of_flights"),
    )
    ranked = top_n_per_group(
        per_city, ["age_group"], [F.desc("number_of_customers"), F.desc("number_of_flights")], n, ties=True
    )
    return ranked.join(_names_by_rank(t), "_name_rank").select(
        F.col("name").alias("city_name"), "number_of_customers", "number_of_flights", "age_group"
    )


_AGE_JOIN_SQL = """
WITH tk AS (SELECT DISTINCT ticket_id, customer_id, flight_id FROM tickets),
j AS (
  SELECT lower(rtrim(s.name)) AS k, s.name, tk.ticket_id, tk.customer_id, tk.flight_id, year(f.date) AS fy,
         CASE WHEN 2020 - year(c.birth_date) <= 25 THEN '{b1}'
              WHEN 2020 - year(c.birth_date) <= 40 THEN '26 to 40'
              WHEN 2020 - year(c.birth_date) <= 55 THEN '41 to 55'
              WHEN 2020 - year(c.birth_date) <= 70 THEN '56 to 70'
              ELSE '{b5}' END AS age_group
  FROM tk JOIN flights f ON f.flight_id = tk.flight_id
  JOIN customers c ON c.customer_id = tk.customer_id
  JOIN cities_states s ON s.city_state_id = c.city_state_id
  WHERE f.date >= DATE '2016-01-01' AND f.date < DATE '2018-01-01'
)
"""

TOP_CITIES_BY_AGE_BAND_SQL = _AGE_JOIN_SQL.format(b1="25>", b5="71<") + """
SELECT city_name, number_of_customers, number_of_flights, age_group FROM (
  SELECT MIN(name) AS city_name, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS number_of_customers,
         CAST(COUNT(DISTINCT flight_id) AS BIGINT) AS number_of_flights, age_group,
         rank() OVER (PARTITION BY age_group ORDER BY COUNT(DISTINCT customer_id) DESC,
                      COUNT(DISTINCT flight_id) DESC) AS rk
  FROM j GROUP BY age_group, k
) WHERE rk <= 3
"""


@airline_job
def city_age_by_year(
    t: Tables, as_of=AS_OF, years: tuple[int, int] = (2016, 2017), n: int = 3
) -> DataFrame:
    """Per age band, the ``n`` home cities with most distinct customers flying in ``years``, with
    each year's ticket count. Ordered by customers, then each year's count, then city name."""
    first, last = years
    flights = t.flights.where(in_years("date", first, last)).select(
        "flight_id", F.year("date").alias("flight_year")
    )
    per_customer_year = (
        t.tickets.where(F.col("customer_id").isNotNull())
        .select("ticket_id", "customer_id", "flight_id")
        .join(flights, "flight_id")
        .groupBy("customer_id", "flight_year")
        .agg(F.count_distinct("ticket_id").alias("n"))
    )
    people = _customer_cities(t, as_of, AGE_BANDS_LONG, AGE_BAND_LONG_REST).select(
        "customer_id", "age_group", "_name_rank", "_city_key"
    )
    joined = per_customer_year.join(people, "customer_id")
    per_city = joined.groupBy("age_group", "_city_key").agg(
        F.min("_name_rank").alias("_name_rank"),
        F.sum(F.when(F.col("flight_year") == first, F.col("n")).otherwise(0)).alias(f"num_flights_{first}"),
        F.sum(F.when(F.col("flight_year") == last, F.col("n")).otherwise(0)).alias(f"num_flights_{last}"),
        F.count_distinct("customer_id").alias("num_customers"),
    )
    per_city = per_city.join(_names_by_rank(t), "_name_rank").withColumnRenamed("name", "city_name")
    order = [
        F.desc("num_customers"), F.desc(f"num_flights_{first}"), F.desc(f"num_flights_{last}"),
        F.asc("city_name"),
    ]
    best = top_n_per_group(per_city, ["age_group"], order, n)
    return best.select(
        "city_name",
        F.col(f"num_flights_{first}").cast("bigint"),
        F.col(f"num_flights_{last}").cast("bigint"),
        "num_customers",
        "age_group",
    )


CITY_AGE_BY_YEAR_SQL = _AGE_JOIN_SQL.format(b1="25 or younger", b5="71 or older") + """
SELECT city_name, num_flights_2016, num_flights_2017, num_customers, age_group FROM (
  SELECT *, row_number() OVER (PARTITION BY age_group ORDER BY num_customers DESC, num_flights_2016 DESC,
                               num_flights_2017 DESC, city_name) AS rn
  FROM (
    SELECT MIN(name) AS city_name,
           CAST(COUNT(DISTINCT CASE WHEN fy = 2016 THEN ticket_id END) AS BIGINT) AS num_flights_2016,
           CAST(COUNT(DISTINCT CASE WHEN fy = 2017 THEN ticket_id END) AS BIGINT) AS num_flights_2017,
           CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS num_customers, age_group
    FROM j GROUP BY age_group, k
  )
) WHERE rn <= 3
"""


@airline_job
def flights_by_city_gender_page(t: Tables, page: int = 2, size: int = 20) -> DataFrame:
    """One page (1-based) of the cities-by-gender ranking, ``size`` cities per page."""
    return flights_by_city_gender(t, n=size, offset=(page - 1) * size)


FLIGHTS_BY_CITY_GENDER_PAGE_SQL = FLIGHTS_BY_CITY_GENDER_SQL.replace("LIMIT 20", "LIMIT 20 OFFSET 20")


def register_views(t: Tables, as_of=AS_OF) -> list[str]:
    """Publish the analytic views as temporary views of the session, by name, for SQL users."""
    views = {
        "youngest_customers": youngest_customers(t, as_of=as_of),
        "top_routes_by_weekday": top_routes_by_weekday(t),
        "flights_by_city_gender": flights_by_city_gender(t),
        "top_cities_by_age_band": top_cities_by_age_band(t, as_of=as_of),
        "city_age_by_year": city_age_by_year(t, as_of=as_of),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


@airline_job
def published_views(t: Tables) -> DataFrame:
    """Publish the analytic views and read one back through the catalog, as a SQL user would."""
    register_views(t)
    return t.spark.sql("SELECT * FROM youngest_customers")
