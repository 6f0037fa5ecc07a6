"""Monthly demand forecasts of routes.

A route's own history is short and noisy, so its forecast borrows strength from the other routes between the
same cities: the route's monthly mean is drawn towards theirs, the more the noisier the group's months are and the
less its routes differ (an empirical Bayes estimate). The season comes from the whole network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import in_years
from skyledger.plans.sales import tickets_per_flight
from skyledger.tables import Tables, airline_job


@airline_job
def route_demand_forecast(t: Tables, years: tuple[int, int] = (2016, 2018), year: int = 2019) -> DataFrame:
    """Expected tickets of each route in ``routes`` for every month of ``year``, learned from the flights dated
    within ``years`` and their distinct tickets. A route never flown gets its city pair's share."""
    months = 12 * (years[1] - years[0] + 1)
    flown = t.flights.where(in_years("date", *years)).select("flight_id", "route_id", F.month("date").alias("month"), F.year("date").alias("y"))
    monthly = flown.join(tickets_per_flight(t.tickets), "flight_id").groupBy("route_id", "y", "month").agg(F.sum("tickets_sold").alias("n"))

    # Months without tickets have no row; dividing by all months counts them as zeros.
    own = monthly.groupBy("route_id").agg((F.sum("n") / months).alias("mean"), (F.sum(F.col("n") * F.col("n")) / months).alias("square"))
    pair = ["city_state_id_origin", "city_state_id_destination"]
    cities = [F.coalesce(c, F.lit(-1)).alias(c) for c in pair]
    routes = t.routes.select("route_id", *cities).join(own, "route_id", "left").fillna(0.0, ["mean", "square"])
    routes = routes.withColumn("noise", F.greatest(F.col("square") - F.col("mean") * F.col("mean"), F.lit(0.0)) / months)
    # One weight for a whole group moves its routes towards each other and leaves their sum as it is.
    groups = routes.groupBy(*pair).agg(F.avg("mean").alias("typical"), F.var_pop("mean").alias("variance"), F.avg("noise").alias("noise"))
    trust = F.when(F.col("variance") > 0, F.greatest(1 - F.col("noise") / F.col("variance"), F.lit(0.0))).otherwise(0.0)
    level = trust * F.col("mean") + (1 - trust) * F.col("typical")

    season = monthly.groupBy("month").agg(F.sum("n").alias("n"))
    calendar = F.map_from_entries(F.collect_list(F.struct("month", "n")))
    # One row: the network's tickets by month of the year.
    network = season.agg(calendar.alias("by_month"), F.sum("n").alias("all"))
    month = F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    share = network.select(month, "by_month", "all").select("month", (F.coalesce(F.col("by_month")[F.col("month")], F.lit(0)) * 12 / F.col("all")).alias("season"))
    forecast = routes.drop("noise").join(groups, pair).select("route_id", level.alias("level"), month)
    return forecast.join(share, "month").select(
        "route_id", F.lit(year).alias("year"), "month", (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("tickets_forecast")
    )
