"""What planes did between one maintenance and the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.tables import Tables, airline_job


@airline_job
def plane_maintenance_intervals(t: Tables) -> DataFrame:
    """Flights and flying seconds of each plane between its maintenance dates: one row per plane and interval
    ``[interval_start, interval_end)``, the first and last of which are open.

    Flights are summed per plane and day first. The few maintenance dates of a plane then join its days in one
    sorted pass, in which each day takes the last date before it; no day meets every interval."""
    planes = t.planes.select("plane_id").where("plane_id is not null")
    cuts = t.planes_maintenances.select("plane_id", "date").where("date is not null").distinct().join(planes, "plane_id", "left_semi")
    following = F.lead("date").over(Window.partitionBy("plane_id").orderBy("date"))
    dated = cuts.select("plane_id", F.col("date").alias("interval_start"), following.alias("interval_end"))
    first = cuts.groupBy("plane_id").agg(F.min("date").alias("interval_end"))
    opening = planes.join(first, "plane_id", "left").select("plane_id", F.lit(None).cast("date").alias("interval_start"), "interval_end")

    seconds = F.col("end_time_actual") - F.col("start_time_actual")
    seconds = seconds + F.when(seconds < 0, 86400).otherwise(0)
    days = t.flights.where("date is not null and plane_id is not null").groupBy("plane_id", "date").agg(
        F.count("*").alias("flights"), F.sum(seconds.cast("long")).alias("seconds")
    )
    marks = cuts.select("plane_id", "date", F.lit(None).cast("long").alias("flights"), F.lit(None).cast("long").alias("seconds"), F.col("date").alias("cut"))
    line = days.withColumn("cut", F.lit(None).cast("date")).unionByName(marks)
    # Rows of one date share a frame, so a maintenance counts for the flights of its own day.
    latest = F.max("cut").over(Window.partitionBy("plane_id").orderBy("date"))
    flown = line.withColumn("interval_start", latest).where("flights is not null").groupBy("plane_id", "interval_start").agg(
        F.sum("flights").alias("flights"), F.sum("seconds").alias("flight_seconds")
    )
    intervals = opening.unionByName(dated)
    same = (intervals["plane_id"] == flown["plane_id"]) & intervals["interval_start"].eqNullSafe(flown["interval_start"])
    return intervals.join(flown, same, "left").select(
        intervals["plane_id"], intervals["interval_start"], "interval_end",
        F.coalesce("flights", F.lit(0)).alias("flights"), F.coalesce("flight_seconds", F.lit(0)).alias("flight_seconds"),
    )


PLANE_MAINTENANCE_INTERVALS_SQL = """
WITH cuts AS (SELECT DISTINCT plane_id, date FROM planes_maintenances WHERE date IS NOT NULL),
i AS (SELECT plane_id, date AS a, lead(date) OVER (PARTITION BY plane_id ORDER BY date) AS b FROM cuts WHERE plane_id IN (SELECT plane_id FROM planes)
      UNION ALL SELECT plane_id, NULL, (SELECT min(date) FROM cuts c WHERE c.plane_id = p.plane_id) FROM planes p)
SELECT i.plane_id, i.a AS interval_start, i.b AS interval_end, count(f.flight_id) AS flights,
       CAST(coalesce(sum(end_time_actual - start_time_actual + CASE WHEN end_time_actual < start_time_actual THEN 86400 ELSE 0 END), 0) AS BIGINT) AS flight_seconds
FROM i LEFT JOIN flights f ON f.plane_id = i.plane_id AND (i.a IS NULL OR f.date >= i.a) AND (i.b IS NULL OR f.date < i.b) AND f.date IS NOT NULL
GROUP BY 1, 2, 3
"""
