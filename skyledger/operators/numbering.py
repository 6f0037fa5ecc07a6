"""Numbering rows in a global order, whatever the keys.

Spark samples the keys and cuts them into ranges of equal size, so a dense run of keys or a text key is spread as
evenly as any other, and no window ever holds all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import work_path


def number_rows(rows: DataFrame, order: list[Column], group: str | None = None) -> DataFrame:
    """``rows`` with ``place``, each row's number from 0 in ``order``, and ``places``, how many there are; within
    its ``group`` (a column without nulls) if one is given. The rows are written once, in order, so that their
    numbers stay what they are if a task runs again."""
    if group is None:
        return number_rows(rows.withColumn("_all", F.lit(0)), order, "_all").drop("_all")
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    # These ids count a partition's rows in their order, and hold the partition in the upper bits.
    ordered = ordered.withColumn("_row", F.monotonically_increasing_id())
    path = work_path(spark, "ordered")
    ordered.write.parquet(path)
    ordered = spark.read.schema(ordered.schema).parquet(path).withColumn("_part", F.shiftright("_row", 33))
    runs = ordered.groupBy(group, "_part").agg(F.min("_row").alias("_from"), F.count("*").alias("_n"))
    whole = Window.partitionBy(group)
    before = F.sum("_n").over(whole.orderBy("_part")) - F.col("_n")
    runs = runs.select(group, "_part", (before - F.col("_from")).alias("_shift"), F.sum("_n").over(whole).alias("places"))
    return ordered.join(runs, [group, "_part"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")
