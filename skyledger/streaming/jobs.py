"""Stream jobs over the change feed, the tickets table and the flight landing feed.

Each job is a function ``(spark, root, workdir, files_per_batch)`` that drains the available input
(``trigger(availableNow=True)``) into sinks under ``workdir`` and returns the sink's current
content; run it again with the same ``workdir`` to continue from its checkpoint. Every job's final
result is independent of how the input is cut into micro-batches and of restarts.

* ``ticket_audit_stream``: audit rows of every change_id once, however late a copy or an old change
  lands (state in RocksDB); append-mode Parquet file sink (exactly-once through its commit log).
* ``daily_sales_stream``: per-ticket de-duplication (state kept in RocksDB) feeding a running
  aggregate per purchase date; update-mode sink keyed by purchase date, written per batch id.
* ``change_rate_by_hour_stream`` and ``feed_delivery_dedup_stream``: whether a record counts depends on
  records that may land after it. The stream lands records exactly once, and the result is worked out
  from all that have landed.
* ``flight_guarded_ingest_stream``: decides each delivery again when lines of it land, from all its lines
  so far; the latest decision holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions import in_years
from skyledger.functions.times import LAST_TIME_OF_DAY
from skyledger.plans.audit import AUDIT_CELLS_SQL, audit_entries
from skyledger.schema import FLIGHT_COLUMNS, FLIGHT_FEED, TICKET_CHANGES, TICKETS
from skyledger.sources.feed import SOURCE_COLUMNS, feed_flights
from skyledger.session import work_path
from skyledger.streaming.common import BatchLog, run_available, stream_table

AUDIT_STREAM_COLUMNS = [
    "change_id", "aud_station", "aud_operation", "aud_date", "aud_time", "aud_username", "aud_table",
    "aud_identifier_id", "aud_column", "aud_before", "aud_after",
]


def _workdir(spark: SparkSession, workdir: str | None, name: str) -> str:
    return (workdir or work_path(spark, name)).rstrip("/")


# ---------------------------------------------------------------- audit trail


def ticket_audit_stream(
    spark: SparkSession, root: str, workdir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The ticket audit trail as an append-only stream. Replayed change_ids are dropped; their state
    never expires, so a change counts however old it is when it lands."""
    work = _workdir(spark, workdir, "audit_stream")
    changes = stream_table(spark, root, "ticket_changes", TICKET_CHANGES, files_per_batch)
    unique = changes.dropDuplicates(["change_id"])
    entries = audit_entries(unique, TICKETS, "tickets").select(*AUDIT_STREAM_COLUMNS)
    writer = entries.writeStream.format("parquet").outputMode("append").option("path", f"{work}/audit")
    run_available(writer, f"{work}/checkpoint")
    return spark.read.schema(entries.schema).parquet(f"{work}/audit")


# ---------------------------------------------------------------- daily sales


def daily_sales_stream(
    spark: SparkSession, root: str, workdir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Running totals of tickets and revenue per purchase date over the tickets stream; each
    ticket_id counts once however many copies arrive and in whichever batch."""
    work = _workdir(spark, workdir, "sales_stream")
    tickets = stream_table(spark, root, "tickets", TICKETS, files_per_batch)
    totals = (
        tickets.where(F.col("purchase_date").isNotNull())
        .select("ticket_id", "purchase_date", "final_price")
        .dropDuplicates(["ticket_id"])
        .groupBy("purchase_date")
        .agg(F.count("*").alias("tickets"), F.sum("final_price").alias("revenue"))
    )
    log = BatchLog(f"{work}/updates")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)

    run_available(totals.writeStream.outputMode("update").foreachBatch(upsert), f"{work}/checkpoint")
    return current_daily_sales(spark, log)


def current_daily_sales(spark: SparkSession, log: BatchLog) -> DataFrame:
    """The latest total per purchase date from the update log."""
    updates = log.read(spark)
    if updates is None:
        return spark.createDataFrame([], "purchase_date date, tickets bigint, revenue decimal(20,2)")
    latest = updates.groupBy("purchase_date").agg(
        F.max_by(F.struct("tickets", "revenue"), "batch_id").alias("_v")
    )
    return latest.select("purchase_date", F.col("_v.tickets").alias("tickets"), F.col("_v.revenue").cast("decimal(20,2)").alias("revenue"))


# ---------------------------------------------------------------- hourly change rate


def _prefix_max(df: DataFrame, order: str, value: str, block: int = 100_000) -> DataFrame:
    """Adds ``_prior_max``: the max of ``value`` over rows with a smaller ``order``. Blocks of the
    order range are scanned in parallel; each block starts from the max of all earlier blocks, taken
    from the small table of per-block maxima."""
    blocked = df.withColumn("_block", F.floor(F.col(order) / block))
    maxima = blocked.groupBy("_block").agg(F.max(value).alias("_bmax"))
    carried = maxima.withColumn(
        "_carry", F.max("_bmax").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_block", "_carry")
    within = F.max(value).over(
        Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocked.join(carried, "_block")
        .withColumn("_prior_max", F.greatest(within, F.col("_carry")))
        .drop("_block", "_carry")
    )


def _landed(rows: DataFrame, work: str) -> DataFrame:
    """All rows that the stream has delivered so far, each once, from an append-only file sink."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", f"{work}/landed")
    run_available(writer, f"{work}/checkpoint")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{work}/landed")


def change_rate_by_hour_stream(
    spark: SparkSession, root: str, workdir: str | None = None, files_per_batch: int | None = None,
    lateness: dt.timedelta = dt.timedelta(hours=6),
) -> DataFrame:
    """Ticket changes per hour and operation. A record is late, and dropped, when its changed_at is
    more than ``lateness`` before the newest changed_at of all records with a smaller change_id;
    replayed change_ids count once. The order of landing plays no part: a record that lands behind
    records with larger ids counts, and may make some of them late."""
    work = _workdir(spark, workdir, "change_rate_stream")
    changes = stream_table(spark, root, "ticket_changes", TICKET_CHANGES, files_per_batch).select(
        "change_id", "operation", "changed_at"
    )
    scanned = _prefix_max(_landed(changes, work).dropDuplicates(["change_id"]), "change_id", "changed_at")
    delay = F.expr(f"INTERVAL {int(lateness.total_seconds())} SECONDS")
    kept = scanned.where(F.col("_prior_max").isNull() | (F.col("changed_at") >= F.col("_prior_max") - delay))
    return kept.groupBy(
        F.date_trunc("hour", "changed_at").cast("timestamp_ntz").alias("window_start"), "operation"
    ).agg(F.count("*").alias("changes"))


CHANGE_RATE_BY_HOUR_SQL = """
WITH c AS (SELECT DISTINCT change_id, operation, changed_at FROM ticket_changes),
p AS (SELECT *, max(changed_at) OVER (ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM c)
SELECT CAST(date_trunc('hour', changed_at) AS TIMESTAMP) AS window_start, operation, CAST(COUNT(*) AS BIGINT) AS changes
FROM p WHERE prior IS NULL OR changed_at >= prior - INTERVAL 6 HOUR
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- landing feed


def feed_delivery_dedup_stream(
    spark: SparkSession, root: str, workdir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Each file's lines from its first delivery, once. A file name's first delivery is its
    earliest received_at, also when it lands after a later one or is split over batches; other
    deliveries and exact copies of lines add nothing."""
    work = _workdir(spark, workdir, "feed_dedup_stream")
    feed = stream_table(spark, root, "flight_feed", FLIGHT_FEED, files_per_batch)
    landed = _landed(feed.select("file_name", "line_no", "line", "received_at"), work)
    first = landed.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    lines = landed.join(first, ["file_name", "received_at"], "left_semi").dropDuplicates(["file_name", "line_no"])
    return lines.select("file_name", "line_no", "line", "received_at")


FEED_DELIVERY_DEDUP_SQL = """
WITH f AS (SELECT file_name, MIN(received_at) AS first_at FROM flight_feed GROUP BY file_name)
SELECT DISTINCT x.file_name, x.line_no, x.line, x.received_at
FROM flight_feed x JOIN f ON f.file_name = x.file_name AND f.first_at = x.received_at
"""


def _in_day(column: str):
    return F.col(column).between(0, LAST_TIME_OF_DAY)


def delivery_decisions(lines: DataFrame, routes: DataFrame, planes: DataFrame,
                      years: tuple[int, int] = (2016, 2019)) -> tuple[DataFrame, DataFrame]:
    """Parse complete deliveries and check each flight row: bad when its date text is present
    but unparseable, its date lies outside ``years``, a time lies outside 00:00:00..23:59:00, or
    its route or plane is unknown. Returns (rows with a ``bad`` flag, one decision per delivery)."""
    rows = feed_flights(lines)
    known_routes = routes.select("route_id", F.lit(True).alias("_route_ok"))
    known_planes = planes.select("plane_id", F.lit(True).alias("_plane_ok"))
    checked = rows.join(known_routes, "route_id", "left").join(known_planes, "plane_id", "left")
    bad = (
        (F.col("_date_text").isNotNull() & F.col("date").isNull())
        | (F.col("date").isNotNull() & ~in_years("date", *years))
        | (F.col("start_time_actual").isNotNull() & ~_in_day("start_time_actual"))
        | (F.col("end_time_actual").isNotNull() & ~_in_day("end_time_actual"))
        | (F.col("route_id").isNotNull() & F.col("_route_ok").isNull())
        | (F.col("plane_id").isNotNull() & F.col("_plane_ok").isNull())
    )
    checked = checked.withColumn("bad", bad).select(*FLIGHT_COLUMNS, *SOURCE_COLUMNS, "bad")
    deliveries = lines.select("file_name", "received_at").distinct()
    counts = checked.groupBy("file_name", "received_at").agg(
        F.count("*").alias("flight_rows"), F.count_if("bad").alias("bad_rows")
    )
    decisions = deliveries.join(counts, ["file_name", "received_at"], "left").select(
        "file_name", "received_at",
        F.coalesce("flight_rows", F.lit(0)).alias("flight_rows"),
        F.coalesce("bad_rows", F.lit(0)).alias("bad_rows"),
    ).withColumn("accepted", F.col("bad_rows") == 0)
    return checked, decisions


def flight_guarded_ingest_stream(
    spark: SparkSession, root: str, workdir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream flight files as they land and decide each delivery (file_name, received_at) whole:
    its flights go to the flights sink when every row passes the guards, else all its lines go to
    quarantine.

    A delivery has no end mark, so each batch decides the deliveries it brings lines of from all their
    lines so far, which lie in a folder for each day of receipt. It writes flights and quarantined lines first and the decisions last, all under its
    batch id. A delivery's latest decision names the batch whose rows hold; :func:`ingested` reads
    them. A batch that is cut short leaves no decision, and its rerun replaces what it wrote. So the
    result does not depend on how deliveries are split, on their order, or on restarts."""
    work = _workdir(spark, workdir, "guarded_ingest_stream")
    feed = stream_table(spark, root, "flight_feed", FLIGHT_FEED, files_per_batch)
    landed, decided = BatchLog(f"{work}/landed", by="received_on"), BatchLog(f"{work}/decisions")
    flights, quarantine = BatchLog(f"{work}/flights"), BatchLog(f"{work}/quarantine")
    routes = spark.read.parquet(f"{root.rstrip('/')}/routes.parquet")
    planes = spark.read.parquet(f"{root.rstrip('/')}/planes.parquet")
    delivery = ["file_name", "received_at"]

    def process(batch: DataFrame, batch_id: int) -> None:
        dated = batch.where("received_at is not null").withColumn("received_on", F.to_date("received_at"))
        # Small days share a task and large ones are split.
        landed.write(dated.hint("rebalance", "received_on"), batch_id)
        days = [row["received_on"] for row in dated.select("received_on").distinct().collect()]
        if not days:
            return
        # Only the days of this batch's deliveries are read, however much has landed on others.
        known = landed.parts(spark, days, dated.withColumn("batch_id", F.lit(batch_id).cast("long")).schema)
        lines = known.where(F.col("batch_id") <= batch_id).drop("batch_id", "received_on").join(
            batch.select(*delivery).distinct(), delivery, "left_semi"
        ).dropDuplicates([*delivery, "line_no"])
        checked, decisions = delivery_decisions(lines, routes, planes)
        accepted = decisions.where("accepted").select(*delivery)
        flights.write(checked.join(accepted, delivery, "left_semi").select(*FLIGHT_COLUMNS, *SOURCE_COLUMNS), batch_id)
        quarantine.write(lines.join(accepted, delivery, "left_anti"), batch_id)
        decided.write(decisions, batch_id)

    run_available(feed.writeStream.foreachBatch(process), f"{work}/checkpoint")
    return ingested(spark, work, "decisions", "file_name string, received_at timestamp_ntz, accepted boolean, flight_rows bigint, bad_rows bigint")


def ingested(spark: SparkSession, workdir: str, sink: str, schema: str) -> DataFrame:
    """The rows of a guarded-ingest sink (``decisions``, ``flights`` or ``quarantine``) that hold: those
    of each delivery's latest decision. ``schema`` names the columns to return."""
    decisions = BatchLog(f"{workdir.rstrip('/')}/decisions").read(spark)
    rows = BatchLog(f"{workdir.rstrip('/')}/{sink}").read(spark)
    empty = spark.createDataFrame([], schema)
    if decisions is None or rows is None:
        return empty
    latest = decisions.groupBy("file_name", "received_at").agg(F.max("batch_id").alias("batch_id"))
    held = rows.join(latest, ["file_name", "received_at", "batch_id"], "left_semi")
    return held.select(*[F.col(f.name).cast(f.dataType) for f in empty.schema])


TICKET_AUDIT_STREAM_SQL = AUDIT_CELLS_SQL + """
SELECT change_id, station AS aud_station, operation AS aud_operation, CAST(changed_at AS DATE) AS aud_date,
       CAST(hour(changed_at) * 3600 + minute(changed_at) * 60 + second(changed_at) AS INT) AS aud_time,
       username AS aud_username, 'tickets' AS aud_table, ident AS aud_identifier_id, col AS aud_column,
       b AS aud_before, a AS aud_after
FROM kept
"""

DAILY_SALES_STREAM_SQL = """
SELECT purchase_date, CAST(COUNT(*) AS BIGINT) AS tickets, CAST(SUM(final_price) AS DECIMAL(20,2)) AS revenue
FROM (SELECT DISTINCT ticket_id, purchase_date, final_price FROM tickets WHERE purchase_date IS NOT NULL)
GROUP BY purchase_date
"""
