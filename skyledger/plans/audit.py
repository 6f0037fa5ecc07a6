"""Column-level audit trail of table changes.

A change record carries the operation, when, where and by whom, and the row images before and after
it (NULL for the missing side). The audit trail has one row per audited column:

* INSERT: every column, ``aud_before`` NULL;
* DELETE: every column, ``aud_after`` NULL;
* UPDATE: every column whose old and new text are both non-NULL and differ. A change to or from
  NULL is not logged, and an update that rewrites the row's key logs nothing, because the images
  are paired by key. ``null_safe=True`` logs NULL transitions too and logs a key rewrite as a
  DELETE of the old key plus an INSERT of the new one.

Values become text: integers plain, dates ``yyyy-MM-dd``, decimals with their scale. Rows are
numbered ``aud_id`` 1, 2, ... in change order and column order without a global window (see
:func:`skyledger.operators.changes.with_ids`). The trail is appended to a table partitioned by
``aud_date``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions import to_text
from skyledger.operators.changes import with_ids
from skyledger.schema import AUDIT, TICKETS
from skyledger.session import work_path
from skyledger.sources.files import append_table
from skyledger.tables import Tables, airline_job

AUDIT_COLUMNS = AUDIT.fieldNames()


def unique_changes(changes: DataFrame) -> DataFrame:
    """Each change once: replayed records repeat a change_id with identical content."""
    return changes.dropDuplicates(["change_id"])


def logged_changes(
    changes: DataFrame,
    row_schema: T.StructType,
    table: str,
    key: str | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Change records with ``before``/``after`` images of ``row_schema`` as audit columns, one row per change
    that logs anything, with the columns it logs in the array ``logged``. The first column of the schema is the
    key unless ``key`` is given."""
    key = key or row_schema.fieldNames()[0]
    cells = F.array(*[
        F.struct(
            F.lit(pos).alias("pos"),
            F.lit(field.name).alias("aud_column"),
            to_text(F.col("before")[field.name], field.dataType).alias("aud_before"),
            to_text(F.col("after")[field.name], field.dataType).alias("aud_after"),
        )
        for pos, field in enumerate(row_schema.fields)
    ])
    same_key = F.col("before")[key].eqNullSafe(F.col("after")[key])
    op = F.col("operation")
    if null_safe:
        # A key rewrite is logged as a DELETE of the old image and an INSERT of the new one.
        split = F.when(
            (op == "UPDATE") & ~same_key,
            F.array(
                F.struct(F.lit("DELETE").alias("op"), F.col("before").alias("b"), F.lit(None).cast(row_schema).alias("a")),
                F.struct(F.lit("INSERT").alias("op"), F.lit(None).cast(row_schema).alias("b"), F.col("after").alias("a")),
            ),
        ).otherwise(F.array(F.struct(op.alias("op"), F.col("before").alias("b"), F.col("after").alias("a"))))
        changes = (
            changes.withColumn("_img", F.explode(split))
            .withColumn("operation", F.col("_img.op"))
            .withColumn("before", F.col("_img.b"))
            .withColumn("after", F.col("_img.a"))
            .drop("_img")
        )
        same_key = F.lit(True)

    def changed(cell: Column) -> Column:
        if null_safe:
            return ~cell["aud_before"].eqNullSafe(cell["aud_after"])
        return F.coalesce(cell["aud_before"] != cell["aud_after"], F.lit(False))

    logged = F.when(op != "UPDATE", cells).when(same_key, F.filter(cells, changed))
    ts = F.col("changed_at")
    return changes.select(
        "change_id",
        F.col("station").alias("aud_station"),
        op.alias("aud_operation"),
        F.to_date(ts).alias("aud_date"),
        (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("int").alias("aud_time"),
        F.col("username").alias("aud_username"),
        F.lit(table).alias("aud_table"),
        F.when(op == "INSERT", F.col("after")[key]).otherwise(F.col("before")[key]).cast("string").alias("aud_identifier_id"),
        logged.alias("logged"),
    ).where(F.size("logged") > 0)


def audit_entries(
    changes: DataFrame,
    row_schema: T.StructType,
    table: str,
    key: str | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Audit rows (without ``aud_id``) of change records: one for each column that :func:`logged_changes`
    finds, with its position ``pos``."""
    found = logged_changes(changes, row_schema, table, key, null_safe)
    return found.select(*[c for c in found.columns if c != "logged"], F.inline("logged"))


def number_entries(entries: DataFrame, start: int = 1) -> DataFrame:
    """Give audit entries ``aud_id`` start, start+1, ... by change_id then column position."""
    numbered = with_ids(entries, "aud_id", start, ["change_id", "pos"])
    return numbered.select(*AUDIT_COLUMNS)


def number_changes(logged: DataFrame, start: int = 1, block: int = 100_000) -> DataFrame:
    """Rows of :func:`logged_changes` with ``first_id``, the ``aud_id`` of each change's first entry, when
    entries are numbered from ``start`` by change_id. Blocks of change ids are numbered apart."""
    sized = logged.withColumns({"_block": F.floor(F.col("change_id") / block), "_size": F.size("logged").cast("long")})
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = sized.groupBy("_block").agg(F.sum("_size").alias("_n")).select("_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_block").orderBy("change_id").rowsBetween(Window.unboundedPreceding, -1)
    first = F.lit(start) + F.col("_before") + F.coalesce(F.sum("_size").over(within), F.lit(0))
    return sized.join(before, "_block").withColumn("first_id", first).drop("_block", "_size", "_before")


def next_audit_id(spark, target: str) -> int:
    """1 + the largest aud_id already in the audit table at ``target`` (1 when it is empty)."""
    if not _exists(spark, target):
        return 1
    top = spark.read.parquet(target).agg(F.max("aud_id")).first()[0]
    return (top or 0) + 1


def log_entries(entries: DataFrame, table: str) -> DataFrame:
    """Append entries of edits that no feed of numbered changes asked for to the catalog table ``table``,
    numbered on from those in it; if it does not exist, it is created in the work folder. Returns the new
    entries without their number, station, user and time."""
    spark = entries.sparkSession
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=work_path(spark, table), source="parquet", schema=AUDIT)
    last = spark.table(table).agg(F.max("aud_id")).first()[0] or 0
    numbered = number_entries(entries, last + 1).withColumn("change_id", F.lit(None).cast("long"))
    return append_table(numbered, table).select(
        "aud_operation", "aud_table", "aud_identifier_id", "aud_column", "aud_before", "aud_after"
    )


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) or os.path.exists(path)


def _write_by_day(numbered: DataFrame, target: str) -> None:
    """Append partitioned by aud_date. Rows are range-partitioned by (aud_date, aud_id) first, so
    each task writes a contiguous run of days (one file per day it holds) and a busy day is split
    across tasks instead of landing in one."""
    ordered = numbered.repartitionByRange("aud_date", "aud_id").sortWithinPartitions("aud_date", "aud_id")
    ordered.write.mode("append").partitionBy("aud_date").parquet(target)


def append_audit(entries: DataFrame, target: str) -> None:
    """Number ``entries`` after the rows already at ``target`` and append them there,
    partitioned by aud_date."""
    spark = entries.sparkSession
    numbered = number_entries(entries, next_audit_id(spark, target))
    _write_by_day(numbered, target)


@airline_job
def ticket_audit_log(t: Tables, target: str | None = None) -> DataFrame:
    """The column-level audit trail of the ticket change feed, appended to the audit table at
    ``target`` (a fresh table under the work folder by default); returns the appended rows."""
    path = target or work_path(t.spark, "audit")
    start = next_audit_id(t.spark, path)
    # Changes are numbered by how many columns they log, and dealt to the days' files, before they are expanded.
    logged = number_changes(logged_changes(unique_changes(t.ticket_changes), TICKETS, "tickets"), start)
    logged = logged.repartitionByRange("aud_date", "first_id")
    numbered = logged.select(*[c for c in logged.columns if c != "logged"], F.posexplode("logged").alias("nth", "cell")).select(
        (F.col("first_id") + F.col("nth")).alias("aud_id"), *[c for c in AUDIT_COLUMNS[1:] if c in logged.columns], "cell.*"
    ).select(*AUDIT_COLUMNS)
    numbered.sortWithinPartitions("aud_date", "aud_id").write.mode("append").partitionBy("aud_date").parquet(path)
    return t.spark.read.schema(numbered.schema).parquet(path).where(F.col("aud_id") >= start).select(*AUDIT_COLUMNS)


AUDIT_CELLS_SQL = """
WITH c AS (SELECT DISTINCT * FROM ticket_changes),
cells AS (
  SELECT c.change_id, c.station, c.username, c.changed_at, c.operation,
         CAST(CASE WHEN c.operation = 'INSERT' THEN c.after.ticket_id ELSE c.before.ticket_id END AS VARCHAR) AS ident,
         (c.before.ticket_id IS NOT DISTINCT FROM c.after.ticket_id) AS same_key, u.pos, u.col, u.b, u.a
  FROM c, LATERAL (VALUES
    (0, 'ticket_id', CAST(c.before.ticket_id AS VARCHAR), CAST(c.after.ticket_id AS VARCHAR)),
    (1, 'flight_id', CAST(c.before.flight_id AS VARCHAR), CAST(c.after.flight_id AS VARCHAR)),
    (2, 'customer_id', CAST(c.before.customer_id AS VARCHAR), CAST(c.after.customer_id AS VARCHAR)),
    (3, 'employee_id', CAST(c.before.employee_id AS VARCHAR), CAST(c.after.employee_id AS VARCHAR)),
    (4, 'purchase_date', strftime(c.before.purchase_date, '%Y-%m-%d'), strftime(c.after.purchase_date, '%Y-%m-%d')),
    (5, 'purchase_time', CAST(c.before.purchase_time AS VARCHAR), CAST(c.after.purchase_time AS VARCHAR)),
    (6, 'boarding_date', strftime(c.before.boarding_date, '%Y-%m-%d'), strftime(c.after.boarding_date, '%Y-%m-%d')),
    (7, 'boarding_time', CAST(c.before.boarding_time AS VARCHAR), CAST(c.after.boarding_time AS VARCHAR)),
    (8, 'purchase_location_id', CAST(c.before.purchase_location_id AS VARCHAR), CAST(c.after.purchase_location_id AS VARCHAR)),
    (9, 'cabin_type_id', CAST(c.before.cabin_type_id AS VARCHAR), CAST(c.after.cabin_type_id AS VARCHAR)),
    (10, 'discount_id', CAST(c.before.discount_id AS VARCHAR), CAST(c.after.discount_id AS VARCHAR)),
    (11, 'final_price', CAST(c.before.final_price AS VARCHAR), CAST(c.after.final_price AS VARCHAR)),
    (12, 'payment_type_id', CAST(c.before.payment_type_id AS VARCHAR), CAST(c.after.payment_type_id AS VARCHAR))
  ) AS u(pos, col, b, a)
),
kept AS (
  SELECT * FROM cells
  WHERE operation <> 'UPDATE' OR (same_key AND b IS NOT NULL AND a IS NOT NULL AND b <> a)
)
"""

TICKET_AUDIT_LOG_SQL = AUDIT_CELLS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY change_id, pos) AS BIGINT) AS aud_id, change_id,
       station AS aud_station, operation AS aud_operation, CAST(changed_at AS DATE) AS aud_date,
       CAST(hour(changed_at) * 3600 + minute(changed_at) * 60 + second(changed_at) AS INT) AS aud_time,
       username AS aud_username, 'tickets' AS aud_table, ident AS aud_identifier_id, col AS aud_column,
       b AS aud_before, a AS aud_after
FROM kept
"""


# ---------------------------------------------------------------- whole-row images


def row_image(image: str, row_schema: T.StructType):
    """A row image as compact JSON in schema order; NULL fields are written as null."""
    return F.when(
        F.col(image).isNotNull(),
        F.to_json(F.col(image), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}),
    )


@airline_job
def ticket_audit_row_images(t: Tables) -> DataFrame:
    """One entry per change with the whole old and new ticket row as JSON text."""
    changes = unique_changes(t.ticket_changes)
    return changes.select(
        "change_id", "operation", "ticket_id",
        row_image("before", TICKETS).alias("before_row"),
        row_image("after", TICKETS).alias("after_row"),
    )


# ---------------------------------------------------------------- one ticket's history


def ticket_history(changes: DataFrame, ticket_id: int | F.Column) -> DataFrame:
    """Every change (each once) whose old or new image is the given ticket."""
    target = ticket_id if isinstance(ticket_id, F.Column) else F.lit(ticket_id)
    hits = unique_changes(changes).where(
        (F.col("before.ticket_id") == target) | (F.col("after.ticket_id") == target)
    )
    return hits.select(
        "change_id", "operation", "changed_at", "username",
        F.col("before.final_price").alias("price_before"),
        F.col("after.final_price").alias("price_after"),
    )


@airline_job
def ticket_history_lookup(t: Tables, ticket_id: int | None = None) -> DataFrame:
    """The change history of ``ticket_id``; by default of the most-changed ticket (the most
    change records naming it, ties to the smaller id)."""
    if ticket_id is not None:
        return ticket_history(t.ticket_changes, ticket_id)
    named = unique_changes(t.ticket_changes).select(
        F.explode(F.array_distinct(F.array(F.col("before.ticket_id"), F.col("after.ticket_id")))).alias("tid")
    ).where(F.col("tid").isNotNull())
    busiest = (
        named.groupBy("tid").agg(F.count("*").alias("n"))
        .orderBy(F.desc("n"), F.asc("tid")).limit(1).select("tid").scalar()
    )
    return ticket_history(t.ticket_changes, busiest)


TICKET_HISTORY_LOOKUP_SQL = """
WITH c AS (SELECT DISTINCT * FROM ticket_changes),
named AS (SELECT DISTINCT change_id, tid FROM (
  SELECT change_id, before.ticket_id AS tid FROM c UNION ALL SELECT change_id, after.ticket_id FROM c)
  WHERE tid IS NOT NULL),
busiest AS (SELECT tid FROM named GROUP BY tid ORDER BY COUNT(*) DESC, tid LIMIT 1)
SELECT change_id, operation, changed_at, username, before.final_price AS price_before, after.final_price AS price_after
FROM c WHERE before.ticket_id = (SELECT tid FROM busiest) OR after.ticket_id = (SELECT tid FROM busiest)
"""
