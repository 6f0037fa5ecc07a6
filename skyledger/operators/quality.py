"""Data-quality checks as DataFrame jobs.

Each check returns violations as ``(table_name, rule_name, row_key)`` rows, so the checks of a
rule set union into one report. NULL handling follows SQL constraints: a check predicate passes when
it is NULL; a unique column may say whether two NULLs collide; a foreign key passes a NULL reference.

Skew: uniqueness and reference checks first reduce the checked column to its distinct values with a
map-side combine, so a value carried by a third of all rows becomes one row before any join. Only
the (usually few) offending values are joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import norm_text
from skyledger.session import work_path

VIOLATION_COLUMNS = ["table_name", "rule_name", "row_key"]


def _key_text(key: str) -> Column:
    return F.col(key).cast("string")


def violations(rows: DataFrame, table: str, rule: str, key: str) -> DataFrame:
    """Format offending rows as violations, one per distinct row key."""
    return rows.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule_name"), _key_text(key).alias("row_key")
    ).distinct()


def check(df: DataFrame, table: str, rule: str, predicate: Column, key: str) -> DataFrame:
    """Rows where ``predicate`` is FALSE; a NULL predicate passes."""
    return violations(df.where(~predicate), table, rule, key)


def checks(df: DataFrame, table: str, predicates: dict[str, Column], key: str) -> DataFrame:
    """All of a table's check rules in one scan: each row yields the names of the rules whose
    predicate is FALSE (NULL passes), then one distinct per (rule, key)."""
    failed = F.array(*[F.when(~pred, F.lit(rule)) for rule, pred in predicates.items()])
    hits = df.select(F.col(key).cast("string").alias("row_key"), F.explode(F.array_compact(failed)).alias("rule_name"))
    return hits.select(F.lit(table).alias("table_name"), "rule_name", "row_key").distinct()


def not_null(df: DataFrame, table: str, columns: Sequence[str], key: str) -> DataFrame:
    """Rows missing any required value, one rule per column (``<column>_not_null``)."""
    parts = [violations(df.where(F.col(c).isNull()), table, f"{c}_not_null", key) for c in columns]
    return _union(parts)


def unique(
    df: DataFrame,
    table: str,
    rule: str,
    column: str | Column,
    key: str,
    nulls_collide: bool = True,
    case_insensitive: bool = False,
) -> DataFrame:
    """Rows whose value appears on two or more rows. With ``case_insensitive`` values compare
    ignoring case and trailing spaces; with ``nulls_collide`` two NULLs are a repeat."""
    value = F.col(column) if isinstance(column, str) else column
    if case_insensitive:
        value = norm_text(value)
    keyed = df.select(F.col(key).alias("_key"), value.alias("_value"))
    present = keyed.where(F.col("_value").isNotNull())
    repeated = F.count("*") > 1
    if isinstance(column, str) and column == key and not case_insensitive:
        # The repeated values are the keys to report.
        counted = (keyed if nulls_collide else present).groupBy("_value").agg(repeated.alias("_repeated"))
        return violations(counted.where("_repeated"), table, rule, "_value")
    counted = present.groupBy("_value").agg(repeated.alias("_repeated")).where("_repeated")
    hits = present.join(counted, "_value", "left_semi").select("_key")
    if nulls_collide:
        # Rows without a value have one key between them, so they are counted and not joined.
        absent = keyed.where(F.col("_value").isNull()).select("_key")
        hits = hits.unionByName(absent.where(absent.agg(repeated).scalar()))
    return violations(hits, table, rule, "_key")


def primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values that are NULL or carried by more than one row, with their row counts:
    ``(table_name, key_value, rows)``."""
    counts = df.groupBy(F.col(key).alias("_k")).agg(F.count("*").alias("rows"))
    bad = counts.where(F.col("_k").isNull() | (F.col("rows") > 1))
    return bad.select(
        F.lit(table).alias("table_name"), F.col("_k").cast("string").alias("key_value"), "rows"
    )


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``child_table.child_column`` must exist in ``parent_table.parent_column``."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


def orphans(child: DataFrame, child_key: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent: ``(row_key, missing_value)``.

    Referenced values are reduced to distinct values first, anti-joined with the parent keys, and
    only the missing values are joined back to the child rows."""
    referenced = child.where(F.col(column).isNotNull()).select(F.col(column).alias("_v")).distinct()
    parents = parent.select(F.col(parent_column).alias("_p")).where(F.col("_p").isNotNull())
    missing = referenced.join(parents, F.col("_v") == F.col("_p"), "left_anti")
    hits = child.select(F.col(child_key).alias("_key"), F.col(column).alias("_v")).join(missing, "_v", "left_semi")
    return hits.select(F.col("_key").cast("string").alias("row_key"), F.col("_v").alias("missing_value")).distinct()


def orphans_of(tables: dict[str, DataFrame], references: Sequence[Reference], keys: dict[str, str]) -> DataFrame:
    """Orphans of many foreign keys at once: ``(child_table, child_column, row_key, missing_value)``.

    The reference columns of each child table are unpivoted to (column, value) rows. All referenced values
    are reduced to distinct (child table, column, value) with a map-side combine and anti-joined once with
    the union of parent keys. The missing values are written, so Spark knows their size when it finds the
    child rows that hold them: few are sent to all tasks, and the child rows are not shuffled by columns
    of few values."""
    by_child: dict[str, list[Reference]] = {}
    for ref in references:
        by_child.setdefault(ref.child_table, []).append(ref)
    long_parts = []
    for child, refs in by_child.items():
        cells = F.array(*[
            F.struct(F.lit(r.child_column).alias("child_column"), F.col(r.child_column).cast("bigint").alias("value"))
            for r in refs
        ])
        long_parts.append(
            tables[child].select(
                F.lit(child).alias("child_table"), F.col(keys[child]).cast("string").alias("row_key"), F.inline(cells)
            ).where(F.col("value").isNotNull())
        )
    refs_long = _union(long_parts)
    targets = {(r.parent_table, r.parent_column) for r in references}
    parent_keys = _union([
        tables[p].select(F.lit(p).alias("parent_table"), F.lit(c).alias("parent_column"), F.col(c).cast("bigint").alias("value"))
        .where(F.col("value").isNotNull())
        for p, c in sorted(targets)
    ])
    spark = refs_long.sparkSession
    mapping = spark.createDataFrame(
        [(r.child_table, r.child_column, r.parent_table, r.parent_column) for r in references],
        "child_table string, child_column string, parent_table string, parent_column string",
    )
    referenced = refs_long.select("child_table", "child_column", "value").distinct()
    missing = (
        referenced.join(F.broadcast(mapping), ["child_table", "child_column"])
        .join(parent_keys, ["parent_table", "parent_column", "value"], "left_anti")
        .select("child_table", "child_column", "value")
    )
    path = work_path(spark, "missing_parents")
    missing.write.parquet(path)
    missing = spark.read.parquet(path)
    hits = refs_long.join(missing, ["child_table", "child_column", "value"], "left_semi")
    return hits.select(
        "child_table", "child_column", "row_key", F.col("value").alias("missing_value")
    ).distinct()


def still_referenced(removed: DataFrame, key: str, child: DataFrame, child_column: str) -> DataFrame:
    """Removed parent rows that a child row still references (no key cascades)."""
    return removed.join(
        child.select(F.col(child_column).alias(key)).where(F.col(key).isNotNull()).distinct(), key, "left_semi"
    )


def with_defaults(rows: DataFrame, defaults: dict[str, Column], schema_columns: Sequence[str]) -> DataFrame:
    """Fill columns **omitted** from ``rows`` with their declared default; columns that are present
    keep their values, NULLs included. Returns the rows in ``schema_columns`` order; omitted columns
    without a default are NULL."""
    present = set(rows.columns)
    filled = rows
    for name, value in defaults.items():
        if name not in present:
            filled = filled.withColumn(name, value)
    missing = [c for c in schema_columns if c not in filled.columns]
    for name in missing:
        filled = filled.withColumn(name, F.lit(None))
    return filled.select(*schema_columns)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Concatenate violation reports (UNION ALL)."""
    return _union(parts)
