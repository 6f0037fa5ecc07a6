"""Bulk table changes that are validated before they are written.

Parquet tables cannot be updated in place, so a change is a transform from the old table to a new
one, carrying the ``before`` and ``after`` images of the rows it touches (what a database trigger
sees). :func:`apply_all_or_nothing` checks every guard against the change with one action and either
writes the new table to a **new** location or raises :class:`ChangeRejected` with the first rule's
message, leaving the old table untouched. A retried write goes to the same target path with
``overwrite``, so a rerun after a lost executor or driver gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.numbering import number_rows


class ChangeRejected(Exception):
    """A guard found violations; nothing was written."""

    def __init__(self, message: str, rule: str | None = None):
        super().__init__(message)
        self.message = message
        self.rule = rule


@dataclass
class Change:
    """A change to one table: the new table and the images of the touched rows."""

    table: str
    operation: str
    result: DataFrame
    before: DataFrame | None
    after: DataFrame | None


@dataclass
class Guard:
    """A named rule with the message of its rejection and the violating rows it finds."""

    rule: str
    message: str
    violations: DataFrame


def insert(table: str, current: DataFrame, rows: DataFrame) -> Change:
    """Add ``rows`` (missing columns are NULL; fill defaults first with ``with_defaults``)."""
    aligned = rows.select(*[
        (F.col(c) if c in rows.columns else F.lit(None)).cast(current.schema[c].dataType).alias(c)
        for c in current.columns
    ])
    return Change(table, "INSERT", current.unionByName(aligned), None, aligned)


def update_where(table: str, current: DataFrame, where: Column, values: dict[str, Column]) -> Change:
    """Set ``values`` on rows where ``where`` is TRUE (a NULL predicate leaves the row alone)."""
    hit = F.coalesce(where, F.lit(False))
    flagged = current.withColumn("_hit", hit)
    new = flagged.withColumns({
        name: F.when(F.col("_hit"), value.cast(current.schema[name].dataType)).otherwise(F.col(name))
        for name, value in values.items()
    })
    before = flagged.where("_hit").drop("_hit")
    after = new.where("_hit").drop("_hit")
    return Change(table, "UPDATE", new.drop("_hit"), before, after)


def update_from(
    table: str, current: DataFrame, source: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> Change:
    """Set ``columns`` from ``source`` rows matched by ``key``; a matched NULL sets NULL. A key
    repeated in ``source`` makes the update ambiguous and fails the job."""
    src = source.select(*key, *[F.col(c).alias(f"_new_{c}") for c in columns])
    counted = src.withColumn("_n", F.count("*").over(Window.partitionBy(*key)))
    checked = counted.withColumn(
        "_ok", F.when(F.col("_n") == 1, F.lit(True)).otherwise(F.raise_error(F.lit("update source repeats a key")))
    ).where("_ok").drop("_n", "_ok").withColumn("_matched", F.lit(True))
    joined = current.join(checked, list(key), "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    new = joined.withColumns({c: F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in columns})
    out_cols = current.columns
    return Change(
        table, "UPDATE", new.select(*out_cols),
        joined.where(matched).select(*out_cols), new.where(matched).select(*out_cols),
    )


def delete(table: str, current: DataFrame, where: Column) -> Change:
    """Remove rows where ``where`` is TRUE; a NULL predicate keeps the row."""
    hit = F.coalesce(where, F.lit(False))
    return Change(table, "DELETE", current.where(~hit), current.where(hit), None)


def with_ids(rows: DataFrame, id_col: str, start: int, order_by: Sequence[str]) -> DataFrame:
    """Give ``rows`` increasing ids ``start, start+1, ...`` in ``order_by`` order; keys of any type will do."""
    numbered = number_rows(rows, [F.col(c) for c in order_by])
    return numbered.withColumn(id_col, F.col("place") + start).drop("place", "places")


def first_violation(guards: Sequence[Guard]) -> Guard | None:
    """The first guard, in order, that finds a violation (one small job per guard)."""
    for guard in guards:
        if not guard.violations.isEmpty():
            return guard
    return None


def apply_all_or_nothing(change: Change, guards: Sequence[Guard], target: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``change.result`` to ``target`` only if no guard finds a violation; otherwise raise
    :class:`ChangeRejected` with the first violated rule's message. Returns the written table."""
    failed = first_violation(guards)
    if failed is not None:
        raise ChangeRejected(failed.message, failed.rule)
    writer = change.result.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return change.result.sparkSession.read.parquet(target)
