"""Top-k, top-k per group and extreme-value selection.

* :func:`top_n` keeps ``orderBy`` next to ``limit`` so Spark plans a ``TakeOrderedAndProject``: each
  partition keeps its own best ``n`` rows and only ``n`` rows per partition reach the final merge.
  The position column is numbered after the limit, over at most ``n`` rows.
* :func:`top_n_per_group` ranks within groups; Spark inserts a partial ``WindowGroupLimit`` before
  the shuffle, so each group ships at most ``n`` candidates per partition.
* :func:`extremes` finds every row tied at the minimum or maximum with one aggregate and an
  equi-join against its two-row result, so the fact rows are never gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def top_n(df: DataFrame, n: int, order: Order, position: str | None = None, offset: int = 0) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` after skipping ``offset`` rows (one page of an
    ordering); optionally numbered in ``position`` from ``offset + 1``."""
    ordered = df.orderBy(*order)
    top = ordered.offset(offset).limit(n) if offset else ordered.limit(n)
    if position is None:
        return top
    numbered = top.withColumn(position, F.row_number().over(Window.orderBy(*order)) + offset)
    return numbered.select(position, *[c for c in top.columns])


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Order,
    n: int,
    ties: bool = False,
    rank_col: str | None = None,
) -> DataFrame:
    """At most ``n`` rows per group in ``order``. With ``ties``, rows sharing a rank are kept
    together and leave gaps after them (SQL ``RANK``), so a group may return more than ``n``."""
    window = Window.partitionBy(*group).orderBy(*order)
    ranker = F.rank() if ties else F.row_number()
    name = rank_col or "_rank"
    ranked = df.withColumn(name, ranker.over(window)).where(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)


def extremes(
    df: DataFrame,
    value: str,
    min_label: str | None = None,
    max_label: str | None = None,
    label_col: str = "extreme",
) -> DataFrame:
    """Rows whose ``value`` equals the minimum or the maximum over ``df``; ties are all kept.

    With labels, a row is returned once per extreme it attains, labelled in ``label_col`` (a row at
    both extremes appears twice). Without labels, each row appears once. NULL values never match.
    """
    bounds = df.agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    if min_label is None and max_label is None:
        targets = bounds.select(F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_target"))
        return df.join(F.broadcast(targets), F.col(value) == F.col("_target"), "left_semi")
    pairs = []
    if min_label is not None:
        pairs.append(F.struct(F.lit(min_label).alias("label"), F.col("_lo").alias("target")))
    if max_label is not None:
        pairs.append(F.struct(F.lit(max_label).alias("label"), F.col("_hi").alias("target")))
    targets = bounds.select(F.inline(F.array(*pairs))).select(
        F.col("label").alias(label_col), F.col("target").alias("_target")
    )
    joined = df.join(F.broadcast(targets), F.col(value) == F.col("_target"), "inner")
    return joined.drop("_target")
