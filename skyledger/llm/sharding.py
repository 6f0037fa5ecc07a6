"""Shards that all hold the same mixture of sources.

1. Rows are shuffled by a seeded hash and ranked within their source.
2. Rank r of n in a source becomes the fraction (r - 1/2) / n. In the order of these fractions every
   source is spread evenly, so any stretch of it has the mixture of the whole.
3. The order is cut into shards whose numbers of rows differ by one at most.

No rank comes from one window over all rows of a source: rows are numbered in blocks of bounded size, and
the sizes of the blocks before are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.workers import stored

#: Rows that one window sorts, about.
BLOCK_ROWS = 1 << 20


def _numbered(rows: DataFrame, group: list[str], block: Column, order: list[str], number: str, total: str) -> DataFrame:
    """Number the rows of each group from 0 in the order of (block, order), and count them. A group's
    blocks are sorted apart from one another."""
    rows = rows.withColumn("_block", block)
    sizes = rows.groupBy(*group, "_block").agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(*group)
    before = F.sum("_n").over(whole.orderBy("_block")) - F.col("_n")
    offsets = sizes.select(*group, "_block", before.alias("_before"), F.sum("_n").over(whole).alias(total))
    place = F.row_number().over(Window.partitionBy(*group, "_block").orderBy(*order)) - 1
    return rows.withColumn("_place", place).join(offsets, [*group, "_block"]).select(
        "*", (F.col("_before") + F.col("_place")).alias(number)
    ).drop("_block", "_place", "_before")


def assign_shards(rows: DataFrame, shards: int, source: str = "source", keys: Sequence[str] = ("doc_id",), seed: int = 0) -> DataFrame:
    """Deal all rows to shards 0 to ``shards`` - 1: the columns ``keys``, ``shard`` and ``slot``, the row's
    place in its shard, without gaps from 0.

    ``keys`` tell rows apart and alone decide their order; rows that are equal in them are interchangeable,
    and each has a slot. Null is a source, and a key, like any other. With fewer rows than shards some
    shards stay empty. Other columns, whatever their names, have no effect."""
    spark = rows.sparkSession
    names = [f"key{i}" for i in range(len(keys))]
    texts = [F.coalesce(F.col(k).cast("string"), F.lit("\0")) for k in keys]
    narrow = stored(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("stratum"),
        F.xxhash64(F.lit(seed), *texts).alias("shuffled"),
        *[F.col(k).alias(name) for k, name in zip(keys, names, strict=True)],
    ), "shard-rows")
    count = narrow.count()
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-count // BLOCK_ROWS))

    # The upper 32 bits of the hash, as a share of their range, cut the shuffled order into blocks.
    share = (F.shiftright("shuffled", 32) + (1 << 31)) / float(1 << 32)
    ranked = _numbered(narrow, ["stratum"], F.floor(share * blocks), ["shuffled", *names], "rank", "n")
    fraction = (F.col("rank") + 0.5) / F.col("n")
    spread = stored(ranked.select("stratum", *names, fraction.alias("fraction")), "shard-ranks")

    # Bands of the fractions play the part of groups' blocks; all rows are one group.
    ordered = _numbered(
        spread.withColumn("all", F.lit(0)), ["all"], F.floor(F.col("fraction") * blocks), ["fraction", "stratum", *names], "position", "n"
    )
    shard = F.expr(f"position * {shards} div n")
    first = F.expr(f"(shard * n + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard).select(
        *[F.col(name).alias(k) for k, name in zip(keys, names, strict=True)],
        F.col("shard").cast("int").alias("shard"), (F.col("position") - first).alias("slot"),
    )


def write_shards(docs: DataFrame, path: str, shards: int, source: str = "source", key: str = "doc_id", seed: int = 0) -> None:
    """Write whole documents to ``path``, one folder for each shard, in order of their slots. ``key`` must
    tell documents apart; those without one are left out."""
    places = assign_shards(docs.where(F.col(key).isNotNull()), shards, source, [key], seed)
    dealt = docs.drop("shard", "slot").join(places, key)
    parts = max(shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt.repartitionByRange(parts, "shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
