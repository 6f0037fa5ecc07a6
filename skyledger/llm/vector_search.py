"""Exact top-k search by inner product with distributed histogram selection.

Every query is scored against every vector, in passes. Each pass counts the scores of every query in
equal bins between two bounds and adds the counts up over all tasks; the bin that holds the k-th
highest score becomes the next pass's range, until it is a single score. A last pass keeps the scores
at or above that value, and ties go to the smaller id. No pass moves more than k counts or candidates
per query and task.

Queries are worked through in groups of bounded size, since their vectors are sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.workers import share_code, stored

BINS = 256
_LOW, _HIGH = -(1 << 62), 1 << 62


@dataclass
class QueryGroup:
    """Queries of one length, with the range that holds each one's k-th highest score and how many
    scores lie above the range."""

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    above: np.ndarray


def _vectors(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and integer vectors of the rows of a batch whose vectors have this length."""
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    lists = batch.column(1)
    bounds = lists.offsets.to_numpy()
    values = lists.values.to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(np.diff(bounds) == length)
    return ids[rows], values[bounds[rows][:, None] + np.arange(length)]


def _scores(group: QueryGroup, vectors: np.ndarray) -> np.ndarray:
    """Inner products as 64-bit integers. Doubles are exact, and faster, while no sum can pass 2^53."""
    largest = float(np.abs(group.vectors).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    if largest * max(1, vectors.shape[1]) < 2**53:
        return (group.vectors.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return group.vectors @ vectors.T


def _blocks(batches: Iterator[pa.RecordBatch], group: QueryGroup) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, scores, mask of a query's own rows) for blocks of vectors."""
    step = max(1, (1 << 21) // max(1, len(group.ids)))
    for batch in batches:
        ids, vectors = _vectors(batch, group.vectors.shape[1])
        for i in range(0, len(ids), step):
            part = ids[i : i + step]
            yield part, _scores(group, vectors[i : i + step]), group.ids[:, None] == part


def _count(batches: Iterator[pa.RecordBatch], group: QueryGroup, k: int) -> Iterator[pa.RecordBatch]:
    """This task's histogram of each query, from the top down to the task's own k-th score: the k-th
    score of all vectors cannot lie lower."""
    n = len(group.ids)
    width = (group.high - group.low) // BINS + 1
    counts = np.zeros((n, BINS), np.int64)
    for _, scores, own in _blocks(batches, group):
        inside = (scores >= group.low[:, None]) & (scores <= group.high[:, None]) & ~own
        place = (scores - group.low[:, None]) // width[:, None] + np.arange(n)[:, None] * BINS
        counts += np.bincount(place[inside], minlength=n * BINS).reshape(n, BINS)
    over = np.cumsum(counts[:, ::-1], 1)[:, ::-1] - counts
    query, place = np.nonzero((counts > 0) & (over < k))
    yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(place), pa.array(counts[query, place])], ["q", "bin", "n"])


def _select(batches: Iterator[pa.RecordBatch], group: QueryGroup, k: int) -> Iterator[pa.RecordBatch]:
    """Scores at or above the k-th; of those equal to it only the k smallest ids of the task."""
    kept: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for ids, scores, own in _blocks(batches, group):
        query, place = np.nonzero((scores >= group.low[:, None]) & ~own)
        kept.append((query, ids[place], scores[query, place]))
        if sum(len(x[0]) for x in kept) > 1 << 20:
            kept = [_best(kept, k)]
    if kept:
        query, ids, scores = _best(kept, k)
        yield pa.RecordBatch.from_arrays([pa.array(group.ids[query]), pa.array(ids), pa.array(scores)], ["q", "id", "s"])


def _best(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    query, ids, scores = (np.concatenate([p[i] for p in parts]) for i in range(3))
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], ids[rank < k], scores[rank < k]


def quantised(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component as integers; null if the vector or a component is null or
    not finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.when(vector.isNotNull() & ~bad, whole)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
          group_bytes: int = 32 << 20) -> DataFrame:
    """(query_id, rank, ``key``, score) of the ``k`` highest integer inner products of every query row
    with all rows of another id; fewer if there are fewer. Ties go to the smaller id.

    ``is_query`` tells the query rows. Components become floor(256 x). Vectors that are null or hold a
    null or non-finite component take no part, nor do rows without an id; vectors are compared with
    those of their own length. An id that repeats with one vector gives each of its rows as a candidate
    and one query (the smallest vector). Scores must fit a 64-bit integer. Queries go in groups whose
    vectors take about ``group_bytes``."""
    spark = vectors.sparkSession
    share_code(spark)
    rows = vectors.select(F.col(key).cast("long").alias("id"), quantised(F.col(vector)).alias("v"), is_query.alias("asks"))
    rows = stored(rows.where("id is not null and v is not null"), "vectors")
    queries = rows.where("asks").groupBy("id").agg(F.min("v").alias("v"))
    plain = rows.select("id", "v")
    results = []
    for length, n in sorted((r["length"], r["count"]) for r in queries.groupBy(F.size("v").alias("length")).count().collect()):
        groups = max(1, -(-n * max(1, length) * 8 // group_bytes))
        for part in range(groups):
            mine = queries.where((F.size("v") == length) & (F.pmod(F.xxhash64("id"), F.lit(groups)) == part)).orderBy("id").toArrow()
            if not mine.num_rows:
                continue
            ids = mine.column("id").to_numpy()
            block = np.array(mine.column("v").to_pylist(), np.int64).reshape(len(ids), length)
            results.append(_search(plain, ids, block, k))
    if not results:
        return spark.createDataFrame([], f"query_id long, rank int, `{key}` long, score long")
    found = results[0]
    for other in results[1:]:
        found = found.unionAll(other)
    order = Window.partitionBy("q").orderBy(F.desc("s"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("q").alias("query_id"), "rank", F.col("id").alias(key), F.col("s").alias("score")
    )


def _search(rows: DataFrame, ids: np.ndarray, block: np.ndarray, k: int) -> DataFrame:
    context = rows.sparkSession.sparkContext
    norm = np.abs(block).sum(1).astype(object)
    largest = rows.where(F.size("v") == block.shape[1]).agg(F.max(F.array_max(F.transform("v", lambda x: F.abs(x))))).first()[0]
    reach = np.array([min(_HIGH, int(x) * int(largest or 0)) for x in norm], np.int64)
    group = QueryGroup(ids, block, -reach, reach, np.zeros(len(ids), np.int64))
    while (group.low < group.high).any():
        shared = context.broadcast(group)
        counted = rows.mapInArrow(lambda b, g=shared: _count(b, g.value, k), "q long, bin long, n long")
        counts = np.zeros((len(ids), BINS), np.int64)
        total = counted.groupBy("q", "bin").agg(F.sum("n").alias("n")).toArrow()
        counts[total.column("q").to_numpy(), total.column("bin").to_numpy()] = total.column("n").to_numpy()
        over = group.above[:, None] + np.cumsum(counts[:, ::-1], 1)[:, ::-1]
        reached = over >= k
        place = np.where(reached.any(1), BINS - 1 - reached[:, ::-1].argmax(1), 0)
        width = (group.high - group.low) // BINS + 1
        low = group.low + place * width
        few = ~reached.any(1)
        above = (over - counts)[np.arange(len(ids)), place]
        # Fewer than k candidates in all: every score is kept.
        group = QueryGroup(ids, block, np.where(few, _LOW, low), np.where(few, _LOW, np.minimum(low + width - 1, group.high)), above)
    shared = context.broadcast(group)
    return rows.mapInArrow(lambda b: _select(b, shared.value, k), "q long, id long, s long")
