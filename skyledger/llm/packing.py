"""Packing documents into training sequences of a fixed length.

All pieces of one length are alike, so packing needs only how many pieces there are of each length: a
table of at most ``capacity`` numbers, whatever the size of the corpus. It is solved once:

1. Dominance reduction after Martello and Toth. Taking lengths from the longest down, a set of at most
   three pieces that is at least as good as every other set around the longest piece is fixed in a
   sequence of its own and leaves the instance.
2. The remaining pieces are packed best fit, longest first: each goes where it leaves the least room.

The solution is a short list of runs: pieces number a to b of one length go to sequences number s to t.
Every piece then finds its place from its length and its number among the pieces of that length.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.tokens import encoded, read_text
from skyledger.llm.workers import share_code, stored


@dataclass
class Solution:
    """Runs in order of (length, first number). In a run, ``each`` pieces follow one another in every
    sequence from ``sequence`` on, the first at ``offset``."""

    runs: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    sequences: int = 0
    #: Sequences that the reduction has fixed.
    fixed: int = 0


def _largest(lengths: list[int], left: dict[int, int], most: int) -> int:
    """The largest length up to ``most`` of which a piece is left, else 0."""
    i = bisect.bisect_right(lengths, most) - 1
    while i >= 0 and not left[lengths[i]]:
        i -= 1
    return lengths[i] if i >= 0 else 0


def dominating_set(lengths: list[int], left: dict[int, int], longest: int, capacity: int) -> tuple[int, ...] | None:
    """Partners of a piece of the longest length that dominate every other choice, or None.

    * No piece fits beside it: it stays alone.
    * One fits that fills the sequence, or no two fit together: the largest that fits. Any other
      partners could change places with it.
    * Two fit but no three: the largest that fits and the largest beside it, if no fitting pair has a
      larger second piece."""
    left = left | {longest: left[longest] - 1}
    room = capacity - longest
    first = _largest(lengths, left, room)
    if not first:
        return ()
    small = [n for n in lengths[:3] for _ in range(min(3, left[n]))] if all(left[n] for n in lengths[:3]) else [
        n for n in lengths if left[n] for _ in range(min(3, left[n]))
    ]
    if first == room or len(small) < 2 or small[0] + small[1] > room:
        return (first,)
    if len(small) > 2 and sum(small[:3]) <= room:
        return None
    left[first] -= 1
    second = _largest(lengths, left, room - first)
    left[first] += 1
    # The larger piece of a pair is at least as long as the smaller one.
    rival = room // 2
    while (rival := _largest(lengths, left, rival)) > second:
        left[rival] -= 1
        partner = _largest(lengths, left, room - rival)
        left[rival] += 1
        if partner >= rival:
            return None
        rival -= 1
    return (first, second) if second else None


def solve(counts: dict[int, int], capacity: int) -> Solution:
    """Pack ``counts[n]`` pieces of each length n (1 to ``capacity``) into sequences."""
    left = {n: c for n, c in sorted(counts.items()) if c > 0}
    lengths = list(left)
    used = dict.fromkeys(lengths, 0)
    found = Solution()

    def place(length: int, pieces: int, each: int, sequence: int, offset: int) -> None:
        found.runs.append((length, used[length], each, sequence, offset))
        used[length] += pieces
        left[length] -= pieces

    for longest in reversed(lengths):
        while left[longest]:
            partners = dominating_set(lengths, left, longest, capacity)
            if partners is None:
                break
            whole = (longest, *partners)
            # The same set dominates again while pieces of its lengths are left.
            times = min(left[n] // whole.count(n) for n in whole)
            offset = 0
            for n in whole:
                place(n, times, 1, found.sequences, offset)
                offset += n
            found.sequences += times
    found.fixed = found.sequences

    # Open sequences by room left: runs (first, how many) of neighbouring sequences.
    rooms: dict[int, list[tuple[int, int]]] = {}
    order: list[int] = []

    def reopen(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in rooms:
                bisect.insort(order, room)
            rooms.setdefault(room, []).append((first, many))

    for length in reversed(lengths):
        while left[length]:
            i = bisect.bisect_left(order, length)
            if i < len(order):
                room = order[i]
                first, many = rooms[room].pop()
                if not rooms[room]:
                    del rooms[room], order[i]
            else:
                room, first, many = capacity, found.sequences, -(-left[length] // (capacity // length))
                found.sequences += many
            # Best fit fills a sequence with this length before it turns to the next one.
            each = room // length
            full = min(many, left[length] // each)
            if full:
                place(length, full * each, each, first, capacity - room)
                reopen(room - each * length, first, full)
            if full < many and 0 < (rest := left[length]) < each:
                place(length, rest, rest, first + full, capacity - room)
                reopen(room - rest * length, first + full, 1)
                full += 1
            reopen(room, first + full, many - full)
    found.runs.sort()
    return found


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    """One row per piece, with its number among this task's pieces of its length."""
    part = TaskContext.get().partitionId()
    seen = np.zeros(capacity + 1, np.int64)
    for batch in batches:
        rows: list[tuple] = []
        for key, ids in zip(batch.column(0).to_pylist(), encoded(batch.column(1), tokenizer), strict=True):
            ids = np.append(ids, np.uint32(end_id)).astype("<u4")
            first = len(ids) % capacity or capacity
            for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                begin = max(0, end - capacity) if piece else 0
                raw = ids[begin:end].tobytes()
                length = end - begin
                rows.append((key, piece, begin, length, zlib.crc32(raw), part, int(seen[length]), raw))
                seen[length] += 1
        names = ["key", "piece", "start", "length", "crc", "part", "number", "ids"][: 7 + with_ids]
        types = [batch.schema.types[0], pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], types[i]) for i in range(len(names))], names)


def _locate(batches: Iterator[pa.RecordBatch], runs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Replace each piece's number by its sequence and its offset there."""
    step = np.int64(1) << np.int64(48)
    keys = runs[:, 0] * step + runs[:, 1]
    for batch in batches:
        length, number = (batch.column(name).to_numpy() for name in ("length", "number"))
        run = runs[np.searchsorted(keys, length * step + number, "right") - 1]
        behind = number - run[:, 1]
        columns = [*batch.columns[:-1], pa.array(run[:, 3] + behind // run[:, 2]), pa.array(run[:, 4] + behind % run[:, 2] * length)]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, key: str = "doc_id", text: str = "text",
    end_id: int = 0, with_ids: bool = False,
) -> DataFrame:
    """Pack all texts into as few sequences of at most ``capacity`` ids as best fit finds.

    A text's ids (null: none) are followed by ``end_id``. Only texts with more than ``capacity`` ids are
    cut, into full pieces; the first may be shorter. One row per piece: ``key``, ``piece``, ``start`` (ids
    of its text before it), ``length``, ``ids_crc32``, if asked for ``ids`` (little-endian 32-bit
    integers), ``sequence_id``, and ``offset`` in the sequence, without gaps from 0. Repeated rows and
    rows without a key are packed like any other."""
    spark = docs.sparkSession
    share_code(spark)
    tokenizer = spark.sparkContext.broadcast(read_text(tokenizer_path))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    ids = ", ids binary" * with_ids
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, crc long, part int, number long{ids}"
    pieces = stored(rows.mapInArrow(lambda b: _pieces(b, tokenizer.value, end_id, capacity, with_ids), schema), "pieces")

    # A piece's number over all tasks: the pieces of its length in the tasks before, and in its own.
    tallies = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    tallies = stored(tallies.select("part", "length", "n", before.alias("before")), "tallies")
    counts = {r["length"]: r["n"] for r in tallies.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.sparkContext.broadcast(np.array(solve(counts, capacity).runs, np.int64).reshape(-1, 5))

    numbered = pieces.join(tallies.drop("n"), ["part", "length"]).select(
        "key", "piece", "start", "length", "crc", *["ids"] * with_ids, (F.col("number") + F.col("before")).alias("number")
    )
    placed = numbered.mapInArrow(
        lambda b: _locate(b, runs.value),
        f"key {kind}, piece int, start long, length long, crc long{ids}, sequence_id long, offset long",
    )
    return placed.withColumnsRenamed({"key": key, "crc": "ids_crc32"})
