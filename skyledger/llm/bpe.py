"""Byte-level BPE encoding and decoding with a rank file, merges folded by Spark.

A word (a match of the split pattern) starts as single bytes; the neighbours whose joined bytes have the
lowest rank merge, the leftmost first, until no joined pair has a rank. ``Merges`` states this as a fold
of Spark's higher-order functions over an array of token ids, with the pairs that merge in a literal. A word
that is a token needs no merges: every task holds the tokens. The most frequent distinct
words of the corpus are merged once and sent to the tasks that cut up the texts; the other words of each
document are merged where they stand, once per document. So no join moves the texts, and memory is
bounded whatever the number of distinct words.

Decoding looks up the bytes of each id and joins them.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tokens import TextEncoder
from skyledger.llm.workers import share_code, span_hashes, stored, text_blocks

#: Ids from here on stand for the words of a document that are not merged yet.
OPEN = 1 << 30


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: a token in base64 and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def let(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.aggregate(F.from_json(F.lit("[]"), "array<int>"), value, lambda same, _: same, use)


def pair_table(pairs: dict[int, int]) -> tuple[int, list[int], list[int | None]]:
    """(size, shifts, places): the value of ``pair`` is at ``pair % size + shifts[pair % len(shifts)]``, so
    that one look finds it."""
    groups: list[list[int]] = [[] for _ in range(len(pairs) // 4 + 1 | 1)]
    for pair in pairs:
        groups[pair % len(groups)].append(pair)
    size = len(pairs) * 5 // 4 | 1
    while any(len({pair % size for pair in group}) < len(group) for group in groups):
        size += 2
    shifts, places = [0] * len(groups), {}
    for group in sorted(range(len(groups)), key=lambda g: -len(groups[g])):
        wanted = [pair % size for pair in groups[group]]
        while any(place + shifts[group] in places for place in wanted):
            shifts[group] += 1
        places.update((place + shifts[group], pairs[pair]) for place, pair in zip(wanted, groups[group], strict=True))
    return size, shifts, [places.get(i) for i in range(max(places, default=0) + 1)]


class Merges:
    """The merges of a rank file as Spark expressions over token ids.

    A part of a word is one long: from the top, the rank of the part joined with the next, where the part
    starts, and its id. So the least part is the one to merge next, the leftmost of equal ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bits = (max(ranks.values(), default=0) + 1).bit_length()
        #: The id of no token, and the rank of pairs that do not merge.
        self.none = (1 << self.bits) - 1
        self.top = 63 - self.bits
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pair = left << self.bits | right
                    pairs[pair] = pair << self.bits | rank
        self.size, shifts, places = pair_table(pairs)
        self.groups = len(shifts)
        singles = [ranks.get(bytes([b]), self.none) for b in range(256)]
        #: What ``merged`` looks up: the ids of single bytes, and the table of pairs.
        self.tables = F.from_json(
            F.lit(json.dumps({"bytes": singles, "shifts": shifts, "places": places}, separators=(",", ":"))),
            "bytes array<bigint>, shifts array<int>, places array<bigint>",
        )

    def id(self, part: Column) -> Column:
        return part.bitwiseAND(F.lit(self.none))

    def part(self, place: Column, left: Column, right: Column, tables: Column) -> Column:
        """The part with the id ``left`` before one with the id ``right``; ``place`` has its start and id."""
        pair = F.shiftleft(left, self.bits).bitwiseOR(right)
        found = F.get(tables["places"], pair % self.size + F.get(tables["shifts"], pair % self.groups))
        rank = F.when(F.shiftright(found, self.bits) == pair, self.id(found)).otherwise(F.lit(self.none).cast("long"))
        return F.shiftleft(rank, self.top).bitwiseOR(place)

    def merged(self, word: Column, tables: Column) -> Column:
        """What the merges make of a word's single bytes: an array of token ids."""
        starts = F.lit((1 << self.top) - 1 - self.none)
        begin, end = F.lit(self.none << self.top | self.none), F.lit((1 << 63) - 1)

        def join(parts: Column, least: Column, at: Column) -> Column:
            joined = F.shiftright(least, self.top)
            before, after = F.get(parts, at - 2), F.get(parts, at + 1)
            return F.concat(
                F.slice(parts, F.lit(1), at - 2),
                F.array(
                    self.part(before.bitwiseAND(F.lit((1 << self.top) - 1)), self.id(before), joined, tables),
                    self.part(least.bitwiseAND(starts).bitwiseOR(joined), joined, self.id(after), tables),
                ),
                F.slice(parts, at + 2, F.size(parts)),
            )

        def step(parts: Column, _: Column) -> Column:
            return let(F.array_min(parts), lambda least: F.when(least >= F.lit(self.none << self.top), parts).otherwise(
                let(place(parts, least.bitwiseAND(starts)), lambda at: join(parts, least, at))
            ))

        def place(parts: Column, start: Column) -> Column:
            """Which part starts there, from 1. (Spark's array_position throws an exception for each find.)"""
            return F.size(F.filter(parts, lambda part: part.bitwiseAND(starts) <= start))

        # One character for each byte.
        letters = F.split(F.decode(word.cast("binary"), "ISO-8859-1"), "")
        ids = F.transform(letters, lambda c: F.get(tables["bytes"], F.ascii(c)))
        # An end on either side, which merges with nothing, spares asking for a neighbour.
        singles = let(ids, lambda ids: F.concat(F.array(begin), F.transform(ids, lambda a, i: self.part(
            F.shiftleft(i.cast("long"), self.bits).bitwiseOR(a), a, F.coalesce(F.get(ids, i + 1), F.lit(self.none)), tables
        )), F.array(end)))
        return F.when(F.length(word) == 0, F.array().cast("array<int>")).otherwise(F.aggregate(
            F.sequence(F.lit(1), F.length(word.cast("binary"))), singles, step,
            lambda parts: F.transform(F.slice(parts, F.lit(2), F.size(parts) - 2), lambda part: self.id(part).cast("int")),
        ))


class KnownWords:
    """The ids of tokens and of words that are merged already, in arrays by their hashes."""

    def __init__(self, ranks: dict[bytes, int], words: pa.ChunkedArray, ids: pa.ChunkedArray):
        hashes = [span_hashes(data, bounds[:-1], bounds[1:]) for chunk in words.chunks for _, _, data, bounds in text_blocks(chunk)]
        found = ids.combine_chunks() if ids.num_chunks != 1 else ids.chunk(0)
        ends = np.cumsum([0, *map(len, ranks)])
        tokens = span_hashes(np.frombuffer(b"".join(ranks), np.uint8), ends[:-1], ends[1:])
        hashes = np.concatenate([tokens, *hashes])
        # A token comes before the same word with its merges, which need not lead to it.
        order = np.argsort(hashes, kind="stable")
        bounds = np.r_[np.arange(len(ranks)), found.offsets.to_numpy() + len(ranks)]
        self.hashes, self.first, self.end = hashes[order], bounds[:-1][order], bounds[1:][order]
        self.pool = np.r_[np.fromiter(ranks.values(), np.int32), found.values.to_numpy()]

    def find(self, words: list[bytes]) -> list[list[int] | None]:
        if not len(self.hashes) or not words:
            return [None] * len(words)
        bounds = np.r_[0, np.cumsum([len(w) for w in words])]
        hashes = span_hashes(np.frombuffer(b"".join(words), np.uint8), bounds[:-1], bounds[1:])
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return [
            self.pool[a:b].tolist() if known else None
            for known, a, b in zip((self.hashes[place] == hashes).tolist(), self.first[place].tolist(), self.end[place].tolist(), strict=True)
        ]


class WordTable(TextEncoder):
    """Cuts texts into words and replaces those that are merged already by their ids. Each other word
    gets a number from ``OPEN`` on."""

    def __init__(self, known: KnownWords | None = None):
        self.known = known
        self.clear()

    def clear(self, pieces: int = 0) -> None:
        super().clear(pieces)
        self.open: dict[str, int] = {}
        self.words: list[str] = []

    def piece_ids(self, pieces: list[bytes]) -> list[list[int]]:
        # A run of plain letters, with or without its space, is one match.
        found = [
            [piece.decode()] if piece.removeprefix(b" ").isalpha() else self.find(piece.decode("utf-8", "surrogatepass"))
            for piece in pieces
        ]
        words = list(dict.fromkeys(word for matches in found for word in matches))
        ids = self.known.find([w.encode("utf-8", "surrogatepass") for w in words]) if self.known else [None] * len(words)
        table = {}
        for word, known in zip(words, ids, strict=True):
            if known is None:
                if word not in self.open:
                    self.open[word] = OPEN + len(self.words)
                    self.words.append(word)
                known = [self.open[word]]
            table[word] = known
        return [[i for word in matches for i in table[word]] for matches in found]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs, summed over a stretch of texts."""
    table = WordTable()
    words, counts = table.words, np.zeros(0, np.int64)

    def counted() -> pa.RecordBatch:
        used = np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays([pa.array([words[i] for i in used.tolist()], pa.string()), pa.array(counts[used])], ["word", "n"])

    for batch in batches:
        for _, _, data, offsets in text_blocks(batch.column(0)):
            ids, _ = table.encode_block(data, offsets)
            if table.words is not words:
                # The table was full and has started anew, with new numbers.
                yield counted()
                words, counts = table.words, np.zeros(0, np.int64)
            sums = np.bincount(ids.astype(np.int64) - OPEN, minlength=len(words))
            sums[: len(counts)] += counts
            counts = sums
    yield counted()


def _cut(batches: Iterator[pa.RecordBatch], table: WordTable) -> Iterator[pa.RecordBatch]:
    """Each text's ids, with places kept for its open words, and those words."""
    for batch in batches:
        for first, end, data, offsets in text_blocks(batch.column(1)):
            ids, bounds = table.encode_block(data, offsets)
            ids = ids.astype(np.int32)
            words = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                unknown = np.flatnonzero(ids[a:b] >= OPEN) + a
                mine, place = np.unique(ids[unknown], return_inverse=True)
                ids[unknown] = OPEN + place
                words.append([table.words[i - OPEN] for i in mine.tolist()])
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), lists, pa.array(words, pa.list_(pa.string()))], ["key", "ids", "words"])


def _fill(batches: Iterator[pa.RecordBatch], pieces: dict[int, bytes], each: Callable | None) -> Iterator[pa.RecordBatch]:
    """Put the ids of the open words in their places; give them and what they decode to to ``each``."""
    for batch in batches:
        step = 256
        for first in range(0, batch.num_rows, step):
            part = batch.slice(first, step)
            out = []
            for ids, found in zip(part.column(1), part.column(2).to_pylist(), strict=True):
                ids = ids.values.to_numpy()
                if found:
                    sizes = np.array([len(f) for f in found])
                    begin = np.cumsum(sizes) - sizes
                    flat = np.array([x for f in found for x in f], np.int32)
                    word = ids - OPEN
                    counts = np.where(word >= 0, sizes[np.maximum(word, 0)], 1)
                    source = np.where(word >= 0, begin[np.maximum(word, 0)], 0)
                    start = np.cumsum(counts) - counts
                    inner = np.arange(counts.sum()) - np.repeat(start, counts)
                    ids = np.where(np.repeat(word >= 0, counts), flat[np.repeat(source, counts) + inner], np.repeat(ids, counts))
                out.append(ids)
            if each is None:
                bounds = np.r_[0, np.cumsum([len(i) for i in out])]
                columns = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(out).astype(np.int32)))]
            else:
                values = [each(ids, b"".join(map(pieces.__getitem__, ids))) for ids in map(np.ndarray.tolist, out)]
                columns = [pa.array(column) for column in zip(*values, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], [str(i) for i in range(len(columns) + 1)])


def _least_count(counts: DataFrame, most: int) -> int:
    """The smallest count that at most ``most`` words reach."""
    words, least = 0, 1 << 62
    for row in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        words += row["words"]
        if words > most:
            break
        least = row["n"]
    return least


def encode(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text", frequent: int = 2_000_000,
           each: Callable[[list[int], bytes], tuple] | None = None, fields: str = "ids array<int>") -> DataFrame:
    """(``key``, ids) of every row's whole text; null texts have no ids.

    ``each`` is called with the ids of each text and the bytes they decode to, in the task that has them,
    and returns the values of the columns ``fields``, which then stand in the place of the ids.

    ``frequent`` distinct words are merged ahead, which bounds what every task holds; it changes the
    speed and never the result."""
    spark = docs.sparkSession
    share_code(spark)
    merges = Merges(ranks)
    texts = docs.select(F.col(text).alias("text"))
    counts = stored(texts.mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    top = counts.where(F.col("n") >= _least_count(counts, frequent))
    # The words are few bytes and much work: Spark would leave them in one or two tasks.
    spread = top.select("word").repartition(spark.sparkContext.defaultParallelism)
    known = spread.select("word", let(merges.tables, lambda t: merges.merged(F.col("word"), t)).alias("ids")).toArrow()
    shared = spark.sparkContext.broadcast(KnownWords(ranks, known.column(0), known.column(1)))

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    cut = rows.mapInArrow(lambda b: _cut(b, WordTable(shared.value)), f"key {kind}, ids array<int>, words array<string>")
    found = cut.select("key", "ids", let(merges.tables, lambda t: F.transform("words", lambda w: merges.merged(w, t))).alias("found"))
    pieces = spark.sparkContext.broadcast({rank: token for token, rank in ranks.items()} if each else {})
    return found.mapInArrow(lambda b: _fill(b, pieces.value, each), f"key {kind}, {fields}").withColumnRenamed("key", key)


def _join_pieces(batches: Iterator[pa.RecordBatch], pieces: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        last = batch.num_columns - 1
        for first in range(0, batch.num_rows, 256):
            part = batch.slice(first, 256)
            texts = [b"".join(map(pieces.__getitem__, ids.values.to_numpy().tolist())) for ids in part.column(last)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "bytes"])


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded``, whose last column ``ids`` is an array without nulls, with the decoded ``bytes`` added.
    An id without a rank raises an error."""
    share_code(encoded.sparkSession)
    pieces = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(lambda b: _join_pieces(b, pieces.value), f"{fields}, bytes binary")
