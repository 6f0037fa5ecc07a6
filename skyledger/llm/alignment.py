"""Alignment of two tokenizers over a corpus.

Both tokenizers cut the same bytes. Where a token of both ends, a group ends; tokens whose byte ranges
overlap are linked. A pair of ids counts as often as it is linked in the corpus.

1. Documents are grouped by their full text. Each distinct text is tokenized and aligned once.
2. Pairs are counted over the distinct texts, weighted by their copies.
3. Every text's links are looked up in these counts, and the measures go back to its documents.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyledger.llm.tokens import byte_letters, encoder, read_text
from skyledger.llm.workers import join_hot, share_code, stored

#: Characters of the aligned pieces of text that a process remembers from one text to the next.
KNOWN_LENGTH = 1 << 22

#: Pairs whose counts tasks hold; texts' links to less frequent pairs are looked up in a join.
HELD_PAIRS = 1 << 20

MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


@dataclass(slots=True, eq=False)
class Aligned:
    """A stretch of text that both tokenizers cut apart from its neighbours. ``links`` holds a 64-bit code
    for each link: the first tokenizer's id in the upper half, the second's in the lower."""

    groups: str
    links: bytes
    n_a: int
    n_b: int
    n_groups: int


def link(a: list[int], b: list[int], a_lengths: list[int], b_lengths: list[int]) -> Aligned:
    """Align two token sequences that cover the same bytes, given the tokens' lengths in bytes."""
    if len(a) == len(b) == 1:
        return Aligned(f"{a[0]}|{b[0]}", (a[0] << 32 | b[0]).to_bytes(8, "little"), 1, 1, 1)
    links, groups = [], []
    i = j = first_a = first_b = 0
    a_end, b_end = a_lengths[0], b_lengths[0]
    while True:
        links.append(a[i] << 32 | b[j])
        step_a, step_b = a_end <= b_end, b_end <= a_end
        i, j = i + step_a, j + step_b
        if step_a and step_b:
            groups.append(f"{','.join(map(str, a[first_a:i]))}|{','.join(map(str, b[first_b:j]))}")
            first_a, first_b = i, j
            if i == len(a):
                return Aligned(";".join(groups), np.array(links, "<u8").tobytes(), len(a), len(b), len(groups))
        if step_a:
            a_end += a_lengths[i]
        if step_b:
            b_end += b_lengths[j]


class Aligner:
    """Aligns texts, each with a space before it. Remembers the words it has met."""

    def __init__(self, tokenizer: str, pieces: bytes):
        self.first = encoder(tokenizer)
        self.second = SentencePieceProcessor(model_proto=pieces)
        values = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.first_bytes = {
            i: bytes(values[c] for c in token) if all(c in values for c in token) else token.encode()
            for token, i in self.first.tokenizer.get_vocab().items()
        }
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [
            bytes([int(name[3:5], 16)]) if self.second.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        # Texts can be cut where neither tokenizer joins the characters on both sides: between a word and the
        # space, line break or mark after it. The fewer marks words carry, the more of them are known.
        self.cuts = self.first.splits and not any(re.search("[^▁]▁|\n|[A-Za-z][.,]", name) for name in names)
        self.split = re.compile(r"(?=[ \n.,])(?:(?<=[A-Za-z])|(?<=\S)(?=[ \n]))" if self.cuts else r"(?!)").split
        self.known: dict[str, Aligned | None] = {}
        self.length = 0

    def learn(self, pieces: list[str]) -> None:
        """Align new pieces of text. Those that the tokens of one tokenizer don't spell are known as None."""
        raw = [piece.encode() for piece in pieces]
        first = self.first.piece_ids(raw) if self.first.splits else map(self.first.plain, pieces)
        # The second tokenizer puts a space before its input. In a piece from inside a text that space is kept
        # apart by a line break, and both are dropped; a whole text starts with it.
        skip = 2 if self.cuts else 0
        second = self.second.encode(["\n" + p if self.cuts else p[1:] for p in pieces], num_threads=1)
        for piece, whole, a, b in zip(pieces, raw, first, second, strict=True):
            b = b[skip:]
            a_parts, b_parts = [self.first_bytes[i] for i in a], [self.second_bytes[i] for i in b]
            spelled = b"".join(a_parts) == whole == b"".join(b_parts)
            self.known[piece] = link(a, b, list(map(len, a_parts)), list(map(len, b_parts))) if spelled else None
            self.length += len(piece)

    def text(self, text: str) -> list[Aligned] | None:
        """The aligned pieces of a text, or None if the tokens of one tokenizer don't spell it."""
        if self.length > KNOWN_LENGTH:
            self.known.clear()
            self.length = 0
        pieces = self.split(" " + text)
        if new := list(set(pieces).difference(self.known)):
            self.learn(new)
        found = [self.known[piece] for piece in pieces]
        return None if None in found else found


@functools.lru_cache(maxsize=1)
def aligner(tokenizer: str, pieces: bytes) -> Aligner:
    """The worker process's aligner; tasks that follow one another share what it knows."""
    return Aligner(tokenizer, pieces)


_ALIGNED = "text_hash binary, copies long, n_a long, n_b long, n_groups long, n_links long, pairs binary, times binary, groups string"


def _align(batches: Iterator[pa.RecordBatch], tokenizer: str, pieces: bytes, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    align = aligner(tokenizer, pieces).text
    rows: list[tuple] = []
    size = 0

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)], schema=schema)

    for batch in batches:
        for key, copies, text in zip(*batch.columns, strict=True):
            found = align(text.as_py())
            if found is None:
                continue
            codes = np.frombuffer(b"".join([f.links for f in found]), "<u8")
            pairs, times = np.unique(codes, return_counts=True)
            rows.append((
                key.as_py(), copies.as_py(), sum([f.n_a for f in found]), sum([f.n_b for f in found]),
                sum([f.n_groups for f in found]), len(codes), pairs.tobytes(), times.astype("<u4").tobytes(),
                ";".join([f.groups for f in found]),
            ))
            size += len(rows[-1][-1])
            if size > 1 << 22:
                yield batch_of(rows)
                rows, size = [], 0
    if rows:
        yield batch_of(rows)


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of a batch of aligned texts, how often each occurs in its text, and the text's row."""
    pairs = np.frombuffer(b"".join(batch.column("pairs").to_pylist()), "<u8").astype(np.int64)
    times = np.frombuffer(b"".join(batch.column("times").to_pylist()), "<u4").astype(np.int64)
    lengths = [len(v) // 4 for v in batch.column("times").to_pylist()]
    return pairs, times, np.repeat(np.arange(len(lengths)), lengths)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of each batch with their numbers of links in the corpus."""
    for batch in batches:
        pairs, times, row = _links(batch)
        found, where = np.unique(pairs, return_inverse=True)
        counts = np.zeros(len(found), np.int64)
        np.add.at(counts, where, times * batch.column("copies").to_numpy()[row])
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["pair", "n"])


def _measure(batches: Iterator[pa.RecordBatch], table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """For every text the sums over its links to held pairs, and a row for each of its other pairs."""
    held, counts, best = table
    for batch in batches:
        pairs, times, row = _links(batch)
        at = np.minimum(np.searchsorted(held, pairs), len(held) - 1)
        known = held[at] == pairs
        sums = np.zeros((2, batch.num_rows), np.int64)
        np.add.at(sums[0], row[known], (times * counts[at])[known])
        np.add.at(sums[1], row[known], (times * best[at])[known])
        rest = ~known
        rows = np.r_[np.arange(batch.num_rows), row[rest]]
        other = np.arange(len(rows)) < batch.num_rows
        yield pa.RecordBatch.from_arrays([
            batch.column("text_hash").take(pa.array(rows)),
            pa.array(np.r_[sums[0], np.zeros(rest.sum(), np.int64)]), pa.array(np.r_[sums[1], np.zeros(rest.sum(), np.int64)]),
            pa.array(np.r_[np.zeros(batch.num_rows, np.int64), pairs[rest]], mask=other),
            pa.array(np.r_[np.zeros(batch.num_rows, np.int64), times[rest]]),
        ], ["text_hash", "count_sum", "n_best", "pair", "times"])


def align_texts(docs: DataFrame, tokenizer_path: str, pieces_path: str, text: str = "text") -> DataFrame:
    """One row per distinct text that both tokenizers spell: ``text_hash`` (SHA-256), ``copies``, numbers of
    tokens, groups and links, ``groups`` (``a1,a2|b1;a3|b2``: ids of both, in order), and the distinct linked
    pairs with their numbers, as little-endian integers. Texts that are null, empty or not valid UTF-8, or
    that a tokenizer's tokens don't spell, have no row."""
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = docs.sparkSession
    share_code(spark)
    with open(pieces_path, "rb") as file:
        files = spark.sparkContext.broadcast((read_text(tokenizer_path), file.read()))
    schema = to_arrow_schema(spark.createDataFrame([], _ALIGNED).schema)
    texts = docs.select(F.col(text).alias("text")).where("text != '' and is_valid_utf8(text)").groupBy("text").agg(F.count("*").alias("copies"))
    return texts.select(_hash("text"), "copies", "text").mapInArrow(lambda b: _align(b, *files.value, schema), _ALIGNED)


def _hash(text: str) -> Column:
    return F.unhex(F.sha2(F.col(text), 256)).alias("text_hash")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus join each pair of ids: ``pair`` (the first id times 2^32 plus the
    second), ``n``, and ``best``, whether no other pair of the second id has more."""
    pairs = aligned.select("copies", "pairs", "times").mapInArrow(_count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = stored(pairs.withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)), "pairs")
    # One row per id of the second vocabulary.
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))
    return pairs.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_documents(
    docs: DataFrame, tokenizer_path: str, pieces_path: str, key: str = "doc_id", text: str = "text",
    groups: Callable[[Column], Column] = lambda groups: groups,
) -> DataFrame:
    """Align all documents' texts, each with a space before it, under a byte-level BPE tokenizer (A, a file of
    the ``tokenizers`` library) and a ``sentencepiece`` model (B, which adds the space itself).

    One row per document: ``key``, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` (links
    whose pair is the most frequent of its B id in the corpus, ties included), ``count_sum`` (the corpus-wide
    counts of all its links' pairs, added up) and ``groups``, or what the argument ``groups`` makes of it
    before it is stored. Texts without a row in :func:`align_texts` have zeros and empty groups. Repeated
    rows count as documents of their own, rows without a key too."""
    spark = docs.sparkSession
    found = align_texts(docs, tokenizer_path, pieces_path, text)
    found = stored(found.withColumn("groups", groups(F.col("groups"))), "aligned")
    pairs = stored(count_pairs(found), "pair-counts")

    # The most frequent pairs, down to the power of two that HELD_PAIRS of them reach.
    bits = {r["bits"]: r["count"] for r in pairs.groupBy(F.length(F.bin("n")).alias("bits")).count().collect()}
    power, held = max(bits, default=0), 0
    while power > 0 and (held := held + bits.get(power, 0)) <= HELD_PAIRS:
        power -= 1
    least = 1 << power
    frequent = pairs.where(F.col("n") >= least).orderBy("pair").toArrow()
    table = tuple(np.r_[frequent.column(c).to_numpy().astype(np.int64), -1] for c in ("pair", "n", "best"))
    table = spark.sparkContext.broadcast((np.r_[table[0][:-1], np.iinfo(np.int64).max], *table[1:]))

    sums = found.select("text_hash", "pairs", "times").mapInArrow(
        lambda b: _measure(b, table.value), "text_hash binary, count_sum long, n_best long, pair long, times long"
    )
    rare = sums.where("pair is not null").select("text_hash", "pair", "times").join(pairs.where(F.col("n") < least), "pair").select(
        "text_hash", (F.col("times") * F.col("n")).alias("count_sum"), (F.col("times") * F.col("best").cast("long")).alias("n_best")
    )
    sums = sums.where("pair is null").select("text_hash", "count_sum", "n_best").unionByName(rare)
    sums = sums.groupBy("text_hash").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    measured = stored(found.join(sums, "text_hash").select("text_hash", "copies", *MEASURES, "groups"), "measures")

    rows = stored(docs.select(F.col(key).alias("key"), _hash(text)), "text-hashes")
    return join_hot(rows, measured, "text_hash", "copies", rows.count()).select(
        F.col("key").alias(key), *[F.coalesce(m, F.lit(0)).alias(m) for m in MEASURES], F.coalesce("groups", F.lit("")).alias("groups")
    )
