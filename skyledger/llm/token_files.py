"""Token ids in compact files: a static range asymmetric numeral system (rANS).

A table of token files has one row per segment, a run of whole documents of a few million ids in order
of their keys. A segment holds one frequency table, shared by its blocks. Each block of ids is coded on
its own by many interleaved states, which numpy advances together; it carries a checksum of its ids and
checkpoints from which decoding can also start. So blocks, and parts of blocks, decode in parallel.

Columns of a segment: ``part`` and ``segment`` (their order is the order of ids), ``start`` (ids before it
in its part), ``keys`` and ``lengths`` of its documents, ``symbols`` and ``shares`` (the frequency table),
and ``blocks``: ``n`` ids, ``words`` (the coded stream), ``crc32`` and ``checkpoints``, each with the
position in ``words`` and the states before that step.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.tokens import encoded, read_text
from skyledger.llm.workers import share_code

#: Interleaved states of a block, ids of a full block, steps between checkpoints, ids of a segment.
LANES, BLOCK_IDS, CHECKPOINT_STEPS, SEGMENT_IDS = 1024, 1 << 18, 64, 1 << 22
SCALE_BITS = 22
_FLOOR = np.uint64(1 << 31)

SCHEMA = (
    "part int, segment int, start long, keys array<long>, lengths array<long>, symbols binary, shares binary, "
    "blocks array<struct<n: int, words: binary, crc32: long, checkpoints: array<struct<position: int, states: binary>>>>"
)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their shares, which are at least 1 and add up to 2^SCALE_BITS."""
    symbols, counts = np.unique(ids, return_counts=True)
    total = 1 << SCALE_BITS
    shares = np.maximum(1, counts * (total - len(symbols)) // max(1, counts.sum())).astype(np.int64)
    if len(shares):
        shares[shares.argmax()] += total - shares.sum()
    return symbols.astype(np.uint32), shares.astype(np.uint32)


def encode_block(ids: np.ndarray, symbols: np.ndarray, shares: np.ndarray) -> dict:
    """Code ids from the last to the first, so that decoding runs forward. The id at place i belongs to
    state i mod LANES; a state that would overflow first hands 32 bits to the stream."""
    share = shares.astype(np.uint64)
    begin = np.cumsum(share) - share
    code = np.searchsorted(symbols, ids)
    states = np.full(LANES, _FLOOR, np.uint64)
    stream, size, marks = [], 0, []
    steps = -(-len(ids) // LANES)
    for step in range(steps - 1, -1, -1):
        now = code[step * LANES : (step + 1) * LANES]
        f, x = share[now], states[: len(now)]
        full = x >= (f << np.uint64(63 - SCALE_BITS))
        if full.any():
            out = (x[full] & np.uint64(0xFFFFFFFF)).astype("<u4")
            stream.append(out[::-1])
            size += len(out)
            x = np.where(full, x >> np.uint64(32), x)
        over = x // f
        states[: len(now)] = (over << np.uint64(SCALE_BITS)) + (x - over * f) + begin[now]
        if step % CHECKPOINT_STEPS == 0:
            marks.append((size, states.astype("<u8").tobytes()))
    words = np.concatenate(stream)[::-1] if stream else np.zeros(0, "<u4")
    return {
        "n": len(ids), "words": words.tobytes(), "crc32": zlib.crc32(ids.astype("<u4").tobytes()),
        "checkpoints": [{"position": size - at, "states": s} for at, s in reversed(marks)],
    }


class BlockDecoder:
    """Decodes the blocks of one segment."""

    def __init__(self, symbols: np.ndarray, shares: np.ndarray):
        self.symbols, self.share = symbols, shares.astype(np.uint64)
        self.begin = np.cumsum(self.share) - self.share
        self.slot = np.repeat(np.arange(len(shares), dtype=np.int32), shares)

    def decode(self, block: dict, checkpoint: int = 0, count: int | None = None) -> np.ndarray:
        """The block's ids from a checkpoint on: ``count`` checkpoints' worth, or all that follow.
        A whole block is checked against its checksum."""
        words = np.frombuffer(block["words"], "<u4").astype(np.uint64)
        first = checkpoint * CHECKPOINT_STEPS * LANES
        end = block["n"] if count is None else min(block["n"], first + count * CHECKPOINT_STEPS * LANES)
        if not block["n"]:
            return np.zeros(0, np.uint32)
        at = block["checkpoints"][checkpoint]["position"]
        states = np.frombuffer(block["checkpoints"][checkpoint]["states"], "<u8").astype(np.uint64)
        out = np.empty(end - first, np.int32)
        low = np.uint64((1 << SCALE_BITS) - 1)
        for i in range(0, end - first, LANES):
            x = states[: min(LANES, end - first - i)]
            place = x & low
            code = self.slot[place]
            x = self.share[code] * (x >> np.uint64(SCALE_BITS)) + place - self.begin[code]
            short = np.flatnonzero(x < _FLOOR)
            x[short] = (x[short] << np.uint64(32)) | words[at : at + len(short)]
            at += len(short)
            states[: len(x)] = x
            out[i : i + len(x)] = code
        ids = self.symbols[out]
        if not checkpoint and count is None and zlib.crc32(ids.astype("<u4").tobytes()) != block["crc32"]:
            raise ValueError("a block of token ids does not match its checksum")
        return ids


def _segment(part: int, number: int, start: int, keys: list, texts: list[np.ndarray]) -> dict:
    ids = np.concatenate(texts)
    symbols, shares = frequency_table(ids)
    return {
        "part": part, "segment": number, "start": start, "keys": keys, "lengths": [len(t) for t in texts],
        "symbols": symbols.astype("<u4").tobytes(), "shares": shares.astype("<u4").tobytes(),
        "blocks": [encode_block(ids[i : i + BLOCK_IDS], symbols, shares) for i in range(0, len(ids), BLOCK_IDS)],
    }


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    part, number, start, size = TaskContext.get().partitionId(), 0, 0, 0
    keys: list = []
    texts: list[np.ndarray] = []
    for batch in batches:
        for key, ids in zip(batch.column(0).to_pylist(), encoded(batch.column(1), tokenizer), strict=True):
            keys.append(key)
            texts.append(np.append(ids, np.uint32(end_id)))
            size += len(texts[-1])
            if size >= SEGMENT_IDS:
                yield pa.RecordBatch.from_pylist([_segment(part, number, start, keys, texts)], schema)
                number, start, size, keys, texts = number + 1, start + size, 0, [], []
    if keys:
        yield pa.RecordBatch.from_pylist([_segment(part, number, start, keys, texts)], schema)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, key: str = "doc_id", text: str = "text", end_id: int = 0) -> None:
    """Encode every whole text (null: empty), append ``end_id`` to each, and write the ids to ``path`` in
    ascending order of ``key``, nulls first and equal keys in order of their texts."""
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = docs.sparkSession
    share_code(spark)
    tokenizer = spark.sparkContext.broadcast(read_text(tokenizer_path))
    schema = to_arrow_schema(spark.createDataFrame([], SCHEMA).schema)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = rows.repartitionByRange(parts, "key").sortWithinPartitions("key", "text")
    coded = ordered.mapInArrow(lambda b: _encode(b, tokenizer.value, end_id, schema), SCHEMA)
    # The streams are dense already; compressing them again would only take time.
    coded.write.option("compression", "uncompressed").parquet(path)


def _decode(batches: Iterator[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            decoder = BlockDecoder(np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["shares"], "<u4"))
            ids = np.concatenate([decoder.decode(block) for block in row["blocks"]])
            lengths = np.array(row["lengths"], np.int64)
            bounds = np.r_[0, np.cumsum(lengths)]
            raw = ids.astype("<u4").tobytes()
            texts = [raw[4 * a : 4 * b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            columns = [
                pa.array([row["part"]] * len(texts), pa.int32()), pa.array(row["keys"], pa.int64()),
                pa.array(row["start"] + bounds[:-1]), pa.array(lengths), pa.array([zlib.crc32(t) for t in texts], pa.int64()),
            ]
            if with_ids:
                columns.append(pa.array(texts, pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["part", "key", "start", "n", "crc", "ids"][: len(columns)])


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """One row per document from files of :func:`write_token_files`: ``key``, ``start`` (ids of all
    documents before it), ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids`` as little-endian 32-bit
    integers. A damaged block raises an error."""
    share_code(spark)
    segments = spark.read.schema(SCHEMA).parquet(path)
    totals = segments.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    schema = "part int, key long, start long, n long, crc long" + ", ids binary" * with_ids
    found = segments.mapInArrow(lambda b: _decode(b, with_ids), schema).join(before, "part")
    return found.select(
        F.col("key").alias(key), (F.col("start") + F.col("before")).alias("start"), F.col("n").alias("n_tokens"),
        F.col("crc").alias("ids_crc32"), *["ids"] * with_ids,
    )
