"""Document fingerprints by winnowing.

Every run of ``gram`` characters gets a rolling hash; of every ``window`` consecutive hashes the
smallest is chosen, the rightmost of equal ones, and kept with its position. Two texts that share a
passage of at least ``gram + window - 1`` characters therefore share a chosen hash.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.workers import share_code

GRAM, WINDOW = 16, 64
_FACTOR = 0x9E3779B97F4A7C15


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_hashes(codes: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """A 32-bit hash of every run of ``gram`` characters, built from runs of doubling length. A shorter
    text is one run; an empty one has none."""
    gram = min(gram, len(codes))
    if not gram:
        return np.zeros(0, np.uint64)
    block, size = codes.astype(np.uint64) + np.uint64(1), 1
    done, length = None, 0
    while True:
        if gram & size:
            # The runs so far, followed by the block that starts where they end.
            done = block if done is None else done[: len(block) - length] * np.uint64(pow(_FACTOR, size, 1 << 64)) + block[length:]
            length += size
        if length == gram:
            break
        block = block[:-size] * np.uint64(pow(_FACTOR, size, 1 << 64)) + block[size:]
        size *= 2
    done = (done ^ (done >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return done >> np.uint64(32)


def winnow(codes: np.ndarray, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The chosen hashes and their positions, in text order."""
    hashes = gram_hashes(codes, gram)
    if not len(hashes):
        return np.zeros(0, np.uint32), np.zeros(0, np.uint32)
    last = np.uint64(0xFFFFFFFF)
    # Hash first, then the distance from the far end: the minimum is the rightmost of equal hashes.
    least = hashes << np.uint64(32) | (last - np.arange(len(hashes), dtype=np.uint64))
    window, span = min(window, len(hashes)), 1
    while span * 2 <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < window:
        least = np.minimum(least[: span - window], least[window - span :])
    chosen = least[np.r_[True, least[1:] != least[:-1]]]
    return (chosen >> np.uint64(32)).astype(np.uint32), (last - (chosen & last)).astype(np.uint32)


def as_text(hashes: np.ndarray, positions: np.ndarray) -> str:
    """Hash and position of each choice as little-endian 32-bit integers, in base64."""
    return base64.b64encode(np.stack([hashes, positions], 1).astype("<u4").tobytes()).decode()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of distinct hashes that two fingerprints have in common, counted in both (twice the
    common ones over the sum of sizes). Two empty fingerprints are alike."""
    if not len(a) and not len(b):
        return 1.0
    a, b = np.unique(a), np.unique(b)
    both = np.concatenate([a, b])
    both.sort()
    return 2.0 * float((both[1:] == both[:-1]).sum()) / (len(a) + len(b))


def fingerprints(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """The ``keep`` columns of every row with its whole text's ``hashes`` and ``positions`` (arrays).
    Null texts count as empty and have none."""
    share_code(docs.sparkSession)
    rows = docs.select(*keep, F.col(text))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[: len(keep)])

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [winnow(characters(t or ""), gram, window) for t in batch.column(len(keep)).to_pylist()]
            lists = [pa.array([x[i] for x in found], pa.list_(pa.int64())) for i in (0, 1)]
            kept = [batch.column(i) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*kept, *lists], [str(i) for i in range(len(keep) + 2)])

    return rows.mapInArrow(chosen, f"{fields}, hashes array<long>, positions array<long>")


def _place(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending bounds are at or below the value, less one, by bisection."""
    if len(bounds) == 1:
        return F.lit(0)
    listed = F.lit(bounds)
    steps = F.sequence(F.lit(1), F.lit(len(bounds).bit_length()))
    start = F.struct(F.lit(0).alias("low"), F.lit(len(bounds)).alias("high"))

    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state["low"] + state["high"]) / 2).cast("int")
        right = (middle > state["low"]) & (F.get(listed, middle) <= value)
        return F.struct(
            F.when(right, middle).otherwise(state["low"]).alias("low"),
            F.when(right | (middle == state["low"]), state["high"]).otherwise(middle).alias("high"),
        )

    return F.aggregate(steps, start, halve, lambda s: s["low"])


def with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (part, ahead, id, text) dealt out by ranges of ids and sorted, so that each text is followed
    by the next one. The first text of a range also ends the range before it, marked ``ahead``; the
    first of all ends the last range. Rows without an id come first; null texts are empty."""
    spark = docs.sparkSession
    least = -(1 << 63)
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(least)).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = rows.agg(F.percentile_approx("id", [i / parts for i in range(parts)], 20 * parts), F.min("id")).first()
    bounds = sorted({*(cuts[0] or []), least if cuts[1] is None else cuts[1]})
    part = _place(F.col("id"), bounds)
    before = F.when(F.lit(bounds)[part] == F.col("id"), F.pmod(part - 1, F.lit(len(bounds))))
    copies = F.array_compact(F.array(
        F.struct(part.cast("int").alias("part"), F.lit(False).alias("ahead")),
        F.when(before.isNotNull(), F.struct(before.cast("int").alias("part"), F.lit(True).alias("ahead"))),
    ))
    dealt = rows.select(F.explode(copies).alias("to"), "id", "text").select("to.*", "id", "text")
    return dealt.repartitionById(len(bounds), F.col("part")).sortWithinPartitions("part", "ahead", "id", "text")


def _compare(batches: Iterator[pa.RecordBatch], gram: int, window: int) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    waiting = None
    for batch in batches:
        out: list[tuple] = []
        for part, ahead, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if ahead and waiting is None:
                continue
            codes = characters(text)
            mine = winnow(codes, gram, window)
            if waiting is not None:
                key0, codes0, print0 = waiting
                half = len(codes0) // 2
                edited = np.concatenate([codes0[: len(codes0) - half], codes[:half]])
                other = winnow(edited, gram, window)
                digest = hashlib.sha256(edited.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass"))
                out.append((key0, len(codes0), digest.hexdigest(), as_text(*print0), as_text(*other),
                            likeness(print0[0], other[0]), likeness(print0[0], mine[0])))
            waiting = None if ahead else (key, codes, mine)
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names)


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprints of every text and of an edited copy whose last half is replaced by the start of the
    next text (in order of ids; the first follows the last), with the likeness of the two and that of
    the text and its successor: a check of how fingerprints react to edits."""
    share_code(docs.sparkSession)
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    found = with_next(docs, key, text).mapInArrow(lambda b: _compare(b, gram, window), schema)
    return found.withColumn("doc_id", F.when(F.col("doc_id") != -(1 << 63), F.col("doc_id")))
