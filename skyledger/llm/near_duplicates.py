"""Near-duplicate documents with min-max hashing.

A document is the set of its distinct word shingles. Each of many hash functions gives two signature
values: the smallest and the largest hash of the set. Two sets agree in either with a probability equal
to their similarity (common shingles over all shingles), so half the hash evaluations do. Documents that
agree in all values of a band meet in a bucket. The chance to miss a pair with similarity 0.8 in all
bands is below one in a million, and smaller for closer pairs.

Groups of copies may be very large, so no step lists their pairs:

* Documents with equal sets form a class, and only one of them goes on.
* In a bucket, signatures tell which documents have a possible partner there. Large buckets are split
  into pairs of blocks, which many tasks work on.
* Full shingle sets then confirm links. A document that is already tied to the bucket's main cluster
  needs no comparisons of its own: any pair that could still join clusters has a member outside it. Only
  links that join two clusters are returned, at most one per document.

Connected documents form a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.workers import binary_rows, mix, runs_of, share_code, stored, text_blocks, word_hashes
from skyledger.operators.graph import connected_components

BANDS, ROWS = 36, 5
VALUES = BANDS * ROWS
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, VALUES // 2, np.uint64) * np.uint64(2) + np.uint64(1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

#: Members of a bucket that are compared in one task at most, from each side.
BLOCK = 1024


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a block. A text with fewer words than
    ``width`` has one shingle, all its words; one without words has none."""
    words, bounds = word_hashes(data, offsets)
    n = len(words) - width + 1
    shingles = np.zeros(max(n, 0), np.uint64)
    for i in range(width if n > 0 else 0):
        shingles = shingles * _SPREAD + words[i : i + n]
    shingles = mix(shingles)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= width:
            sets.append(np.unique(shingles[a : b - width + 1]))
        else:
            whole = np.zeros(int(b > a), np.uint64) + np.uint64(b - a)
            for word in words[a:b]:
                whole = whole * _SPREAD + word
            sets.append(mix(whole))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One byte of the smallest and of the largest hash under each function, for sets that are not empty."""
    flat = np.concatenate(sets)
    starts = np.r_[0, np.cumsum([len(s) for s in sets])[:-1]]
    out = np.empty((len(sets), VALUES), np.uint8)
    for i, factor in enumerate(_FACTORS):
        hashes = flat * factor
        out[:, 2 * i] = np.minimum.reduceat(hashes, starts) * _SPREAD >> np.uint64(56)
        out[:, 2 * i + 1] = np.maximum.reduceat(hashes, starts) * _SPREAD >> np.uint64(56)
    return out


def _sign(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_blocks(batch.column(1)):
            sets = shingle_sets(data, offsets, width)
            sizes = np.array([len(s) for s in sets])
            signed = np.flatnonzero(sizes)
            rows: list[bytes | None] = [None] * len(sets)
            if len(signed):
                for i, row in zip(signed.tolist(), signatures([sets[i] for i in signed]), strict=True):
                    rows[i] = row.tobytes()
            one = np.array([np.bitwise_xor.reduce(s * _SPREAD) if len(s) else 0 for s in sets], np.uint64)
            two = np.array([mix(s).sum(dtype=np.uint64) if len(s) else 0 for s in sets], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), pa.array(sizes), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), pa.array(rows, pa.binary())],
                ["id", "n", "one", "two", "sig"],
            )


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bucket of each band of each signature: the band's number and its bytes."""
    weights = 1 << (8 * np.arange(ROWS, dtype=np.int64))
    for batch in batches:
        data, _ = binary_rows(batch.column(1))
        keys = data.reshape(-1, BANDS, ROWS).astype(np.int64) @ weights + (np.arange(BANDS, dtype=np.int64) << (8 * ROWS))
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(batch.column(0).to_numpy(), BANDS))], ["bucket", "id"])


def _with_partner(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Of the members of each bucket (or pair of blocks of one) those with a partner whose signature
    agrees in at least ``least`` of all values and that they meet in no earlier band."""
    out: list[tuple] = []
    for group in runs_of(batches, 3):
        data, _ = binary_rows(group.column("sig"))
        signs = data.reshape(-1, VALUES)
        bucket, low, high = (group.column(i)[0].as_py() for i in range(3))
        band, n = bucket >> (8 * ROWS), len(signs)
        wanted = np.zeros(n, bool)
        step = max(1, (1 << 22) // (n * VALUES))
        for i in range(0, n, step):
            alike = np.count_nonzero(signs[i : i + step, None] == signs[None], axis=2) >= least * VALUES
            one, two = np.nonzero(alike)
            one += i
            one, two = one[one < two], two[one < two]
            for j in range(0, len(one), 1 << 14):
                a, b = one[j : j + (1 << 14)], two[j : j + (1 << 14)]
                shared = (signs[a] == signs[b]).reshape(-1, BANDS, ROWS).all(2)
                now = shared.argmax(1) == band
                wanted[a[now]] = wanted[b[now]] = True
        out += [(bucket, low, high, x) for x in group.column("id").to_numpy()[wanted].tolist()]
        if len(out) > 50_000:
            yield _rows(out, ["bucket", "low", "high", "id"])
            out = []
    yield _rows(out, ["bucket", "low", "high", "id"])


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(len(names))], names)


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_blocks(batch.column(1)):
            sets = [s.tobytes() for s in shingle_sets(data, offsets, width)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(sets, pa.binary())], ["id", "set"])


def joining_links(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links with 100 * common >= percent * all that connect what all such links connect."""
    flat = np.concatenate(sets)
    sizes = np.array([len(s) for s in sets])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    values, place = np.unique(flat, return_inverse=True)
    cluster = np.arange(len(ids))
    links, main = [], None
    for i in range(len(ids)):
        if main is not None and cluster[i] == cluster[main]:
            continue
        mine = np.zeros(len(values), bool)
        mine[place[starts[i] : starts[i] + sizes[i]]] = True
        common = np.add.reduceat(mine[place], starts, dtype=np.int64)
        near = np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common))
        for j in near.tolist():
            if cluster[i] != cluster[j]:
                cluster[cluster == cluster[j]] = cluster[i]
                links.append((ids[i], ids[j]))
        if main is None and len(near) > 1:
            main = i
    return links


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    links: list[tuple] = []
    for group in runs_of(batches, 3):
        data, offsets = binary_rows(group.column("set"))
        flat = data.view(np.uint64) if data.flags.aligned and not data.ctypes.data % 8 else np.frombuffer(data.tobytes(), np.uint64)
        bounds = (offsets // 8).tolist()
        links += joining_links(group.column("id").to_pylist(), [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], percent)
        if len(links) > 50_000:
            yield _rows(links, ["a", "b"])
            links = []
    yield _rows(links, ["a", "b"])


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """(``key``, n_shingles, component_id, kept) for every row.

    Shingles are ``width`` lower-cased words. Documents are linked if their common shingles are at least
    ``percent`` in 100 of all their shingles (60 or more; the bands suit 80 and above).
    ``component_id`` is the smallest key that links reach, and the row with that key is ``kept``. Null
    texts, and texts without words, have no shingles and no links. Rows without a key are always kept and
    have no component; rows that share a key count as one document."""
    spark = docs.sparkSession
    share_code(spark)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(rows.mapInArrow(lambda b: _sign(b, width), "id long, n long, one long, two long, sig binary"), "signatures")
    classes = stored(
        signed.where("n > 0 and id is not null").groupBy("one", "two", "n").agg(F.min("id").alias("first"), F.any_value("sig").alias("sig")),
        "classes",
    )
    leaders = classes.groupBy(F.col("first").alias("id")).agg(F.any_value("sig").alias("sig"))

    member = leaders.mapInArrow(_bands, "bucket long, id long")
    shared = member.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("id"), blocks).cast("int")
    dealt = (
        member.join(shared, "bucket").select("bucket", "id", block.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id")
        .join(leaders, "id").select("bucket", "low", "high", "id", "sig")
    )
    group = ["bucket", "low", "high"]
    # Three in four of the wanted share is five standard errors below it.
    least = percent / 100 - 5 * (percent / 100 * (1 - percent / 100) / VALUES) ** 0.5
    possible = stored(
        dealt.repartition(*group).sortWithinPartitions(*group)
        .mapInArrow(lambda b: _with_partner(b, least), "bucket long, low long, high long, id long"), "candidates",
    )

    asked = rows.join(possible.select("id").distinct(), "id", "left_semi")
    sets = asked.mapInArrow(lambda b: _sets(b, width), "id long, set binary").where("length(set) > 0")
    links = (
        possible.join(sets, "id").select(*group, "id", "set").repartition(*group).sortWithinPartitions(*group)
        .mapInArrow(lambda b: _confirm(b, percent), "a long, b long")
    )
    component = connected_components(stored(links, "links"), "a", "b")
    named = classes.join(component, F.col("first") == F.col("node"), "left").select(
        "one", "two", "n", F.least("first", F.coalesce("component", "first")).alias("component")
    )
    found = signed.drop("sig").join(named, ["one", "two", "n"], "left")
    name = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), name.alias("component_id"),
        (F.col("id").isNull() | (F.col("id") == name)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``docs``, with all its columns, without the rows that :func:`near_duplicates` does not keep."""
    found = near_duplicates(docs, key, text, width, percent)
    return docs.join(found.where("not kept").select(F.col(key)).distinct(), key, "left_anti").select(*docs.columns)
