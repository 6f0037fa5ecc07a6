"""Shards: whole, even and alike in their mixture of sources."""

from __future__ import annotations

from collections import Counter

import pytest

from skyledger.llm import queries, sharding

SCHEMA = "doc_id long, source string, text string, shard string, _block int"


def _rows(n):
    # Half of the rows come from one source; some have none.
    return [(i, "hot" if i % 2 else [None, "a", "b"][i // 2 % 3], f"text {i}", "clash", i) for i in range(n)]


def _check(places, n, shards):
    per_shard = Counter(r["shard"] for r in places)
    assert sum(per_shard.values()) == n
    assert set(per_shard) <= set(range(shards))
    counts = [per_shard[s] for s in range(shards)]
    assert max(counts) - min(counts) <= 1
    assert {(r["shard"], r["slot"]) for r in places} == {(s, i) for s in per_shard for i in range(per_shard[s])}


@pytest.mark.parametrize(("n", "shards"), [(0, 4), (3, 7), (1000, 1), (1003, 7)])
def test_shards_are_even_and_slots_have_no_gaps(spark, n, shards):
    places = sharding.assign_shards(spark.createDataFrame(_rows(n), SCHEMA), shards).collect()
    _check(places, n, shards)
    assert sorted(r["doc_id"] for r in places) == list(range(n))


def test_order_equals_a_plain_interleaving(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 50)
    rows, shards = _rows(1003), 7
    got = {r["doc_id"]: (r["shard"], r["slot"]) for r in sharding.assign_shards(spark.createDataFrame(rows, SCHEMA), shards, seed=5).collect()}
    hashes = {r[0]: r[1] for r in spark.range(1003).selectExpr("id", "xxhash64(5, cast(id as string))").collect()}
    order = []
    for source in {r[1] for r in rows}:
        mine = sorted((hashes[r[0]], r[0]) for r in rows if r[1] == source)
        order += [((i + 0.5) / len(mine), "" if source is None else "=" + source, key) for i, (_, key) in enumerate(mine)]
    want, slots = {}, Counter()
    for i, (_, _, key) in enumerate(sorted(order)):
        shard = i * shards // len(order)
        want[key] = (shard, slots[shard])
        slots[shard] += 1
    assert got == want


def test_every_shard_has_the_mixture_of_the_whole(spark):
    rows, shards = _rows(2400), 8
    source = {r[0]: r[1] for r in rows}
    whole = Counter(source.values())
    found = Counter((r["shard"], source[r["doc_id"]]) for r in sharding.assign_shards(spark.createDataFrame(rows, SCHEMA), shards).collect())
    for name, n in whole.items():
        for shard in range(shards):
            assert abs(found[shard, name] - n / shards) <= len(whole)


def test_repeated_rows_and_rows_without_a_key_have_slots_of_their_own(spark):
    rows = [(None, None, None, "x", 0)] * 40 + [(1, "a", "t", "x", 0)] * 30
    places = sharding.assign_shards(spark.createDataFrame(rows, SCHEMA), 6).collect()
    _check(places, 70, 6)
    assert Counter(r["doc_id"] for r in places) == {None: 40, 1: 30}


def test_written_shards_hold_whole_documents_in_order(spark, scratch):
    docs = spark.createDataFrame(_rows(100), SCHEMA)
    sharding.write_shards(docs, scratch + "/shards", 3)
    back = spark.read.parquet(scratch + "/shards").collect()
    assert {(r["doc_id"], r["source"], r["text"], r["_block"]) for r in back} == {(a, b, c, e) for a, b, c, _, e in _rows(100)}
    _check(back, 100, 3)


def test_registered_query_keeps_every_document(spark, sf0001):
    import zlib

    docs = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = queries.document_shards(spark, sf0001).collect()
    _check(found, len(docs), 24)
    assert {(r["doc_id"], r["size"], r["text_crc32"], r["law"], r["grown_shard"]) for r in found} == {
        (k, len(t) + 8, zlib.crc32(t), "rows", None) for k, t in docs.items()
    }
