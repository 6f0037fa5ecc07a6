"""Alignment of two tokenizers, against a plain version that works text by text."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyledger.llm import alignment, queries
from skyledger.llm.tokens import byte_letters, tokenizer_file

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def plain_tokens(text, first, second):
    """((id, bytes), ...) of both tokenizers over a space and the text."""
    values = {c: b for b, c in enumerate(byte_letters())}
    a = first.encode(" " + text, add_special_tokens=False)
    b = second.encode(text)
    names = [second.id_to_piece(i) for i in b]
    return (
        [(i, bytes(values[c] for c in t)) for i, t in zip(a.ids, a.tokens, strict=True)],
        [(i, bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode()) for i, n in zip(b, names, strict=True)],
    )


def spans(tokens):
    at, out = 0, []
    for i, raw in tokens:
        out.append((i, at, at + len(raw)))
        at += len(raw)
    return out


def plain_alignment(docs):
    """The measures of (key, text) rows, from all pairs of overlapping tokens of each text."""
    first = Tokenizer.from_file(tokenizer_file(FILES[0]))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=tokenizer_file(FILES[1]))
    rows, counts = [], Counter()
    for key, text in docs:
        a, b = plain_tokens(text, first, second) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            rows.append((key, [], [], [], ""))
            continue
        a, b = spans(a), spans(b)
        links, near = [], 0
        for i, start, end in a:
            while b[near][2] <= start:
                near += 1
            at = near
            while at < len(b) and b[at][1] < end:
                links.append((i, b[at][0]))
                at += 1
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups, start = [], 0
        by_end = [{}, {}]
        for side, tokens in enumerate((a, b)):
            position = 0
            for i, _, end in tokens:
                while ends[position] < end:
                    position += 1
                by_end[side].setdefault(ends[position], []).append(str(i))
        groups = [f"{','.join(by_end[0][e])}|{','.join(by_end[1][e])}" for e in ends]
        counts.update(links)
        rows.append((key, a, b, links, ";".join(groups)))
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return sorted((
        key, len(a), len(b), groups.count(";") + 1 if groups else 0, len(links),
        sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups,
    ) for key, a, b, links, groups in rows)


def odd_texts():
    rng = random.Random(4)
    parts = ["the", "Straße", " ", "  ", "   ", "\n", "\n\n", "\t", "\r\n", "'s", "42", "…", "日本語", "é", " ", "<s>", "<|endoftext|>", "a" * 40, "🙂", ".", "\x1f", "　"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(300)]
    return [None, "", " ", "\n", "a▁b", "\0", "x" * 5000, "word " * 2000, "﻿mark", *texts, *texts[:100], *["same text"] * 50]


@pytest.mark.parametrize("held", [0, 40, 1 << 20])
def test_odd_texts_equal_the_plain_version(spark, monkeypatch, held):
    monkeypatch.setattr(alignment, "HELD_PAIRS", held)
    docs = list(enumerate(odd_texts()))
    rows = spark.createDataFrame([(k, t, "clash", 1) for k, t in docs], "doc_id long, text string, pair string, copies int")
    got = alignment.align_documents(rows, *map(tokenizer_file, FILES))
    assert sorted(map(tuple, got.collect())) == plain_alignment(docs)


def test_repeated_rows_and_missing_keys_count_as_documents(spark):
    docs = [(None, "one two")] * 3 + [(7, "one two")] * 2
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    got = [tuple(r) for r in alignment.align_documents(rows, *map(tokenizer_file, FILES)).collect()]
    assert Counter(g[0] for g in got) == {None: 3, 7: 2}
    assert {g[1:] for g in got} == {r[1:] for r in plain_alignment([(0, t) for _, t in docs])}


def test_no_documents(spark):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), *map(tokenizer_file, FILES)).count() == 0


def test_registered_query_equals_the_plain_version(spark, sf0001):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    want = [(*r[:-1], sha256(r[-1].encode()).hexdigest() if r[-1] else "") for r in plain_alignment(docs)]
    assert sorted(map(tuple, queries.document_token_alignment(spark, sf0001).collect())) == want
