"""The tree of conversation beginnings, against a plain version that walks every conversation."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from skyledger.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, top int"


def plain_tree(conversations):
    """Rows of describe_tree for {id: [(role, text), ...]}."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return sorted((
        min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), leaves[node], saved[node],
        sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
    ) for node, m in members.items())


def described(found):
    return sorted(tuple(-1 if v is None else v for v in row) for row in found.collect())


def made_up(seed, n=150):
    """Made-up conversations: bushy beginnings, one long conversation, two that differ at its end, copies."""
    rng = random.Random(seed)
    found = {i: [(rng.choice("ua"), rng.choice(["", "hi", "héllo", "yes"])) for _ in range(rng.randint(1, 7))] for i in range(n)}
    long = [("u", f"turn {i % 7}") for i in range(300)]
    return found | {n: long, n + 1: [*long[:-1], ("a", "x")], n + 2: long[:120], n + 3: long, n + 4: [("ab", "c")], n + 5: [("a", "bc")]}


def table(spark, conversations, seed=0):
    rows = [(c, i if i else None, r or None, t or None, "clash", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(seed).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("part", [8, 1 << 14])
def test_tree_equals_the_plain_version(spark, monkeypatch, part):
    monkeypatch.setattr(prefix_tree, "PART_NODES", part)
    monkeypatch.setattr(prefix_tree, "CHUNK_NODES", 50)
    monkeypatch.setattr(prefix_tree, "BLOCK_TURNS", 16)
    conversations = made_up(1)
    empty = spark.createDataFrame([(900,), (901,), (3,)], "conv_id long")
    want = plain_tree(conversations | {900: [], 901: []})
    assert described(prefix_tree.describe_tree(table(spark, conversations), empty)) == want


def test_no_conversations_and_rows_without_an_id(spark):
    rows = spark.createDataFrame([(None, 1, "u", "lost", "", 0)], SCHEMA)
    assert prefix_tree.describe_tree(rows).collect() == []


def test_repeated_rows_are_turns_of_their_own(spark):
    rows = spark.createDataFrame([(5, 0, "u", "hi", "", 0)] * 3 + [(6, None, None, None, "", 0)], SCHEMA)
    assert described(prefix_tree.describe_tree(rows)) == plain_tree({5: [("u", "hi")] * 3, 6: [("", "")]})


@pytest.mark.parametrize("n", [1, 2, 400])
def test_roll_up_of_random_forests(n):
    rng = np.random.default_rng(n)
    for shape in (lambda i: i - 1, lambda i: rng.integers(-1, i), lambda i: rng.integers(max(-1, i - 3), i)):
        parent = np.array([-1, *[shape(i) for i in range(1, n)]])
        values, weight = rng.integers(-5, 9, (n, 2)), rng.integers(1, 4, n)
        want, heavy = values.copy(), weight.copy()
        for i in reversed(range(1, n)):
            if parent[i] >= 0:
                want[parent[i]] += want[i]
                heavy[parent[i]] += heavy[i]
        assert (prefix_tree.roll_up(parent, heavy, values) == want).all()
