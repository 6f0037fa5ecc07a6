"""Graph walks against brute force on generated graphs (made up for the test, fixed seeds)."""

from __future__ import annotations

import random

import pytest

from skyledger.operators.graph import connected_components, cycle_members, walk_to_root


def _parents(seed: int, n: int = 300):
    rng = random.Random(seed)
    parent = {}
    for node in range(1, n + 1):
        roll = rng.random()
        if roll < 0.05:
            parent[node] = None
        elif roll < 0.08:
            parent[node] = 10_000 + node  # unknown manager
        elif roll < 0.10:
            parent[node] = node  # manages itself
        else:
            parent[node] = rng.randint(1, n)
    # A long chain, to need several jumping rounds.
    for node in range(n + 1, n + 65):
        parent[node] = node - 1
    return parent


def _walk(parent):
    out = {}
    for start in parent:
        seen, node, depth = set(), start, 0
        while True:
            nxt = parent[node]
            if nxt is None or nxt not in parent:
                out[start] = (depth, node)
                break
            if node in seen:
                out[start] = (None, None)
                break
            seen.add(node)
            node, depth = nxt, depth + 1
    return out


def _cycles(parent):
    out = {}
    for start in parent:
        node, path = start, []
        for _ in range(len(parent) + 1):
            nxt = parent[node]
            if nxt is None or nxt not in parent:
                break
            path.append(nxt)
            if nxt == start:
                out[start] = (len(set(path)), min(path))
                break
            node = nxt
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_walk_and_cycles_match_brute_force(spark, seed):
    parent = _parents(seed)
    df = spark.createDataFrame(list(parent.items()), "node int, parent int")
    got = {r.node: (r.depth, r.root) for r in walk_to_root(df, "node", "parent").collect()}
    assert got == _walk(parent)
    cycles = {r.node: (r.cycle_length, r.cycle_min) for r in cycle_members(df, "node", "parent").collect()}
    assert cycles == _cycles(parent)


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(rng.randint(1, 400), rng.randint(1, 400)) for _ in range(250)]
    edges += [(1000 + i, 1001 + i) for i in range(40)]  # a long path
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            root[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in list(root):
        members.setdefault(find(node), []).append(node)
    want = {node: min(group) for group in members.values() for node in group}
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want
