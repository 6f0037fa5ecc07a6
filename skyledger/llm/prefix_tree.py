"""The tree of conversation beginnings.

Conversations that start with the same turns share a path from the root; a node is one distinct sequence of
first turns. A node is named by its smallest member (the smallest id of a conversation that starts with it)
and its depth (its number of turns).

Totals over subtrees come from a centroid decomposition of the edges to the parents. A component is split at
a node, its centroid, such that no part has more than half of its weight. What lies below the centroid is
added up and added to every node on the path from the centroid to the component's top. So each pair of a node
and an ancestor is counted once, in the split that parts them, and a path of any length takes a logarithmic
number of splits. Large components are split by joins, all at once; when none has more than ``PART_NODES``
nodes, tasks split the rest to the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.workers import join_hot, share_code, stored, whole_runs
from skyledger.operators.numbering import number_rows

#: Nodes of a component that one task may split, and nodes that a task works on at a time.
PART_NODES, CHUNK_NODES = 1 << 14, 1 << 17

#: Turns whose checksums one window adds up, and ids that one row of a digest's input joins.
BLOCK_TURNS = 1 << 12


@dataclass
class PrefixTree:
    """``nodes``: a row per node with ``first`` (smallest member), ``depth``, ``parent`` (the parent's
    ``first``), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes of its subtree), ``length`` (code
    points of its last text) and ``saved`` (summed over its subtree, ``length`` times the members but one).

    ``paths``: a row per conversation and depth from 0 on: ``conv``, ``depth``, ``first`` of the node there,
    and ``last``, whether the conversation ends there."""

    nodes: DataFrame
    paths: DataFrame


def _prefixes(turns: DataFrame) -> DataFrame:
    """``turns`` (conv, depth, a, b: hashes of the turn) with ``prefix``, a 128-bit hash of all turns up to it."""
    halves = [F.col(c).bitwiseAND(0xFFFFFFFF) for c in "ab"] + [F.shiftrightunsigned(F.col(c), 32) for c in "ab"]
    rows = turns.select("*", F.expr(f"depth div {BLOCK_TURNS}").alias("_block"), *[h.alias(f"_h{i}") for i, h in enumerate(halves)])
    so_far = Window.partitionBy("conv", "_block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.select("*", *[F.sum(f"_h{i}").over(so_far).alias(f"_s{i}") for i in range(4)])
    # Only conversations with more turns than a block have blocks before.
    blocks = rows.where(F.col("places") >= BLOCK_TURNS).groupBy("conv", "_block").agg(*[F.sum(f"_h{i}").alias(f"_b{i}") for i in range(4)])
    earlier = Window.partitionBy("conv").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv", "_block", *[F.sum(f"_b{i}").over(earlier).alias(f"_b{i}") for i in range(4)])
    sums = [F.col(f"_s{i}") + F.coalesce(f"_b{i}", F.lit(0)) for i in range(4)]
    prefix = F.struct(F.xxhash64("depth", *sums).alias("x"), F.xxhash64(F.lit("second"), *reversed(sums), "depth").alias("y"))
    return summed.join(blocks, ["conv", "_block"], "left").select(*turns.columns, prefix.alias("prefix"))


def build_tree(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
               role: str = "role", text: str = "text") -> PrefixTree:
    """The tree of all conversations, whose turns are ordered by ``turn``, nulls first; equal ones in a fixed
    order. A null role or text is empty. Repeated rows are turns of their own; rows without an id belong to no
    conversation. ``conversations`` may name, in its column ``conv``, conversations that have no turns: they
    are members of the root. Without any conversation there is no node."""
    share_code(turns.sparkSession)
    said = [F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))]
    rows = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("long").alias("conv"), F.col(turn).alias("turn"), F.length(said[1]).cast("long").alias("length"),
        F.xxhash64(*said).alias("a"), F.xxhash64(F.lit("second"), *said).alias("b"),
    )
    placed = number_rows(rows, [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")], "conv")
    # The same turn counts differently at each depth, so that sums of hashes tell orders apart.
    depth = F.col("place") + 1
    placed = placed.select(
        "conv", depth.alias("depth"), "places", "length", F.xxhash64("a", "b", depth).alias("a"), F.xxhash64("b", depth, "a").alias("b")
    )
    ids = placed.where("depth = 1").select("conv", "places")
    if conversations is not None:
        others = conversations.where(F.col(conv).isNotNull()).select(F.col(conv).cast("long").alias("conv"), F.lit(0).cast("long").alias("places"))
        ids = ids.unionByName(others).groupBy("conv").agg(F.max("places").alias("places"))
    zero = F.lit(0).cast("long")
    root = ids.select("conv", zero.alias("depth"), "places", zero.alias("length"), F.struct(zero.alias("x"), zero.alias("y")).alias("prefix"))
    steps = stored(_prefixes(placed).drop("a", "b").unionByName(root), "steps")

    # A node's weight is its number of members, so its subtree's weight is the number of turns from it on.
    named = steps.groupBy("prefix").agg(
        F.min("conv").alias("first"), F.count("*").alias("n_convs"), F.sum(F.col("places") - F.col("depth") + 1).alias("weight")
    )
    joined = stored(join_hot(steps, stored(named, "named"), "prefix", "n_convs", steps.count()), "joined")
    up = joined.select("conv", (F.col("depth") + 1).alias("depth"), F.col("first").alias("parent"))
    paths = stored(
        joined.join(up, ["conv", "depth"], "left").select(
            "conv", "depth", "first", "parent", "n_convs", "weight", "length", (F.col("depth") == F.col("places")).alias("last")
        ), "paths",
    )
    nodes = paths.where(F.col("conv") == F.col("first")).drop("conv", "last")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("first"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, ["first", "depth"], "left").fillna(0, ["n_children"]), "nodes")
    rolled = subtree_totals(
        nodes.select("first", "depth", "parent", "weight", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                     ((F.col("n_convs") - 1) * F.col("length")).alias("saved")),
        paths, ["n_leaves", "saved"],
    )
    return PrefixTree(nodes.drop("weight").join(rolled, ["first", "depth"]), paths.select("conv", "depth", "first", "last"))


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """(first, depth) of every node with the totals of ``values`` over its subtree. ``weight`` is the sum of
    positive weights over the subtree; ``paths`` names the nodes of each conversation and their parents."""
    ways = paths.select("conv", "depth", "first", "parent")
    # At first all nodes are one component. No depth is below 0.
    zero = F.least("depth", F.lit(0).cast("long"))
    active = nodes.withColumn("top", F.struct(zero.alias("first"), zero.alias("depth")))
    done: list[DataFrame] = []
    rest: list[DataFrame] = []
    while True:
        sizes = active.groupBy("top").agg(F.count("*").alias("n"), F.max("weight").alias("total"))
        # At most one component for every PART_NODES nodes.
        large = stored(sizes.where(F.col("n") > PART_NODES).select("top", "total"), "large")
        rest.append(active.join(large, "top", "left_anti"))
        if large.isEmpty():
            break
        # The nodes with half of the weight below them form a path; the centroid is its end.
        heavy = active.join(large, "top").where(F.col("weight") * 2 >= F.col("total"))
        centroid = F.max(F.struct("depth", "first", "weight"))
        cuts = stored(heavy.groupBy("top").agg(centroid.alias("c")).select("top", F.col("c.depth").alias("c_depth"), F.col("c.first").alias("c_first"), F.col("c.weight").alias("c_weight")), "centroids")
        split = stored(_split(active, cuts, ways), "split")
        below = split.where("below").groupBy("top").agg(*[F.sum(v).alias(v) for v in values])
        done.append(split.where("above or is_centroid").select("first", "depth", "top").join(below, "top").drop("top"))
        active = split.where("not is_centroid").select("first", "depth", "parent", "weight", *values, F.col("part").alias("top"))
    small = reduce(DataFrame.unionByName, rest).select(
        F.col("top.first").alias("top"), F.col("top.depth").alias("top_depth"), "first", "depth", F.coalesce("parent", F.lit(-1)).alias("parent"), "weight", *values
    )
    grouped = small.repartition("top", "top_depth").sortWithinPartitions("top", "top_depth")
    schema = ", ".join(f"{name} long" for name in ("first", "depth", *values))
    done.append(grouped.mapInArrow(lambda b: _finish(b, values), schema))
    return reduce(DataFrame.unionByName, done).groupBy("first", "depth").agg(*[F.sum(v).alias(v) for v in values])


def _split(active: DataFrame, cuts: DataFrame, ways: DataFrame) -> DataFrame:
    """The nodes of the components in ``cuts``: whether each is the centroid, above it (an ancestor) or below
    (the centroid included), the top of its new component in ``part``, and weights without what was cut off."""
    above = cuts.join(ways, (ways["conv"] == cuts["c_first"]) & (ways["depth"] < cuts["c_depth"]) & (ways["depth"] >= cuts["top.depth"]))
    above = above.select("first", "depth", F.col("c_weight").alias("cut_off"))
    # A node lies below the centroid if its first member passes through it; the next node on that way is the
    # top of its new component.
    turn_off = ways.select(F.col("conv").alias("first"), (F.col("depth") - 1).alias("c_depth"), F.col("first").alias("next"), F.col("parent").alias("through"))
    deeper = F.col("depth") > F.col("c_depth")
    own = F.col("first") == F.col("c_first")
    rows = active.join(cuts, "top").join(above, ["first", "depth"], "left").join(turn_off, ["first", "c_depth"], "left")
    passes = deeper & F.coalesce(F.col("through") == F.col("c_first"), F.lit(False))
    centre = own & (F.col("depth") == F.col("c_depth"))
    part = F.when(passes, F.struct(F.col("next").alias("first"), (F.col("c_depth") + 1).alias("depth"))).otherwise(F.col("top"))
    return rows.select(
        *[c for c in active.columns if c != "weight"], (F.col("weight") - F.coalesce("cut_off", F.lit(0))).alias("weight"),
        part.alias("part"), centre.alias("is_centroid"), F.col("cut_off").isNotNull().alias("above"), (passes | centre).alias("below"),
    )


def roll_up(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Totals of the rows of ``values`` over the subtree of every node of a forest, by centroid decomposition.
    ``parent`` is a node's parent or -1, ``weight`` the sum of positive weights over its subtree."""
    parent, weight = parent.copy(), weight.copy()
    totals = np.zeros_like(values)
    left = np.arange(len(parent))
    top = _tops(parent)
    while len(left):
        heavy = left[2 * weight[left] >= weight[top[left]]]
        inner = np.zeros(len(parent) + 1, bool)
        inner[parent[heavy]] = True
        centroids = heavy[~inner[heavy]]
        is_centroid = np.zeros(len(parent) + 1, bool)
        is_centroid[centroids] = True

        # Cut the centroids out, add up the new components, and gather those below each centroid.
        old = parent.copy()
        children = left[is_centroid[parent[left]] & (parent[left] >= 0)]
        parent[children] = parent[centroids] = -1
        left = left[~is_centroid[left]]
        top = _tops(parent)
        sums = np.zeros_like(values)
        np.add.at(sums, top[left], values[left])
        below = values.copy()
        np.add.at(below, old[children], sums[children])

        at, start = centroids, centroids
        while len(at):
            totals[at] += below[start]
            weight[at] -= np.where(at == start, 0, weight[start])
            up = old[at]
            at, start = up[up >= 0], start[up >= 0]
    return totals


def _tops(parent: np.ndarray) -> np.ndarray:
    """The top of every node's component."""
    top = np.where(parent < 0, np.arange(len(parent)), parent)
    while True:
        further = top[top]
        if np.array_equal(further, top):
            return top
        top = further


def _finish(batches: Iterator[pa.RecordBatch], values: list[str]) -> Iterator[pa.RecordBatch]:
    """Subtree totals within small components."""
    for table in whole_runs(batches, 2, CHUNK_NODES):
        first, depth, parent, weight = (table.column(c).to_numpy() for c in ("first", "depth", "parent", "weight"))
        names, code = np.unique(first, return_inverse=True)
        keys = depth * len(names) + code
        order = np.argsort(keys)
        # A component's top has its parent in no component, for that one was a centroid.
        at = np.minimum(np.searchsorted(names, parent), len(names) - 1)
        above = np.where(names[at] == parent, (depth - 1) * len(names) + at, -1)
        place = np.minimum(np.searchsorted(keys[order], above), len(keys) - 1)
        link = np.where(keys[order][place] == above, order[place], -1)
        totals = roll_up(link, weight, np.stack([table.column(v).to_numpy() for v in values], 1))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (first, depth, *totals.T)], ["first", "depth", *values])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's joined ids, whose parts come in order."""
    last, digest = None, sha256()
    for batch in batches:
        found = []
        for first, depth, _, ids in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if (first, depth) != last:
                if last:
                    found.append((*last, digest.hexdigest()))
                last, digest = (first, depth), sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(("first", "depth", "digest"), f, strict=True)) for f in found], _DIGESTS)
    if last:
        yield pa.RecordBatch.from_pylist([{"first": last[0], "depth": last[1], "digest": digest.hexdigest()}], _DIGESTS)


_DIGESTS = pa.schema([("first", pa.int64()), ("depth", pa.int64()), ("digest", pa.string())])


def end_digests(tree: PrefixTree) -> DataFrame:
    """For each node where conversations end: ``first``, ``depth`` and ``digest``, the lowercase SHA-256 of
    their decimal ids in ascending order, joined by commas. Ids are joined in blocks, so no task holds all
    of a node's."""
    ends = tree.paths.where("last").select("conv", F.struct("first", "depth").alias("node"))
    placed = number_rows(ends, [F.col("conv")], "node").withColumn("block", F.expr(f"place div {BLOCK_TURNS}"))
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda i: i.cast("string")), ",")
    joined = placed.groupBy("node.first", "node.depth", "block").agg(ids.alias("ids"))
    return joined.repartition("first", "depth").sortWithinPartitions("first", "depth", "block").mapInArrow(_digest, "first long, depth long, digest string")


def describe_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the tree with its figures (see :class:`PrefixTree`) and a digest of the ids of the
    conversations that end there."""
    tree = build_tree(turns, conversations)
    digest = F.coalesce("digest", F.lit(sha256().hexdigest()))
    return tree.nodes.join(end_digests(tree), ["first", "depth"], "left").select(
        F.col("first").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), digest.alias("ends_sha256"),
    )
