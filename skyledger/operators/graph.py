"""Graph walks over edge tables, as iterative DataFrame jobs.

The walks double their reach every round (label propagation with shortcuts, pointer jumping), so
they finish in O(log longest path) rounds of joins. Each round's state is checkpointed to the shared
checkpoint folder: the plan does not grow with the rounds, and a lost executor recomputes one round
instead of the whole walk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import checkpoint_root

MAX_ROUNDS = 64


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of an undirected edge list; a component is named by its
    smallest node. Each round a node takes the smallest label among its neighbours, then the label
    of that label (a shortcut that halves the remaining distance)."""
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    links = _cut(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = _cut(
        links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label")).withColumnRenamed("a", "node")
    )
    for _ in range(MAX_ROUNDS):
        seen = (
            links.join(labels.select(F.col("node").alias("b"), "label"), "b")
            .groupBy("a").agg(F.min("label").alias("seen"))
            .withColumnRenamed("a", "node")
        )
        merged = labels.join(seen, "node", "left").select(
            "node", F.least("label", F.coalesce("seen", "label")).alias("label")
        )
        shortcut = merged.join(
            merged.select(F.col("node").alias("label"), F.col("label").alias("label2")), "label", "left"
        ).select("node", F.least("label", F.coalesce("label2", "label")).alias("label"))
        shortcut = _cut(shortcut)
        moved = shortcut.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        labels = shortcut
        if moved.isEmpty():
            break
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    return labels.select("node", F.col("label").alias("component"))


def walk_to_root(parent: DataFrame, node: str, up: str) -> DataFrame:
    """For (node, parent) rows, the number of steps to the root and the root reached:
    ``(node, depth, root)``. A node whose parent is NULL or not a node is a root (depth 0, itself).
    Nodes on a cycle or leading into one never reach a root and get NULL depth and root.

    Pointer jumping: unresolved nodes keep (pointer, distance); each round those pointing at a
    resolved node resolve, and the others jump to their pointer's pointer. A round that resolves
    nothing leaves only nodes that cannot reach a root."""
    nodes = parent.select(F.col(node).alias("n"), F.col(up).alias("p")).where(F.col("n").isNotNull())
    ids = nodes.select(F.col("n").alias("p"), F.lit(True).alias("_known")).distinct()
    linked = nodes.join(ids, "p", "left").select(
        "n", F.when(F.col("_known"), F.col("p")).alias("ptr")
    )
    resolved = _cut(linked.where(F.col("ptr").isNull()).select("n", F.lit(0).alias("depth"), F.col("n").alias("root")))
    pending = _cut(linked.where(F.col("ptr").isNotNull()).select("n", "ptr", F.lit(1).alias("dist")))
    for _ in range(MAX_ROUNDS):
        if pending.isEmpty():
            break
        hits = pending.join(
            resolved.select(F.col("n").alias("ptr"), F.col("depth").alias("_d"), F.col("root")), "ptr"
        ).select("n", (F.col("dist") + F.col("_d")).alias("depth"), "root")
        hits = _cut(hits)
        if hits.isEmpty():
            break
        rest = pending.join(hits.select("n"), "n", "left_anti")
        ahead = pending.select(F.col("n").alias("ptr"), F.col("ptr").alias("_p2"), F.col("dist").alias("_d2"))
        jumped = rest.join(ahead, "ptr", "left").select(
            "n",
            F.coalesce("_p2", "ptr").alias("ptr"),
            (F.col("dist") + F.coalesce("_d2", F.lit(0))).alias("dist"),
        )
        resolved = _cut(resolved.unionByName(hits))
        pending = _cut(jumped)
    stuck = pending.select("n", F.lit(None).cast("int").alias("depth"), F.lit(None).cast(nodes.schema["n"].dataType).alias("root"))
    return resolved.unionByName(stuck).select(
        F.col("n").alias(node), F.col("depth").cast("int").alias("depth"), F.col("root")
    )


def cycle_members(parent: DataFrame, node: str, up: str) -> DataFrame:
    """Nodes that lie on a cycle of the functional graph node -> parent, with the cycle's length
    and smallest node: ``(node, cycle_length, cycle_min)``. Nodes that only lead into a cycle are
    not members.

    With f(x) = parent, the image of f^(2^k) shrinks as k grows and stops shrinking exactly when it
    is the set of cycle nodes; squaring the jump table each round reaches it in O(log n) rounds."""
    nodes = parent.select(F.col(node).alias("x"), F.col(up).alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    ids = nodes.select(F.col("x").alias("y"))
    step = _cut(nodes.join(ids, "y", "left_semi"))
    # Only nodes whose chain never leaves the known ids can be on a cycle; repeatedly drop nodes
    # that point outside the remaining set, then square the map until its image is stable.
    jump = step.select("x", F.col("y").alias("j"))
    size = jump.select("j").distinct().count()
    for _ in range(MAX_ROUNDS):
        squared = jump.join(jump.select(F.col("x").alias("j"), F.col("j").alias("j2")), "j").select(
            "x", F.col("j2").alias("j")
        )
        squared = _cut(squared)
        new_size = squared.select("j").distinct().count()
        jump = squared
        if new_size == size:
            break
        size = new_size
    members = jump.select(F.col("j").alias("x")).distinct()
    cycle_edges = step.join(members, "x", "left_semi")
    parts = connected_components(cycle_edges, "x", "y")
    sizes = parts.groupBy("component").agg(F.count("*").alias("cycle_length"))
    return parts.join(sizes, "component").select(
        F.col("node").alias(node), F.col("cycle_length").cast("int"), F.col("component").alias("cycle_min")
    )
