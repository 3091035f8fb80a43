"""Iterative graph algorithms on edge DataFrames.

Each iteration is a join plus an aggregation over the edge table, followed by a
reliable checkpoint so the plan never grows with the number of iterations. Node
labels and ranks stay distributed; only one number per iteration (how many labels
changed, or how far ranks moved) comes back to the driver to decide when to stop.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.session import materialize


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every ``src, dst`` edge, without self-loops or repeats."""
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    flipped = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return e.unionByName(flipped).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable from each node, itself included.

    Min-label propagation: each round every node takes the smallest label among itself
    and its neighbours, then jumps to its label's label, which halves long chains. Labels
    only ever decrease, so it ends when a round changes none. Both sides of every join are
    checkpointed tables, so Spark can split the rows of a node that has a large share of
    the edges or labels.
    """
    e = materialize(undirected(edges), compact=True)
    labels = materialize(nodes.select("node").distinct().withColumn("label", F.col("node")), compact=True)
    while True:
        msgs = e.join(labels, e["src"] == labels["node"]).select(e["dst"].alias("node"), labels["label"])
        own = labels.withColumn("_old", F.col("label"))
        seen = own.unionByName(msgs.withColumn("_old", F.lit(None).cast(own.schema["_old"].dataType)))
        best = materialize(seen.groupBy("node").agg(F.min("label").alias("label"), F.max("_old").alias("_old")), compact=True)
        hop = best.select(F.col("node").alias("_via"), F.col("label").alias("_hop"))
        jumped = best.join(hop, best["label"] == hop["_via"], "left").select(
            "node", F.least("label", F.coalesce("_hop", "label")).alias("label"), "_old"
        )
        new = materialize(jumped, compact=True)
        labels = new.select("node", "label")
        if new.where(F.col("label") != F.col("_old")).isEmpty():
            return labels.withColumnRenamed("label", "component")


def with_component_size(components: DataFrame) -> DataFrame:
    """Add ``size``: the number of nodes sharing each node's component.

    The sizes are checkpointed first, so that Spark can split a giant component in the join.
    """
    sizes = materialize(components.groupBy("component").agg(F.count(F.lit(1)).alias("size")), compact=True)
    return components.join(sizes, "component")


def bfs_distances(memberships: DataFrame, source: str) -> DataFrame:
    """``member, distance``: fewest hops from ``source`` through shared groups.

    ``memberships`` has ``group, member`` rows; two members are linked when they share a
    group. Each level moves from the frontier's members to their groups and back, so no
    member pairs are ever built.
    """
    m = materialize(memberships.select("group", "member").distinct())
    visited = materialize(m.where(F.col("member") == source).select("member").distinct().withColumn("distance", F.lit(0)))
    frontier = visited
    level = 0
    while True:
        groups = m.join(frontier.select("member"), "member").select("group").distinct()
        reached = m.join(groups, "group").select("member").distinct()
        new = materialize(reached.join(visited, "member", "left_anti").withColumn("distance", F.lit(level + 1)))
        if new.isEmpty():
            break
        visited = materialize(visited.unionByName(new))
        frontier = new
        level += 1
    return visited.select("member", F.col("distance").cast("int").alias("distance"))


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, steps_per_checkpoint: int = 5
) -> DataFrame:
    """``node, rank`` on an undirected weighted graph given as ``src, dst, weight`` rows.

    rank(v) = (1 - d)/N + d * sum over neighbours u of rank(u) * w(u, v) / W(u), iterated
    from the uniform vector. A step shrinks the L1 distance to the result by ``damping`` at
    least, so the number of steps that brings it below ``tol`` is known beforehand.
    """
    e = edges.select("src", "dst", "weight")
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    out_w = both.groupBy("src").agg(F.sum("weight").alias("_w"))
    trans = materialize(
        both.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("p"))
    )
    nodes = materialize(out_w.select(F.col("src").alias("node")))
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    base = (1.0 - damping) / n
    rank = materialize(nodes.withColumn("rank", F.lit(1.0 / n)))
    for step in range(1, ceil(log(tol / 2) / log(damping)) + 1):
        contrib = trans.join(rank, trans["src"] == rank["node"]).groupBy(trans["dst"]).agg(
            F.sum(F.col("p") * F.col("rank")).alias("_c")
        )
        rank = nodes.join(contrib, nodes["node"] == contrib["dst"], "left").select(
            nodes["node"], (F.lit(base) + F.lit(damping) * F.coalesce(contrib["_c"], F.lit(0.0))).alias("rank")
        )
        if step % steps_per_checkpoint == 0:
            rank = materialize(rank)
    return rank
