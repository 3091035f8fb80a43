"""A manifest that proves what a dataset holds, row by row, against one root digest.

The rows of each source are the leaves of a Merkle tree, and the sources' roots are the leaves
of one more tree. Trees are cut into aligned subtrees of equal height. Each is built in one
task and stored in van Emde Boas layout: split at half height, the upper half first, then the
subtrees that hang from it, each laid out in the same way. The roots of the subtrees are the
leaves of the next round, so no task sees more than one subtree, however many rows a source has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators.counting import with_global_position
from corpusflow.operators.partitioning import broadcast_if_small
from corpusflow.session import materialize, table

#: Consecutive nodes that share a parent.
FAN_OUT = 3

#: Levels of nodes above the leaves of a stored subtree.
BLOCK_HEIGHT = 6

#: Most paths that are sent whole to every task; a path is about a kilobyte.
BROADCAST_PATHS = 20_000

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


@lru_cache(maxsize=64)
def addresses(height: int) -> list[np.ndarray]:
    """Where a subtree of ``height`` keeps its nodes: for each depth, the places from left to right."""
    if height == 0:
        return [np.zeros(1, np.int64)]
    upper = (height + 1) // 2 - 1
    lower = height - upper - 1
    top, hanging = addresses(upper), addresses(lower)
    sizes = [sum(len(depth) for depth in half) for half in (top, hanging)]
    starts = sizes[0] + np.arange(FAN_OUT ** (upper + 1)) * sizes[1]
    return top + [(starts[:, None] + depth).ravel() for depth in hanging]


def height_of(leaves: int, most: int = BLOCK_HEIGHT) -> int:
    """Levels above ``leaves`` nodes until one is left, or ``most``."""
    height = 0
    while leaves > 1 and height < most:
        leaves, height = -(-leaves // FAN_OUT), height + 1
    return height


def lay_out(leaves: list[str], height: int) -> bytes:
    """The hex digests of all nodes above and including ``leaves``, in van Emde Boas layout."""
    places = addresses(height)
    nodes = np.zeros(sum(map(len, places)), "S64")
    level = np.array(leaves, "S64")
    nodes[places[height][: len(level)]] = level
    for depth in range(height - 1, -1, -1):
        text = level.tobytes()
        runs = range(0, len(text), FAN_OUT * 64)
        level = np.array([sha256(text[i : i + FAN_OUT * 64]).hexdigest() for i in runs], "S64")
        nodes[places[depth][: len(level)]] = level
    return nodes.tobytes()


def leaf_paths(nodes: bytes, leaves: int, height: int, above: str) -> list[str]:
    """For each leaf, its way to the root: one step per level, each with the run's digests and ``*`` for the own place.

    ``above`` is the way on from the subtree's root. Steps are separated by commas.
    """
    places, stored = addresses(height), np.frombuffer(nodes, "S64")
    paths = [above]
    counts = [leaves]
    for _ in range(height):
        counts.append(-(-counts[-1] // FAN_OUT))
    for depth in range(1, height + 1):
        level = [d.decode() for d in stored[places[depth][: counts[height - depth]]]]
        below = []
        for i in range(len(level)):
            first = i - i % FAN_OUT
            step = "".join(level[first:i]) + "*" + "".join(level[i + 1 : first + FAN_OUT])
            over = paths[i // FAN_OUT]
            below.append(f"{step},{over}" if over else step)
        paths = below
    return paths


def grow(nodes: DataFrame, height: int = BLOCK_HEIGHT) -> list[DataFrame]:
    """The stored subtrees of every tree, one table per round, from the leaves up.

    ``nodes`` has ``tree``, its number of leaves ``n``, the place ``pos`` from 0, ``digest`` and
    ``carried``, which is kept with each leaf.
    """
    size, rounds = FAN_OUT**height, []

    @F.pandas_udf("binary")
    def subtree(leaves: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([lay_out(d, height_of(int(whole), height)) for d, whole in zip(leaves, n, strict=True)])

    while True:
        block = F.floor(F.col("pos") / size).cast("long").alias("block")
        members = F.array_sort(F.collect_list(F.struct("pos", "digest", "carried"))).alias("members")
        grouped = nodes.groupBy("tree", "n", block).agg(members)
        stored = grouped.select(
            "tree", "n", "block", subtree("members.digest", "n").alias("nodes"), F.col("members.carried").alias("carried")
        )
        rounds.append(materialize(stored))
        nodes = rounds[-1].where(F.col("n") > size).select(
            "tree", F.ceil(F.col("n") / size).alias("n"), F.col("block").alias("pos"), root_of_block().alias("digest"), F.lit(None).alias("carried")
        )
        if nodes.isEmpty():
            return rounds


def root_of_block() -> Column:
    """The digest of a stored subtree's root, which comes first in its layout."""
    return F.substring("nodes", 1, 64).cast("string")


def tree_roots(rounds: list[DataFrame], height: int = BLOCK_HEIGHT) -> DataFrame:
    """``tree, root`` for every tree."""
    ends = [r.where(F.col("n") <= FAN_OUT**height).select("tree", root_of_block().alias("root")) for r in rounds]
    return reduce(DataFrame.unionByName, ends)


def descend(rounds: list[DataFrame], above: DataFrame, height: int = BLOCK_HEIGHT) -> DataFrame:
    """``tree, pos, path, carried`` for every leaf; ``above`` has each tree's ``path`` from its root on."""
    size = FAN_OUT**height
    found = None
    above, _ = broadcast_if_small(above.select("tree", F.col("path").alias("over")), BROADCAST_PATHS)
    for stored in reversed(rounds):
        carried = stored.schema["carried"].dataType.elementType.simpleString()
        placed = stored.join(above, "tree")
        if found is not None:
            parents, _ = broadcast_if_small(found.select("tree", F.col("pos").alias("block"), "path"), BROADCAST_PATHS)
            placed = placed.join(parents, ["tree", "block"], "left").withColumn("over", F.coalesce("path", "over"))

        def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for r in batch.itertuples():
                    paths = leaf_paths(r.nodes, len(r.carried), height_of(r.n, height), r.over)
                    pos = r.block * size + np.arange(len(paths))
                    yield pd.DataFrame({"tree": r.tree, "pos": pos, "path": paths, "carried": list(r.carried)})

        schema = f"tree string, pos long, path string, carried {carried}"
        found = placed.select("tree", "n", "block", "nodes", "carried", "over").mapInPandas(spell, schema)
    return found


def digest_of(*columns: Column) -> Column:
    """SHA-256 over the columns, each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    steps = F.filter(F.split(path, ","), lambda step: step != "")
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.replace(step, F.lit("*"), node), 256))


def manifest(docs: DataFrame, changed_text: Column | None = None) -> DataFrame:
    """One row per document: ``doc_id, source, leaf, subroot, root, path, changed_leaf``.

    ``docs`` has the columns ``FIELDS``; others are left out. Leaves stand in order of ``doc_id``
    within a source, null first, and sources in byte order, null first. Repeated rows are leaves
    of their own. ``changed_leaf`` is the leaf with ``changed_text`` for the text, as a later
    reader may find it; by default it equals ``leaf``.
    """
    fields = [F.col(c) for c in FIELDS]
    changed = F.col("text") if changed_text is None else changed_text
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),  # sorts like the source, null first
        "doc_id",
        digest_of(*fields).alias("leaf"),
        digest_of(*fields[:-1], changed).alias("changed_leaf"),
    )
    placed = with_global_position(leaves, [F.asc("tree"), F.asc_nulls_first("doc_id"), F.asc("leaf")], "place")
    sources, _ = broadcast_if_small(placed.groupBy("tree").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")))
    carried = F.struct("doc_id", "leaf", "changed_leaf").alias("carried")
    nodes = placed.join(sources, "tree").select("tree", "n", (F.col("place") - F.col("first")).alias("pos"), F.col("leaf").alias("digest"), carried)
    rounds = grow(nodes)

    subroots = with_global_position(tree_roots(rounds), [F.asc("tree")], "place")
    of_sources = F.struct("tree", F.col("root").alias("subroot")).alias("carried")
    upper = grow(subroots.select(F.lit("").alias("tree"), F.lit(sources.count()).alias("n"), (F.col("place") - 1).alias("pos"), F.col("root").alias("digest"), of_sources))
    whole = tree_roots(upper).first()
    above = materialize(descend(upper, docs.sparkSession.createDataFrame([("", "")], "tree string, path string")).select("carried.*", "path"))

    found = descend(rounds, above).select("tree", "carried.*", "path")
    subroot, _ = broadcast_if_small(above.select("tree", "subroot"))
    source = F.when(F.col("tree") != "", F.substring("tree", 2, 2**31 - 1)).alias("source")
    return found.join(subroot, "tree").select(
        "doc_id", source, "leaf", "subroot", F.lit(whole["root"] if whole else None).cast("string").alias("root"), "path", "changed_leaf"
    )


def verified_manifest(spark: SparkSession, base: str) -> DataFrame:
    """The manifest of the stored documents, with a trial that finds texts whose line breaks were lost.

    Half of the documents, picked by the checksum of their id, are checked as if their text had
    come back without line breaks. ``verified`` tells whether the root still follows.
    """
    docs = table(spark, base, "documents")
    lost = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.lit(False))
    rows = manifest(docs, F.when(lost, F.translate("text", "\n", "")).otherwise(F.col("text")))
    proof = F.sha2(F.translate("path", "*,", ""), 256).alias("proof_sha256")
    folded = rows.select("doc_id", "leaf", "subroot", "root", proof, fold(F.col("changed_leaf"), F.col("path")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
