"""Exact search for the vectors with the highest inner products, with an M-tree spread over the cluster.

All vectors are read as points of one sphere: an unseen last component fills each up to the
length of the longest. There, a higher inner product is a smaller angle, and angles obey the
triangle inequality. The tree has three levels: regions around routing vectors, shards of a
region with a bounded number of vectors, and pages within a shard. Each page keeps its routing
vector, the nearest and farthest angle to it (its covering radius) and each member's own angle.

A query first searches the shard it lies in, best page first. The score it reaches there rules
out whole regions, pages and members by their stored angles alone. What isn't ruled out is
scored exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.llm.whole_vectors import whole_vectors
from corpusflow.operators.counting import top_k_per_group
from corpusflow.session import materialize, table

SCALE = 256

#: Vectors of a shard on average, and members of a page at most.
SHARD = 8192
PAGE = 256

#: Routing vectors of the upper level; a bounded sample, known to every task.
REGIONS = 256

#: Queries that search a shard together, and such blocks that share one copy of a shard.
QUERY_BLOCK = 1024
BLOCKS_PER_COPY = 32

#: Bounds are this much looser, relative to the largest product, than rounding could make them.
SLACK = 1e-6

LOWEST = -(1 << 62)

#: Columns of a stored shard.
TREE = "region int, shard int, near double, far double, members binary, ids binary, angles binary, starts binary, routes binary"
TREE_COLUMNS = [column.split()[0] for column in TREE.split(", ")]


def _stack(vectors: pd.Series, width: int) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64) if len(vectors) else np.zeros((0, width))


def on_sphere(members: np.ndarray, radius: float) -> np.ndarray:
    """Vectors with the last component that gives each the length ``radius``, scaled to length 1."""
    rest = np.sqrt(np.maximum(radius**2 - (members**2).sum(1), 0))
    return np.concatenate([members, rest[:, None]], axis=1) / (radius or 1.0)


def query_directions(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The queries with a last component of zero, scaled to length 1, and their lengths."""
    lengths = np.sqrt((queries**2).sum(1))
    return np.pad(queries, ((0, 0), (0, 1))) / np.maximum(lengths, 1e-300)[:, None], lengths


def angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1, 1))


def best_scores(angle: np.ndarray, near: np.ndarray, far: np.ndarray, largest: np.ndarray) -> np.ndarray:
    """The highest score possible between ``near`` and ``far`` from a routing vector that is ``angle`` away.

    ``largest`` is the product of the query's length and the sphere's radius, one per query.
    """
    gap = np.maximum(np.maximum(angle - far, near - angle), 0)
    return largest[:, None] * (np.cos(gap) + SLACK)


def shard_tree(group: pd.DataFrame, routes: np.ndarray, radius: float, keep: int) -> pd.DataFrame:
    """One row of ``TREE`` for the vectors of a shard: pages of members in order of their angle to the page's routing vector."""
    region, shard = (int(group[c].iloc[0]) for c in ("region", "shard"))
    group = group.sort_values("node")
    members = _stack(group["vector"], routes.shape[1] - 1)
    points = on_sphere(members, radius)
    locals_ = points[np.random.default_rng(shard).permutation(len(points))[: ceil(len(points) / PAGE)]]
    apart = angles(points, locals_)
    page = apart.argmin(1)
    angle = apart[np.arange(len(points)), page]
    order = np.lexsort((angle, page))
    page, angle = page[order], angle[order]
    new = np.flatnonzero(np.diff(page, prepend=-1))
    starts = np.concatenate([np.arange(a, b, PAGE) for a, b in zip(new, [*new[1:], len(page)], strict=True)])
    ids = np.full((len(points), keep), np.iinfo(np.int64).min)
    for row, found in enumerate(group["ids"].to_numpy()[order]):
        ids[row, : len(found)] = found
    outer = angles(points, routes[region : region + 1])
    arrays = [members[order].astype(np.int32), ids, angle, starts.astype(np.int64), locals_[page[starts]]]
    return pd.DataFrame([[region, shard, outer.min(), outer.max(), *[np.ascontiguousarray(a).tobytes() for a in arrays]]], columns=TREE_COLUMNS)


class ShardSearch:
    """Best-first search of one shard for a block of queries at a time."""

    def __init__(self, tree: dict, width: int, radius: float, keep: int) -> None:
        self.members = np.frombuffer(tree["members"], np.int32).reshape(-1, width)
        self.ids = np.frombuffer(tree["ids"], np.int64).reshape(-1, keep)
        self.angles = np.frombuffer(tree["angles"])
        self.starts = np.frombuffer(tree["starts"], np.int64)
        self.ends = np.append(self.starts[1:], len(self.members))
        self.routes = np.frombuffer(tree["routes"]).reshape(-1, width + 1)
        self.radius, self.keep = radius, keep

    def search(self, queries: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, id and score of each query's ``keep`` best members of at least its ``floor``; ties go to smaller ids."""
        directions, lengths = query_directions(queries)
        largest = lengths * self.radius
        exact = np.float64 if largest.max(initial=0) < 2**52 else np.int64
        queries, members = queries.astype(exact), self.members.astype(exact)
        apart = angles(directions, self.routes)
        possible = best_scores(apart, self.angles[self.starts], self.angles[self.ends - 1], largest)
        order = np.argsort(-possible, axis=1)
        best = np.repeat(floor[:, None], self.keep, axis=1)
        hits = []
        for step in range(order.shape[1]):
            page = order[:, step]
            alive = np.flatnonzero(possible[np.arange(len(page)), page] >= best[:, -1])
            if not len(alive):  # later pages promise no more
                break
            alive = alive[np.argsort(page[alive], kind="stable")]
            for rows in np.split(alive, np.flatnonzero(np.diff(page[alive])) + 1):
                p = page[rows[0]]
                first, last = self.within_reach(p, apart[rows, p], best[rows, -1], largest[rows])
                scores = (queries[rows] @ members[first:last].T).astype(np.int64)
                ranked = np.concatenate([best[rows], scores], axis=1)
                best[rows] = -np.sort(np.partition(-ranked, self.keep - 1, axis=1)[:, : self.keep], axis=1)
                at, member = np.nonzero(scores >= best[rows, -1:])
                hits.append((rows[at], member + first, scores[at, member]))
        if not hits:
            return (np.zeros(0, np.int64),) * 3
        query, member, score = (np.concatenate(h) for h in zip(*hits, strict=True))
        good = score >= best[query, -1]
        return self.first_ids(query[good], member[good], score[good])

    def within_reach(self, page: int, apart: np.ndarray, best: np.ndarray, largest: np.ndarray) -> tuple[int, int]:
        """The page's members whose stored angle doesn't rule them out for all of the queries."""
        start, end = self.starts[page], self.ends[page]
        reach = np.arccos(np.clip(best / np.maximum(largest, 1e-300) - SLACK, -1, 1))
        bounds = np.searchsorted(self.angles[start:end], [(apart - reach).min() - SLACK, (apart + reach).max() + SLACK])
        return start + bounds[0], start + bounds[1]

    def first_ids(self, query: np.ndarray, member: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = self.ids[member]
        at, column = np.nonzero(ids != np.iinfo(np.int64).min)
        query, found, score = query[at], ids[at, column], score[at]
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        return query[place < self.keep], found[place < self.keep], score[place < self.keep]


class Index:
    """The M-tree of a table of vectors, and what all tasks need to know about it."""

    def __init__(self, vectors: DataFrame, width: int, keep: int) -> None:
        """``vectors`` has distinct ``vector`` arrays with their first ``keep`` ``ids`` and a number ``node``."""
        self.keep, self.width = keep, width
        product = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x)
        size = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(product).alias("most")).first()
        self.radius = float(np.sqrt(size["most"] or 0))
        sample = vectors.orderBy(F.xxhash64("vector"), "vector").limit(min(REGIONS, ceil(size["n"] / SHARD))).select("vector").toPandas()
        self.routes = on_sphere(_stack(sample["vector"], width), self.radius)
        routes, radius = self.routes, self.radius

        @F.pandas_udf("int")
        def region(vector: pd.Series) -> pd.Series:
            return pd.Series((on_sphere(_stack(vector, width), radius) @ routes.T).argmax(1), dtype="int32")

        placed = materialize(vectors.withColumn("region", region("vector")))
        sizes = dict.fromkeys(range(len(routes)), 0) | {r["region"]: r["count"] for r in placed.groupBy("region").count().collect()}
        self.shards = [max(1, ceil(sizes[r] / SHARD)) for r in sorted(sizes)]
        self.placed = placed.withColumn("shard", F.pmod(F.xxhash64("node"), self.shards_of(F.col("region"))).cast("int"))

        def build(group: pd.DataFrame) -> pd.DataFrame:
            return shard_tree(group, routes, radius, keep)

        self.trees = materialize(self.placed.groupBy("region", "shard").applyInPandas(build, TREE))
        reach = self.trees.groupBy("region").agg(F.min("near"), F.max("far")).collect()
        self.near, self.far = np.full(len(routes), np.inf), np.full(len(routes), -np.inf)
        for r in reach:
            self.near[r["region"]], self.far[r["region"]] = r[1], r[2]

    def shards_of(self, region: Column) -> Column:
        return F.get(F.array(*map(F.lit, self.shards)), region)

    def search(self, asked: DataFrame, queries: int) -> DataFrame:
        """``node, vec_id, score``: the best members of each shard that ``asked`` names.

        ``asked`` has ``region, shard, node, vector`` and ``floor``, the lowest score of use.
        Queries to one shard are searched in blocks; copies of a shard let its blocks run apart.
        Blocks and shards always meet in a shuffle. Size estimates overlook that a query may go to
        many shards, so Spark would send all blocks through the driver to every task.
        """
        blocks = ceil(queries / QUERY_BLOCK)
        copies = ceil(blocks / BLOCKS_PER_COPY)
        width, radius, keep = self.width, self.radius, self.keep
        block = F.pmod(F.xxhash64("node", F.lit("block")), F.lit(blocks)).alias("block")
        packed = asked.groupBy("region", "shard", block).agg(F.collect_list(F.struct("node", "vector", "floor")).alias("queries"))
        packed = packed.withColumn("copy", (F.col("block") % copies).cast("int"))
        trees = self.trees.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.to_dict("records"):
                    node, vectors, floor = (np.array([q[c] for q in row["queries"]]) for c in ("node", "vector", "floor"))
                    query, found, score = ShardSearch(row, width, radius, keep).search(vectors.astype(np.float64), floor)
                    yield pd.DataFrame({"node": node[query], "vec_id": found, "score": score})

        joined = packed.hint("merge").join(trees, ["region", "shard", "copy"]).drop("block", "copy", "near", "far")
        return joined.mapInPandas(run, "node long, vec_id long, score long")

    def regions_left(self, vector: Column, floor: Column) -> Column:
        """The regions that may hold a member of at least the score ``floor``."""
        near, far, routes, radius, width = self.near, self.far, self.routes, self.radius, self.width

        @F.pandas_udf("array<int>")
        def left(vectors: pd.Series, floors: pd.Series) -> pd.Series:
            directions, lengths = query_directions(_stack(vectors, width))
            possible = best_scores(angles(directions, routes), near, far, lengths * radius)
            return pd.Series([np.flatnonzero(p >= f) for p, f in zip(possible, floors, strict=True)])

        return left(vector, floor)


def highest_products(vectors: DataFrame, is_query: Column, k: int, column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query row, the ``k`` other rows with the highest inner products.

    ``vectors`` has ``vec_id`` and ``column``. Components count as ``floor(scale * x)``. Ties go
    to the smaller ``vec_id``. Rows without an id or a usable vector take no part, see
    ``whole_vectors``. Rows with the same id are one another's own row; if they are equal, they
    count once. Equal vectors are searched once, however many rows hold them.
    """
    whole, width = whole_vectors(vectors.select("vec_id", column).where(F.col("vec_id").isNotNull()), column, scale)
    keep = k + 1  # one of them may be the query's own row
    first = whole.withColumn("place", F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("place") <= keep)
    distinct = materialize(first.groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")))
    distinct = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))
    if distinct.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    index = Index(distinct, width, keep)
    asking = whole.where(is_query).select(F.col("vec_id").alias("query_id"), "vector").distinct()
    asking = materialize(asking.join(distinct.select("vector", "node"), "vector").select("query_id", "node"))
    queries = materialize(index.placed.join(asking.select("node").distinct(), "node", "left_semi").select("node", "vector", "region", "shard"))
    count = max(1, queries.count())

    home = materialize(index.search(queries.withColumn("floor", F.lit(LOWEST)), count))
    reached = home.groupBy("node").agg(F.when(F.count(F.lit(1)) >= keep, F.min("score")).otherwise(LOWEST).alias("floor"))
    queries = queries.withColumnsRenamed({"region": "own_region", "shard": "own_shard"}).join(reached, "node")
    left = queries.withColumn("region", F.explode(index.regions_left(F.col("vector"), F.col("floor"))))
    left = left.withColumn("shard", F.explode(F.sequence(F.lit(0), index.shards_of(F.col("region")) - 1)))
    left = left.where((F.col("region") != F.col("own_region")) | (F.col("shard") != F.col("own_shard")))
    found = home.unionByName(index.search(left, count))

    top = top_k_per_group(found, ["node"], [F.desc("score"), F.asc("vec_id")], keep, "place")
    lists = top.groupBy("node").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    others = F.slice(F.filter("found", lambda m: m["vec_id"] != F.col("query_id")), 1, k)
    ranked = asking.join(lists, "node").select("query_id", F.posexplode(others).alias("at", "m"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "m.vec_id", "m.score")


def top_matches(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches, among all stored vectors, of every vector whose id is divisible by 50."""
    return highest_products(table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0, 5)
