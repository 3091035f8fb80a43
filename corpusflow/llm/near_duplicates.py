"""Classes of near-duplicate documents from DartMinHash signatures.

Each distinct five-word window of a text is an element of weight 1, however often it stands there,
as links are defined by the sets of windows. Hashed darts are thrown at the plane (weight, rank); an element owns the strip from
zero to its weight. Every dart belongs to one coordinate of the signature, and a coordinate
keeps its earliest dart on the text's elements. Two texts agree in a coordinate with a
probability equal to their weighted Jaccard similarity, and a text throws only as many darts
as fill the signature, however long it is.

Texts that agree in all coordinates of a band share a bucket. Its members are first compared
with the few that sit in the largest buckets overall, which are the texts that the others were
copied from. Members that this leaves in different classes are compared further if they
deviate from a centre in the same way, until no pair is open. Links are confirmed on the exact
sets of windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import md5
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from corpusflow.llm.bitmap import bitmap, marked
from corpusflow.llm.words import GOLDEN, mix, shingles, split_words
from corpusflow.operators.counting import top_k_per_group
from corpusflow.operators.graph import connected_components
from corpusflow.session import materialize, table

BANDS = 24
BAND_WIDTH = 6
SIMILARITY = 0.8

#: Members of a bucket that the others are compared with in the first round.
CENTRES = 8

#: Height of the lowest band of ranks; each later band reaches twice as high as the one before.
FIRST_HEIGHT = 1 / 4


@lru_cache(maxsize=64)
def _poisson_steps(mean: float) -> np.ndarray:
    """Cumulative probabilities of a Poisson variable, until they reach 1."""
    p = total = exp(-mean)
    steps, k = [total], 0
    while total < 1 - 1e-12 and k < mean + 12 * mean**0.5 + 20:
        k += 1
        p *= mean / k
        total += p
        steps.append(total)
    return np.array(steps)


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * 2.0**-53


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int = BANDS * BAND_WIDTH) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates, as 64-bit dart ids.

    ``elements`` are distinct 64-bit hashes with positive ``weights``. The strip of an
    element is thrown at in pieces of weight 1, and ranks in bands of doubling height. How
    many darts a piece gets, and where, depends on its hash alone, so equal elements get
    equal darts in every text. It ends with the band that fills the last coordinate, as
    later darts can't replace earlier ones.
    """
    layers = np.ceil(weights).astype(np.int64)
    owner = np.repeat(np.arange(len(elements)), layers)
    layer = np.arange(len(owner)) - np.repeat(np.cumsum(layers) - layers, layers)
    piece = mix(elements[owner] + GOLDEN * layer.astype(np.uint64))
    width = np.minimum(1.0, weights[owner] - layer)
    signature = np.zeros(size, np.uint64)
    low, high, band = 0.0, FIRST_HEIGHT, 1
    while not signature.all():
        cell = mix(piece ^ np.uint64(band << 48))
        count = np.searchsorted(_poisson_steps(high - low), _unit(cell), side="right")
        hit = np.flatnonzero(count)
        count = count[hit]
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        dart = mix(np.repeat(cell[hit], count) ^ (nth.astype(np.uint64) + np.uint64(1)) * GOLDEN)
        place = mix(dart)  # two 32-bit numbers: the dart's weight and its rank within the band
        weight, rank = (place >> np.uint64(32)) * 2.0**-32, place & np.uint64(0xFFFFFFFF)
        inside = weight < np.repeat(width[hit], count)
        dart = dart[inside][np.argsort(rank[inside])[::-1]]
        earliest = np.zeros(size, np.uint64)
        earliest[(dart % np.uint64(size)).astype(np.int64)] = dart  # the earliest comes last and stays
        signature = np.where(signature == 0, earliest, signature)
        low, high, band = high, high * 2, band + 1
    return signature


def text_signature(text: str | None) -> np.ndarray | None:
    """A text's signature over its set of five-word windows; None if it has no word."""
    elements = np.unique(shingles(text))
    return dart_signature(elements, np.ones(len(elements))) if len(elements) else None


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different between bands."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, BAND_WIDTH).T:
        keys = keys * GOLDEN + column
    return mix(keys)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            words = split_words((text or "").lower())
            if words:
                rows.append((doc_id, md5(b" ".join(words)).digest(), band_keys(text_signature(text)).view(np.int64)))
        yield pd.DataFrame(rows, columns=["doc_id", "words", "bands"])


def window_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id, windows``: the sorted set of window hashes of each wanted document.

    A bitmap of the wanted ids drops most other documents where they are read, so their texts
    aren't shuffled for the join.
    """
    known = bitmap(wanted.select(F.xxhash64("doc_id")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[marked(known, batch["hash"].to_numpy().view(np.uint64))]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "windows": [np.unique(shingles(t)).tobytes() for t in batch["text"]]})

    sets = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("hash")).mapInPandas(cut, "doc_id long, windows binary")
    return sets.join(wanted, "doc_id").dropDuplicates(["doc_id"])


@F.pandas_udf(DoubleType())
def window_similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Jaccard similarity of two sorted sets of window hashes."""

    def jaccard(a: bytes, b: bytes) -> float:
        x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        both = len(np.intersect1d(x, y, assume_unique=True))
        return both / (len(x) + len(y) - both)

    return pd.Series([jaccard(a, b) for a, b in zip(left, right, strict=True)], dtype=float)


def shared_buckets(bands: DataFrame) -> DataFrame:
    """``band, doc_id, pull`` of the buckets with two texts or more; ``pull`` is the size of all the text's buckets."""
    sizes = materialize(bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1), compact=True)
    shared = materialize(bands.join(sizes, "band"), compact=True)
    pull = materialize(shared.groupBy("doc_id").agg(F.sum("n").alias("pull")), compact=True)
    return materialize(shared.select("band", "doc_id").join(pull, "doc_id"), compact=True)


def confirmed_links(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``src, dst`` whose sets of windows are similar enough."""
    left = sets.select(F.col("doc_id").alias("src"), F.col("windows").alias("_left"))
    right = sets.select(F.col("doc_id").alias("dst"), F.col("windows").alias("_right"))
    both = pairs.join(left, "src").join(right, "dst")
    return materialize(both.where(window_similarity("_left", "_right") >= similarity).select("src", "dst"), compact=True)


def open_buckets(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The members of buckets with two classes or more, with their class and the bucket's largest one."""
    placed = materialize(members.join(classes, F.col("doc_id") == F.col("node")).drop("node"), compact=True)
    parts = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"), F.max("pull").alias("pull"))
    largest = F.max_by("component", F.struct("n", -F.col("pull"), "component")).alias("largest")
    split = parts.groupBy("band").agg(largest, F.count(F.lit(1)).alias("parts")).where(F.col("parts") > 1)
    return materialize(placed.join(materialize(split.drop("parts"), compact=True), "band"), compact=True)


def meet_centres(
    placed: DataFrame, classes: DataFrame, sets: DataFrame, similarity: float, centres_per_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Compare the centres of each open bucket with its members of other classes and merge linked classes.

    Returns the members of buckets that are still open, each with a centre it has met, and the
    classes. Centres leave their bucket, as they have met all its members. They never come from a bucket's largest class, so
    copies of one text are done at once. Two members can be linked only if one ``offers`` what
    they share and the other is ``apart``, as ``deviation_buckets`` explains.
    """
    placed = placed.select("band", "doc_id", "pull", "offers", "apart", "component", "largest")
    outside = placed.where(F.col("component") != F.col("largest"))
    centres = top_k_per_group(outside, ["band"], [F.desc("pull"), F.asc("doc_id")], centres_per_bucket)
    listed = F.collect_list(F.struct("doc_id", "component", "offers", "apart")).alias("centres")
    met = placed.join(materialize(centres.groupBy("band").agg(listed), compact=True), "band")

    def may_link(c: Column) -> Column:
        shared = (F.col("offers") & c["apart"]) | (c["offers"] & F.col("apart"))
        return (F.col("component") != c["component"]) & shared

    partners = F.transform(F.filter("centres", may_link), lambda c: c["doc_id"])
    of_member = met.select("doc_id", partners.alias("centres")).where(F.size("centres") > 0).groupBy("doc_id")
    others = of_member.agg(F.array_distinct(F.flatten(F.collect_list("centres"))).alias("centres"))
    pairs = others.select("doc_id", F.explode("centres").alias("centre"))
    pairs = pairs.select(F.least("doc_id", "centre").alias("src"), F.greatest("doc_id", "centre").alias("dst"))
    links = confirmed_links(materialize(pairs.distinct()), sets, similarity)
    if not links.isEmpty():
        known = classes.select(F.col("node").alias("src"), F.col("component").alias("dst"))
        classes = connected_components(classes.select("node"), known.unionByName(links))
    left = met.where(~F.array_contains("centres.doc_id", F.col("doc_id")))
    main = F.array_min("centres.doc_id").alias("centre")
    return open_buckets(left.select("band", "doc_id", "pull", "offers", "apart", main), classes), classes


def deviation_keys(windows: np.ndarray, centre: np.ndarray, similarity: float) -> tuple[np.ndarray, int]:
    """Hashes of the windows that a text adds to its centre or lacks, and how many of them it has to offer.

    Let a text add ``m`` windows to its centre's and lack ``r`` of them, and let another text not be similar
    enough to that centre. If the two are similar enough to each other, they share more than
    ``(r + similarity * m) / (1 + similarity)`` of the first one's deviations. So it is enough
    to offer all but that many, whichever they are, and to look them up among all of the other's.
    Added windows come first, as fewer texts share them.
    """
    added, lacking = np.setdiff1d(windows, centre, True), np.setdiff1d(centre, windows, True)
    shared = int((len(lacking) + similarity * len(added)) / (1 + similarity) + 1e-9) + 1
    return np.concatenate([added, mix(lacking + GOLDEN)]), max(0, len(added) + len(lacking) - shared + 1)


def deviation_buckets(placed: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``band, doc_id, pull, offers, apart``: the members in new buckets, one for each deviation from their centre.

    All members of a bucket have met its centre. Those still in different classes are copies with
    edits of their own or texts that quote the same passage. Of two members in different classes,
    one at least is ``apart``, that is, not similar enough to the centre. The two can be linked only
    if the other ``offers`` a deviation that both have. A bitmap of the offered deviations keeps
    the rest from being shuffled.
    """
    own = sets.select("doc_id", F.col("windows").alias("own"))
    centres = sets.select(F.col("doc_id").alias("centre"), F.col("windows").alias("met"))
    members = materialize(placed.select("doc_id", "pull", "centre").distinct())
    both = materialize(members.join(own, "doc_id")).join(centres, "centre")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                own, met = np.frombuffer(r.own, np.uint64), np.frombuffer(r.met, np.uint64)
                keys, offered = deviation_keys(own, met, similarity)
                common = (len(own) + len(met) - len(keys)) // 2
                apart = common / (common + len(keys)) < similarity
                keys = mix(keys ^ mix(np.array([r.centre]).view(np.uint64) + GOLDEN)).view(np.int64)
                rows.append((r.doc_id, r.pull, apart, keys[:offered], keys[offered:]))
            yield pd.DataFrame(rows, columns=["doc_id", "pull", "apart", "offered", "rest"])

    compared = materialize(both.mapInPandas(
        compare, "doc_id long, pull long, apart boolean, offered array<long>, rest array<long>"))
    offered = compared.select(F.explode("offered").alias("band"), "doc_id", "pull", F.lit(True).alias("offers"), "apart")
    known = bitmap(offered.select("band"))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = [np.asarray(keys, np.int64) for keys in batch["rest"]]
            yield batch.assign(rest=[keys[marked(known, keys.view(np.uint64))] for keys in keep])

    rest = compared.select("doc_id", "pull", "apart", "rest").mapInPandas(
        look_up, "doc_id long, pull long, apart boolean, rest array<long>")
    rest = rest.select(F.explode("rest").alias("band"), "doc_id", "pull", F.lit(False).alias("offers"), "apart")
    rows = materialize(offered.unionByName(rest), compact=True)
    sizes = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.max("offers").alias("any"), F.max("apart").alias("one"))
    return rows.join(materialize(sizes.where((F.col("n") > 1) & F.col("any") & F.col("one")).select("band"), compact=True), "band")


def linked_classes(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``node, component``: the texts of all buckets with the smallest id that links lead to.

    The first round compares the members of each bucket with its centres. The members of buckets
    that stay open are dealt out anew by how they deviate from a centre, which separates texts
    that have only the centre in common. Further rounds take more centres at a time, until no pair is open.
    """
    classes = materialize(members.select(F.col("doc_id").alias("node")).distinct().withColumn("component", F.col("node")), compact=True)
    members = members.withColumn("offers", F.lit(True)).withColumn("apart", F.lit(True))
    placed, classes = meet_centres(open_buckets(members, classes), classes, sets, similarity, CENTRES)
    placed = open_buckets(deviation_buckets(placed, sets, similarity), classes)
    centres_per_bucket = CENTRES
    while not placed.isEmpty():
        placed, classes = meet_centres(placed, classes, sets, similarity, centres_per_bucket)
        centres_per_bucket *= 4
    return classes


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id``: each document and the smallest id in its class.

    ``docs`` has ``doc_id, text``. Texts with the same words share a class. Different texts
    are linked if they share a bucket and their sets of five-word windows have a Jaccard
    similarity of at least ``similarity``; links join classes. A text without words is alone in
    its class. Rows with a null id are left out, and repeated rows give one result.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    sketched = materialize(docs.mapInPandas(_sketch, "doc_id long, words binary, bands array<long>"))
    first = F.min_by(F.struct("doc_id", "bands"), "doc_id")
    texts = materialize(sketched.groupBy("words").agg(first.alias("first")).select("words", "first.doc_id", "first.bands"))
    members = shared_buckets(texts.select("doc_id", F.explode("bands").alias("band")))
    sets = materialize(window_sets(docs, members.select("doc_id").distinct()))
    classes = linked_classes(members, sets, similarity)
    named = texts.select("words", F.col("doc_id").alias("node")).join(classes, "node", "left")
    named = materialize(named.select("words", F.coalesce("component", "node").alias("class_id")), compact=True)
    found = sketched.select("doc_id", "words").join(named, "words").select("doc_id", "class_id")
    wordless = docs.select("doc_id").join(sketched.select("doc_id"), "doc_id", "left_anti")
    alone = wordless.select("doc_id", F.col("doc_id").alias("class_id"))
    return found.unionByName(alone).dropDuplicates(["doc_id"])


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(table(spark, base, "documents"))


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id isn't the smallest of its near-duplicate class, all columns kept.

    Rows with a null id have no class and stay.
    """
    classes = near_duplicate_classes(docs)
    return docs.join(classes.where(F.col("doc_id") != F.col("class_id")).select("doc_id"), "doc_id", "left_anti")
