"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up one weight per term, so it cannot tell an insult aimed at a group
from the same insult and the same group named apart. A factorization machine also gives
each term a short vector, and the dot product of two vectors is the weight of that pair of
terms. Terms are hashed into a fixed number of buckets, so no vocabulary is kept.

Training reads a bounded sample of labelled documents. Bucket counts are summed by Spark;
only the buckets that differ between the two labels, and the sampled documents as lists of
those buckets, reach the driver. Scoring is one pass over all texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.words import split_words
from corpusflow.session import materialize, table

BUCKETS = 1 << 20

#: Bytes of a word's beginnings that count as terms besides the word itself. They catch
#: inflected and compound forms.
STEMS = (4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """``slot`` maps a bucket to its row in ``linear`` and ``factors``; row 0 is for all others and is zero."""

    slot: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        slots = active_slots(text, self.slot)
        v = self.factors[slots]
        pairs = 0.5 * float((v.sum(0) ** 2 - (v**2).sum(0)).sum())
        z = self.bias + float(self.linear[slots].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def term_buckets(text: str | None) -> np.ndarray:
    """The distinct buckets of a text's words and word beginnings."""
    words = set(split_words((text or "").lower()))
    terms = [words, *({b"%d" % n + w[:n] for w in words if len(w) >= n} for n in STEMS)]
    hashed = np.fromiter((crc32(t) for group in terms for t in group), np.uint32, sum(map(len, terms)))
    return np.unique(hashed % np.uint32(BUCKETS))


def active_slots(text: str | None, slot: np.ndarray) -> np.ndarray:
    found = slot[term_buckets(text)]
    return found[found > 0]


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that is never learned from, chosen by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def _label_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            counts[int(toxic), term_buckets(text)] += 1
    seen = np.flatnonzero(counts.sum(0))
    yield pd.DataFrame({"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]})


def training_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``text, toxic`` of about ``max_rows`` labelled documents that are not held out.

    Rows are picked by a hash of the id, so the sample is spread over the whole table. The
    picked labels are as bounded as the sample, which is why they may be broadcast.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & ~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    share = min(1.0, max_rows / max(1, usable.count()))
    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    picked = picked.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")


def fit(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_terms: int = 1024, min_z: float = 4.0
) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id, toxic`` 0/1) over ``docs`` (``doc_id, text``).

    ``max_rows`` bounds the labelled sample. A bucket takes part if the share of toxic
    documents that hold it differs from that of clean ones by ``min_z`` standard errors;
    the ``max_terms`` strongest are used. Without usable labels every score is 0.5.
    """
    sample = materialize(training_sample(docs, labels, max_rows))
    n = {int(r["toxic"]): r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = n.get(0, 0), n.get(1, 0)
    slot = np.zeros(BUCKETS, np.int16)
    if not clean or not toxic:
        bias = 0.0 if clean == toxic else 5.0 if toxic else -5.0
        return ToxicityModel(slot, bias, np.zeros(1), np.zeros((1, 1)))
    counted = sample.mapInPandas(_label_counts, "bucket long, clean long, toxic long").groupBy("bucket")
    counts = counted.agg(F.sum("clean").alias("c"), F.sum("toxic").alias("t"))
    pooled = (F.col("c") + F.col("t") + 1) / (clean + toxic + 2)
    error = F.sqrt(pooled * (1 - pooled) * (1 / clean + 1 / toxic))
    strength = F.abs(F.col("t") / toxic - F.col("c") / clean) / error
    strong = counts.select("bucket", strength.alias("z")).where(F.col("z") >= min_z)
    chosen = [r["bucket"] for r in strong.orderBy(F.desc("z"), "bucket").limit(max_terms).collect()]
    slot[chosen] = np.arange(1, len(chosen) + 1)

    def active(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slots = [active_slots(t, slot).astype(np.int32) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"].astype(int), "slots": slots})

    rows = sample.mapInPandas(active, "toxic int, slots array<int>").collect()
    rows.sort(key=lambda r: (r["toxic"], r["slots"]))
    return _descend(rows, slot, len(chosen) + 1)


def _descend(rows: list, slot: np.ndarray, width: int, rank: int = 4, epochs: int = 30, seed: int = 7) -> ToxicityModel:
    """Minimise the logistic loss over the sample by Adam steps on small batches."""
    rng = np.random.default_rng(seed)
    y = np.array([r["toxic"] for r in rows], float)
    params = [np.array([np.log(y.mean() / (1 - y.mean()))]), np.zeros(width), rng.normal(0, 0.05, (width, rank))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for part in np.array_split(order, max(1, len(rows) // 256)):
            x = np.zeros((len(part), width))
            for i, k in enumerate(part):
                x[i, rows[k]["slots"]] = 1
            bias, linear, factors = params
            summed = x @ factors
            z = bias + x @ linear + 0.5 * (summed**2 - x @ factors**2).sum(1)
            slope = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[part]) / len(part)
            grads = [
                np.array([slope.sum()]),
                x.T @ slope + 1e-5 * linear,
                x.T @ (slope[:, None] * summed) - (x.T @ slope)[:, None] * factors + 1e-5 * factors,
            ]
            step += 1
            for p, g, (m, v) in zip(params, grads, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    bias, linear, factors = params
    linear[0], factors[0] = 0, 0
    return ToxicityModel(slot, float(bias[0]), linear, factors)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for each row of ``docs``; a null text scores as an empty one."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [model.score(t) for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(scored, docs.select("doc_id", F.lit(0.0).alias("score")).schema)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity score, with ``held_out`` marking those the model never saw labels of."""
    docs = table(spark, base, "documents")
    scored = score(docs, fit(docs, table(spark, base, "labels")))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, all columns kept."""
    model = fit(docs, labels)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype(float)

    return docs.where(toxicity(F.col("text")) < threshold)
