"""Exact search against scoring every pair."""

from __future__ import annotations

from math import floor, isfinite

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from corpusflow.llm import exact_search as es
from corpusflow.session import table


def plain_matches(rows, every=50, k=5, scale=256):
    rows = [(i, [floor(scale * x) for x in v]) for i, v in rows if v is not None and all(x is not None and isfinite(x) for x in v)]
    ids, whole = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.int64)
    out = set()
    for i, v in rows:
        if i % every == 0:
            scores = whole @ np.array(v, np.int64)
            best = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            out |= {(i, rank + 1, int(ids[j]), int(scores[j])) for rank, j in enumerate(best)}
    return out


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_of_stored_vectors(spark, scale, request):
    base = request.getfixturevalue(scale)
    rows = [(r["vec_id"], r["embedding"]) for r in table(spark, base, "embeddings").collect()]
    got = [tuple(r) for r in es.top_matches(spark, base).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_matches(rows)


def made_up(rng, n):
    """Vectors made up for the test: clusters, a third of all rows equal, zeros, very long ones and unusable ones."""
    centres = rng.normal(size=(20, 6))
    rows = []
    for i in range(n):
        v = centres[0] if i % 3 == 0 else centres[rng.integers(20)] + rng.normal(size=6) * 0.05
        rows.append((i, [float(x) for x in v * (0 if i % 11 == 0 else 3000 if i % 97 == 0 else 1)]))
    odd = [None, [None] * 6, [float("nan")] * 6, [float("-inf")] + [0.0] * 5]
    return rows + [(n + i, v) for i, v in enumerate(odd)]


@pytest.mark.parametrize("n", [1, 4, 3000])
def test_matches_over_many_small_shards_and_pages(spark, monkeypatch, n):
    for name, size in {"SHARD": 300, "PAGE": 32, "QUERY_BLOCK": 16, "BLOCKS_PER_COPY": 2}.items():
        monkeypatch.setattr(es, name, size)
    rows = made_up(np.random.default_rng(n), n)
    df = spark.createDataFrame([(*r, "x", 0) for r in rows], "vec_id long, embedding array<double>, vector string, score int")
    got = [tuple(r) for r in es.highest_products(df, F.col("vec_id") % 10 == 0, 4).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_matches(rows, 10, 4)


def test_repeated_rows_count_once_and_an_empty_table_has_no_matches(spark):
    rows = spark.createDataFrame([(0, [1.0]), (0, [1.0]), (1, [0.5]), (1, [0.5]), (None, [9.0])], "vec_id long, embedding array<float>")
    got = es.highest_products(rows, F.col("vec_id") == 0, 3)
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 256 * 128)]
    assert es.highest_products(rows.limit(0), F.lit(True), 3).count() == 0


def test_queries_of_many_shards_are_not_sent_through_the_driver(spark):
    rows = spark.createDataFrame([(i, [i, 1], [i]) for i in range(20)], "node long, vector array<int>, ids array<long>")
    asked = rows.select("node", "vector", F.lit(0).alias("region"), F.lit(0).alias("shard"), F.lit(es.LOWEST).alias("floor"))
    found = es.Index(rows, 2, 3).search(asked, 20)
    assert found.count() == 60
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_bounds_spare_most_of_a_clustered_shard(monkeypatch):
    """Pages of other clusters aren't scored once the query's own cluster has filled its list."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(32, 16)) * 1000
    members = (centres[np.arange(8192) % 32] + rng.normal(size=(8192, 16)) * 20).astype(np.int64)
    radius = float(np.sqrt((members**2).sum(1).max()))
    group = pd.DataFrame({"region": 0, "shard": 0, "node": range(8192), "vector": list(members), "ids": [[i] for i in range(8192)]})
    tree = es.shard_tree(group, es.on_sphere(members[:1].astype(float), radius), radius, 6).iloc[0].to_dict()
    search = es.ShardSearch(tree, 16, radius, 6)
    scored, reach = [], search.within_reach
    monkeypatch.setattr(search, "within_reach", lambda *a: scored.append((len(a[1]), reach(*a))) or scored[-1][1])
    queries = members[:64].astype(float)
    query, found, score = search.search(queries, np.full(64, es.LOWEST))
    exact = members[:64] @ members.T
    assert [sorted(score[query == q])[::-1] for q in range(64)] == [sorted(exact[q])[::-1][:6] for q in range(64)]
    assert sum(n * (b - a) for n, (a, b) in scored) < 0.5 * exact.size
