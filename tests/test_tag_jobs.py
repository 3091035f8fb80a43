"""Tag jobs and tag graphs against plain-Python brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from corpusflow.plans import approx, graphs, tags
from tests import brute
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _tagged(base):
    return [(r, brute.tag_list(r["keywords"], r["categories"])) for r in brute.rows(base, "articles")]


def test_tag_list_examples(spark):
    df = spark.createDataFrame(
        [("Tech, AI", "Data , AI"), ("", "AI,Data,"), ("", ""), (None, " x ,, y , ,"), (" a ,b", None)],
        "keywords string, categories string",
    )
    from corpusflow.functions.tags import tag_list
    from pyspark.sql import functions as F

    got = [list(r.t) for r in df.select(tag_list(F.col("keywords"), F.col("categories")).alias("t")).collect()]
    assert got == [
        ["Tech", "AI", "Data", "AI"],
        ["", "AI", "Data"],
        [],
        ["null", "x", "", "y"],
        [" a", "b", "null"],
    ]


@pytest.mark.parametrize("scale", SCALES)
def test_article_tag_lists(spark, scale):
    base = data_dir(scale)
    want = {(r["article_id"], r["fetched_at"]): t for r, t in _tagged(base)}
    got = {(r.article_id, r.fetched_at): list(r.tags) for r in tags.article_tag_lists(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_ranked_tag_counts(spark, scale):
    base = data_dir(scale)
    by_author: Counter = Counter()
    pairs: Counter = Counter()
    for r, t in _tagged(base):
        for tag in t:
            by_author[(r["author"], tag)] += 1
        for i in range(1, len(t)):
            for j in range(i + 1, len(t)):
                if t[i] != "null" and t[j] != "null":
                    pairs[(max(t[i], t[j]), min(t[i], t[j]))] += 1
    ranked = sorted(tags.ranked_tag_counts_by_author(spark, base).collect(), key=lambda r: r["rank"])

    def key(x):
        return (-x[2], x[0] is not None, x[0] or "", x[1])

    assert [(r.author, r.tag, r.n) for r in ranked] == sorted(((a, t, n) for (a, t), n in by_author.items()), key=key)
    ranked_pairs = sorted(tags.ranked_tag_pair_counts(spark, base).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked_pairs] == list(range(1, len(pairs) + 1))
    assert [(r.tag_hi, r.tag_lo, r.n) for r in ranked_pairs] == sorted(
        ((h, lo, n) for (h, lo), n in pairs.items()), key=lambda x: (-x[2], x[0], x[1])
    )
    top = defaultdict(list)
    for (a, t), n in by_author.items():
        if t not in ("", "null"):
            top[a].append((t, n))
    want_top = set()
    for a, ts in top.items():
        for i, (t, n) in enumerate(sorted(ts, key=lambda x: (-x[1], x[0]))[:5]):
            want_top.add((a, i + 1, t, n))
    assert {tuple(r) for r in tags.author_top_tags(spark, base).collect()} == want_top


@pytest.mark.parametrize("scale", SCALES)
def test_monthly_tag_jobs(spark, scale):
    base = data_dir(scale)
    counts: Counter = Counter()
    for r, t in _tagged(base):
        ym = brute.year_month(r["published"])
        if ym is not None:
            for tag in t:
                counts[(ym, tag)] += 1
    per_month = defaultdict(list)
    for (ym, t), n in counts.items():
        if t not in ("", "null"):
            per_month[ym].append((t, n))
    want_rank = set()
    for ym, ts in per_month.items():
        for i, (t, n) in enumerate(sorted(ts, key=lambda x: (-x[1], x[0]))[:10]):
            want_rank.add((ym, i + 1, t, n))
    assert {tuple(r) for r in tags.monthly_tag_rank(spark, base).collect()} == want_rank

    import re

    cal = {k: n for k, n in counts.items() if re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", k[0])}

    def prev(ym):
        y, m = int(ym[:4]), int(ym[5:])
        return f"{y - 1:04d}-12" if m == 1 else f"{y:04d}-{m - 1:02d}"

    want_mom = {(t, ym): (n, cal.get((prev(ym), t), 0)) for (ym, t), n in cal.items()}
    got_mom = {(r.tag, r.year_month): (r.n, r.prev_n) for r in tags.tag_month_over_month(spark, base).collect()}
    assert got_mom == want_mom
    assert all(r.change == r.n - r.prev_n for r in tags.tag_month_over_month(spark, base).collect())

    months = defaultdict(set)
    for r, t in _tagged(base):
        ym = brute.year_month(r["published"])
        if ym is not None and re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", ym):
            for tag in brute.clean_set(t):
                months[tag].add(ym)
    want_span = {t: (min(m), max(m), len(m)) for t, m in months.items()}
    got_span = {r.tag: (r.first_month, r.last_month, r.months) for r in tags.tag_first_last_month(spark, base).collect()}
    assert got_span == want_span

    distinct = defaultdict(set)
    for (ym, t) in counts:
        distinct[ym].add(t)
    got = {r.year_month: r.distinct_tags for r in approx.approx_distinct_tags_by_month(spark, base).collect()}
    assert got.keys() == {brute.year_month(r["published"]) for r in brute.rows(base, "articles")} - {None}
    for ym, v in got.items():
        exact = len(distinct.get(ym, ()))
        assert abs(v - exact) <= 0.05 * exact


def _clean_sets(base):
    return [brute.clean_set(t) for _, t in _tagged(base)]


@pytest.mark.parametrize("scale", SCALES)
def test_tag_pair_lift(spark, scale):
    base = data_dir(scale)
    sets = _clean_sets(base)
    single: Counter = Counter()
    pair: Counter = Counter()
    for s in sets:
        single.update(s)
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                pair[(s[j], s[i])] += 1
    n_rows = len(sets)
    got = {(r.tag_hi, r.tag_lo): (r.n, r.lift) for r in tags.tag_pair_lift(spark, base).collect()}
    assert got.keys() == pair.keys()
    for (h, lo), n in pair.items():
        assert got[(h, lo)][0] == n
        assert math.isclose(got[(h, lo)][1], n * n_rows / (single[h] * single[lo]), rel_tol=1e-12)


def _components(nodes, edges):
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in nodes:
        groups[find(v)].append(v)
    out = {}
    for members in groups.values():
        smallest = min(members)
        for v in members:
            out[v] = (smallest, len(members))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_tag_graph_components(spark, scale):
    base = data_dir(scale)
    sets = _clean_sets(base)
    nodes = {t for s in sets for t in s}
    edges = [(s[0], t) for s in sets for t in s[1:]]
    want = _components(nodes, edges)
    got = {r.tag: (r.component, r.size) for r in graphs.tag_graph_components(spark, base).collect()}
    assert got == want


def test_tag_pagerank(spark, small):
    sets = _clean_sets(small)
    weight: Counter = Counter()
    for s in sets:
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                weight[(s[i], s[j])] += 1
    nodes = sorted({t for e in weight for t in e})
    idx = {t: i for i, t in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), c in weight.items():
        w[idx[a], idx[b]] += c
        w[idx[b], idx[a]] += c
    p = w / w.sum(axis=1, keepdims=True)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        rank = 0.15 / n + 0.85 * (p.T @ rank)
    got = {r.tag: r.rank for r in graphs.tag_pagerank(spark, small).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for t in nodes:
        assert math.isclose(got[t], rank[idx[t]], rel_tol=1e-7, abs_tol=1e-12)


def test_monthly_counts_are_stored_with_the_articles_left_out(spark, scratch):
    dates = ["2020-05-01", None, "unknown", "2020-"]
    rows = [(f"a{i}", "2024-01-01", d, "x,y", None) for i, d in enumerate(dates)]
    articles = spark.createDataFrame(rows, "article_id string, fetched_at string, published string, keywords string, categories string")
    articles.write.parquet(f"{scratch}/articles.parquet")
    tags.write_tag_counts_by_month(spark, scratch, f"{scratch}/out")
    counts = spark.read.parquet(f"{scratch}/out/table").collect()
    assert {(r.year_month, r.tag, r.n) for r in counts} == {("2020-05", t, 1) for t in ("x", "y", "null")}
    left_out = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert {(r.article_id, r.reason) for r in left_out} == {("a1", "null_date"), ("a2", "no_dash"), ("a3", "empty_after_dash")}
