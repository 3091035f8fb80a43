"""Word, token and bigram jobs against plain-Python brute force on the given tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from corpusflow.functions.credits import strict_int
from corpusflow.plans import approx, articles
from tests import brute
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_word_counts(spark, scale):
    base = data_dir(scale)
    got = {r.word: r.n for r in articles.word_counts(spark, base).collect()}
    assert got == dict(brute.word_counts(base))


@pytest.mark.parametrize("scale", SCALES)
def test_ranked_and_key_ordered_word_counts(spark, scale):
    base = data_dir(scale)
    want = brute.word_counts(base)
    ranked = sorted(articles.ranked_word_counts(spark, base).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(want) + 1))
    assert [(r.word, r.n) for r in ranked] == sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))
    keyed = sorted(articles.word_counts_in_key_order(spark, base).collect(), key=lambda r: r.pos)
    assert [r.word for r in keyed] == sorted(want, key=lambda w: w.encode("utf-8"))


def test_line_word_counts(spark, small):
    want: Counter = Counter()
    for r in brute.rows(small, "article_feed"):
        want.update(brute.words(r["line"]))
    got = {r.word: r.n for r in articles.line_word_counts(spark, small).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", SCALES)
def test_top_words_per_language(spark, scale):
    base = data_dir(scale)
    per: dict = defaultdict(Counter)
    for r in brute.rows(base, "articles"):
        per[brute.label(r["language"])].update(brute.words(r["body"]))
    want = set()
    for lab, c in per.items():
        for i, (w, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:20]):
            want.add((lab, i + 1, w, n))
    got = {tuple(r) for r in articles.top_words_per_language(spark, base).collect()}
    assert got == want


def _documents(base):
    docs = {}
    for r in brute.rows(base, "articles"):
        docs[(r["article_id"], r["fetched_at"])] = r
    return docs


@pytest.mark.parametrize("scale", SCALES)
def test_word_document_frequency(spark, scale):
    base = data_dir(scale)
    sets = defaultdict(set)
    for r in brute.rows(base, "articles"):
        sets[r["article_id"]].update(brute.words(r["body"]))
    want: Counter = Counter()
    for s in sets.values():
        want.update(s)
    got = {r.word: r.df for r in articles.word_document_frequency(spark, base).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", SCALES)
def test_tfidf_top_terms(spark, scale):
    base = data_dir(scale)
    docs = _documents(base)
    tfs = {k: Counter(brute.words(r["body"])) for k, r in docs.items()}
    df: Counter = Counter()
    for tf in tfs.values():
        df.update(tf.keys())
    n = len(docs)
    want = {}
    for (aid, ts), tf in tfs.items():
        scored = sorted(((c * math.log(n / df[w]), w) for w, c in tf.items()), key=lambda x: (-x[0], x[1]))[:5]
        for i, (s, w) in enumerate(scored):
            want[(aid, ts, i + 1)] = (w, s)
    got = {(r.article_id, r.fetched_at, r["rank"]): (r.word, r.score) for r in articles.tfidf_top_terms(spark, base).collect()}
    assert got.keys() == want.keys()
    for k, (w, s) in want.items():
        assert got[k][0] == w or math.isclose(got[k][1], s, rel_tol=1e-9)
        assert math.isclose(got[k][1], s, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("scale", SCALES)
def test_article_length_stats(spark, scale):
    base = data_dir(scale)
    per = defaultdict(list)
    for r in _documents(base).values():
        per[brute.label(r["language"])].append(len(brute.words(r["body"])))
    got = {r.label: r for r in articles.article_length_stats(spark, base).collect()}
    assert got.keys() == per.keys()
    for lab, lens in per.items():
        g = got[lab]
        assert (g.articles, g.words, g.min_words, g.max_words) == (len(lens), sum(lens), min(lens), max(lens))
        assert math.isclose(g.mean_words, sum(lens) / len(lens))


@pytest.mark.parametrize("scale", SCALES)
def test_normalized_text_and_tokens(spark, scale):
    base = data_dir(scale)
    stops = brute.stopwords(base)
    docs = _documents(base)
    norm = {(r.article_id, r.fetched_at): r.text for r in articles.normalized_article_text(spark, base).collect()}
    assert norm == {k: (None if r["body"] is None else brute.normalize(r["body"])) for k, r in docs.items()}
    toks = {(r.article_id, r.fetched_at): list(r.tokens) for r in articles.article_tokens(spark, base).collect()}
    want = {k: brute.tokens(r["body"], stops) for k, r in docs.items() if brute.is_english(r["language"])}
    assert toks == want


@pytest.mark.parametrize("scale", SCALES)
def test_bigram_counts(spark, scale):
    base = data_dir(scale)
    stops = brute.stopwords(base)
    english: Counter = Counter()
    every: Counter = Counter()
    for r in brute.rows(base, "articles"):
        pairs = brute.bigrams(brute.tokens(r["body"], stops))
        every.update(pairs)
        if brute.is_english(r["language"]):
            english.update(pairs)
    got = {(r.word_hi, r.word_lo): r.n for r in articles.bigram_counts(spark, base).collect()}
    assert got == dict(english)
    got_all = {(r.word_hi, r.word_lo): r.n for r in articles.bigram_counts_any_language(spark, base).collect()}
    assert got_all == dict(every)
    ranked = sorted(articles.ranked_bigram_counts(spark, base).collect(), key=lambda r: r["rank"])
    assert [(r.word_hi, r.word_lo, r.n) for r in ranked] == sorted(
        ((h, lo, n) for (h, lo), n in english.items()), key=lambda x: (-x[2], x[0], x[1])
    )
    partners = defaultdict(list)
    for (h, lo), n in english.items():
        partners[h].append((lo, n))
        if h != lo:
            partners[lo].append((h, n))
    want_top = set()
    for w, ps in partners.items():
        for i, (p, n) in enumerate(sorted(ps, key=lambda x: (-x[1], x[0]))[:3]):
            want_top.add((w, i + 1, p, n))
    assert {tuple(r) for r in articles.bigram_top_partners(spark, base).collect()} == want_top


def test_language_mix_by_month(spark, small):
    counts: Counter = Counter()
    for r in brute.rows(small, "articles"):
        ym = brute.year_month(r["published"])
        if ym is not None:
            counts[(ym, brute.label(r["language"]))] += 1
    totals: Counter = Counter()
    for (ym, _), n in counts.items():
        totals[ym] += n
    got = {(r.year_month, r.label): (r.n_rows, r.share) for r in articles.language_mix_by_month(spark, small).collect()}
    assert got.keys() == counts.keys()
    for k, n in counts.items():
        assert got[k][0] == n and math.isclose(got[k][1], n / totals[k[0]])


def test_stopword_removal_edge_cases(spark):
    from pyspark.sql import functions as F

    from corpusflow.functions.text import remove_stopwords

    cases = ["the cat", "then the", "x@the@y", "́the", "thé the", "théthe the2 2the", "", "$1 the $2"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r.r for r in df.select(remove_stopwords(F.col("s"), ["the", "2the"]).alias("r")).collect()]
    stops = {"the", "2the"}
    want = ["".join(r for r in brute.RUN.findall(c) if not (brute.WORD_RUN.fullmatch(r) and r in stops)) for c in cases]
    assert got == want


def test_approx_distinct_and_heavy_hitters(spark, small):
    per = defaultdict(set)
    total: Counter = Counter()
    for r in brute.rows(small, "articles"):
        ws = brute.words(r["body"])
        per[brute.label(r["language"])].update(ws)
        total.update(ws)
    got = {r.label: r.distinct_words for r in approx.approx_distinct_words_by_language(spark, small).collect()}
    assert got.keys() == per.keys()
    for lab, s in per.items():
        assert abs(got[lab] - len(s)) <= 0.05 * len(s)
    t = sum(total.values())
    hh = {r.word: r.n for r in approx.approx_top_words(spark, small).collect()}
    for w, c in total.items():
        if c >= 0.001 * t:
            assert w in hh and abs(hh[w] - c) <= 0.0001 * t
        if c < 0.0009 * t:
            assert w not in hh


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bigram_counts_by_month(spark, scale):
    base = data_dir(scale)
    stops = brute.stopwords(base)
    want: Counter = Counter()
    for r in brute.rows(base, "articles"):
        month = brute.year_month(r["published"])
        if month is not None and brute.is_english(r["language"]):
            want.update((month, hi, lo) for hi, lo in brute.bigrams(brute.tokens(r["body"], stops)))
    got = {(r.year_month, r.word_hi, r.word_lo): r.n for r in articles.bigram_counts_by_month(spark, base).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_word_counts_by_source(spark, scale):
    base = data_dir(scale)
    want: Counter = Counter()
    for r in brute.rows(base, "articles"):
        want.update((r["source"], w) for w in brute.words(r["body"]))
    got = {(r.source, r.word): r.n for r in articles.word_counts_by_source(spark, base).collect()}
    assert got == dict(want)


def test_bigrams_of_another_language(spark, small):
    stops = set(articles.default_stopwords(spark, small, "spanish"))
    rows = articles.articles(spark, small).select("language", "body").collect()
    spanish = [r for r in rows if r.language and r.language.strip().lower() == "spanish"]
    want = Counter(p for r in spanish for p in brute.bigrams(brute.tokens(r.body, stops)))
    got = articles.bigram_counts(spark, small, language="Spanish", stop_list="spanish").collect()
    assert want and {(r.word_hi, r.word_lo): r.n for r in got} == want


def test_integers_with_a_trailing_line_ending_are_rejected(spark):
    rows = spark.createDataFrame([("5\r",), ("5\n",), ("5",)], "t string").select(strict_int(F.col("t")).alias("n")).collect()
    assert [r.n for r in rows] == [None, None, 5]
