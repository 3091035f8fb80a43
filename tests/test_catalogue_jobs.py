"""Jobs that combine tables: catalogue, changes, merged articles, phrases and the word index, against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log

import pytest

from corpusflow.functions.credits import CREDIT_FIELDS
from corpusflow.plans import articles, films, ingest, tags
from corpusflow.session import table
from corpusflow.sources.feed import ARTICLE_FIELDS
from tests.conftest import data_dir

KEY = ["title", "year", "title_no", "kind"]


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def best_ratings(rows, keep):
    best = {}
    for r in sorted(filter(keep, rows), key=lambda r: (-r.votes, r.dump_file, r.line_no)):
        best.setdefault(tuple(r[k] for k in KEY), r)
    return best


def test_film_catalogue_and_changes(spark, base):
    credits, ratings = ingest.dump_credits(spark, base).collect(), ingest.ingest_ratings(spark, base).collect()
    cast = defaultdict(set)
    for c in credits:
        cast[tuple(c[k] for k in KEY)].add(c.actor)
    best = best_ratings(ratings, lambda r: r.kind and r.episode is None)
    want = {k: (sorted(cast.get(k, [])), best[k].votes if k in best else None) for k in cast.keys() | best.keys()}
    rows = ingest.film_catalogue(spark, base).collect()
    assert {tuple(r[k] for k in KEY): (r.actors, r.votes) for r in rows} == want and len(rows) == len(want)

    fields = ["actor", *CREDIT_FIELDS]
    new, old = ({tuple(r[f] for f in fields) for r in side} for side in (credits, films.credits(spark, base).collect()))
    changes = [(r.change, *(r[f] for f in fields)) for r in ingest.credit_changes(spark, base).collect()]
    assert len(changes) == len(new ^ old)
    assert set(changes) == {("added", *c) for c in new - old} | {("dropped", *c) for c in old - new}


def test_rated_films_and_kinds(spark, base):
    rows = ingest.ingest_ratings(spark, base).collect()
    best = best_ratings(rows, lambda r: r.kind == films.THEATRICAL and r.votes >= 1)
    mean = sum(r.score for r in best.values()) / len(best)
    want = sorted(((r.votes * r.score + 1000 * mean) / (r.votes + 1000) for r in best.values()), reverse=True)[:250]
    top = ingest.top_rated_films(spark, base).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, len(want) + 1))
    assert [r.weighted for r in top] == pytest.approx(want)
    votes, made = Counter(), defaultdict(set)
    for r in rows:
        if r.kind:
            votes[r.kind] += r.votes
            made[r.kind].add((r.title, r.year, r.title_no))
    kinds = {r.kind: (r.productions, r.votes) for r in ingest.rating_votes_by_kind(spark, base).collect()}
    assert kinds == {k: (len(made[k]), votes[k]) for k in made}


def test_merged_articles_are_the_newest(spark, base):
    newest = {}
    stored = [(r, (r.fetched_at is not None, str(r.fetched_at), False, "", 0)) for r in table(spark, base, "articles").collect()]
    fed = ingest.ingest_article_feed(spark, base).collect()
    fed = [(r, (r.fetched_at is not None, str(r.fetched_at), True, r.feed_file, r.line_no)) for r in fed]
    for r, age in stored + fed:
        if r.article_id not in newest or age > newest[r.article_id][0]:
            newest[r.article_id] = age, tuple(r[f] for f in ARTICLE_FIELDS)
    got = ingest.merge_article_feed(spark, base).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr(r) for _, r in newest.values())


def test_word_index_numbers_every_word_once(spark, base):
    places, words = defaultdict(list), Counter()
    for r in articles.article_word_index(spark, base).collect():
        places[r.article_id, r.fetched_at] += r.positions
        words[r.word] += 1
        assert r.positions == sorted(r.positions)
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in places.values())
    lengths = articles.article_length_stats(spark, base).collect()
    assert sum(map(len, places.values())) == sum(r.words for r in lengths)


def test_places_of_words_are_found_within_each_text(spark):
    """Single words are not shuffled or grouped, so they can't spill."""
    rows = [(1, ["b", "a", "b"]), (1, ["b"]), (2, []), (3, None)]
    found = articles.word_places(spark.createDataFrame(rows, "id int, words array<string>"), "id")
    assert sorted(map(tuple, found.collect())) == [("a", 1, [2]), ("b", 1, [1]), ("b", 1, [1, 3])]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan


def test_phrases_of_english_articles(spark, base):
    n, first, second = Counter(), Counter(), Counter()
    for r in articles.article_tokens(spark, base).collect():
        for a, b in zip(r.tokens, r.tokens[1:]):
            n[a, b] += 1
            first[a] += 1
            second[b] += 1
    whole = sum(n.values())
    want = {p: c * log(c * whole / (first[p[0]] * second[p[1]])) for p, c in n.items() if c * whole > first[p[0]] * second[p[1]]}
    got = {(r["first"], r["second"]): r.strength for r in articles.language_phrases(spark, base, "English", "default").collect()}
    assert got == pytest.approx(want)


def test_tag_spellings(spark, base):
    n = Counter(t for r in tags.tagged_articles(spark, base).collect() for t in r.tags)
    groups = defaultdict(Counter)
    outer = "".join(map(chr, range(0x21)))
    for t, c in n.items():
        groups[t.strip(outer).lower()][t.strip(outer)] += c
    main = {g: min(s, key=lambda p: (-s[p], p)) for g, s in groups.items() if g not in ("", "null")}
    want = {t: (main[t.strip(outer).lower()], c) for t, c in n.items() if t.strip(outer).lower() in main}
    assert {r.tag: (r.main_tag, r.n) for r in tags.tag_spellings(spark, base).collect()} == want
