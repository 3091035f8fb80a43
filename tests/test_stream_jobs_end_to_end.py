"""The streaming jobs run over a table folder to the end and give the batch results."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from corpusflow.plans import ingest
from corpusflow.session import table
from corpusflow.sources import dumps, feed
from corpusflow.streaming import dump_jobs, feed_jobs
from tests import brute
from tests.util import spark_rows


def valid_feed_articles(spark, base):
    return feed.ingest_article_feed(table(spark, base, "article_feed"))[0]


def test_stream_feed_ingest_and_dedup(spark, small):
    want = valid_feed_articles(spark, small)
    assert spark_rows(feed_jobs.stream_feed_ingest(spark, small)) == spark_rows(want)
    firsts = feed_jobs.stream_feed_dedup(spark, small)
    assert firsts.count() == feed.split_feed_lines(table(spark, small, "article_feed")).where(
        F.col("reason").isNull()
    ).select("_line").distinct().count()


def test_stream_word_and_top_word_counts(spark, small):
    bodies = [r.body for r in valid_feed_articles(spark, small).select("body").collect()]
    want = Counter(w for b in bodies for w in brute.words(b))
    got = {r.word: r.n for r in feed_jobs.stream_word_counts(spark, small).collect()}
    assert got == dict(want)
    top = sorted(feed_jobs.stream_top_words(spark, small).collect(), key=lambda r: r["rank"])
    assert [(r.word, r.n) for r in top] == sorted(want.items(), key=lambda x: (-x[1], x[0]))[:100]


def test_stream_tag_counts(spark, small):
    rows = valid_feed_articles(spark, small).select("author", "published", "keywords", "categories").collect()
    by_author, by_month = Counter(), Counter()
    for r in rows:
        tags = brute.tag_list(r.keywords, r.categories)
        by_author.update((r.author, t) for t in tags)
        month = brute.year_month(r.published)
        if month is not None:
            by_month.update((month, t) for t in tags)
    got_author = {(r.author, r.tag): r.n for r in feed_jobs.stream_tag_counts_by_author(spark, small).collect()}
    got_month = {(r.year_month, r.tag): r.n for r in feed_jobs.stream_tag_counts_by_month(spark, small).collect()}
    assert got_author == dict(by_author)
    assert got_month == dict(by_month)


def test_stream_bigram_counts(spark, small):
    stops = brute.stopwords(small)
    rows = valid_feed_articles(spark, small).select("language", "body").collect()
    want = Counter(p for r in rows if brute.is_english(r.language) for p in brute.bigrams(brute.tokens(r.body, stops)))
    got = {(r.word_hi, r.word_lo): r.n for r in feed_jobs.stream_bigram_counts(spark, small).collect()}
    assert got == dict(want)


def test_stream_dump_ingest(spark, small):
    want = dumps.ingest_filmographies(table(spark, small, "filmography_dump"))[0]
    assert spark_rows(dump_jobs.stream_dump_ingest(spark, small)) == spark_rows(want)


def test_dump_reject_counts_sum_the_rejects_of_both_dumps(spark, small):
    _, film = dumps.ingest_filmographies(table(spark, small, "filmography_dump"))
    _, ratings = dumps.rating_lines(table(spark, small, "ratings_dump"))
    both = film.select("dump_file", "reason").unionByName(ratings.select("dump_file", "reason"))
    want = Counter((r.dump_file, r.reason) for r in both.collect())
    got = {(r.dump_file, r.reason): r.lines for r in ingest.dump_reject_counts(spark, small).collect()}
    assert got == dict(want)
