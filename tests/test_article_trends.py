"""Tag trends and corrections that arrive in parts, out of order and with a restart, against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from corpusflow.session import table
from corpusflow.sources import feed
from corpusflow.streaming import article_trends as trends
from corpusflow.streaming.feed_jobs import feed_stream
from corpusflow.streaming.runner import read_stream, run_to_end
from tests import brute
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def land(df, scratch, name, key):
    """Yield once per third of ``df``, in an order unlike the table's, after adding it to the source folder."""
    for part in (2, 0, 1):
        df.where(F.pmod(F.xxhash64(key), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(os.path.join(scratch, f"{name}.parquet"))
        yield


def test_daily_tag_trends(spark, base, scratch):
    lines = table(spark, base, "article_feed")
    for _ in land(lines, scratch, "article_feed", "line_no"):
        run_to_end(trends.start_tag_trends(feed_stream(spark, scratch), f"{scratch}/out", f"{scratch}/ckpt"))
    counts, late_places = {}, Counter()
    for r in feed.ingest_article_feed(lines)[0].collect():
        found = re.match(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?![0-9])", r.published or "")
        try:
            day = date(*map(int, found.groups())) if found else None
        except ValueError:
            day = None
        if day is None:
            continue
        late = r.fetched_at is not None and (r.fetched_at.date() - day).days > 7
        late_places[r.feed_file, r.line_no] += late
        for tag in brute.tag_list(r.keywords, r.categories):
            if tag not in ("", "null"):
                counts.setdefault((day, tag), [0, 0])[late] += 1
    got = {(r.day, r.tag): [r.n, r.n_late] for r in trends.tag_trends(spark, f"{scratch}/out").collect()}
    assert got == counts
    assert Counter((r.feed_file, r.line_no) for r in trends.late_lines(spark, f"{scratch}/out").collect()) == +late_places


def plain_corrections(rows):
    versions = {(r["article_id"], r["fetched_at"]): r for r in rows}
    by_article = {}
    for (article, at), r in versions.items():
        by_article.setdefault(article, []).append((at, r))
    return {
        (article, at, later, tuple(c for c in trends.COMPARED if a[c] != b[c]))
        for article, found in by_article.items() for at, a in found for later, b in found
        if timedelta(0) < later - at <= timedelta(days=30)
    }


def test_article_corrections(spark, base, scratch):
    """Versions made up from the stored ones, exactly 30 days and a moment more apart, join those of the table."""
    stored = table(spark, base, "articles")
    moved = [stored.withColumn("fetched_at", F.col("fetched_at") + F.expr(f"interval {wait}")).withColumn("title", title)
             for wait, title in [("30 days", F.lit(None).cast("string")), ("30 days 1 microsecond", F.lit("")), ("12 hours", F.col("title"))]]
    versions = stored.unionByName(moved[0]).unionByName(moved[1]).unionByName(moved[2])
    for _ in land(versions, scratch, "articles", "fetched_at"):
        stream = read_stream(spark, scratch, "articles", versions.schema)
        run_to_end(trends.start_corrections(stream, f"{scratch}/out", f"{scratch}/ckpt"))
    got = [(r.article_id, r.fetched_at, r.revised_at, tuple(r.changed)) for r in trends.corrections(spark, f"{scratch}/out").collect()]
    assert set(got) == plain_corrections([r.asDict() for r in versions.collect()])
    assert len(got) == len(set(got))
