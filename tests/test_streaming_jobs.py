"""Streaming jobs give the batch result even when the input arrives in two parts.

Each test lands the first half of a table in a source folder, drains the stream, stops
it, lands the second half and restarts the stream from the same checkpoint. The final
result must equal the batch computation over the whole table.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from corpusflow.plans import ingest
from corpusflow.session import table
from corpusflow.sources import dumps, feed
from corpusflow.streaming import dump_jobs, feed_jobs
from corpusflow.streaming.runner import run_to_end
from tests.conftest import data_dir
from tests.util import spark_rows


def arrive_in_two_parts(spark, base, name, scratch, starter):
    """Run ``starter(source_base, out, checkpoint)`` once per half of table ``name``."""
    whole = table(spark, base, name)
    cut = whole.agg(F.max("line_no")).first()[0] // 2
    source = os.path.join(scratch, "source")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for part in (F.col("line_no") <= cut, F.col("line_no") > cut):
        whole.where(part).write.mode("append").parquet(os.path.join(source, f"{name}.parquet"))
        run_to_end(starter(source, out, ckpt))
    return whole, out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_feed_ingest(spark, scratch, scale):
    lines, out = arrive_in_two_parts(
        spark, data_dir(scale), "article_feed", scratch,
        lambda src, o, c: feed_jobs.start_feed_ingest(feed_jobs.feed_stream(spark, src), o, c),
    )
    want = feed.ingest_article_feed(lines)[0]
    assert spark_rows(feed_jobs.ingested_articles(spark, out)) == spark_rows(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_word_counts_match_hand_count(spark, scratch, scale):
    lines, out = arrive_in_two_parts(
        spark, data_dir(scale), "article_feed", scratch,
        lambda src, o, c: feed_jobs.start_running_counts(
            feed_jobs.word_rows(feed_jobs.feed_stream(spark, src)), ["word"], o, "counts", c
        ),
    )
    bodies = [r.body for r in feed.ingest_article_feed(lines)[0].select("body").collect()]
    want = Counter(w.lower() for b in bodies if b for w in regex.findall(r"\p{L}+", b))
    got = {r.word: r.n for r in feed_jobs.current_counts(spark, out, "counts", "word string").collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_tag_counts(spark, scratch, scale):
    base = data_dir(scale)
    lines, out = arrive_in_two_parts(
        spark, base, "article_feed", scratch,
        lambda src, o, c: feed_jobs.start_running_counts(
            feed_jobs.tag_month_rows(feed_jobs.feed_stream(spark, src)), ["year_month", "tag"], o, "counts", c
        ),
    )
    want = feed_jobs.tag_month_rows(lines).groupBy("year_month", "tag").count()
    got = feed_jobs.current_counts(spark, out, "counts", "year_month string, tag string")
    assert spark_rows(got) == spark_rows(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_feed_dedup_keeps_first_copy(spark, scratch, scale):
    lines, out = arrive_in_two_parts(
        spark, data_dir(scale), "article_feed", scratch,
        lambda src, o, c: feed_jobs.start_feed_dedup(feed_jobs.feed_stream(spark, src), o, c),
    )
    valid = feed.split_feed_lines(lines).where(F.col("reason").isNull())
    first = {}
    for r in valid.select("_line", "feed_file", "line_no").collect():
        key = (r.feed_file, r.line_no)
        if r._line not in first or key < first[r._line]:
            first[r._line] = key
    got = sorted((r.feed_file, r.line_no) for r in feed_jobs.first_copies(spark, out).collect())
    assert got == sorted(first.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_dump_ingest_with_blocks_split_between_arrivals(spark, scratch, scale):
    dump, out = arrive_in_two_parts(
        spark, data_dir(scale), "filmography_dump", scratch,
        lambda src, o, c: dump_jobs.start_dump_ingest(dump_jobs.dump_stream(spark, src), o, c),
    )
    ingest.write_dump_credits(dump_jobs.landed_lines(spark, out), f"{out}/tables")
    for part, want in zip(("credits", "quarantine"), dumps.ingest_filmographies(dump), strict=True):
        assert spark_rows(spark.read.parquet(f"{out}/tables/{part}")) == spark_rows(want)


def test_a_credit_line_that_arrives_before_its_actor_leaves_no_stale_credit(spark, scratch):
    """Line 242 comes first and looks like a credit; with lines 240 and 241 it is the actor of an empty block."""
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    for lines in [(242, "Harbor (1999)")], [(240, "Roe, Lee"), (241, "")]:
        part = spark.createDataFrame([("d", n, text) for n, text in lines], dump_jobs.DUMP_SCHEMA)
        part.write.mode("append").parquet(os.path.join(source, "filmography_dump.parquet"))
        run_to_end(dump_jobs.start_dump_ingest(dump_jobs.dump_stream(spark, source), out, os.path.join(scratch, "ckpt")))
    ingest.write_dump_credits(dump_jobs.landed_lines(spark, out), f"{out}/tables")
    assert spark.read.parquet(f"{out}/tables/credits").count() == 0
    assert spark.read.parquet(f"{out}/tables/quarantine").count() == 0
