"""Written outputs read back to what the jobs return, and never overwrite a folder."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from corpusflow.plans import articles, films, ingest
from corpusflow.session import table
from corpusflow.sources import dumps, feed
from tests.conftest import data_dir
from tests.util import spark_rows

CREDIT_COLUMNS = ["actor", "title", "year", "title_no", "kind", "episode", "billing", "role"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_filmography_ingest_writes_credits_and_quarantine(spark, scratch, scale):
    base = data_dir(scale)
    out = os.path.join(scratch, "ingest")
    ingest.write_filmography_ingest(spark, base, out)
    credits, rejects = dumps.ingest_filmographies(table(spark, base, "filmography_dump"))
    assert spark_rows(spark.read.parquet(f"{out}/credits")) == spark_rows(credits)
    assert spark_rows(spark.read.parquet(f"{out}/quarantine")) == spark_rows(rejects)
    with pytest.raises(AnalysisException):
        ingest.write_filmography_ingest(spark, base, out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_credit_text_round_trip(spark, scratch, scale):
    base = data_dir(scale)
    out = os.path.join(scratch, "credits-text")
    films.write_credits_text(spark, base, out)
    back, rejects = feed.read_credit_lines(spark.read.text(out).withColumnRenamed("value", "line"))
    assert rejects.count() == 0
    assert spark_rows(back) == spark_rows(films.credits(spark, base).select(*CREDIT_COLUMNS))


def test_word_counts_text_reads_back_in_key_order(spark, scratch, small):
    out = os.path.join(scratch, "word-counts")
    articles.write_word_counts(spark, small, out)
    lines = spark.read.text(out).withColumnRenamed("value", "line").withColumn("count_file", F.lit("w"))
    good, rejects = feed.read_count_lines(lines)
    assert rejects.count() == 0
    assert spark_rows(good) == spark_rows(articles.word_counts(spark, small).select(F.col("word").alias("key"), "n"))
    files = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    words = [line.split("\t")[0] for p in files for line in open(os.path.join(out, p), encoding="utf-8").read().splitlines()]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))


def test_ratings_text_written_as_exported(spark, scratch, small):
    out = os.path.join(scratch, "ratings-text")
    ingest.write_ratings_text(spark, small, out)
    back = spark.read.text(out).withColumnRenamed("value", "line")
    assert spark_rows(back) == spark_rows(ingest.export_ratings_text(spark, small))


def test_credit_lines_reject_malformed_lines(spark):
    # Made-up export lines: valid, missing fields, a bad year, all placeholders.
    lines = ["A\tT\t1999\tII\tTV_MOVIE\tnull\t3\tBoss", "A\tT\t1999", "A\tT\tx\tnull\tK\tnull\t-1\tnull",
             "null\tnull\t-1\tnull\tnull\tnull\t-1\tnull"]
    good, rejects = feed.read_credit_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert sorted((tuple(r) for r in good.collect()), key=repr) == sorted(
        [("A", "T", 1999, "II", "TV_MOVIE", None, 3, "Boss"), (None, None, None, None, None, None, None, None)],
        key=repr,
    )
    assert sorted(r.reason for r in rejects.collect()) == ["bad_fields", "bad_number"]
