"""Streaming jobs over the article feed: ingestion, running counts and de-duplication.

Running counts are Structured Streaming aggregations in update mode. Their state lives
in the checkpointed state store, partitioned by key across executors; each micro-batch
writes the keys it changed. Counts only grow, so the current value of a key is the
largest value written for it, and ``current_*`` readers take that maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpusflow.functions.tags import tag_list, year_month
from corpusflow.functions.text import adjacent_pairs, clean_tokens, in_language, letter_runs, unordered
from corpusflow.operators.counting import top_k_per_group
from corpusflow.session import table, work_dir
from corpusflow.sources.feed import split_feed_lines, typed_article_columns
from corpusflow.sources.stopwords import load_stopwords
from corpusflow.streaming.runner import read_output, read_stream, run_to_end, start, write_batch

FEED_SCHEMA = "feed_file string, line_no bigint, line string"

ARTICLE_SCHEMA = (
    "feed_file string, line_no bigint, article_id bigint, title string, author string, keywords string, "
    "categories string, language string, source string, published string, url string, section string, "
    "fetched_at timestamp_ntz, summary string, rights string, body string"
)


def feed_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, base, "article_feed", FEED_SCHEMA, max_files_per_trigger)


def valid_articles(lines: DataFrame) -> DataFrame:
    """Typed article rows of the valid lines of a (streaming or batch) feed."""
    split = split_feed_lines(lines)
    return split.where(F.col("reason").isNull()).select("feed_file", "line_no", *typed_article_columns())


# ---- ingestion ----


def start_feed_ingest(lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append valid lines to ``<out>/articles`` and rejected ones to ``<out>/quarantine``."""
    split = split_feed_lines(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good = batch.where(F.col("reason").isNull()).select("feed_file", "line_no", *typed_article_columns())
        bad = batch.where(F.col("reason").isNotNull()).select("feed_file", "line_no", "line", "reason")
        write_batch(good, out, "articles", batch_id)
        write_batch(bad, out, "quarantine", batch_id)
        batch.unpersist()

    return start(split, write, checkpoint)


def ingested_articles(spark: SparkSession, out: str) -> DataFrame:
    return read_output(spark, out, "articles", ARTICLE_SCHEMA).drop("batch")


# ---- running counts ----


def start_running_counts(rows: DataFrame, keys: list[str], out: str, name: str, checkpoint: str) -> StreamingQuery:
    """Keep ``keys, n`` counts of a stream, writing changed keys of each batch to ``<out>/<name>``."""
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, name, batch_id)

    return start(counts, write, checkpoint, output_mode="update")


def current_counts(spark: SparkSession, out: str, name: str, key_schema: str) -> DataFrame:
    """The latest count of every key: counts only grow, so the largest written value."""
    changes = read_output(spark, out, name, key_schema + ", n bigint")
    keys = [c.strip().split(" ")[0] for c in key_schema.split(",")]
    return changes.groupBy(*keys).agg(F.max("n").alias("n"))


def word_rows(lines: DataFrame) -> DataFrame:
    runs = valid_articles(lines).select(F.explode(letter_runs(F.col("body"))).alias("_run"))
    return runs.select(F.lower("_run").alias("word"))


def tag_month_rows(lines: DataFrame) -> DataFrame:
    a = valid_articles(lines).select(
        year_month(F.col("published")).alias("year_month"), tag_list(F.col("keywords"), F.col("categories")).alias("tags")
    )
    return a.where(F.col("year_month").isNotNull()).select("year_month", F.explode("tags").alias("tag"))


def tag_author_rows(lines: DataFrame) -> DataFrame:
    a = valid_articles(lines).select("author", tag_list(F.col("keywords"), F.col("categories")).alias("tags"))
    return a.select("author", F.explode("tags").alias("tag"))


def bigram_rows(lines: DataFrame, stopwords: list[str]) -> DataFrame:
    english = valid_articles(lines).where(in_language(F.col("language")))
    pairs = english.select(F.inline(adjacent_pairs(clean_tokens(F.col("body"), stopwords))))
    return pairs.select(*unordered(F.col("a"), F.col("b"), "word_hi", "word_lo"))


# ---- de-duplication ----


def start_feed_dedup(lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep, per distinct valid line text, the copy with the smallest (feed_file, line_no).

    The state holds one row per distinct text; each batch writes the texts whose
    smallest copy changed, and the reader keeps the smallest copy written per text.
    """
    split = split_feed_lines(lines).where(F.col("reason").isNull())
    rows = split.select(F.col("_line").alias("text"), F.struct("feed_file", "line_no", *typed_article_columns()).alias("row"))
    first = rows.groupBy("text").agg(F.min("row").alias("row"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("text", "row.*"), out, "first_copies", batch_id)

    return start(first, write, checkpoint, output_mode="update")


def first_copies(spark: SparkSession, out: str) -> DataFrame:
    changes = read_output(spark, out, "first_copies", "text string, " + ARTICLE_SCHEMA)
    cols = [c.strip().split(" ")[0] for c in ARTICLE_SCHEMA.split(",")]
    best = changes.groupBy("text").agg(F.min(F.struct(*cols)).alias("row"))
    return best.select("row.*")


# ---- jobs that run a stream over a table folder to the end ----


def _run(spark: SparkSession, label: str, starter) -> str:
    out = work_dir(spark, label)
    run_to_end(starter(out, f"{out}/_checkpoint"))
    return out


def stream_feed_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the feed as a stream of lines into a typed article table."""
    out = _run(spark, "feed-ingest", lambda o, c: start_feed_ingest(feed_stream(spark, base), o, c))
    return ingested_articles(spark, out)


def stream_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running word counts over the bodies of valid feed lines."""
    out = _run(spark, "word-counts", lambda o, c: start_running_counts(word_rows(feed_stream(spark, base)), ["word"], o, "counts", c))
    return current_counts(spark, out, "counts", "word string")


def stream_top_words(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words of the feed stream so far."""
    counts = stream_word_counts(spark, base).withColumn("_all", F.lit(0))
    ranked = top_k_per_group(counts, ["_all"], [F.desc("n"), F.asc("word")], k)
    return ranked.select("rank", "word", "n")


def stream_tag_counts_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Running tag counts per publication month over the feed stream."""
    out = _run(
        spark,
        "tag-month",
        lambda o, c: start_running_counts(tag_month_rows(feed_stream(spark, base)), ["year_month", "tag"], o, "counts", c),
    )
    return current_counts(spark, out, "counts", "year_month string, tag string")


def stream_tag_counts_by_author(spark: SparkSession, base: str) -> DataFrame:
    """Running tag counts per author over the feed stream."""
    out = _run(
        spark,
        "tag-author",
        lambda o, c: start_running_counts(tag_author_rows(feed_stream(spark, base)), ["author", "tag"], o, "counts", c),
    )
    return current_counts(spark, out, "counts", "author string, tag string")


def stream_bigram_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running neighbouring-word pair counts of English feed articles."""
    stops = load_stopwords(table(spark, base, "stopword_lists"))
    out = _run(
        spark,
        "bigrams",
        lambda o, c: start_running_counts(bigram_rows(feed_stream(spark, base), stops), ["word_hi", "word_lo"], o, "counts", c),
    )
    return current_counts(spark, out, "counts", "word_hi string, word_lo string")


def stream_feed_dedup(spark: SparkSession, base: str) -> DataFrame:
    """First copy of every distinct valid feed line over the stream."""
    out = _run(spark, "feed-dedup", lambda o, c: start_feed_dedup(feed_stream(spark, base), o, c))
    return first_copies(spark, out)
