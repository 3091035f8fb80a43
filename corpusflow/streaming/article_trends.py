"""Streaming jobs that follow articles as they arrive: daily tag use and what later versions change.

Lines and versions may come in any order and at any time, so nothing expires. What a batch adds is stored in
a folder of its own, which a replay of the batch replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpusflow.functions.tags import MISSING_TAG, publication_day, tag_list
from corpusflow.session import table, work_dir
from corpusflow.streaming.feed_jobs import feed_stream, valid_articles
from corpusflow.streaming.runner import read_output, read_stream, run_to_end, start, write_batch

TREND_SCHEMA = "day date, tag string, n bigint, n_late bigint"
LATE_SCHEMA = "feed_file string, line_no bigint, article_id bigint, fetched_at timestamp_ntz, day date, tags array<string>"

#: The columns in which versions of an article are compared, in order.
COMPARED = [
    "title", "author", "keywords", "categories", "language", "source", "published", "url", "section", "summary", "rights", "body",
]
CORRECTION_SCHEMA = "article_id bigint, fetched_at timestamp, revised_at timestamp, changed array<string>"


# ---- daily tag use ----


def start_tag_trends(lines: DataFrame, out: str, checkpoint: str, late_after: int = 7) -> StreamingQuery:
    """Count tags per day in ``<out>/counts`` and store late lines in ``<out>/late``.

    A line is late if it was fetched more than ``late_after`` days after its publication day. Each
    batch stores its own counts, so no state is kept and old days cost nothing.
    """
    dated = valid_articles(lines).select(
        "feed_file", "line_no", "article_id", "fetched_at", publication_day(F.col("published")).alias("day"),
        tag_list(F.col("keywords"), F.col("categories")).alias("tags"),
    )
    waited = F.date_diff(F.col("fetched_at").cast("date"), F.col("day"))
    dated = dated.where(F.col("day").isNotNull()).withColumn("late", F.coalesce(waited > late_after, F.lit(False)))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where("late").drop("late"), out, "late", batch_id)
        tags = batch.select("day", "late", F.explode("tags").alias("tag")).where(~F.col("tag").isin("", MISSING_TAG))
        counts = tags.groupBy("day", "tag").agg(F.count_if(~F.col("late")).alias("n"), F.count_if("late").alias("n_late"))
        write_batch(counts, out, "counts", batch_id)
        batch.unpersist()

    return start(dated, write, checkpoint)


def tag_trends(spark: SparkSession, out: str) -> DataFrame:
    """``day, tag, n, n_late`` over all batches so far."""
    counts = read_output(spark, out, "counts", TREND_SCHEMA)
    return counts.groupBy("day", "tag").agg(F.sum("n").alias("n"), F.sum("n_late").alias("n_late"))


def late_lines(spark: SparkSession, out: str) -> DataFrame:
    return read_output(spark, out, "late", LATE_SCHEMA).drop("batch")


def daily_tag_trends(spark: SparkSession, base: str) -> DataFrame:
    """Daily use of each tag over the article feed, with lines fetched long after publication counted apart."""
    out = work_dir(spark, "tag-trends")
    run_to_end(start_tag_trends(feed_stream(spark, base), out, f"{out}/_checkpoint"))
    return tag_trends(spark, out)


# ---- corrections ----


def version_pairs(earlier: DataFrame, later: DataFrame, days: int) -> DataFrame:
    """Versions of one article where ``later`` follows ``earlier`` by at most ``days``, and the columns that differ.

    Both sides meet on the article and a stretch of days, so an article with very many versions
    isn't paired with itself as a whole.
    """
    stretch = F.floor(F.unix_date(F.col("fetched_at").cast("date")) / (days + 1))
    first = earlier.select("article_id", "fetched_at", "marks", stretch.alias("stretch"))
    second = later.select(
        "article_id", F.col("fetched_at").alias("revised_at"), F.col("marks").alias("_new"),
        F.explode(F.array(stretch - 1, stretch)).alias("stretch"),
    )
    wait = F.col("revised_at") - F.col("fetched_at")
    near = (F.col("revised_at") > F.col("fetched_at")) & (wait <= F.expr(f"interval '{int(days)}' day"))
    differs = [F.when(~F.get("marks", i).eqNullSafe(F.get("_new", i)), F.lit(c)) for i, c in enumerate(COMPARED)]
    pairs = first.join(second, ["article_id", "stretch"]).where(near)
    return pairs.select("article_id", "fetched_at", "revised_at", F.array_compact(F.array(*differs)).alias("changed"))


def start_corrections(versions: DataFrame, out: str, checkpoint: str, days: int = 30) -> StreamingQuery:
    """Store the versions that arrive in ``<out>/versions`` and their pairs with known ones in ``<out>/corrections``.

    A version is kept as one SHA-256 per column. A batch reads only earlier versions fetched
    within ``days`` of its own ones. Repeated versions add nothing.
    """
    schema = f"article_id bigint, fetched_at {versions.schema['fetched_at'].dataType.simpleString()}, marks array<string>"
    marked = versions.select("article_id", "fetched_at", F.array(*[F.sha2(F.col(c), 256) for c in COMPARED]).alias("marks"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = read_output(spark, out, "versions", schema).where(F.col("batch") < batch_id).drop("batch")
        margin = F.expr(f"interval '{int(days)}' day")
        span = batch.agg((F.min("fetched_at") - margin).alias("low"), (F.max("fetched_at") + margin).alias("high")).first()
        if span["low"] is not None:
            bounds = [F.lit(span[c]).cast(versions.schema["fetched_at"].dataType) for c in ("low", "high")]
            known = known.where(F.col("fetched_at").between(*bounds))
        key = ["article_id", "fetched_at"]
        write_batch(batch.dropDuplicates(key).join(known, key, "left_anti"), out, "versions", batch_id)
        added = read_output(spark, out, "versions", schema).where(F.col("batch") == batch_id).drop("batch")
        pairs = version_pairs(known.unionByName(added), added, days).unionByName(version_pairs(added, known, days))
        write_batch(pairs, out, "corrections", batch_id)

    return start(marked, write, checkpoint)


def corrections(spark: SparkSession, out: str) -> DataFrame:
    return read_output(spark, out, "corrections", CORRECTION_SCHEMA).drop("batch")


def article_corrections(spark: SparkSession, base: str) -> DataFrame:
    """What changed in an article within 30 days of an earlier version, found as versions arrive."""
    out = work_dir(spark, "corrections")
    versions = read_stream(spark, base, "articles", table(spark, base, "articles").schema)
    run_to_end(start_corrections(versions, out, f"{out}/_checkpoint"))
    return corrections(spark, out)
