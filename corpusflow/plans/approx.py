"""Estimates from mergeable sketches: HyperLogLog distinct counts and quantile summaries.

Each sketch is built per partition and merged, so a hot label or month costs one small
sketch per task instead of a shuffle of its raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.text import language_label, letter_runs
from corpusflow.plans.articles import bodies, count_words
from corpusflow.plans.ingest import rating_lines
from corpusflow.plans.tags import monthly_tagged

# Relative standard deviation asked of the HyperLogLog++ sketches (1%).
DISTINCT_RSD = 0.01

# Rank accuracy of percentile_approx: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_words_by_language(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct lower-cased body words per language label."""
    a = bodies(spark, base, "language").select(language_label(F.col("language")).alias("label"), "body")
    words = a.select("label", F.explode_outer(letter_runs(F.col("body"))).alias("_run"))
    return words.groupBy("label").agg(
        F.approx_count_distinct(F.lower("_run"), DISTINCT_RSD).cast("double").alias("distinct_words")
    )


def approx_distinct_tags_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct tags (empty and ``null`` included) per publication month."""
    t = monthly_tagged(spark, base).select("year_month", F.explode_outer("tags").alias("tag"))
    return t.groupBy("year_month").agg(F.approx_count_distinct("tag", DISTINCT_RSD).cast("double").alias("distinct_tags"))


def approx_top_words(spark: SparkSession, base: str, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all body words, with their counts.

    The counts are exact (partial aggregation already combines hot words map-side), so
    the result meets any error bound; the threshold is a scalar subquery on the total.
    """
    counts = count_words(bodies(spark, base), "body")
    total = counts.select(F.sum("n").cast("double")).scalar()
    return counts.where(F.col("n") >= F.lit(share) * total).select("word", F.col("n").cast("double").alias("n"))


def approx_vote_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of votes per whole-number score band."""
    r = rating_lines(spark, base).withColumn("band", F.floor("score").cast("int"))
    q = r.groupBy("band").agg(
        F.count(F.lit(1)).alias("titles"),
        F.percentile_approx("votes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select("band", "titles", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
