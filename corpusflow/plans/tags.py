"""Tag statistics over the two comma-separated tag fields of articles.

Tag pairs are generated inside each row (lists are short), then counted with map-side
partial aggregation. Nothing gathers a whole author, month or tag into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.functions.tags import (
    MISSING_TAG,
    clean_tag_set,
    is_calendar_month,
    month_index,
    month_problem,
    tag_list,
    year_month,
)
from corpusflow.functions.text import language_label, trim_controls
from corpusflow.operators.counting import count_by, top_k_per_group, with_global_position
from corpusflow.session import table
from corpusflow.sources.sinks import write_with_quarantine


def tagged_articles(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    """Articles with their ordered ``tags`` list next to ``cols``."""
    a = table(spark, base, "articles")
    return a.select(*cols, tag_list(F.col("keywords"), F.col("categories")).alias("tags"))


def article_tag_lists(spark: SparkSession, base: str) -> DataFrame:
    """Each document's tag list, in order, repeats kept."""
    a = table(spark, base, "articles").select("article_id", "fetched_at", "keywords", "categories")
    docs = a.dropDuplicates(["article_id", "fetched_at"])
    return docs.select("article_id", "fetched_at", tag_list(F.col("keywords"), F.col("categories")).alias("tags"))


def count_tags_by(df: DataFrame, key: str) -> DataFrame:
    """``key, tag, n``: occurrences of each tag in the lists of the key's rows."""
    return count_by(df.select(key, F.explode("tags").alias("tag")), [key, "tag"])


def tag_counts_by_author(spark: SparkSession, base: str) -> DataFrame:
    """Tag occurrences per author over both tag fields, repeats counted."""
    return count_tags_by(tagged_articles(spark, base, "author"), "author")


def tag_counts_by_language(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of real tags (not ``''`` or ``null``) per language label, repeats counted.

    The label is trimmed of characters up to U+0020 and lower-cased; a null label is its
    own group. Shows which topics each language edition covers.
    """
    t = tagged_articles(spark, base, "language").select(
        language_label(F.col("language")).alias("language"), F.explode("tags").alias("tag")
    )
    real = t.where((F.col("tag") != "") & (F.col("tag") != MISSING_TAG))
    return count_by(real, ["language", "tag"])


def monthly_tagged(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    """Tagged articles with a usable publication month."""
    t = tagged_articles(spark, base, "published", *cols).withColumn("year_month", year_month(F.col("published")))
    return t.where(F.col("year_month").isNotNull())


def month_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Articles without a usable publication month, with the reason."""
    a = table(spark, base, "articles").select("article_id", "fetched_at", "published")
    return a.withColumn("reason", month_problem(F.col("published"))).where(F.col("reason").isNotNull())


def tag_counts_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Tag occurrences per publication year and month."""
    return count_tags_by(monthly_tagged(spark, base), "year_month")


def write_tag_counts_by_month(spark: SparkSession, base: str, out: str) -> None:
    """Write the monthly tag counts to ``<out>/table`` and the articles left out of them, with the reason, to ``<out>/quarantine``."""
    write_with_quarantine(tag_counts_by_month(spark, base), month_quarantine(spark, base), out)


def pair_rows(df: DataFrame, skip: int) -> DataFrame:
    """Unordered pairs of list positions ``skip <= i < j``, leaving out ``null`` tags.

    Positions are taken before ``null`` tags are dropped. Two generators stream the
    pairs, so a row never holds an array of all its pairs.
    """
    first = df.select("tags", F.posexplode("tags").alias("i", "a")).where(F.col("i") >= skip)
    later = first.select(
        "a", F.explode(F.slice("tags", F.col("i") + 2, F.greatest(F.size("tags") - F.col("i") - 1, F.lit(0)))).alias("b")
    )
    real = later.where((F.col("a") != MISSING_TAG) & (F.col("b") != MISSING_TAG))
    return real.select(F.greatest("a", "b").alias("tag_hi"), F.least("a", "b").alias("tag_lo"))


def tag_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    """Unordered tag pairs per row, the first tag and ``null`` tags left out."""
    return count_by(pair_rows(tagged_articles(spark, base), skip=1), ["tag_hi", "tag_lo"])


def tag_pair_counts_all_positions(spark: SparkSession, base: str) -> DataFrame:
    """Unordered tag pairs per row with the first tag pairing too."""
    return count_by(pair_rows(tagged_articles(spark, base), skip=0), ["tag_hi", "tag_lo"])


def ranked_tag_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tag pair counts (first tag left out) ranked from most to least frequent."""
    ranked = with_global_position(tag_pair_counts(spark, base), [F.desc("n"), F.asc("tag_hi"), F.asc("tag_lo")])
    return ranked.select("rank", "tag_hi", "tag_lo", "n")


def ranked_tag_counts_by_author(spark: SparkSession, base: str) -> DataFrame:
    """Tag counts per author ranked across all authors; null authors sort first among ties."""
    ranked = with_global_position(
        tag_counts_by_author(spark, base), [F.desc("n"), F.asc_nulls_first("author"), F.asc("tag")]
    )
    return ranked.select("rank", "author", "tag", "n")


def clean_sets(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    """Rows with ``tags``: their distinct real tags, sorted."""
    t = tagged_articles(spark, base, *cols)
    return t.select(*cols, clean_tag_set(F.col("tags")).alias("tags"))


def set_pair_rows(df: DataFrame) -> DataFrame:
    """Every pair of two different tags of a sorted clean set: ``tag_hi > tag_lo``."""
    first = df.select("tags", F.posexplode("tags").alias("i", "lo"))
    pairs = first.select(
        "lo", F.explode(F.slice("tags", F.col("i") + 2, F.greatest(F.size("tags") - F.col("i") - 1, F.lit(0)))).alias("hi")
    )
    return pairs.select(F.col("hi").alias("tag_hi"), F.col("lo").alias("tag_lo"))


def tag_cooccurrence_clean(spark: SparkSession, base: str) -> DataFrame:
    """Number of rows whose clean tag set holds both tags of each pair."""
    return count_by(set_pair_rows(clean_sets(spark, base)), ["tag_hi", "tag_lo"])


def tag_pair_lift(spark: SparkSession, base: str) -> DataFrame:
    """Co-occurrence of real tag pairs against what their separate frequencies predict."""
    sets = clean_sets(spark, base)
    n_rows = table(spark, base, "articles").select(F.count(F.lit(1)).cast("double")).scalar()
    singles = count_by(sets.select(F.explode("tags").alias("tag")), ["tag"], name="nt")
    pairs = count_by(set_pair_rows(sets), ["tag_hi", "tag_lo"])
    hi = singles.select(F.col("tag").alias("tag_hi"), F.col("nt").alias("n_hi"))
    lo = singles.select(F.col("tag").alias("tag_lo"), F.col("nt").alias("n_lo"))
    joined = pairs.join(hi, "tag_hi").join(lo, "tag_lo")
    lift = F.col("n") * n_rows / (F.col("n_hi").cast("double") * F.col("n_lo"))
    return joined.select("tag_hi", "tag_lo", "n", lift.alias("lift"))


def tag_article_counts_by_author(spark: SparkSession, base: str) -> DataFrame:
    """Per author, the number of rows whose clean tag set holds each tag."""
    sets = clean_sets(spark, base, "author")
    return count_by(sets.select("author", F.explode("tags").alias("tag")), ["author", "tag"])


def real_tag_counts(counts: DataFrame) -> DataFrame:
    return counts.where((F.col("tag") != "") & (F.col("tag") != MISSING_TAG))


def author_top_tags(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` most used real tags of each author."""
    counts = real_tag_counts(tag_counts_by_author(spark, base))
    top = top_k_per_group(counts, ["author"], [F.desc("n"), F.asc("tag")], k)
    return top.select("author", "rank", "tag", "n")


def monthly_tag_rank(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent real tags of each publication month."""
    counts = real_tag_counts(tag_counts_by_month(spark, base))
    top = top_k_per_group(counts, ["year_month"], [F.desc("n"), F.asc("tag")], k)
    return top.select("year_month", "rank", "tag", "n")


def tag_month_over_month(spark: SparkSession, base: str) -> DataFrame:
    """Each tag's monthly count against the previous calendar month.

    A tag has at most one row per calendar month, so the per-tag window is bounded by
    the number of months, however frequent the tag is.
    """
    counts = tag_counts_by_month(spark, base).where(is_calendar_month(F.col("year_month")))
    counts = counts.withColumn("_m", month_index(F.col("year_month")))
    w = Window.partitionBy("tag").orderBy("_m")
    prev_m, prev_n = F.lag("_m").over(w), F.lag("n").over(w)
    with_prev = counts.withColumn("prev_n", F.when(prev_m == F.col("_m") - 1, prev_n).otherwise(F.lit(0)).cast("bigint"))
    return with_prev.select("tag", "year_month", "n", "prev_n", (F.col("n") - F.col("prev_n")).alias("change"))


def tag_first_last_month(spark: SparkSession, base: str) -> DataFrame:
    """First and last calendar month of every real tag and the number of months it appears in."""
    t = monthly_tagged(spark, base).where(is_calendar_month(F.col("year_month")))
    pairs = t.select("year_month", F.explode(clean_tag_set(F.col("tags"))).alias("tag")).distinct()
    return pairs.groupBy("tag").agg(
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
        F.count(F.lit(1)).alias("months"),
    )


def tag_spellings(spark: SparkSession, base: str) -> DataFrame:
    """Each tag as written with ``main_tag``, the most common spelling among tags equal but for case and outer spaces.

    Ties go to the smallest spelling by code point. Empty tags and ``null`` are left out.
    """
    tags = count_by(tagged_articles(spark, base).select(F.explode("tags").alias("tag")), ["tag"])
    plain = trim_controls(F.col("tag"))
    tags = tags.select("tag", "n", plain.alias("plain"), F.lower(plain).alias("same"))
    tags = tags.where(~F.col("same").isin("", MISSING_TAG))
    spellings = tags.groupBy("same", "plain").agg(F.sum("n").alias("n"))
    main = spellings.groupBy("same").agg(F.min_by("plain", F.struct(-F.col("n"), "plain")).alias("main_tag"))
    return tags.join(main, "same").select("tag", "main_tag", "n")
