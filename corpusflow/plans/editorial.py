"""The clean article table and the reports that start from it.

``clean_articles`` keeps the newest version of each article, with a typed date, a tidy byline and
merged tag spellings. The reports read only the columns they need of it, so article bodies are
shuffled only where a report reads them.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.functions.tags import calendar_month, month_problem, publication_day, tag_list
from corpusflow.functions.text import language_label, lower_words, none_if_empty, trim_controls
from corpusflow.operators.counting import count_by, top_k_per_group
from corpusflow.operators.partitioning import broadcast_if_small, spread
from corpusflow.plans.tags import tag_spellings
from corpusflow.session import materialize, table, work_dir
from corpusflow.sources.sinks import write_with_quarantine

#: An HLL sketch of 2^16 counters errs by about 0.4 %, and a month's sketch takes 64 KB at most.
SKETCH_BITS = 16

#: Bursts and articles of a month that are compared in one group, about. Busier months are cut into several groups.
MONTH_BURSTS = 2_000
MONTH_ARTICLES = 20_000


def newest_articles(spark: SparkSession, base: str) -> DataFrame:
    """The newest row of each article with ``year_month`` (null if it has no usable month) and a tidy ``language``."""
    newest = top_k_per_group(table(spark, base, "articles"), ["article_id"], [F.desc("fetched_at")], 1, "_nth").drop("_nth")
    language = none_if_empty(language_label(F.col("language")))
    return newest.withColumn("year_month", calendar_month(F.col("published"))).withColumn("language", language)


def with_main_tags(rows: DataFrame, spellings: DataFrame) -> DataFrame:
    """``rows`` with each entry of ``tags`` in its main spelling, each once, in order of first appearance.

    Entries without a main spelling are left out. Only ids and tags are exploded, and the list of
    spellings is sent to every task only if it is small.
    """
    entries = rows.select("article_id", F.posexplode("tags").alias("place", "tag"))
    known, _ = broadcast_if_small(spellings.select("tag", "main_tag"))
    placed = F.array_sort(F.collect_list(F.struct("place", "main_tag")))
    found = entries.join(known, "tag").groupBy("article_id").agg(placed.alias("_found"))
    tags = F.coalesce(F.array_distinct("_found.main_tag"), F.array().cast("array<string>"))
    return rows.drop("tags").join(found, "article_id", "left").withColumn("tags", tags)


def clean_articles(spark: SparkSession, base: str) -> DataFrame:
    """One row per article with a usable month, from its newest version.

    ``published_on`` is null if the day is missing or not in the calendar. ``author`` and
    ``language`` are trimmed, and null when empty. Title, source and body stay as written.
    """
    usable = newest_articles(spark, base).where(F.col("year_month").isNotNull()).select(
        "article_id",
        "fetched_at",
        "title",
        none_if_empty(trim_controls(F.col("author"))).alias("author"),
        "language",
        "source",
        "year_month",
        publication_day(F.col("published")).alias("published_on"),
        tag_list(F.col("keywords"), F.col("categories")).alias("tags"),
        "body",
    )
    columns = usable.columns
    return with_main_tags(usable, tag_spellings(spark, base)).select(*columns)


def undated_articles(spark: SparkSession, base: str) -> DataFrame:
    """Articles whose newest version has no usable month, with the reason."""
    left_out = newest_articles(spark, base).where(F.col("year_month").isNull())
    reason = F.coalesce(month_problem(F.col("published")), F.lit("no_calendar_month"))
    return left_out.select("article_id", "fetched_at", "published", reason.alias("reason"))


def write_clean_articles(spark: SparkSession, base: str, out: str) -> None:
    """Write the clean articles to ``<out>/table`` and those without a usable month to ``<out>/quarantine``."""
    write_with_quarantine(clean_articles(spark, base), undated_articles(spark, base), out)


def article_counts_all_levels(spark: SparkSession, base: str) -> DataFrame:
    """Articles by language, source and month, with every subtotal and the grand total.

    ``all_languages``, ``all_sources`` and ``all_months`` tell a total from a missing value; both
    have a null there. Articles are counted at the finest level first, so only counts are
    multiplied for the totals.
    """
    keys = ["language", "source", "year_month"]
    finest = count_by(newest_articles(spark, base), keys)
    flags = zip(keys, ["all_languages", "all_sources", "all_months"], strict=True)
    totals = finest.cube(*keys).agg(*[(F.grouping(k) == 1).alias(name) for k, name in flags], F.sum("n").alias("articles"))
    return totals.where(F.col("articles") > 0)


# ---- bursts ----


def burst_days(dated: DataFrame, gap: int) -> DataFrame:
    """``author, published_on, first_day, n``: each author's days with the first day of their run.

    Days at most ``gap`` days apart are in one run. Articles are counted per author and day first, so
    a byline that a third of all articles carry reaches the window as one row per day.
    """
    daily = count_by(dated, ["author", "published_on"])
    by_day = Window.partitionBy("author").orderBy("published_on")
    before = F.lag("published_on").over(by_day)
    opens = F.when(before.isNull() | (F.date_diff("published_on", before) > gap), F.col("published_on"))
    return daily.withColumn("_opens", opens).select(
        "author", "published_on", F.last("_opens", ignorenulls=True).over(by_day).alias("first_day"), "n"
    )


def bursts(days: DataFrame) -> DataFrame:
    """The runs of two articles or more of ``burst_days``."""
    runs = days.groupBy("author", "first_day").agg(
        F.max("published_on").alias("last_day"), F.sum("n").alias("articles"), F.count(F.lit(1)).alias("active_days")
    )
    return runs.where(F.col("articles") > 1)


def dated_bylines(spark: SparkSession, base: str) -> DataFrame:
    """Clean articles with an author and a date."""
    return clean_articles(spark, base).where(F.col("author").isNotNull() & F.col("published_on").isNotNull())


def author_bursts(spark: SparkSession, base: str, gap: int = 7) -> DataFrame:
    """Periods in which an author published article after article, at most ``gap`` days apart."""
    found = bursts(burst_days(dated_bylines(spark, base).select("author", "published_on"), gap))
    return found.select("author", "first_day", "last_day", "articles", "active_days")


def count_rivals(wanted: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
    """``burst, rival, n``: how many ``offered`` articles of each other author lie in a burst's days and share a tag with it."""
    found = [(np.zeros(0, np.int64),) * 3]
    if len(wanted) and len(offered):
        offered = offered.sort_values("day")
        days, authors = offered["day"].to_numpy(), offered["writer"].to_numpy()
        author, numbers = pd.factorize(authors)
        tag, names = pd.factorize(np.concatenate(offered["tags"].to_list()))
        known, starts = pd.Index(names), np.append(0, np.cumsum(offered["tags"].map(len)))
        for burst in wanted.itertuples():
            first, end = np.searchsorted(days, [burst.from_day, burst.to_day + 1])
            if first == end:
                continue
            shared = np.zeros(len(names) + 1, bool)
            shared[known.get_indexer(burst.tags)] = True
            shared[-1] = False  # where unknown tags went
            meets = np.logical_or.reduceat(shared[tag[starts[first] : starts[end]]], starts[first:end] - starts[first])
            n = np.bincount(author[first:end][meets & (authors[first:end] != burst.writer)])
            rivals = np.flatnonzero(n)
            found.append((np.full(len(rivals), burst.burst), numbers[rivals], n[rivals]))
    return pd.DataFrame(dict(zip(["burst", "rival", "n"], map(np.concatenate, zip(*found, strict=True)), strict=True)))


def burst_rivals(spark: SparkSession, base: str, gap: int = 7) -> DataFrame:
    """For each burst, the articles by others in that time that share a tag with it, and their authors.

    Bursts and articles meet by calendar month, in groups of bounded size. A group passes on one
    count per burst and rival, so the pairs of bursts and articles are never shuffled or stored.
    """
    dated = materialize(dated_bylines(spark, base).select("article_id", "author", "published_on", "tags"))
    days = materialize(burst_days(dated, gap))
    found = materialize(bursts(days).withColumn("burst", F.monotonically_increasing_id()))
    writers = materialize(days.select("author").distinct().withColumn("writer", F.monotonically_increasing_id()))
    placed = dated.join(days.drop("n"), ["author", "published_on"]).join(found.select("author", "first_day", "burst"), ["author", "first_day"])
    topics = placed.select("burst", F.explode("tags").alias("tag")).groupBy("burst").agg(F.collect_set("tag").alias("tags"))
    months = F.sequence(F.trunc("first_day", "month"), F.trunc("last_day", "month"), F.expr("interval 1 month"))
    wanted = materialize(found.join(writers, "author").join(topics, "burst").select(
        "burst", "writer", F.unix_date("first_day").alias("from_day"), F.unix_date("last_day").alias("to_day"), "tags",
        F.explode(months).alias("month"),
    ))
    offered = materialize(dated.where(F.size("tags") > 0).join(writers, "author").select(
        "article_id", "writer", F.unix_date("published_on").alias("day"), "tags", F.trunc("published_on", "month").alias("month")
    ))

    def parts(rows: DataFrame, most: int) -> int:
        return ceil((rows.groupBy("month").count().agg(F.max("count")).first()[0] or 1) / most)

    across, down = parts(wanted, MONTH_BURSTS), parts(offered, MONTH_ARTICLES)
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (across, down)]
    wanted = wanted.select("*", F.pmod(F.xxhash64("burst"), F.lit(across)).cast("int").alias("across"), every[1].alias("down"))
    offered = offered.select("*", every[0].alias("across"), F.pmod(F.xxhash64("article_id"), F.lit(down)).cast("int").alias("down"))
    group = ["month", "across", "down"]
    met = wanted.groupBy(*group).cogroup(offered.groupBy(*group)).applyInPandas(count_rivals, "burst long, rival long, n long")
    counts = count_by(met, ["burst", "rival"], weight="n").groupBy("burst").agg(
        F.sum("n").alias("rival_articles"), F.count(F.lit(1)).alias("rival_authors")
    )
    told = found.select("burst", "author", "first_day", "last_day").join(counts, "burst", "left").drop("burst")
    return told.na.fill(0, ["rival_articles", "rival_authors"])


# ---- tags over time and in texts ----


def tag_moving_average(spark: SparkSession, base: str, days: int = 90) -> DataFrame:
    """``tag, day, n, mean_<days>``: a tag's articles on a day, and per day over the ``days`` that end with it.

    Days without the tag count as zero, those before its first one too; they get no row of their
    own. Articles are summed per day first, so the window sees one row per tag and day.
    """
    dated = clean_articles(spark, base).where(F.col("published_on").isNotNull())
    daily = count_by(dated.select(F.explode("tags").alias("tag"), F.col("published_on").alias("day")), ["tag", "day"])
    recent = Window.partitionBy("tag").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return daily.select("tag", "day", "n", (F.sum("n").over(recent) / days).alias(f"mean_{days}"))


def word_sequences(words: Column, length: int) -> Column:
    """All runs of ``length`` neighbouring words, each joined by spaces."""
    starts = F.sequence(F.lit(1), F.size(words) - length + 1)
    runs = F.transform(starts, lambda i: F.array_join(F.slice(words, i, length), " "))
    return F.when(F.size(words) >= length, runs).otherwise(F.array().cast("array<string>"))


def untagged_mentions(spark: SparkSession, base: str) -> DataFrame:
    """``article_id, tag, mentions``: known tags that an article's body names but the article doesn't carry.

    Bodies are cut into word runs of the lengths that tags have, which are then looked up among
    the tags' words. Only the list of different lengths comes to the driver.
    """
    docs = materialize(clean_articles(spark, base).select("article_id", "tags", "body"))
    words = lower_words(F.col("tag"))
    named = docs.select(F.explode("tags").alias("tag")).distinct().select("tag", F.array_join(words, " ").alias("run"), F.size(words).alias("length"))
    known = materialize(named.where(F.col("length") > 0))
    lengths = [r["length"] for r in known.select("length").distinct().collect()]
    if not lengths:
        return docs.select("article_id", F.lit("").alias("tag"), F.lit(0).cast("bigint").alias("mentions")).limit(0)
    phrases, _ = broadcast_if_small(known.select("tag", "run"))
    texts = spread(docs.where(F.col("body").isNotNull())).select("article_id", "tags", lower_words(F.col("body")).alias("words"))
    runs = F.flatten(F.array(*[word_sequences(F.col("words"), n) for n in sorted(lengths)]))
    met = texts.select("article_id", "tags", F.explode(runs).alias("run")).join(phrases, "run")
    return count_by(met.where(~F.array_contains("tags", F.col("tag"))), ["article_id", "tag"], name="mentions")


# ---- distinct words of any period ----


def write_month_summaries(spark: SparkSession, base: str, out: str) -> None:
    """Write ``year_month, words``, one sketch of the body words per month, into the new folder ``out``."""
    words = spread(clean_articles(spark, base).select("year_month", "body")).select(
        "year_month", F.explode_outer(lower_words(F.col("body"))).alias("word")
    )
    sketches = words.groupBy("year_month").agg(F.hll_sketch_agg("word", SKETCH_BITS).alias("words"))
    sketches.write.mode("errorifexists").parquet(out)


def calendar_years(summaries: DataFrame) -> DataFrame:
    """``first_month, last_month`` of every calendar year that has a summary."""
    years = summaries.select(F.substring("year_month", 1, 4).alias("year")).distinct()
    return years.select(F.concat("year", F.lit("-01")).alias("first_month"), F.concat("year", F.lit("-12")).alias("last_month"))


def distinct_words(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated number of different words in each period, from monthly summaries.

    ``periods`` has ``first_month`` and ``last_month`` as ``yyyy-MM``, both included; they may overlap.
    A period without words gives 0.
    """
    first, last = (F.to_date(F.concat(c, F.lit("-01"))) for c in ("first_month", "last_month"))
    months = F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month")))
    asked = periods.distinct().select("first_month", "last_month", F.explode_outer(months).alias("month"))
    asked = asked.withColumn("year_month", F.date_format("month", "yyyy-MM"))
    merged = asked.join(summaries, "year_month", "left").groupBy("first_month", "last_month").agg(F.hll_union_agg("words").alias("words"))
    estimate = F.coalesce(F.hll_sketch_estimate("words"), F.lit(0)).cast("double")
    return merged.select("first_month", "last_month", estimate.alias("distinct_words"))


def distinct_words_by_period(spark: SparkSession, base: str, periods: DataFrame | None = None) -> DataFrame:
    """Different words in the articles of each period, by default of each calendar year.

    The monthly summaries are stored in the shared checkpoint folder; periods are answered from them alone.
    """
    out = work_dir(spark, "month-words")
    write_month_summaries(spark, base, out)
    summaries = spark.read.parquet(out)
    return distinct_words(summaries, calendar_years(summaries) if periods is None else periods)
