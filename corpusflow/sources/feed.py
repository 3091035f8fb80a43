"""Tab-separated article feed lines and raw ``key<TAB>count`` files.

Both readers keep every field exactly as written, type only what the layout types, and
send each malformed line to a quarantine table with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.credits import strict_int

# The 14 article fields of a feed line, in order.
ARTICLE_FIELDS = [
    "article_id",
    "title",
    "author",
    "keywords",
    "categories",
    "language",
    "source",
    "published",
    "url",
    "section",
    "fetched_at",
    "summary",
    "rights",
    "body",
]

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _time_ok(text: Column) -> Column:
    return text.rlike(TIME_SHAPE) & F.try_to_timestamp(text, F.lit(TIME_FORMAT)).isNotNull()


def split_feed_lines(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_f`` (the fields) and ``reason`` (null for a valid line) to feed lines.

    One trailing carriage return is dropped, then the line is split at every tab,
    keeping empty fields. Reasons, first match wins: ``blank``, ``short`` (fewer than 14
    fields), ``bad_id`` (field 1 is not an unsigned BIGINT), ``bad_time`` (field 11 is
    neither empty nor a valid ``yyyy-MM-dd HH:mm:ss`` time).
    """
    line = F.regexp_replace(F.col(line_col), r"\r\z", "")
    d = feed.withColumn("_line", line).withColumn("_f", F.split("_line", "\t", -1))
    f = F.col("_f")
    id_text, time_text = F.get(f, 0), F.get(f, 10)
    reason = (
        F.when(F.col("_line") == "", F.lit("blank"))
        .when(F.size(f) < len(ARTICLE_FIELDS), F.lit("short"))
        .when(~(id_text.rlike(r"^[0-9]+\z") & id_text.try_cast("bigint").isNotNull()), F.lit("bad_id"))
        .when(~((time_text == "") | _time_ok(time_text)), F.lit("bad_time"))
    )
    return d.withColumn("reason", reason)


def typed_article_columns() -> list[Column]:
    """The 14 fields of a valid split line, typed like the articles table."""
    f = F.col("_f")
    cols = []
    for i, name in enumerate(ARTICLE_FIELDS):
        v = F.get(f, i)
        if name == "article_id":
            v = v.cast("bigint")
        elif name == "fetched_at":
            v = F.when(v != "", F.to_timestamp_ntz(v, F.lit(TIME_FORMAT)))
        cols.append(v.alias(name))
    return cols


def ingest_article_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed article rows from valid feed lines, and the rejected lines with their reason."""
    split = split_feed_lines(feed)
    good = split.where(F.col("reason").isNull()).select("feed_file", "line_no", *typed_article_columns())
    rejects = split.where(F.col("reason").isNotNull()).select("feed_file", "line_no", "line", "reason")
    return good, rejects


def feed_reject_counts(feed: DataFrame) -> DataFrame:
    """Rejected feed lines per file and reason."""
    rejects = split_feed_lines(feed).where(F.col("reason").isNotNull())
    return rejects.groupBy("feed_file", "reason").agg(F.count(F.lit(1)).alias("lines"))


def read_count_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Entries ``key, n`` of ``key<TAB>count`` lines, and the rejected lines with a reason.

    A line is valid with at least two tab-separated fields and a second field that is
    an optional sign and digits within BIGINT; later fields are ignored and repeated
    keys are not merged.
    """
    f = F.split(F.col(line_col), "\t", -1)
    count_text = F.get(f, 1)
    d = lines.withColumn("_f", f)
    reason = (
        F.when(F.col(line_col) == "", F.lit("empty"))
        .when(F.size("_f") < 2, F.lit("no_tab"))
        .when(~count_text.rlike(r"^[+-]?[0-9]+\z"), F.lit("bad_count"))
        .when(strict_int(count_text, "bigint").isNull(), F.lit("overflow"))
    )
    d = d.withColumn("reason", reason)
    good = d.where(F.col("reason").isNull()).select(
        F.get(F.col("_f"), 0).alias("key"), F.get(F.col("_f"), 1).cast("bigint").alias("n")
    )
    rejects = d.where(F.col("reason").isNotNull()).drop("_f")
    return good, rejects


# The fields of an exported credit line, in order.
CREDIT_LINE_FIELDS = ["actor", "title", "year", "title_no", "kind", "episode", "billing", "role"]


def read_credit_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Credits from tab-separated export lines, and the lines that are not one.

    A line holds the eight credit fields; year and billing are integers with -1 for
    missing, and ``null`` stands for a missing text. Lines with another number of fields
    are rejected as ``bad_fields``, a year or billing that is not an integer as ``bad_number``.
    """
    f = F.split(F.col(line_col), "\t", -1)
    d = lines.withColumn("_f", f)
    year_text, billing_text = F.get(F.col("_f"), 2), F.get(F.col("_f"), 6)
    reason = F.when(F.size("_f") != len(CREDIT_LINE_FIELDS), F.lit("bad_fields")).when(
        strict_int(year_text).isNull() | strict_int(billing_text).isNull(), F.lit("bad_number")
    )
    d = d.withColumn("reason", reason)

    def text(i: int) -> Column:
        v = F.get(F.col("_f"), i)
        return F.when(v != "null", v)

    def number(v: Column) -> Column:
        n = strict_int(v)
        return F.when(n != -1, n)

    good = d.where(F.col("reason").isNull()).select(
        text(0).alias("actor"),
        text(1).alias("title"),
        number(year_text).alias("year"),
        text(3).alias("title_no"),
        text(4).alias("kind"),
        text(5).alias("episode"),
        number(billing_text).alias("billing"),
        text(7).alias("role"),
    )
    rejects = d.where(F.col("reason").isNotNull()).drop("_f")
    return good, rejects
