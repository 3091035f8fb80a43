"""Film-credit jobs over the typed credits table.

Placeholders (-1, the text ``null``) are turned into nulls first, and grouping keys
keep nulls together. Casts are grouped with partial aggregation; co-star pairs come
from a join of each film's distinct cast with itself, which AQE splits when one film
is far larger than the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.functions.credits import CREDIT_FIELDS, clean_credit_columns, kind_order
from corpusflow.operators.counting import top_k_per_group
from corpusflow.sources.sinks import placeholder, write_lines
from corpusflow.session import table

FILM_KEY = ["title", "year", "title_no"]
THEATRICAL = "THEATRICAL_MOVIE"


def credits(spark: SparkSession, base: str) -> DataFrame:
    """The credits table with placeholders turned into nulls."""
    return clean_credit_columns(table(spark, base, "film_credits"))


def theatrical(spark: SparkSession, base: str) -> DataFrame:
    return credits(spark, base).where(F.col("kind") == THEATRICAL)


def collect_cast(df: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, actors``: every actor of the group, sorted by code point, repeats kept."""
    return df.groupBy(*keys).agg(F.array_sort(F.collect_list("actor")).alias("actors"))


def film_casts(spark: SparkSession, base: str) -> DataFrame:
    """All actors of each theatrical film, repeats kept."""
    return collect_cast(theatrical(spark, base), FILM_KEY)


def film_casts_all_kinds(spark: SparkSession, base: str) -> DataFrame:
    """Cast list of every production of any kind, repeats kept."""
    return collect_cast(credits(spark, base), FILM_KEY + ["kind"])


def cast_lines(casts: DataFrame) -> DataFrame:
    """Export lines ``title##year##title_no<TAB>actor<TAB>actor...`` with -1 and null placeholders."""
    key = F.concat_ws(
        "##", F.col("title"), F.coalesce(F.col("year").cast("string"), F.lit("-1")), placeholder(F.col("title_no"))
    )
    return casts.select(F.concat(key, F.lit("\t"), F.array_join("actors", "\t")).alias("line"))


def write_film_casts(spark: SparkSession, base: str, out: str) -> None:
    """Write the cast of each theatrical film as one text line into the new folder ``out``."""
    write_lines(cast_lines(film_casts(spark, base)), out)


def sort_key_columns(keys: list[str]) -> list[F.Column]:
    """Sort keys for credits: kinds by production order (then any other text), nulls first."""
    cols = []
    for k in keys:
        if k == "kind":
            cols.append(F.when(F.col("kind").isNotNull(), kind_order(F.col("kind"))))
        cols.append(F.col(k))
    return cols


def nest_sorted_credits(df: DataFrame, group: list[str], keys: list[str]) -> DataFrame:
    """``group, credits``: each group's credit structs sorted by ``keys``, nulls first.

    Every element carries its sort key in front, so ``sort_array`` orders the whole
    list in one JVM-side sort after partial aggregation.
    """
    key_cols = [c.alias(f"_k{i}") for i, c in enumerate(sort_key_columns(keys))]
    item = F.struct(*key_cols, F.struct(*[F.col(c) for c in CREDIT_FIELDS]).alias("credit"))
    nested = df.groupBy(*group).agg(F.sort_array(F.collect_list(item)).alias("_items"))
    return nested.select(*group, F.transform("_items", lambda x: x["credit"]).alias("credits"))


def actor_filmographies(spark: SparkSession, base: str) -> DataFrame:
    """Each actor's distinct credits as one sorted list of structs."""
    c = credits(spark, base).select("actor", *CREDIT_FIELDS).distinct()
    order = ["title", "year", "kind", "role", "billing", "title_no", "episode"]
    return nest_sorted_credits(c, ["actor"], order)


def export_credits_text(spark: SparkSession, base: str) -> DataFrame:
    """Each credit as a tab-separated line with -1 and ``null`` for missing values."""
    c = credits(spark, base)
    fields = [
        placeholder(F.col("actor")),
        placeholder(F.col("title")),
        placeholder(F.col("year"), "-1"),
        placeholder(F.col("title_no")),
        placeholder(F.col("kind")),
        placeholder(F.col("episode")),
        placeholder(F.col("billing"), "-1"),
        placeholder(F.col("role")),
    ]
    return c.select(F.concat_ws("\t", *fields).alias("line"))


def write_credits_text(spark: SparkSession, base: str, out: str) -> None:
    """Write the exported credit lines as text files into the new folder ``out``."""
    write_lines(export_credits_text(spark, base), out)


def film_casts_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (film, actor) rows of theatrical films."""
    return theatrical(spark, base).select(*FILM_KEY, "actor").distinct()


def costar_pairs(cast: DataFrame) -> DataFrame:
    """``*FILM_KEY, actor_hi, actor_lo``: one row per film and unordered pair of its different actors.

    The distinct cast of each film is joined with itself on the film key (null-safe).
    A film of m actors yields its m(m-1)/2 pairs across the join's tasks, and AQE's
    skew handling splits the partition of an oversized film.
    """
    left = cast.select(*[F.col(k).alias(f"l_{k}") for k in FILM_KEY], F.col("actor").alias("actor_hi"))
    right = cast.select(*[F.col(k).alias(f"r_{k}") for k in FILM_KEY], F.col("actor").alias("actor_lo"))
    cond = [F.col(f"l_{k}").eqNullSafe(F.col(f"r_{k}")) for k in FILM_KEY] + [F.col("actor_hi") > F.col("actor_lo")]
    pairs = left.join(right, cond)
    return pairs.select(*[F.col(f"l_{k}").alias(k) for k in FILM_KEY], "actor_hi", "actor_lo")


def costar_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of theatrical films each unordered pair of different actors shares."""
    pairs = costar_pairs(film_casts_distinct(spark, base))
    return pairs.groupBy("actor_hi", "actor_lo").agg(F.count(F.lit(1)).alias("films"))


def costar_pair_counts_by_decade(spark: SparkSession, base: str) -> DataFrame:
    """Theatrical films each actor pair shares per release decade (1990 for 1990-1999).

    Films with no known year form the decade null.
    """
    pairs = costar_pairs(film_casts_distinct(spark, base))
    decade = (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade")
    return pairs.groupBy(decade, "actor_hi", "actor_lo").agg(F.count(F.lit(1)).alias("films"))


def actor_credit_counts_by_kind(spark: SparkSession, base: str) -> DataFrame:
    """Credits and distinct productions per actor and kind."""
    c = credits(spark, base)
    per_film = c.groupBy("actor", "kind", *FILM_KEY).agg(F.count(F.lit(1)).alias("c"))
    return per_film.groupBy("actor", "kind").agg(
        F.sum("c").cast("bigint").alias("credits"), F.count(F.lit(1)).alias("productions")
    )


def actor_kind_mix(spark: SparkSession, base: str) -> DataFrame:
    """Share of each production kind among an actor's distinct productions, to tell film from series actors."""
    made = credits(spark, base).select("actor", "kind", *FILM_KEY).distinct()
    counts = made.groupBy("actor", "kind").agg(F.count(F.lit(1)).alias("productions"))
    total = F.sum("productions").over(Window.partitionBy("actor"))  # one row per kind
    return counts.withColumn("share", F.col("productions") / total)


def films_per_year_by_kind(spark: SparkSession, base: str) -> DataFrame:
    """Distinct productions and credits per release year and kind."""
    c = credits(spark, base)
    per_film = c.groupBy("year", "kind", "title", "title_no").agg(F.count(F.lit(1)).alias("c"))
    return per_film.groupBy("year", "kind").agg(
        F.count(F.lit(1)).alias("productions"), F.sum("c").cast("bigint").alias("credits")
    )


def series_episode_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct episodes and actors of each series and mini-series."""
    s = credits(spark, base).where(F.col("kind").isin("TV_SERIES", "TV_MINI_SERIES"))
    key = FILM_KEY + ["kind"]
    episodes = s.where(F.col("episode").isNotNull()).select(*key, "episode").distinct()
    actors = s.select(*key, "actor").distinct()
    ep = episodes.groupBy(*key).agg(F.count(F.lit(1)).alias("episodes"))
    ac = actors.groupBy(*key).agg(F.count(F.lit(1)).alias("actors"))
    cond = [ac[k].eqNullSafe(ep[k]) for k in key]
    joined = ac.join(ep, cond, "left")
    return joined.select(*[ac[k] for k in key], F.coalesce(ep["episodes"], F.lit(0)).alias("episodes"), ac["actors"])


def lead_billing_per_film(spark: SparkSession, base: str) -> DataFrame:
    """The smallest billing of each theatrical film and the distinct actors holding it.

    Actors are first made distinct per (film, billing); a per-film limit of one keeps
    only the smallest billing, with a partial limit before the shuffle.
    """
    t = theatrical(spark, base).where(F.col("billing").isNotNull())
    per_billing = t.select(*FILM_KEY, "billing", "actor").distinct()
    groups = per_billing.groupBy(*FILM_KEY, "billing").agg(F.array_sort(F.collect_list("actor")).alias("leads"))
    first = top_k_per_group(groups, FILM_KEY, [F.asc("billing")], 1, "_r")
    return first.select(*FILM_KEY, "billing", "leads")


def actor_career_span(spark: SparkSession, base: str) -> DataFrame:
    """First and last credited year, credits and distinct productions of each actor."""
    c = credits(spark, base)
    per_film = c.groupBy("actor", *FILM_KEY, "kind").agg(F.count(F.lit(1)).alias("c"))
    return per_film.groupBy("actor").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sum("c").cast("bigint").alias("credits"),
        F.count(F.lit(1)).alias("productions"),
    )
