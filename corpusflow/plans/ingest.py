"""Jobs that turn raw feed lines, count files and dumps into typed tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.operators.counting import with_global_position
from corpusflow.plans.films import FILM_KEY, THEATRICAL, credits, nest_sorted_credits, theatrical
from corpusflow.session import materialize, table
from corpusflow.sources import dumps, feed
from corpusflow.functions.credits import CREDIT_FIELDS, with_parsed_credit
from corpusflow.sources.sinks import placeholder, write_lines, write_quarantine

# The last season and number of an episode text such as ``Pilot Night (#3.12)``.
EPISODE_NUMBER = r"(?s)^.*\(#([0-9]+)\.([0-9]+)\)"


def ingest_article_feed(spark: SparkSession, base: str) -> DataFrame:
    """Typed article rows of the valid feed lines; lines sent twice give two rows."""
    return feed.ingest_article_feed(table(spark, base, "article_feed"))[0]


def feed_reject_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rejected feed lines per file and reason."""
    return feed.feed_reject_counts(table(spark, base, "article_feed"))


def rank_count_file(spark: SparkSession, base: str) -> DataFrame:
    """Valid count-file entries ranked by count, largest first, ties by key."""
    entries, _ = feed.read_count_lines(table(spark, base, "count_lines"))
    ranked = with_global_position(entries, [F.desc("n"), F.asc("key")], "position")
    return ranked.select("position", "key", "n")


def filmography_dump(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "filmography_dump")


def ratings_dump(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "ratings_dump")


def filmography_blocks(spark: SparkSession, base: str) -> DataFrame:
    """One row per credit line of the filmography dump with its block and actor."""
    return dumps.filmography_blocks(filmography_dump(spark, base))


def parse_credit_strings(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct credit string of the filmography dump that parses, with its fields."""
    return dumps.parse_credit_strings(filmography_blocks(spark, base))


def ingest_filmographies(spark: SparkSession, base: str) -> DataFrame:
    """The de-duplicated typed credits table from the filmography dump."""
    return dumps.ingest_filmographies(filmography_dump(spark, base))[0]


def ingest_filmographies_full_key(spark: SparkSession, base: str) -> DataFrame:
    """Filmography ingestion where title_no and episode also tell credits apart."""
    return dumps.ingest_filmographies(filmography_dump(spark, base), full_key=True)[0]


def write_filmography_ingest(spark: SparkSession, base: str, out: str, full_key: bool = False) -> None:
    """Write the typed credits to ``<out>/credits`` and rejected credit lines to ``<out>/quarantine``.

    Both are Parquet in new folders. The labelled, parsed lines are kept for the two writes,
    so the dump is labelled once.
    """
    write_dump_credits(filmography_dump(spark, base), out, full_key)


def write_dump_credits(dump: DataFrame, out: str, full_key: bool = False) -> None:
    """As ``write_filmography_ingest``, for the lines of any filmography dump."""
    parsed = with_parsed_credit(dumps.filmography_blocks(dump), "credit").persist()
    try:
        credits, rejects = dumps.split_parsed_credits(parsed, full_key)
        write_quarantine(rejects, f"{out}/quarantine")
        credits.write.mode("errorifexists").parquet(f"{out}/credits")
    finally:
        parsed.unpersist()


def dump_actor_filmographies(spark: SparkSession, base: str) -> DataFrame:
    """Each dump block's kept credits as one sorted filmography."""
    kept = dumps.block_credits(filmography_dump(spark, base))
    order = ["title", "year", "kind", "role", "billing"]
    return nest_sorted_credits(kept, ["dump_file", "block_line", "actor"], order)


def rating_lines(spark: SparkSession, base: str) -> DataFrame:
    """Rating lines cut into fields, up to the end of each file's ratings list."""
    return dumps.rating_lines(ratings_dump(spark, base))[0]


def rating_lines_read_on(spark: SparkSession, base: str) -> DataFrame:
    """Rating lines of the whole dump, reading past the end-of-ratings break."""
    return dumps.rating_lines(ratings_dump(spark, base), stop_at_break=False)[0]


def ingest_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Typed ratings with parsed film fields."""
    return dumps.ingest_ratings(ratings_dump(spark, base))[0]


def dump_reject_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rejected lines per dump file and reason, for both dumps."""
    _, film_rejects = dumps.ingest_filmographies(filmography_dump(spark, base))
    _, rating_rejects = dumps.rating_lines(ratings_dump(spark, base))
    both = film_rejects.select("dump_file", "reason").unionByName(rating_rejects.select("dump_file", "reason"))
    return both.groupBy("dump_file", "reason").agg(F.count(F.lit(1)).alias("lines"))


def rating_score_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Rated titles, votes and vote-weighted score per whole-number score band."""
    r = rating_lines(spark, base).withColumn("band", F.floor("score").cast("int"))
    return r.groupBy("band").agg(
        F.count(F.lit(1)).alias("titles"),
        F.sum("votes").cast("bigint").alias("votes"),
        (F.sum(F.col("score") * F.col("votes")) / F.sum("votes").cast("double")).alias("weighted_score"),
    ).withColumn("weighted_score", F.when(F.col("votes") != 0, F.col("weighted_score")))


def export_ratings_text(spark: SparkSession, base: str) -> DataFrame:
    """Parsed ratings as tab-separated lines with ``null`` and -1 placeholders."""
    r = ingest_ratings(spark, base)
    head = [F.col("distribution"), F.col("votes").cast("string"), F.col("score").cast("string")]
    film = [
        placeholder(F.col("title")),
        placeholder(F.col("year"), "-1"),
        placeholder(F.col("title_no")),
        placeholder(F.col("kind")),
        placeholder(F.col("episode")),
        placeholder(F.col("billing"), "-1"),
        placeholder(F.col("role")),
    ]
    line = F.when(F.col("kind").isNull(), F.concat_ws("\t", *head, F.lit("null"))).otherwise(
        F.concat_ws("\t", *head, *film)
    )
    return r.select(line.alias("line"))


def write_ratings_text(spark: SparkSession, base: str, out: str) -> None:
    """Write the exported rating lines as text files into the new folder ``out``."""
    write_lines(export_ratings_text(spark, base), out)


def credit_title(title: F.Column, year: F.Column, title_no: F.Column) -> F.Column:
    """How a film is written in the dumps: ``Title (1999/II)``, ``????`` for an unknown year."""
    marker = F.concat(F.coalesce(year.cast("string"), F.lit("????")), F.coalesce(F.concat(F.lit("/"), title_no), F.lit("")))
    return F.concat(title, F.lit(" ("), marker, F.lit(")"))


def best_rating_per_title(spark: SparkSession, base: str) -> DataFrame:
    """``_key, _r``: per rated title text, the line with most votes (then smallest file and line).

    One row per distinct title, so joining films to it never multiplies their rows.
    """
    ratings = rating_lines(spark, base).select(
        F.col("title").alias("_key"), F.struct(-F.col("votes"), "dump_file", "line_no", "votes", "score").alias("_r")
    )
    return ratings.groupBy("_key").agg(F.min("_r").alias("_r"))


def casts_with_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Each theatrical film's cast size with the rating of its best-voted matching line."""
    films = theatrical(spark, base).groupBy(*FILM_KEY).agg(F.count(F.lit(1)).alias("cast_size"))
    films = films.withColumn("_key", credit_title(F.col("title"), F.col("year"), F.col("title_no")))
    joined = films.join(best_rating_per_title(spark, base), "_key")
    return joined.select(*FILM_KEY, "cast_size", F.col("_r.votes").alias("votes"), F.col("_r.score").alias("score"))


def actor_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per actor with a rated theatrical film: rated films, their votes and vote-weighted score.

    Films match ratings as in ``casts_with_ratings``. An actor credited several times in
    one film counts that film once. ``weighted_score`` is null when all votes are zero.
    """
    films = theatrical(spark, base).select("actor", *FILM_KEY).distinct()
    films = films.withColumn("_key", credit_title(F.col("title"), F.col("year"), F.col("title_no")))
    rated = films.join(best_rating_per_title(spark, base), "_key").select(
        "actor", F.col("_r.votes").cast("bigint").alias("votes"), F.col("_r.score").alias("score")
    )
    out = rated.groupBy("actor").agg(
        F.count(F.lit(1)).alias("rated_films"),
        F.sum("votes").alias("votes"),
        F.sum(F.col("score") * F.col("votes")).alias("_weighted"),
    )
    weighted = F.when(F.col("votes") != 0, F.col("_weighted") / F.col("votes"))
    return out.select("actor", "rated_films", "votes", weighted.alias("weighted_score"))


def best_rating() -> F.Column:
    """The rating of a production that counts: most votes, then the smallest file and line."""
    return F.min(F.struct((-F.col("votes")).alias("_fewest"), "dump_file", "line_no", "votes", "score"))


def rating_votes_by_kind(spark: SparkSession, base: str) -> DataFrame:
    """Rated productions, votes and vote-weighted score per production kind."""
    rated = ingest_ratings(spark, base).where(F.col("kind").isNotNull())
    films = rated.groupBy("kind", *FILM_KEY).agg(
        F.sum("votes").alias("votes"), F.sum(F.col("score") * F.col("votes")).alias("_weighted")
    )
    kinds = films.groupBy("kind").agg(
        F.count(F.lit(1)).alias("productions"), F.sum("votes").alias("votes"), F.sum("_weighted").alias("_weighted")
    )
    weighted = F.when(F.col("votes") != 0, F.col("_weighted") / F.col("votes"))
    return kinds.select("kind", "productions", "votes", weighted.alias("weighted_score"))


def top_rated_films(spark: SparkSession, base: str, k: int = 250, m: int = 1000) -> DataFrame:
    """The ``k`` best-rated theatrical films, each score drawn towards the mean as if by ``m`` average votes."""
    rated = ingest_ratings(spark, base).where((F.col("kind") == THEATRICAL) & (F.col("votes") >= 1))
    films = materialize(rated.groupBy(*FILM_KEY).agg(best_rating().alias("_r")).select(*FILM_KEY, "_r.votes", "_r.score"))
    mean = films.select(F.avg("score").alias("c")).first()["c"]
    weighted = (F.col("votes") * F.col("score") + F.lit(m) * F.lit(mean)) / (F.col("votes") + F.lit(m))
    order = [F.desc("weighted"), F.desc("votes"), *FILM_KEY]
    top = films.withColumn("weighted", weighted).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *FILM_KEY, "votes", "score", "weighted")


def dump_credits(spark: SparkSession, base: str) -> DataFrame:
    """``actor`` and the credit fields of every filmography dump credit that parses."""
    parsed = with_parsed_credit(filmography_blocks(spark, base), "credit")
    return parsed.where("parsed").select("actor", *CREDIT_FIELDS)


def film_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """Every production of the two dumps with its cast and its best-voted rating, either of which may be missing.

    Credits and ratings are stacked and grouped once, so missing key fields match each other.
    """
    key = [*FILM_KEY, "kind"]
    rated = ingest_ratings(spark, base).where(F.col("kind").isNotNull() & F.col("episode").isNull())
    ratings = rated.groupBy(*key).agg(best_rating().alias("_r"))
    cast = dump_credits(spark, base).select(*key, "actor")
    both = cast.unionByName(ratings, allowMissingColumns=True)
    films = both.groupBy(*key).agg(F.array_sort(F.collect_set("actor")).alias("actors"), F.min("_r").alias("_r"))
    return films.select(*key, "actors", "_r.votes", "_r.score")


def episode_guide(spark: SparkSession, base: str) -> DataFrame:
    """Every episode in the filmography dump with its season, number and cast.

    Season and number come from the last ``(#season.number)`` of the episode text; both are null
    without one. ``members`` are sorted by billing, missing ones last, then by actor and role.
    """
    braced = filmography_blocks(spark, base).where(F.contains("credit", F.lit("{")))  # only those can name an episode
    parsed = with_parsed_credit(braced, "credit").where("parsed")
    key = [*FILM_KEY, "kind", "episode"]
    once = parsed.select(*key, "billing", "actor", "role").distinct()
    placed = F.struct(F.col("billing").isNull().alias("unbilled"), "billing", "actor", "role")
    # Told from the aggregate, as a filter on the field itself would repeat the whole parser in the scan.
    guide = once.groupBy(*key).agg(
        F.array_sort(F.collect_list(placed)).alias("_cast"), F.max(F.col("episode").isNotNull()).alias("_named")
    ).where("_named")
    season, number = (F.regexp_extract("episode", EPISODE_NUMBER, i).try_cast("int") for i in (1, 2))
    both = season.isNotNull() & number.isNotNull()
    members = F.transform("_cast", lambda m: F.struct(m["billing"].alias("billing"), m["actor"].alias("actor"), m["role"].alias("role")))
    return guide.select(
        *key, F.when(both, season).alias("season"), F.when(both, number).alias("number"), members.alias("members")
    )


def write_film_catalogue(spark: SparkSession, base: str, out: str) -> None:
    """Write the film catalogue as Parquet into the new folder ``out``."""
    film_catalogue(spark, base).write.mode("errorifexists").parquet(out)


def credit_changes(spark: SparkSession, base: str) -> DataFrame:
    """Credits that the filmography dump adds to the stored credits table, and those it no longer holds."""
    fields = ["actor", *CREDIT_FIELDS]
    stored = credits(spark, base).select(*fields, F.lit(False).alias("new"))
    sides = stored.unionByName(dump_credits(spark, base).withColumn("new", F.lit(True)))
    found = sides.groupBy(*fields).agg(F.min("new").alias("_all_new"), F.max("new").alias("_any_new"))
    change = F.when(F.col("_any_new"), F.lit("added")).otherwise(F.lit("dropped"))
    return found.where(F.col("_all_new") == F.col("_any_new")).select(change.alias("change"), *fields)


def merge_article_feed(spark: SparkSession, base: str) -> DataFrame:
    """The newest version of each article among the stored articles and the valid feed lines.

    On equal fetch times a feed line wins over a stored row, and the later feed line over an
    earlier one. An unknown time counts as oldest.
    """
    stored = table(spark, base, "articles").select(*feed.ARTICLE_FIELDS)
    records = ingest_article_feed(spark, base).unionByName(stored, allowMissingColumns=True)
    newest = F.max_by(F.struct(*feed.ARTICLE_FIELDS), F.struct("fetched_at", "feed_file", "line_no"))
    return records.groupBy("article_id").agg(newest.alias("_a")).select("_a.*")


def write_merged_articles(spark: SparkSession, base: str, out: str) -> None:
    """Write the merged articles as Parquet into the new folder ``out``."""
    merge_article_feed(spark, base).write.mode("errorifexists").parquet(out)
