"""Word and bigram statistics over article bodies.

Every job takes the session and the folder holding the tables, and returns a DataFrame.
Word jobs explode letter runs and lower-case them in a code-generated projection; the
counts use map-side partial aggregation, so a hot word never reaches one reducer as
raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.tags import year_month
from corpusflow.functions.text import (
    adjacent_pairs,
    clean_tokens,
    unordered,
    in_language,
    language_label,
    letter_runs,
    lower_words,
    normalize_text,
    word_count,
)
from corpusflow.operators.counting import count_by, top_k_per_group, with_global_position
from corpusflow.operators.partitioning import spread
from corpusflow.session import materialize, table
from corpusflow.sources.sinks import write_keyed_text
from corpusflow.sources import stopwords as stoplists


def articles(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "articles")


def bodies(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    """Article rows with ``body`` and ``cols``, spread over all cores for text work."""
    return spread(articles(spark, base).select(*cols, "body"))


def documents(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    """One row per distinct (article_id, fetched_at); copies there are equal rows.

    The de-duplication shuffles by key, which also spreads the rows over all tasks.
    """
    return articles(spark, base).select("article_id", "fetched_at", *cols).dropDuplicates(["article_id", "fetched_at"])


def exploded_words(df: DataFrame, text_col: str, *keep: str) -> DataFrame:
    """One row per lower-cased letter run of ``text_col``, with the ``keep`` columns."""
    runs = df.select(*keep, F.explode(letter_runs(F.col(text_col))).alias("_run"))
    return runs.select(*keep, F.lower("_run").alias("word"))


def count_words(df: DataFrame, text_col: str) -> DataFrame:
    """``word, n``: occurrences of each lower-cased letter run over all rows."""
    return count_by(exploded_words(df, text_col), ["word"])


def word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every lower-cased word over all article bodies, copies counted again."""
    return count_words(bodies(spark, base), "body")


def word_counts_by_source(spark: SparkSession, base: str) -> DataFrame:
    """``source, word, n``: body word occurrences per article source, to compare feed vocabularies.

    Every copy of an article is counted, as in ``word_counts``; map-side partial counts keep
    a source that holds most of the rows from sending every occurrence through the shuffle.
    """
    return count_by(exploded_words(bodies(spark, base, "source"), "body", "source"), ["source", "word"])


def write_word_counts(spark: SparkSession, base: str, out: str) -> None:
    """Write ``word<TAB>n`` lines in byte order of the word into the new folder ``out``."""
    write_keyed_text(word_counts(spark, base), out, ["word"], "n", order_by=["word"])


def ranked_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Word counts with a 1-based rank: most frequent first, ties by word."""
    ranked = with_global_position(word_counts(spark, base), [F.desc("n"), F.asc("word")], "rank")
    return ranked.select("rank", "word", "n")


def word_counts_in_key_order(spark: SparkSession, base: str) -> DataFrame:
    """Word counts with their position in byte order of the word, for export."""
    ranked = with_global_position(word_counts(spark, base), [F.asc("word")], "pos")
    return ranked.select("pos", "word", "n")


def line_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Word counts over raw feed lines as they are, headers and broken lines included."""
    return count_words(spread(table(spark, base, "article_feed").select("line")), "line")


def top_words_per_language(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent body words of each language label."""
    a = bodies(spark, base, "language").select(language_label(F.col("language")).alias("label"), "body")
    counts = count_by(exploded_words(a, "body", "label"), ["label", "word"])
    top = top_k_per_group(counts, ["label"], [F.desc("n"), F.asc("word")], k)
    return top.select("label", "rank", "word", "n")


def word_document_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct articles whose body holds each word."""
    a = bodies(spark, base, "article_id").select(
        "article_id", F.array_distinct(F.transform(letter_runs(F.col("body")), F.lower)).alias("ws")
    )
    pairs = a.select("article_id", F.explode("ws").alias("word")).distinct()
    return count_by(pairs, ["word"], name="df")


def word_places(docs: DataFrame, *keep: str) -> DataFrame:
    """``word``, the ``keep`` columns and ``positions``: where each different word stands in the ``words`` list of a row.

    A row's words are sorted within the row, so that equal ones are neighbours and are cut out as
    one list. Nothing is grouped across rows, so single words are never shuffled or spilled.
    """
    placed = F.sort_array(F.transform("words", lambda w, i: F.struct(w.alias("word"), (i + 1).alias("place"))))
    new = F.transform("placed", lambda p, i: F.when((i == 0) | (p["word"] != F.get("placed", i - 1)["word"]), i))
    end = F.size("placed")

    def entry(start: Column, k: Column) -> Column:
        members = F.sequence(start, F.coalesce(F.get("starts", k + 1), end) - 1)
        places = F.transform(members, lambda i: F.get("placed", i)["place"])
        return F.struct(F.get("placed", start)["word"].alias("word"), places.alias("positions"))

    starts = docs.select(*keep, placed.alias("placed")).select(*keep, "placed", F.array_compact(new).alias("starts"))
    return starts.select(*keep, F.explode(F.transform("starts", entry)).alias("at")).select("at.word", *keep, "at.positions")


def article_word_index(spark: SparkSession, base: str) -> DataFrame:
    """The documents that hold each lower-cased word, with the word's places there, counted from 1."""
    docs = documents(spark, base, "body").select("article_id", "fetched_at", lower_words(F.col("body")).alias("words"))
    return word_places(docs, "article_id", "fetched_at")


def write_article_word_index(spark: SparkSession, base: str, out: str) -> None:
    """Write the word index into the new folder ``out``, in word order, so that a lookup skips most of it."""
    article_word_index(spark, base).orderBy("word", "article_id").write.mode("errorifexists").parquet(out)


def tfidf_top_terms(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` highest tf-idf words of each document, ``tf * ln(N / df)``.

    Both counts are checkpointed before they are joined, so each body is tokenized once and
    Spark can split the rows of a word that most documents hold.
    """
    docs = documents(spark, base, "body")
    tf = count_by(exploded_words(docs, "body", "article_id", "fetched_at"), ["article_id", "fetched_at", "word"], name="tf")
    tf = materialize(tf)
    n_docs = docs.select(F.count(F.lit(1)).cast("double")).scalar()
    df_ = materialize(count_by(tf, ["word"], name="df"))
    scored = tf.join(df_, "word").withColumn("score", F.col("tf") * F.ln(n_docs / F.col("df")))
    top = top_k_per_group(scored, ["article_id", "fetched_at"], [F.desc("score"), F.asc("word")], k)
    return top.select("article_id", "fetched_at", "rank", "word", "score")


def article_length_stats(spark: SparkSession, base: str) -> DataFrame:
    """Words per document by language label: documents, total, smallest, largest and mean."""
    counted = bodies(spark, base, "article_id", "fetched_at", "language").select(
        "article_id", "fetched_at", language_label(F.col("language")).alias("label"), word_count(F.col("body")).cast("bigint").alias("len")
    )
    docs = counted.dropDuplicates(["article_id", "fetched_at"])  # counted first, so that no body is shuffled
    return docs.groupBy("label").agg(
        F.count(F.lit(1)).alias("articles"),
        F.sum("len").cast("bigint").alias("words"),
        F.min("len").alias("min_words"),
        F.max("len").alias("max_words"),
        F.avg("len").alias("mean_words"),
    )


def duplicate_articles(spark: SparkSession, base: str) -> DataFrame:
    """Articles stored more than once: copies, distinct fetch times, first and last fetch."""
    a = articles(spark, base).select("article_id", "fetched_at")
    per_version = a.groupBy("article_id", "fetched_at").agg(F.count(F.lit(1)).alias("c"))
    out = per_version.groupBy("article_id").agg(
        F.sum("c").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    return out.where(F.col("copies") > 1)


def author_activity_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Rows and distinct articles per author and publication month."""
    a = articles(spark, base).select("author", "article_id", year_month(F.col("published")).alias("year_month"))
    per_article = a.where(F.col("year_month").isNotNull()).groupBy("author", "year_month", "article_id").agg(
        F.count(F.lit(1)).alias("c")
    )
    return per_article.groupBy("author", "year_month").agg(
        F.sum("c").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("articles")
    )


def language_mix_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Share of each language label among the rows of each publication month."""
    a = articles(spark, base).select(
        year_month(F.col("published")).alias("year_month"), language_label(F.col("language")).alias("label")
    )
    counts = count_by(a.where(F.col("year_month").isNotNull()), ["year_month", "label"], name="n_rows")
    totals = counts.groupBy("year_month").agg(F.sum("n_rows").alias("_total"))
    return counts.join(totals, "year_month").select(
        "year_month", "label", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")
    )


# ---- cleaned text, tokens and bigrams ----


def normalized_article_text(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased bodies with tabs, line breaks and the 40 punctuation marks turned into spaces."""
    docs = documents(spark, base, "body")
    return docs.select("article_id", "fetched_at", normalize_text(F.col("body")).alias("text"))


def rows_in_language(spark: SparkSession, base: str, language: str = "english") -> DataFrame:
    return spread(articles(spark, base).where(in_language(F.col("language"), language)))


def default_stopwords(spark: SparkSession, base: str, list_name: str = "default") -> list[str]:
    return stoplists.load_stopwords(table(spark, base, "stopword_lists"), list_name)


def article_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token list of each English document after punctuation and stop words are removed."""
    stops = default_stopwords(spark, base)
    docs = rows_in_language(spark, base).select("article_id", "fetched_at", "body").dropDuplicates(["article_id", "fetched_at"])
    return docs.select("article_id", "fetched_at", clean_tokens(F.col("body"), stops).alias("tokens"))


def count_bigrams(rows: DataFrame, stopwords: list[str], body_col: str = "body", keys: tuple[str, ...] = ()) -> DataFrame:
    """``*keys, word_hi, word_lo, n``: unordered neighbouring token pairs over all rows, per ``keys``."""
    pairs = rows.select(*keys, F.inline(adjacent_pairs(clean_tokens(F.col(body_col), stopwords))))
    ordered = pairs.select(*keys, *unordered(F.col("a"), F.col("b"), "word_hi", "word_lo"))
    return count_by(ordered, [*keys, "word_hi", "word_lo"])


def bigram_counts(spark: SparkSession, base: str, language: str = "english", stop_list: str = "default") -> DataFrame:
    """Unordered neighbouring word pairs in the articles of one language, every copy counted."""
    return count_bigrams(rows_in_language(spark, base, language).select("body"), default_stopwords(spark, base, stop_list))


def bigram_counts_by_month(spark: SparkSession, base: str) -> DataFrame:
    """English bigram counts per publication month, to follow phrases over time.

    The month is the publication text up to its second ``-``, as for tag counts;
    articles with no usable month are left out. Every copy is counted.
    """
    rows = rows_in_language(spark, base).select(year_month(F.col("published")).alias("year_month"), "body")
    rows = rows.where(F.col("year_month").isNotNull())
    return count_bigrams(rows, default_stopwords(spark, base), keys=("year_month",))


def bigram_counts_any_language(spark: SparkSession, base: str) -> DataFrame:
    """Unordered neighbouring word pairs over all articles, whatever their language."""
    return count_bigrams(bodies(spark, base), default_stopwords(spark, base))


def ranked_bigram_counts(spark: SparkSession, base: str) -> DataFrame:
    """English bigram counts with a 1-based rank: most frequent first, ties by the pair."""
    ranked = with_global_position(
        bigram_counts(spark, base), [F.desc("n"), F.asc("word_hi"), F.asc("word_lo")], "rank"
    )
    return ranked.select("rank", "word_hi", "word_lo", "n")


def bigram_top_partners(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """For each word of English articles, its ``k`` most frequent neighbours."""
    pairs = bigram_counts(spark, base)
    sides = pairs.select(
        F.explode(
            F.when(
                F.col("word_hi") == F.col("word_lo"),
                F.array(F.struct(F.col("word_hi").alias("word"), F.col("word_lo").alias("partner"))),
            ).otherwise(
                F.array(
                    F.struct(F.col("word_hi").alias("word"), F.col("word_lo").alias("partner")),
                    F.struct(F.col("word_lo").alias("word"), F.col("word_hi").alias("partner")),
                )
            )
        ).alias("s"),
        "n",
    ).select("s.word", "s.partner", "n")
    top = top_k_per_group(sides, ["word"], [F.desc("n"), F.asc("partner")], k)
    return top.select("word", "rank", "partner", "n")


def language_phrases(spark: SparkSession, base: str, language: str = "spanish", stop_list: str = "spanish") -> DataFrame:
    """Ordered neighbouring words that stand together more often than chance in one language's documents.

    ``strength`` is ``n * ln(n * N / (n_first * n_second))`` over all ``N`` pairs. The counts are
    checkpointed before they are joined, so Spark can split a word that starts or ends many pairs.
    """
    docs = rows_in_language(spark, base, language).select("article_id", "fetched_at", "body").dropDuplicates(["article_id", "fetched_at"])
    tokens = clean_tokens(F.col("body"), default_stopwords(spark, base, stop_list))
    pairs = docs.select(F.inline(adjacent_pairs(tokens))).toDF("first", "second")
    counts = materialize(count_by(pairs, ["first", "second"]))
    firsts = materialize(counts.groupBy("first").agg(F.sum("n").alias("n_first")))
    seconds = materialize(counts.groupBy("second").agg(F.sum("n").alias("n_second")))
    whole = counts.select(F.sum("n").alias("n")).first()["n"] or 0
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("n", "n_first", "n_second")}
    together, chance = exact["n"] * F.lit(whole).cast("decimal(18,0)"), exact["n_first"] * exact["n_second"]
    kept = counts.join(firsts, "first").join(seconds, "second").where(together > chance)
    strength = F.col("n") * F.ln(together.cast("double") / chance.cast("double"))
    return kept.select("first", "second", "n", strength.alias("strength"))


def stopword_set(spark: SparkSession, base: str) -> DataFrame:
    """One row per stop list and distinct entry, as written."""
    return stoplists.stopword_set(table(spark, base, "stopword_lists"))


def article_counts_cube(spark: SparkSession, base: str) -> DataFrame:
    """Distinct documents for every combination of language label, source and publication month, with all totals.

    ``all_languages``, ``all_sources`` and ``all_months`` tell a total from a group whose value is
    missing; both have a null there. Documents are counted at the finest level first, so only
    counts are multiplied for the totals.
    """
    keys = ["language", "source", "year_month"]
    docs = documents(spark, base, "language", "source", "published")
    docs = docs.select(language_label(F.col("language")).alias("language"), "source", year_month(F.col("published")).alias("year_month"))
    totals = [(F.grouping(k) == 1).alias(name) for k, name in zip(keys, ["all_languages", "all_sources", "all_months"], strict=True)]
    return count_by(docs, keys).cube(*keys).agg(*totals, F.sum("n").alias("n"))
