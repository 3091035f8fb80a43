"""Models learned from the articles themselves with Spark ML.

Features are hashed word counts (fixed width, no vocabulary on the driver), and the
estimators are Spark ML's distributed ones: multinomial naive Bayes and k-means. Word
vectors and tag suggestions are aggregations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.tags import clean_tag_set, tag_list
from corpusflow.functions.text import language_label, lower_words, word_count
from corpusflow.operators.counting import count_by, top_k_per_group
from corpusflow.plans.articles import documents
from corpusflow.session import materialize

# The language labels a document can be assigned.
LANGUAGES = ["english", "spanish", "portuguese", "german", "french"]

# Documents shorter than this many words get no language.
MIN_WORDS = 20

HASH_FEATURES = 1 << 18

# Clustering keeps whole centres in every task, so it hashes words to fewer features.
TOPIC_FEATURES = 1 << 12


def _word_docs(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    docs = documents(spark, base, "body", *cols)
    return docs.withColumn("words", F.coalesce(lower_words(F.col("body")), F.array().cast("array<string>")))


def labelled_word_docs(spark: SparkSession, base: str) -> DataFrame:
    """Distinct documents with ``words``, ``n_words`` and the compared ``label``."""
    docs = _word_docs(spark, base, "language").withColumn("label", language_label(F.col("language")))
    return docs.withColumn("n_words", word_count(F.col("body")))


def fit_language_model(train: DataFrame) -> PipelineModel:
    """Multinomial naive Bayes over hashed word counts, fitted on documents with one of the five labels."""
    train = train.where(F.col("label").isin(*LANGUAGES) & (F.col("n_words") > 0))
    indexer = StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc")
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=HASH_FEATURES)
    nb = NaiveBayes(featuresCol="features", labelCol="y", modelType="multinomial", smoothing=0.5)
    return Pipeline(stages=[indexer, tf, nb]).fit(train)


def predict_languages(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """``article_id, fetched_at, language`` for the documents of at least 20 words; uses ``words`` only."""
    labels = model.stages[0].labels
    tf, nb = model.stages[1], model.stages[2]
    scored = nb.transform(tf.transform(docs.where(F.col("n_words") >= MIN_WORDS)))
    named = IndexToString(inputCol="prediction", outputCol="_language", labels=labels).transform(scored)
    return named.select("article_id", "fetched_at", F.col("_language").alias("language"))


def language_identification(spark: SparkSession, base: str) -> DataFrame:
    """Each document of at least 20 words with a language learned from labelled documents.

    A multinomial naive Bayes model over hashed word counts is trained on documents whose
    label is one of the five languages; the prediction depends on the body alone.
    """
    docs = labelled_word_docs(spark, base)
    return predict_languages(fit_language_model(docs), docs)


def with_topics(docs: DataFrame, k: int, seed: int = 7) -> DataFrame:
    """Add ``topic``, the k-means cluster of each document's L2-normalised tf-idf over all its ``words``."""
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=TOPIC_FEATURES)
    idf = IDF(inputCol="tf", outputCol="tfidf")
    norm = Normalizer(inputCol="tfidf", outputCol="features", p=2.0)
    km = KMeans(featuresCol="features", predictionCol="topic", k=k, seed=seed, maxIter=30)
    return Pipeline(stages=[tf, idf, norm, km]).fit(docs).transform(docs).drop("tf", "tfidf", "features")


def topic_clusters(spark: SparkSession, base: str, k: int = 8, seed: int = 7) -> DataFrame:
    """Each document's topic: k-means over L2-normalised tf-idf of its words."""
    return with_topics(_word_docs(spark, base), k, seed).select("article_id", "fetched_at", F.col("topic").cast("int").alias("topic"))


def neighbour_vectors(docs: DataFrame, size: int = 32, window: int = 5) -> DataFrame:
    """``word, vector``: a vector of ``size`` numbers for every word in the ``words`` lists of ``docs``.

    Each word up to ``window`` places away is hashed to one of ``size`` buckets. A number says
    by how much, in standard deviations, a word's neighbours fall into a bucket more often than
    those of all words do, scaled so that rare and frequent words compare. Words without
    neighbours get zeros. Each word is followed by its own neighbours only, never by the whole
    text, so memory grows with a text's length and not with its square. Only counts are
    shuffled, summed within each task first.
    """
    bucket = F.transform("words", lambda w: F.pmod(F.xxhash64(w), F.lit(size)).cast("int"))
    steps = [step for step in range(-window, window + 1) if step]
    around = F.transform("words", lambda w, i: F.struct(w.alias("word"), F.array(*[F.get("buckets", i + step) for step in steps]).alias("near")))
    placed = docs.select("words", bucket.alias("buckets")).select(F.explode(around).alias("at"))
    counts = materialize(placed.select("at.word", F.explode("at.near").alias("b")).groupBy("word", "b").count())
    totals = {r["b"]: r["n"] for r in counts.where("b IS NOT NULL").groupBy("b").agg(F.sum("count").alias("n")).collect()}
    everything = float(sum(totals.values()) or 1)
    sums = [F.coalesce(F.sum(F.when(F.col("b") == b, F.col("count"))), F.lit(0)).alias(f"_{b}") for b in range(size)]
    wide = counts.groupBy("word").agg(F.sum(F.when(F.col("b").isNotNull(), F.col("count")).otherwise(0)).alias("_n"), *sums)
    share = [totals.get(b, 0) / everything for b in range(size)]
    vector = [
        F.when((F.col("_n") > 0) & F.lit(p > 0), (F.col(f"_{b}") / F.col("_n") - p) / (p or 1.0) ** 0.5).otherwise(0.0)
        for b, p in enumerate(share)
    ]
    return wide.select("word", F.array(*vector).alias("vector"))


def word_embeddings(spark: SparkSession, base: str, size: int = 32) -> DataFrame:
    """A vector for each body word, learned from the words around it."""
    return neighbour_vectors(_word_docs(spark, base), size)


def suggest_tags(docs: DataFrame, k: int = 3, topics: int = 32) -> DataFrame:
    """Up to ``k`` tags for each document: those most common among documents on the same topic.

    ``docs`` has ``article_id, fetched_at, words`` and ``tags``. Documents are grouped by all
    their words, and ``score`` is the share of a group's documents that carry the tag. The
    suggestions are a few rows per group, so joining them back moves no text.
    """
    grouped = materialize(with_topics(docs, topics).select("article_id", "fetched_at", "topic", "tags"))
    sizes = grouped.groupBy("topic").agg(F.count(F.lit(1)).alias("_size"))
    counts = count_by(grouped.select("topic", F.explode("tags").alias("tag")), ["topic", "tag"])
    scored = counts.join(F.broadcast(sizes), "topic").withColumn("score", F.col("n") / F.col("_size"))
    best = top_k_per_group(scored, ["topic"], [F.desc("score"), F.asc("tag")], k).select("topic", "rank", "tag", "score")
    return grouped.select("article_id", "fetched_at", "topic").join(F.broadcast(best), "topic").drop("topic")


def tag_suggestion(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Up to ``k`` suggested tags per document, from the tags of documents with similar words."""
    docs = _word_docs(spark, base, "keywords", "categories")
    tags = clean_tag_set(tag_list(F.col("keywords"), F.col("categories")))
    return suggest_tags(docs.withColumn("tags", tags), k)
