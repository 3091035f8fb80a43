"""Learned jobs: held-out accuracy where labels exist, exact checks of what is not learned."""

from __future__ import annotations

import math
import random

import pytest
import regex
from pyspark.sql import functions as F

from corpusflow.plans import learning
from corpusflow.plans.articles import documents
from tests.conftest import data_dir


def test_language_model_on_held_out_documents(spark, small):
    docs = learning.labelled_word_docs(spark, small).cache()
    train, held_out = docs.randomSplit([0.8, 0.2], seed=11)
    got = learning.predict_languages(learning.fit_language_model(train), held_out)
    truth = held_out.where(F.col("label").isin(*learning.LANGUAGES)).select("article_id", "fetched_at", "label")
    pairs = got.join(truth, ["article_id", "fetched_at"]).select("language", "label").collect()
    assert len(pairs) > 50
    accuracy = sum(r.language == r.label for r in pairs) / len(pairs)
    assert accuracy >= 0.95, accuracy
    docs.unpersist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_language_identification_output(spark, scale):
    base = data_dir(scale)
    got = learning.language_identification(spark, base)
    docs = learning.labelled_word_docs(spark, base)
    rows = got.join(docs.drop("language"), ["article_id", "fetched_at"]).select("language", "label", "body", "n_words").collect()
    assert got.count() == len(rows) == docs.where(F.col("n_words") >= learning.MIN_WORDS).count()
    assert all(r.language in learning.LANGUAGES for r in rows)
    by_body = {}
    for r in rows:
        assert by_body.setdefault(r.body, r.language) == r.language
    labelled = [r for r in rows if r.label in learning.LANGUAGES]
    if labelled:
        assert sum(r.language == r.label for r in labelled) / len(labelled) >= 0.95


# Made-up subjects: texts on one subject share words and tags.
SUBJECTS = {"sea": "wave boat sail tide harbour", "sky": "cloud wind storm rain thunder", "food": "bread soup salt oven plate"}


def subject_docs(spark):
    rng, rows = random.Random(6), []
    for i in range(240):
        name = list(SUBJECTS)[i % 3]
        rows.append((i, i, rng.choices(SUBJECTS[name].split(), k=30) + ["the"], [name] if i % 4 else []))
    return spark.createDataFrame(rows, "article_id long, fetched_at long, words array<string>, tags array<string>")


def test_topics_follow_the_words(spark):
    rows = learning.with_topics(subject_docs(spark), 3).collect()
    assert len({(r.article_id % 3, r.topic) for r in rows}) == 3


def test_suggested_tags_follow_the_text(spark):
    got = learning.suggest_tags(subject_docs(spark), k=1, topics=3).collect()
    assert len(got) == 240
    assert all(r.tag == list(SUBJECTS)[r.article_id % 3] for r in got)


def test_tag_suggestions_are_ranked_and_cover_the_documents(spark, small):
    """Only documents whose group carries no tag at all go without a suggestion."""
    got = learning.tag_suggestion(spark, small)
    first = got.where("rank = 1").count()
    assert 0.99 * documents(spark, small).count() <= first == got.select("article_id", "fetched_at").distinct().count()


def test_words_with_shared_neighbours_are_closer(spark):
    vectors = {r.word: r.vector for r in learning.neighbour_vectors(subject_docs(spark), size=64).collect()}

    def cosine(a, b):
        dot = sum(x * y for x, y in zip(vectors[a], vectors[b]))
        return dot / math.sqrt(sum(x * x for x in vectors[a]) * sum(x * x for x in vectors[b]))

    assert min(cosine("wave", "boat"), cosine("bread", "oven")) > max(cosine("wave", "storm"), cosine("boat", "oven")) + 0.5


def test_topic_clusters_cover_every_document(spark, small):
    got = learning.topic_clusters(spark, small, k=8)
    docs = documents(spark, small)
    assert got.count() == docs.count() == got.select("article_id", "fetched_at").distinct().count()
    topics = [r.topic for r in got.select("topic").distinct().collect()]
    assert all(0 <= t < 8 for t in topics) and len(topics) > 1


def test_word_embeddings_cover_every_word(spark, small):
    got = learning.word_embeddings(spark, small, size=16)
    bodies = [r.body for r in documents(spark, small, "body").collect()]
    rows = got.collect()
    assert {r.word for r in rows} == {w.lower() for b in bodies if b for w in regex.findall(r"\p{L}+", b)}
    assert all(len(r.vector) == 16 and all(math.isfinite(x) for x in r.vector) for r in rows)


def test_word_embeddings_of_a_long_text(spark):
    """Memory must not grow with the square of a text's length."""
    rows = [(["sun", "rain"] * 20_000,), (["alone"],)]
    got = {r.word: r.vector for r in learning.neighbour_vectors(spark.createDataFrame(rows, "words array<string>"), size=8).collect()}
    assert set(got) == {"sun", "rain", "alone"}
    assert got["alone"] == [0.0] * 8 and sum(x > 0 for x in got["sun"]) == sum(x > 0 for x in got["rain"]) == 1
