"""Stop lists kept as JSON arrays, one row per list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.text import WORD_RUN


def stopword_set(lists: DataFrame) -> DataFrame:
    """One row per list and distinct entry, written exactly as in the JSON array."""
    entries = lists.select("list_name", F.explode(F.from_json("body", "array<string>")).alias("word"))
    return entries.where(F.col("word").isNotNull()).dropDuplicates(["list_name", "word"])


def load_stopwords(lists: DataFrame, list_name: str = "default") -> list[str]:
    """The entries of one stop list that can ever equal a word run, for use as a literal set.

    A list is one cell of one row, so its distinct matchable entries fit on the driver.
    """
    words = (
        stopword_set(lists.where(F.col("list_name") == list_name))
        .where(F.col("word").rlike("^" + WORD_RUN + "$"))
        .select("word")
    )
    return sorted(r.word for r in words.collect())
