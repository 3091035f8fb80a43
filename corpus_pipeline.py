"""Turns crawled documents into packed training sequences, one stage after another.

Each stage gets what the one before it kept, written as Parquet in between. All but the last
return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from corpusflow.llm import decontamination, near_duplicates, packing, secret_scan, toxicity
from corpusflow.session import table, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that aren't toxic, judged by a model of the labelled ones."""
    return toxicity.drop_toxic(docs, table(spark, base, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_duplicates.keep_one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, table(spark, base, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return secret_scan.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents' tokens as pieces placed in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table under ``base``; results lie in the shared checkpoint folder."""
    docs = table(spark, base, "documents")
    folder = work_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
