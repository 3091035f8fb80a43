"""Text files read back with exact line numbers, whatever the split size."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from corpusflow.plans import articles
from corpusflow.session import table
from corpusflow.sources import dumps, stopwords, text_files
from tests.util import spark_rows


def write_dump_as_text(spark, base, folder, name, encoding="utf-8"):
    rows = table(spark, base, "filmography_dump").orderBy("line_no").select("line").collect()
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding, newline="\n") as f:
        f.write("\n".join(r.line for r in rows) + "\n")
    return path


@pytest.mark.parametrize("split_bytes", [4096, 128 * 1024 * 1024])
def test_numbered_lines_match_the_table_at_any_split_size(spark, scratch, small, split_bytes):
    folder = os.path.join(scratch, "dumps")
    os.makedirs(folder)
    write_dump_as_text(spark, small, folder, "a.list")
    write_dump_as_text(spark, small, folder, "b.list")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        lines = text_files.read_numbered_lines(spark, folder)
        got = spark_rows(lines.select(F.regexp_extract("file", r"([ab])\.list$", 1).alias("f"), "line_no", "line"))
        credits, _ = dumps.ingest_filmographies(lines.withColumnRenamed("file", "dump_file"))
        credit_rows = credits.where(F.col("dump_file").endswith("a.list")).drop("dump_file")
        want_credits = dumps.ingest_filmographies(table(spark, small, "filmography_dump"))[0].drop("dump_file")
        assert spark_rows(credit_rows) == spark_rows(want_credits)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    dump = table(spark, small, "filmography_dump").select("line_no", "line")
    want = spark_rows(dump.select(F.lit("a").alias("f"), "*").unionByName(dump.select(F.lit("b").alias("f"), "*")))
    assert got == want


def test_latin1_lines_are_decoded(spark, scratch):
    path = os.path.join(scratch, "latin1.list")
    text = ["Müller, Jörg\tFilm (1999)", "", "Ça va (2001)"]
    with open(path, "w", encoding="latin-1", newline="\n") as f:
        f.write("\n".join(text) + "\n")
    got = sorted((r.line_no, r.line) for r in text_files.read_numbered_lines(spark, path, "ISO-8859-1").collect())
    assert got == list(enumerate(text, start=1))


def test_whole_file_stop_list_and_word_counts_from_text(spark, scratch, small):
    lists = table(spark, small, "stopword_lists").where(F.col("list_name") == "default").first()
    path = os.path.join(scratch, "default.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write(lists.body)
    files = text_files.read_whole_files(spark, path).select(F.lit("default").alias("list_name"), "body")
    assert sorted(stopwords.load_stopwords(files)) == sorted(stopwords.load_stopwords(table(spark, small, "stopword_lists")))
    bodies = table(spark, small, "articles").where(F.col("body").isNotNull()).select("body").collect()
    text_path = os.path.join(scratch, "bodies.txt")
    with open(text_path, "w", encoding="utf-8") as f:
        f.write("\n".join(b.body.replace("\r", " ").replace("\n", " ") for b in bodies) + "\n")
    got = articles.count_words(text_files.read_lines(spark, text_path), "line")
    want = articles.count_words(spark.createDataFrame([(b.body,) for b in bodies], "body string"), "body")
    assert spark_rows(got) == spark_rows(want)


def test_small_file_names_keep_their_lines_apart(spark, scratch):
    folder = os.path.join(scratch, "many")
    os.makedirs(folder)
    for i in range(5):
        with open(os.path.join(folder, f"f{i}.txt"), "w", encoding="utf-8") as f:
            f.write("\n".join(f"{i}-{j}" for j in range(1, 4 + i)) + "\n")
    rows = text_files.read_numbered_lines(spark, folder).collect()
    assert sorted((os.path.basename(r.file), r.line_no, r.line) for r in rows) == sorted(
        (f"f{i}.txt", j, f"{i}-{j}") for i in range(5) for j in range(1, 4 + i)
    )
