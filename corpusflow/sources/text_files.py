"""Plain text files as tables: lines, numbered lines and whole files.

Line numbers are 1-based per file and do not depend on how a file is split into tasks:
each split's rows carry consecutive ids, a small table with one row per split gives its
row count, and a running sum per file, in split order, turns that into the offset of the
split's first line. Files are never read whole by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.operators.partitioning import broadcast_if_small

UTF8 = "UTF-8"

# One row per input split (file path and three numbers, under ~200 bytes): a million
# splits cover about 128 TB at the default 128 MB split size.
SPLIT_TABLE_MAX_ROWS = 1_000_000


def _decoded(value: Column, encoding: str) -> Column:
    """The line in ``encoding``; the text source keeps a line's bytes untouched, so they can be re-read."""
    if encoding.upper().replace("_", "-") in ("UTF-8", "UTF8"):
        return value
    return F.decode(value.cast("binary"), encoding)


def read_lines(spark: SparkSession, path: str, encoding: str = UTF8) -> DataFrame:
    """``file, line``: one row per line of a file, folder or glob, in no set order."""
    raw = spark.read.text(path)
    return raw.select(F.col("_metadata.file_path").alias("file"), _decoded(F.col("value"), encoding).alias("line"))


def read_numbered_lines(spark: SparkSession, path: str, encoding: str = UTF8) -> DataFrame:
    """``file, line_no, line``: every line with its 1-based number within its file."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        "value",
    )
    splits = raw.groupBy("file", "_split").agg(F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file", "_split", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    offsets, _ = broadcast_if_small(offsets, SPLIT_TABLE_MAX_ROWS)
    numbered = raw.join(offsets, ["file", "_split"])
    line_no = (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("long")
    return numbered.select("file", line_no.alias("line_no"), _decoded(F.col("value"), encoding).alias("line"))


def read_whole_files(spark: SparkSession, path: str, encoding: str = UTF8) -> DataFrame:
    """``file, body``: one row per file with its whole text, for small files such as stop lists."""
    raw = spark.read.option("wholetext", "true").text(path)
    return raw.select(F.col("_metadata.file_path").alias("file"), _decoded(F.col("value"), encoding).alias("body"))
