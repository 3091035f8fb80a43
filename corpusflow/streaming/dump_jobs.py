"""Streaming ingestion of filmography dump lines that arrive in any order.

A block can only be assembled once its lines are known, and lines of one block may
arrive in different micro-batches. Each batch therefore only lands its raw lines, and the
credits are derived once from all landed lines when the input is drained. A replayed
batch replaces its own lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from corpusflow.plans.ingest import write_dump_credits
from corpusflow.session import work_dir
from corpusflow.streaming.runner import read_output, read_stream, run_to_end, start, write_batch

DUMP_SCHEMA = "dump_file string, line_no bigint, line string"


def dump_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, base, "filmography_dump", DUMP_SCHEMA, max_files_per_trigger)


def start_dump_ingest(lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Land dump lines under ``<out>/lines``, each batch in its own folder."""
    return start(lines, lambda batch, batch_id: write_batch(batch, out, "lines", batch_id), checkpoint)


def landed_lines(spark: SparkSession, out: str) -> DataFrame:
    return read_output(spark, out, "lines", DUMP_SCHEMA).drop("batch")


def stream_dump_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the filmography dump as a stream of lines into a typed credits table and a quarantine."""
    out = work_dir(spark, "dump-ingest")
    run_to_end(start_dump_ingest(dump_stream(spark, base), out, f"{out}/_checkpoint"))
    write_dump_credits(landed_lines(spark, out), f"{out}/tables")
    return spark.read.parquet(f"{out}/tables/credits")
