"""Running Structured Streaming jobs over tables that arrive as Parquet files.

Every job writes through ``foreachBatch`` into ``<out>/<table>/batch=<id>`` folders,
overwriting the folder of its batch id. A batch that is replayed after a restart
therefore replaces its own earlier output instead of adding to it, and together with
the checkpointed offsets and state this makes the results exactly-once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BatchWriter = Callable[[DataFrame, int], None]


def read_stream(
    spark: SparkSession, base: str, name: str, schema: str | StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A table read as a stream of Parquet files: a folder of parts, or a single ``<name>.parquet`` file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    single = os.path.join(base, f"{name}.parquet")
    if "://" in single or os.path.isdir(single):
        return reader.parquet(single)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def batch_folder(out: str, table: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/{table}/batch={batch_id}"


def write_batch(df: DataFrame, out: str, table: str, batch_id: int) -> None:
    """Overwrite the folder of one micro-batch, so replays are idempotent."""
    df.write.mode("overwrite").parquet(batch_folder(out, table, batch_id))


def start(
    stream: DataFrame,
    writer: BatchWriter,
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` writer and a checkpoint folder."""
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(writer)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, raising its error if it failed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def read_output(spark: SparkSession, out: str, table: str, schema: str) -> DataFrame:
    """All batches written so far for one output table, or an empty table before the first batch."""
    path = f"{out.rstrip('/')}/{table}"
    try:
        return spark.read.schema(schema + ", batch long").parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema + ", batch long")
