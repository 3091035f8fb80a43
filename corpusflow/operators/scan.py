"""Runs of consecutive lines, labelled without sending a whole file to one task.

Lines are cut into chunks of consecutive line numbers. One window, partitioned by file
and chunk, labels the lines of each chunk by itself. A small table with one row per
chunk carries what a chunk needs from the chunks before it: where the run that is open
at its first line began, and that run's head. The result does not depend on how the
input files were split into tasks, and the full input is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.operators.partitioning import broadcast_if_small

# Lines per chunk: large enough to keep the carry table small, small enough for one task.
CHUNK_LINES = 1 << 17


def label_runs(
    df: DataFrame,
    file_col: str,
    order_col: str,
    is_break: Column,
    head: Column,
    start: int = 0,
    chunk_lines: int = CHUNK_LINES,
) -> DataFrame:
    """The rows that are not breaks, with ``run_start`` and ``run_head`` added.

    A run is a maximal sequence of rows without a break, in ``order_col`` order within a
    file; rows are numbered consecutively and the first run starts at ``start + 1``.
    ``run_start`` is the order value of the run's first row and ``run_head`` is ``head``
    evaluated on that row (null when the run's first row is missing).
    """
    d = df.select(
        "*",
        F.floor(F.col(order_col) / F.lit(chunk_lines)).cast("long").alias("_chunk"),
        is_break.alias("_break"),
        head.alias("_head"),
    )

    # Per chunk, the last break; map-side partial aggregation keeps this shuffle tiny.
    last_break = d.groupBy(file_col, "_chunk").agg(F.max(F.when(F.col("_break"), F.col(order_col))).alias("_b"))
    before = Window.partitionBy(file_col).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    open_start = F.coalesce(F.last("_b", ignorenulls=True).over(before), F.lit(start)).cast("long") + 1
    carry, small = broadcast_if_small(last_break.select(file_col, "_chunk", open_start.alias("_open_start")))

    # The head of the run open at each chunk's first line: look up that run's first row.
    starts = carry.select(file_col, F.col("_open_start").alias(order_col))
    heads = (
        d.where(~F.col("_break"))
        .select(file_col, order_col, "_head")
        .join(starts, [file_col, order_col], "left_semi")
        .groupBy(file_col, F.col(order_col).alias("_open_start"))
        .agg(F.max("_head").alias("_open_head"))
    )
    carry = carry.join(heads, [file_col, "_open_start"], "left")
    carry = F.broadcast(carry) if small else carry

    in_chunk = Window.partitionBy(file_col, "_chunk").orderBy(order_col)
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    d = d.join(carry, [file_col, "_chunk"], "left")
    local_break = F.last(F.when(F.col("_break"), F.col(order_col)), ignorenulls=True).over(upto)
    run_start = F.coalesce(local_break + 1, F.col("_open_start"), F.lit(start + 1).cast("long"))
    d = d.withColumn("run_start", run_start)
    # A head seen earlier in the same chunk belongs to the current run: any later run
    # would have a break between it and the current row.
    local_head = F.last(F.when(F.col(order_col) == F.col("run_start"), F.col("_head")), ignorenulls=True).over(upto)
    local = F.col("run_start") >= F.col("_chunk") * F.lit(chunk_lines)
    d = d.withColumn("run_head", F.when(local, local_head).otherwise(F.col("_open_head")))
    return d.where(~F.col("_break")).drop("_chunk", "_break", "_head", "_open_start", "_open_head")
