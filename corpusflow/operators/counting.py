"""Counting, global ranking and per-group top-k.

Counts use Spark's two-phase hash aggregation, so hot keys are combined on the map side
before the shuffle. Global positions come from a range-partitioned sort plus a
per-partition offset table, never from a window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.session import materialize


def count_by(df: DataFrame, keys: list[str], weight: str | None = None, name: str = "n") -> DataFrame:
    """Rows (or the sum of ``weight``) per key, as a BIGINT column ``name``."""
    agg = F.count(F.lit(1)) if weight is None else F.sum(F.col(weight)).cast("bigint")
    return df.groupBy(*keys).agg(agg.alias(name))


def with_global_position(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add the 1-based position of each row in ``order``; ties get distinct positions.

    The rows are range-partitioned and sorted in parallel, then checkpointed so that the
    partition layout is fixed. A table with one row per partition gives each partition's
    starting offset; it is bounded by the number of shuffle partitions, so broadcasting it
    is safe. Each row's position is its partition offset plus its index in the partition.
    """
    ordered = materialize(df.orderBy(*order))
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_rid", F.monotonically_increasing_id())
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    local_index = F.col("_rid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_off") + local_index + 1)
    return out.drop("_pid", "_rid", "_off")


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their 1-based rank as INT.

    ``row_number() <= k`` is planned with a partial per-group limit before the shuffle,
    so a hot group sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
