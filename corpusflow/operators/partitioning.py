"""Keeping every core busy on CPU-heavy text work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.session import materialize


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over all cores when the scan yields fewer tasks than cores.

    Text cleaning and tokenizing cost far more CPU per byte than reading, so a table
    stored as one large row group would otherwise be tokenized by a single task. A scan
    that already has at least one task per core is returned unchanged, so on a large
    input this adds no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


# Largest small side, in rows, that is sent whole to every task. A row of the tables this
# is used for is well under 200 bytes, so the bound keeps a broadcast below ~40 MB.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """``df`` cut from its lineage, marked for broadcast only when its row count is within ``max_rows``.

    The table is checkpointed first so that counting it and joining it read the same
    rows. Beyond the bound it is returned unmarked and joins as a shuffled join. The
    second value tells which of the two happened.
    """
    small = materialize(df)
    fits = small.count() <= max_rows
    return (F.broadcast(small) if fits else small), fits
