"""Vectors of floating-point numbers as vectors of whole numbers, on which distances and products are exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest whole component. Sums of products of up to 4,096 such numbers fit into 64 bits.
LARGEST = 1 << 24


def whole_vectors(vectors: DataFrame, column: str, scale: int) -> tuple[DataFrame, int]:
    """The rows with ``vector``, each component as ``floor(scale * x)``, in place of ``column``; and the vectors' length.

    Rows whose vector is null or holds a null, NaN or infinite component are left out. Shorter
    vectors are filled up with zeros. Components beyond ``LARGEST`` count as that number.
    """

    def unusable(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    def whole(x: Column) -> Column:
        scaled = F.floor(x.cast("double") * scale)
        return F.least(F.greatest(scaled, F.lit(-LARGEST)), F.lit(LARGEST)).cast("int")

    usable = vectors.where(F.col(column).isNotNull() & ~F.exists(column, unusable))
    width = usable.select(F.max(F.size(column)).alias("width")).first()["width"] or 0
    filled = F.concat(F.transform(column, whole), F.array_repeat(F.lit(0), F.lit(width) - F.size(column)))
    return usable.withColumn("vector", filled).drop(*{column} - {"vector"}), width
