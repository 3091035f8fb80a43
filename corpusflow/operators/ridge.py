"""Effects of members on the values of their groups, by ridge regression."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.session import materialize


def member_effects(seats: DataFrame, values: DataFrame, penalty: float, tolerance: float = 1e-9) -> DataFrame:
    """``member, groups, effect``: the effects whose sums over each group's members come closest to the group's value.

    ``seats`` has distinct ``group, member`` rows and ``values`` one ``group, value`` row per group.
    The squared errors plus ``penalty`` (above 0) times the squared effects are smallest. Conjugate
    gradients need two joins with ``seats`` a step and end when no effect is off by more than
    ``tolerance``; only sums over all members come to the driver. Members are scaled by their number of
    groups, so that members of very many groups don't cost more steps.
    """
    seats = materialize(seats.select("group", "member"), compact=True)
    start = seats.join(values, "group").groupBy("member").agg(F.count(F.lit(1)).alias("groups"), F.sum("value").alias("rest"))
    scaled = F.col("rest") / (F.col("groups") + penalty)
    state = materialize(start.select("member", "groups", F.lit(0.0).alias("effect"), "rest", scaled.alias("way")), compact=True)

    def errors(rows: DataFrame, rest: Column) -> tuple[float, float]:
        sums = rows.select(F.sum(rest**2), F.sum(rest**2 / (F.col("groups") + penalty))).first()
        return sums[0] or 0.0, sums[1] or 0.0

    error, size = errors(state, F.col("rest"))
    while sqrt(error) / penalty > tolerance:
        sums = seats.join(state.select("member", "way"), "member").groupBy("group").agg(F.sum("way").alias("sum"))
        pull = seats.join(sums, "group").groupBy("member").agg(F.sum("sum").alias("pull"))
        moved = materialize(state.join(pull, "member").withColumn("pull", F.col("pull") + penalty * F.col("way")), compact=True)
        step = size / moved.select(F.sum(F.col("way") * F.col("pull"))).first()[0]
        rest = F.col("rest") - step * F.col("pull")
        before = size
        error, size = errors(moved, rest)
        state = moved.select(
            "member", "groups", (F.col("effect") + step * F.col("way")).alias("effect"), rest.alias("rest"),
            (rest / (F.col("groups") + penalty) + size / before * F.col("way")).alias("way"),
        )
    return state.select("member", "groups", "effect")
