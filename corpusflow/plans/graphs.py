"""Graph jobs on tags (linked by articles) and actors (linked by theatrical films).

Connectivity is computed from star edges: every member of a group links to the group's
smallest member. That keeps the same components as linking all pairs, with m-1 edges
per group instead of m(m-1)/2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators.graph import bfs_distances, connected_components, pagerank, with_component_size
from corpusflow.operators.ridge import member_effects
from corpusflow.plans.films import FILM_KEY, theatrical
from corpusflow.plans.ingest import casts_with_ratings
from corpusflow.plans.tags import clean_sets, tag_cooccurrence_clean
from corpusflow.session import materialize

# The actor distances are measured from by default.
DEFAULT_SOURCE_ACTOR = "Valdren, Osk"

# Separator for composite keys; it cannot occur in trimmed text fields.
_SEP = "\u0000"


def film_id(title: F.Column, year: F.Column, title_no: F.Column) -> F.Column:
    """A null-safe composite key for a film, exact (no hashing)."""
    return F.concat_ws(
        _SEP, title, F.coalesce(year.cast("string"), F.lit(_SEP)), F.coalesce(title_no, F.lit(_SEP))
    )


def star_edges(memberships: DataFrame) -> DataFrame:
    """``src, dst`` edges linking each member of a group to the group's smallest member."""
    smallest = memberships.groupBy("group").agg(F.min("member").alias("_hub"))
    linked = memberships.join(smallest, "group")
    return linked.select(F.col("_hub").alias("src"), F.col("member").alias("dst")).where(F.col("src") != F.col("dst"))


def tag_graph_components(spark: SparkSession, base: str) -> DataFrame:
    """Each real tag with the smallest tag of its connected group and the group's size."""
    sets = clean_sets(spark, base).where(F.size("tags") > 0)
    hubs = sets.select(F.col("tags")[0].alias("src"), F.explode(F.slice("tags", 2, 1 << 30)).alias("dst"))
    nodes = sets.select(F.explode("tags").alias("node"))
    comps = with_component_size(connected_components(nodes, hubs.distinct()))
    return comps.select(F.col("node").alias("tag"), "component", "size")


def tag_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of tags on the co-occurrence graph weighted by shared rows."""
    pairs = tag_cooccurrence_clean(spark, base)
    edges = pairs.select(F.col("tag_hi").alias("src"), F.col("tag_lo").alias("dst"), F.col("n").cast("double").alias("weight"))
    ranks = pagerank(edges)
    return ranks.select(F.col("node").alias("tag"), "rank")


def actor_memberships(spark: SparkSession, base: str) -> DataFrame:
    """``group, member`` rows: theatrical films and their distinct actors."""
    t = theatrical(spark, base)
    return t.select(film_id(*[F.col(k) for k in FILM_KEY]).alias("group"), F.col("actor").alias("member")).distinct()


def actor_graph_components(spark: SparkSession, base: str) -> DataFrame:
    """Each actor with a theatrical credit, the smallest actor of its group and the group's size."""
    m = actor_memberships(spark, base)
    comps = with_component_size(connected_components(m.select(F.col("member").alias("node")), star_edges(m)))
    return comps.select(F.col("node").alias("actor"), "component", "size")


def costar_distances(spark: SparkSession, base: str, source: str = DEFAULT_SOURCE_ACTOR) -> DataFrame:
    """Fewest shared-film links from ``source`` to every reachable actor."""
    d = bfs_distances(actor_memberships(spark, base), source)
    return d.select(F.col("member").alias("actor"), "distance")


def actor_score_effects(spark: SparkSession, base: str, penalty: float = 5.0) -> DataFrame:
    """``actor, films, solo_score``: the score expected of a theatrical film with this actor alone.

    A film's score is taken as the mean score plus the effects of its actors, so a good
    co-star's share isn't credited to the others. ``penalty`` draws the effects of actors with few films to 0.
    """
    rated = casts_with_ratings(spark, base)
    scores = materialize(rated.select(film_id(*[F.col(k) for k in FILM_KEY]).alias("group"), "score"))
    mean = scores.select(F.avg("score")).first()[0] or 0.0
    seats = actor_memberships(spark, base).join(scores.select("group"), "group")
    effects = member_effects(seats, scores.select("group", (F.col("score") - mean).alias("value")), penalty)
    return effects.select(F.col("member").alias("actor"), F.col("groups").alias("films"), (mean + F.col("effect")).alias("solo_score"))
