"""The episode guide and the effects of actors on scores, against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pytest

from corpusflow.functions.credits import with_parsed_credit
from corpusflow.operators import ridge
from corpusflow.plans import films, graphs, ingest
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def test_episode_guide(spark, base):
    guide = {}
    for r in with_parsed_credit(ingest.filmography_blocks(spark, base), "credit").where("parsed and episode is not null").collect():
        guide.setdefault((r.title, r.year, r.title_no, r.kind, r.episode), set()).add((r.billing, r.actor, r.role))
    got = ingest.episode_guide(spark, base).collect()
    assert len(got) == len(guide)
    for r in got:
        cast = guide[r.title, r.year, r.title_no, r.kind, r.episode]
        assert [tuple(m) for m in r.members] == sorted(cast, key=lambda m: (m[0] is None, m[0] or 0, m[1], m[2] is not None, m[2] or ""))
        numbers = re.findall(r"\(#([0-9]+)\.([0-9]+)\)", r.episode)
        pair = tuple(map(int, numbers[-1])) if numbers else (None, None)
        assert (r.season, r.number) == (pair if numbers and max(pair) < 2**31 else (None, None))


def test_actor_score_effects(spark, base):
    rated = {(r.title, r.year, r.title_no): r.score for r in ingest.casts_with_ratings(spark, base).collect()}
    casts = {k: set(r.actors) for r in films.film_casts(spark, base).collect() if (k := (r.title, r.year, r.title_no)) in rated}
    actors = {a: i for i, a in enumerate(sorted(set().union(*casts.values())))}
    seats = np.zeros((len(casts), len(actors)))
    for row, cast in zip(seats, casts.values(), strict=True):
        row[[actors[a] for a in cast]] = 1
    scores = np.array([rated[k] for k in casts])
    effects = np.linalg.solve(seats.T @ seats + 5 * np.eye(len(actors)), seats.T @ (scores - scores.mean()))
    got = {r.actor: (r.films, r.solo_score) for r in graphs.actor_score_effects(spark, base).collect()}
    assert set(got) == set(actors)
    for actor, i in actors.items():
        assert got[actor] == (seats[:, i].sum(), pytest.approx(scores.mean() + effects[i], abs=1e-8))


def test_members_of_many_groups_cost_no_more_steps(spark, monkeypatch):
    """Members who share no group are solved in one step, however many groups each has."""
    stored = []
    monkeypatch.setattr(ridge, "materialize", lambda *a, store=ridge.materialize, **b: stored.append(a) or store(*a, **b))
    rows = [(f"{m}-{g}", m, float(m)) for m in range(1, 9) for g in range(m)]
    seats = spark.createDataFrame(rows, "group string, member int, value double")
    got = ridge.member_effects(seats.select("group", "member"), seats.select("group", "value"), 5.0).collect()
    assert {r.member: (r.groups, r.effect) for r in got} == {m: (m, pytest.approx(m * m / (m + 5))) for m in range(1, 9)}
    assert len(stored) <= 4  # seats, start and at most two steps
