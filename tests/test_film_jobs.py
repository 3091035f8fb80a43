"""Film-credit jobs checked against plain-Python versions over the same rows."""

from __future__ import annotations

import math
from collections import deque

import pytest

from corpusflow.plans import approx, films, graphs, ingest
from corpusflow.plans.sql import reference_sql
from corpusflow.sources import dumps
from tests.conftest import data_dir
from tests.util import duck

KIND_ORDER = ["THEATRICAL_MOVIE", "TV_SERIES", "TV_MINI_SERIES", "TV_MOVIE", "VIDEO_MOVIE", "VIDEO_GAME"]

CLEAN_CREDITS = """
SELECT actor, title, CASE WHEN year = -1 THEN NULL ELSE year END AS year, NULLIF(title_no, 'null') AS title_no,
       kind, NULLIF(episode, 'null') AS episode, CASE WHEN billing = -1 THEN NULL ELSE billing END AS billing,
       NULLIF(role, 'null') AS role
FROM film_credits
"""


def credit_rows(base):
    return duck(base).execute(CLEAN_CREDITS).fetchall()


def film_groups(base):
    groups = {}
    for actor, title, year, title_no, kind, *_ in credit_rows(base):
        if kind == "THEATRICAL_MOVIE":
            groups.setdefault((title, year, title_no), set()).add(actor)
    return groups


def neighbours(groups):
    adj = {}
    for members in groups.values():
        for a in members:
            adj.setdefault(a, set()).update(m for m in members if m != a)
    return adj


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_actor_graph_components(spark, scale):
    adj = neighbours(film_groups(data_dir(scale)))
    want = {}
    for start in sorted(adj):
        if start in want:
            continue
        seen, todo = {start}, [start]
        while todo:
            for n in adj[todo.pop()]:
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        smallest = min(seen)
        for a in seen:
            want[a] = (smallest, len(seen))
    got = {r.actor: (r.component, r.size) for r in graphs.actor_graph_components(spark, data_dir(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_costar_distances(spark, scale):
    base = data_dir(scale)
    adj = neighbours(film_groups(base))
    # The most connected actor makes a source with a large reachable set.
    source = max(sorted(adj), key=lambda a: len(adj[a]))
    for src in (source, graphs.DEFAULT_SOURCE_ACTOR):
        want = {}
        if src in adj:
            want[src] = 0
            todo = deque([src])
            while todo:
                a = todo.popleft()
                for n in adj[a]:
                    if n not in want:
                        want[n] = want[a] + 1
                        todo.append(n)
        got = {r.actor: r.distance for r in graphs.costar_distances(spark, base, src).collect()}
        assert got == want


def credit_sort_key(c):
    """Null first, strings by code point, kinds in their listed order."""

    def part(v):
        return (0,) if v is None else (1, v)

    title, year, title_no, kind, episode, billing, role = c
    kind_key = (0,) if kind is None else ((1, KIND_ORDER.index(kind)) if kind in KIND_ORDER else (2, kind))
    return (part(title), part(year), kind_key, part(role), part(billing), part(title_no), part(episode))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_actor_filmographies(spark, scale):
    want = {}
    for actor, *credit in credit_rows(data_dir(scale)):
        want.setdefault(actor, set()).add(tuple(credit))
    want = {a: sorted(cs, key=credit_sort_key) for a, cs in want.items()}
    got = {r.actor: [tuple(c) for c in r.credits] for r in films.actor_filmographies(spark, data_dir(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dump_actor_filmographies_nest_block_credits(spark, scale):
    base = data_dir(scale)
    want = {}
    for r in dumps.block_credits(ingest.filmography_dump(spark, base)).collect():
        key = (r.dump_file, r.block_line, r.actor)
        want.setdefault(key, []).append((r.title, r.year, r.title_no, r.kind, r.episode, r.billing, r.role))
    want = {k: sorted(v, key=lambda c: credit_sort_key(c)[:5]) for k, v in want.items()}
    got = {
        (r.dump_file, r.block_line, r.actor): [tuple(c) for c in r.credits]
        for r in ingest.dump_actor_filmographies(spark, base).collect()
    }
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_vote_quantiles_within_one_percent(spark, scale):
    base = data_dir(scale)
    sql = reference_sql()["rating_lines"]
    bands = {}
    for _, _, _, votes, score, _ in duck(base).execute(sql).fetchall():
        bands.setdefault(math.floor(score), []).append(votes)
    got = {r.band: r for r in approx.approx_vote_quantiles(spark, base).collect()}
    assert set(got) == set(bands)
    for band, votes in bands.items():
        votes.sort()
        n = len(votes)
        row = got[band]
        assert row.titles == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(votes) if x == v]
            assert ranks, (band, q, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (band, q, v)
