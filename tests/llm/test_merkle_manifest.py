"""The manifest against a plain version that builds whole trees in memory."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from corpusflow.llm import merkle_manifest as mm
from corpusflow.session import table


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """The root, and per leaf the runs on its way up with its place in each."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        runs = [level[i : i + 3] for i in range(0, len(level), 3)]
        for i, place in enumerate(at):
            paths[i].append((runs[place // 3], place % 3))
            at[i] = place // 3
        level = [h(*run) for run in runs]
    return level[0], paths


def plain_manifest(rows):
    sources = defaultdict(list)
    for r in rows:
        sources[r["source"]].append(r)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in order:
        sources[s].sort(key=lambda r: r["doc_id"])
        trees[s] = plain_tree([plain_leaf(*(r[c] for c in mm.FIELDS)) for r in sources[s]])
    root, above = plain_tree([trees[s][0] for s in order])
    out = {}
    for k, s in enumerate(order):
        for r, path in zip(sources[s], trees[s][1], strict=True):
            text = r["text"]
            if crc32(str(r["doc_id"]).encode()) % 2 == 0 and text is not None:
                text = text.replace("\n", "")
            node = plain_leaf(*(r[c] for c in mm.FIELDS[:-1]), text)
            siblings = []
            for run, place in path + above[k]:
                siblings += run[:place] + run[place + 1 :]
                node = h(*run[:place], node, *run[place + 1 :])
            leaf = plain_leaf(*(r[c] for c in mm.FIELDS))
            out[r["doc_id"]] = (leaf, trees[s][0], root, h(*siblings), node, node == root)
    return out


def check(df, want):
    got = {r["doc_id"]: tuple(r)[1:] for r in df.collect()}
    assert got == want


def test_manifest_of_stored_documents(spark, small):
    result = mm.verified_manifest(spark, small)
    check(result, plain_manifest(table(spark, small, "documents").collect()))
    assert 0 < result.where("verified").count() < result.count()


@pytest.mark.parametrize("n,height", [(1, 2), (9, 2), (10, 2), (100, 2), (101, 1), (730, 3)])
def test_subtrees_join_up_over_several_rounds(spark, n, height):
    digests = [h(str(i)) for i in range(n)]
    rows = [("t", n, i, d, i) for i, d in enumerate(digests)]
    rounds = mm.grow(spark.createDataFrame(rows, "tree string, n long, pos long, digest string, carried long"), height)
    root, paths = plain_tree(digests)
    assert [tuple(r) for r in mm.tree_roots(rounds, height).collect()] == [("t", root)]
    above = spark.createDataFrame([("t", "")], "tree string, path string")
    for r in mm.descend(rounds, above, height).collect():
        assert r["pos"] == r["carried"]
        steps = ["".join(run[:k]) + "*" + "".join(run[k + 1 :]) for run, k in paths[r["pos"]]]
        assert r["path"] == ",".join(steps)


@pytest.mark.parametrize("height", range(8))
def test_layout_gives_every_node_its_own_place_and_keeps_subtrees_together(height):
    places = mm.addresses(height)
    assert sorted(np.concatenate(places)) == list(range((3 ** (height + 1) - 1) // 2))
    assert places[0][0] == 0
    if height > 1:  # the subtree below the first node of the lower half lies in one piece
        lower = (height + 1) // 2
        below = np.concatenate([places[d][: 3 ** (d - lower)] for d in range(lower, height + 1)])
        assert below.max() - below.min() + 1 == len(below)
