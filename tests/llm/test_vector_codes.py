"""Vector codes against plain k-means without blocks, boxes or shortlists."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from math import floor, isfinite

import numpy as np
import pytest

from corpusflow.llm import vector_codes as vc
from corpusflow.session import table


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """``vec_id -> (code, error, label error, checksum)`` by comparing every part with every entry."""
    rows = [r for r in rows if r["embedding"] is not None and all(x is not None and isfinite(x) for x in r["embedding"])]
    rows.sort(key=lambda r: r["vec_id"])
    if not rows:
        return {}
    whole = np.array([[floor(1024 * x) for x in r["embedding"]] for r in rows], np.int64)
    points = whole.reshape(len(rows), parts, -1).transpose(1, 0, 2)
    books = points[:, :entries].copy()

    def assign(p):
        apart = ((points[p][:, None, :] - books[p][None]) ** 2).sum(2)
        return apart.argmin(1), apart.min(1)

    for _ in range(rounds):
        for p in range(parts):
            found, _ = assign(p)
            for e in set(found.tolist()):
                mine = points[p][found == e]
                books[p, e] = mine.sum(0) // len(mine)
    codes, errors = zip(*(assign(p) for p in range(parts)), strict=True)
    total, error = defaultdict(int), np.sum(errors, 0).tolist()
    for r, e in zip(rows, error, strict=True):
        total[r["label"]] += e
    digest = sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    return {
        r["vec_id"]: ("".join(f"{c[i]:02x}" for c in codes), error[i], total[r["label"]], digest) for i, r in enumerate(rows)
    }


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_codes_of_stored_vectors_match_plain_kmeans(spark, scale, request):
    base = request.getfixturevalue(scale)
    got = {r["vec_id"]: tuple(r)[1:] for r in vc.vector_codes(spark, base).collect()}
    assert got == plain_codes([r.asDict() for r in table(spark, base, "embeddings").collect()])


def made_up(rng, n):
    """Vectors made up for the test: tight clusters, a third of all rows equal, every kind of unusable vector."""
    centres = rng.normal(size=(12, 8)) * 3
    rows = []
    for i in range(n):
        v = centres[0] if i % 3 == 0 else centres[rng.integers(12)] + rng.normal(size=8) * 0.01
        rows.append((int(i * 7 % n), [float(x) for x in v], None if i % 4 == 0 else int(i % 3), "x"))
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    return rows + [(n + i, v, 1, "x") for i, v in enumerate(odd)]


@pytest.mark.parametrize("n", [0, 1, 5, 3001])
def test_codes_of_clustered_vectors(spark, scratch, n):
    rows = spark.createDataFrame(made_up(np.random.default_rng(n), n), "vec_id long, embedding array<double>, label int, code string")
    rows.repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    got = {r["vec_id"]: tuple(r)[1:] for r in vc.vector_codes(spark, scratch).collect()}
    assert got == plain_codes([r.asDict() for r in rows.collect()])
    assert len(got) == n


def test_other_columns_and_repeated_rows_stay(spark):
    rows = spark.createDataFrame([(1, [0.5, 0.25], "a", 9), (1, [0.5, 0.25], "a", 9), (2, [1.0], None, 9)], "vec_id long, embedding array<float>, name string, error int")
    coded, books = vc.encode(rows)
    assert sorted(tuple(r) for r in coded.collect()) == [(1, "a", "00000000", 0), (1, "a", "00000000", 0), (2, None, "02020000", 0)]
    assert books.shape == (4, 3, 1)


def test_shortlists_keep_the_nearest_entries_and_drop_others():
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(1000, 4)) * 50 + rng.integers(0, 8, (1000, 1)) * 1000).astype(np.int32)
    blocks = vc.Blocks.of(points[vc.hilbert_order(points)])
    entries = blocks.points[rng.integers(0, 1000, 40)].astype(np.int64)
    kept = blocks.shortlists(entries)
    apart = ((blocks.points[:, None, :] - entries[None]) ** 2).sum(2)
    for i, row in enumerate(apart):
        assert kept[i // vc.BLOCK][row == row.min()].all()
    assert kept.mean() < 0.7


@pytest.mark.parametrize("dims,bits", [(2, 3), (3, 2), (4, 2)])
def test_the_curve_moves_one_cell_at_a_time(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
    keys = vc.hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1)
    assert set(steps.tolist()) == {1}
