"""Every job with reference SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from corpusflow.plans import approx, articles, films, graphs, ingest, learning, tags
from corpusflow.plans.sql import reference_sql
from tests.conftest import data_dir
from tests.util import duck, duck_rows, spark_rows

MODULES = [articles, tags, films, ingest, graphs, approx, learning]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    got = job(name)(spark, base)
    want = duck_rows(duck(base), reference_sql()[name])
    have = spark_rows(got)
    assert len(have) == len(want)
    assert have == want
