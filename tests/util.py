"""Helpers to compare Spark results with reference results, ignoring row order."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "articles", "article_feed", "film_credits", "filmography_dump", "ratings_dump", "count_lines", "stopword_lists",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, 9))
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return (3, str(v))


def normalized(rows) -> list:
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def spark_rows(df) -> list:
    return normalized([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list:
    return normalized(con.execute(sql).fetchall())
