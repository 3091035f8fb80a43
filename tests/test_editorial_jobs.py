"""Clean articles and the reports on them, compared with plain Python over the stored tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import cache
from itertools import product

import pytest
from pyspark.sql import functions as F

from corpusflow.plans import editorial
from tests import brute
from tests.conftest import data_dir


def trimmed(text):
    return (text.strip(brute.CONTROLS) or None) if text is not None else None


def main_spellings(rows):
    plain = Counter(t.strip(brute.CONTROLS) for r in rows for t in brute.tag_list(r["keywords"], r["categories"]))
    groups = defaultdict(list)
    for spelling, n in plain.items():
        groups[spelling.lower()].append((-n, spelling))
    return {key: min(found)[1] for key, found in groups.items() if key not in ("", "null")}


@cache
def newest(base):
    rows = {}
    stored = brute.rows(base, "articles")
    mains = main_spellings(stored)
    for r in stored:
        if r["article_id"] not in rows or r["fetched_at"] > rows[r["article_id"]]["fetched_at"]:
            rows[r["article_id"]] = r
    out = []
    for r in rows.values():
        found = re.match(r"([0-9]{4})-([0-9]{1,2})(?:-(.*))?\Z", r["published"] or "", re.DOTALL)
        month = f"{found[1]}-{int(found[2]):02}" if found and 1 <= int(found[2]) <= 12 else None
        day = re.match(r"([0-9]{1,2})(?![0-9])", found[3] or "") if month else None
        try:
            on = date(int(found[1]), int(found[2]), int(day[1])) if day else None
        except ValueError:
            on = None
        tags = [mains.get(t.strip(brute.CONTROLS).lower()) for t in brute.tag_list(r["keywords"], r["categories"])]
        language = trimmed(r["language"])
        out.append(r | {
            "author": trimmed(r["author"]), "language": language and language.lower(), "year_month": month,
            "published_on": on, "tags": list(dict.fromkeys(t for t in tags if t is not None)),
        })
    return out


def clean(base):
    return [r for r in newest(base) if r["year_month"]]


def plain_bursts(base, gap=7):
    by_author = defaultdict(list)
    for r in clean(base):
        if r["author"] and r["published_on"]:
            by_author[r["author"]].append(r)
    runs = []
    for rows in by_author.values():
        rows.sort(key=lambda r: r["published_on"])
        run = [rows[0]]
        for r in rows[1:]:
            if (r["published_on"] - run[-1]["published_on"]).days > gap:
                runs.append(run)
                run = []
            run.append(r)
        runs.append(run)
    return [run for run in runs if len(run) > 1]


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def test_clean_articles(spark, base, scratch):
    editorial.write_clean_articles(spark, base, f"{scratch}/clean")
    got = {r.article_id: r.asDict() for r in spark.read.parquet(f"{scratch}/clean/table").collect()}
    want = {r["article_id"]: {k: r[k] for k in next(iter(got.values()))} for r in clean(base)}
    for row in (*got.values(), *want.values()):
        row["fetched_at"] = row["fetched_at"].replace(tzinfo=None)
    assert got == want
    left_out = spark.read.parquet(f"{scratch}/clean/quarantine").collect()
    assert {r.article_id for r in left_out} == {r["article_id"] for r in newest(base)} - set(want)
    assert all(r.reason for r in left_out)


def test_months_and_days_of_dates(spark):
    dates = ["2019-4-01", "2019-04", "2019-13-01", "2019-12-31T08:00", "2019-02-30", "2019-02-3", "2019-02-031", "19-02-03", "2019-00-1", "2019-1-1\n"]
    rows = spark.createDataFrame([(d,) for d in dates], "published string")
    got = rows.select("published", editorial.calendar_month(F.col("published")), editorial.publication_day(F.col("published"))).collect()
    assert {r[0]: (r[1], r[2] and str(r[2])) for r in got} == {
        "2019-4-01": ("2019-04", "2019-04-01"), "2019-04": ("2019-04", None), "2019-13-01": (None, None),
        "2019-12-31T08:00": ("2019-12", "2019-12-31"), "2019-02-30": ("2019-02", None), "2019-02-3": ("2019-02", "2019-02-03"),
        "2019-02-031": ("2019-02", None), "19-02-03": (None, None), "2019-00-1": (None, None), "2019-1-1\n": ("2019-01", "2019-01-01"),
    }


def test_author_bursts_and_their_rivals(spark, base):
    runs = plain_bursts(base)
    want = {(r[0]["author"], r[0]["published_on"], r[-1]["published_on"], len(r), len({x["published_on"] for x in r})) for r in runs}
    got = editorial.author_bursts(spark, base).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    rivals = set()
    for run in runs:
        first, last, tags = run[0]["published_on"], run[-1]["published_on"], {t for r in run for t in r["tags"]}
        met = [r for r in clean(base) if r["author"] not in (None, run[0]["author"]) and r["published_on"]
               and first <= r["published_on"] <= last and tags & set(r["tags"])]
        rivals.add((run[0]["author"], first, last, len(met), len({r["author"] for r in met})))
    found = editorial.burst_rivals(spark, base)
    assert {tuple(r) for r in found.collect()} == rivals
    assert "NestedLoop" not in found._jdf.queryExecution().toString() and "Cartesian" not in found._jdf.queryExecution().toString()


def test_pairs_of_bursts_and_articles_are_not_shuffled(spark, base, monkeypatch):
    """Months cut into many groups give the same counts, and only counts per rival leave a group."""
    whole = editorial.burst_rivals(spark, base)
    assert "article_id" not in whole._jdf.queryExecution().executedPlan().toString().split("FlatMapCoGroupsInPandas")[0]
    want = sorted(map(tuple, whole.collect()))
    monkeypatch.setattr(editorial, "MONTH_BURSTS", 3)
    monkeypatch.setattr(editorial, "MONTH_ARTICLES", 4)
    assert sorted(map(tuple, editorial.burst_rivals(spark, base).collect())) == want


def test_article_counts_at_all_levels(spark, base):
    want = Counter()
    for r in newest(base):
        for totals in product([True, False], repeat=3):
            values = [None if total else r[k] for k, total in zip(["language", "source", "year_month"], totals, strict=True)]
            want[(*values, *totals)] += 1
    got = {tuple(r)[:6]: r.articles for r in editorial.article_counts_all_levels(spark, base).collect()}
    assert got == want


def test_tag_moving_average(spark, base):
    days = Counter((t, r["published_on"]) for r in clean(base) if r["published_on"] for t in r["tags"])
    got = {(r.tag, r.day): (r.n, r.mean_90) for r in editorial.tag_moving_average(spark, base).collect()}
    assert got == {
        (tag, day): (n, sum(days[tag, day - timedelta(d)] for d in range(90)) / 90) for (tag, day), n in list(days.items())
    }


def test_untagged_mentions(spark, base):
    known = {t: brute.words(t) for r in clean(base) for t in r["tags"]}
    by_words = defaultdict(list)
    for tag, words in known.items():
        by_words[tuple(words)].append(tag)
    lengths = {len(w) for w in by_words} - {0}
    want = Counter()
    for r in clean(base):
        words = brute.words(r["body"])
        for n in lengths:
            for i in range(len(words) - n + 1):
                want.update((r["article_id"], t) for t in by_words.get(tuple(words[i : i + n]), []) if t not in r["tags"])
    assert {(r.article_id, r.tag): r.mentions for r in editorial.untagged_mentions(spark, base).collect()} == want


def test_distinct_words_of_any_period(spark, base):
    asked = [("2015-01", "2024-12"), ("2019-03", "2019-03"), ("2018-11", "2020-02"), ("1990-01", "1990-12")]
    periods = spark.createDataFrame(asked, "first_month string, last_month string")
    years = {(f"{y}-01", f"{y}-12") for y in {r["year_month"][:4] for r in clean(base)}}
    by_year = editorial.distinct_words_by_period(spark, base).collect()
    assert {(r.first_month, r.last_month) for r in by_year} == years
    for r in [*by_year, *editorial.distinct_words_by_period(spark, base, periods).collect()]:
        words = {w for a in clean(base) if r.first_month <= a["year_month"] <= r.last_month for w in brute.words(a["body"])}
        assert abs(r.distinct_words - len(words)) <= 0.02 * len(words)
