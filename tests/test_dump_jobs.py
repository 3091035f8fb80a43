"""Credit parsing, dump ingestion, feed and count-file readers.

Hand-worked cases come first; the dump tables are then checked against a sequential
Python reading of the same lines, with chunks small enough that blocks straddle them.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from corpusflow.functions.credits import CREDIT_FIELDS, with_parsed_credit
from corpusflow.plans import ingest
from corpusflow.session import table
from corpusflow.sources import dumps, feed
from tests import brute
from tests.conftest import data_dir
from tests.util import spark_rows

CONTROLS = brute.CONTROLS

# Credit strings and their parsed fields (made up for the test, in the dump layout).
CREDIT_CASES = [
    ("Harbor (1999)  [Pilot]  <2>", "Harbor", 1999, None, "THEATRICAL_MOVIE", None, 2, "Pilot"),
    ("Harbor (2005/II) (V)", "Harbor", 2005, "II", "VIDEO_MOVIE", None, None, None),
    ("Harbor (2005II)", "Harbor", 2005, "I", "THEATRICAL_MOVIE", None, None, None),
    ("Harbor (????/III) (VG)  <x>", "Harbor", None, "III", "VIDEO_GAME", None, None, None),
    ("Summer (1984) (2010) (TV)", "Summer (1984)", 2010, None, "TV_MOVIE", None, None, None),
    ('"Night Desk" (2001) {Opening (#1.1)}  [Clerk]', "Night Desk", 2001, None, "TV_SERIES", "Opening (#1.1)", None, "Clerk"),
    ('"Tides" (1990) (mini)', "Tides", 1990, None, "TV_MINI_SERIES", None, None, None),
    ("Harbor (1999) {Cut}  []", "Harbor", 1999, None, "THEATRICAL_MOVIE", None, None, ""),
    ("Harbor (1999)  [Self (2001)]", "Harbor (1999)  [Self", 2001, None, "THEATRICAL_MOVIE", None, None, None),
]
UNPARSED = ["Harbor", "Harbor (2105)", "Harbor (2005/XL)", "(1999)"]


def test_parse_credit_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CREDIT_CASES] + [(c,) for c in UNPARSED], "credit string")
    got = {r.credit: r for r in with_parsed_credit(df, "credit").collect()}
    for case in CREDIT_CASES:
        r = got[case[0]]
        assert r.parsed
        assert tuple(r[f] for f in CREDIT_FIELDS) == case[1:]
    for c in UNPARSED:
        assert not got[c].parsed and all(got[c][f] is None for f in CREDIT_FIELDS)


MARKER = re.compile(r"\([12][890]\d{2}/?[IVX]*\)")


def parse_credit(text: str):
    """The credit rules written out sequentially in Python."""
    c = text.strip(CONTROLS)
    series = c.startswith('"')
    found = list(MARKER.finditer(c))
    if found:
        pos, marker = found[-1].start(), found[-1].group()
    else:
        pos = c.find("(????")
        if pos < 0:
            return None
        close = c.find(")", pos)
        if close < 0:
            return None
        marker = c[pos : close + 1]
    if pos == 0:
        return None
    title = c[: pos - 1]
    if series:
        title = title[1:-1] if len(title) >= 2 else ""
    details = c[pos + len(marker) :]
    if series:
        kind = "TV_MINI_SERIES" if "(mini" in c else "TV_SERIES"
    elif "(TV)" in details:
        kind = "TV_MOVIE"
    elif "(V)" in details:
        kind = "VIDEO_MOVIE"
    elif "(VG)" in details:
        kind = "VIDEO_GAME"
    else:
        kind = "THEATRICAL_MOVIE"

    def between(o, e):
        i = details.find(o)
        if i < 0:
            return None
        j = details.find(e, i + 1)
        return None if j < 0 else details[i + 1 : j]

    year = None if marker[1:5] == "????" else int(marker[1:5])
    title_no = marker[6:-1] if len(marker) > 6 else None
    billing_text = between("<", ">")
    billing = None
    if billing_text is not None and re.fullmatch(r"[+-]?[0-9]+", billing_text) and -(2**31) <= int(billing_text) < 2**31:
        billing = int(billing_text)
    episode = between("{", "}") if series else None
    return (title, year, title_no, kind, episode, billing, between("[", "]"))


def read_blocks(lines, skip):
    """Sequential block reading per file: ``(file, block_line, line_no, actor, credit)``."""
    by_file = defaultdict(list)
    for r in lines:
        by_file[r["dump_file"]].append((r["line_no"], r["line"]))
    out = []
    for f, ls in by_file.items():
        actor, block = None, None
        prev_blank = True
        for no, line in sorted(ls):
            if no <= skip:
                continue
            if line.strip(CONTROLS) == "":
                prev_blank = True
                continue
            if prev_blank:
                block = no
                head, tab, rest = line.partition("\t")
                actor = head.strip(CONTROLS)
                credit = rest.strip(CONTROLS) if tab else ""
            else:
                credit = line.strip(CONTROLS)
            prev_blank = False
            if credit:
                out.append((f, block, no, actor, credit))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("chunk", [7, 1 << 17])
def test_filmography_blocks_and_ingest(spark, scale, chunk):
    base = data_dir(scale)
    lines = brute.rows(base, "filmography_dump")
    want_blocks = read_blocks(lines, dumps.FILMOGRAPHY_PREAMBLE)
    dump = spark.read.parquet(f"{base}/filmography_dump.parquet")
    got = [tuple(r) for r in dumps.filmography_blocks(dump, chunk_lines=chunk).collect()]
    assert sorted(got) == sorted(want_blocks)

    for full_key in (False, True):
        kept = {}
        for f, block, no, actor, credit in sorted(want_blocks, key=lambda x: (x[0], x[2])):
            p = parse_credit(credit)
            if p is None:
                continue
            title, year, title_no, kind, episode, billing, role = p
            key = (f, block, title, year, kind, role, billing) + ((title_no, episode) if full_key else ())
            if key not in kept:
                kept[key] = (f, no, actor) + p
        credits, rejects = dumps.ingest_filmographies(dump, full_key=full_key, chunk_lines=chunk)
        assert sorted(tuple(r) for r in credits.collect()) == sorted(kept.values())
    unparsed = sorted((f, no) for f, _, no, _, credit in want_blocks if parse_credit(credit) is None)
    assert sorted((r.dump_file, r.line_no) for r in rejects.collect()) == unparsed


def test_parse_credit_strings_table(spark, small):
    want = {}
    for _, _, _, _, credit in read_blocks(brute.rows(small, "filmography_dump"), dumps.FILMOGRAPHY_PREAMBLE):
        p = parse_credit(credit)
        if p is not None:
            want[credit] = p
    got = {r.credit: tuple(r[f] for f in CREDIT_FIELDS) for r in ingest.parse_credit_strings(spark, small).collect()}
    assert got == want


def test_small_filmography_dump(spark):
    # Made-up dump lines in the filmography layout, with a two-line preamble.
    lines = [
        "CREDITS",
        "-------",
        "Doe, Jan\t\tHarbor (1999)  [Pilot]  <2>",
        '\t\t\t"Night Desk" (2001) {Opening (#1.1)}  [Clerk]',
        '\t\t\t"Night Desk" (2001) {Closing (#1.2)}  [Clerk]',
        "",
        "Roe, Lee\tUntitled",
        "",
        "Abe, Kim\tHarbor (2005/II) (V)",
    ]
    dump = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], "dump_file string, line_no bigint, line string")
    credits, rejects = dumps.ingest_filmographies(dump, skip=2, chunk_lines=2)
    got = sorted(tuple(r)[2:] for r in credits.collect())
    assert got == sorted(
        [
            ("Doe, Jan", "Harbor", 1999, None, "THEATRICAL_MOVIE", None, 2, "Pilot"),
            ("Doe, Jan", "Night Desk", 2001, None, "TV_SERIES", "Opening (#1.1)", None, "Clerk"),
            ("Abe, Kim", "Harbor", 2005, "II", "VIDEO_MOVIE", None, None, None),
        ]
    )
    assert [r.line_no for r in rejects.collect()] == [7]


def test_small_ratings_dump(spark):
    # Made-up ratings lines in the fixed-width layout, with a one-line preamble.
    lines = [
        "RATINGS",
        "      0000001222     1234   8.1 Harbor (1999)",
        "      0000001222     many   7.0 Harbor (2005/II) (V)",
        '      1...1..2.4       17   6.5 "Tides" (1990) (mini)',
        "      ....5.5...        6   6.0 Untitled",
        "",
        "      0000001222       99   5.5 Summer (1984)",
    ]
    dump = spark.createDataFrame([("r", i + 1, line) for i, line in enumerate(lines)], "dump_file string, line_no bigint, line string")
    ratings, rejects = dumps.ingest_ratings(dump, skip=1)
    got = sorted((tuple(r)[2:] for r in ratings.collect()), key=lambda x: x[1])
    assert got == sorted(
        [
            ("0000001222", 1234, 8.1, "Harbor", 1999, None, "THEATRICAL_MOVIE", None, None, None),
            ("1...1..2.4", 17, 6.5, "Tides", 1990, None, "TV_MINI_SERIES", None, None, None),
            ("....5.5...", 6, 6.0, None, None, None, None, None, None, None),
        ],
        key=lambda x: x[1],
    )
    assert [r.line_no for r in rejects.collect()] == [3]
    read_on, _ = dumps.rating_lines(dump, skip=1, stop_at_break=False)
    assert sorted(r.line_no for r in read_on.collect()) == [2, 4, 5, 7]


def test_ratings_tables(spark, small):
    kept, rejects = dumps.rating_lines(spark.read.parquet(f"{small}/ratings_dump.parquet"))
    lines = sorted((r["dump_file"], r["line_no"], r["line"]) for r in brute.rows(small, "ratings_dump"))
    want, bad = [], []
    stopped = set()
    for f, no, line in lines:
        if no <= dumps.RATINGS_PREAMBLE or f in stopped:
            continue
        if len(line) < 33:
            stopped.add(f)
            continue
        v, s = line[17:25].strip(CONTROLS), line[26:31].strip(CONTROLS)
        if re.fullmatch(r"[+-]?[0-9]+", v) and -(2**31) <= int(v) < 2**31 and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s):
            want.append((f, no, line[6:16], int(v), float(s), line[32:].strip(CONTROLS)))
        else:
            bad.append((f, no))
    assert sorted(tuple(r) for r in kept.collect()) == want
    assert sorted((r.dump_file, r.line_no) for r in rejects.collect()) == bad
    export = {r.line for r in ingest.export_ratings_text(spark, small).collect()}
    assert len(export) <= len(want) and all(line.count("\t") in (3, 9) for line in export)


def test_feed_lines(spark):
    # Made-up feed lines: a header, a good line, a short one, a bad time, a CR ending and a blank.
    good = "\t".join(["7", "T", "A", "k1, k2", "c", "English", "S", "2019-03-05", "u", "s", "2020-01-02 03:04:05", "m", "r", "b"])
    no_time = "\t".join(["8", "", "", "", "", "", "", "", "", "", "", "", "", ""])
    lines = [
        "\t".join(feed.ARTICLE_FIELDS),
        good,
        "9\tonly\tthree",
        good.replace("2020-01-02 03:04:05", "2020-02-30 03:04:05"),
        no_time + "\textra\r",
        "",
        "\r",
    ]
    df = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], "feed_file string, line_no bigint, line string")
    rows, rejects = feed.ingest_article_feed(df)
    got = {r.line_no: r for r in rows.collect()}
    assert sorted(got) == [2, 5]
    assert got[2].article_id == 7 and str(got[2].fetched_at) == "2020-01-02 03:04:05" and got[2].keywords == "k1, k2"
    assert got[5].fetched_at is None and got[5].title == "" and got[5].body == ""
    reasons = {r.line_no: r.reason for r in rejects.collect()}
    assert reasons == {1: "bad_id", 3: "short", 4: "bad_time", 6: "blank", 7: "blank"}


def test_count_lines(spark):
    # Made-up count-file lines: valid, tie, negative, extra field and malformed counts.
    lines = ["x###y\t10", "a\t9", "b\t10", "n\t-1", "e\t3\textra", "k", "k\t 5", "k\t5.0", "", "big\t99999999999999999999"]
    df = spark.createDataFrame([("c", line) for line in lines], "count_file string, line string")
    good, rejects = feed.read_count_lines(df)
    from corpusflow.operators.counting import with_global_position

    ranked = sorted(with_global_position(good, [F.desc("n"), F.asc("key")], "position").collect(), key=lambda r: r.position)
    assert [(r.key, r.n) for r in ranked] == [("b", 10), ("x###y", 10), ("a", 9), ("e", 3), ("n", -1)]
    assert {r.line: r.reason for r in rejects.collect()} == {
        "k": "no_tab",
        "k\t 5": "bad_count",
        "k\t5.0": "bad_count",
        "": "empty",
        "big\t99999999999999999999": "overflow",
    }


@pytest.mark.parametrize("chunk", [97, 1 << 17])
def test_two_dump_files_are_processed_separately(spark, small, chunk):
    # A second file is made from the first: its lines under another name, five lines
    # later, so that its blocks and chunk boundaries fall differently from the first's.
    one = table(spark, small, "filmography_dump")
    other = one.select(F.lit("second.list").alias("dump_file"), (F.col("line_no") + 5).alias("line_no"), "line")
    other = other.unionByName(
        one.where(F.col("line_no") <= 5).select(F.lit("second.list").alias("dump_file"), "line_no", F.lit("pad").alias("line"))
    )
    both = one.unionByName(other)
    got, got_rejects = dumps.ingest_filmographies(both, chunk_lines=chunk)
    want_one, rejects_one = dumps.ingest_filmographies(one, chunk_lines=chunk)
    want_other, rejects_other = dumps.ingest_filmographies(other, chunk_lines=chunk)
    assert spark_rows(got) == spark_rows(want_one.unionByName(want_other))
    assert spark_rows(got_rejects) == spark_rows(rejects_one.unionByName(rejects_other))
