"""Scans with an exactly defined part, against plain Python versions over small and stored tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpusflow.llm import fertility, licenses, personal_data, secret_scan, token_counts
from corpusflow.llm.words import split_words
from corpusflow.session import table

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def digest(spans):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def plain_secrets(text):
    out = []
    for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A):
        if len(m[2]) >= 6:
            out.append((m.start(), 0, m.end(), "assign"))
    out += [(m.start(), 1, m.end(), "access") for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end(), "hex") for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(k, a, b) for a, _, b, k in sorted(out)]


def test_random_keys_of_any_length_do_not_pass_as_words(spark):
    """Keys made up at random, all with a digit; the single one has its letters in long runs of mixed case."""
    rng, digits = random.Random(7), string.digits
    alphabets = {"mixed": string.ascii_letters + digits, "lower": string.ascii_lowercase + digits, "upper": string.ascii_uppercase + "234567"}
    keys = [(a, n, "".join(rng.choices(c, k=n - 1)) + "7") for a, c in alphabets.items() for n in (20, 24, 32, 40) for _ in range(1000)]
    rows = spark.createDataFrame([*keys, ("single", 24, "aBcdEfgh12KLmnopQR34stuv")], "alphabet string, n int, key string")
    found = rows.groupBy("alphabet", "n").agg(
        F.avg(F.col("key").rlike(secret_scan.ALLOWED).cast("int")).alias("passed"),
        F.avg(secret_scan.is_random(F.col("key")).cast("int")).alias("found"),
    ).collect()
    assert max(r["passed"] for r in found) < 0.05
    assert all(r["found"] == 1 for r in found if r["alphabet"] == "single")


def test_names_and_paths_with_numbers_are_no_secrets(spark):
    names = ["usr/lib/python3/dist-packages/OpenSSL", "chapter12section4", "YearlyReportOfTheBoard2024", "internationalisation2024report"]
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    assert rows.where(secret_scan.is_random(F.col("name"))).count() == 0


def luhn(digits):
    d = [int(c) for c in reversed(digits)]
    return sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(d)) % 10 == 0


def plain_personal_data(text):
    email = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)] if "@" in text else []
    ip = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    card, phone = [], []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = re.sub("[^0-9]", "", m[0])
        if 16 <= len(d) <= 19 and luhn(d):
            card.append(m.span())
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            phone.append(m.span())
    return [(k, *s) for k, spans in (("email", email), ("ip", ip), ("card", card), ("phone", phone)) for s in spans]


def test_truth_follows_the_labelers_that_agree():
    counts = [((1, 1, 1), 80), ((1, 1, -1), 20), ((-1, -1, 1), 30), ((-1, -1, -1), 60)]
    truth = dict(zip([c[0] for c in counts], personal_data.estimate_truth(counts), strict=True))
    assert truth[1, 1, 1] > 0.9 and truth[1, 1, -1] > 0.8 and truth[-1, -1, 1] < 0.2


@pytest.mark.parametrize("chunk,overlap", [(40, 4), (64, 16), (200, 8)])
def test_spliced_chunks_give_the_whole_texts_count(small, spark, chunk, overlap):
    import numpy as np

    whole = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))

    def starts(text):
        return np.array([o[0] for o in whole.encode(text, add_special_tokens=False).offsets], np.int64)

    stored = [r[0][:3000] for r in table(spark, small, "documents").select("text").limit(40).collect()]
    odd = ["x" * 500, "a  b\n\n c " * 50, "日本語のテキスト" * 60, "é" * 100 + " <|endoftext|> " * 30, " " * 300, "1 2  3 " * 90]
    for text in stored + odd:
        assert token_counts.spliced_count(text, starts, chunk, overlap) == len(whole.encode(text, add_special_tokens=False).ids)


def test_token_entropy_reads_the_text_to_its_end():
    pieces = fertility.word_pieces(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    varied = [w for w in (f"{a}{b}".encode() for a in "abcdefghijkl" for b in "mnopqrstu") if len(pieces.ids([w])) == 1]
    one = varied[0]
    start = (varied * 64)[:64]
    entropy = [fertility.token_measures(start + [one] * n, 100, pieces)[3] for n in (0, 63)]
    assert entropy[1] < 0.7 * entropy[0]


@pytest.mark.parametrize(
    ("notice", "label"),
    [
        ("licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
        ("licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "cc-by-nc"),
        ("licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License", "cc-by-sa"),
        ("licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License", "cc-by-nd"),
        ("are made available under the terms of the Eclipse Public License v1.0", "epl-1"),
        ("are made available under the terms of the Eclipse Public License 2.0", "epl-2"),
        ("The contents of this file are subject to the Mozilla Public License Version 1.1", "mpl-1.1"),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mpl-2"),
    ],
)
def test_versions_and_terms_of_licences_are_told_apart(notice, label):
    prefix = "This program and the accompanying materials " if "Eclipse" in notice else "This work is "
    assert set(licenses.NoticeIndex({}).matches(split_words(prefix + notice))) == {label}


def test_pieces_of_a_long_string_hold_its_most_random_window(spark):
    rng = random.Random(6)
    strings = ["".join(rng.choices("abcdefgh0123"[: rng.randint(2, 12)], k=n)) for n in (20, 255, 256, 257, 275, 276, 530, 1000)]

    def entropy(window):
        return -sum(c / len(window) * math.log2(c / len(window)) for c in Counter(window).values())

    df = spark.createDataFrame([(s,) for s in strings], "s string")
    for s, got in df.select("s", secret_scan.window_entropy(F.col("s"))).collect():
        assert got == pytest.approx(max(entropy(s[i : i + 20]) for i in range(len(s) - 19)))


def test_redaction_keeps_columns_of_any_name(spark):
    text = "password=made_up_for_the_test_1 end"
    names = ["assign", "access", "hex", "random", "known", "secrets", "_text", "_clean", "a.b"]
    docs = spark.createDataFrame([(1, text, *names), (2, None, *names)], ["doc_id", "text", *names])
    rows = sorted(secret_scan.redact_secrets(docs).collect())
    assert [tuple(r)[2:] for r in rows] == [tuple(names)] * 2
    assert [r["text"] for r in rows] == ["[secret] end", None]
