"""Plain-Python versions of the jobs' rules, used as brute-force references in tests."""

from __future__ import annotations

import json
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import regex

MARKS = ".¿?\"',-–—!¡:;()[]{}/\\#%+~*^`¨´$&=_<>”’…“"
CONTROLS = "".join(chr(c) for c in range(0x21))
RUN = regex.compile(r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{Mn}]*|[^\p{L}\p{Nd}]+")
WORD_RUN = regex.compile(r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{Mn}]*")
LETTERS = regex.compile(r"\p{L}+")


def rows(base: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def words(text: str | None) -> list[str]:
    return [w.lower() for w in LETTERS.findall(text or "")]


def label(language: str | None) -> str | None:
    return None if language is None else language.strip(CONTROLS).lower()


def is_english(language: str | None) -> bool:
    return label(language) == "english"


def normalize(text: str) -> str:
    text = text.translate({ord(c): " " for c in "\t\r\n"}).lower()
    return text.translate({ord(c): " " for c in MARKS})


def tokens(text: str | None, stops: set[str]) -> list[str]:
    cleaned = normalize(text or "")
    kept = [r for r in RUN.findall(cleaned) if not (WORD_RUN.fullmatch(r) and r in stops)]
    return re.findall(r"[^ ]+", "".join(kept))


def bigrams(toks: list[str]) -> list[tuple[str, str]]:
    return [(max(a, b), min(a, b)) for a, b in zip(toks, toks[1:])]


def stopwords(base: str, name: str = "default") -> set[str]:
    for r in rows(base, "stopword_lists"):
        if r["list_name"] == name:
            return set(json.loads(r["body"]))
    return set()


def tag_list(keywords: str | None, categories: str | None) -> list[str]:
    parts = re.split(" *, *", f"{'null' if keywords is None else keywords},{'null' if categories is None else categories}")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def clean_set(tags: list[str]) -> list[str]:
    return sorted({t for t in tags if t not in ("", "null")})


def year_month(published: str | None) -> str | None:
    if published is None or "-" not in published:
        return None
    head, rest = published.split("-", 1)
    if rest == "":
        return None
    return head + "-" + rest.split("-", 1)[0]


def word_counts(base: str) -> Counter:
    c: Counter = Counter()
    for r in rows(base, "articles"):
        c.update(words(r["body"]))
    return c
