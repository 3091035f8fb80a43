"""Column expressions for words, punctuation cleaning, stop-word removal and tokens.

Everything here is a built-in Spark expression, so it runs inside whole-stage code
generation or, for the array lambdas, inside the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters (general category L).
LETTER_RUN = r"\p{L}+"

# The 40 punctuation marks that text cleaning turns into spaces, as one string.
PUNCTUATION_MARKS = ".¿?\"',-–—!¡:;()[]{}/\\#%+~*^`¨´$&=_<>”’…“"

# Tab, carriage return and line feed also become spaces before tokens are cut.
LINE_CONTROLS = "\t\r\n"

# A word run for stop-word matching: a letter or digit, then letters, digits and
# non-spacing marks.
WORD_RUN = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{Mn}]*"

# Characters U+0000 to U+0020, the set removed by trimming.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def letter_runs(text: Column) -> Column:
    """The letter runs of a text, as written (null text gives null)."""
    return F.regexp_extract_all(text, F.lit(LETTER_RUN), 0)


def lower_words(text: Column) -> Column:
    """Lower-cased letter runs; each run is lower-cased on its own (final sigma included)."""
    return F.transform(letter_runs(text), lambda w: F.lower(w))


def word_count(text: Column) -> Column:
    """Number of letter runs in a text; 0 for null."""
    return F.coalesce(F.size(letter_runs(text)), F.lit(0))


def trim_controls(col: Column) -> Column:
    """Remove leading and trailing characters U+0000 to U+0020."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def none_if_empty(col: Column) -> Column:
    """The text, or null for the empty text."""
    return F.when(col != "", col)


def language_label(col: Column) -> Column:
    """The language label as compared: trimmed of control characters and lower-cased."""
    return F.lower(trim_controls(col))


def in_language(col: Column, language: str = "english") -> Column:
    """True for rows whose trimmed label equals ``language`` ignoring case; null labels are false."""
    return F.coalesce(language_label(col) == F.lit(language.lower()), F.lit(False))


def normalize_text(text: Column) -> Column:
    """Tabs and line breaks to spaces, lower-case, then the 40 marks to spaces."""
    marks = LINE_CONTROLS + PUNCTUATION_MARKS
    return F.translate(F.lower(text), marks, " " * len(marks))


def _trie_pattern(words: list[str]) -> str:
    """An alternation of ``words`` shaped as a trie, so a failed match costs one branch per letter."""
    trie: dict = {}
    for w in words:
        node = trie
        for ch in w:
            node = node.setdefault(ch, {})
        node[""] = {}

    def emit(node: dict) -> str:
        ends = "" in node
        branches = [re.escape(ch) + emit(child) for ch, child in sorted(node.items()) if ch != ""]
        if not branches:
            return ""
        body = branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"
        return f"(?:{body})?" if ends else body

    return emit(trie)


def stopword_pattern(stopwords: list[str]) -> str:
    """A pattern that cuts a text into runs and captures every run except stop-word runs.

    At each position it takes, in order: a run of non-word characters (group 1, kept),
    a stop word that is a whole word run (dropped), or any other word run (group 2,
    kept). Matches are contiguous, so every character is seen exactly once.
    """
    stops = _trie_pattern(sorted(set(stopwords)))
    return rf"([^\p{{L}}\p{{Nd}}]+)|(?:{stops})(?![\p{{L}}\p{{Nd}}\p{{Mn}}])|({WORD_RUN})"


def remove_stopwords(text: Column, stopwords: list[str]) -> Column:
    """Delete each word run equal to a stop word; every other character stays.

    One code-generated ``regexp_replace`` pass keeps the two capture groups of
    :func:`stopword_pattern` and drops the stop-word runs.
    """
    if not stopwords:
        return text
    return F.regexp_replace(text, stopword_pattern(stopwords), "$1$2")


def space_tokens(text: Column) -> Column:
    """Maximal runs of characters other than U+0020; null or empty text gives an empty array."""
    return F.coalesce(F.regexp_extract_all(text, F.lit("[^ ]+"), 0), F.array().cast("array<string>"))


def clean_tokens(body: Column, stopwords: list[str]) -> Column:
    """Tokens of a body after punctuation cleaning and stop-word removal."""
    return space_tokens(remove_stopwords(normalize_text(F.coalesce(body, F.lit(""))), stopwords))


def adjacent_pairs(tokens: Column) -> Column:
    """Each token next to the following one, as an array of ``struct(a, b)``."""
    k = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.arrays_zip(F.slice(tokens, 1, k).alias("a"), F.slice(tokens, 2, k).alias("b"))


def unordered(a: Column, b: Column, hi: str, lo: str) -> list[Column]:
    """A pair as (greater, lesser) by code point."""
    return [F.greatest(a, b).alias(hi), F.least(a, b).alias(lo)]
