"""Credentials in texts: known forms, and strings too random to be words.

The known forms are assignments to a secret-like name, cloud access keys and long hexadecimal
strings. Other long strings of mixed letters and digits are judged by the Shannon entropy of a
window that slides over them. The entropy is kept up to date from the counts of the character
that enters and the one that leaves. Each character class has its own threshold, and strings of
well-known harmless forms are let through. Everything is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.spans import joined, match_spans
from corpusflow.session import table

#: Known forms in the order in which spans at the same place are listed.
ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
KNOWN = {"assign": ASSIGNMENT, "access": r"AKIA[A-Z0-9]{16,}+", "hex": r"[0-9a-f]{24,}+"}

#: What stands before the value in an assignment. Values under six characters are no secrets.
BEFORE_VALUE = r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?"""
LEAST_VALUE = 6

#: Strings to judge by entropy: twenty or more such characters with both a letter and a digit.
STRING = "A-Za-z0-9+/_=-"
CANDIDATE = rf"(?<![{STRING}])(?=[{STRING}]*[0-9])(?=[{STRING}]*[A-Za-z])[{STRING}]{{20,}}+"

#: Least bits per character in the most random window of ``WINDOW`` characters, by class.
WINDOW = 20

#: Windows of a long string that are judged together.
PIECE = 256

CLASSES = {r"[0-9a-fA-F-]+": 3.0, r"[a-z0-9_-]+": 3.6, r"[A-Z0-9_-]+": 3.6, f"[{STRING}]+": 3.8}

#: Letters cased like words: all lower, all upper or each with a leading capital. ``SPOKEN`` ones
#: also have an early vowel and no five consonants in a row, which random letters seldom keep up.
CASED = "(?:[A-Z][a-z]{3,}+|[a-z]{4,}+|[A-Z]{4,}+(?![a-z]))++"
SPOKEN = f"(?=[A-Za-z]{{0,3}}[AEIOUYaeiouy])(?![A-Za-z]*[B-DF-HJ-NP-TV-XZb-df-hj-np-tv-xz]{{5}}){CASED}"

#: Four letters or more in which every capital starts a word, as in ``ReportOfTheBoard``.
NAMED = "(?=[A-Za-z]{4})(?:[A-Z]?[a-z]++|[A-Z]{4,}+(?![a-z]))++"

#: A part of a path: letters, a short number, a word with a number, or two words joined by one.
PART = rf"[A-Za-z]++(?![0-9])|[0-9]{{1,4}}+|{NAMED}[0-9]{{0,4}}+(?![A-Za-z0-9])|{SPOKEN}[0-9]{{1,4}}+{SPOKEN}[0-9]{{0,4}}+"

#: Harmless forms: UUIDs, dates and times, paths of such parts, placeholders.
ALLOWED = (
    r"^([0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9]{4}-?[0-9]{2}-?[0-9]{2}[T_-]?[0-9-]*Z?"
    rf"|[/_=-]*+(({PART})([/_=-]++|$))++|.*(?i:example|placeholder|x{{6}}|123456789).*)$"
)


def _term(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def _count(char: Column, window: Column) -> Column:
    return F.length(window) - F.length(F.replace(window, char, F.lit("")))


def window_entropy(string: Column, width: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits per character, of any ``width`` characters in a row.

    Long strings are read in pieces that overlap by all but one character of a window, so the
    time grows with the length, although finding a character takes longer the later it stands.
    """
    pieces = F.regexp_extract_all(string, F.lit(rf"(?s)(?=(.{{{width},{PIECE + width - 1}}})).{{1,{PIECE}}}"), F.lit(1))
    pieces = F.when(F.length(string) > PIECE, pieces).otherwise(F.array(string))
    return F.array_max(F.transform(pieces, lambda piece: _piece_entropy(piece, width)))


def _piece_entropy(string: Column, width: int) -> Column:
    """The largest entropy of a window in a short string.

    With counts ``c`` in a window of ``n`` characters the entropy is ``log2 n - sum(c log2 c) / n``.
    A step changes the sum by the terms of the leaving and the entering character only.
    """

    def step(done: Column, i: Column) -> Column:
        leaves = F.when(i > width, F.substring(string, i - width, F.lit(1)))
        old = _count(leaves, F.substring(string, i - width, F.lit(width)))
        less = F.when(i > width, _term(old) - _term(old - 1)).otherwise(0.0)
        first = F.greatest(F.lit(1), i - width + 1)
        enters = F.substring(string, i, F.lit(1))
        new = _count(enters, F.substring(string, first, i - first))
        total = done["total"] - less + _term(new + 1) - _term(new)
        entropy = F.when(i >= F.least(F.lit(width), F.length(string)), F.log2(i - first + 1) - total / (i - first + 1))
        return F.struct(total.alias("total"), F.greatest(done["most"], F.coalesce(entropy, F.lit(0.0))).alias("most"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("most"))
    return F.aggregate(F.sequence(F.lit(1), F.length(string)), start, step, lambda done: done["most"])


def is_random(string: Column) -> Column:
    """True if a window of the string reaches the threshold of its class and its form isn't a harmless one."""
    least = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES.items()):
        least = F.when(string.rlike(f"^{pattern}$"), bits).otherwise(least)
    return F.when(string.rlike(ALLOWED), False).otherwise(window_entropy(string) >= least)


def find_secrets(docs: DataFrame, *keep: str) -> DataFrame:
    """``doc_id``, the columns in ``keep``, and two lists of ``start, order, end, kind`` spans.

    ``known`` holds the known forms, and ``secrets`` these and the random strings outside
    them, both by start and then in the order of the kinds. Places are code points, ends
    exclusive. A null text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = KNOWN | {"random": CANDIDATE}
    found = docs.select("doc_id", *keep, text.alias("_text"))
    found = found.select("*", *(F.regexp_extract_all("_text", F.lit(p), F.lit(0)).alias(f"_{k}") for k, p in patterns.items()))
    spans = {k: match_spans(F.col("_text"), p, F.col(f"_{k}")) for k, p in patterns.items()}
    found = found.select("doc_id", *keep, *(s.alias(k) for k, s in spans.items()))

    def tagged(kind: str, order: int, wanted: Column) -> Column:
        return F.transform(
            wanted, lambda s: F.struct(s["start"], F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"))
        )

    long_value = F.filter("assign", lambda s: F.length(F.regexp_replace(s["match"], BEFORE_VALUE, "")) >= LEAST_VALUE)
    known = F.concat(tagged("assign", 0, long_value), tagged("access", 1, F.col("access")), tagged("hex", 2, F.col("hex")))
    found = found.withColumn("known", F.array_sort(known))

    def apart(s: Column) -> Column:
        return ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))

    random = F.filter(F.filter("random", apart), lambda s: is_random(s["match"]))
    secrets = F.array_sort(F.concat("known", tagged("random", 3, random)))
    return found.select("doc_id", *keep, "known", secrets.alias("secrets"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(table(spark, base, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(joined(F.col("known")).cast("binary"), 256)
    return found.select("doc_id", *map(count, KNOWN), digest.alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; a column ``n_chars`` follows the new text.

    Other columns may have any name and stay as they are. Null texts stay null, and repeated rows are kept.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")
    found = find_secrets(docs.select("doc_id", "text", row), "_row").select("_row", "secrets", F.col("_row.text").alias("_text"))

    def step(done: Column, s: Column) -> Column:
        before = F.substring("_text", done["at"] + 1, F.greatest(F.lit(0), s["start"] - done["at"]))
        out = F.when(s["start"] >= done["at"], F.concat(done["out"], before, F.lit(mark))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def rest(done: Column) -> Column:
        return F.concat(done["out"], F.substring("_text", done["at"] + 1, F.length("_text")))

    hit = F.size("secrets") > 0
    found = found.withColumn("_clean", F.when(hit, F.aggregate("secrets", start, step, rest)).otherwise(F.col("_text")))
    new = {"text": F.col("_clean")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(hit, F.length("_clean").cast("long")).otherwise(F.col("_row.n_chars"))
    return found.select(*((new[c] if c in new else F.col(f"_row.`{c}`")).alias(c) for c in docs.columns))
