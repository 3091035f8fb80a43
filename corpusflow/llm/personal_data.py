"""Personal data in texts, judged by labelers that vote and a classifier trained on their votes.

Candidates are strings that look like an e-mail address, an IP address, a payment card or a
telephone number, in strict and in looser forms. Labelers vote on each: the form itself, a
gazetteer of known endings and prefixes, and the words just before the string. No labels are
needed. Expectation-maximisation estimates how reliable each labeler is from how often the
labelers agree over all candidates, and its probabilities train a logistic classifier on the
votes and the string's shape.

Candidates only differ in a few votes and shape features, so Spark counts each combination and
the fitting runs on that small table of counts. Texts are only touched by built-in expressions.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.spans import joined, match_spans
from corpusflow.session import materialize, table

NAME = "A-Za-z0-9._%+-"

#: Strict forms, in the order in which their spans are listed. A match starts where its run of
#: characters does, or where the match before it ended.
STRICT = {
    "email": rf"(?:(?<![{NAME}])|\G)[{NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Looser forms: an address with its signs spelled out, and a national telephone number.
LOOSE = {
    "email": rf"(?<![{NAME}])[{NAME}]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+.-])(?<![0-9]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
}

#: Gazetteers: what real strings of a kind end or begin with.
KNOWN_VALUES = {
    "email": r"(?i)\.(com|org|net|edu|gov|io|info|biz|eu|uk|de|fr|es|it|nl|ch|at|be|pl|se|no|us|ca|au|jp|cn|in|br|ru)$",
    "ip": r"^([1-9]|[1-9][0-9]|1[0-9]{2}|2[01][0-9]|22[0-3])\.",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|3[068]|6)",
    "phone": r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})|^\(?[2-9]",
}

#: Words before a string that speak for or against its kind.
CUE_CHARS = 40
CUES_FOR = {
    "email": r"(?i)(mail|contact|write|reach|address)",
    "ip": r"(?i)(\bip\b|address|host|server|login|client)",
    "card": r"(?i)(card|visa|master|amex|pay|credit|debit)",
    "phone": r"(?i)(phone|tel|call|mobile|fax|contact|whatsapp|sms)",
}
CUE_AGAINST = r"(?i)(version|release|order|invoice|isbn|issn|section|figure|part no|serial|build)[^a-z]*$"

VOTES = ("form", "gazetteer", "context")
SHAPES = ("grouped", "long")
BYTE = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(string: Column) -> Column:
    return F.regexp_replace(string, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """True if the digits, every second one from the right doubled and cut to its digit sum, add up to a multiple of ten."""

    def value(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    values = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def is_valid(kind: str, string: Column) -> Column:
    """Whether a string of a strict form also keeps to its kind's numeric limits."""
    if kind == "ip":
        return string.rlike(rf"^{BYTE}(\.{BYTE}){{3}}$")
    digits = _digits(string)
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def find_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, candidates``: strict and loose matches with their votes (1, 0, -1) and shape features.

    A candidate has ``order`` (the kind's place), ``start``, ``end``, ``kind``, ``form`` (1:
    strict), the other votes and the shapes. Loose matches that touch a strict one are left out.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    forms = [(k, "strict", p) for k, p in STRICT.items()] + [(k, "loose", p) for k, p in LOOSE.items()]
    # One distinctive character decides quickly whether a text is worth matching.
    sign = {"email": F.col("text").contains("@"), "phone": F.col("text").contains("+")}
    none = F.array().cast("array<string>")

    def extracted(kind: str, form: str, pattern: str) -> Column:
        found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        return (F.when(sign[kind], found).otherwise(none) if form == "strict" and kind in sign else found).alias(f"{kind}_{form}")

    text = text.select("*", *(extracted(*f) for f in forms))

    def rated(kind: str, form: str, pattern: str) -> Column:
        spans = match_spans(F.col("text"), pattern, F.col(f"{kind}_{form}"))
        if form == "strict":
            spans = F.filter(spans, lambda s: is_valid(kind, s["match"]))

        def rate(s: Column) -> Column:
            first = F.greatest(F.lit(0), s["start"] - CUE_CHARS)
            before = F.substring("text", first + 1, s["start"] - first)
            context = F.when(before.rlike(CUE_AGAINST), -1).when(before.rlike(CUES_FOR[kind]), 1).otherwise(0)
            return F.struct(
                F.lit(list(STRICT).index(kind)).alias("order"),
                s["start"].alias("start"),
                s["end"].alias("end"),
                F.lit(kind).alias("kind"),
                F.lit(1 if form == "strict" else -1).alias("form"),
                F.when(s["match"].rlike(KNOWN_VALUES[kind]), 1).otherwise(-1).alias("gazetteer"),
                context.alias("context"),
                s["match"].rlike(r"[\x20().-]").cast("int").alias("grouped"),
                (s["end"] - s["start"] > 16).cast("int").alias("long"),
            )

        return F.transform(spans, rate).alias(f"{kind}_{form}")

    text = text.select("doc_id", *(rated(*f) for f in forms))
    strict = text.select(
        "doc_id", F.concat(*(f"{k}_strict" for k in STRICT)).alias("strict"), F.concat(*(f"{k}_loose" for k in LOOSE)).alias("loose")
    )

    def apart(s: Column) -> Column:
        return ~F.exists("strict", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))

    return strict.select("doc_id", F.array_sort(F.concat("strict", F.filter("loose", apart))).alias("candidates"))


def estimate_truth(counts: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """Probability that candidates with given votes are real, by expectation-maximisation.

    Labelers are taken as independent given the truth. ``counts`` pairs the votes of a
    combination with its number of candidates; the start is the share of positive votes.
    """
    truth = [(1 + sum(v > 0 for v in votes)) / (2 + sum(v != 0 for v in votes)) for votes, _ in counts]
    for _ in range(rounds):
        share = {True: 1.0, False: 1.0}
        seen = {(real, i, v): 1.0 for real in share for i in range(len(VOTES)) for v in (-1, 0, 1)}
        for (votes, n), p in zip(counts, truth, strict=True):
            for real, weight in ((True, p * n), (False, (1 - p) * n)):
                share[real] += weight
                for i, v in enumerate(votes):
                    seen[real, i, v] += weight
        odds = [
            log(share[True] / share[False])
            + sum(log(seen[True, i, v] / (share[True] + 2)) - log(seen[False, i, v] / (share[False] + 2)) for i, v in enumerate(votes))
            for votes, _ in counts
        ]
        truth = [1 / (1 + exp(-max(-30.0, min(30.0, o)))) for o in odds]
    return truth


def fit_classifier(rows: list[tuple[tuple[int, ...], int]], steps: int = 500) -> tuple[float, list[float]]:
    """Bias and weights of a logistic model of the votes and shapes in ``rows``, trained on the estimated truth."""
    truth = estimate_truth([(x[: len(VOTES)], n) for x, n in rows])
    total = sum(n for _, n in rows) or 1
    bias, weights = 0.0, [0.0] * (len(VOTES) + len(SHAPES))
    for _ in range(steps):
        slope_bias, slope = 0.0, [1e-3 * w for w in weights]
        for (x, n), p in zip(rows, truth, strict=True):
            z = bias + sum(w * v for w, v in zip(weights, x, strict=True))
            error = (1 / (1 + exp(-max(-30.0, min(30.0, z)))) - p) * n / total
            slope_bias += error
            slope = [s + error * v for s, v in zip(slope, x, strict=True)]
        bias -= slope_bias
        weights = [w - s for w, s in zip(weights, slope, strict=True)]
    return bias, weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, strict, spans`` for each row of ``docs`` (``doc_id, text``).

    ``strict`` lists the candidates of a strict form, and ``spans`` these and the loose ones
    that the trained classifier takes for real, by kind and start. Places are code points,
    ends exclusive. A null text has none.
    """
    found = materialize(find_candidates(docs))
    features = [*VOTES, *SHAPES]
    each = found.select(F.explode("candidates").alias("c")).groupBy("c.kind", *(f"c.{f}" for f in features)).count()
    by_kind: dict[str, list] = {k: [] for k in STRICT}
    for row in each.collect():
        by_kind[row["kind"]].append((tuple(row[f] for f in features), row["count"]))
    models = {kind: fit_classifier(sorted(rows)) for kind, rows in by_kind.items() if rows}

    def is_real(c: Column) -> Column:
        real = F.lit(False)
        for kind, (bias, weights) in models.items():
            z = F.lit(bias) + sum((c[f] * w for f, w in zip(features, weights, strict=True)), F.lit(0.0))
            real = F.when(c["kind"] == kind, z >= 0).otherwise(real)
        return real

    return found.select(
        "doc_id",
        F.filter("candidates", lambda c: c["form"] == 1).alias("strict"),
        F.filter("candidates", lambda c: (c["form"] == 1) | is_real(c)).alias("spans"),
    )


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(table(spark, base, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(joined(F.col("strict")).cast("binary"), 256)
    return found.select("doc_id", *map(count, STRICT), digest.alias("base_sha256"), joined(F.col("spans")).alias("spans"))
