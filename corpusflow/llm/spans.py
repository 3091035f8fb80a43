"""Places of regular-expression matches in a text, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,match:string>"

#: Matches placed at a time. Only lists of this length are copied as they grow, not that of the whole text.
BLOCK = 256


def match_spans(text: Column, pattern: str, matches: Column) -> Column:
    """``start, end, match`` of each match, in code points, ``end`` exclusive.

    ``matches`` holds the matched strings (``regexp_extract_all`` of the same pattern). The
    places follow from their lengths and from those of the strings between them.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("match"))
    none = F.array().cast(f"array<{SPAN}>")

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + pair["gap"]
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    def place(all_pairs: Column) -> Column:
        def block(done: Column, first: Column) -> Column:
            inner = F.struct(done["at"].alias("at"), none.alias("found"))
            return F.aggregate(
                F.slice(all_pairs, first, F.lit(BLOCK)), inner, step,
                lambda b: F.struct(b["at"].alias("at"), F.concat(done["blocks"], F.array(b["found"])).alias("blocks")),
            )

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("blocks"))
        firsts = F.sequence(F.lit(1), F.size(all_pairs), F.lit(BLOCK))
        return F.aggregate(firsts, start, block, lambda done: F.flatten(done["blocks"]))

    found = F.element_at(F.transform(F.array(pairs), place), 1)  # a lambda's argument is worked out once
    return F.when(F.size(matches) > 0, found).otherwise(none)


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
