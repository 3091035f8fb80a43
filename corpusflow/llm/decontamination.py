"""Benchmark items that leaked into documents, also with other numbers, names or units.

Numbers, names and units become typed placeholders, and texts are compared by windows of five
such words. A document holds an item if it has most of the item's windows and if each number,
name or unit of the item was replaced in the same way throughout. Only capitals tell names, so
texts are also compared with names as plain words in lower case, which finds copies in other case.

Documents hold far more windows than benchmarks do. A bitmap of fixed size marks the hashes
of all benchmark windows, so only document windows that may match leave the scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.bitmap import bitmap, marked
from corpusflow.llm.words import window_hashes
from corpusflow.operators.partitioning import broadcast_if_small
from corpusflow.session import materialize, table

WINDOW = 5

#: Share of an item's windows that a document must hold, and share of its replaced values
#: that must be replaced alike.
MIN_COVERAGE = 0.8
MIN_CONSISTENCY = 0.8

NUMBER_WORDS = set(
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion".split()
)
UNITS = set(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound "
    "pounds ton tons ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days "
    "week weeks month months year years cent cents dollar dollars euro euros percent degree degrees km/h mph".split()
)

#: Codes of the placeholders; every other word's code is at least 16.
NUMBER, NAME, UNIT = 1, 2, 3
CAPITAL, ENDS_SENTENCE = np.uint64(1 << 62), np.uint64(1 << 63)
CODE = np.uint64((1 << 62) - 1)

EDGES = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])) + "“”‘’«»…–—¿¡"


class WordCodes(dict):
    """Memo from a word as printed to its code, with flags for a capital and a sentence's end."""

    LIMIT = 500_000

    def __missing__(self, printed: str) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        word = printed.strip(EDGES)
        low = word.lower()
        if not word:
            code = 0
        elif low in NUMBER_WORDS or low.replace(",", "").replace(".", "").isdecimal():
            code = NUMBER
        elif low in UNITS:
            code = UNIT
        else:
            code = crc32(low.encode("utf-8", "replace")) + 16
        flags = (1 << 62) * word[:1].isupper() + (1 << 63) * (printed.rstrip("\"')”’»")[-1:] in tuple(".!?:"))
        self[printed] = code | flags
        return code | flags


@lru_cache(maxsize=1)
def word_codes() -> WordCodes:
    """The memo of this Python worker, shared by the tasks that it runs one after another."""
    return WordCodes()


def typed_words(text: str | None, codes: WordCodes) -> tuple[list[np.ndarray], list[str]]:
    """The codes of the words under each reading, and the words as printed.

    The first reading takes names as plain words. In the second a capital within a sentence makes a
    name, and in the third one that opens a sentence does too, as either may be meant there.
    """
    printed = (text or "").split()
    raw = np.fromiter(map(codes.__getitem__, printed), np.uint64, len(printed))
    folded = raw & CODE
    after_end = np.append(True, (raw[:-1] & ENDS_SENTENCE) > 0)[: len(raw)]
    capital = ((raw & CAPITAL) > 0) & (folded >= 16)
    named = np.where(capital & ~after_end, np.uint64(NAME), folded)
    opened = np.where(capital, np.uint64(NAME), folded)
    real = np.flatnonzero(folded)
    return [folded[real], named[real], opened[real]], [printed[i] for i in real] if len(real) < len(printed) else printed


def template_windows(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each five-word window, and whether at least two of its words aren't placeholders."""
    hashes = window_hashes(code, WINDOW)
    plain = np.cumsum(np.append(0, code >= 16))
    return hashes, plain[WINDOW:] - plain[: len(hashes)] >= 2 if len(hashes) else np.empty(0, bool)


def _slots(code: np.ndarray, printed: list[str], at: int) -> list[str]:
    return [printed[i].strip(EDGES).lower() for i in range(at, at + WINDOW) if code[i] < 16]


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, folded, covers, item_at, window, item_slots, opens``: the windows of each item.

    ``folded`` ones have names as plain words. Of the others, a window that touches the opening of a
    sentence stands under both readings, and ``covers`` is the same for both. ``opens`` tells which slots
    are such openings.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = word_codes()
        for batch in batches:
            rows = []
            for item_id, text in zip(batch["item_id"], batch["text"], strict=True):
                readings, printed = typed_words(text, codes)
                windows = [template_windows(code) for code in readings]
                named = readings[1]
                for code, (hashes, usable), (covers, needed) in zip(readings, windows, [windows[0], windows[1], windows[1]], strict=True):
                    for at in np.flatnonzero(usable & needed).tolist():
                        opens = [bool(named[i] >= 16) for i in range(at, at + WINDOW) if code[i] < 16]
                        ids = covers.view(np.int64)[at], at, hashes.view(np.int64)[at]
                        rows.append((item_id, code is readings[0], *ids, _slots(code, printed, at), opens))
            yield pd.DataFrame(rows, columns=["item_id", "folded", "covers", "item_at", "window", "item_slots", "opens"])

    windows = benchmark.where(F.col("item_id").isNotNull()).select("item_id", "text").mapInPandas(
        cut, "item_id long, folded boolean, covers long, item_at long, window long, item_slots array<string>, opens array<boolean>")
    return windows.dropDuplicates(["item_id", "folded", "covers", "window"])


def _document_windows(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """``doc_id, at, window, slots``: the windows of ``docs`` marked in ``known``, once if readings agree."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = word_codes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                readings, printed = typed_words(text, codes)
                earlier: list[np.ndarray] = []
                for code in readings:
                    hashes, usable = template_windows(code)
                    for other in earlier:
                        usable &= hashes != other
                    earlier.append(hashes)
                    starts = np.flatnonzero(usable)
                    starts = starts[marked(known, hashes[starts])]
                    for at, window in zip(starts.tolist(), hashes[starts].view(np.int64).tolist(), strict=True):
                        rows.append((doc_id, at, window, _slots(code, printed, at)))
            yield pd.DataFrame(rows, columns=["doc_id", "at", "window", "slots"])

    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    return docs.mapInPandas(cut, "doc_id long, at long, window long, slots array<string>")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, coverage, consistency``: the benchmark items that each document holds.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``. ``coverage`` is the
    share of the item's distinct windows found in the document, and ``consistency`` the share
    of the item's numbers, names and units that stand for one value each (1 if it has none).
    An item is held if its windows with names as placeholders or those with names as plain words
    suffice; the figures are those of the better kind.
    Null texts and items under five words match nothing; rows without an id are left out.
    """
    items, _ = broadcast_if_small(_item_windows(benchmark), max_rows=50_000)
    sizes = items.groupBy("item_id", "folded").agg(F.countDistinct("covers").alias("n_windows"))
    found = materialize(_document_windows(docs, bitmap(items.select("window"))).join(items, "window"))
    held = ["doc_id", "item_id", "folded"]
    covered = found.groupBy(*held).agg(F.countDistinct("covers").alias("n"))
    covered = covered.join(sizes, ["item_id", "folded"]).withColumn("coverage", F.col("n") / F.col("n_windows"))
    covered = covered.where(F.col("coverage") >= MIN_COVERAGE)
    slots = found.where(F.size("slots") > 0).select(
        *held, (F.col("at") - F.col("item_at")).alias("shift"), F.explode(F.arrays_zip("item_slots", "slots", "opens")).alias("s")
    )
    slots = slots.where(~F.col("s.opens") | (F.col("s.item_slots") != F.col("s.slots")))  # an opening left as it was is a plain word
    values = slots.groupBy(*held, "shift", "s.item_slots").agg(F.min("s.slots").alias("low"), F.max("s.slots").alias("high"))
    alike = values.groupBy(*held).agg(F.avg((F.col("low") == F.col("high")).cast("double")).alias("consistency"))
    leaks = covered.join(alike, held, "left").withColumn("consistency", F.coalesce("consistency", F.lit(1.0)))
    leaks = leaks.where(F.col("consistency") >= MIN_CONSISTENCY)
    best = leaks.groupBy("doc_id", "item_id").agg(F.max(F.struct("coverage", "consistency")).alias("best"))
    return best.select("doc_id", "item_id", "best.coverage", "best.consistency")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(table(spark, base, "documents"), table(spark, base, "benchmark"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns kept."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
