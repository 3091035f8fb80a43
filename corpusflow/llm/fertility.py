"""Text quality judged by how a public tokenizer takes a text apart.

A vocabulary learned from ordinary text cuts ordinary text into few, varied tokens. Shouting,
symbol noise, tables of fragments and repeated words give unusual numbers of characters per
token, many single-byte tokens, or little variety. What is usual differs between languages, so
each language gets its own bands, taken from the quartiles over all its documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.words import window_hashes
from corpusflow.operators.partitioning import broadcast_if_small
from corpusflow.session import materialize, table

SYMBOLS = b"#*$%&|<>"
WINDOW = 5

#: How far a measure may lie from its language's median: so many times the usual deviation of
#: a text of that length, or this share of the median if that is more.
REACH = 6.0
LEAST_SHARE = {"chars_per_token": 0.04, "byte_share": 0.0, "token_entropy": 0.03}

#: Tokens over which entropy is taken, so that texts of any length compare.
ENTROPY_TOKENS = 64

MEASURES = ["chars_per_token", "byte_share", "token_entropy"]


class WordPieces:
    """Memo from a word to its token ids as 16-bit integers, by a sentencepiece model."""

    def __init__(self, path: str, limit: int = 600_000) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])
        self.limit = limit
        self.known: dict[bytes, bytes] = {}

    def ids(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > self.limit:
            self.known.clear()
        new = [w for w in set(words) if w not in self.known]
        if new:
            found = self.model.encode([w.decode("utf-8", "replace") for w in new], num_threads=1)
            self.known.update((w, np.array(ids, np.uint16).tobytes()) for w, ids in zip(new, found, strict=True))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint16)


@lru_cache(maxsize=2)
def word_pieces(path: str) -> WordPieces:
    """The memo of this Python worker, shared by the tasks that it runs one after another."""
    return WordPieces(path)


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a five-word window found twice or more in the text."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.uint64)
    _, which, counts = np.unique(window_hashes(codes, WINDOW), return_inverse=True, return_counts=True)
    repeated = np.append(0, np.cumsum(counts[which] > 1))
    ends = np.arange(1, len(words) + 1)
    last, first = np.minimum(ends, len(which)), np.clip(ends - WINDOW, 0, len(which))
    return int((repeated[last] > repeated[first]).sum())


def token_measures(words: list[bytes], word_chars: int, pieces: WordPieces) -> tuple[int, float, float, float]:
    """Tokens, characters per token, share of single-byte tokens, and token entropy.

    The entropy is the mean over stretches of ``ENTROPY_TOKENS`` tokens, as a share of that of
    all-different tokens. The last stretch ends at the last token and may overlap the one before.
    A shorter text is one stretch.
    """
    ids = pieces.ids(words)
    n = len(ids)
    if n < 2:
        return n, word_chars / n if n else 0.0, float(pieces.is_byte[ids].mean()) if n else 0.0, 1.0
    width = min(n, ENTROPY_TOKENS)
    if n % width:
        ids_read = np.concatenate([ids[: n // width * width], ids[-width:]])
    else:
        ids_read = ids
    used = len(ids_read)
    _, counts = np.unique(np.arange(used) // width * 65536 + ids_read, return_counts=True)
    entropy = np.log2(width) - float((counts * np.log2(counts)).sum()) / used
    return n, word_chars / n, float(pieces.is_byte[ids].mean()), entropy / float(np.log2(width))


def measure(docs: DataFrame, model: str) -> DataFrame:
    """Word, line and token measures of each row of ``docs`` (``doc_id, lang, text``)."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = word_pieces(model)
        for batch in batches:
            out = []
            for doc_id, lang, text in zip(batch["doc_id"], batch["lang"], batch["text"], strict=True):
                raw = (text or "").encode()
                words = raw.split()  # at the six ASCII white-space characters
                chars = sum(len(w.decode()) for w in words) if not raw.isascii() else sum(map(len, words))
                lines = [line for line in raw.split(b"\n") if line.strip()]
                symbols = len(raw) - len(raw.translate(None, SYMBOLS))
                out.append(
                    (doc_id, lang, len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words))
                    + token_measures(words, chars, pieces)
                )
            yield pd.DataFrame(out, columns=COLUMNS)

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COLUMNS[2:8])
    return docs.select("doc_id", "lang", "text").mapInPandas(
        rows, f"doc_id {kind}, lang string, {counts}, {', '.join(f'{m} double' for m in MEASURES)}"
    )


COLUMNS = ["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens", *MEASURES]


def usual_bands(measured: DataFrame) -> DataFrame:
    """``lang`` and, per measure, the median and the usual deviation, over all texts of ten words or more.

    Chance moves a short text further from the median than a long one, so deviations are
    scaled by the square root of the number of tokens.
    """
    usable = measured.where(F.col("n_words") >= 10)
    medians = materialize(usable.groupBy("lang").agg(*(F.percentile_approx(m, 0.5, 10_000).alias(f"{m}_mid") for m in MEASURES)))
    far = usable.join(medians, "lang")
    scaled = [F.abs(F.col(m) - F.col(f"{m}_mid")) * F.sqrt("n_tokens") for m in MEASURES]
    spread = [F.percentile_approx(s, 0.5, 10_000).alias(f"{m}_off") for m, s in zip(MEASURES, scaled, strict=True)]
    return medians.join(far.groupBy("lang").agg(*spread), "lang")


def judge(docs: DataFrame, model: str) -> DataFrame:
    """Measures of each row of ``docs`` with ``base_failed`` and ``kept``.

    A text fails the base rule with fewer than ten words or with over a fifth of its words in
    repeated five-word windows. Other texts are kept if every token measure lies within the
    usual band of their language; texts without a language share one band. A null text is an
    empty one. ``model`` is the path of a sentencepiece model that every executor can read.
    """
    docs = docs.withColumn("lang", F.coalesce("lang", F.lit("")))
    measured = materialize(measure(docs, model))
    bands, _ = broadcast_if_small(usual_bands(measured))
    judged = measured.join(bands, "lang", "left")
    usual = F.lit(True)
    for m in MEASURES:
        room = F.greatest(REACH * F.col(f"{m}_off") / F.sqrt("n_tokens"), LEAST_SHARE[m] * F.col(f"{m}_mid"), F.lit(0.01))
        usual = usual & F.coalesce(F.abs(F.col(m) - F.col(f"{m}_mid")) <= room, F.lit(True))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(*(c for c in COLUMNS if c != "lang"), failed.alias("base_failed"), (~failed & usual).alias("kept"))


def document_quality(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Quality measures and verdict for every document; ``tokenizers`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return judge(table(spark, base, "documents"), path)
