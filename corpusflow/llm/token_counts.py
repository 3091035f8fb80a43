"""Exact token counts of texts of any length.

A huge text is encoded in overlapping chunks. Two neighbouring chunks are spliced at a place
where both have a token boundary that no tokenizer word can reach over: a single space
between two characters that aren't white space. What stands left of it can't change with
what follows, and the other way round. If an overlap holds no such place, it is widened, in
the end to a longer chunk, so the count is that of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.token_memo import token_memo
from corpusflow.session import table

#: Characters of a chunk and of the overlap that is tried first.
CHUNK = 32_768
OVERLAP = 256


def stable_boundary(text: str, left: np.ndarray, right: np.ndarray, begin: int) -> int | None:
    """The first space after ``begin`` where tokens start in both chunks and nothing reaches over.

    ``left`` and ``right`` are the places where the two chunks' tokens start. Offsets may
    leave out the space before a word, so a token at the space or right after it counts.
    """
    for start in np.intersect1d(left[left > begin + 1], right).tolist():
        space = start if text[start] == " " else start - 1
        around = text[space - 1 : space + 2]
        if space > begin and len(around) == 3 and around[1] == " " and not (around[0] + around[2]).count(" "):
            if not around[0].isspace() and not around[2].isspace():
                return space
    return None


def spliced_count(text: str, starts: Callable[[str], np.ndarray], chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, encoded in chunks; ``starts`` gives where the tokens of a string start."""
    counted, at, end = 0, 0, chunk
    left = starts(text[:chunk])
    while end < len(text):
        shared = overlap
        while True:
            begin = max(at, end - shared)
            next_end = begin + max(chunk, 2 * shared)
            right = starts(text[begin:next_end]) + begin
            cut = stable_boundary(text, left, right, begin)
            if cut is not None or begin == at:
                break
            shared *= 2
        if cut is None:  # no boundary in the whole chunk: go on with a longer one from the same place
            chunk *= 2
            left, end = starts(text[at : at + 2 * (end - at)]) + at, at + 2 * (end - at)
            continue
        counted += int((left < cut).sum())
        left, at, end = right[right >= cut], cut, next_end
    return counted + len(left)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens``: UTF-8 bytes and tokens of each text in ``docs``.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file that every executor can
    read. No special tokens are added; their names inside a text are read as the library
    reads them by default. A null text counts as an empty one.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = token_memo(tokenizer)

        def starts(chunk: str) -> np.ndarray:
            return np.array([o[0] for o in memo.tokenizer.encode(chunk, add_special_tokens=False).offsets], np.int64)

        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            tokens = [spliced_count(t, starts) if len(t) > CHUNK else len(memo.ids(t)) // 4 for t in texts]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": [len(t.encode()) for t in texts], "n_tokens": tokens})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(count, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, base: str, tokenizers: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(table(spark, base, "documents"), path).withColumn("over_limit", F.col("n_tokens") > limit)
