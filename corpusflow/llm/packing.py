"""Packing tokenized documents into training sequences with little padding.

Documents are tokenized in one pass that keeps only the length and checksum of each piece.
Pieces are dealt at random into groups of similar size, and each group is packed on its own
by first-fit decreasing. A tournament tree over the sequences' free space finds the first
sequence with room in logarithmic time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.token_memo import token_memo
from corpusflow.session import materialize, table

SEQUENCE_TOKENS = 2048

#: Id that ends each document.
END_OF_DOCUMENT = 1

#: Pieces packed together, on average. The last, part-filled sequences of a group are padding.
GROUP_PIECES = 16_384

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class FreeSpace:
    """Free tokens of up to ``count`` sequences as a tournament tree; each node holds its children's larger value."""

    def __init__(self, count: int, capacity: int) -> None:
        self.leaves = 1 << max(0, count - 1).bit_length()
        self.most = [capacity] * (2 * self.leaves)

    def take(self, need: int) -> tuple[int, int]:
        """Put a piece into the first sequence with room; returns the sequence and its free tokens before."""
        node = 1
        while node < self.leaves:
            node *= 2
            if self.most[node] < need:
                node += 1
        free = self.most[node]
        found = node - self.leaves
        self.most[node] = free - need
        while node > 1:
            node //= 2
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])
        return found, free


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece: longest first, each into the first sequence with room."""
    space = FreeSpace(len(lengths), capacity)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        sequence[i], free = space.take(int(lengths[i]))
        offset[i] = capacity - free
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's tokens, an end id included, cut into pieces of at most ``capacity`` ids.

    ``ids_crc32`` is the CRC-32 of the piece's ids as little-endian 32-bit integers.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = token_memo(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = memo.ids(text or "") + end
                n = len(ids) // 4
                for start in range(0, n, capacity):
                    part = ids[4 * start : 4 * (start + capacity)]
                    rows.append((doc_id, start, len(part) // 4, crc32(part), n))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInPandas(cut, PIECE)


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document, with its ``sequence_id`` and its ``offset`` there.

    ``docs`` has ``doc_id, text``; ``tokenizer`` is the path of a tokenizer's JSON file that
    every executor can read. A null text has no tokens but the end id. Each row of ``docs``
    is packed, repeated ones too.
    """
    pieces = materialize(token_pieces(docs, tokenizer, capacity))
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = first_fit_decreasing(group["length"].to_numpy(), capacity)
        return group.drop(columns="deal").assign(sequence_id=(group["deal"].to_numpy() << 32) + sequence, offset=offset)

    return dealt.groupBy("deal").applyInPandas(fill, f"{PIECE}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens; ``tokenizers`` defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack(table(spark, base, "documents"), os.path.join(folder, "word_bpe_49k.json"))
