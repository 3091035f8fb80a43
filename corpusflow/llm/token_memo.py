"""Exact token ids of texts, with a memo over the pieces between white space."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

#: A run of spaces and line feeds with what follows it. A tokenizer's words never reach over
#: the start of such a run if no other white space touches it.
PIECES = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
OTHER_SPACE = re.compile(r"[^\S \n]")

#: A control character that no ordinary text holds.
MARK = "\x01"


class TokenMemo:
    """Token ids by a ``tokenizers`` JSON file whose words end at white space.

    Pieces are encoded once and kept, up to ``limit`` of them, so frequent words cost a
    look-up. Texts with other white space than spaces and line feeds are encoded whole.
    """

    def __init__(self, path: str, limit: int = 1_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.limit = limit
        self.known: dict[str, bytes] = {}
        #: Whether white space leaves no trace, so that only the words between it count.
        self.drops_space = self._ids([" a\n", " "]) == self._ids(["a", ""])
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces; where white space is dropped, many in one string with marks between them."""
        if not self.drops_space or len(self.mark) != 1 or any(MARK in p for p in pieces):
            self.known.update(zip(pieces, self._ids(pieces), strict=True))
            return
        rows = [pieces[i : i + 256] for i in range(0, len(pieces), 256)]
        found = self.tokenizer.encode_batch_fast([f" {MARK} ".join(r) for r in rows], add_special_tokens=False)
        for row, encoded in zip(rows, found, strict=True):
            ids = np.array(encoded.ids, "<u4")
            ends = [*np.flatnonzero(ids == self.mark[0]).tolist(), len(ids)]
            raw, start = ids.tobytes(), 0
            for piece, end in zip(row, ends, strict=True):
                self.known[piece] = raw[4 * start : 4 * end]
                start = end + 1

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        if OTHER_SPACE.search(text):
            return self._ids([text])[0]
        pieces = text.split() if self.drops_space else PIECES.findall(text)
        if len(self.known) > self.limit:
            self.known.clear()
        new = [p for p in set(pieces) if p not in self.known]
        if new:
            self._learn(new)
        return b"".join(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=2)
def token_memo(path: str) -> TokenMemo:
    """The memo of this Python worker, shared by the tasks that it runs one after another."""
    return TokenMemo(path)
