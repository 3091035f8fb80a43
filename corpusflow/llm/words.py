"""Words and hashes shared by the text operators; these helpers run inside tasks."""

from __future__ import annotations

from zlib import crc32

import numpy as np

#: ASCII letters in lower case and digits stay; every other ASCII byte becomes a space.
#: Bytes from 0x80 on belong to non-ASCII letters and stay too.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that each output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for each run of ``width`` consecutive codes; order matters."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = codes[:n].astype(np.uint64)
    for k in range(1, width):
        out = out * GOLDEN + codes[k : n + k]
    return mix(out)


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Hashes of the text's word windows, repeats kept; a shorter text is one window of all its words."""
    words = split_words((text or "").lower())
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    return window_hashes(codes, min(width, len(codes))) if len(codes) else codes
