"""Words of a text as 64-bit hashes, with numpy doing the per-word work.

A word is a run of characters other than space and the control characters
U+0009 to U+000D, which is how ``bytes.split`` cuts UTF-8 text.
"""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mixed(x: np.ndarray) -> np.ndarray:
    """Splitmix64 finaliser: a bijection that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by its first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = mixed(hashes[:n] + _STEP)
    for k in range(1, length):
        out = mixed(out * _STEP + hashes[k:k + n])
    return out


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of ``data`` start and end."""
    codes = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = ~((codes == 32) | ((codes >= 9) & (codes <= 13)))
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``words``-word shingles, A-Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    hashes = word_hashes((text or "").encode().lower().split())
    if not len(hashes):
        return np.empty(0, np.uint64)
    return np.unique(run_hashes(hashes, min(words, len(hashes))))
