"""Byte-level byte-pair tokenizers, read from a ``tokenizers`` JSON file.

The ids are those that the ``tokenizers`` library gives without added begin or
end tokens; special tokens written out in a text count as one token each, the
library's default. The encoding itself runs in ``tiktoken``, which is several
times faster.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import tiktoken
import tokenizers

#: Expanded on the executors, where the variable names the local tokenizer folder.
DEFAULT_TOKENIZER = "$TOKENIZER_DIR/byte_bpe_50k.json"

#: How the byte-level pre-tokenizer splits text: contractions, letters, digits, signs, spaces.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Longer runs of white space overrun the split pattern's backtracking limit.
_LONG_SPACE = re.compile(r"\s{10000}")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes follow
    from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class BytePairs:
    """One tokenizer; see :func:`load`."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
        self.library = tokenizers.Tokenizer.from_file(path)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        to_byte = byte_characters()
        self.ranks = {bytes(to_byte[c] for c in piece): i
                      for piece, i in spec["model"]["vocab"].items() if piece not in self.special}
        self._fast = tiktoken.Encoding("byte-pairs", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text as 32-bit integers."""
        if any(s in text for s in self.special) or _LONG_SPACE.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self._fast.encode_ordinary(text), np.uint32)

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one pre-token, merged without splitting it further."""
        return self._fast._core_bpe.encode_single_piece(word)


@functools.cache
def load(path: str) -> BytePairs:
    """The tokenizer at ``path`` (environment variables expanded), read once per process."""
    return BytePairs(os.path.expandvars(path))
