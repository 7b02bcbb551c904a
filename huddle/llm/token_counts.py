"""Exact token counts of every prefix of a text, from one pass over it.

The counts answer how many tokens a truncated text has, or where to cut a text
to fit a budget, without encoding it again. They are stored as one signed byte
per character: by how much the count changes when that character is added.
(A token spans at most 128 bytes, so a change always fits.)
"""

from __future__ import annotations

import functools
import itertools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from huddle.llm.byte_pairs import DEFAULT_TOKENIZER, BytePairs, load
from huddle.sources.tables import read_table

WORDS_KEPT = 500_000    # words whose counts a worker keeps at hand
SHORT = 24              # bytes of a word whose prefixes are quicker to encode one by one

#: White space with the word after it. Where it is split depends on whether the
#: text goes on, so its prefixes are counted together. After a space, a quote
#: starts no contraction.
_UNIT = regex.compile(r"\s* (?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)"
                      r"|\s*(?:'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+")


@functools.cache
def _newer_letters() -> dict[int, str]:
    """Letters and digits that ``regex`` knows from a later Unicode version than the tokenizer, as signs."""
    known = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
    return {ord(c): "\ue000" for c in known if unicodedata.category(c) == "Cn"}


class PrefixCounter:
    """Token counts of all prefixes of texts, for one tokenizer."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self.longest = max(map(len, pairs.ranks))
        self._kept: dict[str, bytes] = {}
        self._follows: dict[tuple[bytes, bytes], bool] = {}

    def steps(self, text: str) -> np.ndarray:
        """Change of the token count at each character of ``text``."""
        out = []
        while found := [(text.find(s), -len(s)) for s in self.pairs.special if s in text]:
            at, length = min(found)
            end = at - length
            part = self._plain(text[:end - 1])      # without its last character, it is ordinary text
            total = part[:at].sum(dtype=np.int64) + 1
            out += [part, np.array([total - part.sum(dtype=np.int64)], np.int8)]
            text = text[end:]
        return np.concatenate([*out, self._plain(text)])

    def _plain(self, text: str) -> np.ndarray:
        if not text.isascii() and any(ord(c) in _newer_letters() for c in set(text)):
            units = [text[m.start():m.end()] for m in _UNIT.finditer(text.translate(_newer_letters()))]
        else:
            units = _UNIT.findall(text)
        kept, parts = self._kept, []
        for unit in units:
            part = kept.get(unit)
            if part is None:
                if len(kept) >= WORDS_KEPT:
                    kept.clear()
                counts = self._unit(unit)
                part = kept[unit] = bytes([b - a & 255 for a, b in zip([0, *counts], counts)])
            parts.append(part)
        return np.frombuffer(b"".join(parts), np.int8)

    def _unit(self, unit: str) -> list[int]:
        """Token counts after each character of white space and the word after it."""
        word = unit.lstrip()
        space = unit[:len(unit) - len(word)]
        if not space:
            return self._word(word)
        if unit[0] == " " and len(space) == 1:
            return self.prefixes(unit)
        alone = self.prefixes(space)        # as long as nothing follows, it is one word
        if not word:
            return alone
        before = alone[-2] if len(space) > 1 else 0
        if space[-1] == " ":
            return alone + [before + n for n in self.prefixes(" " + word)[1:]]
        before += self.prefixes(space[-1])[-1]
        return alone + [before + n for n in self._word(word)]

    def _word(self, word: str) -> list[int]:
        counts = self.prefixes(word)
        if word in ("'re", "'ve", "'ll"):
            counts[1] = 2       # quote and letter are two words until the contraction is complete
        return counts

    def prefixes(self, word: str) -> list[int]:
        """Token counts after each character of one word.

        Prefixes of short words are encoded; longer words take dynamic programming.

        A sequence of tokens is the encoding of its bytes exactly if each pair of
        neighbours is the encoding of its own bytes. So just one token can end at
        each byte and follow the encoding of the bytes before it.
        """
        data = word.encode()
        ends = range(1, len(data) + 1) if len(data) == len(word) else itertools.accumulate(len(c.encode()) for c in word)
        if len(data) <= SHORT:
            encode = self.pairs.encode_word
            return [len(encode(data[:end])) for end in ends]
        ranks, last, count = self.pairs.ranks, [b""], [0]
        for end in range(1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = data[start:end]
                if token in ranks and self._may_follow(last[start], token):
                    last.append(token)
                    count.append(count[start] + 1)
                    break
        return [count[end] for end in ends]

    def _may_follow(self, before: bytes, token: bytes) -> bool:
        known = self._follows.get((before, token))
        if known is None:
            if len(self._follows) >= 3 * WORDS_KEPT:
                self._follows.clear()
            ranks = self.pairs.ranks
            expected = [ranks[before], ranks[token]] if before else [ranks[token]]
            known = self._follows[before, token] = self.pairs.encode_word(before + token) == expected
        return known


@functools.cache
def _counter(tokenizer: str) -> PrefixCounter:
    return PrefixCounter(load(tokenizer))


def prefix_counts(steps: bytes) -> np.ndarray:
    """Token counts of the prefixes of 0, 1, 2, ... characters, from the stored steps."""
    return np.concatenate([[0], np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)])


@F.pandas_udf(LongType())
def tokens_of_prefix(steps: pd.Series, n_chars: pd.Series) -> pd.Series:
    """Tokens of a text cut after ``n_chars`` characters (of the whole text, if it is shorter)."""
    return pd.Series([prefix_counts(s)[min(n, len(s))] for s, n in zip(steps, n_chars)], dtype="int64")


@F.pandas_udf(LongType())
def characters_in_budget(steps: pd.Series, n_tokens: pd.Series) -> pd.Series:
    """Characters of the longest prefix that has at most ``n_tokens`` tokens."""
    return pd.Series([np.flatnonzero(prefix_counts(s) <= n)[-1] for s, n in zip(steps, n_tokens)], dtype="int64")


def count_tokens(docs: DataFrame, tokenizer: str = DEFAULT_TOKENIZER) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, steps) for every row of ``docs`` (doc_id, text).

    ``steps`` holds the counts of all prefixes, for :func:`prefix_counts` and the
    functions above. A null text counts as empty: no bytes, tokens or steps.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(tokenizer)
        for frame in frames:
            texts = frame["text"].fillna("")
            steps = [counter.steps(text) for text in texts]
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"),
                                "n_bytes": [len(text.encode()) for text in texts],
                                "n_tokens": [int(s.sum(dtype=np.int64)) for s in steps],
                                "steps": [s.tobytes() for s in steps]})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInPandas(count, "doc_id long, n_bytes long, n_tokens long, steps binary"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    counts = count_tokens(read_table(spark, folder, "documents"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))
