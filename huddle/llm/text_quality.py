"""Quality rules for texts: word and line counts, and bands of compression ratios.

Repetitive text compresses far better than prose of its length, random strings
far worse. A text is rejected if its zstandard ratio leaves the band for its
length, or if that holds for more than a quarter of its fixed-size chunks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.words import run_hashes, word_hashes
from huddle.sources.tables import read_table

#: From so many bytes on: the lowest and highest compressed share. Shorter texts are not judged.
BANDS = ((128, 0.35, 1.00), (512, 0.30, 0.90), (1024, 0.27, 0.80), (4096, 0.24, 0.75), (16384, 0.20, 0.72))
CHUNK = 4096
WINDOW = 8      # words of a repeated run

_SYMBOLS = "#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words inside any run of eight words that the text has twice or more."""
    runs = run_hashes(word_hashes(words), WINDOW)
    _, kind, uses = np.unique(runs, return_inverse=True, return_counts=True)
    at = np.flatnonzero(uses[kind] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str) -> tuple[int, ...]:
    """Words, characters in words, symbols, repeated lines and words in repeated runs."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split(None, 1)]
    return (len(words), len(text) - len(data) + sum(map(len, words)), sum(map(text.count, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def in_band(data: bytes, bands: Sequence[tuple[int, float, float]], compress) -> bool:
    limits = [(low, high) for size, low, high in bands if len(data) >= size]
    return not limits or limits[-1][0] <= len(compress(data)) / len(data) <= limits[-1][1]


def compresses_like_prose(data: bytes, bands: Sequence[tuple[int, float, float]], compress) -> bool:
    """Whether a text and at least three quarters of its chunks are within the bands."""
    if not in_band(data, bands, compress):
        return False
    outside = sum(not in_band(data[k:k + CHUNK], bands, compress) for k in range(0, len(data), CHUNK))
    return 4 * outside <= -(-len(data) // CHUNK)


def judge_quality(docs: DataFrame, bands: Sequence[tuple[int, float, float]] = BANDS) -> DataFrame:
    """Add the counts, ``base_failed`` and ``kept`` to ``docs`` (``text`` and any others).

    ``base_failed``: fewer than 20 words, or over 30% of the words lie in runs
    of eight that occur twice or more. ``kept``: not so, and the text compresses
    like prose. A null text counts as empty and is not kept. Columns of these
    names in ``docs`` are replaced. ``bands`` must be in order of size.
    """
    kind = ", ".join(f"{c} long" for c in _COUNTS) + ", prose boolean"

    @F.pandas_udf(kind)
    def measure(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for texts in parts:
            yield pd.DataFrame([(*text_counts(t), compresses_like_prose(t.encode(), bands, compress)) for t in texts.fillna("")],
                               columns=[*_COUNTS, "prose"])

    own = {*_COUNTS, "base_failed", "kept"}
    found = docs.select(F.struct("*").alias("row"), measure("text").alias("found"))
    failed = F.expr("found.n_words < 20 or 100 * found.n_repeat_words > 30 * found.n_words")
    return found.select(*(F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in own),
                        *(f"found.{c}" for c in _COUNTS), failed.alias("base_failed"),
                        (~failed & F.col("found.prose")).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge_quality(read_table(spark, folder, "documents").select("doc_id", "text"))
