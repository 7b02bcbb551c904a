"""Remove passages that repeat across documents, found as runs of several sentences.

Runs of at least three consecutive sentences and 30 words are hashed: the
shortest that starts at each sentence, and the shortest that ends there. A run that an earlier document has, or the same
document further up, is removed; its first appearance stays. Long sentences are
cut after the word with the smallest hash of every few words, so copies of a
passage are cut alike even where its first or last sentence continues differently,
and copies of more than 50 words always have a run in common. A sentence of fewer than 30
words that documents share by itself stays, since its parts don't make a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.near_duplicates import node_id
from huddle.llm.staging import Scratch
from huddle.llm.words import mixed, word_bounds, word_hashes
from huddle.sources.tables import read_table

SENTENCES = 3           # fewest sentences of a run
WORDS = 30              # fewest words of a run; up to 51 - 2 * LONG_SENTENCE, copies of 51 words share one
LONG_SENTENCE = 10      # sentences with more words are cut
CUT_WINDOW = 7          # after at least one of any so many neighbouring words

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def lowest_of_window(hashes: np.ndarray, width: int = CUT_WINDOW) -> np.ndarray:
    """Whether each hash is the smallest of some ``width`` neighbouring ones; there must be as many."""
    count = len(hashes) - width + 1
    lowest, around = hashes[:count].copy(), np.zeros_like(hashes)
    for k in range(1, width):
        np.minimum(lowest, hashes[k:k + count], out=lowest)
    for k in range(width):      # the largest of the minima of all windows around a word
        np.maximum(around[k:k + count], lowest, out=around[k:k + count])
    return around == hashes


def sentence_runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of a UTF-8 text: first and last byte of each (the end exclusive), and hash.

    A text with fewer sentences or words than a run needs has none.
    """
    starts, ends = word_bounds(data)
    n = len(starts)
    if n < WORDS:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes, codes = mixed(word_hashes(data.split())), np.frombuffer(data, np.uint8)
    lines = np.cumsum(codes == 10)
    last = np.isin(codes[ends - 1], np.frombuffer(b".!?", np.uint8))
    last[:-1] |= lines[starts[1:]] > lines[starts[:-1]]
    last[-1] = True
    sentence = np.cumsum(last) - last
    long = np.bincount(sentence)[sentence] > LONG_SENTENCE
    last |= long & lowest_of_window(hashes)

    first = np.append(0, np.flatnonzero(last) + 1)       # of each sentence; the number of words at the end
    every = np.arange(len(first))
    until = np.maximum(every + SENTENCES, np.searchsorted(first, first + WORDS))
    since = np.minimum(every - SENTENCES, np.searchsorted(first, first - WORDS, side="right") - 1)
    run = np.concatenate([np.stack([every, until])[:, until < len(first)], np.stack([since, every])[:, since >= 0]], axis=1)
    run = np.unique(run[0] * len(first) + run[1])
    first_word, end_word = first[run // len(first)], first[run % len(first)]

    powers = np.cumprod(np.append(np.uint64(1), np.full(n, _BASE)))
    inverse = np.cumprod(np.append(np.uint64(1), np.full(n, _INVERSE)))
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers[:n]))
    run = mixed((sums[end_word] - sums[first_word]) * inverse[first_word] + (end_word - first_word).astype(np.uint64))
    return starts[first_word], np.append(starts, len(data))[end_word], run


def _runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        nodes, runs = [], [np.empty(0, np.uint64)]
        for text in frame["text"]:
            runs.append(np.unique(sentence_runs((text or "").encode())[2]))
            nodes.append(len(runs[-1]))
        yield pd.DataFrame({"node": np.repeat(frame["node"].to_numpy(), nodes),
                            "run": np.concatenate(runs).view(np.int64)})


def removed_bytes(data: bytes, known: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges of ``data`` that lie in a run of ``known``, or in one found further up."""
    start, end, run = sentence_runs(data)
    repeated = np.ones(len(run), bool)
    repeated[np.unique(run, return_index=True)[1]] = False
    repeated |= np.isin(run, known)
    out: list[tuple[int, int]] = []
    for a, b in zip(start[repeated].tolist(), end[repeated].tolist()):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _cleaned(text: str | None, known: np.ndarray | None) -> tuple[str | None, list[dict]]:
    if text is None:
        return None, []
    data = text.encode()
    ranges = removed_bytes(data, np.empty(0, np.uint64) if known is None else np.asarray(known, np.int64).view(np.uint64))
    if not ranges:
        return text, []
    edges = [0, *(x for pair in ranges for x in pair), len(data)]
    parts = [data[a:b].decode() for a, b in zip(edges, edges[1:])]
    at = np.cumsum([len(p) for p in parts]).tolist()
    return "".join(parts[::2]), [{"start": at[k], "end": at[k + 1]} for k in range(0, len(at) - 1, 2)]


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, any others) with repeated passages cut out of ``text``.

    Adds ``removed``: the places cut out, as start and end (exclusive) in
    characters of the text before. The document with the smallest doc_id keeps a
    passage. Null texts stay null. Rows without a doc_id rank after all others.
    Rows that share a doc_id count as one document, so they don't lose what only
    they have in common.
    """
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    rows = docs.select(F.struct("*").alias("row"), node_id().alias("node"), "text")
    runs = scratch.stage(rows.select("node", "text").mapInPandas(_runs, "node long, run long"))
    # Staged, so that both sides of the join below are shuffled for it alone: adaptive execution
    # can then split a run that very many documents have.
    firsts = scratch.stage(runs.groupBy("run").agg(F.min("node").alias("first"), F.max("node").alias("last"))
                           .where("first < last").select("run", "first"))
    known = scratch.stage(runs.join(firsts, "run").where("node > first")
                          .groupBy("node").agg(F.collect_set("run").alias("known")))
    scratch.keep(known)

    @F.pandas_udf("text string, removed array<struct<start:int,end:int>>")
    def clean(texts: pd.Series, known: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cleaned(t, k) for t, k in zip(texts, known)], columns=["text", "removed"])

    # Declared as not deterministic, or a later filter on the result would run it twice.
    cleaned = rows.join(known, "node", "left").select("row", clean.asNondeterministic()("text", "known").alias("new"))
    return cleaned.select(*(F.col("new.text").alias(c) if c.lower() == "text" else F.col("row")[c].alias(c)
                            for c in docs.columns if c.lower() != "removed"), "new.removed")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has: (doc_id, text, removed)."""
    return remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
