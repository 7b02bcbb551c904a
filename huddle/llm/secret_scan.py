"""Find secrets in text: assignments, access keys, long hex strings, and random strings.

Random strings are told from ordinary identifiers by two character Markov
models. One is trained on the values that the fixed rules find, the other on
all other long words; a word is a secret if the first model explains it far
better than the second.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")      # the longest runs, like those of any length that pass the limit
WORD = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "random")

SAMPLE = 20_000         # documents, about, whose words train the models
LEAST_RATIO = 0.7       # log-likelihood ratio per character from which a word is random
PRIOR = 5               # pairs that each model has seen of every character beforehand

_HINTS = ("passw", "secret", "token", "api_key", "apikey")
#: Characters of a word as numbers: 0 for its start and for any other character.
_CODES = np.zeros(128, np.int64)
_CODES[np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", np.uint8)] = np.arange(1, 68)
_STATES = 68

Span = tuple[int, int, int]     # start, kind, end


def rule_spans(text: str) -> tuple[list[Span], list[str]]:
    """Spans that the fixed rules find, and the secret values in them."""
    spans, values = [], []
    lower = text.lower()
    if any(hint in lower for hint in _HINTS):
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= 6:
                spans.append((m.start(), 0, m.end()))
                values.append(m[2])
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            if len(m[0]) >= 20:
                spans.append((m.start(), 1, m.end()))
                values.append(m[0])
    for start, word in long_words(text, HEX, 24):
        spans.append((start, 2, start + len(word)))
        values.append(word)
    return sorted(spans), values


def long_words(text: str, pattern: re.Pattern, least: int) -> Iterator[tuple[int, str]]:
    """Matches of ``pattern``, which has no white space, looked for in long words only."""
    at = 0
    for word in text.split():
        if len(word) >= least:
            at = text.index(word, at)
            for m in pattern.finditer(word):
                yield at + m.start(), m[0]
            at += len(word)


def other_words(text: str, spans: list[Span]) -> Iterator[tuple[int, str]]:
    """Long words that touch none of the ``spans``."""
    for start, word in long_words(text, WORD, 16):
        if not any(a < start + len(word) and start < b for a, _, b in spans):
            yield start, word


def pairs(word: str) -> np.ndarray:
    """Each character with the one before it, as one number."""
    codes = _CODES[np.frombuffer(word.encode("ascii", "replace"), np.uint8)]
    return np.append(0, codes[:-1]) * _STATES + codes


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each pair of characters, from ``samples`` (word, random).

    Only the counts of pairs reach the Spark driver, at most two for each.
    Without samples of a kind its model takes all characters as equally likely.
    Null words and labels are left out.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for label, words in frame.groupby("random")["word"]:
                found = np.bincount(np.concatenate([pairs(w) for w in words]), minlength=_STATES ** 2)
                at = np.flatnonzero(found)
                yield pd.DataFrame({"random": bool(label), "pair": at, "uses": found[at]})

    counts = np.zeros((2, _STATES, _STATES))
    rows = (samples.select("word", "random").dropna().where("word <> ''")
            .mapInPandas(count, "random boolean, pair int, uses long").groupBy("random", "pair").agg(F.sum("uses").alias("uses")))
    for r in rows.collect():
        counts[int(r["random"])].reshape(-1)[r["pair"]] += r["uses"]
    # A rare character is followed by what follows any character.
    any_before = counts.sum(axis=1, keepdims=True) + PRIOR
    any_before /= any_before.sum(axis=2, keepdims=True)
    models = np.log((counts + PRIOR * any_before) / (counts.sum(axis=2, keepdims=True) + PRIOR))
    return (models[1] - models[0]).reshape(-1)


def labelled_words(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(word, random) from about ``sample`` documents: values the rules find, and all other long words."""
    share = min(1.0, sample / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def label(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"].dropna():
                spans, values = rule_spans(text)
                rows += [(value, True) for value in values] + [(word, False) for _, word in other_words(text, spans)]
            yield pd.DataFrame(rows, columns=["word", "random"])

    return chosen.select("text").mapInPandas(label, "word string, random boolean")


def find_secrets(docs: DataFrame, ratios: np.ndarray, least: float = LEAST_RATIO) -> DataFrame:
    """Add ``spans`` to ``docs`` (``text`` and any others), replacing a column of that name.

    Each span has ``kind``, ``start`` and ``end`` (characters, the end exclusive),
    in order of start, then kind. ``ratios`` comes from :func:`train`. Null and
    empty texts have no spans.
    """
    def spans_of(text: str) -> list[dict]:
        spans, _ = rule_spans(text)
        more = [(start, 3, start + len(word)) for start, word in other_words(text, spans)
                if ratios[pairs(word)].mean() >= least]
        return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(spans + more)]

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([spans_of(text) for text in texts.fillna("")], dtype=object)

    return docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() != "spans"), scan("text").alias("spans"))


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` in place of every span of ``spans`` in ``text``; spans that overlap get one mark."""
    @F.pandas_udf("string")
    def cover(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            if text is None or found is None or not len(found):
                out.append(text)
                continue
            parts, at = [], 0
            for span in found:
                if span["start"] >= at:
                    parts += [text[at:span["start"]], mark]
                at = max(at, span["end"])
            out.append("".join([*parts, text[at:]]))
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", cover("text", "spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the spans by fixed rules, and all spans as text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, train(labelled_words(docs)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
