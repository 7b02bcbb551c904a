"""Group spelling variants: link each word to the far more common word one letter away.

Two words are near if they differ by one inserted, deleted or replaced letter. That
letter lies in one half, so the other half is the same in both. In the half that may
differ, pivotal grams find the partner: of a word's rarest letter pairs there, its gram
prefix, dynamic programming picks the two disjoint ones that are rarest together. One
letter can spoil only one of them, and the other must be in the gram prefix of the
partner, at a place that the letter can have shifted by one at most. Words that meet
this way are compared letter by letter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.staging import Scratch

LEAST_LENGTH, LEAST_USES = 7, 2
RATIO = 10              # a word's form is at least this many times as common
PREFIX = 3              # grams in a prefix: one more than a single letter can spoil
WORDS_AT_HAND = 200_000 # words that a task counts before it passes them on

_LETTERS = {*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)}
#: Latin-1 bytes: A-Z in lower case, other letters as they are, anything else as a space.
_TO_WORDS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in _LETTERS else 0x20 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of the letters A-Z, a-z and U+00C0 to U+00FF, in Latin-1, with only A-Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(_TO_WORDS).split()


def count_words(docs: DataFrame, least_length: int = LEAST_LENGTH, least_uses: int = LEAST_USES) -> DataFrame:
    """(word, n) for the words of ``text`` that are long and common enough."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for frame in frames:
            for text in frame["text"]:
                found.update(w for w in words_of(text) if len(w) >= least_length)
                if len(found) > WORDS_AT_HAND:
                    yield _rows(found)
                    found = Counter()
        if found:
            yield _rows(found)

    return (docs.select("text").mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_uses))


def _rows(found: Counter) -> pd.DataFrame:
    return pd.DataFrame({"word": [w.decode("latin-1") for w in found], "n": list(found.values())})


def gram_uses(words: DataFrame) -> dict[str, int]:
    """In how many places of ``words`` each pair of neighbouring letters stands; ^ and $ mark the ends.

    There are fewer than 100 letters, so fewer than 10,000 pairs.
    """
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    grams = words.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.length("word") + 1), lambda k: F.substr(marked, k, F.lit(2)))).alias("gram"))
    return {r["gram"]: r["count"] for r in grams.groupBy("gram").count().collect()}


def gram_prefix(marked: str, places: range, uses: dict[str, int]) -> list[tuple[int, str, int]]:
    """(uses, gram, place) of the rarest grams at ``places``; all places of the last gram belong to it."""
    grams = sorted((uses.get(marked[k:k + 2], 0), marked[k:k + 2], k) for k in places)
    return [g for g in grams if g[:2] <= grams[PREFIX - 1][:2]]


def pivots(prefix: list[tuple[int, str, int]]) -> set[int]:
    """Places of the two disjoint grams of ``prefix`` with the fewest uses in all."""
    by_place = sorted(prefix, key=lambda g: g[2])
    first, ended, best = None, 0, None      # cheapest gram that ends before the current one begins
    for uses, _, place in by_place:
        while by_place[ended][2] <= place - 2:
            first = min(first or (math.inf,), (by_place[ended][0], by_place[ended][2]))
            ended += 1
        if first:
            best = min(best or (math.inf,), (first[0] + uses, first[1], place))
    return set(best[1:])


def index_entries(word: str, uses: dict[str, int]) -> Iterator[tuple[int, int, int, bool, bool]]:
    """(key, first, last, pivot, longer) of each gram that ``word`` can meet a near word by.

    A pair is split by the length of its shorter word: ``longer`` says that this
    word has one letter more. The key names that length, the half that is the same
    in both words, and the gram, which stands at places from ``first`` to ``last``.
    """
    marked, length = f"^{word}$", len(word)
    for shorter in (length, length - 1):
        half = shorter // 2
        for same, places in ((word[:half], range(half, length + 1)),
                             (word[length - shorter + half:], range(length - shorter + half + 1))):
            prefix = gram_prefix(marked, places, uses)
            chosen = pivots(prefix)
            side = f"{shorter} {places.start} {same} "
            for gram, group in groupby(prefix, key=lambda g: g[1]):
                at = [g[2] for g in group]
                yield (xxhash.xxh3_64_intdigest(side + gram) - (1 << 63), at[0], at[-1],
                       not chosen.isdisjoint(at), shorter < length)


def near_pairs(words: DataFrame, scratch: Scratch) -> DataFrame:
    """(word, n, near, near_n) for every two of ``words`` (word, n; no word twice) that are near, both ways round.

    Words need at least five letters.
    """
    uses = gram_uses(words)

    def entries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 2000):
                rows = [(w, n, *entry) for w, n in frame.iloc[start:start + 2000].itertuples(index=False)
                        for entry in index_entries(w, uses)]
                yield pd.DataFrame(rows, columns=["word", "n", "key", "first", "last", "pivot", "longer"])

    index = scratch.stage(words.select("word", "n").mapInPandas(
        entries, "word string, n long, key long, first int, last int, pivot boolean, longer boolean"))
    a, b = index.where("pivot").alias("a"), index.alias("b")
    # The letters are compared last, once all else fits.
    found = a.join(b, F.expr("""a.key = b.key and a.word <> b.word and not (a.longer and b.longer)
        and a.first <= b.last + 1 and b.first <= a.last + 1 and levenshtein(a.word, b.word, 1) = 1""")).select(
        F.expr("least(struct(a.word, a.n), struct(b.word, b.n))").alias("u"),
        F.expr("greatest(struct(a.word, a.n), struct(b.word, b.n))").alias("v")).distinct()
    return found.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("p")).select(
        "p.u.word", "p.u.n", F.col("p.v.word").alias("near"), F.col("p.v.n").alias("near_n"))


def _roots(forms: DataFrame, most: int, ratio: int, scratch: Scratch) -> DataFrame:
    """(word, root) of ``forms`` (word, form): each round doubles the steps taken towards the root."""
    steps = max(1, math.floor(math.log(max(most, 1), ratio)))       # each step multiplies the uses
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        roots = scratch.stage(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return roots


def spelling_variants(docs: DataFrame, least_length: int = LEAST_LENGTH, least_uses: int = LEAST_USES,
                      ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every long and common enough word of ``docs`` (``text`` and any others).

    ``n`` counts the word, ``n_near`` the words near it. ``form`` is the most common
    near word (of equals the first in code-point order) if it is at least ``ratio``
    times as common; ``root`` is where following forms ends, the word itself if it has none.
    ``form_n`` counts the form. Null and empty texts have no words; an empty table
    gives an empty result. Equal rows count each.
    """
    if least_length < 5 or ratio < 2:
        raise ValueError("least_length must be 5 or more, ratio 2 or more")
    scratch = Scratch(docs.sparkSession, "spelling-variants")
    words = scratch.stage(count_words(docs, least_length, least_uses))
    near = near_pairs(words, scratch).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    linked = scratch.stage(words.join(near, "word", "left").withColumn("common", -F.col("best.less") >= ratio * F.col("n")).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("common"), F.col("best.near")).alias("form"), F.when(F.col("common"), -F.col("best.less")).alias("form_n")))
    most = linked.agg(F.max("form_n")).first()[0] or 0
    roots = _roots(linked.where("form is not null"), most, ratio, scratch)
    return linked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
