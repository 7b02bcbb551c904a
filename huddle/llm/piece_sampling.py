"""Sampled segmentations of text into SentencePiece pieces, and their decoding.

All ways to cut a word into pieces form a lattice. Forward filtering sums the
probability of every path to each place in the word; backward sampling then
draws one path in proportion to its probability. The row's key seeds the dice,
so a text is always cut alike, whatever the partitions. The forward sums of many new words
are computed together with numpy and kept, and the backward steps of many texts are drawn together.

Pieces come from a byte-pair model, which ranks them but gives no
probabilities; a piece of rank r counts as having a share of 1 / (r + 10).
Characters without a piece, and the space mark itself, are written as bytes,
so decoding returns every text unchanged.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.staging import bound_batches
from huddle.sources.tables import read_table

DEFAULT_MODEL = "$TOKENIZER_DIR/piece_bpe_32k.model"
SHARPNESS = 1.0         # above 1, likely pieces are preferred more; near 0, all cuts are alike
NO_PIECE = 1e-6         # weight of a character that has to be written as bytes
MARK = "▁"         # stands for a space in pieces
PLACES_KEPT = 1_500_000 # places in words whose sums a worker keeps at hand, about 30 bytes each
TEXTS_AT_ONCE = 100     # whose pieces are drawn together
NOTHING = np.iinfo(np.int32).min    # no piece ends at this character

#: Spaces with the characters up to the next one.
_WORD = re.compile(rf"{MARK}*[^{MARK}]+|{MARK}+")
#: Stands for a space mark in the text itself; no text can hold this code.
_OWN_MARK = "\ud800"


class Lattice:
    """Samples segmentations for one model; see :func:`load`."""

    def __init__(self, path: str, sharpness: float):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.ids, self.pieces, self.bytes = {}, [b""] * len(model), np.zeros(256, np.int32)
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.pieces[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece] = i
                self.pieces[i] = piece.replace(MARK, " ").encode()
        first = min(self.ids.values())
        self.joined = np.frombuffer(b"".join(self.pieces), np.uint8)     # bytes of all pieces, for decoding
        self.starts = np.append(0, np.cumsum(list(map(len, self.pieces)))).astype(np.int32)
        self.sizes = np.ones(len(model), np.int32)      # in characters; what is written as bytes is one
        self.sizes[list(self.ids.values())] = list(map(len, self.ids))
        self.weights = {p: (1 / (i - first + 10)) ** sharpness for p, i in self.ids.items()}
        self._clear()

    @functools.cached_property
    def tree(self) -> tuple[np.ndarray, ...]:
        """Pieces as a tree of characters, all nodes' children in one table: the number of every character, where
        each node's children start, and of each place in the table its parent and child; then of
        every node the id and weight of the piece that ends there (-1 and 0 without one)."""
        children: list[dict[int, int]] = [{}]
        ids, weights = [-1], [0.0]
        numbers = {c: k for k, c in enumerate(sorted(set().union(*self.ids)), 1)}      # 0: in no piece
        for piece, i in self.ids.items():
            node = 0
            for c in piece:
                node = children[node].setdefault(numbers[c], len(ids))
                if node == len(ids):
                    children.append({})
                    ids.append(-1)
                    weights.append(0.0)
            ids[node], weights[node] = i, self.weights[piece]
        start, taken, free = np.zeros(len(ids), np.int32), {}, 0
        for node in sorted(range(len(ids)), key=lambda n: -len(children[n])):
            if not children[node]:
                break
            while not taken.keys().isdisjoint([free + c for c in children[node]]):
                free += 1
            start[node] = free
            taken.update((free + c, (node, child)) for c, child in children[node].items())
        characters = np.zeros(0x110000, np.int32)
        characters[list(map(ord, numbers))] = list(numbers.values())
        table = np.full((2, free + len(numbers) + 1), -1, np.int32)
        table[:, list(taken)] = np.array(list(taken.values())).T
        return characters, start, *table, np.array(ids, np.int32), np.array(weights)

    def _clear(self) -> None:
        # Each character of a word is a place; a word's start is one more. The steps that
        # lead to a place are stored together, likely ones first: cumulative probability and piece.
        self.words: dict[str, int] = {}     # the number of each word's last place
        self.first = np.empty(0, np.int32)  # the first step to each place; -1 for a word's start
        self.reached, self.step_ids = np.empty(0, np.float32), np.empty(0, np.int32)

    def _steps(self, codes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every piece at every place of a text that ends in a space, ordered as the ``places`` where
        they end: last place, id, weight, length; then how many end at each of ``places``."""
        characters, start, parents, children, ids, weights = self.tree
        letters = characters[codes]
        at, node, found, length = np.flatnonzero(codes != 32), 0, [], 0
        alone = codes != 32     # characters that have to be written as bytes
        while len(at):
            edge = start[node] + letters[at + length]
            held = np.flatnonzero(parents[edge] == node)
            at, node = at[held], children[edge[held]]
            whole = np.flatnonzero(ids[node] >= 0)
            found.append((at[whole] + length, ids[node[whole]], weights[node[whole]]))
            if not length:
                alone[found[0][0]] = False
            length += 1
        alone = np.flatnonzero(alone)
        code = codes[alone].astype(np.int32)
        found.append((alone, np.where(code < 128, self.bytes[np.minimum(code, 127)], -code), NO_PIECE))

        # One piece of each length ends at a place, so they are dealt out length by length, without a sort.
        counts = np.bincount(np.concatenate([ends for ends, *_ in found]), minlength=len(codes))[places]
        free = np.empty(len(codes), np.int64)
        free[places] = np.cumsum(counts) - counts
        found_ids, found_weights = np.empty(counts.sum(), np.int32), np.empty(counts.sum())
        for ends, piece, weight in found:
            slot = free[ends]
            free[ends] += 1
            found_ids[slot], found_weights[slot] = piece, weight
        return np.repeat(places, counts), found_ids, found_weights, self.sizes[np.maximum(found_ids, 0)], counts

    def learn(self, words: list[str]) -> None:
        """Forward filtering of all ``words`` together, place by place from their starts."""
        # No piece holds a space, so none crosses words.
        codes = np.frombuffer((" ".join(words) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
        stops = np.flatnonzero(codes == 32)
        starts = np.append(0, stops[:-1] + 1)
        within = np.arange(len(codes)) - np.repeat(starts, stops - starts + 1)
        places = np.flatnonzero(codes != 32)
        depth = within[places]
        places = places[np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")]
        ends, ids, weights, lengths, counts = self._steps(codes, places)
        level = np.append(0, np.cumsum(np.bincount(depth)))
        first = np.append(0, np.cumsum(counts))     # of the steps to each place
        before = ends + 1 - lengths

        # Sums are kept as shares of the place before, with the logarithm of what was taken out.
        logs, parts = np.zeros(len(codes) + 1), np.empty(len(ends))
        for a, b in zip(level, level[1:]):
            steps, at = slice(first[a], first[b]), places[a:b]
            terms = weights[steps] * np.exp(logs[before[steps]] - logs[ends[steps]])
            total = np.add.reduceat(terms, first[a:b] - first[a])
            parts[steps] = terms / np.repeat(total, counts[a:b])
            logs[at + 1] = logs[at] + np.log(total)

        order = np.argsort(ends - parts / 2)
        ends, parts = ends[order], parts[order]
        new = np.append(True, ends[1:] != ends[:-1])
        reached = np.cumsum(parts)
        reached -= (reached - parts)[new][np.cumsum(new) - 1]
        reached[np.append(new[1:], True)] = 2       # the last step is taken by all that are left
        known, places = len(self.reached), len(self.first)
        leads = np.full(len(codes) + 1, -1, np.int32)
        leads[ends[new] + 1] = known + np.flatnonzero(new)
        self.first = np.append(self.first, leads)
        self.reached = np.append(self.reached, reached.astype(np.float32))
        self.step_ids = np.append(self.step_ids, ids[order].astype(np.int32))
        self.words.update(zip(words, (places + stops).tolist()))

    def sample(self, text: str, key: int) -> np.ndarray:
        """Piece ids of one sampled segmentation; ``key`` seeds the dice."""
        return self.sample_all([text], [key])[0]

    def sample_all(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """Piece ids of one sampled segmentation of each text; its key seeds its dice, one for each character."""
        if len(self.first) > PLACES_KEPT:
            self._clear()
        words = [w for t in texts for w in _WORD.findall(t.replace(MARK, _OWN_MARK).replace(" ", MARK))]
        at = np.fromiter(map(self.words.get, words, itertools.repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(at < 0)
        if len(new):
            unknown = [words[k] for k in new.tolist()]
            self.learn([*dict.fromkeys(unknown)])
            at[new] = [*map(self.words.__getitem__, unknown)]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        dice = np.concatenate([np.random.Generator(np.random.PCG64(k & (1 << 64) - 1)).random(n, np.float32)
                               for k, n in zip(keys, sizes.tolist())])
        drawn = np.full(len(dice), NOTHING, np.int32)       # the piece that ends at each character
        end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words))) - 1
        step = self.first[at]
        while len(step):
            chance = dice[end]
            late = np.flatnonzero(self.reached[step] <= chance)
            while len(late):
                step[late] += 1
                late = late[self.reached[step[late]] <= chance[late]]
            piece = self.step_ids[step]
            drawn[end] = piece
            length = self.sizes[np.maximum(piece, 0)]
            at, end = at - length, end - length
            step = self.first[at]
            more = np.flatnonzero(step >= 0)
            at, end, step = at[more], end[more], step[more]
        return [self._with_bytes(part[part != NOTHING]) for part in np.split(drawn, np.cumsum(sizes)[:-1])]

    def _with_bytes(self, ids: np.ndarray) -> np.ndarray:
        """Write characters without a piece, given as negative codes, as bytes."""
        if not len(ids) or ids.min() >= 0:
            return ids
        return np.concatenate([self.bytes[list(chr(-x).replace(_OWN_MARK, MARK).encode())] if x < 0 else [x]
                               for x in ids.tolist()]).astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        start = self.starts[ids]
        size = self.starts[ids + 1] - start
        stop = np.cumsum(size, dtype=np.int32)
        return self.joined[np.repeat(start - stop + size, size) + np.arange(size.sum(), dtype=np.int32)].tobytes().decode()


@functools.cache
def load(path: str, sharpness: float = SHARPNESS) -> Lattice:
    """The model at ``path`` (environment variables expanded), read once per process."""
    return Lattice(os.path.expandvars(path), sharpness)


def encode(docs: DataFrame, model: str = DEFAULT_MODEL, sharpness: float = SHARPNESS) -> DataFrame:
    """Add ``pieces``, the ids of one sampled segmentation, to ``docs`` (doc_id, text and any others).

    ``doc_id`` seeds the sampling; rows without one are seeded alike. A null text
    has null pieces, an empty one none. A column named ``pieces`` is replaced.
    """
    @F.pandas_udf("array<int>")
    def cut(keys: pd.Series, texts: pd.Series) -> pd.Series:
        lattice, out = load(model, sharpness), [None] * len(texts)
        given = np.flatnonzero(texts.notna())
        for start in range(0, len(given), TEXTS_AT_ONCE):
            part = given[start:start + TEXTS_AT_ONCE]
            for k, pieces in zip(part, lattice.sample_all(texts.iloc[part].tolist(), keys.iloc[part].tolist())):
                out[k] = pieces
        return pd.Series(out, dtype=object)

    return docs.withColumn("pieces", cut(F.xxhash64("doc_id"), "text"))


def decode(rows: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """Add ``decoded``, the text that ``pieces`` stand for; null stays null."""
    @F.pandas_udf("string")
    def join(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        read = load(model).decode
        for pieces in parts:
            yield pd.Series([None if p is None else read(p) for p in pieces], dtype=object)

    return rows.withColumn("decoded", join("pieces"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled pieces of every document, and whether they decode to the same text."""
    bound_batches(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decode(encode(docs)).select("doc_id", F.size("pieces").alias("n_pieces"), "pieces",
                                       F.expr("decoded <=> text").alias("lossless"))
