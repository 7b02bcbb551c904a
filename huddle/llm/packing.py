"""Pack token pieces into as few fixed-size sequences as possible by minimum bin slack.

Sequences are planned on the histogram of piece lengths alone, which has at
most one row per possible length however many documents there are. For each
sequence, a subset-sum search over the lengths still available finds the
fullest combination; it is used as often as the counts allow, then removed.
Pieces are numbered within their length and take the planned places in order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.byte_pairs import DEFAULT_TOKENIZER, load
from huddle.llm.staging import Scratch, numbered
from huddle.sources.tables import read_table

CAPACITY = 2048
END_OF_DOCUMENT = 0

_PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str = DEFAULT_TOKENIZER, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids) of ``docs`` (doc_id, text).

    A document is its token ids and the end-of-document id. One longer than
    ``capacity`` is cut into full pieces, with what is left over as its first
    piece. ``ids`` holds little-endian unsigned 32-bit ids; a null text counts
    as empty and gives one piece with only the end id.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load(tokenizer).encode
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = np.append(encode(text or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity) if len(ids) > capacity else [len(ids)]
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                    start = end
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(cut, _PIECES)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """Copies per length of a combination that fills ``room`` best.

    Bit s of ``sums`` says whether the lengths seen so far can add up to s.
    """
    sums, steps, within = 1, [], (1 << room + 1) - 1
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        steps.append((length, sums))
        left, block = min(counts[length], room // length), 1
        while left:
            block = min(block, left)
            sums |= sums << block * length & within
            left -= block
            block *= 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Sequences as (how many alike, copies per length); every piece has its place.

    Each sequence starts from the longest piece left, so hard ones go first.
    """
    counts, out = {k: v for k, v in counts.items() if v}, []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = fullest({k: v for k, v in counts.items() if v}, capacity - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[length] // copies for length, copies in chosen.items())
        for length, copies in chosen.items():
            counts[length] -= times * copies
            if not counts[length]:
                del counts[length]
        out.append((times, chosen))
    return out


def _places(plans: list[tuple[int, dict[int, int]]]) -> pd.DataFrame:
    """Per length and run of piece numbers from ``first``: where these pieces go."""
    rows, used, sequence = [], {}, 0
    for times, chosen in plans:
        offset = 0
        for length, copies in sorted(chosen.items(), reverse=True):
            first = used.get(length, 0)
            rows.append((length, first, sequence, copies, offset))
            used[length] = first + times * copies
            offset += copies * length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "copies", "offset"]).sort_values(["length", "first"])


def pack(pieces: DataFrame, order: Sequence[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces`` (``length`` from 1 to ``capacity``).

    ``order`` names columns that tell pieces of one length apart; equal rows are
    interchangeable. Rows keep their other columns. A sequence is filled without
    gaps from offset 0. ``pieces`` is read more than once and should be a stored
    table; an empty one stays empty.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if counts and not 0 < min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    places = _places(plan(counts, capacity))
    table = {name: places[name].to_numpy(np.int64) for name in places}
    keys = table["length"] * (1 << 48) + table["first"]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(np.int64), number.to_numpy(np.int64)
        at = np.searchsorted(keys, length * (1 << 48) + number, side="right") - 1
        bins, copy = np.divmod(number - table["first"][at], table["copies"][at])
        return pd.DataFrame({"sequence_id": table["sequence"][at] + bins, "offset": table["offset"][at] + copy * length})

    ranked = numbered(pieces, ["length"], [F.col(c) for c in order], "_number")
    return (ranked.withColumn("_place", place("length", "_number"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def pack_documents(docs: DataFrame, tokenizer: str = DEFAULT_TOKENIZER, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes: (doc_id, piece, start, length, ids_crc32, sequence_id, offset)."""
    pieces = token_pieces(docs, tokenizer, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(Scratch(docs.sparkSession, "packing").stage(pieces), ["doc_id", "piece", "ids_crc32"], capacity)


def sequences(docs: DataFrame, packed: DataFrame, tokenizer: str = DEFAULT_TOKENIZER,
              capacity: int = CAPACITY) -> DataFrame:
    """The packed sequences themselves: (sequence_id, ids), ids as in :func:`token_pieces`.

    ``packed`` is the result of :func:`pack_documents` for the same ``docs``,
    whose ids must be unique. A sequence has at most ``capacity`` tokens.
    """
    pieces = token_pieces(docs, tokenizer, capacity).select("doc_id", "piece", "ids")
    placed = pieces.join(packed.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (placed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.aggregate("parts", F.lit(b""), lambda all_, x: F.concat(all_, x["ids"])).alias("ids")))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all of ``documents`` into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
