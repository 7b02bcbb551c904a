"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A sketch holds one 16-bit register per hash function: how many zeros lead the
smallest hash of the document's shingles, and the ten bits after the leading
one. Runs of four registers form the bands that propose candidates. Candidates
whose Jaccard similarity, estimated from the registers and corrected for chance
collisions of the short registers, is far below the limit are dropped; all
others are compared on their full sets.

Groups of any size are safe. Equal sets are one node from the start. Members of
a crowded band or cluster are compared block against block, and each comparison
returns at most a spanning forest of links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.components import connected_components
from huddle.llm.staging import Scratch, join_groups
from huddle.llm.words import shingle_set
from huddle.sources.tables import read_table

BAND_REGISTERS = 4
MANTISSA_BITS = 10
MISSED = 1e-6           # chance that a pair exactly at the limit shares no band
ESTIMATE_SIGMAS = 5     # an estimate this far below the limit rules a pair out
CROWDED = 32            # bands with more members are compared in blocks
BLOCK = 256             # documents on either side of one block comparison
NO_ID = 1 << 62         # nodes of documents without an id start here


def band_count(limit: float) -> int:
    """Bands needed so that a pair at the limit is missed with chance ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - limit ** BAND_REGISTERS))


def registers(shingles: np.ndarray, count: int) -> np.ndarray:
    """HyperMinHash registers: leading zeros of the smallest hash, then mantissa bits."""
    factors = np.random.default_rng(7).integers(1 << 62, 1 << 63, count, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(count, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        part = shingles[start:start + 1024]
        np.minimum(least, (factors[:, None] * part[None, :]).min(axis=1), out=least)
    # A double of the top 53 bits holds the position of the leading one as its
    # exponent and the bits after it as its mantissa.
    bits = ((least >> np.uint64(11)) | np.uint64(1)).astype(np.float64).view(np.uint64)
    zeros = np.uint64(1023 + 52) - (bits >> np.uint64(52))
    mantissa = (bits >> np.uint64(52 - MANTISSA_BITS)) & np.uint64((1 << MANTISSA_BITS) - 1)
    return ((zeros << np.uint64(MANTISSA_BITS)) | mantissa).astype(np.uint16)


def estimated_similarity(equal_share, size_a, size_b):
    """Jaccard similarity from the share of equal registers.

    Two unrelated minima of n and m hashes fall into one register cell with
    probability n*m/(n+m)^2 times the mean relative width of a cell,
    2^-MANTISSA_BITS / (2 ln 2); that share is taken out.
    """
    chance = 2.0 ** -MANTISSA_BITS / (2 * math.log(2)) * size_a * size_b / (size_a + size_b) ** 2
    return (equal_share - chance) / (1 - chance)


def node_id() -> Column:
    """A number for each document: its id, or for rows without one a number above all ids."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID) + F.shiftrightunsigned(F.xxhash64("text"), 2))


def _sketches(frames: Iterator[pd.DataFrame], words: int, bands: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        sets, sizes, keys = [], [], []
        for text in frame["text"]:
            shingles = shingle_set(text, words)
            sizes.append(len(shingles))
            sets.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            keys.append(registers(shingles, bands * BAND_REGISTERS).view(np.int64) if len(shingles) else None)
        yield pd.DataFrame({"doc_id": frame["doc_id"], "node": frame["node"], "n_shingles": sizes,
                            "set_id": sets, "bands": keys})


def _estimate_udf(limit: float, bands: int):
    floor = limit - ESTIMATE_SIGMAS * math.sqrt(limit * (1 - limit) / (bands * BAND_REGISTERS))

    @F.pandas_udf("boolean")
    def plausible(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        left, right = np.stack(a.to_numpy()).view(np.uint16), np.stack(b.to_numpy()).view(np.uint16)
        return pd.Series(estimated_similarity((left == right).mean(axis=1), size_a, size_b) >= floor)

    return plausible, floor


def _forest(nodes: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """A spanning forest, as (node, parent), of the graph with this adjacency matrix."""
    free, out = np.ones(len(nodes), bool), []
    for first in range(len(nodes)):
        if not free[first]:
            continue
        free[first] = False
        front = [first]
        while front:
            at = front.pop()
            found = np.flatnonzero(linked[at] & free)
            free[found] = False
            out += [(int(nodes[x]), int(nodes[at])) for x in found]
            front += found.tolist()
    return out


def _in_blocks(members: DataFrame, group: list[str], compare) -> DataFrame:
    """Run ``compare`` on every pair of blocks of each group; ``size`` is the group's size.

    A group of up to BLOCK members is one block. A larger one is dealt into
    blocks, and each member is copied to every pair its own block is part of.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = (members.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("_task", F.xxhash64(*group, F.least("_own", "_other"), F.greatest("_own", "_other")))
             .drop("_own", "_other", "size"))
    return (dealt.repartition("_task").sortWithinPartitions("_task")
            .mapInPandas(lambda frames: _links(frames, compare), "u long, v long"))


def _links(frames: Iterator[pd.DataFrame], compare) -> Iterator[pd.DataFrame]:
    """Apply ``compare`` to each run of equal ``_task``; a run may span frames."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        last = frame["_task"] == frame["_task"].iloc[-1] if len(frame) else []
        rest = frame[last]
        found = [link for _, group in frame[~last].groupby("_task") for link in compare(group)] if len(frame) else []
        yield pd.DataFrame(found, columns=["u", "v"], dtype=np.int64)
    if rest is not None and len(rest):
        yield pd.DataFrame(compare(rest), columns=["u", "v"], dtype=np.int64)


def _linked_by_sketch(floor: float):
    def compare(group: pd.DataFrame) -> list[tuple[int, int]]:
        sizes, sketch = group["n_shingles"].to_numpy(), np.stack(group["bands"].to_numpy()).view(np.uint16)
        linked = np.stack([estimated_similarity((sketch == row).mean(axis=1), sizes, size) >= floor
                           for row, size in zip(sketch, sizes)])
        return _forest(group["node"].to_numpy(), linked)

    return compare


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, as a product of 0/1 matrices."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(values, return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, 8192):
        part = (column >= start) & (column < start + 8192)
        table = np.zeros((len(sets), 8192), np.float32)
        table[owner[part], column[part] - start] = 1
        out += table @ table.T
    return out.astype(np.int64)


def _linked_by_set(percent: int):
    def compare(group: pd.DataFrame) -> list[tuple[int, int]]:
        sets = [np.frombuffer(x, np.uint64) for x in group["hashes"]]
        sizes, common = np.array([len(x) for x in sets]), intersections(sets)
        return _forest(group["node"].to_numpy(), 100 * common >= percent * (sizes[:, None] + sizes - common))

    return compare


def _sets(frames: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame({"node": frame["node"],
                            "hashes": [shingle_set(text, words).tobytes() for text in frame["text"]]})


def _candidates(sketches: DataFrame, scratch: Scratch, limit: float, bands: int) -> DataFrame:
    """Links (u, v) that join all documents which share a band and look similar enough."""
    plausible, floor = _estimate_udf(limit, bands)
    keys = sketches.select("node", F.posexplode("bands").alias("band", "key"))
    shared = keys.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    members = scratch.stage(keys.join(shared, ["band", "key"]))

    few = members.where(F.col("size") <= CROWDED)
    left, right = few.select("band", "key", F.col("node").alias("u")), few.select("band", "key", F.col("node").alias("v"))
    pairs = left.join(right, ["band", "key"]).where("u < v").select("u", "v").distinct()
    for end in ("u", "v"):
        pairs = pairs.join(sketches.select(F.col("node").alias(end), F.col("bands").alias(f"bands_{end}"),
                                           F.col("n_shingles").alias(f"n_{end}")), end)
    pairs = pairs.where(plausible("bands_u", "bands_v", "n_u", "n_v")).select("u", "v")

    many = members.where(F.col("size") > CROWDED).join(sketches, "node")
    return pairs.unionByName(_in_blocks(many, ["band", "key"], _linked_by_sketch(floor)))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Documents are linked when 100 * |intersection| >= ``percent`` * |union| of
    their sets of ``words``-word shingles; ``component_id`` is the smallest
    doc_id reachable over links, and the document with that id is kept.

    Null and empty texts have no shingles, link to nothing and are kept. Rows
    that share a doc_id count as one document: they stay or go together. Rows
    without a doc_id take part, rank after all others, and are kept only when
    no document with an id is reachable (then ``component_id`` is null). Other
    columns are ignored.
    """
    limit = percent / 100
    bands = band_count(limit)
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("node", node_id())
    rows = scratch.stage(texts.mapInPandas(
        lambda frames: _sketches(frames, words, bands),
        "doc_id long, node long, n_shingles long, set_id binary, bands array<long>"))

    firsts = scratch.stage(rows.where("n_shingles > 0").groupBy("set_id")
                           .agg(F.min("node").alias("first"), F.count("*").alias("size")))
    known = scratch.stage(join_groups(rows, firsts, ["set_id"]).select(
        "node", "first", "n_shingles", F.when(F.col("node") == F.col("first"), F.col("bands")).alias("bands")))
    copies = known.where("node <> first").select(F.col("node").alias("u"), F.col("first").alias("v")).distinct()
    sketches = known.where("node = first").select("node", "n_shingles", "bands").dropDuplicates(["node", "bands"])
    sketches = scratch.stage(sketches)

    clusters = scratch.stage(connected_components(_candidates(sketches, scratch, limit, bands), scratch))
    sizes = clusters.groupBy("root").agg(F.count("*").alias("size"))
    sets = (texts.join(clusters.select("node"), "node", "left_semi")
            .mapInPandas(lambda frames: _sets(frames, words), "node long, hashes binary"))
    links = _in_blocks(sets.join(clusters.join(sizes, "root"), "node"), ["root"], _linked_by_set(percent))
    labels = scratch.stage(connected_components(links.unionByName(copies), scratch))
    scratch.keep(rows, labels)

    component = F.coalesce("root", "node")
    return (rows.join(labels, "node", "left")
            .select("doc_id", "n_shingles", F.when(component < NO_ID, component).alias("component_id"),
                    (F.col("node") == component).alias("kept")))


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)
