"""Nearest neighbours by cosine over learned binary codes, reranked on the vectors.

Codes are signs of the vectors under rotations learned from a sample. For each
query, the Hamming radius grows until it holds a fixed share of the codes; every
vector within it is compared exactly. Queries and vectors meet in blocks of
bounded size, so each task holds one block of either.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.staging import Scratch
from huddle.sources.tables import read_table

SAMPLE = 10_000         # vectors, about, that the rotations are learned from
ROTATIONS = 4           # each gives one bit per dimension
WITHIN = 0.06           # share of a block's codes that a query's radius must reach,
LEAST = 200             # and their number
ROWS, QUERIES = 50_000, 10_000      # vectors and queries of a block, about


def learn_rotations(vectors: np.ndarray, count: int = ROTATIONS, steps: int = 20) -> np.ndarray:
    """Orthogonal matrices, side by side, that bring unit vectors close to the corners of a cube."""
    dims, out = vectors.shape[1], []
    for seed in range(count):
        turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))[0]
        for _ in range(steps if len(vectors) else 0):
            left, _, right = np.linalg.svd(vectors.T @ np.where(vectors @ turn > 0, 1.0, -1.0))
            turn = left @ right
        out.append(turn)
    return np.concatenate(out, axis=1)


def codes(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Signs of the rotated vectors, packed into 64-bit words."""
    bits = np.packbits(vectors @ rotations > 0, axis=1)
    return np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(np.uint64)


def nearest(queries: pd.DataFrame, rows: pd.DataFrame, rotations: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of one block for each query of another, by code radius and then cosine."""
    vectors, ids = np.stack(rows["vector"].to_numpy()).astype(np.float64), rows["id"].to_numpy()
    norms, own = np.sqrt((vectors * vectors).sum(axis=1)), codes(vectors, rotations)
    asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
    out = []
    least = min(len(ids), k + 1 + max(LEAST, int(WITHIN * len(ids))))       # one may be the query itself
    for query, vector, code in zip(queries["id"], asked, codes(asked, rotations)):
        distance = np.bitwise_count(own ^ code).sum(axis=1, dtype=np.int16)
        near = np.flatnonzero(distance <= np.partition(distance, least - 1)[least - 1])
        near = near[ids[near] != query]
        score = (vectors[near] * vector).sum(axis=1) / (norms[near] * np.sqrt((vector * vector).sum()))
        best = np.lexsort((ids[near], -score))[:k]
        out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near[best]], "score": score[best]}))
    return pd.concat(out)


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest of ``vectors`` for each of ``queries``.

    Both have ``vec_id`` and ``embedding``; other columns are ignored. A query's
    own id is no candidate; ties go to the smaller id. Vectors that are null,
    empty or zero, or hold a null, NaN or infinite value, take no part, nor do
    rows without an id. Rows that repeat an id count once, with the smallest
    vector. All vectors must have the same length.
    """
    scratch = Scratch(vectors.sparkSession, "vector-search")
    usable = F.expr("vec_id is not null and exists(embedding, x -> x <> 0) and "
                    "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")

    def prepared(df: DataFrame) -> DataFrame:
        return scratch.stage(df.where(usable).groupBy(F.col("vec_id").cast("long").alias("id"))
                             .agg(F.min(F.col("embedding").cast("array<double>")).alias("vector")))

    rows, asked = prepared(vectors), prepared(queries)
    n_rows, n_asked = rows.count(), asked.count()
    if not n_rows or not n_asked:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) <= (1 << 20) * SAMPLE // n_rows).select("vector").collect()
    units = np.array([r["vector"] for r in sample] or [rows.first()["vector"]])
    rotations = learn_rotations(units / np.linalg.norm(units, axis=1, keepdims=True))

    row_blocks, asked_blocks = -(-n_rows // ROWS), -(-n_asked // QUERIES)
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = asked.withColumn("a", block(asked_blocks)).withColumn("b", every(row_blocks))
    right = rows.withColumn("b", block(row_blocks)).withColumn("a", every(asked_blocks))

    def compare(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if not len(some) or not len(others):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest(some, others, rotations, k)

    found = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(compare, "query_id long, vec_id long, score double")
    return (found.selectExpr("*", "row_number() over (partition by query_id order by score desc, vec_id) as rank")
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return search(vectors, vectors.where("vec_id % 50 = 0"))
