"""Whiten embeddings: centre them, turn them onto their principal axes and scale these alike.

Covariances come from squares alone (polarisation): the variance of the sum of two
dimensions is the sum of their variances plus twice their covariance. Executors
add up, for every dimension and every pair of dimensions, squares of whole numbers
centred on the nearest whole mean; the rest of the mean is taken out of the sums
afterwards. All of this is exact, so results don't depend on how rows are dealt.

What reaches the Spark driver grows with the square of the number of dimensions,
never with the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.sources.tables import read_table

STEPS, OFFSET = 64, 1_000_000   # an entry c counts as the whole number floor(STEPS * c) + OFFSET
COMPONENTS = 32
ADDED = ("component", "n", "deviation", "whitened", "explained", "identity_error")


class Moments(NamedTuple):
    """Exact sums over all vectors, as Python's unbounded integers."""

    n: int
    sums: list[int]             # of each dimension
    middle: list[int]           # whole number next below each mean
    squares: list[list[int]]    # n**3 times the variance of each sum of two dimensions; of single ones on the diagonal


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of whole numbers."""
    steps = np.floor(STEPS * np.stack(vectors.to_numpy()).astype(np.float64))
    fits = np.abs(steps).max(initial=0) < 1 << 62
    return (steps.astype(np.int64) if fits else np.frompyfunc(int, 1, 1)(steps)) + OFFSET


def _exact(values: np.ndarray, largest: int) -> np.ndarray:
    """``values``, as unbounded integers unless results up to ``largest`` fit into 64 bits."""
    return values if largest < 1 << 63 else values.astype(object)


def _totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> dict[tuple[int, int], int]:
    """Sum over all vectors of a matrix that ``measure`` gives for a batch of them, by place."""
    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in frames:
            if len(frame):
                part = measure(whole_numbers(frame["embedding"])).astype(object)
                total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape)
            yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "value": [Decimal(int(v)) for v in total.ravel()]})

    rows = (vectors.select("embedding").mapInPandas(add, "i int, j int, value decimal(38,0)")
            .groupBy("i", "j").agg(F.sum("value").cast("decimal(38,0)").alias("value")))
    return {(r.i, r.j): int(r.value) for r in rows.collect()}


def _pair_squares(middle: list[int]) -> Callable[[np.ndarray], np.ndarray]:
    def measure(x: np.ndarray) -> np.ndarray:
        y = x - np.array(middle, object if x.dtype == object else np.int64)
        y = _exact(y, 4 * int(np.abs(y).max(initial=0)) ** 2 * len(y))
        out = np.zeros((y.shape[1],) * 2, y.dtype)
        for i in range(y.shape[1]):
            out[i, i] = (y[:, i] ** 2).sum()
            out[i, i + 1:] = ((y[:, i + 1:] + y[:, i:i + 1]) ** 2).sum(axis=0)
        return out

    return measure


def moments(vectors: DataFrame) -> Moments | None:
    """Exact sums over the ``embedding`` column, whose vectors are whole and of one length; None without rows."""
    found = _totals(vectors, lambda x: np.vstack([np.full(x.shape[1], len(x)), _exact(x, int(np.abs(x).max()) * len(x)).sum(axis=0)]))
    if not found:
        return None
    n, sums = found[0, 0], [found[1, j] for j in range(len(found) // 2)]
    middle = [s // n for s in sums]
    rest = [s - n * m for s, m in zip(sums, middle)]        # what centring on whole numbers leaves
    squares = _totals(vectors, _pair_squares(middle))
    return Moments(n, sums, middle, [
        [n * (n * squares[min(i, j), max(i, j)] - (rest[i] + (rest[j] if i != j else 0)) ** 2) for j in range(len(sums))]
        for i in range(len(sums))])


def covariance(found: Moments) -> np.ndarray:
    """Covariances with divisor n, each the closest double to its exact value."""
    v, scale = found.squares, found.n ** 3
    return np.array([[v[i][i] / scale if i == j else (v[i][j] - v[i][i] - v[j][j]) / (2 * scale)
                      for j in range(len(v))] for i in range(len(v))])


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has only finite entries and the length that most such vectors have."""
    whole = vectors.where("embedding is not null and size(embedding) > 0 and "
                          "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    length = whole.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size("embedding") == (length["length"] if length else 0))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector of ``vectors`` (``embedding`` and any others) and component.

    Adds ``component`` (from 1, by falling variance), ``n`` (vectors used),
    ``deviation`` (sum over dimensions of the squared distance between n times the
    whole number and the dimension's sum, exact), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (largest difference
    between the covariance of ``whitened`` and the identity); columns of ``vectors`` with
    these names are replaced.

    Vectors that are null, empty or hold null or non-finite entries have no rows, nor
    have those of another length than most. Repeated rows count each. A component
    without variance has null ``whitened`` and takes no part in ``identity_error``.
    An empty table gives an empty result. Sums may have up to 38 digits; larger ones raise an error.
    """
    rows = usable(vectors)
    found = moments(rows)
    n, sums, middle = (found.n, found.sums, found.middle) if found else (1, [0], [0])
    values, axes = np.linalg.eigh(covariance(found) if found else np.zeros((1, 1)))
    variance = float(values.sum())
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    flat = values <= len(sums) * np.finfo(float).eps * max(values.max(), 1e-300)
    turn = axes / np.sqrt(np.where(flat, np.nan, values))
    rest = np.array([s - n * m for s, m in zip(sums, middle)], object)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - np.array(middle, object)).astype(np.float64) - (rest / n).astype(np.float64)

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((turn.shape[1] + 1, turn.shape[1]))
        for frame in frames:
            if len(frame):
                white = centred(whole_numbers(frame["embedding"])) @ turn
                total += np.vstack([white.T @ white, white.sum(axis=0)])
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "value": total.ravel()})

    error = None
    if found and not flat.all():
        table = np.zeros((turn.shape[1] + 1, turn.shape[1]))
        for r in (rows.select("embedding").mapInPandas(spread, "i int, j int, value double")
                  .groupBy("i", "j").agg(F.sum("value").alias("value")).collect()):
            table[r.i, r.j] = r.value / n
        off = table[:-1] - np.outer(table[-1], table[-1]) - np.eye(turn.shape[1])
        error = float(np.abs(off[np.ix_(~flat, ~flat)]).max())

    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def project(embeddings: pd.Series) -> pd.DataFrame:
        if not len(embeddings):
            return pd.DataFrame({"deviation": [], "whitened": []})
        x = whole_numbers(embeddings)
        y = x - np.array(middle, x.dtype)
        y = _exact(y, (n * (int(np.abs(y).max()) + 1)) ** 2 * y.shape[1])
        apart = ((n * y - rest.astype(y.dtype)) ** 2).sum(axis=1)
        return pd.DataFrame({"deviation": [Decimal(int(d)) for d in apart], "whitened": list(centred(x) @ turn)})

    shares = F.array(*(F.lit(float(v) / variance if variance else None).cast("double") for v in values))
    kept = [F.col(f"`{c}`") for c in vectors.columns if c.lower() not in ADDED]
    placed = rows.select(*kept, project("embedding").alias("_new")).select(
        *kept, "_new.deviation", F.posexplode("_new.whitened").alias("_place", "_value"))
    return placed.select(
        *kept, (F.col("_place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.when(~F.isnan("_value"), F.col("_value")).alias("whitened"),
        F.get(shares, F.col("_place")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 32 whitened components of every usable vector of ``embeddings``."""
    return (whiten(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
            .select("vec_id", "component", "n", F.col("deviation").cast("long").alias("deviation"),
                    "whitened", "explained", "identity_error"))
