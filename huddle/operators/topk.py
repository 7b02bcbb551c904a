"""Top-k rows per group and overall, under a total order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Number each group's rows by ``order`` from 1 and keep ranks 1..k.

    Spark plans this as a partial group limit before the shuffle and a final
    one after it, so a group holding most rows ships only k rows per map
    task instead of all of them.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows under ``order``, planned as a take-ordered-and-project."""
    return df.orderBy(*order).limit(k)


def ranked_top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows under ``order`` with their rank; one global group."""
    w = Window.orderBy(*order)
    return (top_k(df, order, k)
            .withColumn(rank_col, F.row_number().over(w).cast("int")))
