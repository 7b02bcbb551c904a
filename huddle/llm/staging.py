"""Intermediate tables in the shared folder, and numbering rows without one big task."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.config import run_dir


BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Bound batches for Python by size as well, unless the session does: texts can be long."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


class Scratch:
    """Parquet tables of one job run, below the folder in ``spark.checkpoint.dir``.

    A staged table cuts the lineage: work above it is never repeated when an
    executor is lost, and its rows stay the same however often they are read.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_dir(spark, job)
        self._tables: dict[str, DataFrame] = {}

    def stage(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        self._tables[path] = self.spark.read.schema(df.schema).parquet(path)
        return self._tables[path]

    def keep(self, *tables: DataFrame) -> None:
        """Delete the tables staged here so far, but for ``tables``."""
        for path, table in list(self._tables.items()):
            if not any(table is t for t in tables):
                place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True)
                del self._tables[path]


HOT_GROUPS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str = "size") -> DataFrame:
    """``rows`` joined with ``groups``, which hold one row per key with the count of ``rows`` that have it in ``size``.

    Groups of more than one in ``HOT_GROUPS`` rows are sent to all tasks: there can't be more of them than
    that. So no task has to take all rows of a hot key. Both tables are read twice and should be staged.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) * HOT_GROUPS > total
    hot = F.broadcast(groups.where(is_hot))
    others = rows.join(hot.select(*keys), list(keys), "left_anti").join(groups.where(~is_hot), list(keys))
    return rows.join(hot, list(keys)).unionByName(others)


def slices(spark: SparkSession) -> int:
    """Into how many slices a hot group is split: the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def numbered(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: the row's gapless number from 0 within its ``keys``.

    Rows of one key are dealt over many slices by a hash of ``order`` and
    numbered slice by slice, so no group has to fit in one task. ``order`` must
    tell different rows apart; equal rows are interchangeable. ``df`` is read
    twice and should be a staged table.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices(df.sparkSession))))
    by_slice = Window.partitionBy(*keys, "_slice")
    starts = (sliced.groupBy(*keys, "_slice").agg(F.count("*").alias("_rows"))
              .withColumn("_start", F.sum("_rows").over(
                  Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)))
              .select(*keys, "_slice", F.coalesce("_start", F.lit(0)).alias("_start")))
    return (sliced.withColumn("_row", F.row_number().over(by_slice.orderBy(*order)) - 1)
            .join(starts, [*keys, "_slice"])
            .withColumn(name, F.col("_start") + F.col("_row"))
            .drop("_slice", "_start", "_row"))
