"""Running totals over groups too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.config import run_dir
from huddle.sources.store import write_table


def running_totals(df: DataFrame, keys: list[str], order: str, amounts: list[str]) -> DataFrame:
    """Add ``<amount>_before`` and ``<amount>_upto``: sums over the rows of the group that come before a row, and with it.

    ``keys`` and ``order`` together must tell rows apart. Rows are dealt into ranges of
    neighbours. Each range is summed up on its own, and what earlier ranges of the group hold is
    added, so one group may spread over many tasks. NULL amounts count as 0.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(*keys, order).withColumn("_range", F.spark_partition_id())
    stored = write_table(ranged, f"{run_dir(spark, 'running-totals')}/ranges")      # keeps ranges as they are
    inside = Window.partitionBy(*keys, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    held = stored.groupBy(*keys, "_range").agg(*(F.sum(a).alias(f"_{a}") for a in amounts))       # a row per group and range
    starts = held.select(*keys, "_range", *(F.coalesce(F.sum(f"_{a}").over(earlier), F.lit(0)).alias(f"_{a}_start") for a in amounts))
    upto = {a: F.col(f"_{a}_start") + F.coalesce(F.sum(a).over(inside), F.lit(0)) for a in amounts}
    return stored.join(starts, [*keys, "_range"]).select(
        *df.columns, *(c for a, total in upto.items() for c in (
            (total - F.coalesce(F.col(a), F.lit(0))).alias(f"{a}_before"), total.alias(f"{a}_upto"))))
