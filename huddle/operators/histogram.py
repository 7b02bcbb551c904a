"""Equal-width histograms of several columns over shared bins.

Two passes over the data, however many series: one aggregate finds each
panel's finite minimum and maximum, the other counts values per bin. The
per-panel bounds are a few rows, so joining them back is a broadcast of a
bounded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _finite(col):
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def long_values(df: DataFrame, panels: list[tuple[int, list[str], int]]) -> DataFrame:
    """(panel, series, value) rows for every finite value of every series."""
    entries = [(p, s) for p, series, _ in panels for s in series]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(p).alias("panel"), F.lit(s).alias("series"),
                 F.col(s).cast("double").alias("value"))
        for p, s in entries]))
    return (df.select(stacked.alias("e")).select("e.*")
            .where(_finite(F.col("value"))))


def shared_bin_histogram(df: DataFrame, panels: list[tuple[int, list[str], int]]) -> DataFrame:
    """Bin counts per (panel, series, bin); bins are shared by a panel's series.

    ``panels`` lists (panel id, column names, bin count). Bins are [lo, hi),
    the last one also holds the maximum; when a panel's values are all equal
    every value falls in bin 0. Empty bins are reported with count 0.
    """
    spark = df.sparkSession
    values = long_values(df, panels)
    bounds = values.groupBy("panel").agg(F.min("value").alias("lo_all"),
                                         F.max("value").alias("hi_all"))
    layout = spark.createDataFrame(
        [(p, s, n) for p, series, n in panels for s in series],
        "panel int, series string, bins int")
    # Bounded by the number of panels: safe to broadcast.
    bounds_b = F.broadcast(bounds.join(F.broadcast(layout.select("panel", "bins").distinct()), "panel"))
    span = F.col("hi_all") - F.col("lo_all")
    binned = values.join(bounds_b, "panel").select(
        "panel", "series",
        F.when(span == 0, F.lit(0)).otherwise(
            F.least(F.floor((F.col("value") - F.col("lo_all")) * F.col("bins") / span),
                    F.col("bins") - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("panel", "series", "bin").agg(F.count("*").alias("count"))
    grid = (layout.join(F.broadcast(bounds), "panel")
            .select("panel", "series", "lo_all", "hi_all", "bins",
                    F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin")))
    width = (F.col("hi_all") - F.col("lo_all")) / F.col("bins")
    lo = F.col("lo_all") + F.col("bin") * width
    return (grid.join(counts, ["panel", "series", "bin"], "left")
            .select(F.col("panel").cast("int"), "series", F.col("bin").cast("int"),
                    lo.alias("lo"), (lo + width).alias("hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))
