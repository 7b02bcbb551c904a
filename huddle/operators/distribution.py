"""How far apart two empirical distributions are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.operators.running import running_totals


def largest_gaps(sample: DataFrame, reference: DataFrame, group: str, series: str, value: str) -> DataFrame:
    """(group, series, rows, mean, reference_rows, reference_mean, distance) for each group and series of ``sample``.

    ``distance`` is the largest difference, over all numbers x, between the shares of
    values up to x in the group and in ``reference`` (series, value), which all groups
    share; 0 if both have equal distributions, NULL without reference values.

    Values are counted first, so that work grows with distinct values, and shares come
    from running totals. Between two values of the sample its share stays the same, while that of the
    reference only grows. So the largest gap lies at a value of the sample or just before it.
    """
    counted = sample.groupBy(group, series, value).agg(F.count("*").alias("sent"))
    known = reference.groupBy(series, value).agg(F.count("*").alias("known"))
    places = known.unionByName(counted.select(series, value, F.lit(0).cast("long").alias("known")).distinct())
    places = running_totals(places.groupBy(series, value).agg(F.sum("known").alias("known")), [series], value, ["known"])
    totals = known.groupBy(series).agg(F.sum("known").alias("reference_rows"),
                                       (F.sum(F.col(value) * F.col("known")) / F.sum("known")).alias("reference_mean"))
    sizes = counted.groupBy(group, series).agg(F.sum("sent").alias("rows"),
                                               (F.sum(F.col(value) * F.col("sent")) / F.sum("sent")).alias("mean"))
    sizes = sizes.join(totals, series, "left")
    shares = (running_totals(counted, [group, series], value, ["sent"])
              .join(places.select(series, value, "known_before", "known_upto"), [series, value]).join(sizes, [group, series]))
    gap = lambda end: F.abs(F.col(f"sent_{end}") / F.col("rows") - F.col(f"known_{end}") / F.col("reference_rows"))
    return (shares.groupBy(group, series).agg(F.max(F.greatest(gap("before"), gap("upto"))).alias("distance"))
            .join(sizes, [group, series])
            .select(group, series, "rows", "mean", F.coalesce("reference_rows", F.lit(0)).alias("reference_rows"), "reference_mean", "distance"))
