"""Count what a table's columns hold, to compare a stored table with its source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from huddle.sources.catalog import quote


def column_counts(df: DataFrame) -> DataFrame:
    """One row per column: (column_name, column_type, rows, nulls, distinct_values).

    Distinct values are those that aren't NULL, compared exactly, all NaN as one.
    Each column is read and grouped on its own, so tasks hold the values of one column, not whole rows.
    """
    def counts(c: StructField) -> DataFrame:
        values = df.groupBy(F.col(quote(c.name)).alias("value")).agg(F.count("*").alias("n"))
        return values.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
                          F.count("value").alias("distinct_values")).select(
            F.lit(c.name).alias("column_name"), F.lit(c.dataType.simpleString()).alias("column_type"), "rows", "nulls", "distinct_values")

    return reduce(DataFrame.unionByName, map(counts, df.schema.fields))
