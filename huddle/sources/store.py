"""Write job results as Parquet tables in the shared folder and read them back.

Reading back the written table cuts the lineage: later steps start from the
stored files instead of recomputing the whole plan, and a lost executor only
costs the tasks of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from huddle.sources.catalog import ensure_database, quote


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    reader = df.sparkSession.read
    # A table split by columns has no file if it has no rows, so its columns are stated.
    return (reader.schema(df.schema) if partition_by else reader).parquet(path)


def write_bucketed(df: DataFrame, database: str, table: str, location: str, keys: list[str], buckets: int) -> DataFrame:
    """Store ``df`` as a catalog table split by a hash of ``keys`` into ``buckets`` sorted parts.

    Tables with equal keys and buckets are joined on these keys without a shuffle,
    however large they are and however often they are joined.
    """
    ensure_database(df.sparkSession, database)
    name = f"{quote(database)}.{quote(table)}"
    (df.repartition(buckets, *keys).write.mode("overwrite").format("parquet").option("path", location)
     .bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name))
    return df.sparkSession.table(name)
