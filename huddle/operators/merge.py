"""Keyed merge into a Parquet table: update or insert rows by key, batch by batch.

The table is split into parts by an integer expression over the key. If that
follows time, such as the month of a game, a delivery touches few parts. A merge
reads the parts it touches, keeps the winning row per key among stored and new
ones, and writes these parts once, to a new folder beside the earlier ones. Its
last step adds a list of where each part now lies. Readers follow the newest
list, so a stop at any moment leaves the table as it was before the merge or
after it, and applying a batch twice gives the same table.

One merge may run at a time. Folders that the newest list doesn't name are left
for readers that still use them; they can be removed later.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from huddle.operators.latest import first_per_key, latest_per_key

PART = "table_part"
_LIST = "part long, location string, columns string, merge long"


def stored(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None if nothing is there; any other read error is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _newest_list(spark: SparkSession, target: str) -> tuple[int, dict[int, str], StructType | None]:
    """Number of the last finished merge, the folder of each part after it, and the table's columns."""
    lists = stored(spark, f"{target}/lists", _LIST)
    number = lists.agg(F.max("merge")).first()[0] if lists is not None else None
    if number is None:
        return 0, {}, None
    rows = lists.where(F.col("merge") == number).collect()      # one per part
    return number, {r.part: r.location for r in rows if r.part is not None}, StructType.fromJson(json.loads(rows[0].columns))


def part_locations(spark: SparkSession, target: str) -> dict[int, str]:
    """The folder, relative to ``target``, that holds each part of the table."""
    return _newest_list(spark, target)[1]


def _read(spark: SparkSession, target: str, locations: list[str], columns: StructType) -> DataFrame:
    if not locations:
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(*[f"{target}/{x}" for x in locations])


def merge_by_key(batch: DataFrame, target: str, keys: list[str], order: list[str], part: str,
                 keep: str = "latest") -> list[int]:
    """Merge ``batch`` into the table at ``target``, one row per key.

    keep="latest" keeps the row with the greatest ``order`` values (a newer
    delivery replaces an older one, an older one changes nothing);
    keep="first" keeps the smallest. ``part`` is an SQL expression over ``keys``
    that gives an integer; it must stay the same for a table. Rows for which it
    is null share a part. Returns the parts that the batch touched.
    """
    spark = batch.sparkSession
    pick = latest_per_key if keep == "latest" else first_per_key
    number, locations, columns = _newest_list(spark, target)
    part_of = F.coalesce(F.expr(part).cast("long"), F.lit(-1))
    touched = [r[0] for r in batch.select(part_of).distinct().collect()]
    rows = batch
    if columns is not None:
        rows = _read(spark, target, [locations[p] for p in touched if p in locations], columns).unionByName(batch)
    folder = f"files/{uuid.uuid4().hex}"
    if touched:
        # Rebalanced, so that a part has few files and a large part many tasks.
        (pick(rows, keys, order).withColumn(PART, part_of).hint("rebalance", PART)
         .write.partitionBy(PART).parquet(f"{target}/{folder}"))
    locations |= {p: f"{folder}/{PART}={p}" for p in touched}
    listed = [(p, location, rows.schema.json()) for p, location in sorted(locations.items())]
    # One file, which appears at once or not at all.
    (spark.createDataFrame(listed or [(None, None, rows.schema.json())], "part long, location string, columns string")
     .coalesce(1).write.mode("overwrite").parquet(f"{target}/lists/merge={number + 1}"))
    return touched


def read_merged(spark: SparkSession, target: str, parts: list[int] | None = None) -> DataFrame:
    """The table, or only some of its ``parts``, as the last finished merge left it."""
    _, locations, columns = _newest_list(spark, target)
    if columns is None:
        raise ValueError(f"no merge into {target} has finished")
    return _read(spark, target, [x for p, x in locations.items() if parts is None or p in parts], columns)
