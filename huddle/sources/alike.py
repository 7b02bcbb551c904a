"""Find landing files that have the same columns and types, so that they can be read together.

A folder tree can hold many thousands of small files. Read one by one, each costs
several Spark jobs; read together, files with different contents would share their
inferred types. So files are grouped by their header and by what kinds of values each
column holds: Spark infers the same types for a whole group as for each file in it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.functions.csvtext import fields, records

INTEGER, LONG, DOUBLE, TEXT = "1", "2", "3", "text"


LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def many_paths(spark: SparkSession) -> Iterator[None]:
    """Within this, Spark lists many given files in a few tasks per core instead of one task for each file."""
    earlier = spark.conf.get(LISTING)
    spark.conf.set(LISTING, str(min(int(earlier), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING, earlier)


class AlikeFile(NamedTuple):
    path: str       # as asked for
    file_id: str    # what file_id() gives for its rows


def file_id() -> Column:
    """Names the file that a row was read from; safe as a folder name."""
    return F.md5(F.col("_metadata.file_path"))


def _value_kind(value: Column) -> Column:
    """INTEGER, LONG, DOUBLE or TEXT where the value is clearly that, else its shape."""
    wordless = value.rlike(r"\p{Nd}") | F.lower(F.trim(value)).rlike("^(true|false|[+-]?(nan|inf|infinity))$")
    number = value.rlike(r"^[\x00-\x20]*[+-]?(0[xX].*|[\p{Nd}.,]+([eE][+-]?\p{Nd}+)?[dDfF]?[\x00-\x20]*)$")
    return (F.when(value.rlike(r"^[+-]?[0-9]{1,18}$"), F.when(value.try_cast("int").isNotNull(), INTEGER).otherwise(LONG))
            .when(value.rlike(r"^[+-]?[0-9]{1,15}\.[0-9]{1,15}$"), DOUBLE)
            .when(~wordless, TEXT)
            .when(number | ~value.rlike(r"\p{Nd}"), F.lower(F.regexp_replace(value, r"\p{Nd}", "9")))
            .when(value.try_cast("timestamp").isNotNull(), F.regexp_replace(value, "[0-9]+", "9"))
            .when(value.isNotNull(), TEXT))


def _csv_keys(texts: DataFrame) -> DataFrame:
    recs = records("value")
    # A quoted line break makes the reader's records differ from the lines here; such a file stays alone.
    broken = F.exists(recs, lambda r: F.length(F.replace(r, F.lit('"'), F.lit(""))) % 2 != F.length(r) % 2)
    # Headers come from a step of their own: beside an explode, they would be found again for each record.
    heads = texts.select("path", "id", F.when(broken, F.col("path")).alias("alone"), F.try_element_at(recs, F.lit(1)).alias("header"),
                         F.slice(recs, 2, 1 << 30).alias("records"))
    lines = heads.select("path", "id", "alone", "header", F.posexplode_outer("records").alias("line", "record"))
    cells = lines.select("path", "id", "alone", "header", "line", F.posexplode_outer(fields(F.col("record"))).alias("place", "value"))
    kind, plain = F.col("kind"), F.col("kind").isin(INTEGER, LONG, DOUBLE)
    columns = (cells.withColumn("kind", _value_kind(F.col("value"))).groupBy("path", "id", "alone", "header", "place")
               .agg(F.max(kind == TEXT).alias("text"), F.max(F.when(plain, kind)).alias("number"),
                    F.array_sort(F.collect_set(F.when(~plain, kind))).alias("shapes"),
                    F.min_by(kind, F.when(kind.isNotNull(), F.col("line"))).alias("first")))
    # Where dates, numbers and so on are mixed, the first value decides too.
    found = (F.when(F.col("text"), TEXT).when(F.size("shapes") == 0, F.col("number"))
             .otherwise(F.to_json(F.struct("number", "shapes", "first"))))
    return (columns.withColumn("found", found).groupBy("path", "id", "alone", "header")
            .agg(F.array_sort(F.collect_list(F.when(F.col("found").isNotNull(), F.struct("place", "found")))).alias("columns"))
            .select("path", "id", F.to_json(F.struct("alone", "header", "columns")).alias("key")))


def _json_keys(texts: DataFrame) -> DataFrame:
    lines = texts.select("path", "id", F.explode_outer(records("value")).alias("line"))
    value = F.try_parse_json("line")
    return (lines.groupBy("path", "id").agg(F.schema_of_variant_agg(value).alias("schema"), F.max(value.isNull()).alias("bad"))
            .select("path", "id", F.to_json(F.struct("schema", "bad")).alias("key")))


def _place(path: str) -> str:
    """A path without its file system, to compare what was asked for with what Spark names."""
    scheme = re.match(r"[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(?=/)", path)
    return re.sub("/+", "/", path[scheme.end():] if scheme else os.path.abspath(path))


def alike_files(spark: SparkSession, paths: list[str], file_type: str = "csv") -> list[list[AlikeFile]]:
    """Groups of CSV or JSON-lines files for which Spark infers the same columns and types.

    Only paths and one short key per file reach the Spark driver. Files without any text are left out.
    """
    if not paths:
        return []
    with many_paths(spark):
        files = spark.read.text(paths, wholetext=True)
    texts = files.select(F.col("_metadata.file_path").alias("path"), file_id().alias("id"), "value")
    keys = (_csv_keys if file_type.lower() == "csv" else _json_keys)(texts)
    asked = {_place(p): p for p in paths}
    groups: dict[str, list[AlikeFile]] = {}
    for r in keys.select("path", "id", F.md5("key").alias("key")).collect():
        groups.setdefault(r.key, []).append(AlikeFile(asked[_place(unquote(r.path))], r.id))
    return [sorted(g) for _, g in sorted(groups.items())]
