"""Read CSV records against declared columns, and set those aside that don't fit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from huddle.functions.csvtext import raw_fields, unquote
from huddle.sources.catalog import quote, register_external_table
from huddle.sources.landing import csv_records

#: How text of a type has to look, besides being in its range. Others only have to convert.
PLAIN = {"int": "^-?[0-9]+$", "bigint": "^-?[0-9]+$", "double": r"^-?[0-9]+(\.[0-9]+)?$"}


def fits(text: Column, type_name: str) -> Column:
    """Whether ``text`` is empty or a plain value of the type."""
    plain = text.rlike(PLAIN[type_name]) if type_name in PLAIN else F.lit(True)
    return (text == "") | (plain & text.try_cast(type_name).isNotNull())


def checked_records(listing: DataFrame, columns: StructType) -> DataFrame:
    """Every data record of the listed CSV texts: (path, record, rejected, fields, and ``columns``).

    A record fits if its file's header is exactly the names of ``columns``, it has as
    many fields, and each is empty or a plain value of its column's type. Then the
    columns hold its values, NULL for empty fields, text exactly as written, and
    ``fields`` is NULL. Otherwise it is rejected: ``fields`` holds its values as text, the columns are NULL.
    """
    fields = F.transform(raw_fields(F.col("line")), unquote)
    header = F.transform(raw_fields(F.col("header")), unquote)
    rows = csv_records(listing).select("path", "record", fields.alias("fields"), header.alias("header"))
    value = lambda k: F.get("fields", F.lit(k))
    typed = [(f.name, k, f.dataType.simpleString()) for k, f in enumerate(columns) if not isinstance(f.dataType, StringType)]
    right = reduce(lambda a, b: a & b, (F.coalesce(fits(value(k), kind), F.lit(False)) for _, k, kind in typed),
                   (F.col("header") == F.array(*map(F.lit, columns.names))) & (F.size("fields") == len(columns)))
    kept = [F.when(~F.col("rejected"), F.nullif(value(k), F.lit("")).try_cast(f.dataType)).alias(f.name) for k, f in enumerate(columns)]
    return rows.withColumn("rejected", ~right).select(
        "path", "record", "rejected", F.when(F.col("rejected"), F.col("fields")).alias("fields"), *kept)


def named_records(listing: DataFrame, names: list[str]) -> DataFrame:
    """(path, record, ``names``): the fields of every data record by the names in its file's header, as text.

    Files may order their columns differently and spell names in either case. If a
    header lacks or repeats one of ``names``, all of them are NULL for the file's records.
    """
    header = F.transform(raw_fields(F.col("header")), lambda f: F.upper(unquote(f)))
    rows = csv_records(listing).select("path", "record", F.transform(raw_fields(F.col("line")), unquote).alias("fields"), header.alias("header"))
    once = reduce(lambda a, b: a & b, (F.size(F.filter("header", lambda h: h == name.upper())) == 1 for name in names))
    return rows.select("path", "record", *(
        F.when(once, F.get("fields", F.array_position("header", name.upper()).cast("int") - 1)).alias(name) for name in names))


def store_checked(spark: SparkSession, records: DataFrame, location: str, database: str, table: str) -> DataFrame:
    """Write ``records`` once, and register accepted ones as ``table`` and the others as ``table``_rejected.

    Both lie below the new folder ``location``, one part each. Returns all records as stored.
    """
    records.write.partitionBy("rejected").parquet(location)
    columns = [f for f in records.schema if f.name not in ("rejected", "fields")]
    for rejected, name, kept in ((False, table, columns), (True, f"{table}_rejected", list(records.schema[:2]) + [records.schema["fields"]])):
        listed = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in kept)
        register_external_table(spark, database, name, f"{location}/rejected={str(rejected).lower()}", columns=listed)
    return spark.read.schema(records.schema).parquet(location)
