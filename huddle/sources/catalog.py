"""Catalog registration: namespaces and external tables over stored files."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def is_identifier(name: str) -> bool:
    """ASCII letters, digits and underscores, not starting with a digit."""
    return bool(name) and bool(_IDENTIFIER.match(name))


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")


def register_external_table(spark: SparkSession, database: str, table: str, location: str,
                            fmt: str = "parquet", columns: str | None = None, schema: StructType | None = None) -> None:
    """Drop the table if present, then register it over the files at ``location``.

    ``columns`` or ``schema`` declares names and types; without them they come from the
    files, of which there must be one then.

    Dropping an external table keeps its files. Re-registering after every
    overwrite matters: a registered table caches its file list.
    """
    ensure_database(spark, database)
    name = f"{quote(database)}.{quote(table)}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if schema is not None:
        spark.catalog.createTable(name, path=location, source=fmt, schema=schema)
        return
    escaped = location.replace("'", "\\'")
    listed = f"({columns}) " if columns else ""
    spark.sql(f"CREATE TABLE {name} {listed}USING {fmt} LOCATION '{escaped}'")
