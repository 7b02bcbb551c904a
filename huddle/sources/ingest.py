"""Turn landing files into catalog tables backed by Parquet.

The ingest notebook's steps, made safe to rerun: read a file with the
header and type-inference switches, overwrite the table's stored data
under a separate output root, then drop and re-register the table in a
namespace. Names are checked before anything is written.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from huddle.config import run_dir
from huddle.sources.alike import alike_files, file_id, many_paths
from huddle.sources.catalog import ensure_database, is_identifier, quote, register_external_table
from huddle.sources.escaped_csv import read_escaped_csv
from huddle.sources.landing import KNOWN_FORMATS, data_record_count, eligible, extension, list_folder, with_problems
from huddle.sources.store import write_table


FOLDER_FORMATS = (*KNOWN_FORMATS, "parquet", "orc")
AT_ONCE = 8         # groups of files read at the same time


def _copy_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for source, target in zip(batch["source"], batch["target"]):
            store, place = fs.FileSystem.from_uri(target)
            store.create_dir(place.rsplit("/", 1)[0], recursive=True)
            fs.copy_files(source, target)
        yield batch


def _visible(spark: SparkSession, paths: list[str]) -> list[str]:
    """The paths, with that of a copy where the name begins with an underscore: Spark's readers skip such files."""
    copies = {}
    for path in paths:
        name = path.rsplit("/", 1)[-1]
        if name.startswith("_") and "=" not in name:
            copies[path] = f"{run_dir(spark, 'renamed-files')}/file{name}"
    if copies:
        pairs = [[re.sub("^(file:)?/+", "file:///", p) for p in pair] for pair in copies.items()]
        spark.createDataFrame(pairs, "source string, target string").mapInPandas(_copy_files, "source string, target string").count()
    return [copies.get(p, p) for p in paths]


def read_file(spark: SparkSession, path: str | list[str], file_type: str = "csv", infer_schema: bool = True,
              header: bool = True, sep: str = ",", schema=None, mode: str = "PERMISSIVE", escaped: bool = False,
              whole_files: bool = True) -> DataFrame:
    """Read a landing file, or several with the same columns. CSV takes header, inference, separator and parse-mode switches;
    JSON is read as JSON lines; other Spark formats are read as they are. ``escaped`` CSV files
    are in the dialect of :mod:`huddle.sources.escaped_csv` and need a ``schema``.

    Plain CSV files are read whole, one per task: read in pieces, Spark drops records that
    hold only blanks. Very large files without such records can go without ``whole_files``."""
    fmt = file_type.lower()
    if escaped and fmt == "csv":
        return read_escaped_csv(spark, _visible(spark, [path] if isinstance(path, str) else path), schema, mode)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = (reader.option("header", str(header).lower())
                  .option("inferSchema", str(infer_schema).lower() if schema is None else "false")
                  .option("sep", sep).option("escape", '"').option("multiLine", str(whole_files).lower()))
    if fmt in ("csv", "json"):
        reader = reader.option("mode", mode)
    return reader.load(_visible(spark, [path] if isinstance(path, str) else path))


def ingest_file(spark: SparkSession, path: str, table: str, output_root: str, database: str,
                file_type: str = "csv", infer_schema: bool = True, header: bool = True,
                sep: str = ",", view: str | None = None, schema=None, mode: str = "PERMISSIVE", escaped: bool = False) -> DataFrame:
    """Read ``path``, replace the table's stored data, re-register it; returns the table.

    ``schema`` declares the column types instead of inferring them.
    ``view`` optionally also names the freshly read data as a temporary view.
    """
    if not is_identifier(table):
        raise ValueError(f"table name {table!r} is not a valid identifier")
    location = f"{output_root.rstrip('/')}/{table}"
    data = read_file(spark, path, file_type, infer_schema, header, sep, schema, mode, escaped)
    if view:
        data.createOrReplaceTempView(view)
    write_table(data, location)
    register_external_table(spark, database, table, location)
    return spark.table(f"`{database}`.`{table}`")


def read_alike(spark: SparkSession, paths: list[str], file_type: str = "csv", infer_schema: bool = True, mode: str = "PERMISSIVE") -> DataFrame:
    """Read a group of :func:`huddle.sources.alike.alike_files`, with the columns and types that each of them has."""
    # Spark infers whole CSV files in one task; one file has the types of all.
    schema = read_file(spark, paths[0], file_type, infer_schema, mode=mode).schema if file_type == "csv" else None
    return read_file(spark, paths, file_type, schema=schema, mode=mode)


class StoredFile(NamedTuple):
    location: str       # of its rows as Parquet; not there if it has none
    schema: StructType


def store_files(spark: SparkSession, paths: list[str], output_root: str, file_type: str = "csv", infer_schema: bool = True,
                mode: str = "PERMISSIVE") -> dict[str, StoredFile]:
    """Store each CSV or JSON-lines file as a Parquet folder of its own, with the columns and types of that file.

    Files that are alike are read and written together, so the number of jobs
    follows that of different layouts, not that of files.
    """
    shown = dict(zip(_visible(spark, paths), paths))

    def store(numbered) -> dict[str, StoredFile]:
        k, files = numbered
        data = read_alike(spark, [f.path for f in files], file_type, infer_schema, mode)
        column = "source_file"
        while column in (c.lower() for c in data.columns):
            column += "_"
        target = f"{output_root.rstrip('/')}/{file_type.lower()}-{k}"
        data.withColumn(column, file_id()).write.mode("overwrite").partitionBy(column).parquet(target)
        return {shown[f.path]: StoredFile(f"{target}/{column}={f.file_id}", data.schema) for f in files}

    groups = alike_files(spark, list(shown), file_type)
    with many_paths(spark), ThreadPoolExecutor(AT_ONCE) as pool:
        return {path: stored for group in pool.map(store, enumerate(groups)) for path, stored in group.items()}


def plan_folder_ingest(listing: DataFrame, formats: tuple[str, ...] = KNOWN_FORMATS) -> DataFrame:
    """Decide the outcome of every listing entry, one folder per run.

    status: skipped (not eligible, or of none of the ``formats``), error (invalid
    table name, or a stem shared ignoring case with another such entry
    of the folder), blocked (other such entries of a folder that holds
    an error; nothing of that folder is written) or ingested. ``row_count`` is
    null where the listing holds no text.
    """
    # Records are counted first, so that no text is shuffled.
    counts = data_record_count(F.lower(extension())) if "content" in listing.columns else F.lit(None)
    listing = listing.withColumn("records", counts).drop("content")
    checked = with_problems(listing, formats).select("path", "stem", "ext", "known", "problems")
    decided = listing.join(checked, "path", "left")
    is_error = F.col("known") & (F.size(F.array_remove("problems", "unknown_format")) > 0)
    folder_has_error = F.max(F.when(is_error, 1).otherwise(0)).over(Window.partitionBy("folder"))
    status = (F.when(F.col("known").isNull() | ~F.col("known"), "skipped")
              .when(is_error, "error")
              .when(folder_has_error == 1, "blocked")
              .otherwise("ingested"))
    out = decided.withColumn("status", status)
    return out.select("folder", "path", "name", F.col("stem").alias("table_name"), "status", "ext",
                      F.when(F.col("status") == "ingested", F.col("records")).cast("bigint").alias("row_count"),
                      "modified_at" if "modified_at" in listing.columns else F.lit(None).alias("modified_at"))


def ingest_folders(spark: SparkSession, listing: DataFrame, output_root: str, database: str, location_prefix: str = "",
                   formats: tuple[str, ...] = KNOWN_FORMATS, schemas: dict | None = None,
                   mode: str = "PERMISSIVE", escaped: bool = False) -> DataFrame:
    """Ingest every eligible file of each listed folder; report each entry.

    Every file reported as ingested is read and written. Folders count as runs in path
    order: a later one's table replaces that of an earlier one, so the catalog
    ends with the last. Files are read from ``location_prefix + path``; tables are
    stored below ``output_root/tables`` and the report at ``output_root/report``.
    ``schemas`` declares columns by table name; other tables have theirs inferred.
    """
    ensure_database(spark, database)
    root = output_root.rstrip("/")
    report = write_table(plan_folder_ingest(listing, formats), f"{root}/report")
    # One row per file: listing metadata only.
    files = sorted(report.where(F.col("status") == "ingested").select("folder", "path", "table_name", "ext").collect())

    def declared(r) -> bool:
        return r.table_name in (schemas or {}) or r.ext not in KNOWN_FORMATS or (escaped and r.ext == "csv")

    stored: dict[str, StoredFile] = {}
    for ext in KNOWN_FORMATS:
        paths = [location_prefix + r.path for r in files if r.ext == ext and not declared(r)]
        stored |= store_files(spark, paths, f"{root}/tables/inferred", ext, mode=mode)

    def ingest(entries: list) -> None:
        for r in entries:
            if declared(r):
                ingest_file(spark, location_prefix + r.path, r.table_name, f"{root}/tables", database, file_type=r.ext,
                            schema=(schemas or {}).get(r.table_name), mode=mode, escaped=escaped)
        if not declared(r):
            location, schema = stored[location_prefix + r.path]
            register_external_table(spark, database, r.table_name, location, schema=schema)

    tables: dict[str, list] = {}
    for r in files:
        tables.setdefault(r.table_name.lower(), []).append(r)
    with ThreadPoolExecutor(AT_ONCE) as pool:
        list(pool.map(ingest, tables.values()))
    return report.select("folder", "path", "name", "table_name", "status", "row_count")


def ingest_folder(spark: SparkSession, folder: str, output_root: str, database: str, schemas: dict | None = None,
                  mode: str = "PERMISSIVE", escaped: bool = False) -> DataFrame:
    """Turn each CSV, JSON, Parquet and ORC entry that lies directly in ``folder`` into a table; report each entry.

    An entry is a file, or a folder of part files named like one. ``schemas`` declares
    columns by table name, ``escaped`` says that CSV files are in the dialect that loses nothing.
    """
    return ingest_folders(spark, list_folder(spark, folder, FOLDER_FORMATS), output_root, database, formats=FOLDER_FORMATS,
                          schemas=schemas, mode=mode, escaped=escaped)


def inferred_columns(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Inferred columns of CSV files: (path, position, column_name, data_type, rows).

    ``files`` maps the path to report to the one to read. Each file has its own header
    and types; files that are alike are read together, and only these columns reach
    the Spark driver. A file with no columns has no rows here.
    """
    paths = sorted(files)
    names: dict[str, list[str]] = {}
    for path, shown in zip(paths, _visible(spark, [files[p] for p in paths])):
        names.setdefault(shown, []).append(path)

    def columns(group: list) -> list[tuple]:
        data = read_alike(spark, [f.path for f in group])
        rows = {r.file: r["count"] for r in data.groupBy(file_id().alias("file")).count().collect()}
        return [(path, k, c.name, c.dataType.simpleString(), rows.get(f.file_id, 0))
                for f in group for path in names[f.path] for k, c in enumerate(data.schema.fields, 1)]

    groups = alike_files(spark, list(names))
    with many_paths(spark), ThreadPoolExecutor(AT_ONCE) as pool:
        found = sorted(row for rows in pool.map(columns, groups) for row in rows)
    return spark.createDataFrame(found, "path string, position int, column_name string, data_type string, rows long")


def json_values(spark: SparkSession, listing: DataFrame, location_prefix: str = "") -> DataFrame:
    """Every value of the listed JSON-lines files, as text: (path, field, data_type, value).

    Files whose first records have the same keys are read together, so they share
    their inferred types. They are read from ``location_prefix + path``.
    """
    keys = F.array_sort(F.transform(F.json_object_keys(F.split("content", r"\r?\n")[0]), F.lower))
    files = (listing.where(eligible() & (F.lower(extension()) == "json") & F.col("content").isNotNull())
             .select("path", "name", keys.alias("keys")).collect())
    groups: dict[tuple, list[str]] = {}
    for r in files:     # a file that is read from a copy stays alone: the copy's name says nothing of its path
        groups.setdefault((*(r["keys"] or []), r.path if r.name.startswith("_") else ""), []).append(r.path)
    root = "/" + location_prefix.lstrip("/") if location_prefix else ""
    parts = []
    for _, paths in sorted(groups.items()):
        data = read_file(spark, [location_prefix + p for p in paths], "json")
        if not data.columns:
            continue
        read_from = F.regexp_replace(F.input_file_name(), "^file:/+", "/")
        cells = F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("field"), F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(quote(f.name)).cast("string").alias("value")) for f in data.schema.fields]))
        path = F.lit(paths[0]) if len(paths) == 1 else F.substr("place", F.lit(len(root) + 1))
        parts.append(data.select(read_from.alias("place"), cells.alias("cell"))
                     .select(path.alias("path"), "cell.field", "cell.data_type", "cell.value"))
    empty = spark.createDataFrame([], "path string, field string, data_type string, value string")
    return reduce(DataFrame.unionByName, parts) if parts else empty


def replace_table_each(spark: SparkSession, paths: list[str], table: str, output_root: str,
                       database: str, infer_schema: bool = True) -> DataFrame:
    """Ingest the files one after another into one table, each replacing all rows and columns.

    The files' rows are stored first, those of many files at a time. Then, in the given
    order, each file's rows take the place of the table's and the table is registered
    anew, so reads after the last ingest see only the last file.
    """
    if not is_identifier(table):
        raise ValueError(f"table name {table!r} is not a valid identifier")
    if not paths:
        raise ValueError("no files to ingest")
    stored = store_files(spark, paths, f"{output_root.rstrip('/')}/{table}", infer_schema=infer_schema)
    for path in paths:
        location, schema = stored[path]
        register_external_table(spark, database, table, location, schema=schema)
    return spark.table(f"{quote(database)}.{quote(table)}")


__all__ = ["KNOWN_FORMATS", "read_file", "ingest_file", "store_files", "inferred_columns", "plan_folder_ingest", "ingest_folders",
           "ingest_folder", "json_values", "replace_table_each"]
