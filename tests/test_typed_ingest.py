"""Ingest with declared columns: nothing may change, and what doesn't fit is set aside. All rows are made up for the tests."""

import csv
import datetime as dt
import math
import re

import duckdb
import pytest
from pyspark.sql.types import StructType

from huddle.config import run_dir
from huddle.operators.columns import column_counts
from huddle.sources import ingest
from huddle.sources.checked import checked_records, store_checked
from huddle.sources.escaped_csv import read_escaped_csv, write_escaped_csv

TEXTS = [None, "", " ", "  x ", '"', '""', 'a "b", c', "\\", r"\N", r"\n", "\\\n", "a\nb", "\r\n", "\r", ",", "é", "é", "NULL", "#x", "\t", "\\\\n"]


def _rows():
    stamp = dt.datetime(2024, 3, 10, 1, 2, 3, 123456)
    numbers = [None, float("nan"), float("inf"), -0.0, 0.1, 1e300, -5.0]
    return [(k, t, numbers[k % 7], None if k % 5 == 0 else stamp + dt.timedelta(microseconds=k), None if k % 3 else stamp.date(), t)
            for k, t in enumerate(TEXTS)]


SCHEMA = "id long, `a text` string, number double, at timestamp, day date, last string"


def _exact(rows):
    return sorted(tuple("nan" if isinstance(v, float) and math.isnan(v) else repr(v) for v in r) for r in rows)


def test_escaped_csv_loses_nothing(spark):
    rows, out = spark.createDataFrame(_rows(), SCHEMA).repartition(3), run_dir(spark, "escaped")
    write_escaped_csv(rows, f"{out}/all")
    assert _exact(read_escaped_csv(spark, f"{out}/all", rows.schema).collect()) == _exact(_rows())
    write_escaped_csv(rows.select("last"), f"{out}/one")       # a record can be one blank
    assert _exact(read_escaped_csv(spark, f"{out}/one", "last string").collect()) == _exact((t,) for t in TEXTS)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_escaped_csv(spark, f"{out}/all", SCHEMA.replace("`a text` string", "`a text` int")).collect()


@pytest.mark.parametrize("fmt", ["csv", "parquet", "orc", "json"])
def test_folder_entries_of_several_part_files(spark, fmt):
    root = run_dir(spark, "parts")
    rows = spark.createDataFrame(_rows(), SCHEMA.replace("`a text`", "text")).repartition(3)
    if fmt == "csv":
        write_escaped_csv(rows, f"{root}/games.csv")
    else:
        rows.write.options(**({"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"} if fmt == "json" else {})).format(fmt).save(f"{root}/games.{fmt}")
    report = ingest.ingest_folder(spark, root, f"{root}-out", f"parts_{fmt}", {"games": rows.schema}, "FAILFAST", escaped=True).collect()
    assert [(r.name, r.status) for r in report] == [(f"games.{fmt}", "ingested")]
    stored = spark.table(f"parts_{fmt}.games")
    assert stored.dtypes == rows.dtypes and _exact(stored.collect()) == _exact(_rows())


def test_column_counts(spark):
    rows = spark.createDataFrame([(1, "a", float("nan")), (1, "a ", float("nan")), (None, None, 0.5)], "n int, `t t` string, x double")
    assert [tuple(r) for r in column_counts(rows).collect()] == [
        ("n", "int", 3, 1, 1), ("t t", "string", 3, 1, 2), ("x", "double", 3, 0, 2)]
    assert [r.rows for r in column_counts(rows.limit(0)).collect()] == [0, 0, 0]


COLUMNS = StructType().add("NAME", "string").add("CODE", "string").add("YARDS", "integer")


def test_checked_records(spark):
    text = ('NAME,CODE,YARDS\r\n"Doe, J ",007,-5\n \n,,\nA,1,2147483647\nA,1,2147483648\nA,1,1.5\nA,1,+1\nA,1, 1\nA,1\nA,1,2,3\n"","",""\nA,1,٣')
    files = [("/a/p.csv", "p.csv", len(text), False, text), ("/b/p.csv", "p.csv", 30, False, "NAME,YARDS,CODE\na,1,2"),
             ("/c/p.csv", "p.csv", 15, False, "NAME,CODE,YARDS"), ("/d/p.csv", "p.csv", 9, False, "name,CODE,YARDS\nA,1,1")]
    listing = spark.createDataFrame(files, "path string, name string, size long, is_dir boolean, content string")
    root = run_dir(spark, "checked")
    stored = store_checked(spark, checked_records(listing, COLUMNS), f"{root}/records", "checked", "yards")
    right = {(1, "Doe, J ", "007", -5), (3, None, None, None), (4, "A", "1", 2147483647), (11, None, None, None)}
    assert {tuple(r)[1:] for r in spark.table("checked.yards").select("path", "record", *COLUMNS.names).collect()} == right
    wrong = {(r.path, r.record): r.fields for r in spark.table("checked.yards_rejected").collect()}
    assert set(wrong) == {("/a/p.csv", k) for k in (2, 5, 6, 7, 8, 9, 10, 12)} | {("/b/p.csv", 1), ("/d/p.csv", 1)}
    assert wrong["/a/p.csv", 2] == [" "] and wrong["/a/p.csv", 10] == ["A", "1", "2", "3"]
    assert stored.count() == 14 and all(r.NAME is None for r in stored.where("rejected").collect())
    store_checked(spark, checked_records(listing.where("path = '/c/p.csv'"), COLUMNS), f"{root}/none", "checked", "none")
    assert spark.table("checked.none").count() == spark.table("checked.none_rejected").count() == 0
