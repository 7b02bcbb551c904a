"""Landing listings, CSV text parsing and file ingest."""

import csv
import os
import re
import shutil
import tempfile

import duckdb
import pytest
from huddle.sources import ingest


def _brute_csv(folder):
    rows = duckdb.sql(f"select path, name, size, is_dir, content from '{folder}/landing_files.parquet'").fetchall()
    long, ragged = [], []
    for path, name, size, is_dir, content in rows:
        parts = name.split(".")
        if is_dir or size <= 0 or len(parts) != 2 or parts[1].lower() != "csv" or content is None:
            continue
        lines = [x for x in re.split(r"\r?\n", content) if x != ""]
        if not lines:
            continue
        recs = list(csv.reader(lines))
        head = recs[0]
        for i, r in enumerate(recs[1:], 1):
            if len(r) != len(head):
                ragged.append((path, i, len(r), len(head)))
            for j, h in enumerate(head):
                v = r[j] if j < len(r) else None
                long.append((path, i, j + 1, h or None, v if v != "" else None))
    return sorted(long), sorted(ragged)


def _write(root, rel, text, mode="w"):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode, newline="") as f:
        f.write(text)
    return path


def test_folder_ingest_outcomes(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="landing-out-")
    _write(root, "w1/player.csv", "PLAYER_NAME,TEAM_ID\nA,1\nB,2\n\n")
    _write(root, "w1/header_only.csv", "PLAYER_NAME,TEAM_ID\n")
    _write(root, "w1/empty.csv", "")
    _write(root, "w1/a.b.csv", "X\n1\n")
    _write(root, "w1/notes.json", '{"team_id": 1}\n{"team_id": 2}\n')
    _write(root, "w1/README", "text\n")
    _write(root, "w2/t.csv", "X\n1\n")
    _write(root, "w2/t.json", '{"X": 1}\n')
    _write(root, "w3/a-b.csv", "X\n1\n")
    _write(root, "w3/ok.csv", "X\n1\n")
    rows = []
    for dirpath, dirnames, filenames in os.walk(root):
        for n in filenames:
            p = os.path.join(dirpath, n)
            with open(p) as f:
                rows.append((p[len(root):], dirpath[len(root):] + "/", n, os.path.getsize(p), False, f.read()))
    listing = spark.createDataFrame(rows, "path string, folder string, name string, size long, is_dir boolean, content string")
    report = {r.path: r for r in ingest.ingest_folders(spark, listing, out, "landing_test", root).collect()}
    status = {os.path.basename(p): (r.status, r.row_count) for p, r in report.items()}
    assert status["player.csv"] == ("ingested", 2)
    assert status["header_only.csv"] == ("ingested", 0)
    assert status["empty.csv"][0] == "skipped"
    assert status["a.b.csv"][0] == "skipped" and status["README"][0] == "skipped"
    assert status["notes.json"] == ("ingested", 2)
    assert status["t.csv"][0] == "error" and status["t.json"][0] == "error"
    assert status["a-b.csv"][0] == "error" and status["ok.csv"][0] == "blocked"
    assert spark.table("landing_test.player").count() == 2
    assert spark.table("landing_test.notes").count() == 2
    tables = {r.tableName for r in spark.sql("SHOW TABLES IN landing_test").collect()}
    assert "t" not in tables and "ok" not in tables
    # A rerun leaves the same tables.
    ingest.ingest_folders(spark, listing, out, "landing_test", root)
    assert spark.table("landing_test.player").count() == 2


def test_overwrite_replaces_rows_and_schema(spark):
    root = tempfile.mkdtemp(prefix="weekly-")
    first = _write(root, "w1/player.csv", "A,B\n1,2\n3,4\n")
    second = _write(root, "w2/player.csv", "C\n5\n")
    t = ingest.replace_table_each(spark, [first, second], "player", root + "/out", "weekly_test")
    assert t.columns == ["C"] and t.count() == 1
    assert spark.table("weekly_test.player").count() == 1


def test_read_file_switches(spark):
    root = tempfile.mkdtemp(prefix="read-")
    p = _write(root, "x.csv", "ID,T\n007,12:30\n")
    typed = ingest.read_file(spark, p)
    strings = ingest.read_file(spark, p, infer_schema=False)
    raw = ingest.read_file(spark, p, header=False, infer_schema=False)
    assert dict(typed.dtypes)["ID"] == "int"
    assert strings.first().ID == "007"
    assert raw.columns == ["_c0", "_c1"] and raw.count() == 2


def test_ingest_file_can_name_a_view(spark):
    root = tempfile.mkdtemp(prefix="view-")
    p = _write(root, "w/team_lookup.csv", "team_id,team_short\n1,AAA\n2,BBB\n")
    table = ingest.ingest_file(spark, p, "team_lookup", root + "/out", "view_test", view="latest_drop")
    assert table.count() == 2
    assert spark.table("latest_drop").count() == 2
    assert spark.sql("SELECT team_short FROM view_test.team_lookup WHERE team_id = 2").first()[0] == "BBB"


def test_csv_records_in_both_readers(spark, tmp_path):
    from huddle.functions.csvtext import fields
    from pyspark.sql import functions as F
    long = "x" * 200_000
    cases = {',x,y': [None, "x", "y"], '"",b': [None, "b"], '"say ""hi"", you",2': ['say "hi", you', "2"], f'"{long}",1': [long, "1"],
             ",": [None, None], "a": ["a"]}
    df = spark.createDataFrame([(r,) for r in cases], "r string").select("r", fields(F.col("r")).alias("f"))
    assert {r.r: r.f for r in df.collect()} == cases
    (tmp_path / "a.csv").write_text('t,n\n"say ""hi"", you",2\n')
    assert [tuple(r) for r in ingest.read_file(spark, str(tmp_path / "a.csv")).collect()] == [('say "hi", you', 2)]
    typed = ingest.read_file(spark, str(tmp_path / "a.csv"), schema="t string, n string")
    assert typed.first().n == "2"
    (tmp_path / "b.csv").write_text("only,header\n")
    found = ingest.inferred_columns(spark, {"b": str(tmp_path / "b.csv"), "a": str(tmp_path / "a.csv")}).collect()
    assert [(r.path, r.column_name, r.data_type, r.rows) for r in found] == [
        ("a", "t", "string", 1), ("a", "n", "int", 1), ("b", "only", "string", 0), ("b", "header", "string", 0)]


def test_records_of_blanks_are_kept(spark, tmp_path):
    # Made up: the second record is one blank, the third a header's twin.
    text = "NAME,YARDS\n a ,1\n \nNAME,YARDS\n\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "blanks.csv").write_text(text)
    rows = ingest.read_file(spark, str(tmp_path / "in" / "blanks.csv")).collect()
    assert [tuple(r) for r in rows] == [(" a ", "1"), (" ", None), ("NAME", "YARDS")]
    listing = spark.createDataFrame([("/in/blanks.csv", "/in/", "blanks.csv", len(text), False, text)],
                                    "path string, folder string, name string, size long, is_dir boolean, content string")
    report = ingest.ingest_folders(spark, listing, str(tmp_path / "out"), "blanks_test", str(tmp_path)).first()
    assert report.row_count == spark.table("blanks_test.blanks").count() == 3


def _jobs(spark, action):
    """What ``action`` returns, and how many Spark jobs it took."""
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    return action(), len(set(tracker.getJobIdsForGroup(None)) - before)


def test_types_of_many_files_take_few_jobs(spark, tmp_path):
    # Made-up values that Spark's type inference treats in different ways.
    values = ["7", "12345678901", "1.5", '"1,000"', " 7", "NaN", "true", "2020-01-05", "2020-01-05 10:11:12", "12:30", "31:12", "word", ""]
    files = {}
    for i in range(60):
        path = tmp_path / f"drop {i}.csv"
        path.write_text(f"A,B\n{values[i % 13]},x\n{values[i % 2 * i % 13]},y\n")
        files[f"{i:02}"] = str(path)
    found, jobs = _jobs(spark, lambda: ingest.inferred_columns(spark, files).collect())
    alone = [(k, f.name, f.dataType.simpleString(), 2) for k, p in files.items() for f in ingest.read_file(spark, p).schema]
    assert [(r.path, r.column_name, r.data_type, r.rows) for r in found] == alone
    _, twice = _jobs(spark, lambda: ingest.inferred_columns(spark, files | {
        f"again {k}": _write(tmp_path, f"again/{k}.csv", open(p).read()) for k, p in files.items()}).collect())
    assert twice < jobs + 10


def test_many_folders_take_few_jobs(spark, tmp_path):
    rows = []
    for i in range(40):
        for name, text in (("games.csv", f"ID,NAME\n{i},a\n"), ("notes.json", f'{{"n": {i}}}\n')):
            _write(tmp_path, f"in/w{i:02}/{name}", text)
            rows.append((f"/in/w{i:02}/{name}", f"/in/w{i:02}/", name, len(text), False, text))
    _write(tmp_path, "in/w99/games.csv", "LAST\n")
    rows.append(("/in/w99/games.csv", "/in/w99/", "games.csv", 5, False, "LAST\n"))
    listing = spark.createDataFrame(rows, "path string, folder string, name string, size long, is_dir boolean, content string")
    report, jobs = _jobs(spark, lambda: ingest.ingest_folders(spark, listing, str(tmp_path / "out"), "many_test", str(tmp_path)).collect())
    assert {r.status for r in report} == {"ingested"} and jobs < 60
    assert spark.table("many_test.games").columns == ["LAST"] and spark.table("many_test.games").count() == 0
    assert [tuple(r) for r in spark.table("many_test.notes").collect()] == [(39,)]


def test_weekly_files_take_few_jobs(spark, tmp_path):
    paths = [_write(tmp_path, f"w{i}/player.csv", f"ID,NAME\n{i},a\n") for i in range(40)]
    table, jobs = _jobs(spark, lambda: ingest.replace_table_each(spark, paths[::-1], "player", str(tmp_path / "out"), "many_weeks"))
    assert [tuple(r) for r in table.collect()] == [(0, "a")] and jobs < 40
