"""Streaming jobs: restart from checkpoint, exactly-once sinks, equality with batch."""

import os
import tempfile
import time
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from huddle.operators.merge import merge_by_key, part_locations, read_merged
from huddle.sources.tables import read_table
from huddle.streaming import jobs
from oracle import data_dir


def _feed(spark, table, parts):
    root = tempfile.mkdtemp(prefix="feed-")
    src = os.path.join(root, "feed")
    df = read_table(spark, data_dir("sf0.001"), table)
    col = "loaded_at"
    cuts = df.select(F.percentile_approx(col, [i / parts for i in range(1, parts)]).alias("q")).first().q
    bounds = [None] + list(cuts) + [None]
    pieces = []
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col(col) > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (F.col(col) <= bounds[i + 1])
        pieces.append(df.where(cond))
    return root, src, pieces, df


def test_upsert_stream_survives_restart(spark):
    root, src, pieces, df = _feed(spark, "game_stats", 3)
    target, ckpt = os.path.join(root, "current"), os.path.join(root, "ckpt")
    for p in pieces[:2]:
        p.write.mode("append").parquet(src)
    jobs.upsert_stream(spark, src, target, ckpt)
    pieces[2].write.mode("append").parquet(src)
    jobs.upsert_stream(spark, src, target, ckpt)  # restart: only the new file
    got = read_merged(spark, target)
    latest = Window.partitionBy("game_id", "home_away").orderBy(F.desc("loaded_at"), F.desc("stat_id"))
    want = df.withColumn("r", F.row_number().over(latest)).where("r = 1").drop("r")
    assert got.count() == want.count()
    assert got.select(*df.columns).exceptAll(want).count() == 0


def test_merge_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="merge-")
    df = read_table(spark, data_dir("odd"), "game_stats")
    target = os.path.join(root, "t")
    merge_by_key(df, target, ["game_id", "home_away"], ["loaded_at", "stat_id"], jobs.GAME_MONTH)
    once = read_merged(spark, target).cache()
    assert once.count() == df.select("game_id", "home_away").distinct().count()
    merge_by_key(df, target, ["game_id", "home_away"], ["loaded_at", "stat_id"], jobs.GAME_MONTH)
    twice = read_merged(spark, target)
    assert twice.count() == once.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_dedup_stream_emits_each_line_once_across_restart(spark):
    root, src, pieces, df = _feed(spark, "player", 2)
    sink, ckpt = os.path.join(root, "lines"), os.path.join(root, "ckpt")
    pieces[0].write.mode("append").parquet(src)
    jobs.dedup_stream(spark, src, sink, ckpt)
    # Resend every line of the first delivery again, then the second delivery.
    pieces[0].write.mode("append").parquet(src)
    pieces[1].write.mode("append").parquet(src)
    jobs.dedup_stream(spark, src, sink, ckpt)
    out = spark.read.parquet(sink)
    assert out.count() == df.select("line_id").distinct().count()
    assert out.groupBy("line_id").count().where("count > 1").count() == 0


def test_merge_raises_what_it_cannot_read(spark, tmp_path):
    target, batch = str(tmp_path / "table"), spark.createDataFrame([(1, 1)], "k int, at int")
    merge_by_key(batch, target, ["k"], ["at"], "k")
    stored = tmp_path / "table" / part_locations(spark, target)[1]
    for file in stored.iterdir():
        file.write_text("not a Parquet file")       # deliberately damaged, made up for this test
    with pytest.raises(Exception):
        merge_by_key(batch, target, ["k"], ["at"], "k")
    assert part_locations(spark, target) == {1: str(stored.relative_to(target))}


def test_merge_writes_only_the_parts_it_touches(spark, tmp_path):
    target, columns = str(tmp_path / "table"), "k int, at int, x string"
    merge_by_key(spark.createDataFrame([], columns), target, ["k"], ["at"], "k div 10")
    assert read_merged(spark, target).collect() == []
    merge_by_key(spark.createDataFrame([(1, 1, "a"), (11, 1, "b"), (12, 5, "c"), (None, 1, "d")], columns),
                 target, ["k"], ["at"], "k div 10")
    before = part_locations(spark, target)
    merge_by_key(spark.createDataFrame([(11, 2, "new"), (12, 4, "late"), (25, 1, "e")], columns),
                 target, ["k"], ["at"], "k div 10")
    after = part_locations(spark, target)
    assert {p for p in after if after[p] != before.get(p)} == {1, 2}
    assert {tuple(r) for r in read_merged(spark, target).collect()} == {
        (1, 1, "a"), (11, 2, "new"), (12, 5, "c"), (None, 1, "d"), (25, 1, "e")}


def test_merge_stopped_before_its_last_step_changes_nothing(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "table")
    merge_by_key(spark.createDataFrame([(1, 1), (2, 1)], "k int, at int"), target, ["k"], ["at"], "k")
    batch = spark.createDataFrame([(1, 2), (3, 1)], "k int, at int")
    with monkeypatch.context() as patch:
        def stop(*args, **options):
            raise KeyboardInterrupt
        patch.setattr(type(spark), "createDataFrame", stop)     # the list of parts is built last
        with pytest.raises(KeyboardInterrupt):
            merge_by_key(batch, target, ["k"], ["at"], "k")
    assert len(list((tmp_path / "table" / "files").iterdir())) == 2
    assert sorted(map(tuple, read_merged(spark, target).collect())) == [(1, 1), (2, 1)]
    merge_by_key(batch, target, ["k"], ["at"], "k")
    assert sorted(map(tuple, read_merged(spark, target).collect())) == [(1, 2), (2, 1), (3, 1)]


def _forget_last_commit(progress):
    commits = os.path.join(progress, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_keyed_streams_replay_their_last_batch(spark):
    root, src, pieces, df = _feed(spark, "game_stats", 2)
    for p in pieces:
        p.coalesce(1).write.mode("append").parquet(src)
    current, firsts, result = (os.path.join(root, n) for n in ("current", "firsts", "result"))
    run = [lambda: jobs.upsert_stream(spark, src, current, f"{root}/a", files_per_batch=1),
           lambda: jobs.first_delivery_points_stream(spark, src, firsts, result, f"{root}/b", files_per_batch=1)]
    read = [lambda: read_merged(spark, current), lambda: jobs.latest_result(spark, result)]
    for start, table, checkpoint in zip(run, read, "ab"):
        start()
        before = sorted(map(str, table().collect()))
        _forget_last_commit(f"{root}/{checkpoint}/progress")
        start()
        assert sorted(map(str, table().collect())) == before


def test_top_k_stream_replays_its_last_batch(spark):
    root, src, pieces, df = _feed(spark, "player", 3)
    teams = read_table(spark, data_dir("sf0.001"), "team_lookup")
    result, checkpoint = os.path.join(root, "top"), os.path.join(root, "ckpt")
    for p in pieces:
        p.coalesce(1).write.mode("append").parquet(src)
        jobs.team_top_k_stream(spark, src, teams, result, checkpoint)
    before = sorted(map(str, jobs.latest_result(spark, result).collect()))
    _forget_last_commit(os.path.join(checkpoint, "progress"))
    jobs.team_top_k_stream(spark, src, teams, result, checkpoint)
    assert sorted(map(str, jobs.latest_result(spark, result).collect())) == before


def test_weekly_points_drop_only_what_is_too_late(spark, tmp_path):
    source, sink = str(tmp_path / "feed"), str(tmp_path / "weeks")
    # Made-up deliveries, a file each; the game of 3 January comes after its week was closed.
    deliveries = [[(1, "2020-01-02", 10)], [(2, "2020-01-10", 20), (3, "2020-01-02", 30)], [(4, "2020-03-05", 7)],
                  [(6, "2020-03-06", 9)], [(5, "2020-01-03", 99), (7, "2020-06-01", 1)]]
    for rows in deliveries:
        (spark.createDataFrame(rows, "game_id long, day string, points_scored int")
         .selectExpr("game_id", "'H' as home_away", "date(day) as game_date", "points_scored")
         .coalesce(1).write.mode("append").parquet(source))
    jobs.weekly_points_watermarked_stream(spark, source, sink, str(tmp_path / "checkpoint"))
    weeks = spark.read.parquet(sink).orderBy("week_start").select("lines", "avg_points").collect()
    assert list(map(tuple, weeks)) == [(2, 20.0), (1, 20.0), (2, 8.0)]


def test_landing_stream_takes_every_file_once(spark, tmp_path):
    source, sink, checkpoint = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "checkpoint")

    def deliver(name, text, age=0):
        (source / name).parent.mkdir(parents=True, exist_ok=True)
        (source / name).write_text(text)
        then = time.time() - age
        os.utime(source / name, (then, then))

    def landed():
        jobs.landing_csv_stream(spark, str(source), sink, checkpoint)
        rows = spark.read.parquet(sink).collect()
        return Counter((r.table_name, os.path.relpath(r.source_path, source), r.record, r["values"] and tuple(r["values"])) for r in rows)

    deliver("week1/_x.csv", "A,B\n1,2\n 3,\n")
    deliver("week1/player.CSV", "A\r\n7\r\n")
    for name, text in (("a.b.csv", "A\n1\n"), ("notes.txt", "A\n1\n"), ("1x.csv", "A\n1\n"), ("empty.csv", "")):
        deliver(name, text)
    first = landed()
    assert first == {("_x", "week1/_x.csv", 1, ("1", "2")): 1, ("_x", "week1/_x.csv", 2, (" 3", None)): 1, ("player", "week1/player.CSV", 1, ("7",)): 1}
    deliver("_y.csv", "A\n")
    deliver("week0/_x.csv", "A\n5\n", age=600)     # appears late, with an earlier time than files already seen
    second = landed()       # a new query goes on from the checkpoint
    assert second - first == {("_y", "_y.csv", None, None): 1, ("_x", "week0/_x.csv", 1, ("5",)): 1} and first - second == {}
    _forget_last_commit(checkpoint)
    assert landed() == second


def test_team_averages_read_only_touched_months(spark, tmp_path):
    source, target, result = (str(tmp_path / n) for n in ("feed", "firsts", "result"))

    def deliver(*rows):     # made-up games: (game_id, stat_id, team_id, points_scored)
        (spark.createDataFrame([(g, "H", s, t, p) for g, s, t, p in rows], "game_id long, home_away string, stat_id long, team_id int, points_scored int")
         .withColumn("loaded_at", F.timestamp_seconds("stat_id")).coalesce(1).write.mode("append").parquet(source))
        jobs.first_delivery_points_stream(spark, source, target, result, str(tmp_path / "checkpoint"))
        return {r.team_id: (r.games, r.avg_points) for r in jobs.latest_result(spark, result).collect()}

    may, june = 20240501000001, 20240601000001
    assert deliver((may, 5, 1, 10), (may + 1, 5, 2, 7), (june, 5, 1, 20)) == {1: (2, 15.0), 2: (1, 7.0)}
    place = part_locations(spark, target)[202405]
    os.rename(f"{target}/{place}", f"{target}/{place}-away")       # reading May would fail now
    assert deliver((june + 1, 6, 1, 60), (june, 6, 1, 99)) == {1: (3, 30.0), 2: (1, 7.0)}
    assert deliver((june, 4, None, 1), (june + 1, 4, 2, None)) == {1: (1, 10.0), 2: (1, 7.0)}       # late first deliveries
