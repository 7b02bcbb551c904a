"""Build the clean star schema: joinable fact tables, one row per team and per player."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.config import run_dir
from huddle.functions.text import tidy_name
from huddle.operators.latest import current_team_games, distinct_lines
from huddle.sources.catalog import quote, register_external_table
from huddle.sources.store import write_table
from huddle.sources.tables import read_table


def store_checked(rows: DataFrame, reason: Column, location: str) -> DataFrame:
    """Store ``rows`` in one pass, those with a ``reason`` apart from the others; returns all, with ``clean`` and ``reason``."""
    marked = rows.withColumn("reason", reason).withColumn("clean", F.col("reason").isNull())
    return write_table(marked, location, ["clean"])


def register_checked(spark: SparkSession, database: str, table: str, rows: DataFrame, location: str) -> None:
    """Register what :func:`store_checked` wrote: ``table``, and ``table``_quarantine with the reasons."""
    columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in rows.schema)
    register_external_table(spark, database, table, f"{location}/clean=true", columns=columns)
    register_external_table(spark, database, f"{table}_quarantine", f"{location}/clean=false", columns=f"{columns}, reason string")


def league_warehouse_refresh(spark: SparkSession, folder: str, database: str = "warehouse") -> DataFrame:
    """Turn the raw feed into three clean catalog tables, and say what became of every input row.

    ``player`` and ``game_stats`` hold each line once, of a team-game only the current
    one, and only lines whose team is in ``team_lookup``, which lists each team once.
    Other lines go to ``<table>_quarantine`` with a reason. All tables are written to
    new files before any is registered, so a run that stops leaves the earlier ones whole.
    """
    out = run_dir(spark, "warehouse")
    raw = {name: read_table(spark, folder, name) for name in ("team_lookup", "player", "game_stats")}
    teams = raw["team_lookup"]
    listing = F.row_number().over(Window.partitionBy("team_id").orderBy(*teams.columns))
    reason = F.when(F.col("_listing") > 1, "team is listed before")
    stored = {"team_lookup": store_checked(teams.withColumn("_listing", listing), reason, f"{out}/team_lookup")}

    known = stored["team_lookup"].where("clean").select("team_id", F.lit(True).alias("_known"))
    for name, lines in (("player", distinct_lines(raw["player"])), ("game_stats", current_team_games(raw["game_stats"]))):
        reason = F.when(F.col("team_id").isNull(), "no team").when(F.col("_known").isNull(), "team is not listed")
        stored[name] = store_checked(lines.join(known, "team_id", "left"), reason, f"{out}/{name}")

    fates = []
    for name, key in (("team_lookup", None), ("player", "line_id"), ("game_stats", "stat_id")):
        season = F.col("season") if key else F.lit(None).cast("int").alias("season")
        read = raw[name].groupBy(season).agg(F.count("*").alias("input_rows"), (F.count_distinct(key) if key else F.count("*")).alias("lines"))
        kept = stored[name].groupBy(season).agg(F.count_if("clean").alias("stored"), F.count_if(~F.col("clean")).alias("quarantined"))
        both = read.alias("r").join(kept.alias("k"), F.col("r.season").eqNullSafe(F.col("k.season")), "left")
        number = lambda c: F.coalesce(c, F.lit(0)).cast("long")
        fates.append(both.select(
            F.lit(name).alias("table_name"), "r.season", "input_rows", (F.col("input_rows") - F.col("lines")).alias("copies"),
            (F.col("lines") - number("stored") - number("quarantined")).alias("superseded"),
            number("quarantined").alias("quarantined"), number("stored").alias("stored")))
    report = write_table(fates[0].unionByName(fates[1]).unionByName(fates[2]), f"{out}/report")
    lost = report.where("table_name <> 'game_stats' and superseded <> 0").count()
    if lost:
        raise ValueError("lines that share an id differ, so the tables don't account for every row")
    for name in stored:
        register_checked(spark, database, name, raw[name], f"{out}/{name}")
    return report


def most_frequent(rows: DataFrame, key: str, value: str, times: str) -> DataFrame:
    """(key, value) with the value that has the largest sum of ``times``; ties go to the last in code point order.

    NULL and empty values don't count; a key with no others is left out.
    """
    return (rows.where(F.col(value) != "").groupBy(key, value).agg(F.sum(times).alias("_times"))
            .groupBy(key).agg(F.max(F.struct("_times", value)).alias("_best")).select(key, f"_best.{value}"))


def player_directory(spark: SparkSession, folder: str, database: str = "warehouse") -> DataFrame:
    """One row per player, stored as a catalog table: agreed name and position, teams, and career span."""
    out = run_dir(spark, "player-directory")
    lines = write_table(distinct_lines(read_table(spark, folder, "player").select(
        "line_id", "player_id", "player_name", "field_position", "team_id", "game_id", "game_date")), f"{out}/lines")
    careers = lines.groupBy("player_id").agg(
        F.sort_array(F.collect_set("team_id")).alias("team_ids"), F.count_distinct("game_id").alias("games"),
        F.min("game_date").alias("first_game"), F.max("game_date").alias("last_game"))
    # Spellings are counted first, so Python sees each only once.
    spelt = lines.groupBy("player_id", "player_name").agg(F.count("*").alias("lines"))
    names = most_frequent(spelt.select("player_id", "lines", tidy_name("player_name").alias("player_name")), "player_id", "player_name", "lines")
    position = F.upper(F.regexp_replace("field_position", r"(?U)^\s+|\s+$", "")).alias("field_position")
    positions = most_frequent(lines.select("player_id", position, F.lit(1).alias("lines")), "player_id", "field_position", "lines")
    directory = careers.join(names, "player_id", "left").join(positions, "player_id", "left").select(
        "player_id", "player_name", "field_position", "team_ids", "games", "first_game", "last_game")
    stored = write_table(directory, f"{out}/player_directory")
    register_external_table(spark, database, "player_directory", f"{out}/player_directory")
    return stored
