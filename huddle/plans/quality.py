"""Data-quality jobs: orphans, duplicate keys, raw codes, quarantine, name spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.config import run_dir
from huddle.functions.features import FEATURES, bad_features, win_label
from huddle.functions.text import fold_name
from huddle.plans.players import player_lines_dedup_frame
from huddle.sources.store import write_table
from huddle.sources.tables import read_table


def orphan_team_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fact lines an inner join to the team dimension would lose, by source and team id."""
    teams = read_table(spark, folder, "team_lookup").select("team_id").distinct()
    per_source = []
    for source in ("player", "game_stats"):
        # Count per team id first; only the few distinct ids meet the dimension.
        counted = (read_table(spark, folder, source).groupBy("team_id")
                   .agg(F.count("*").alias("lines"))
                   .withColumn("source", F.lit(source)))
        per_source.append(counted.join(teams, "team_id", "left_anti"))
    out = per_source[0].unionByName(per_source[1])
    return out.select("source", "team_id", "lines")


ORPHAN_TEAM_ROWS_SQL = """
SELECT 'player' AS source, team_id, count(*) AS lines FROM player
WHERE team_id IS NULL OR team_id NOT IN (SELECT team_id FROM team_lookup) GROUP BY team_id
UNION ALL
SELECT 'game_stats' AS source, team_id, count(*) AS lines FROM game_stats
WHERE team_id IS NULL OR team_id NOT IN (SELECT team_id FROM team_lookup) GROUP BY team_id
"""


def duplicate_team_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Team ids listed more than once in the dimension, with their codes."""
    teams = read_table(spark, folder, "team_lookup")
    return (teams.groupBy("team_id")
            .agg(F.count("*").alias("listings"),
                 F.array_sort(F.collect_list("team_short")).alias("team_shorts"))
            .where(F.col("listings") > 1))


DUPLICATE_TEAM_KEYS_SQL = """
SELECT team_id, count(*) AS listings,
       coalesce(list_sort(list(team_short) FILTER (WHERE team_short IS NOT NULL)), []) AS team_shorts
FROM team_lookup GROUP BY team_id HAVING count(*) > 1
"""


def win_loss_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw result codes with the label the notebook's rule gives each."""
    gs = read_table(spark, folder, "game_stats").select("win_loss")
    return (gs.groupBy("win_loss").agg(F.count("*").alias("lines"))
            .select("win_loss", win_label().alias("label"), "lines"))


WIN_LOSS_CODE_COUNTS_SQL = """
SELECT win_loss, CAST(CASE WHEN win_loss = 'W' THEN 1 ELSE 0 END AS INTEGER) AS label,
       count(*) AS lines
FROM game_stats GROUP BY win_loss
"""


def quarantine_frame(game_stats: DataFrame) -> DataFrame:
    """Rows the model cannot train on, with the offending feature names."""
    flagged = game_stats.withColumn("bad_features", bad_features())
    return flagged.where(F.size("bad_features") > 0)


def training_frame_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the untrainable team-game rows to their own table and list them."""
    gs = read_table(spark, folder, "game_stats")
    stored = write_table(quarantine_frame(gs), f"{run_dir(spark, 'quarantine')}/game_stats")
    return stored.select("stat_id", "bad_features")


def _quarantine_sql() -> str:
    items = ", ".join(
        f"CASE WHEN {f.lower()} IS NULL OR isnan({f.lower()}) THEN '{f}' END" for f in FEATURES)
    return f"""
SELECT stat_id, b AS bad_features FROM (
  SELECT stat_id, list_filter([{items}], lambda x: x IS NOT NULL) AS b FROM game_stats) q
WHERE len(b) > 0
"""


TRAINING_FRAME_QUARANTINE_SQL = _quarantine_sql()


def player_lines_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Write the player lines with resends removed as a table and return it."""
    player = read_table(spark, folder, "player")
    return write_table(player_lines_dedup_frame(player), f"{run_dir(spark, 'player_lines')}/player")


def player_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of each player's name as keyed, and after text normalisation."""
    names = (read_table(spark, folder, "player").select("player_id", "player_name")
             .where(F.col("player_name").isNotNull())
             .groupBy("player_id", "player_name").count())
    # The Python folding runs once per distinct spelling, not once per line.
    folded = names.select("player_id", "player_name", fold_name("player_name").alias("clean"))
    return folded.groupBy("player_id").agg(
        F.count("*").alias("raw_names"), F.countDistinct("clean").alias("clean_names"))
