"""Player-game questions: a team's best rushing games, leaders, season totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.config import run_dir
from huddle.operators.latest import current_team_games, distinct_lines
from huddle.operators.topk import ranked_top_k, top_k, top_k_per_group
from huddle.sources.store import write_bucketed
from huddle.sources.tables import read_table

LINE_COLUMNS = ["line_id", "player_name", "field_position", "team_short",
                "rushing_yards", "passing_yards"]


def _team_lines(spark: SparkSession, folder: str, code: str) -> DataFrame:
    """Player lines of the dimension rows whose team code equals ``code`` exactly."""
    player = read_table(spark, folder, "player").select(
        "line_id", "player_name", "field_position", "team_id", "rushing_yards", "passing_yards")
    teams = (read_table(spark, folder, "team_lookup")
             .where(F.col("team_short") == F.lit(code)).select("team_id", "team_short"))
    return player.join(teams, "team_id", "inner").select(*LINE_COLUMNS)


def team_rushing_top20(spark: SparkSession, folder: str, code: str = "SF", k: int = 20) -> DataFrame:
    """One team's k best rushing player-games (the ingest notebook's smoke query)."""
    return top_k(_team_lines(spark, folder, code),
                 [F.desc_nulls_last("rushing_yards"), F.asc("line_id")], k)


TEAM_RUSHING_TOP20_SQL = """
SELECT p.line_id, p.player_name, p.field_position, t.team_short, p.rushing_yards, p.passing_yards
FROM player p JOIN team_lookup t ON p.team_id = t.team_id AND t.team_short = 'SF'
ORDER BY p.rushing_yards DESC NULLS LAST, p.line_id ASC
LIMIT 20
"""


def team_player_lines(spark: SparkSession, folder: str, code: str = "SF") -> DataFrame:
    """All of one team's player-game lines, best rushing first."""
    return _team_lines(spark, folder, code).orderBy(F.desc_nulls_last("rushing_yards"))


TEAM_PLAYER_LINES_SQL = """
SELECT p.line_id, p.player_name, p.field_position, t.team_short, p.rushing_yards, p.passing_yards
FROM player p JOIN team_lookup t ON p.team_id = t.team_id AND t.team_short = 'SF'
"""


def top_rushing_games_each_team(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Each team code's k best rushing player-games."""
    player = read_table(spark, folder, "player").select(
        "line_id", "player_id", "player_name", "team_id", "rushing_yards")
    teams = read_table(spark, folder, "team_lookup").select("team_id", "team_short")
    # Rank per team code after the join: two dimension rows may share a
    # code, and a team id listed twice gives its lines to both listings.
    # The partial group limit still runs before the shuffle, so the hot
    # team ships k rows per map task.
    joined = player.join(teams, "team_id", "inner")
    ranked = top_k_per_group(joined, ["team_short"],
                             [F.desc_nulls_last("rushing_yards"), F.asc("line_id")], k)
    return ranked.select(
        "team_short", "rank", "line_id", "player_id", "player_name", "rushing_yards")


TOP_RUSHING_GAMES_EACH_TEAM_SQL = """
SELECT team_short, rank, line_id, player_id, player_name, rushing_yards FROM (
  SELECT t.team_short, p.line_id, p.player_id, p.player_name, p.rushing_yards,
         CAST(row_number() OVER (PARTITION BY t.team_short
              ORDER BY p.rushing_yards DESC NULLS LAST, p.line_id ASC) AS INTEGER) AS rank
  FROM player p JOIN team_lookup t ON p.team_id = t.team_id) x
WHERE rank <= 20
"""


def league_top_rushing_games(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k best rushing player-games of each season, whatever the team."""
    player = read_table(spark, folder, "player").select(
        "season", "line_id", "player_id", "player_name", "team_id", "rushing_yards")
    return top_k_per_group(player, ["season"],
                           [F.desc_nulls_last("rushing_yards"), F.asc("line_id")], k).select(
        "season", "rank", "line_id", "player_id", "player_name", "team_id", "rushing_yards")


LEAGUE_TOP_RUSHING_GAMES_SQL = """
SELECT season, rank, line_id, player_id, player_name, team_id, rushing_yards FROM (
  SELECT season, line_id, player_id, player_name, team_id, rushing_yards,
         CAST(row_number() OVER (PARTITION BY season
              ORDER BY rushing_yards DESC NULLS LAST, line_id ASC) AS INTEGER) AS rank
  FROM player) x
WHERE rank <= 20
"""


def _unique_lines(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return distinct_lines(read_table(spark, folder, "player").select("line_id", *cols))


def player_season_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's season games and yardage totals, resent lines counted once."""
    lines = _unique_lines(spark, folder, "player_id", "season", "game_id", "player_name",
                          "rushing_yards", "passing_yards", "receiving_yards", "touchdowns")
    return lines.groupBy("player_id", "season").agg(
        F.min("player_name").alias("player_name"),
        F.countDistinct("game_id").alias("games"),
        F.sum("rushing_yards").cast("bigint").alias("rushing_yards"),
        F.sum("passing_yards").cast("bigint").alias("passing_yards"),
        F.sum("receiving_yards").cast("bigint").alias("receiving_yards"),
        F.sum("touchdowns").cast("bigint").alias("touchdowns"),
    )


PLAYER_SEASON_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM player)
SELECT player_id, season, min(player_name) AS player_name, count(DISTINCT game_id) AS games,
       CAST(sum(rushing_yards) AS BIGINT) AS rushing_yards,
       CAST(sum(passing_yards) AS BIGINT) AS passing_yards,
       CAST(sum(receiving_yards) AS BIGINT) AS receiving_yards,
       CAST(sum(touchdowns) AS BIGINT) AS touchdowns
FROM l GROUP BY player_id, season
"""


def top_passers_per_season(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k players with the most passing yards in each season."""
    lines = _unique_lines(spark, folder, "player_id", "season", "passing_yards")
    totals = (lines.groupBy("player_id", "season")
              .agg(F.sum("passing_yards").cast("bigint").alias("passing_yards"))
              .where(F.col("passing_yards").isNotNull()))
    return top_k_per_group(totals, ["season"], [F.desc("passing_yards"), F.asc("player_id")], k
                           ).select("season", "rank", "player_id", "passing_yards")


TOP_PASSERS_PER_SEASON_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) line_id, player_id, season, passing_yards FROM player),
t AS (SELECT player_id, season, CAST(sum(passing_yards) AS BIGINT) AS passing_yards
      FROM l GROUP BY player_id, season HAVING sum(passing_yards) IS NOT NULL)
SELECT season, rank, player_id, passing_yards FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY season
            ORDER BY passing_yards DESC, player_id ASC) AS INTEGER) AS rank FROM t) x
WHERE rank <= 10
"""


def career_rushing_leaders(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k players with the most rushing yards over all seasons."""
    lines = _unique_lines(spark, folder, "player_id", "game_id", "rushing_yards")
    totals = (lines.groupBy("player_id")
              .agg(F.sum("rushing_yards").cast("bigint").alias("rushing_yards"),
                   F.countDistinct("game_id").alias("games"))
              .where(F.col("rushing_yards").isNotNull()))
    return ranked_top_k(totals, [F.desc("rushing_yards"), F.asc("player_id")], k).select(
        "rank", "player_id", "rushing_yards", "games")


CAREER_RUSHING_LEADERS_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) line_id, player_id, game_id, rushing_yards FROM player),
t AS (SELECT player_id, CAST(sum(rushing_yards) AS BIGINT) AS rushing_yards,
             count(DISTINCT game_id) AS games
      FROM l GROUP BY player_id HAVING sum(rushing_yards) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY rushing_yards DESC, player_id ASC) AS INTEGER) AS rank,
       player_id, rushing_yards, games
FROM t ORDER BY rushing_yards DESC, player_id ASC LIMIT 20
"""


def normalized_position(col: str = "field_position"):
    """Field position with edge white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def position_yards_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Average yards per player-game for each field position."""
    lines = _unique_lines(spark, folder, "field_position", "rushing_yards",
                          "passing_yards", "receiving_yards")
    return (lines.withColumn("field_position", normalized_position())
            .where(F.col("field_position").isNotNull())
            .groupBy("field_position").agg(
                F.count("*").alias("lines"),
                F.avg("rushing_yards").alias("avg_rushing_yards"),
                F.avg("passing_yards").alias("avg_passing_yards"),
                F.avg("receiving_yards").alias("avg_receiving_yards")))


POSITION_YARDS_PROFILE_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM player)
SELECT upper(regexp_replace(field_position, '^\\s+|\\s+$', '', 'g')) AS field_position, count(*) AS lines,
       avg(rushing_yards) AS avg_rushing_yards, avg(passing_yards) AS avg_passing_yards,
       avg(receiving_yards) AS avg_receiving_yards
FROM l WHERE field_position IS NOT NULL GROUP BY 1
"""


def player_lines_dedup_frame(player: DataFrame) -> DataFrame:
    """Resent player lines removed; every column of the kept copy unchanged."""
    return distinct_lines(player)


PLAYER_LINES_DEDUP_SQL = "SELECT DISTINCT ON (line_id) * FROM player"


GAME_TEAM = ["game_id", "team_id"]
YARDS = ["rushing_yards", "passing_yards", "receiving_yards"]


def player_yards_by_result(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's average yards in games the team won, and in its other games.

    Both fact tables are stored in matching buckets first, in ``results``, so this and
    later joins of player lines with team results need no shuffle.
    """
    root, buckets = run_dir(spark, "results"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = distinct_lines(read_table(spark, folder, "player").select("line_id", "player_id", *GAME_TEAM, *YARDS)).where("team_id is not null")
    games = current_team_games(read_table(spark, folder, "game_stats")).where("team_id is not null").select(
        *GAME_TEAM, F.coalesce(F.col("win_loss") == "W", F.lit(False)).alias("won"))
    lines = write_bucketed(lines, "results", "player_lines", f"{root}/lines", GAME_TEAM, buckets)
    games = write_bucketed(games, "results", "team_games", f"{root}/games", GAME_TEAM, buckets)
    sides = {"won": F.col("won"), "other": ~F.col("won")}
    return lines.join(games, GAME_TEAM).groupBy("player_id").agg(
        *(F.count(F.when(c, 1)).alias(f"{side}_lines") for side, c in sides.items()),
        *(F.avg(F.when(c, F.col(y))).alias(f"{side}_avg_{y}") for y in YARDS for side, c in sides.items()))


PLAYER_YARDS_BY_RESULT_SQL = """
WITH l AS (SELECT DISTINCT line_id, player_id, game_id, team_id, rushing_yards, passing_yards, receiving_yards FROM player),
g AS (SELECT game_id, team_id, coalesce(win_loss = 'W', false) AS won FROM game_stats
  QUALIFY row_number() OVER (PARTITION BY game_id, home_away ORDER BY loaded_at DESC, stat_id DESC) = 1)
SELECT player_id, count(*) FILTER (won) AS won_lines, count(*) FILTER (NOT won) AS other_lines,
       avg(rushing_yards) FILTER (won) AS won_avg_rushing_yards, avg(rushing_yards) FILTER (NOT won) AS other_avg_rushing_yards,
       avg(passing_yards) FILTER (won) AS won_avg_passing_yards, avg(passing_yards) FILTER (NOT won) AS other_avg_passing_yards,
       avg(receiving_yards) FILTER (won) AS won_avg_receiving_yards, avg(receiving_yards) FILTER (NOT won) AS other_avg_receiving_yards
FROM l JOIN g USING (game_id, team_id) GROUP BY player_id
"""
