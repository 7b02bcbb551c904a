"""Team-game questions: points by team, division, week and side, season records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.functions.features import FEATURES, is_usable
from huddle.operators.latest import current_team_games, distinct_lines
from huddle.sources.tables import read_table

# A DuckDB statement of the current line of each team-game, shared by the SQL below.
CURRENT_SQL = """current AS (SELECT * FROM game_stats
  QUALIFY row_number() OVER (PARTITION BY game_id, home_away
                             ORDER BY loaded_at DESC, stat_id DESC) = 1)"""


def _current(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    gs = read_table(spark, folder, "game_stats").select(
        "game_id", "home_away", "loaded_at", "stat_id", *cols)
    return current_team_games(gs)


def game_points_with_team(spark: SparkSession, folder: str) -> DataFrame:
    """Each team-game line's points with its team's division and full name."""
    gs = read_table(spark, folder, "game_stats").select("points_scored", "team_id")
    teams = read_table(spark, folder, "team_lookup").select("team_id", "division", "team_long")
    return gs.join(teams, "team_id", "inner").select("points_scored", "team_id", "division", "team_long")


GAME_POINTS_WITH_TEAM_SQL = """
SELECT gs.points_scored, gs.team_id, tl.division, tl.team_long
FROM game_stats gs JOIN team_lookup tl ON gs.team_id = tl.team_id
"""


def avg_points_per_game_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Average points per game of each team, over current team-game lines."""
    cur = (_current(spark, folder, "team_id", "points_scored")
           .where(F.col("team_id").isNotNull() & F.col("points_scored").isNotNull()))
    # Aggregate before the join: the dimension is tiny and may list a team twice.
    per_team = cur.groupBy("team_id").agg(F.count("*").alias("games"),
                                          F.avg("points_scored").alias("avg_points"))
    teams = read_table(spark, folder, "team_lookup").select("team_id", "team_short", "team_long", "division")
    return per_team.join(teams, "team_id", "inner").select(
        "team_id", "team_short", "team_long", "division", "games", "avg_points")


AVG_POINTS_PER_GAME_BY_TEAM_SQL = f"""
WITH {CURRENT_SQL}
SELECT t.team_id, t.team_short, t.team_long, t.division, count(*) AS games,
       avg(c.points_scored) AS avg_points
FROM current c JOIN team_lookup t ON c.team_id = t.team_id
WHERE c.points_scored IS NOT NULL
GROUP BY t.team_id, t.team_short, t.team_long, t.division
"""


def season_team_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's season record from current lines; codes count only when exact."""
    cur = (_current(spark, folder, "team_id", "season", "win_loss", "points_scored")
           .where(F.col("team_id").isNotNull()))
    code = F.col("win_loss")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return cur.groupBy("team_id", "season").agg(
        F.count("*").alias("games"),
        count_if(code == "W").alias("wins"),
        count_if(code == "L").alias("losses"),
        count_if(code == "T").alias("ties"),
        count_if(code.isNull() | ~code.isin("W", "L", "T")).alias("unrecorded"),
        F.sum("points_scored").cast("bigint").alias("points"),
        F.avg("points_scored").alias("avg_points"),
    )


SEASON_TEAM_RECORDS_SQL = f"""
WITH {CURRENT_SQL}
SELECT team_id, season, count(*) AS games,
       CAST(count(*) FILTER (WHERE win_loss = 'W') AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE win_loss = 'L') AS BIGINT) AS losses,
       CAST(count(*) FILTER (WHERE win_loss = 'T') AS BIGINT) AS ties,
       CAST(count(*) FILTER (WHERE win_loss IS NULL OR win_loss NOT IN ('W', 'L', 'T')) AS BIGINT) AS unrecorded,
       CAST(sum(points_scored) AS BIGINT) AS points, avg(points_scored) AS avg_points
FROM current WHERE team_id IS NOT NULL GROUP BY team_id, season
"""


def division_points_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Average points per team-game of each division and season."""
    cur = (_current(spark, folder, "team_id", "season", "points_scored")
           .where(F.col("points_scored").isNotNull()))
    # Partial sums per team and season first, so the join sees one row per
    # team-season instead of every line; a team listed twice counts twice.
    per_team = cur.groupBy("team_id", "season").agg(
        F.count("*").alias("n"), F.sum("points_scored").alias("s"))
    teams = read_table(spark, folder, "team_lookup").select("team_id", "division")
    return (per_team.join(teams, "team_id", "inner")
            .groupBy("division", "season")
            .agg(F.sum("n").cast("bigint").alias("lines"),
                 (F.sum("s") / F.sum("n")).alias("avg_points")))


DIVISION_POINTS_BY_SEASON_SQL = f"""
WITH {CURRENT_SQL}
SELECT t.division, c.season, count(*) AS lines, avg(c.points_scored) AS avg_points
FROM current c JOIN team_lookup t ON c.team_id = t.team_id
WHERE c.points_scored IS NOT NULL
GROUP BY t.division, c.season
"""


def team_feature_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and season, each model feature's mean over its current games."""
    cols = [f.lower() for f in FEATURES]
    cur = (_current(spark, folder, "team_id", "season", *cols)
           .where(F.col("team_id").isNotNull()))
    return cur.groupBy("team_id", "season").agg(
        F.count("*").alias("games"),
        *[F.avg(F.when(is_usable(c), F.col(c))).alias(f"avg_{c}") for c in cols])


TEAM_FEATURE_AVERAGES_SQL = f"""
WITH {CURRENT_SQL}
SELECT team_id, season, count(*) AS games,
       avg(total_first_downs) AS avg_total_first_downs,
       avg(passing_first_downs) AS avg_passing_first_downs,
       avg(CASE WHEN NOT isnan(yards_per_play) THEN yards_per_play END) AS avg_yards_per_play,
       avg(fumbles) AS avg_fumbles, avg(total_yards) AS avg_total_yards,
       avg(interceptions) AS avg_interceptions, avg(punts) AS avg_punts
FROM current WHERE team_id IS NOT NULL GROUP BY team_id, season
"""


def weekly_points(spark: SparkSession, folder: str) -> DataFrame:
    """League average points per team-game for every season and week."""
    cur = (_current(spark, folder, "season", "week", "points_scored")
           .where(F.col("points_scored").isNotNull()))
    return cur.groupBy("season", "week").agg(F.count("*").alias("lines"),
                                             F.avg("points_scored").alias("avg_points"))


WEEKLY_POINTS_SQL = f"""
WITH {CURRENT_SQL}
SELECT season, week, count(*) AS lines, avg(points_scored) AS avg_points
FROM current WHERE points_scored IS NOT NULL GROUP BY season, week
"""


def home_away_points(spark: SparkSession, folder: str) -> DataFrame:
    """Home and away sides per season: team-games, average points, share of wins."""
    cur = _current(spark, folder, "season", "points_scored", "win_loss")
    return cur.groupBy("season", "home_away").agg(
        F.count("*").alias("lines"),
        F.avg("points_scored").alias("avg_points"),
        F.avg(F.when(F.col("win_loss") == "W", 1.0).otherwise(0.0)).alias("win_rate"))


HOME_AWAY_POINTS_SQL = f"""
WITH {CURRENT_SQL}
SELECT season, home_away, count(*) AS lines, avg(points_scored) AS avg_points,
       avg(CASE WHEN win_loss = 'W' THEN 1.0 ELSE 0.0 END)::DOUBLE AS win_rate
FROM current GROUP BY season, home_away
"""


def game_result_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Games whose two current lines do not tell one consistent result."""
    cur = _current(spark, folder, "win_loss", "points_scored")
    # Pivot the two sides of each game into one row with a grouped aggregate
    # (no self-join): one shuffle on game_id.
    side = F.col("home_away")
    g = cur.groupBy("game_id").agg(
        F.max(F.when(side == "H", F.lit(1))).alias("has_home"),
        F.max(F.when(side == "A", F.lit(1))).alias("has_away"),
        F.max(F.when(side == "H", F.col("win_loss"))).alias("home_code"),
        F.max(F.when(side == "A", F.col("win_loss"))).alias("away_code"),
        F.max(F.when(side == "H", F.col("points_scored"))).alias("home_points"),
        F.max(F.when(side == "A", F.col("points_scored"))).alias("away_points"))
    h, a = F.col("home_code"), F.col("away_code")
    hp, ap = F.col("home_points"), F.col("away_points")
    consistent = (F.col("has_home").isNotNull() & F.col("has_away").isNotNull()
                  & hp.isNotNull() & ap.isNotNull()
                  & (((h == "W") & (a == "L") & (hp > ap))
                     | ((h == "L") & (a == "W") & (hp < ap))
                     | ((h == "T") & (a == "T") & (hp == ap))))
    return (g.where(~F.coalesce(consistent, F.lit(False)))
            .select("game_id", "home_code", "away_code", "home_points", "away_points"))


GAME_RESULT_CONFLICTS_SQL = f"""
WITH {CURRENT_SQL},
g AS (SELECT game_id,
        max(CASE WHEN home_away = 'H' THEN 1 END) AS has_home,
        max(CASE WHEN home_away = 'A' THEN 1 END) AS has_away,
        max(CASE WHEN home_away = 'H' THEN win_loss END) AS home_code,
        max(CASE WHEN home_away = 'A' THEN win_loss END) AS away_code,
        max(CASE WHEN home_away = 'H' THEN points_scored END) AS home_points,
        max(CASE WHEN home_away = 'A' THEN points_scored END) AS away_points
      FROM current GROUP BY game_id)
SELECT game_id, home_code, away_code, home_points, away_points FROM g
WHERE NOT coalesce(has_home IS NOT NULL AND has_away IS NOT NULL
        AND home_points IS NOT NULL AND away_points IS NOT NULL
        AND ((home_code = 'W' AND away_code = 'L' AND home_points > away_points)
          OR (home_code = 'L' AND away_code = 'W' AND home_points < away_points)
          OR (home_code = 'T' AND away_code = 'T' AND home_points = away_points)), false)
"""


LEADERS = {"rusher": "rushing_yards", "passer": "passing_yards", "receiver": "receiving_yards"}


def game_box_scores(spark: SparkSession, folder: str) -> DataFrame:
    """For each side of every game: score, opponent's score, and the leading rusher, passer and receiver."""
    current = current_team_games(read_table(spark, folder, "game_stats").select(
        "game_id", "home_away", "team_id", "points_scored", "loaded_at", "stat_id"))
    other = current.select("game_id", F.when(F.col("home_away") == "H", "A").when(F.col("home_away") == "A", "H").alias("home_away"),
                           F.col("points_scored").alias("opponent_points"))
    names = read_table(spark, folder, "team_lookup").groupBy("team_id").agg(F.min("team_long").alias("team_long"))
    lines = distinct_lines(read_table(spark, folder, "player").select("line_id", "player_id", "game_id", "team_id", *LEADERS.values()))
    # Most yards first, then the smallest line: one aggregate finds all three leaders.
    best = {who: F.min(F.when(F.col(yards).isNotNull(), F.struct((-F.col(yards)).alias("less"), "line_id", "player_id"))).alias(who)
            for who, yards in LEADERS.items()}
    leaders = lines.where("team_id is not null").groupBy("game_id", "team_id").agg(*best.values())
    return (current.join(other, ["game_id", "home_away"], "left").join(names, "team_id", "left").join(leaders, ["game_id", "team_id"], "left")
            .select("game_id", "home_away", "team_id", "team_long", F.col("points_scored").alias("points"), "opponent_points",
                    *(c for who in LEADERS for c in (F.col(f"{who}.player_id").alias(who), (-F.col(f"{who}.less")).alias(f"{who}_yards")))))


GAME_BOX_SCORES_SQL = """
WITH c AS (SELECT * FROM game_stats
  QUALIFY row_number() OVER (PARTITION BY game_id, home_away ORDER BY loaded_at DESC, stat_id DESC) = 1),
t AS (SELECT team_id, min(team_long) AS team_long FROM team_lookup GROUP BY team_id),
l AS (SELECT DISTINCT line_id, player_id, game_id, team_id, rushing_yards, passing_yards, receiving_yards FROM player WHERE team_id IS NOT NULL),
r AS (SELECT game_id, team_id, player_id AS rusher, rushing_yards AS rusher_yards FROM l WHERE rushing_yards IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY rushing_yards DESC, line_id) = 1),
p AS (SELECT game_id, team_id, player_id AS passer, passing_yards AS passer_yards FROM l WHERE passing_yards IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY passing_yards DESC, line_id) = 1),
v AS (SELECT game_id, team_id, player_id AS receiver, receiving_yards AS receiver_yards FROM l WHERE receiving_yards IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY receiving_yards DESC, line_id) = 1)
SELECT c.game_id, c.home_away, c.team_id, t.team_long, c.points_scored AS points, o.points_scored AS opponent_points,
       r.rusher, r.rusher_yards, p.passer, p.passer_yards, v.receiver, v.receiver_yards
FROM c LEFT JOIN c o ON o.game_id = c.game_id AND o.home_away = CASE c.home_away WHEN 'H' THEN 'A' WHEN 'A' THEN 'H' END
LEFT JOIN t ON t.team_id = c.team_id
LEFT JOIN r ON r.game_id = c.game_id AND r.team_id = c.team_id
LEFT JOIN p ON p.game_id = c.game_id AND p.team_id = c.team_id
LEFT JOIN v ON v.game_id = c.game_id AND v.team_id = c.team_id
"""
