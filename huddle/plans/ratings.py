"""Team ratings that allow for the strength of opponents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.operators.latest import current_team_games
from huddle.sources.tables import read_table


def solve_ratings(team: np.ndarray, opponent: np.ndarray, games: np.ndarray, margin: np.ndarray) -> np.ndarray:
    """Ratings of teams 0, 1, ... such that each equals the team's mean margin plus its opponents' mean rating.

    Takes every pairing from both sides, with its number of games and sum of margins. Within
    a group of teams linked by games, ratings average 0. Conjugate gradients need
    no matrix, only the pairings.
    """
    count = int(team.max()) + 1
    played = np.bincount(team, games, count)
    rating, rest = np.zeros(count), np.bincount(team, margin, count)
    step, size = rest.copy(), rest @ rest
    enough = 1e-26 * size
    for _ in range(20 * count):
        if size <= enough:
            break
        image = played * step - np.bincount(team, games * step[opponent], count)
        length = size / (step @ image)
        rating += length * step
        rest -= length * image
        size, before = rest @ rest, size
        step = rest + size / before * step
    return rating


def _season_ratings(pairs: pd.DataFrame) -> pd.DataFrame:
    teams, team = np.unique(pairs["team_id"], return_inverse=True)
    opponent = np.searchsorted(teams, pairs["opponent_id"])
    games, margin = pairs["games"].to_numpy(float), pairs["margin"].to_numpy(float)
    rating = solve_ratings(team, opponent, games, margin)
    played = np.bincount(team, games)
    shown = lambda values: np.round(values, 6) + 0.0        # no negative zero
    return pd.DataFrame({"season": pairs["season"].iloc[0], "team_id": teams, "games": played.astype(np.int64),
                         "avg_margin": np.bincount(team, margin) / played,
                         "avg_opponent_rating": shown(np.bincount(team, games * rating[opponent]) / played),
                         "rating": shown(rating)})


def strength_ratings(games: DataFrame) -> DataFrame:
    """Rate the teams of each season from ``games`` (season, home, away, margin of the home team).

    Games are summed up by pairing first, so the task that solves a season holds its
    distinct pairings, however many games there are.
    """
    sides = games.select("season", F.inline(F.array(
        F.struct(F.col("home").alias("team_id"), F.col("away").alias("opponent_id"), F.col("margin")),
        F.struct(F.col("away").alias("team_id"), F.col("home").alias("opponent_id"), (-F.col("margin")).alias("margin")))))
    pairs = sides.groupBy("season", "team_id", "opponent_id").agg(F.count("*").alias("games"), F.sum("margin").alias("margin"))
    return pairs.groupBy("season").applyInPandas(
        _season_ratings, "season int, team_id int, games long, avg_margin double, avg_opponent_rating double, rating double")


def team_strength_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's rating per season: its mean margin, corrected for whom it played."""
    current = current_team_games(read_table(spark, folder, "game_stats").select(
        "game_id", "home_away", "loaded_at", "stat_id", "season", "team_id", "points_scored"))
    side = lambda code: F.max(F.when(F.col("home_away") == code, F.struct("season", "team_id", "points_scored"))).alias(code)
    games = current.groupBy("game_id").agg(side("H"), side("A")).select(
        "H.season", F.col("H.team_id").alias("home"), F.col("A.team_id").alias("away"),
        (F.col("H.points_scored") - F.col("A.points_scored")).alias("margin"))
    return strength_ratings(games.where("margin is not null and home <> away"))
