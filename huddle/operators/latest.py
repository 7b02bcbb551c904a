"""Pick one row per key: the latest delivery, or one copy of resent lines.

Both keep the work inside Spark's shuffle: the window's row-number filter
gets a partial group limit before the exchange, so each map task already
drops superseded deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEAM_GAME_KEY = ["game_id", "home_away"]
DELIVERY_ORDER = ["loaded_at", "stat_id"]


def latest_per_key(df: DataFrame, keys: list[str], order_desc: list[str]) -> DataFrame:
    """Rows with the greatest ``order_desc`` values within each key, one per key."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_desc])
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def first_per_key(df: DataFrame, keys: list[str], order_asc: list[str]) -> DataFrame:
    """Rows with the smallest ``order_asc`` values within each key, one per key."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order_asc])
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def current_team_games(game_stats: DataFrame) -> DataFrame:
    """The current line of each team-game: greatest loaded_at, then greatest stat_id."""
    return latest_per_key(game_stats, TEAM_GAME_KEY, DELIVERY_ORDER)


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per feed line; resent lines are identical, so whole rows are compared, which needs no sort."""
    return df.distinct()
