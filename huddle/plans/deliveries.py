"""Jobs over repeated deliveries of team-games: what later ones changed, form before a game, and requests to score."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.config import run_dir
from huddle.functions.features import FEATURES, LABEL, is_usable, win_label
from huddle.ml import tree as T
from huddle.operators.latest import DELIVERY_ORDER, TEAM_GAME_KEY, current_team_games, distinct_lines
from huddle.plans.requests import utc_day
from huddle.sources.store import write_table
from huddle.sources.tables import read_table

CORRECTED = ["team_id", "opponent_id", "points_scored", "win_loss", "total_first_downs", "passing_first_downs", "total_plays",
             "yards_per_play", "fumbles", "total_yards", "interceptions", "punts"]


def _shortest(values: pd.Series) -> pd.Series:
    """Numbers as the shortest plain decimals that read back exactly."""
    return pd.Series([None if v is None else "NaN" if np.isnan(v) else np.format_float_positional(v, trim="0") for v in values], dtype=object)


def changed_values(deliveries: DataFrame, keys: list[str], order: list[str], number: str, columns: list[str]) -> DataFrame:
    """One row per delivery and column whose value differs from the delivery before it.

    Gives ``keys``, previous_``number``, ``number``, column_name, old_value and
    new_value, as text. NULL differs from every value but not from NULL; NaN equals
    NaN. Fractions are shown as the shortest plain decimals that read back exactly.
    """
    fractions = {f.name for f in deliveries.schema if f.dataType.simpleString() in ("double", "float")}
    before = F.lag(F.struct(number, *columns)).over(Window.partitionBy(*keys).orderBy(*order))
    # Only deliveries that follow another one go on.
    pairs = deliveries.withColumn("_old", before).where(F.col("_old").isNotNull())

    def shown(name: str, value):
        return F.struct(*(value.cast(kind).alias(kind) if fits else F.lit(None).cast(kind).alias(kind)
                          for kind, fits in (("double", name in fractions), ("string", name not in fractions))))

    changes = F.filter(F.array(*(F.struct(
        F.lit(c).alias("column_name"), shown(c, F.col(f"_old.{c}")).alias("old"), shown(c, F.col(c)).alias("new"),
        (~F.col(f"_old.{c}").eqNullSafe(F.col(c))).alias("differs")) for c in columns)), lambda x: x["differs"])
    rows = pairs.select(*keys, F.col(f"_old.{number}").alias(f"previous_{number}"), number, F.inline(changes))
    # The numpy formatter sees only values that changed.
    text = F.pandas_udf(_shortest, "string")
    return rows.select(*keys, f"previous_{number}", number, "column_name", *(
        F.coalesce(F.col(f"{side}.string"), F.when(F.col(f"{side}.double").isNotNull(), text(F.col(f"{side}.double")))).alias(f"{side}_value")
        for side in ("old", "new")))


def stat_correction_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every figure that a later delivery of a team-game changed, with old and new value."""
    lines = distinct_lines(read_table(spark, folder, "game_stats").select(*TEAM_GAME_KEY, *DELIVERY_ORDER, *CORRECTED))
    return changed_values(lines, TEAM_GAME_KEY, DELIVERY_ORDER, "stat_id", CORRECTED)


def delivery_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many days after its game each feed line came, and the share of lines that a wait of so many days would lose."""
    delay = F.date_diff(utc_day("loaded_at"), "game_date").alias("delay_days")
    lines = [distinct_lines(read_table(spark, folder, source).select(key, "game_date", "loaded_at"))
             .select(F.lit(source).alias("source"), delay) for source, key in (("player", "line_id"), ("game_stats", "stat_id"))]
    # The windows hold one row per delay, not per line.
    days = lines[0].unionByName(lines[1]).groupBy("source", "delay_days").agg(F.count("*").alias("lines"))
    later = Window.partitionBy("source").orderBy("delay_days").rowsBetween(1, Window.unboundedFollowing)
    return (days.withColumn("later_lines", F.coalesce(F.sum("lines").over(later), F.lit(0)))
            .withColumn("later_share", F.col("later_lines") / F.sum("lines").over(Window.partitionBy("source"))))


DELIVERY_DELAY_PROFILE_SQL = """
WITH l AS (SELECT DISTINCT 'player' AS source, line_id AS id, date_diff('day', game_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS delay FROM player
  UNION ALL SELECT DISTINCT 'game_stats', stat_id, date_diff('day', game_date, CAST(timezone('UTC', loaded_at) AS DATE)) FROM game_stats)
SELECT a.source, CAST(a.delay AS INTEGER) AS delay_days, a.lines,
       (SELECT count(*) FROM l WHERE l.source = a.source AND l.delay > a.delay) AS later_lines,
       (SELECT count(*) FILTER (WHERE l.delay > a.delay) / count(*) FROM l WHERE l.source = a.source) AS later_share
FROM (SELECT source, delay, count(*) AS lines FROM l GROUP BY source, delay) a
"""


def form_before(lines: DataFrame, features=FEATURES) -> DataFrame:
    """``lines`` with each feature replaced by its mean over the team's earlier games of the season, and ``prior_games``.

    NULL and NaN are ignored; a mean without values is NULL. Games of the same day
    don't count. Lines are summed up by day first, so a window holds a season's days, however many lines there are.
    """
    keys = ["team_id", "season"]
    usable = {f: F.when(is_usable(f), F.col(f).cast("double")) for f in features}
    days = lines.groupBy(*keys, "game_date").agg(
        F.count("*").alias("games"), *(g(v).alias(f"{g.__name__} {f}") for f, v in usable.items() for g in (F.sum, F.count)))
    earlier = Window.partitionBy(*keys).orderBy(F.unix_date("game_date")).rangeBetween(Window.unboundedPreceding, -1)
    total = lambda name: F.sum(f"`{name}`").over(earlier)
    form = days.select(*keys, "game_date", F.coalesce(total("games"), F.lit(0)).alias("prior_games"),
                       *((total(f"sum {f}") / F.nullif(total(f"count {f}"), F.lit(0))).alias(f) for f in features))
    others = [c for c in lines.columns if c.lower() not in {f.lower() for f in features}]
    return lines.select(*others).join(form, [*keys, "game_date"])


def pregame_win_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the games of the latest season from form alone, by a tree trained on earlier seasons.

    The forecasts and their RMSE are stored as tables. Without an earlier season there are no rows.
    """
    current = current_team_games(read_table(spark, folder, "game_stats")).where("team_id is not null")
    out = run_dir(spark, "pregame-forecast")
    form = write_table(form_before(current).dropna(subset=FEATURES).select(
        *TEAM_GAME_KEY, "season", "team_id", "prior_games", win_label().alias(LABEL), *FEATURES), f"{out}/form")
    first, last = form.agg(F.min("season"), F.max("season")).first()
    games = form.where(F.col("season") == F.lit(last).cast("int"))
    columns = [*TEAM_GAME_KEY, "season", "team_id", "prior_games", F.col(LABEL).alias("label"), "prediction"]
    if first == last:       # also without any line
        return games.where("false").withColumn("prediction", F.lit(None).cast("double")).select(*columns)
    model = T.fit_win_tree(form.where(F.col("season") < last))
    forecast = write_table(model.transform(games).select(*columns), f"{out}/forecasts")
    write_table(forecast.agg(F.count("*").alias("games"), F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).alias("rmse")), f"{out}/error")
    return forecast


def request_bodies(lines: DataFrame, keys: list[str], order: list[str], features=FEATURES) -> DataFrame:
    """(keys, rows, body): one JSON request with columns, index and data for each group of ``lines``.

    Numbers read back exactly. Lines with a NULL, NaN or infinite feature are left out.
    A request is one text, so a group has to fit into it.
    """
    numbers = F.array(*(F.col(f).cast("double") for f in features))
    whole = lines.select(*keys, *order, numbers.alias("_row")).where(
        F.forall("_row", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))))
    groups = whole.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(*order, "_row"))).alias("_rows"))
    body = F.to_json(F.struct(F.array(*map(F.lit, features)).alias("columns"), F.sequence(F.lit(0), F.size("_rows") - 1).alias("index"),
                              F.col("_rows._row").alias("data")))
    return groups.select(*keys, F.size("_rows").cast("long").alias("rows"), body.alias("body"))


def scoring_request_export(spark: SparkSession, folder: str) -> DataFrame:
    """The request bodies that score each team's season, stored as a table for the scoring jobs."""
    current = current_team_games(read_table(spark, folder, "game_stats")).where("team_id is not null")
    return write_table(request_bodies(current, ["team_id", "season"], TEAM_GAME_KEY), f"{run_dir(spark, 'request-export')}/requests")
