"""Feature profiles, histograms, correlations and approximate distributions."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.functions.features import (FEATURES, LABEL, all_features_usable, feature_columns,
                                       is_usable, win_label)
from huddle.operators.histogram import shared_bin_histogram
from huddle.plans.players import normalized_position
from huddle.sources.tables import read_table

# The model notebook's four histogram panels: (panel, series, bins).
HISTOGRAM_PANELS = [
    (1, ["TOTAL_FIRST_DOWNS", "PASSING_FIRST_DOWNS"], 15),
    (2, ["YARDS_PER_PLAY", "FUMBLES"], 6),
    (3, ["TOTAL_YARDS"], 15),
    (4, ["INTERCEPTIONS", "PUNTS"], 8),
]


def win_label_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The notebook's training frame: seven features as stored and the 0/1 label."""
    gs = read_table(spark, folder, "game_stats")
    return gs.select(*feature_columns(), win_label().alias(LABEL))


WIN_LABEL_FRAME_SQL = """
SELECT total_first_downs AS TOTAL_FIRST_DOWNS, passing_first_downs AS PASSING_FIRST_DOWNS,
       yards_per_play AS YARDS_PER_PLAY, fumbles AS FUMBLES, total_yards AS TOTAL_YARDS,
       interceptions AS INTERCEPTIONS, punts AS PUNTS,
       CAST(CASE WHEN win_loss = 'W' THEN 1 ELSE 0 END AS INTEGER) AS WIN_LOSS_BINARY
FROM game_stats
"""


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each trainable row's seven features as one ordered vector (shown as doubles)."""
    gs = read_table(spark, folder, "game_stats").where(all_features_usable())
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        gs.select("stat_id", *feature_columns()))
    return assembled.select("stat_id", vector_to_array("features").alias("features"))


FEATURE_VECTORS_SQL = """
SELECT stat_id, [CAST(total_first_downs AS DOUBLE), CAST(passing_first_downs AS DOUBLE),
       yards_per_play, CAST(fumbles AS DOUBLE), CAST(total_yards AS DOUBLE),
       CAST(interceptions AS DOUBLE), CAST(punts AS DOUBLE)] AS features
FROM game_stats
WHERE total_first_downs IS NOT NULL AND passing_first_downs IS NOT NULL
  AND yards_per_play IS NOT NULL AND NOT isnan(yards_per_play) AND fumbles IS NOT NULL
  AND total_yards IS NOT NULL AND interceptions IS NOT NULL AND punts IS NOT NULL
"""


def stat_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """The notebook's four histogram panels as bin counts over shared bins."""
    gs = read_table(spark, folder, "game_stats").select(*feature_columns())
    return shared_bin_histogram(gs, HISTOGRAM_PANELS)


def _histogram_sql() -> str:
    parts = []
    for p, series, n in HISTOGRAM_PANELS:
        for s in series:
            parts.append(f"SELECT {p} AS panel, {n} AS bins, '{s}' AS series, "
                         f"CAST({s.lower()} AS DOUBLE) AS value FROM game_stats")
    union = "\n  UNION ALL ".join(parts)
    layout = ", ".join(f"({p}, {n}, '{s}')" for p, series, n in HISTOGRAM_PANELS for s in series)
    return f"""
WITH v AS (SELECT * FROM (
  {union}) u WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)),
b AS (SELECT panel, min(value) AS lo_all, max(value) AS hi_all FROM v GROUP BY panel),
s AS (SELECT * FROM (VALUES {layout}) t(panel, bins, series)),
c AS (SELECT v.panel, v.series,
        CAST(CASE WHEN b.hi_all = b.lo_all THEN 0
             ELSE least(floor((v.value - b.lo_all) * v.bins / (b.hi_all - b.lo_all)), v.bins - 1) END AS INTEGER) AS bin,
        count(*) AS cnt
      FROM v JOIN b USING (panel) GROUP BY 1, 2, 3),
g AS (SELECT s.panel, s.series, s.bins, b.lo_all, b.hi_all, CAST(x.bin AS INTEGER) AS bin
      FROM s JOIN b USING (panel), range(0, 100) x(bin) WHERE x.bin < s.bins)
SELECT CAST(g.panel AS INTEGER) AS panel, g.series, g.bin,
       g.lo_all + g.bin * ((g.hi_all - g.lo_all) / g.bins) AS lo,
       g.lo_all + g.bin * ((g.hi_all - g.lo_all) / g.bins) + (g.hi_all - g.lo_all) / g.bins AS hi,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON g.panel = c.panel AND g.series = c.series AND g.bin = c.bin
"""


STAT_HISTOGRAMS_SQL = _histogram_sql()


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and NaN counts, min, max, mean and sample stddev of each model feature."""
    gs = read_table(spark, folder, "game_stats").select(*feature_columns())
    aggs = [F.count(F.lit(1)).alias("lines")]
    for f in FEATURES:
        c = F.col(f)
        ok = F.when(is_usable(c), c.cast("double"))
        aggs += [F.sum(F.when(c.isNull(), 1).otherwise(0)).cast("bigint").alias(f"{f}__nulls"),
                 F.sum(F.when(F.isnan(c), 1).otherwise(0)).cast("bigint").alias(f"{f}__nans"),
                 F.min(ok).alias(f"{f}__min"), F.max(ok).alias(f"{f}__max"),
                 F.avg(ok).alias(f"{f}__mean"), F.stddev_samp(ok).alias(f"{f}__sd")]
    wide = gs.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col("lines"),
                 F.col(f"{f}__nulls").alias("nulls"), F.col(f"{f}__nans").alias("nans"),
                 F.col(f"{f}__min").alias("min_value"), F.col(f"{f}__max").alias("max_value"),
                 F.col(f"{f}__mean").alias("mean_value"), F.col(f"{f}__sd").alias("stddev_value"))
        for f in FEATURES]))
    return wide.select(rows.alias("r")).select("r.*")


def _profile_sql() -> str:
    parts = []
    for f in FEATURES:
        c = f.lower()
        ok = f"CASE WHEN {c} IS NOT NULL AND NOT isnan({c}) THEN CAST({c} AS DOUBLE) END"
        parts.append(f"""SELECT '{f}' AS feature, count(*) AS lines,
  CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE isnan({c})) AS BIGINT) AS nans,
  min({ok}) AS min_value, max({ok}) AS max_value, avg({ok}) AS mean_value,
  stddev_samp({ok}) AS stddev_value FROM game_stats""")
    return "\nUNION ALL\n".join(parts)


FEATURE_PROFILE_SQL = _profile_sql()


def feature_win_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of each feature with the win label over trainable rows."""
    gs = (read_table(spark, folder, "game_stats").where(all_features_usable())
          .select(*[F.col(f).cast("double").alias(f) for f in FEATURES], win_label().alias(LABEL)))
    y = F.col(LABEL).cast("double")
    aggs = [F.count(F.lit(1)).alias("rows"), F.var_pop(y).alias("__vy")]
    for f in FEATURES:
        aggs += [F.corr(F.col(f), y).alias(f"{f}__r"), F.var_pop(f).alias(f"{f}__v")]
    wide = gs.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col("rows"),
                 F.when((F.col(f"{f}__v") > 0) & (F.col("__vy") > 0), F.col(f"{f}__r"))
                 .alias("correlation"))
        for f in FEATURES]))
    return wide.select(rows.alias("r")).select("r.*")


def _correlation_sql() -> str:
    where = " AND ".join(f"{f.lower()} IS NOT NULL AND NOT isnan({f.lower()})" for f in FEATURES)
    y = "CAST(CASE WHEN win_loss = 'W' THEN 1 ELSE 0 END AS DOUBLE)"
    parts = [f"""SELECT '{f}' AS feature, count(*) AS rows,
  CASE WHEN var_pop(CAST({f.lower()} AS DOUBLE)) > 0 AND var_pop({y}) > 0
       THEN corr(CAST({f.lower()} AS DOUBLE), {y}) END AS correlation
FROM game_stats WHERE {where}""" for f in FEATURES]
    return "\nUNION ALL\n".join(parts)


FEATURE_WIN_CORRELATION_SQL = _correlation_sql()


def approx_rushing_percentiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of rushing yards per position."""
    player = read_table(spark, folder, "player").select("field_position", "rushing_yards")
    lines = (player.where(F.col("rushing_yards").isNotNull())
             .withColumn("field_position", normalized_position())
             .where(F.col("field_position").isNotNull()))
    q = F.percentile_approx("rushing_yards", [0.5, 0.9, 0.99], accuracy)
    return (lines.groupBy("field_position")
            .agg(F.count("*").alias("lines"), q.alias("q"))
            .select("field_position", "lines",
                    F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99")))


def approx_distinct_players_by_team(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct players per team and season (HyperLogLog++ sketches)."""
    player = read_table(spark, folder, "player").select("team_id", "season", "player_id")
    return (player.where(F.col("team_id").isNotNull())
            .groupBy("team_id", "season")
            .agg(F.count("*").alias("lines"),
                 F.approx_count_distinct("player_id", rsd).cast("bigint").alias("players")))


def approx_total_yards_deciles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of team total yards per game."""
    gs = read_table(spark, folder, "game_stats").select("total_yards").where(
        F.col("total_yards").isNotNull())
    probs = [d / 10 for d in range(1, 10)]
    q = gs.agg(F.percentile_approx("total_yards", probs, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "value")).select(
        (F.col("i") + 1).cast("int").alias("decile"), F.col("value").cast("int").alias("value"))
