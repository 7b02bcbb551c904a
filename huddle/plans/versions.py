"""The win model over the years: a new version before each season, promotion of better ones, and scoring by version."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.config import run_dir
from huddle.functions.features import LABEL
from huddle.functions.requests import request_rows
from huddle.ml import tree as T
from huddle.ml.registry import ModelRegistry
from huddle.plans.model import trainable_rows
from huddle.plans.requests import spread
from huddle.sources.store import write_table
from huddle.sources.tables import read_table


def register_yearly(rows: DataFrame, registry: ModelRegistry, parallelism: int = 4) -> dict[int, int]:
    """Train a win tree before each season but the first, on all earlier ones, and register it.

    Versions count from 1. Returns the season that each version was trained for.
    """
    seasons = sorted(r[0] for r in rows.select("season").distinct().collect())
    trained_for = dict(enumerate(seasons[1:], 1))
    with ThreadPoolExecutor(parallelism) as pool:
        list(pool.map(lambda version: registry.register(
            version, T.fit_win_tree(rows.where(F.col("season") < trained_for[version]))), trained_for))
    return trained_for


def promote_better(rows: DataFrame, registry: ModelRegistry, trained_for: dict[int, int]) -> list[tuple]:
    """Test each version on its season against the one in production, and promote it if its error is smaller.

    Gives (version, season, error, version in production before, its error, promoted)
    for each round. The first version is promoted without a rival.
    """
    history, production, rival = [], registry.production(), None
    if production is not None:
        rival = registry.load(production)
    for version, season in trained_for.items():
        candidate = registry.load(version)
        tested = candidate.stages[0].transform(rows.where(F.col("season") == season))
        for name, model in (("candidate", candidate), ("rival", rival or candidate)):
            tested = T.tree_stage(model).copy().setPredictionCol(name).transform(tested)
        error, rival_error = tested.agg(*(F.sqrt(F.avg(F.pow(F.col(LABEL) - F.col(name), 2)))
                                          for name in ("candidate", "rival"))).first()
        better = rival is None or error < rival_error
        history.append((version, season, error, production, None if rival is None else rival_error, better))
        if better:
            registry.promote(version)
            production, rival = version, candidate
    return history


def model_promotion_history(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain the win model before each season, and promote the new version where it beats the one in production.

    Every version is stored under its number, with a record of the one in production at
    the end. With fewer than two seasons there are no rows.
    """
    out = run_dir(spark, "model-promotion")
    # Split by season, so that a round reads only the seasons it needs.
    rows = write_table(trainable_rows(read_table(spark, folder, "game_stats"), "season"), f"{out}/rows", ["season"])
    registry = ModelRegistry(spark, f"{out}/registry")
    sizes = {r.season: r["count"] for r in rows.groupBy("season").count().collect()}
    history = promote_better(rows, registry, register_yearly(rows, registry))
    return spark.createDataFrame(
        [(version, season, sum(n for s, n in sizes.items() if s < season), sizes[season], *rest) for version, season, *rest in history],
        "version int, test_season int, train_rows long, test_rows long, candidate_rmse double, production_version int, "
        "production_rmse double, promoted boolean")


def score_by_version(registry: ModelRegistry, requests: DataFrame) -> DataFrame:
    """Score each request (request_id, model_version, body) with the registered version it names.

    Retries are scored once. A bad request, or one for an unknown version, gives a
    single row with ``error``; no other version stands in. All versions score in one pass.
    """
    named = requests.select(F.struct("request_id", "model_version").alias("request"), "body")
    rows = request_rows(spread(named, "request").dropDuplicates(["request"]), "request")
    version, prediction = F.col("request.model_version"), F.lit(None).cast("double")
    scored, known = rows, F.lit(False)
    for k, number in enumerate(sorted(registry.locations())):
        model = registry.load(number)
        if not k:       # error rows have no features; all versions take the same vector
            scored = model.stages[0].copy({model.stages[0].getParam("handleInvalid"): "keep"}).transform(rows)
        scored = T.tree_stage(model).copy().setPredictionCol(f"version_{number}").transform(scored)
        prediction = F.when(version == number, F.col(f"version_{number}")).otherwise(prediction)
        known = known | version.eqNullSafe(F.lit(number))
    error = F.coalesce("error", F.when(~known, F.lit("no such model version")))
    valid = error.isNull()
    return (scored.where(valid | F.coalesce(F.col("row_index") == 0, F.lit(True)))
            .select("request.request_id", "request.model_version", F.when(valid, F.col("row_index")).alias("row_index"),
                    F.when(valid, prediction).alias("prediction"), error.alias("error")))


def versioned_request_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score every stored request with the yearly version of the win model that it asks for; results are stored as a table."""
    out = run_dir(spark, "versioned-requests")
    rows = write_table(trainable_rows(read_table(spark, folder, "game_stats"), "season"), f"{out}/rows", ["season"])
    registry = ModelRegistry(spark, f"{out}/registry")
    register_yearly(rows, registry)
    return write_table(score_by_version(registry, read_table(spark, folder, "score_requests")), f"{out}/results")
