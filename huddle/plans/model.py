"""The model notebook's jobs: train, score, explain and evaluate the win tree."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.config import run_dir
from huddle.functions.features import FEATURES, LABEL, all_features_usable, training_frame, win_label
from huddle.ml import tree as T
from huddle.ml.dependence import contributions, partial_dependence
from huddle.operators.latest import DELIVERY_ORDER, TEAM_GAME_KEY, current_team_games
from huddle.sources.catalog import register_external_table
from huddle.sources.checked import PLAIN, named_records
from huddle.sources.store import write_table
from huddle.sources.tables import read_table, table_path

# Fitted trees of this Spark application, keyed by the training table's file
# listing and the tree settings, so jobs that score with "the" win model
# share one fit instead of each training its own.
_FITTED: dict[tuple, PipelineModel] = {}


def trainable_rows(game_stats: DataFrame, *extra: str) -> DataFrame:
    """Team-game rows as given whose seven features are usable, with the 0/1 label."""
    return training_frame(game_stats, extra=list(extra))


def _table_version(spark: SparkSession, path: str) -> tuple:
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path", "length", "modificationTime").collect())
    return tuple(sorted((r.path, r.length, str(r.modificationTime)) for r in files))


def win_model(spark: SparkSession, folder: str, depth: int = T.DEFAULT_DEPTH,
              seed: int = T.DEFAULT_SEED) -> PipelineModel:
    """The win tree for the game_stats table in ``folder``: fitted once per table version."""
    path = table_path(folder, "game_stats")
    key = (spark.sparkContext.applicationId, path, _table_version(spark, path), depth, seed)
    model = _FITTED.get(key)
    if model is None:
        frame = trainable_rows(read_table(spark, folder, "game_stats"))
        model = T.fit_win_tree(frame, depth=depth, seed=seed)
        _FITTED[key] = model
    return model


def _rmse(label: str = LABEL, prediction: str = "prediction"):
    return F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2)))


def season_win_model(spark: SparkSession, folder: str, database: str = "league",
                     depth: int = T.DEFAULT_DEPTH, seed: int = T.DEFAULT_SEED) -> DataFrame:
    """The model notebook end to end, returning rows used, leaves, RMSE and importance sum.

    Reads game_stats through the catalog, sets aside untrainable rows and
    counts them, fits the tree, saves it by path (overwrite) and reloads it,
    scores the training rows with the reloaded model, and stores the run's
    metrics and the named importance table beside the model.
    """
    out = run_dir(spark, "season_win_model")
    register_external_table(spark, database, "game_stats", table_path(folder, "game_stats"))
    game_stats = spark.sql(f"SELECT * FROM `{database}`.`game_stats`")
    frame = trainable_rows(game_stats)
    model = T.fit_win_tree(frame, depth=depth, seed=seed)
    T.save_model(model, f"{out}/model")
    reloaded = T.load_model(f"{out}/model")
    importances = write_table(T.importance_table(spark, reloaded), f"{out}/importances")
    scored = reloaded.transform(frame)
    usable = all_features_usable()
    counts = game_stats.agg(F.sum(F.when(usable, 1).otherwise(0)).cast("bigint").alias("rows_used"),
                            F.sum(F.when(usable, 0).otherwise(1)).cast("bigint").alias("rows_excluded"))
    metrics = (scored.agg(_rmse().alias("rmse"))
               .crossJoin(counts)  # both sides are single aggregate rows
               .crossJoin(importances.agg(F.sum("Importance").alias("importance_sum")))
               .select("rows_used", "rows_excluded",
                       F.lit(T.leaf_count(reloaded)).cast("int").alias("leaves"),
                       "rmse", "importance_sum"))
    stored = write_table(metrics, f"{out}/metrics")
    return stored.select("rows_used", "leaves", "rmse", "importance_sum")


def feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """The named importance table of the win tree, lowest first as the notebook lists it."""
    return T.importance_table(spark, win_model(spark, folder)).orderBy("Importance")


def game_stats_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Every trainable team-game row with its label and the win tree's prediction."""
    frame = trainable_rows(read_table(spark, folder, "game_stats"), "stat_id")
    return (win_model(spark, folder).transform(frame)
            .select("stat_id", F.col(LABEL).alias("label"), "prediction"))


def model_reload_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Save the win tree by path, reload it, and score with both side by side."""
    model = win_model(spark, folder)
    path = f"{run_dir(spark, 'model_reload')}/win-tree"
    T.save_model(model, path)
    T.save_model(model, path)  # a second save replaces the first
    reloaded = T.load_model(path)
    frame = trainable_rows(read_table(spark, folder, "game_stats"), "stat_id")
    first = (model.transform(frame)
             .select("stat_id", *FEATURES, F.col("prediction").alias("prediction_saved")))
    return (reloaded.transform(first)
            .select("stat_id", "prediction_saved", F.col("prediction").alias("prediction_reloaded")))


def prediction_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The n scored rows with the smallest stat_id: features, label and prediction."""
    frame = trainable_rows(read_table(spark, folder, "game_stats"), "stat_id")
    # Cut to n rows first; only those n rows are scored.
    first = frame.orderBy("stat_id").limit(n)
    return (win_model(spark, folder).transform(first)
            .select("stat_id", *FEATURES, LABEL, "prediction"))


def tree_leaf_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each leaf's rule and prediction, with the training rows it holds and their mean label."""
    model = win_model(spark, folder)
    rules = [(i, rule, pred) for i, rule, pred, _ in T.leaf_rules(T.tree_shape(model))]
    rules_df = spark.createDataFrame(rules, "leaf int, rule string, prediction double")
    frame = trainable_rows(read_table(spark, folder, "game_stats"))
    held = (T.with_leaf(model, frame).groupBy("leaf")
            .agg(F.count("*").alias("rows"), F.avg(LABEL).alias("mean_label")))
    # At most 2^depth rules: a bounded table, broadcast to the counts.
    return (held.join(F.broadcast(rules_df), "leaf", "right")
            .select("leaf", "rule", "prediction",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "mean_label"))


def feature_partial_dependence(spark: SparkSession, folder: str) -> DataFrame:
    """For every value of each feature, the win tree's mean prediction if all team-games had it."""
    return partial_dependence(win_model(spark, folder), trainable_rows(read_table(spark, folder, "game_stats")))


def prediction_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature moved the win tree's prediction for every training row, up or down."""
    rows = contributions(win_model(spark, folder), trainable_rows(read_table(spark, folder, "game_stats"), "stat_id"))
    return rows.select("stat_id", "base_value", "prediction", *(f"{f.lower()}_effect" for f in FEATURES))


def season_error_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per season: rows, actual win rate, mean prediction and RMSE of the win tree."""
    frame = trainable_rows(read_table(spark, folder, "game_stats"), "season")
    scored = win_model(spark, folder).transform(frame)
    return scored.groupBy("season").agg(
        F.count("*").alias("rows"), F.avg(LABEL).alias("win_rate"),
        F.avg("prediction").alias("mean_prediction"), _rmse().alias("rmse"))


def team_win_probability_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and season, the win tree's mean prediction over current games, against the share of games won.

    ``gap`` is positive where the model overrates the team.
    """
    current = current_team_games(read_table(spark, folder, "game_stats").select(
        *TEAM_GAME_KEY, *DELIVERY_ORDER, "team_id", "season", "win_loss", *(f.lower() for f in FEATURES)))
    scored = win_model(spark, folder).transform(trainable_rows(current.where("team_id is not null"), "team_id", "season"))
    return (scored.groupBy("team_id", "season")
            .agg(F.count("*").alias("games"), F.avg(LABEL).alias("win_share"), F.avg("prediction").alias("mean_prediction"))
            .withColumn("gap", F.col("mean_prediction") - F.col("win_share")))


def holdout_season_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier seasons, test on the latest; compare with a constant baseline."""
    frame = trainable_rows(read_table(spark, folder, "game_stats"), "season")
    test_season = frame.agg(F.max("season")).first()[0]
    train = frame.where(F.col("season") < test_season)
    test = frame.where(F.col("season") == test_season)
    model = T.fit_win_tree(train)
    base = train.agg(F.count("*").alias("train_rows"), F.avg(LABEL).alias("base"))
    scored = model.transform(test)
    return (scored.crossJoin(F.broadcast(base))  # one aggregate row
            .agg(F.lit(test_season).cast("int").alias("test_season"),
                 F.first("train_rows").alias("train_rows"),
                 F.count("*").alias("test_rows"),
                 _rmse().alias("test_rmse"),
                 F.sqrt(F.avg(F.pow(F.col(LABEL) - F.col("base"), 2))).alias("baseline_rmse")))


def tree_depth_sweep(spark: SparkSession, folder: str, max_depth: int = 10, parallelism: int = 4) -> DataFrame:
    """Training RMSE and leaf count of the win tree for every depth 1..max_depth, one tree trained for each."""
    frame = trainable_rows(read_table(spark, folder, "game_stats"))
    depths = range(1, max_depth + 1)
    with ThreadPoolExecutor(parallelism) as pool:
        models = list(pool.map(lambda depth: T.fit_win_tree(frame, depth=depth), depths))
    # All trees score the rows in one pass.
    scored = models[0].stages[0].transform(frame)
    for depth, model in zip(depths, models):
        scored = T.tree_stage(model).copy().setPredictionCol(f"depth_{depth}").transform(scored)
    errors = scored.agg(*[_rmse(prediction=f"depth_{d}") for d in depths]).first()
    return spark.createDataFrame([(d, T.leaf_count(m), e) for d, m, e in zip(depths, models, errors)],
                                 "depth int, leaves int, rmse double")


def cross_validate(frame: DataFrame, fold: str, depths=(3, 5, 7, 10), parallelism: int = 4) -> CrossValidatorModel:
    """Grid search over tree depths: a tree per depth and fold, then the best depth trained on all rows.

    ``fold`` names an integer column; rows of a value are held out together.
    The result's ``bestModel`` is a pipeline to save or score with, its
    ``avgMetrics`` the mean RMSE of each depth, in ascending order of depth.
    """
    folds = sorted(r[0] for r in frame.select(fold).distinct().collect())
    if len(folds) < 2:
        raise ValueError("cross-validation needs rows in two folds at least")
    numbered = frame.withColumn(fold, F.array_position(F.array(*map(F.lit, folds)), F.col(fold)).cast("int") - 1)
    pipeline = T.win_tree_pipeline()
    grid = ParamGridBuilder().addGrid(pipeline.getStages()[-1].maxDepth, sorted(depths)).build()
    search = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, numFolds=len(folds), foldCol=fold,
                            evaluator=RegressionEvaluator(labelCol=LABEL, metricName="rmse"), parallelism=parallelism)
    return search.fit(numbered)


def tree_depth_cv(spark: SparkSession, folder: str, depths=(3, 5, 7, 10), folds: int = 10) -> DataFrame:
    """Cross-validated RMSE of the win tree per depth; the best model is saved by path.

    Folds are stat_id mod ``folds``, so copies of a row are held out together.
    """
    frame = (trainable_rows(read_table(spark, folder, "game_stats"), "stat_id")
             .withColumn("fold", F.pmod(F.col("stat_id"), F.lit(folds)).cast("int")).drop("stat_id"))
    found = cross_validate(frame, "fold", depths)
    T.save_model(found.bestModel, f"{run_dir(spark, 'tree_depth_cv')}/best-model")
    best = T.tree_stage(found.bestModel).getMaxDepth()
    return spark.createDataFrame([(d, float(v), d == best) for d, v in zip(sorted(depths), found.avgMetrics)],
                                 "depth int, mean_rmse double, best boolean")


def tuned_win_model(spark: SparkSession, folder: str, depths=(3, 5, 7, 10), folds: int = 10) -> DataFrame:
    """Search for the best tree depth, train it on all rows, store the model by path, and score with the reloaded one."""
    rows = trainable_rows(read_table(spark, folder, "game_stats"), "stat_id")
    folded = rows.withColumn("fold", F.pmod(F.col("stat_id"), F.lit(folds)).cast("int")).drop("stat_id")
    path = f"{run_dir(spark, 'tuned_win_model')}/model"
    T.save_model(cross_validate(folded, "fold", depths).bestModel, path)
    best = T.load_model(path)
    return best.transform(rows).select("stat_id", F.col(LABEL).alias("label"),
                                       F.lit(T.tree_stage(best).getMaxDepth()).cast("int").alias("depth"), "prediction")


def landing_win_model(spark: SparkSession, folder: str, database: str = "landed") -> DataFrame:
    """From landed files to scored games in one run: import, train, store the model, score.

    The games of all landed ``game_stats.csv`` files go to the catalog table
    ``game_stats``, with columns found by header name. Records without seven plain numbers
    go to ``game_stats_unusable`` with path, number and values. The win tree is trained
    on the stored table, saved by path and reloaded, and its predictions are stored.
    """
    out = run_dir(spark, "landing_win_model")
    files = read_table(spark, folder, "landing_files").where("name = 'game_stats.csv'")
    text = named_records(files, ["WIN_LOSS", *FEATURES])
    usable = reduce(lambda a, b: a & b, (F.coalesce(F.col(f).rlike(PLAIN["double"]), F.lit(False)) for f in FEATURES))
    read = write_table(text.withColumn("usable", usable), f"{out}/records")
    for kept, table, columns in (("usable", "game_stats", [F.col(f).cast("double").alias(f) for f in FEATURES]), ("not usable", "game_stats_unusable", FEATURES)):
        write_table(read.where(kept).select("path", "record", "WIN_LOSS", *columns), f"{out}/{table}")
        register_external_table(spark, database, table, f"{out}/{table}")
    games = spark.table(f"`{database}`.`game_stats`").withColumn(LABEL, win_label("WIN_LOSS"))
    columns = ["path", "record", F.col(LABEL).alias("label")]
    if games.isEmpty():
        return games.select(*columns, F.lit(None).cast("double").alias("prediction"))
    T.save_model(T.fit_win_tree(games), f"{out}/model")
    return write_table(T.load_model(f"{out}/model").transform(games).select(*columns, "prediction"), f"{out}/predictions")
