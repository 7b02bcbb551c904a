"""Streaming versions of the feed jobs, each resumable from its checkpoint.

Sources are folders of files that grow as the feed delivers; every job runs
until the files present are processed (``availableNow``) or continuously
(``processingTime``), keeps its progress in ``checkpoint`` and writes to a
Parquet table readable while the stream runs. Sinks are written so that a
micro-batch replayed after a failure changes nothing: the file sink is
exactly-once on its own, and foreachBatch writers overwrite the partition
named after their batch id, or merge idempotently by key.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from huddle.operators.merge import merge_by_key, read_merged, stored
from huddle.operators.topk import top_k_per_group
from huddle.streaming.landing_source import landing_files

FILES_PER_BATCH = 1000
GAME_MONTH = "game_id div 100000000"    # game ids begin with the date, as yyyymmdd, before six digits


def read_feed(spark: SparkSession, source: str, fmt: str = "parquet", schema=None,
              files_per_batch: int = FILES_PER_BATCH, **options) -> DataFrame:
    """A folder of delivered files as a stream, at most ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.format(fmt).option("maxFilesPerTrigger", files_per_batch)
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is None and fmt == "parquet":
        schema = spark.read.parquet(source).schema
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(source)


def _run(writer, once: bool) -> StreamingQuery:
    query = (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")).start()
    if once:
        query.awaitTermination()
    return query


def upsert_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                  keys=("game_id", "home_away"), order=("loaded_at", "stat_id"),
                  part: str = GAME_MONTH, files_per_batch: int = FILES_PER_BATCH, once: bool = True) -> StreamingQuery:
    """Upsert team-game deliveries into a current table keyed by ``keys`` and split by ``part``.

    A delivery replaces the stored row only when it is newer by ``order``,
    so arrival order does not matter and a stale resend changes nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(batch, target, list(keys), list(order), part)

    writer = (read_feed(spark, source, files_per_batch=files_per_batch).writeStream.foreachBatch(merge)
              .option("checkpointLocation", f"{checkpoint}/progress"))
    return _run(writer, once)


def dedup_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                 key: str = "line_id", files_per_batch: int = FILES_PER_BATCH, once: bool = True) -> StreamingQuery:
    """Emit each feed line once: the set of seen keys lives in the state store."""
    deduped = read_feed(spark, source, files_per_batch=files_per_batch).dropDuplicates([key])
    writer = (deduped.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _run(writer, once)


def first_delivery_points_stream(spark: SparkSession, source: str, target: str, result: str,
                                 checkpoint: str, part: str = GAME_MONTH,
                                 files_per_batch: int = FILES_PER_BATCH, once: bool = True) -> StreamingQuery:
    """Running average points per team over each team-game's first delivery.

    Each micro-batch merges first deliveries by (game_id, home_away) and sums up
    the parts of that table which it touched. Averages come from the sums of all parts,
    so work follows what arrives, not what is stored.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        slim = batch.select("game_id", "home_away", "loaded_at", "stat_id", "team_id", "points_scored")
        touched = merge_by_key(slim, target, ["game_id", "home_away"], ["loaded_at", "stat_id"], part, "first")
        if touched:
            # A part always has some row here, so its earlier sums are replaced in any case.
            (read_merged(spark, target, touched).groupBy(F.coalesce(F.expr(part).cast("long"), F.lit(-1)).alias("part"), "team_id")
             .agg(F.count("points_scored").alias("games"), F.sum("points_scored").alias("points"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(f"{target}/sums"))
        sums = stored(spark, f"{target}/sums", "team_id int, games long, points long, part long")
        if sums is None:
            sums = spark.createDataFrame([], "team_id int, games long, points long")
        (sums.where("team_id is not null and games > 0").groupBy("team_id")
         .agg(F.sum("games").alias("games"), F.sum("points").alias("points"))
         .select("team_id", "games", (F.col("points") / F.col("games")).alias("avg_points"))
         .write.mode("overwrite").parquet(f"{result}/batch_id={batch_id}"))

    writer = (read_feed(spark, source, files_per_batch=files_per_batch).writeStream.foreachBatch(update)
              .option("checkpointLocation", f"{checkpoint}/progress"))
    return _run(writer, once)


def latest_result(spark: SparkSession, result: str) -> DataFrame:
    """The newest batch's snapshot of a result kept one folder per batch id."""
    snapshots = spark.read.parquet(result)
    newest = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == newest).drop("batch_id")


def team_top_k_stream(spark: SparkSession, source: str, teams: DataFrame, result: str, checkpoint: str,
                      k: int = 20, files_per_batch: int = FILES_PER_BATCH, once: bool = True) -> StreamingQuery:
    """Keep each team code's k best rushing player-games as lines stream in.

    The kept set is at most k rows per team code, so each micro-batch merges
    its own top k per code with the previous snapshot.
    """
    order = [F.desc_nulls_last("rushing_yards"), F.asc("line_id")]
    cols = ["team_short", "line_id", "player_id", "player_name", "rushing_yards"]

    def update(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select("line_id", "player_id", "player_name", "team_id", "rushing_yards").join(
            teams.select("team_id", "team_short"), "team_id").select(*cols)
        candidates = top_k_per_group(fresh, ["team_short"], order, k).select(*cols)
        earlier = stored(spark, result)
        if earlier is not None:     # a replayed batch must not meet its own snapshot
            earlier = earlier.where(F.col("batch_id") < batch_id)
            newest = earlier.agg(F.max("batch_id")).first()[0]
            candidates = candidates.unionByName(earlier.where(F.col("batch_id") == newest).select(*cols))
        (top_k_per_group(candidates, ["team_short"], order, k)
         .select("team_short", "rank", "line_id", "player_id", "player_name", "rushing_yards")
         .write.mode("overwrite").parquet(f"{result}/batch_id={batch_id}"))

    writer = (read_feed(spark, source, files_per_batch=files_per_batch).writeStream.foreachBatch(update)
              .option("checkpointLocation", f"{checkpoint}/progress"))
    return _run(writer, once)


def weekly_points_watermarked_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                                     lateness: str = "14 days", files_per_batch: int = 1,
                                     once: bool = True) -> StreamingQuery:
    """Average points per game week with a watermark on the game date.

    Each team-game counts once (its first delivery within the watermark); a
    week's row is emitted when the watermark passes the week's end, and
    deliveries for weeks already closed are dropped as too late. The watermark
    moves between micro-batches, so small ones tell late deliveries apart best.
    """
    feed = (read_feed(spark, source, files_per_batch=files_per_batch)
            .withColumn("game_ts", F.col("game_date").cast("timestamp"))
            .withWatermark("game_ts", lateness)
            .dropDuplicatesWithinWatermark(["game_id", "home_away"])
            .where(F.col("points_scored").isNotNull()))
    weekly = (feed.groupBy(F.window("game_ts", "7 days").alias("week"))
              .agg(F.count("*").alias("lines"), F.avg("points_scored").alias("avg_points"))
              .select(F.col("week.start").alias("week_start"), F.col("week.end").alias("week_end"),
                      "lines", "avg_points"))
    writer = (weekly.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _run(writer, once)


def request_scoring_stream(spark: SparkSession, source: str, model: PipelineModel, sink: str,
                           checkpoint: str, files_per_batch: int = FILES_PER_BATCH,
                           once: bool = True) -> StreamingQuery:
    """Score requests as they arrive; each request id once, bad ones as error rows."""
    from huddle.plans.requests import score_requests

    reqs = read_feed(spark, source, files_per_batch=files_per_batch).select("request_id", "body").dropDuplicates(["request_id"])

    def score(batch: DataFrame, batch_id: int) -> None:
        (score_requests(model, batch).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(sink))

    writer = (reqs.writeStream.foreachBatch(score)
              .option("checkpointLocation", checkpoint))
    return _run(writer, once)


def landing_csv_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append the data records of CSV files arriving below ``source`` to one table per stem.

    Taken: non-empty files with exactly one dot, a csv extension (any case)
    and an identifier stem, from every sub-folder. The sink holds one
    partition per table name; records keep their source path, number and
    fields named by the file's header. A file without records leaves one row with
    a null record.
    """
    from huddle.functions.csvtext import fields, records

    files = landing_files(spark, source, ".csv")
    path = F.col("path")
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    parts = F.split(name, r"\.", -1)
    recs = records(F.col("value"))
    taken = (files.select(path.alias("source_path"), parts.alias("parts"), recs.alias("recs"))
             .where((F.size("parts") == 2) & (F.lower(F.col("parts")[1]) == "csv")
                    & F.col("parts")[0].rlike(r"^[A-Za-z_][A-Za-z0-9_]*$")))
    rows = taken.select(
        F.col("parts")[0].alias("table_name"), "source_path",
        fields(F.try_element_at("recs", F.lit(1))).alias("header"),
        F.posexplode_outer(F.slice("recs", 2, 1 << 30)).alias("pos", "line"))
    out = rows.select("table_name", "source_path", "header",
                      F.when(F.col("line").isNotNull(), F.col("pos") + 1).cast("int").alias("record"),
                      F.when(F.col("line").isNotNull(), fields(F.col("line"))).alias("values"))
    writer = (out.writeStream.format("parquet").outputMode("append").partitionBy("table_name")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _run(writer, once)
