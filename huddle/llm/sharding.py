"""Deal documents into even shards that keep linked ones together, by label propagation.

Documents start evenly dealt. In each round, those with more links into another
shard than into their own ask to move there. A shard takes as many as it gives
back: documents that want to go the other way, then documents without links.
So row counts never differ by more than one, whatever the links. This goes on until
no shard has room for a document that wants to move there.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.staging import Scratch, join_groups, numbered
from huddle.sources.tables import read_table

SHARDS = 8


def quotas(asking: dict[tuple[int, int], int], free: dict[int, int]) -> tuple[dict, dict]:
    """How many may move from one shard to another, and how many unlinked rows move back.

    ``asking`` counts the rows that want to move, ``free`` the unlinked rows of
    each shard. For every pair of shards, as many rows go as come.
    """
    moving, back, free = {}, {}, dict(free)
    for (a, b), wish in sorted(asking.items()):
        swapped = min(wish, asking.get((b, a), 0))
        filled = min(wish - swapped, free.get(b, 0))
        free[b] = free.get(b, 0) - filled
        moving[a, b], back[b, a] = swapped + filled, filled
    return moving, back


def _can_move(wish: DataFrame, rivals: DataFrame, free: dict[int, int]) -> bool:
    """Whether any row can get its wish: in exchange for an unlinked row, or for one not linked to it that wants the reverse."""
    asking = {(r["shard"], r["target"]): r["count"] for r in wish.groupBy("shard", "target").count().collect()}
    if any(free.get(b, 0) for _, b in asking):
        return True
    if not any((b, a) in asking for a, b in asking):
        return False
    linked = {(r["shard"], r["target"]): r["count"] for r in
              rivals.where("shard = rival_target and target = rival_shard").groupBy("shard", "target").count().collect()}
    return any(n * asking.get((b, a), 0) > linked.get((a, b), 0) for (a, b), n in asking.items())


def _limits(spark: SparkSession, counts: dict[tuple[int, int], int], name: str) -> DataFrame:
    """Runs of row numbers per shard: (shard, target, from, until)."""
    rows, used = [], {}
    for (a, b), count in sorted(counts.items()):
        start = used.get(a, 0) if name == "free" else 0
        rows.append((a, b, start, start + count))
        used[a] = start + count
    return spark.createDataFrame(rows, "shard int, target int, first long, until long")


def propagate(nodes: DataFrame, links: DataFrame, scratch: Scratch, shards: int = SHARDS) -> DataFrame:
    """(node, shard) for ``nodes`` (node: unique numbers from 0), given ``links`` (u, v) between them.

    At most ``shards`` squared counts per round reach the Spark driver. Nodes
    with a wish ask at once, unless one linked to them has a wish too: then a random
    quarter waits, and of two linked ones only that with the smaller number asks. So linked nodes never move at once, every move brings more links into one
    shard, and the rounds come to an end.
    """
    spark = scratch.spark
    links = scratch.stage(links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))))
    state = scratch.stage(nodes.select("node", F.pmod("node", F.lit(shards)).cast("int").alias("shard"))
                          .join(links.select(F.col("u").alias("node")).distinct().withColumn("linked", F.lit(True)), "node", "left"))
    for turn in count():
        votes = (links.join(state.select(F.col("node").alias("v"), F.col("shard").alias("target")), "v")
                 .groupBy("u", "target").agg(F.count("*").alias("votes")))
        own = state.where("linked").select(F.col("node").alias("u"), "shard")
        wish = (votes.join(own, "u").groupBy("u", "shard")
                .agg(F.max(F.struct("votes", (-F.col("target")).alias("low"))).alias("best"),
                     F.sum(F.expr("if(target = shard, votes, 0)")).alias("here"))
                .where("best.votes > here")
                .select(F.col("u").alias("node"), "shard", (-F.col("best.low")).alias("target")))
        wish = scratch.stage(wish)
        loose = state.where("linked is null").select("node", "shard")
        free = {r["shard"]: r["count"] for r in loose.groupBy("shard").count().collect()}
        rivals = (links.distinct().join(wish.withColumnRenamed("node", "u"), "u")
                  .join(wish.toDF("v", "rival_shard", "rival_target"), "v"))
        if not _can_move(wish, rivals, free):
            break
        asks = lambda node: F.pmod(F.xxhash64(node, F.lit(turn)), F.lit(4)) > 0
        outdone = rivals.where(~asks("u") | (asks("v") & (F.col("v") < F.col("u")))).select(F.col("u").alias("node")).distinct()
        wish = scratch.stage(wish.join(outdone, "node", "left_anti"))
        asking = {(r["shard"], r["target"]): r["count"] for r in wish.groupBy("shard", "target").count().collect()}
        moving, back = quotas(asking, free)
        if not any(moving.values()):
            continue
        movers = (numbered(wish, ["shard", "target"], [F.col("node")], "number")
                  .join(F.broadcast(_limits(spark, moving, "asking")), ["shard", "target"]).where("number < until"))
        fillers = (numbered(loose, ["shard"], [F.col("node")], "number")
                   .join(F.broadcast(_limits(spark, back, "free")), "shard").where("number >= first and number < until"))
        moved = movers.select("node", "target").unionByName(fillers.select("node", "target"))
        state = scratch.stage(state.join(moved, "node", "left")
                              .select("node", F.coalesce("target", "shard").alias("shard"), "linked"))
    return state.select("node", "shard")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs`` (doc_id, text).

    Documents with equal texts are linked. Row counts of shards differ by one at
    most; slots number a shard's rows from 0. ``size`` is the text's UTF-8 bytes
    plus one. Null texts count as empty. Rows may repeat and ids be null.
    """
    scratch = Scratch(docs.sparkSession, "sharding")
    text = F.coalesce("text", F.lit(""))
    rows = scratch.stage(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash")))
    rows = scratch.stage(numbered(rows, [], [F.col(c) for c in rows.columns], "node"))
    same = ["text_hash", "text_crc32", "size"]
    firsts = scratch.stage(rows.groupBy(*same).agg(F.min("node").alias("v"), F.count("*").alias("n")).where("n > 1"))
    links = join_groups(rows, firsts, same, "n").where("node <> v").select(F.col("node").alias("u"), "v")
    dealt = scratch.stage(rows.join(propagate(rows, links, scratch, shards), "node"))
    return (numbered(dealt, ["shard"], [F.col("node")], "slot")
            .select("doc_id", "size", "text_crc32", "shard", "slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal row counts."""
    placed = shard_documents(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
