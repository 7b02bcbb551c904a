"""Prepare a text corpus for training: filter, de-duplicate, clean and pack documents.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is stored
and read again as the next stage's documents. All stages but the last keep the
columns of ``docs`` as they are, whatever their names; only ``text`` changes, and
``n_chars`` with it. Empty tables pass through empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm import near_duplicates, packing, repeated_passages, secret_scan, text_quality
from huddle.llm.staging import Scratch, bound_batches
from huddle.sources.tables import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars``, if there is one, in line with a changed text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def _apart(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and, out of the way of columns that a step adds, all others in ``_others``."""
    bound_batches(spark)
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def _together(changed: DataFrame, docs: DataFrame) -> DataFrame:
    return changed.select(*(c if c.lower() in ("doc_id", "text") else F.col("_others")[c].alias(c) for c in docs.columns))


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, null and empty ones among them."""
    return _together(text_quality.judge_quality(_apart(spark, docs)).where("kept"), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; rows without an id stay."""
    copies = near_duplicates.near_duplicates(_apart(spark, docs)).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go, null texts stay."""
    cut = repeated_passages.remove_repeated_passages(_apart(spark, docs))
    return _with_length(_together(cut.where("size(removed) = 0 or text rlike '[^ \\\\t-\\\\r]'"), docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of every secret; null texts stay null."""
    texts = _apart(spark, docs)
    ratios = secret_scan.train(secret_scan.labelled_words(texts))
    return _with_length(_together(secret_scan.redact(secret_scan.find_secrets(texts, ratios)), docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence of 2048 tokens; a null text counts as empty."""
    return packing.pack_documents(_apart(spark, docs).select("doc_id", "text"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; the result is where each piece of text is packed."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = scratch.stage(stage(spark, docs, folder))
    return docs
