"""Locations for data that jobs write: tables, models, checkpoints.

Jobs write only below the shared folder the cluster names in
``spark.checkpoint.dir``; it must be reachable by every executor (HDFS,
object store or a shared mount), never a machine-local temp folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            folder = None
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/huddle/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str) -> str:
    """A stable folder for ``job``, for state that must outlive one run."""
    return f"{shared_dir(spark)}/huddle/{job}"
