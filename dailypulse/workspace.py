"""Where jobs write their tables, quarantines and checkpoints.

Every job writes below the shared folder that the cluster names in
``spark.checkpoint.dir``.  Only a local session (tests, a laptop) may fall back
to a fresh temporary folder, because a machine-local folder is invisible to
other executors on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_FALLBACK_KEY = "dailypulse.work.fallback"


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    fallback = spark.conf.get(_FALLBACK_KEY, None)
    if fallback:
        return fallback
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    fallback = tempfile.mkdtemp(prefix="dailypulse-")
    spark.sparkContext.setCheckpointDir(fallback + "/checkpoints")
    spark.conf.set(_FALLBACK_KEY, fallback)
    return fallback


def new_dir(spark: SparkSession, label: str) -> str:
    """A folder no earlier run used, for one job's outputs."""
    return f"{work_root(spark)}/dailypulse/{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """``df`` after writing it to a new folder, so that later steps read it instead of
    computing it again."""
    path = new_dir(df.sparkSession, label)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
