"""Where jobs keep checkpoints, staged tables and report folders.

The shared folder comes from the session setting ``spark.checkpoint.dir`` (on a
cluster it names storage every executor can reach). Only a local-mode session
without the setting gets a fresh temporary folder, and only then is the setting
filled in.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (set for local sessions that lack one)."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="clickwise-")
        spark.conf.set(CHECKPOINT_SETTING, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run of a job."""
    path = os.path.join(shared_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame into the shared checkpoint folder, so later stages restart from it."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back: a durable result that survives executor loss."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
