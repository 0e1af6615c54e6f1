"""Where jobs keep files they write: the shared folder named by ``spark.checkpoint.dir``.

On a cluster that setting names storage every executor can reach, and jobs use it for
lineage checkpoints, streaming checkpoints, state snapshots and report batches. The setting
is read when the session starts; jobs that write fail with a clear error without it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not value:
        raise RuntimeError(f"{CHECKPOINT_KEY} is not set; name a folder on shared storage for this job")
    spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of the job ``name``."""
    path = f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def written(frame: DataFrame, name: str = "table") -> DataFrame:
    """Write ``frame`` under the shared folder and read it back. Rounds that build on each other
    need this: a checkpoint keeps its size estimate, and joins would multiply it every round."""
    path = f"{run_dir(frame.sparkSession, name)}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
