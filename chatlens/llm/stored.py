"""Intermediate tables in the folder that all machines share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession, name: str) -> str:
    """A path beside the session's checkpoints that nothing uses yet."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder on shared storage for this job")
    return f"{folder}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame) -> DataFrame:
    """Write ``frame`` as a compressed table beside the session's checkpoints and read it back,
    so that later steps neither repeat its work nor depend on the machines that did it."""
    return Stored(frame).table


class Stored:
    """A table written by :func:`stored` that can be deleted once nothing reads it any more."""

    def __init__(self, frame: DataFrame):
        self.spark, self.path = frame.sparkSession, new_folder(frame.sparkSession, "table")
        # Spark deletes shuffle files when the driver's garbage collector finds their plan unused.
        # Without a collection here, those of all earlier steps would pile up.
        self.spark.sparkContext._jvm.System.gc()
        frame.write.parquet(self.path)
        self.table = self.spark.read.schema(frame.schema).parquet(self.path)

    def delete(self) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
