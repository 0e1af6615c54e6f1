"""Loading the chat tables of a folder by name.

Every table is a Parquet dataset ``<folder>/<name>.parquet``. Reading is lazy, so
projections and filters of the jobs reach the scan as column pruning and pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.schemas import TABLE_SCHEMAS

def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``, read with its declared schema (no inference job)."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    return spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return table(self.spark, self.folder, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A path a file stream source accepts for table ``name``: file stream sources need a
    folder or a glob, so a table stored as a single file is named by a one-file glob."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return path[:-1] + "[" + path[-1] + "]"
