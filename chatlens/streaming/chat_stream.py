"""Structured Streaming over chat comments: landing and incrementally maintained views.

Chat comments arrive as files; the stream lands each micro-batch exactly once and keeps
derived tables current. Comments can arrive days late and the views need distinct
counts, sessions and top-k, none of which a windowed streaming aggregate can finish
before its watermark without dropping late rows. So each micro-batch (``foreachBatch``):

1. drops re-fetched copies within the batch and against the landed table (only the
   landed buckets the batch touches are read, by partition pruning);
2. appends the new comments to the landed table, partitioned by a hash bucket of the VOD;
3. recomputes each view for the buckets the batch touched, from the landed comments of
   those buckets, with the same batch operator as the one-off report, and overwrites just
   those buckets of the view table (dynamic partition overwrite).

A batch replayed after a failure finds its comments already landed and recomputes the
same buckets, so a restart from the checkpoint neither loses nor doubles rows. The final
content of every view equals the batch query over all comments.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens import schemas
from chatlens.sources.state import exists

BUCKET = "_bucket"
LANDED = T.StructType(schemas.COMMENT.fields + [T.StructField(BUCKET, T.IntegerType())])


def bucket_of(col: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


@dataclass
class View:
    """A table kept equal to ``build(comments)`` for the comments landed so far.

    ``key`` names the view column that decides its bucket, and ``comment_key`` computes
    the same value from a landed comment, so the comments of a bucket are exactly what
    its rows depend on.
    """

    name: str
    build: Callable[[DataFrame], DataFrame]
    key: str = "vod_id"
    comment_key: Callable[[], Column] = field(default=lambda: F.col("content_id"))
    by_vod: bool = True


class ChatStream:
    """Lands a comment stream under ``folder`` and maintains ``views`` beside it."""

    def __init__(self, spark: SparkSession, folder: str, views: list[View] | None = None, buckets: int = 64):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.views = views or []
        self.buckets = buckets

    @property
    def landed_path(self) -> str:
        return f"{self.folder}/landed"

    def view_path(self, view: View) -> str:
        return f"{self.folder}/views/{view.name}"

    def landed(self) -> DataFrame:
        if not exists(self.spark, self.landed_path):
            return self.spark.createDataFrame([], schemas.COMMENT)
        return self.spark.read.schema(LANDED).parquet(self.landed_path).drop(BUCKET)

    def _landed_buckets(self, buckets: list[int]) -> DataFrame | None:
        if not exists(self.spark, self.landed_path):
            return None
        return self.spark.read.schema(LANDED).parquet(self.landed_path).where(F.col(BUCKET).isin(buckets))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Land one micro-batch and refresh the views it touches."""
        b = batch.dropDuplicates(["_id"]).withColumn(BUCKET, bucket_of(F.col("content_id"), self.buckets))
        b = b.cache()
        touched = [r[0] for r in b.select(BUCKET).distinct().collect()]
        if not touched:
            b.unpersist()
            return
        before = self._landed_buckets(touched)
        new = b if before is None else b.join(before.select("_id"), "_id", "left_anti")
        # Rebalance by bucket: about one file per bucket, with skewed buckets split by
        # adaptive execution instead of landing in one task.
        new.hint("rebalance", BUCKET).write.mode("append").partitionBy(BUCKET).parquet(self.landed_path)
        b.unpersist()

        for view in self.views:
            if view.by_vod:
                # View buckets are VOD buckets: read just the landed partitions touched.
                view_buckets = touched
                subset = self._landed_buckets(touched).drop(BUCKET)
            else:
                view_buckets = [
                    r[0] for r in batch.select(bucket_of(view.comment_key(), self.buckets)).distinct().collect()
                ]
                keyed = self._landed_buckets(list(range(self.buckets))).withColumn(
                    "_k", bucket_of(view.comment_key(), self.buckets)
                )
                subset = keyed.where(F.col("_k").isin(view_buckets)).drop("_k", BUCKET)
            rows = view.build(subset).withColumn(BUCKET, bucket_of(F.col(view.key), self.buckets))
            rows = rows.where(F.col(BUCKET).isin(view_buckets)).hint("rebalance", BUCKET)
            (
                rows.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BUCKET)
                .parquet(self.view_path(view))
            )

    def run(self, source: DataFrame, checkpoint: str) -> None:
        """Process everything available in ``source`` (a streaming DataFrame) and stop."""
        q = (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    def view(self, view: View) -> DataFrame:
        path = self.view_path(view)
        if not exists(self.spark, path):
            return None
        return self.spark.read.parquet(path).drop(BUCKET)


def comment_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Comments of the files under ``path`` (a folder or a glob) as a stream with the
    declared schema."""
    reader = spark.readStream.schema(schemas.COMMENT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


# Reference SQL (DuckDB dialect) for the landed table: one row per comment id.
LANDED_COMMENTS_SQL = "SELECT DISTINCT ON (_id) * FROM chat_comments"
