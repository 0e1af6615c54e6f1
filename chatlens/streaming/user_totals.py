"""The sentiment report of a comment stream, kept current by adding up differences.

Spark's streaming state remembers the keys of all messages seen so far, so that a message counts
once however often and however late it arrives. Each micro-batch scores only its new messages,
sums them up per chatter and VOD, and merges these sums into the stored totals. No comment is
read twice, and no old comment is kept.

Totals lie in buckets of VODs. A batch writes a new version of the buckets it touches, named by
the batch, from the version before it. A batch that runs again after a failure starts from that
same earlier version, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens.operators import messages as M
from chatlens.operators import metrics, sentiment
from chatlens.sources.state import delete, exists
from chatlens.streaming.chat_stream import BUCKET, bucket_of

VERSION = "_version"
TOTALS = T.StructType(
    [T.StructField(c, T.StringType()) for c in metrics.CHATTER_KEY]
    + [T.StructField(s, T.DoubleType()) for s in sentiment.SCORES]
    + [T.StructField("scored", T.LongType())]
)


class UserTotals:
    """Sums of the scores of each chatter and VOD under ``folder``.

    ``buckets`` must stay the same for a folder; more of them make each merge smaller."""

    def __init__(self, spark: SparkSession, folder: str, words: DataFrame, buckets: int = 64):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/totals"
        self.words = words
        self.buckets = buckets
        self.written: dict[int, list[int]] = {}

    def _versions(self, before: int | None = None) -> dict[int, int]:
        """The newest version of each bucket, older than the batch ``before``."""
        if not exists(self.spark, self.path):
            return {}
        stored = self.spark.read.schema(f"{BUCKET} int, {VERSION} long").parquet(self.path)
        if before is not None:
            stored = stored.where(F.col(VERSION) < before)
        return dict(stored.groupBy(BUCKET).agg(F.max(VERSION)).collect())

    def _folder(self, bucket: int, version: int) -> str:
        return f"{self.path}/{BUCKET}={bucket}/{VERSION}={version}"

    def _read(self, versions: dict[int, int]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], TOTALS)
        return self.spark.read.schema(TOTALS).parquet(*(self._folder(*v) for v in versions.items()))

    def merge(self, messages: DataFrame, batch_id: int) -> None:
        """Add messages that no earlier batch held."""
        scored = sentiment.score(messages, "message", M.COMMENT_KEY, self.words)
        sums = scored.groupBy(*metrics.CHATTER_KEY).agg(
            *[F.sum(s).alias(s) for s in sentiment.SCORES], F.count("compound").alias("scored")
        )
        sums = sums.persist()
        bucket = bucket_of(F.col("vod_id"), self.buckets)
        touched = [r[0] for r in sums.select(bucket).distinct().collect()]
        if touched:
            before = {b: v for b, v in self._versions(batch_id).items() if b in touched}
            merged = self._read(before).unionByName(sums).groupBy(*metrics.CHATTER_KEY).agg(
                *[F.sum(c).alias(c) for c in [*sentiment.SCORES, "scored"]]
            )
            merged = merged.select("*", bucket.alias(BUCKET), F.lit(batch_id).cast("long").alias(VERSION))
            (
                merged.hint("rebalance", BUCKET)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BUCKET, VERSION)
                .parquet(self.path)
            )
            self._forget(touched, batch_id)
        sums.unpersist()

    def _forget(self, touched: list[int], batch_id: int) -> None:
        """Delete versions of this run that neither readers nor a repeated batch need."""
        for bucket in touched:
            mine = self.written.setdefault(bucket, [])
            mine.append(batch_id)
            if len(mine) > 2:
                delete(self.spark, self._folder(bucket, mine.pop(0)))

    def run(self, comments: DataFrame, checkpoint: str) -> None:
        """Add everything available in ``comments`` (a streaming DataFrame) and stop."""
        query = (
            M.message_rows(comments)
            .writeStream.foreachBatch(self.merge)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def report(self, videos: DataFrame) -> DataFrame:
        """The report over all comments so far, with the columns of the batch report."""
        return metrics.report_of_totals(self._read(self._versions()), videos)
