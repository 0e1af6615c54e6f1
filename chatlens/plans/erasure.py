"""Erasing chatters who asked for it from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators import erasure
from chatlens.session import run_dir
from chatlens.sources.tables import Tables


def erase_chatters(spark: SparkSession, folder: str, requests: DataFrame, out: str | None = None) -> DataFrame:
    """Write ``chat_comments`` and ``chat_replies`` of ``folder`` without the chatters in
    ``requests`` (``user_id``) to ``out`` (default: a new folder) and return the comments."""
    t = Tables(spark, folder)
    out = out or run_dir(spark, "erase_chatters")
    requests = requests.where("user_id is not null").distinct()
    erasure.erase_replies(t.chat_replies, t.chat_comments, requests).write.parquet(f"{out}/chat_replies.parquet")
    erasure.erase_comments(t.chat_comments, requests).write.parquet(f"{out}/chat_comments.parquet")
    return Tables(spark, out).chat_comments
