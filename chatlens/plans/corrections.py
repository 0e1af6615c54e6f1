"""Correcting published sentiment reports after late chat.

A VOD's report is published some hours after the VOD was created, over the comments that had
arrived by then. Comments that arrive later add rows or change means. A comment arrives with its
first logged copy; one without a log entry was on time. A late copy of a message that was already
counted corrects nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.time import instant
from chatlens.operators import messages as M
from chatlens.operators import sentiment
from chatlens.operators.activity import first_arrivals
from chatlens.operators.metrics import CHATTER_KEY, MEANS, USER_KEY, fill_defaults
from chatlens.session import run_dir
from chatlens.sources.tables import Tables

HOURS = 24


def report_versions(comments: DataFrame, arrivals: DataFrame, videos: DataFrame, words: DataFrame, hours: int = HOURS) -> DataFrame:
    """The user key, ``messages_before`` and ``messages_after``, and each mean as published
    (``<mean>_before``, null where there was no row) and over all comments (``<mean>_after``)."""
    keyed = M.project_messages(comments.select("*", F.col("_id").alias("id")), carry=["id"]).drop("badges")
    arrived = F.coalesce(F.unix_micros("arrived_at"), F.lit(-(1 << 62)))
    first = keyed.join(first_arrivals(arrivals).withColumnRenamed("_id", "id"), "id", "left").groupBy(*M.COMMENT_KEY).agg(
        F.min(arrived).alias("arrived")
    )
    scored = sentiment.score(first, "message", M.COMMENT_KEY, words, carry=["arrived"])
    due = videos.select(F.col("id").alias("vod_id"), (F.unix_micros(instant(F.col("created_at"))) + hours * 3_600_000_000).alias("due"))
    # One row for each VOD: Spark may send this table to every machine by way of the driver.
    timed = scored.join(due.groupBy("vod_id").agg(F.min("due").alias("due")), "vod_id")
    early = F.col("arrived") <= F.col("due")
    counts = [F.count(F.when(early, 1)).alias("messages_before"), F.count("*").alias("messages_after")]
    means = [
        F.avg(F.when(early, F.col(s)) if when == "before" else F.col(s)).alias(f"{m}_{when}") for s, m in MEANS.items() for when in ("before", "after")
    ]
    rows = M.with_vods(timed.groupBy(*CHATTER_KEY).agg(*counts, *means), videos, "streamer_id", "vod_title")
    filled = fill_defaults(rows).select(*USER_KEY, "messages_before", "messages_after", *[f"{m}_{w}" for m in MEANS.values() for w in ("before", "after")])
    return filled.withColumns({f"{m}_before": F.when(F.col("messages_before") > 0, F.col(f"{m}_before")) for m in MEANS.values()})


def corrected_report(published: DataFrame, corrections: DataFrame) -> DataFrame:
    """The published report with its changed rows replaced and the missing ones added."""
    new = corrections.select(*USER_KEY, *[F.col(f"{m}_after").alias(m) for m in MEANS.values()])
    return published.join(new, USER_KEY, "left_anti").select(*new.columns).unionByName(new)


def late_report_corrections(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every report row that late comments add or change. Writes the report as published, the
    corrections and the corrected report to ``out`` (default: a new folder)."""
    t = Tables(spark, folder)
    out = out or run_dir(spark, "late_report_corrections")
    words = sentiment.word_table(t.lexicon, t.modifiers)
    report_versions(t.chat_comments, t.comment_arrivals, t.videos, words).write.parquet(f"{out}/versions")
    versions = spark.read.parquet(f"{out}/versions")
    before = versions.where("messages_before > 0").select(*USER_KEY, *[F.col(f"{m}_before").alias(m) for m in MEANS.values()])
    before.write.parquet(f"{out}/published")
    late = versions.where("messages_after > messages_before")
    corrected_report(spark.read.parquet(f"{out}/published"), late).write.parquet(f"{out}/corrected")
    compound = MEANS["compound"]
    return late.select(
        *USER_KEY, F.when(F.col("messages_before") == 0, "added").otherwise("changed").alias("change"),
        "messages_before", "messages_after",
        F.col(f"{compound}_before").alias("mean_compound_before"), F.col(f"{compound}_after").alias("mean_compound_after"),
    )
