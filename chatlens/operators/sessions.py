"""Gap-based sessions: maximal runs of events where each follows the previous one within
``gap`` seconds, per group (a chatter in a VOD, or a chatter's repeated text in a VOD).

Events are first counted into buckets of ``gap`` seconds per group (a partial-then-final
aggregate, so a chatter or spam bot with a huge share of the rows is pre-aggregated on
every map task). Two events in one bucket are always within ``gap`` of each other, so a
session can only start at the earliest event of a bucket, and only when the previous
non-empty bucket is not adjacent or ends more than ``gap`` earlier. The ordered pass that
links buckets into sessions therefore sees at most one row per ``gap`` seconds of a
group's time span (a VOD's chat spans hours), however many events the group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(
    df: DataFrame,
    group: list[str],
    ts: str,
    gap_seconds: int,
    sums: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per session: ``group`` columns, ``start``, ``end``, ``events`` and the sums
    of the ``sums`` expressions (evaluated per event)."""
    sums = sums or {}
    gap_us = gap_seconds * 1_000_000
    micros = F.unix_micros(F.col(ts))
    buckets = df.groupBy(*group, F.floor(micros / gap_us).alias("_bucket")).agg(
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.count("*").alias("_events"),
        *[F.sum(expr).alias(name) for name, expr in sums.items()],
    )
    w = Window.partitionBy(*group).orderBy("_bucket")
    prev_bucket = F.lag("_bucket").over(w)
    prev_last = F.lag("_last").over(w)
    starts = buckets.select(
        "*",
        (
            prev_bucket.isNull()
            | (prev_bucket < F.col("_bucket") - 1)
            | (F.unix_micros(F.col("_first")) - F.unix_micros(prev_last) > gap_us)
        )
        .cast("int")
        .alias("_starts"),
    )
    numbered = starts.select("*", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_session"))
    return numbered.groupBy(*group, "_session").agg(
        F.min("_first").alias("start"),
        F.max("_last").alias("end"),
        F.sum("_events").alias("events"),
        *[F.sum(name).alias(name) for name in sums],
    ).drop("_session")
