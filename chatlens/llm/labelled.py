"""Labelled rows for the classifiers: which rows may teach, and a bounded sample of them."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str = "doc_id") -> Column:
    """True for the third of the rows that no classifier learns from, by the key's checksum."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def bounded_sample(rows: DataFrame, most: int, by: str) -> pa.Table:
    """At most about ``most`` rows for each value of ``by``, drawn by a hash of the key
    ``doc_id``, so the same tables give the same sample. Values of ``by`` are few."""
    counts = {r[by]: r["count"] for r in rows.groupBy(by).count().collect()}
    drawn = F.lit(False)
    for value, count in counts.items():
        share = min(1.0, most / count)
        drawn = drawn | ((F.col(by) == value) & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1))
    return rows.where(drawn).select("text", by).toArrow()
