"""VOD durations written like ``3h13m49s``, ``42m7s`` or ``15s``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DURATION_PATTERN = r"^(?:(\d+)h)?(?:(\d+)m)?(?:(\d+)s)?$"


def duration_seconds(text: Column) -> Column:
    """Total seconds as a bigint; null when the text does not match or has no part."""
    parts = [F.regexp_extract(text, DURATION_PATTERN, i) for i in (1, 2, 3)]
    nums = [F.coalesce(p.try_cast("bigint"), F.lit(0)) for p in parts]
    matched = text.rlike(DURATION_PATTERN) & (F.length(text) > 0)
    return F.when(matched, nums[0] * 3600 + nums[1] * 60 + nums[2])
