"""Reading the service's ISO-8601 UTC strings as instants, independent of the session
time zone. Three forms occur: six, three or no fraction digits, always ending in 'Z'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
    "yyyy-MM-dd'T'HH:mm:ss.SSSX",
    "yyyy-MM-dd'T'HH:mm:ssX",
)
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3}|\.\d{6})?Z$"


def instant(text: Column) -> Column:
    """The string as a timestamp, null when it is not one of the three forms."""
    parsed = [F.try_to_timestamp(text, F.lit(f)) for f in ISO_FORMATS]
    return F.when(text.rlike(ISO_PATTERN), F.coalesce(*parsed))


def floor_to(ts: Column, seconds: int) -> Column:
    """``ts`` truncated to a whole multiple of ``seconds`` since the epoch (UTC)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def _utc_day(ts: Column) -> Column:
    """Whole days since 1970-01-01, whatever the session time zone."""
    return F.floor(F.unix_seconds(ts) / 86400).cast("int")


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(_utc_day(ts))


def utc_hour(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def iso_weekday(ts: Column) -> Column:
    """1 = Monday .. 7 = Sunday, of the UTC date. Day 0 was a Thursday."""
    return F.pmod(_utc_day(ts) + 3, F.lit(7)) + 1
