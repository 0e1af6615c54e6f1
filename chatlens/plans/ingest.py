"""Landing jobs: raw service pages and JSON-lines files into typed tables.

Each job writes its clean rows and its quarantine (failed pages or records, with a
reason) as Parquet tables in a new folder under the shared folder, and returns the clean
table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.session import run_dir
from chatlens.sources import pages as P
from chatlens.sources.tables import Tables


def land(spark: SparkSession, name: str, clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Write ``clean`` and ``quarantine`` under a new run folder; return ``clean`` read back."""
    out = run_dir(spark, name)
    clean.write.mode("errorifexists").parquet(f"{out}/clean")
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean")


def ingest_user_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed channel rows decoded from the user lookup pages."""
    users, bad = P.decode_user_pages(Tables(spark, folder).api_pages)
    return land(spark, "ingest_user_pages", users, bad)


def ingest_video_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed VOD rows decoded from the VOD listing pages."""
    videos, bad = P.decode_video_pages(Tables(spark, folder).api_pages)
    return land(spark, "ingest_video_pages", videos, bad)


def ingest_comment_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed comment rows of every complete cursor chain of the comment pages."""
    comments, bad = P.decode_comment_pages(Tables(spark, folder).api_pages)
    return land(spark, "ingest_comment_pages", comments, bad)


def page_fetch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per VOD audit of the comment page fetches."""
    return P.page_fetch_report(Tables(spark, folder).api_pages)
