"""Streaming jobs over the chat comment table of a folder.

Each job reads the comments as a file stream, runs until everything available is
processed (``availableNow``), and returns its maintained table. State (the landed
comments, the views and the stream checkpoint) lives in the folder ``store``; a job started
again with the same ``store`` resumes there. Without one, a job starts in a new folder under
the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.time import floor_to, instant
from chatlens.operators import activity, tokens
from chatlens.operators.sentiment import word_table
from chatlens.session import run_dir
from chatlens.sources.tables import Tables, stream_path
from chatlens.streaming.chat_stream import ChatStream, View, comment_stream
from chatlens.streaming.user_totals import UserTotals


def run_views(spark: SparkSession, folder: str, name: str, views: list[View], store: str | None = None) -> ChatStream:
    store = store or run_dir(spark, name)
    stream = ChatStream(spark, store, views)
    stream.run(comment_stream(spark, stream_path(folder, "chat_comments")), f"{store}/checkpoint")
    return stream


def _result(stream: ChatStream, view: View, empty: DataFrame) -> DataFrame:
    out = stream.view(view)
    return out if out is not None else empty.limit(0)


def stream_ingest_comments(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Land the comment stream once per comment id; return the landed table."""
    return run_views(spark, folder, "stream_ingest_comments", [], store).landed()


def stream_chat_rate(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Per-minute comments and chatters per VOD, kept current over the stream."""
    view = View("chat_rate", activity.chat_rate_per_minute)
    s = run_views(spark, folder, "stream_chat_rate", [view], store)
    return _result(s, view, activity.chat_rate_per_minute(s.landed()))


def stream_user_metrics(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The per-chatter sentiment report; each batch adds its new messages to the totals."""
    t = Tables(spark, folder)
    store = store or run_dir(spark, "stream_user_metrics")
    totals = UserTotals(spark, store, word_table(t.lexicon, t.modifiers))
    totals.run(comment_stream(spark, stream_path(folder, "chat_comments")), f"{store}/checkpoint")
    return totals.report(t.videos)


def stream_sentiment_windows(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Chat mood per VOD over five-minute windows sliding by one minute."""
    t = Tables(spark, folder)
    words = word_table(t.lexicon, t.modifiers)
    view = View("sentiment_windows", lambda c: activity.sentiment_windows(c, words))
    s = run_views(spark, folder, "stream_sentiment_windows", [view], store)
    return _result(s, view, activity.sentiment_windows(s.landed(), words))


def stream_chatter_sessions(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Chatter sessions per VOD with a ten-minute gap, late comments merged in."""
    view = View("chatter_sessions", tokens.chatter_sessions)
    s = run_views(spark, folder, "stream_chatter_sessions", [view], store)
    return _result(s, view, tokens.chatter_sessions(s.landed()))


def stream_spam_alerts(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Repeated-text bursts, kept current as the chat streams in."""
    view = View("spam_alerts", tokens.spam_bursts)
    s = run_views(spark, folder, "stream_spam_alerts", [view], store)
    return _result(s, view, tokens.spam_bursts(s.landed()))


def stream_trending_vods(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Per UTC hour, the five VODs with the most chat."""
    view = View(
        "trending_vods",
        activity.trending_vods,
        key="hour",
        comment_key=lambda: floor_to(instant(F.col("created_at")), 3600),
        by_vod=False,
    )
    s = run_views(spark, folder, "stream_trending_vods", [view], store)
    return _result(s, view, activity.trending_vods(s.landed()))
