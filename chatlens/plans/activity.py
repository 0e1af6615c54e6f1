"""Chat analytics jobs over a tables folder: volume, audience, moderation and sentiment
per VOD, channel, chatter, minute and language."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators import activity as A
from chatlens.operators.sentiment import word_table
from chatlens.session import run_dir
from chatlens.sources.tables import Tables


def _words(t: Tables) -> DataFrame:
    return word_table(t.lexicon, t.modifiers)


def vod_sentiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per VOD: chat volume, distinct chatters and the mix of message sentiment."""
    t = Tables(spark, folder)
    return A.vod_sentiment_summary(t.chat_comments, t.videos, _words(t))


def streamer_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and UTC day: chat volume and mean sentiment."""
    t = Tables(spark, folder)
    return A.streamer_daily_sentiment(t.chat_comments, t.videos, _words(t))


def top_chatters_per_vod(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most active chatters of every VOD."""
    return A.top_chatters_per_vod(Tables(spark, folder).chat_comments)


def subscriber_version_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean sentiment per channel by subscriber badge version."""
    t = Tables(spark, folder)
    return A.subscriber_version_sentiment(t.chat_comments, t.videos, _words(t))


def chat_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Comments and chatters per VOD and UTC minute."""
    return A.chat_rate_per_minute(Tables(spark, folder).chat_comments)


def top_tokens_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most used tokens of each channel's chat."""
    t = Tables(spark, folder)
    return A.top_tokens_per_channel(t.chat_comments, t.videos)


def channel_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: chatters, loyal chatters, VODs with chat and comments."""
    t = Tables(spark, folder)
    return A.channel_audience(t.chat_comments, t.videos)


def returning_chatters(spark: SparkSession, folder: str) -> DataFrame:
    """Per VOD, how many chatters also chatted in the channel's previous VOD."""
    t = Tables(spark, folder)
    return A.returning_chatters(t.chat_comments, t.videos)


def chatter_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and chatter: first comment instant and VOD, and comment count."""
    t = Tables(spark, folder)
    return A.chatter_first_seen(t.chat_comments, t.videos)


def badge_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Comments and chatters per badge id and version."""
    return A.badge_inventory(Tables(spark, folder).chat_comments)


def validate_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Check every comment against the landing rules; write clean rows and the quarantine
    (with reasons) as tables; return each comment's verdict."""
    t = Tables(spark, folder)
    checked = A.validate_comments(t.chat_comments, t.videos)
    out = run_dir(spark, "validate_comments")
    checked.write.parquet(f"{out}/checked")
    landed = spark.read.parquet(f"{out}/checked")
    landed.where("valid").drop("valid", "reasons").write.parquet(f"{out}/clean")
    landed.where("not valid").drop("valid").write.parquet(f"{out}/quarantine")
    return landed.select("_id", "valid", "reasons")


def duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per VOD: repeated rows and same-message duplicates."""
    return A.duplicate_audit(Tables(spark, folder).chat_comments)


def orphan_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Chat of VODs missing from the VOD listings."""
    t = Tables(spark, folder)
    return A.orphan_comments(t.chat_comments, t.videos)


def renamed_chatters(spark: SparkSession, folder: str) -> DataFrame:
    """Chatters seen under more than one login."""
    return A.renamed_chatters(Tables(spark, folder).chat_comments)


def copypasta_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Long texts pasted by many different chatters."""
    return A.copypasta_detection(Tables(spark, folder).chat_comments)


def best_moments(spark: SparkSession, folder: str) -> DataFrame:
    """The three most positive busy minutes of each VOD."""
    t = Tables(spark, folder)
    return A.best_moments(t.chat_comments, _words(t))


def peak_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """The five busiest chat minutes of each VOD."""
    return A.peak_minutes(Tables(spark, folder).chat_comments)


def moderation_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel, the share of chat that moderators deleted."""
    t = Tables(spark, folder)
    return A.moderation_rate(t.chat_comments, t.videos)


def message_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per VOD, message length in characters and tokens."""
    return A.message_length_stats(Tables(spark, folder).chat_comments)


def mention_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted mention edges from chatters to logins, per channel."""
    t = Tables(spark, folder)
    return A.mention_graph(t.chat_comments, t.videos)


def subscriber_share_per_vod(spark: SparkSession, folder: str) -> DataFrame:
    """Per VOD, the share of chatters showing a subscriber badge."""
    return A.subscriber_share_per_vod(Tables(spark, folder).chat_comments)


def vod_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Per VOD, chat relative to views and to length."""
    t = Tables(spark, folder)
    return A.vod_engagement(t.chat_comments, t.videos)


def chatter_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per chatter."""
    t = Tables(spark, folder)
    return A.chatter_profile(t.chat_comments, _words(t))


def channel_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 channels with the most chat."""
    t = Tables(spark, folder)
    return A.channel_leaderboard(t.chat_comments, t.videos)


def hourly_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Chat volume per channel by ISO weekday and UTC hour."""
    t = Tables(spark, folder)
    return A.hourly_heatmap(t.chat_comments, t.videos)


def sentiment_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Mean chat sentiment by VOD language."""
    t = Tables(spark, folder)
    return A.sentiment_by_language(t.chat_comments, t.videos, _words(t))


def sentiment_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and mean sentiment per VOD over five-minute windows sliding by a minute."""
    t = Tables(spark, folder)
    return A.sentiment_windows(t.chat_comments, _words(t))


def trending_vods(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour, the five VODs with the most comments."""
    return A.trending_vods(Tables(spark, folder).chat_comments)
