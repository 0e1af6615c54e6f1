"""Jobs for chat patterns: sessions, bursts, token statistics, sampling, approximate
aggregates and channel graphs, over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators import graph, tokens
from chatlens.operators.sentiment import word_table
from chatlens.sources.tables import Tables


def spam_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Chatters repeating one text within 30 seconds, three times or more, in a VOD."""
    return tokens.spam_bursts(Tables(spark, folder).chat_comments)


def chatter_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Chatter sessions per VOD, split by ten quiet minutes."""
    return tokens.chatter_sessions(Tables(spark, folder).chat_comments)


def unscored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent tokens missing from the lexicon."""
    t = Tables(spark, folder)
    return tokens.unscored_tokens(t.chat_comments, word_table(t.lexicon, t.modifiers))


def token_valence_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated valence of frequent tokens outside the lexicon."""
    t = Tables(spark, folder)
    return tokens.token_valence_estimate(t.chat_comments, word_table(t.lexicon, t.modifiers))


def heavy_hitter_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent chat tokens (share of all token occurrences above 0.075%)."""
    return tokens.heavy_hitter_tokens(Tables(spark, folder).chat_comments)


def approx_distinct_chatters(spark: SparkSession, folder: str) -> DataFrame:
    """Per VOD, exact comments and approximate distinct chatters."""
    return tokens.approx_distinct_chatters(Tables(spark, folder).chat_comments)


def approx_sentiment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of compound per channel."""
    t = Tables(spark, folder)
    return tokens.approx_sentiment_quantiles(t.chat_comments, t.videos, word_table(t.lexicon, t.modifiers))


def sample_comments(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible one-percent sample of comments."""
    return tokens.sample_comments(Tables(spark, folder).chat_comments)


def audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Channel pairs sharing at least five chatters."""
    t = Tables(spark, folder)
    return graph.audience_overlap(t.chat_comments, t.videos)


def audience_components(spark: SparkSession, folder: str) -> DataFrame:
    """Channels grouped into components linked by shared chatters."""
    t = Tables(spark, folder)
    return graph.audience_components(t.chat_comments, t.videos)


def channel_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Random-surfer rank of channels over chatter moves."""
    t = Tables(spark, folder)
    return graph.channel_rank(t.chat_comments, t.videos)


def moderation_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted probability that moderators delete each held-out comment."""
    from chatlens.operators import learn

    return learn.moderation_classifier(Tables(spark, folder).chat_comments)


def token_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of all chat tokens and emotes, learned from their contexts."""
    from chatlens.operators import learn

    return learn.token_embeddings(Tables(spark, folder).chat_comments)


def chatter_segments(spark: SparkSession, folder: str) -> DataFrame:
    """K-means behaviour segments of chatters."""
    from chatlens.operators import learn

    t = Tables(spark, folder)
    return learn.chatter_segments(t.chat_comments, word_table(t.lexicon, t.modifiers))


def chatter_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Communities of chatters from mentions and shared VODs."""
    t = Tables(spark, folder)
    return graph.chatter_communities(t.chat_comments, t.videos)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Comments that arrived five minutes or more after their creation time."""
    from chatlens.operators import activity

    t = Tables(spark, folder)
    return activity.late_arrivals(t.chat_comments, t.comment_arrivals)


def recommend_vods(spark: SparkSession, folder: str) -> DataFrame:
    """Ten VODs for every chatter, learned from nine tenths of the replies; those whose id is
    divisible by 10 are held out to measure the offers."""
    from chatlens.operators import recommend

    return recommend.recommend_vods(Tables(spark, folder).chat_replies.where("reply_id % 10 <> 0"))
