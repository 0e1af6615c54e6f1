"""Chat activity analytics over comments counted once per comment id.

Every job starts from :func:`comments_once`: the few fields it needs, projected straight
from the Parquet scan, made distinct (rows equal in ``_id`` are copies, so the distinct
projection has one row per comment). Aggregates are partial-then-final, so a VOD or
chatter with a very large share of the chat is pre-aggregated on every map task, and
top-k ranks use a window with a rank filter, which Spark turns into a per-partition group
limit ahead of the sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions import text as T
from chatlens.functions.duration import duration_seconds
from chatlens.functions.time import floor_to, instant, iso_weekday, utc_date, utc_hour
from chatlens.operators import sentiment
from chatlens.operators.catalog import distinct_videos

FIELDS = {
    "_id": "_id",
    "content_id": "content_id",
    "channel_id": "channel_id",
    "created_at": "created_at",
    "state": "state",
    "user_id": "commenter._id",
    "user_name": "commenter.name",
    "body": "message.body",
    "badges": "message.user_badges",
}


def comments_once(comments: DataFrame, *fields: str) -> DataFrame:
    """``_id`` and the named fields of every comment, repeated rows once."""
    names = ["_id"] + [f for f in fields if f != "_id"]
    return comments.select(*[F.col(FIELDS[f]).alias(f) for f in names]).distinct()


def with_channel(df: DataFrame, videos: DataFrame, *cols: str) -> DataFrame:
    """Rows of known VODs with the VOD's channel (``streamer_id``) and ``cols`` of the
    VOD listing; comments of unknown VODs drop. Score or count by VOD before this join: what
    groups by VOD after it would keep a busy VOD's rows in one task."""
    v = distinct_videos(videos.select("id", "user_id", *cols)).withColumnRenamed("user_id", "streamer_id")
    return df.join(v, df["content_id"] == v["id"], "inner").drop("id")


def with_compound(df: DataFrame, words: DataFrame) -> DataFrame:
    """``df`` (one row per comment) with the ``compound`` score of its body; scoring groups
    by all columns of ``df``, which is how ``df`` is already partitioned after
    :func:`comments_once`, so it adds no shuffle."""
    scored = sentiment.score(df, "body", df.columns, words)
    return scored.drop("negative", "neutral", "positive")


def with_instant(df: DataFrame) -> DataFrame:
    return df.withColumn("ts", instant(F.col("created_at"))).where(F.col("ts").isNotNull())


def top_k(df: DataFrame, partition: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def chatters(uid: str = "user_id") -> Column:
    return F.count_distinct(F.col(uid))


def vod_sentiment_summary(comments: DataFrame, videos: DataFrame, words: DataFrame) -> DataFrame:
    c = with_compound(comments_once(comments, "content_id", "user_id", "body"), words)
    has_body = F.col("body").isNotNull()
    per_vod = c.groupBy("content_id").agg(
        F.count(F.when(has_body, 1)).alias("messages"),
        chatters().alias("chatters"),
        F.avg(F.when(has_body, F.col("compound"))).alias("mean_compound"),
        F.count(F.when(has_body & (F.col("compound") >= 0.05), 1)).alias("_pos"),
        F.count(F.when(has_body & (F.col("compound") <= -0.05), 1)).alias("_neg"),
    )
    v = distinct_videos(videos.select("id", "user_id"))
    out = per_vod.join(v, per_vod["content_id"] == v["id"], "left")
    return out.select(
        F.col("content_id").alias("vod_id"),
        F.col("user_id").alias("streamer_id"),
        "messages",
        "chatters",
        "mean_compound",
        F.try_divide(F.col("_pos").cast("double"), F.col("messages")).alias("positive_share"),
        F.try_divide(F.col("_neg").cast("double"), F.col("messages")).alias("negative_share"),
    )


def streamer_daily_sentiment(comments: DataFrame, videos: DataFrame, words: DataFrame) -> DataFrame:
    c = with_instant(comments_once(comments, "content_id", "created_at", "user_id", "body"))
    c = with_channel(with_compound(c, words), videos)
    has_body = F.col("body").isNotNull()
    return c.groupBy("streamer_id", utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.when(has_body, 1)).alias("messages"),
        chatters().alias("chatters"),
        F.avg(F.when(has_body, F.col("compound"))).alias("mean_compound"),
    )


def top_chatters_per_vod(comments: DataFrame, k: int = 10) -> DataFrame:
    c = comments_once(comments, "content_id", "user_id", "user_name", "created_at").where(
        F.col("user_id").isNotNull()
    )
    per = c.groupBy("content_id", "user_id").agg(
        F.count("*").alias("messages"),
        F.max_by("user_name", F.struct("created_at", "user_name")).alias("user_name"),
    )
    ranked = top_k(per, ["content_id"], [F.col("messages").desc(), F.col("user_id")], k)
    return ranked.select(F.col("content_id").alias("vod_id"), "rank", "user_id", "user_name", "messages")


def subscriber_version(badges: Column) -> Column:
    return F.array_min(
        F.transform(F.filter(badges, lambda b: b["_id"] == F.lit("subscriber")), lambda b: b["version"])
    )


def subscriber_version_sentiment(comments: DataFrame, videos: DataFrame, words: DataFrame) -> DataFrame:
    c = comments_once(comments, "content_id", "body", "badges").select(
        "_id", "content_id", "body", subscriber_version(F.col("badges")).alias("subscriber_version")
    )
    c = with_channel(with_compound(c, words), videos)
    has_body = F.col("body").isNotNull()
    return c.groupBy("streamer_id", "subscriber_version").agg(
        F.count(F.when(has_body, 1)).alias("messages"),
        F.avg(F.when(has_body, F.col("compound"))).alias("mean_compound"),
    )


def chat_rate_per_minute(comments: DataFrame) -> DataFrame:
    c = with_instant(comments_once(comments, "content_id", "created_at", "user_id"))
    return c.groupBy(F.col("content_id").alias("vod_id"), floor_to(F.col("ts"), 60).alias("minute")).agg(
        F.count("*").alias("comments"), chatters().alias("chatters")
    )


def token_rows(df: DataFrame) -> DataFrame:
    """One row per token occurrence (rule-1 tokens, lower-cased) of ``df.body``."""
    return df.select("*", F.explode(T.lower_tokens(F.col("body"))).alias("token"))


def top_tokens_per_channel(comments: DataFrame, videos: DataFrame, k: int = 20) -> DataFrame:
    c = with_channel(comments_once(comments, "content_id", "body"), videos)
    counts = token_rows(c).groupBy("streamer_id", "token").agg(F.count("*").alias("occurrences"))
    ranked = top_k(counts, ["streamer_id"], [F.col("occurrences").desc(), F.col("token")], k)
    return ranked.select("streamer_id", "rank", "token", "occurrences")


def channel_audience(comments: DataFrame, videos: DataFrame) -> DataFrame:
    per_vod = comments_once(comments, "content_id", "user_id").groupBy("content_id", "user_id").agg(F.count("*").alias("n"))
    c = with_channel(per_vod, videos)
    volume = c.groupBy("streamer_id").agg(
        F.count_distinct("content_id").alias("vods_with_chat"), F.sum("n").alias("comments")
    )
    per_user = (
        c.where(F.col("user_id").isNotNull())
        .groupBy("streamer_id", "user_id")
        .agg(F.count_distinct("content_id").alias("_vods"))
    )
    audience = per_user.groupBy("streamer_id").agg(
        F.count("*").alias("chatters"), F.count(F.when(F.col("_vods") >= 2, 1)).alias("loyal_chatters")
    )
    out = volume.join(audience, "streamer_id", "left")
    return out.select(
        "streamer_id",
        F.coalesce("chatters", F.lit(0)).alias("chatters"),
        F.coalesce("loyal_chatters", F.lit(0)).alias("loyal_chatters"),
        "vods_with_chat",
        "comments",
    )


def previous_vods(videos: DataFrame) -> DataFrame:
    """Each VOD with its channel's previous VOD (by creation instant, then numeric id)."""
    v = distinct_videos(videos.select("id", "user_id", "created_at"))
    w = Window.partitionBy("user_id").orderBy(instant(F.col("created_at")), F.col("id").try_cast("bigint"))
    return v.select(
        F.col("id").alias("vod_id"), F.col("user_id").alias("streamer_id"), F.lag("id").over(w).alias("prev_vod_id")
    )


def returning_chatters(comments: DataFrame, videos: DataFrame) -> DataFrame:
    audience = (
        comments.select(F.col("content_id").alias("vod_id"), F.col("commenter._id").alias("user_id"))
        .where(F.col("user_id").isNotNull())
        .distinct()
    )
    vods = previous_vods(videos)
    a = audience.join(vods, "vod_id")
    prev = audience.select(F.col("vod_id").alias("prev_vod_id"), "user_id", F.lit(1).alias("_back"))
    flagged = a.join(prev, ["prev_vod_id", "user_id"], "left")
    out = flagged.groupBy("vod_id", "streamer_id", "prev_vod_id").agg(
        F.count("*").alias("chatters"), F.count("_back").alias("returning")
    )
    return out.select(
        "vod_id", "streamer_id", "prev_vod_id", "chatters", "returning",
        (F.col("returning") / F.col("chatters")).alias("share"),
    )


def chatter_first_seen(comments: DataFrame, videos: DataFrame) -> DataFrame:
    c = with_instant(comments_once(comments, "content_id", "created_at", "user_id")).where(
        F.col("user_id").isNotNull()
    )
    c = with_channel(c, videos)
    order = F.struct(F.col("ts"), F.col("content_id").try_cast("bigint"), F.col("content_id"))
    return c.groupBy("streamer_id", "user_id").agg(
        F.min("ts").alias("first_seen"),
        F.min_by("content_id", order).alias("first_vod_id"),
        F.count("*").alias("comments"),
    )


def badge_inventory(comments: DataFrame) -> DataFrame:
    c = comments_once(comments, "user_id", "badges")
    pairs = c.select(
        "_id", "user_id", F.explode(F.array_distinct(F.col("badges"))).alias("b")
    ).select("_id", "user_id", F.col("b._id").alias("badge_id"), F.col("b.version").alias("version"))
    return pairs.groupBy("badge_id", "version").agg(F.count("*").alias("comments"), chatters().alias("chatters"))


VALIDATION_RULES = ["no_time", "bad_vod", "unknown_vod", "no_user", "no_text"]


def validate_comments(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Every comment (repeated rows once) with ``valid`` and the names of failed rules."""
    once = comments.dropDuplicates(["_id"])
    ids = distinct_videos(videos.select(F.col("id").alias("_vod")))
    c = once.join(ids, once["content_id"] == ids["_vod"], "left")
    checks = [
        instant(F.col("created_at")).isNull(),
        F.coalesce(~F.col("content_id").rlike(r"^[0-9]+$"), F.lit(True)),
        F.col("_vod").isNull(),
        F.col("commenter").isNull() | F.col("commenter._id").isNull(),
        F.col("message.body").isNull() | F.col("message.body").rlike(r"(?U)^\s*$"),
    ]
    reasons = F.filter(
        F.array(*[F.when(ok, F.lit(name)) for name, ok in zip(VALIDATION_RULES, checks)]),
        lambda r: r.isNotNull(),
    )
    return c.withColumn("reasons", reasons).drop("_vod").withColumn("valid", F.size("reasons") == 0)


def duplicate_audit(comments: DataFrame) -> DataFrame:
    c = comments.select(
        "_id", "content_id", "created_at",
        F.col("commenter._id").alias("uid"), F.col("commenter.name").alias("uname"), F.col("message.body").alias("body"),
    )
    counts = c.groupBy("content_id").agg(F.count("*").alias("rows"), F.count_distinct("_id").alias("distinct_ids"))
    groups = (
        c.groupBy("content_id", "created_at", "uid", "uname", "body")
        .agg(F.count_distinct("_id").alias("_n"))
        .where(F.col("_n") >= 2)
        .groupBy("content_id")
        .agg(F.count("*").alias("same_message_groups"))
    )
    out = counts.join(groups, "content_id", "left")
    return out.select(
        F.col("content_id").alias("vod_id"), "rows", "distinct_ids",
        (F.col("rows") - F.col("distinct_ids")).alias("repeated_rows"),
        F.coalesce("same_message_groups", F.lit(0)).alias("same_message_groups"),
    )


def orphan_comments(comments: DataFrame, videos: DataFrame) -> DataFrame:
    c = comments_once(comments, "content_id", "channel_id", "created_at")
    ids = distinct_videos(videos.select(F.col("id").alias("content_id")))
    orphans = c.join(ids, "content_id", "left_anti")
    return orphans.groupBy(F.col("content_id").alias("vod_id")).agg(
        F.count("*").alias("comments"),
        F.min("channel_id").alias("channel_id"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )


def renamed_chatters(comments: DataFrame) -> DataFrame:
    c = comments.select(F.col("commenter._id").alias("user_id"), F.col("commenter.name").alias("name")).where(
        F.col("user_id").isNotNull() & F.col("name").isNotNull()
    ).distinct()
    names = c.groupBy("user_id").agg(F.array_sort(F.collect_list("name")).alias("names"))
    return names.where(F.size("names") >= 2).select("user_id", "names", F.size("names").alias("name_count"))


def copypasta_detection(comments: DataFrame, min_chars: int = 100, min_chatters: int = 3) -> DataFrame:
    c = comments_once(comments, "content_id", "user_id", "created_at", "body").where(F.col("body").isNotNull())
    c = c.withColumn("text", T.normalised(F.col("body"))).where(F.length("text") >= min_chars)
    out = c.groupBy("text").agg(
        chatters().alias("chatters"),
        F.count("*").alias("comments"),
        F.count_distinct("content_id").alias("vods"),
        F.min("created_at").alias("first_created"),
    )
    return out.where(F.col("chatters") >= min_chatters)


def best_moments(comments: DataFrame, words: DataFrame, k: int = 3, min_messages: int = 10) -> DataFrame:
    c = with_instant(comments_once(comments, "content_id", "created_at", "body")).where(F.col("body").isNotNull())
    c = with_compound(c, words)
    per = c.groupBy("content_id", floor_to(F.col("ts"), 60).alias("minute")).agg(
        F.count("*").alias("messages"), F.avg("compound").alias("mean_compound")
    )
    per = per.where(F.col("messages") >= min_messages)
    ranked = top_k(per, ["content_id"], [F.col("mean_compound").desc(), F.col("minute")], k)
    return ranked.select(F.col("content_id").alias("vod_id"), "rank", "minute", "messages", "mean_compound")


def peak_minutes(comments: DataFrame, k: int = 5) -> DataFrame:
    c = with_instant(comments_once(comments, "content_id", "created_at"))
    per = c.groupBy("content_id", floor_to(F.col("ts"), 60).alias("minute")).agg(F.count("*").alias("comments"))
    ranked = top_k(per, ["content_id"], [F.col("comments").desc(), F.col("minute")], k)
    return ranked.select(F.col("content_id").alias("vod_id"), "rank", "minute", "comments")


def moderation_rate(comments: DataFrame, videos: DataFrame) -> DataFrame:
    c = with_channel(comments_once(comments, "content_id", "state", "user_id"), videos)
    deleted = F.col("state") == "deleted"
    out = c.groupBy("streamer_id").agg(
        F.count("*").alias("comments"),
        F.count(F.when(deleted, 1)).alias("deleted"),
        F.count_distinct(F.when(deleted, F.col("user_id"))).alias("deleting_chatters"),
    )
    return out.select(
        "streamer_id", "comments", "deleted", (F.col("deleted") / F.col("comments")).alias("share"), "deleting_chatters"
    )


def message_length_stats(comments: DataFrame) -> DataFrame:
    c = comments_once(comments, "content_id", "body").where(F.col("body").isNotNull())
    return c.groupBy(F.col("content_id").alias("vod_id")).agg(
        F.count("*").alias("messages"),
        F.avg(F.length("body")).alias("mean_chars"),
        F.max(F.length("body")).cast("int").alias("max_chars"),
        F.avg(F.size(T.tokens(F.col("body")))).alias("mean_tokens"),
    )


def mention_graph(comments: DataFrame, videos: DataFrame) -> DataFrame:
    c = comments_once(comments, "content_id", "user_id", "body").where(F.col("user_id").isNotNull())
    c = with_channel(c, videos)
    m = c.select("streamer_id", "user_id", F.explode(T.mentions(F.col("body"))).alias("mentioned_login"))
    return m.groupBy("streamer_id", "user_id", "mentioned_login").agg(F.count("*").alias("mentions"))


def subscriber_share_per_vod(comments: DataFrame) -> DataFrame:
    c = comments_once(comments, "content_id", "user_id", "badges").where(F.col("user_id").isNotNull())
    is_sub = F.exists(F.coalesce(F.col("badges"), F.array()), lambda b: b["_id"] == F.lit("subscriber"))
    out = c.groupBy("content_id").agg(
        chatters().alias("chatters"), F.count_distinct(F.when(is_sub, F.col("user_id"))).alias("subscribers")
    )
    return out.select(
        F.col("content_id").alias("vod_id"), "chatters", "subscribers",
        (F.col("subscribers") / F.col("chatters")).alias("share"),
    )


def vod_engagement(comments: DataFrame, videos: DataFrame) -> DataFrame:
    per = comments_once(comments, "content_id").groupBy("content_id").agg(F.count("*").alias("comments"))
    v = distinct_videos(videos.select("id", "user_id", "view_count", "duration"))
    out = per.join(v, per["content_id"] == v["id"], "inner")
    hours = duration_seconds(F.col("duration")) / 3600.0
    return out.select(
        F.col("id").alias("vod_id"),
        F.col("user_id").alias("streamer_id"),
        "comments",
        F.when(F.col("view_count") != 0, 1000.0 * F.col("comments") / F.col("view_count")).alias("per_1000_views"),
        F.when(hours > 0, F.col("comments") / hours).alias("per_hour"),
    )


def chatter_profile(comments: DataFrame, words: DataFrame) -> DataFrame:
    c = comments_once(comments, "content_id", "channel_id", "state", "user_id", "user_name", "created_at", "body")
    c = with_compound(c.where(F.col("user_id").isNotNull()), words)
    return c.groupBy("user_id").agg(
        F.count("*").alias("comments"),
        F.count_distinct("content_id").alias("vods"),
        F.count_distinct("channel_id").alias("channels"),
        F.count(F.when(F.col("state") == "deleted", 1)).alias("deleted"),
        F.avg(F.when(F.col("body").isNotNull(), F.col("compound"))).alias("mean_compound"),
        F.max_by("user_name", F.struct("created_at", "user_name")).alias("latest_name"),
    )


def channel_leaderboard(comments: DataFrame, videos: DataFrame, k: int = 100) -> DataFrame:
    c = with_channel(comments_once(comments, "content_id", "user_id"), videos)
    per = c.groupBy("streamer_id").agg(F.count("*").alias("comments"), chatters().alias("chatters"))
    logins = distinct_videos(videos.select("user_id", "user_login")).groupBy(
        F.col("user_id").alias("streamer_id")
    ).agg(F.min("user_login").alias("login"))
    top = per.orderBy(F.col("comments").desc(), F.col("streamer_id")).limit(k)
    ranked = top.select("*", F.row_number().over(Window.orderBy(F.col("comments").desc(), F.col("streamer_id"))).alias("rank"))
    return ranked.join(logins, "streamer_id", "left").select("rank", "streamer_id", "login", "comments", "chatters")


def hourly_heatmap(comments: DataFrame, videos: DataFrame) -> DataFrame:
    c = with_channel(with_instant(comments_once(comments, "content_id", "created_at")), videos)
    return c.groupBy(
        "streamer_id", iso_weekday(F.col("ts")).alias("weekday"), utc_hour(F.col("ts")).alias("hour")
    ).agg(F.count("*").alias("comments"))


def sentiment_by_language(comments: DataFrame, videos: DataFrame, words: DataFrame) -> DataFrame:
    c = comments_once(comments, "content_id", "body").where(F.col("body").isNotNull())
    c = with_channel(with_compound(c, words), videos, "language")
    return c.groupBy("language").agg(
        F.count_distinct("content_id").alias("vods"),
        F.count("*").alias("messages"),
        F.avg("compound").alias("mean_compound"),
    )


def moderation_labels(comments: DataFrame) -> DataFrame:
    """Comments with a body: ``_id, body, label`` (1 when moderators deleted it)."""
    c = comments_once(comments, "state", "body").where(F.col("body").isNotNull())
    return c.select("_id", "body", (F.col("state") == "deleted").cast("int").alias("label"))


def sentiment_windows(comments: DataFrame, words: DataFrame, size: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Messages and mean compound per VOD over sliding windows aligned to whole minutes."""
    c = with_instant(comments_once(comments, "content_id", "created_at", "body")).where(F.col("body").isNotNull())
    c = with_compound(c, words)
    w = c.groupBy("content_id", F.window("ts", size, slide).alias("w")).agg(
        F.count("*").alias("messages"), F.avg("compound").alias("mean_compound")
    )
    return w.select(F.col("content_id").alias("vod_id"), F.col("w.start").alias("window_start"), "messages", "mean_compound")


def trending_vods(comments: DataFrame, k: int = 5) -> DataFrame:
    """Per UTC hour, the ``k`` VODs with the most comments (ties by smaller VOD id)."""
    c = with_instant(comments_once(comments, "content_id", "created_at"))
    per = c.groupBy(floor_to(F.col("ts"), 3600).alias("hour"), "content_id").agg(F.count("*").alias("comments"))
    ranked = top_k(per, ["hour"], [F.col("comments").desc(), F.col("content_id")], k)
    return ranked.select("hour", "rank", F.col("content_id").alias("vod_id"), "comments")


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """``_id`` and the time at which the first copy of the comment arrived."""
    return arrivals.where(F.col("comment_id").isNotNull()).groupBy(F.col("comment_id").alias("_id")).agg(
        F.min("arrived_at").alias("arrived_at")
    )


def late_arrivals(comments: DataFrame, arrivals: DataFrame, min_delay_seconds: int = 300) -> DataFrame:
    """Comments whose first copy arrived ``min_delay_seconds`` or more after their creation:
    ``_id, vod_id, user_id, created_at, arrived_at, delay_seconds``. Comments without a
    readable time or a logged arrival are left out."""
    c = with_instant(comments_once(comments, "content_id", "user_id", "created_at"))
    delay = (F.unix_micros("arrived_at") - F.unix_micros("ts")) / 1_000_000.0
    late = c.join(first_arrivals(arrivals), "_id").withColumn("delay_seconds", delay)
    return late.where(F.col("delay_seconds") >= min_delay_seconds).select(
        "_id", F.col("content_id").alias("vod_id"), "user_id", "created_at", "arrived_at", "delay_seconds"
    )


# Reference SQL (DuckDB dialect) for activity queries, over the tables as views.
ONCE_CTE = """
WITH c AS (
  SELECT DISTINCT ON (_id) _id, content_id, channel_id, created_at, state,
         struct_extract(commenter, '_id') AS user_id, struct_extract(commenter, 'name') AS user_name,
         struct_extract(message, 'body') AS body, struct_extract(message, 'user_badges') AS badges
  FROM chat_comments
),
v AS (SELECT DISTINCT id, user_id AS streamer_id, user_login FROM videos)
"""

TOP_CHATTERS_SQL = ONCE_CTE + """
, per AS (
  SELECT content_id, user_id, count(*) AS messages,
         arg_max_null(user_name, (created_at IS NOT NULL, created_at, user_name IS NOT NULL, user_name)) AS user_name
  FROM c WHERE user_id IS NOT NULL GROUP BY 1, 2
)
SELECT content_id AS vod_id, CAST(rnk AS INTEGER) AS rank, user_id, user_name, messages FROM (
  SELECT *, row_number() OVER (PARTITION BY content_id ORDER BY messages DESC, user_id) AS rnk FROM per
) WHERE rnk <= 10
"""

CHANNEL_AUDIENCE_SQL = ONCE_CTE + """
, j AS (SELECT c.*, v.streamer_id FROM c JOIN v ON c.content_id = v.id),
per_user AS (SELECT streamer_id, user_id, count(DISTINCT content_id) AS n FROM j WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT j.streamer_id,
       (SELECT count(*) FROM per_user p WHERE p.streamer_id = j.streamer_id) AS chatters,
       (SELECT count(*) FROM per_user p WHERE p.streamer_id = j.streamer_id AND p.n >= 2) AS loyal_chatters,
       count(DISTINCT content_id) AS vods_with_chat, count(*) AS comments
FROM j GROUP BY 1
"""

BADGE_PAIRS_SQL = ONCE_CTE + """
, pairs AS (SELECT DISTINCT _id, user_id, b._id AS badge_id, b.version AS version
            FROM (SELECT _id, user_id, unnest(badges) AS b FROM c))
SELECT badge_id, version, count(*) AS comments, count(DISTINCT user_id) AS chatters FROM pairs GROUP BY 1, 2
"""

DUPLICATES_PER_VOD_SQL = """
WITH r AS (
  SELECT _id, content_id, created_at, struct_extract(commenter, '_id') AS uid,
         struct_extract(commenter, 'name') AS uname, struct_extract(message, 'body') AS body
  FROM chat_comments
),
g AS (
  SELECT content_id, count(*) AS groups FROM (
    SELECT content_id, created_at, uid, uname, body FROM r
    GROUP BY content_id, created_at, uid, uname, body HAVING count(DISTINCT _id) >= 2
  ) GROUP BY 1
)
SELECT r.content_id AS vod_id, count(*) AS rows, count(DISTINCT _id) AS distinct_ids,
       count(*) - count(DISTINCT _id) AS repeated_rows, coalesce(any_value(g.groups), 0) AS same_message_groups
FROM r LEFT JOIN g USING (content_id) GROUP BY r.content_id
"""

ORPHAN_CHAT_SQL = ONCE_CTE + """
SELECT content_id AS vod_id, count(*) AS comments, min(channel_id) AS channel_id,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM c WHERE content_id NOT IN (SELECT id FROM v) GROUP BY 1
"""

RENAMED_CHATTERS_SQL = """
SELECT uid AS user_id, list_sort(list(DISTINCT name)) AS names, CAST(count(DISTINCT name) AS INTEGER) AS name_count
FROM (SELECT struct_extract(commenter, '_id') AS uid, struct_extract(commenter, 'name') AS name FROM chat_comments)
WHERE uid IS NOT NULL AND name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT name) >= 2
"""

COPYPASTA_SQL = ONCE_CTE + """
, n AS (SELECT *, lower(trim(regexp_replace(body, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'))) AS text FROM c WHERE body IS NOT NULL)
SELECT text, count(DISTINCT user_id) AS chatters, count(*) AS comments, count(DISTINCT content_id) AS vods,
       min(created_at) AS first_created
FROM n WHERE length(text) >= 100 GROUP BY 1 HAVING count(DISTINCT user_id) >= 3
"""

MODERATION_PER_CHANNEL_SQL = ONCE_CTE + """
SELECT v.streamer_id, count(*) AS comments, count(*) FILTER (WHERE state = 'deleted') AS deleted,
       count(*) FILTER (WHERE state = 'deleted') / count(*) AS share,
       count(DISTINCT user_id) FILTER (WHERE state = 'deleted') AS deleting_chatters
FROM c JOIN v ON c.content_id = v.id GROUP BY 1
"""

SUBSCRIBER_SHARE_SQL = ONCE_CTE + """
SELECT content_id AS vod_id, count(DISTINCT user_id) AS chatters,
       count(DISTINCT user_id) FILTER (WHERE list_bool_or(list_transform(coalesce(badges, []), lambda b: b._id = 'subscriber')))
         AS subscribers,
       subscribers / chatters AS share
FROM c WHERE user_id IS NOT NULL GROUP BY 1
"""

ENGAGEMENT_SQL = """
WITH c AS (SELECT content_id, count(DISTINCT _id) AS comments FROM chat_comments GROUP BY 1),
v AS (SELECT DISTINCT id, user_id, view_count, duration FROM videos),
d AS (SELECT *, CASE WHEN regexp_full_match(duration, '(\\d+h)?(\\d+m)?(\\d+s)?') AND length(duration) > 0 THEN
          coalesce(CAST(nullif(regexp_extract(duration, '(\\d+)h', 1), '') AS BIGINT), 0) * 3600
        + coalesce(CAST(nullif(regexp_extract(duration, '(\\d+)m', 1), '') AS BIGINT), 0) * 60
        + coalesce(CAST(nullif(regexp_extract(duration, '(\\d+)s', 1), '') AS BIGINT), 0) END AS secs FROM v)
SELECT d.id AS vod_id, d.user_id AS streamer_id, c.comments,
       CASE WHEN view_count <> 0 THEN 1000.0 * c.comments / view_count END AS per_1000_views,
       CASE WHEN secs > 0 THEN c.comments / (secs / 3600.0) END AS per_hour
FROM c JOIN d ON c.content_id = d.id
"""

LEADERBOARD_SQL = ONCE_CTE + """
, per AS (SELECT v.streamer_id, count(*) AS comments, count(DISTINCT user_id) AS chatters
          FROM c JOIN v ON c.content_id = v.id GROUP BY 1),
logins AS (SELECT streamer_id, min(user_login) AS login FROM v GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY comments DESC, streamer_id) AS INTEGER) AS rank, per.streamer_id,
       logins.login, comments, chatters
FROM per JOIN logins USING (streamer_id) ORDER BY rank LIMIT 100
"""

INSTANT_CTE = ONCE_CTE + """
, t AS (
  SELECT *, timezone('UTC', CAST(created_at AS TIMESTAMPTZ)) AS ts FROM c
  WHERE regexp_full_match(created_at, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{3}|\\.\\d{6})?Z')
)
"""

COMMENTS_PER_MINUTE_SQL = INSTANT_CTE + """
SELECT content_id AS vod_id, date_trunc('minute', ts) AS minute, count(*) AS comments,
       count(DISTINCT user_id) AS chatters
FROM t GROUP BY 1, 2
"""

BUSIEST_MINUTES_SQL = INSTANT_CTE + """
, per AS (SELECT content_id, date_trunc('minute', ts) AS minute, count(*) AS comments FROM t GROUP BY 1, 2)
SELECT content_id AS vod_id, CAST(rnk AS INTEGER) AS rank, minute, comments FROM (
  SELECT *, row_number() OVER (PARTITION BY content_id ORDER BY comments DESC, minute) AS rnk FROM per
) WHERE rnk <= 5
"""

WEEKDAY_HOUR_SQL = INSTANT_CTE + """
SELECT v.streamer_id, CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS comments
FROM t JOIN v ON t.content_id = v.id GROUP BY 1, 2, 3
"""

FIRST_SEEN_SQL = INSTANT_CTE + """
SELECT v.streamer_id, user_id, min(ts) AS first_seen,
       arg_min(content_id, (ts, CAST(content_id AS BIGINT), content_id)) AS first_vod_id, count(*) AS comments
FROM t JOIN v ON t.content_id = v.id WHERE user_id IS NOT NULL GROUP BY 1, 2
"""

RETURNING_CHATTERS_SQL = """
WITH a AS (SELECT DISTINCT content_id AS vod_id, struct_extract(commenter, '_id') AS user_id FROM chat_comments
           WHERE struct_extract(commenter, '_id') IS NOT NULL),
v AS (SELECT id AS vod_id, user_id AS streamer_id,
             lag(id) OVER (PARTITION BY user_id ORDER BY CAST(created_at AS TIMESTAMPTZ), CAST(id AS BIGINT)) AS prev_vod_id
      FROM (SELECT DISTINCT id, user_id, created_at FROM videos))
SELECT v.vod_id, v.streamer_id, v.prev_vod_id, count(*) AS chatters,
       count(p.user_id) AS returning, count(p.user_id) / count(*) AS share
FROM a JOIN v USING (vod_id) LEFT JOIN a p ON p.vod_id = v.prev_vod_id AND p.user_id = a.user_id
GROUP BY 1, 2, 3
"""

HOURLY_TOP_VODS_SQL = INSTANT_CTE + """
, per AS (SELECT date_trunc('hour', ts) AS hour, content_id, count(*) AS comments FROM t GROUP BY 1, 2)
SELECT hour, CAST(rnk AS INTEGER) AS rank, content_id AS vod_id, comments FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY comments DESC, content_id) AS rnk FROM per
) WHERE rnk <= 5
"""

COMMENT_CHECKS_SQL = """
WITH c AS (SELECT DISTINCT ON (_id) * FROM chat_comments),
ids AS (SELECT DISTINCT id FROM videos),
r AS (
  SELECT _id, list_filter([
    CASE WHEN created_at IS NULL
           OR NOT regexp_full_match(created_at, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{3}|\\.\\d{6})?Z')
           OR TRY_CAST(created_at AS TIMESTAMPTZ) IS NULL THEN 'no_time' END,
    CASE WHEN NOT coalesce(regexp_full_match(content_id, '[0-9]+'), false) THEN 'bad_vod' END,
    CASE WHEN content_id IS NULL OR content_id NOT IN (SELECT id FROM ids) THEN 'unknown_vod' END,
    CASE WHEN commenter IS NULL OR struct_extract(commenter, '_id') IS NULL THEN 'no_user' END,
    CASE WHEN struct_extract(message, 'body') IS NULL
           OR regexp_full_match(struct_extract(message, 'body'),
                '[\\s\\x{0B}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]*')
         THEN 'no_text' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM c
)
SELECT _id, len(reasons) = 0 AS valid, reasons FROM r
"""


def _scored_comments_sql(select: str) -> str:
    """``select`` over ``sc``: comments once with their VOD's channel and language (null
    for unknown VODs) and the compound score of their body."""
    return (
        "WITH cm AS (\n"
        "  SELECT DISTINCT ON (_id) _id, content_id, channel_id, created_at, state,\n"
        "         struct_extract(commenter, '_id') AS user_id, struct_extract(commenter, 'name') AS user_name,\n"
        "         struct_extract(message, 'body') AS body, struct_extract(message, 'user_badges') AS badges\n"
        "  FROM chat_comments\n"
        "),"
        + sentiment.scored_texts_cte("cm")
        + """,
vv AS (SELECT DISTINCT id, user_id AS streamer_id, language FROM videos),
sc AS (
  SELECT cm.*, vv.streamer_id, vv.id AS known_vod, vv.language, scores.compound,
         CASE WHEN regexp_full_match(cm.created_at, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{3}|\\.\\d{6})?Z')
              THEN timezone('UTC', CAST(cm.created_at AS TIMESTAMPTZ)) END AS ts
  FROM cm LEFT JOIN scores USING (body) LEFT JOIN vv ON cm.content_id = vv.id
)
"""
        + select
    )


VOD_SENTIMENT_MIX_SQL = _scored_comments_sql("""
SELECT content_id AS vod_id, any_value(streamer_id) AS streamer_id, count(body) AS messages,
       count(DISTINCT user_id) AS chatters, avg(compound) FILTER (WHERE body IS NOT NULL) AS mean_compound,
       CAST(count(*) FILTER (WHERE body IS NOT NULL AND compound >= 0.05) AS DOUBLE) / nullif(count(body), 0) AS positive_share,
       CAST(count(*) FILTER (WHERE body IS NOT NULL AND compound <= -0.05) AS DOUBLE) / nullif(count(body), 0) AS negative_share
FROM sc GROUP BY content_id
""")

DAILY_CHANNEL_SENTIMENT_SQL = _scored_comments_sql("""
SELECT streamer_id, CAST(ts AS DATE) AS day, count(body) AS messages, count(DISTINCT user_id) AS chatters,
       avg(compound) FILTER (WHERE body IS NOT NULL) AS mean_compound
FROM sc WHERE known_vod IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
""")

SUBSCRIBER_VERSION_MIX_SQL = _scored_comments_sql("""
SELECT streamer_id, list_min(list_transform(list_filter(badges, lambda b: b._id = 'subscriber'), lambda b: b.version))
         AS subscriber_version,
       count(body) AS messages, avg(compound) FILTER (WHERE body IS NOT NULL) AS mean_compound
FROM sc WHERE known_vod IS NOT NULL GROUP BY 1, 2
""")

LANGUAGE_SENTIMENT_SQL = _scored_comments_sql("""
SELECT language, count(DISTINCT content_id) AS vods, count(*) AS messages, avg(compound) AS mean_compound
FROM sc WHERE known_vod IS NOT NULL AND body IS NOT NULL GROUP BY 1
""")

CHATTER_PROFILE_SQL = _scored_comments_sql("""
SELECT user_id, count(*) AS comments, count(DISTINCT content_id) AS vods, count(DISTINCT channel_id) AS channels,
       count(*) FILTER (WHERE state = 'deleted') AS deleted,
       avg(compound) FILTER (WHERE body IS NOT NULL) AS mean_compound,
       arg_max_null(user_name, (created_at IS NOT NULL, created_at, user_name IS NOT NULL, user_name)) AS latest_name
FROM sc WHERE user_id IS NOT NULL GROUP BY 1
""")

POSITIVE_MINUTES_SQL = _scored_comments_sql("""
, per AS (SELECT content_id, date_trunc('minute', ts) AS minute, count(*) AS messages, avg(compound) AS mean_compound
          FROM sc WHERE ts IS NOT NULL AND body IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT content_id AS vod_id, CAST(rnk AS INTEGER) AS rank, minute, messages, mean_compound FROM (
  SELECT *, row_number() OVER (PARTITION BY content_id ORDER BY mean_compound DESC, minute) AS rnk FROM per
) WHERE rnk <= 3
""")

SLIDING_MOOD_SQL = _scored_comments_sql("""
, w AS (SELECT content_id, date_trunc('minute', ts) - INTERVAL (k) MINUTE AS window_start, compound
        FROM sc, (SELECT unnest(range(0, 5)) AS k) ks WHERE ts IS NOT NULL AND body IS NOT NULL)
SELECT content_id AS vod_id, window_start, count(*) AS messages, avg(compound) AS mean_compound FROM w GROUP BY 1, 2
""")

# Reference SQL (DuckDB dialect) for comments that arrived late.
LATE_COMMENTS_SQL = ONCE_CTE + """,
a AS (SELECT comment_id, min(arrived_at) AS arrived_at FROM comment_arrivals GROUP BY 1),
t AS (SELECT *, CASE WHEN regexp_full_match(created_at, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{3}|\\.\\d{6})?Z')
                     THEN CAST(created_at AS TIMESTAMPTZ) END AS ts FROM c JOIN a ON comment_id = _id)
SELECT _id, content_id AS vod_id, user_id, created_at, arrived_at, (epoch_us(arrived_at) - epoch_us(ts)) / 1e6 AS delay_seconds
FROM t WHERE epoch_us(arrived_at) - epoch_us(ts) >= 300000000
"""
