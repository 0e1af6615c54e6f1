"""Declared schemas of the chat tables, the service response pages and the report.

Inputs are always read with these declarations and never inferred, so a field that is
absent from a page or a file shows up as null instead of changing the column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

COMMENTER = T.StructType(
    [
        T.StructField("display_name", S),
        T.StructField("_id", S),
        T.StructField("name", S),
        T.StructField("type", S),
        T.StructField("bio", S),
        T.StructField("created_at", S),
        T.StructField("updated_at", S),
        T.StructField("logo", S),
    ]
)

BADGE = T.StructType([T.StructField("_id", S), T.StructField("version", S)])

MESSAGE = T.StructType(
    [
        T.StructField("body", S),
        T.StructField("fragments", T.ArrayType(T.StructType([T.StructField("text", S)]))),
        T.StructField("is_action", T.BooleanType()),
        T.StructField("user_badges", T.ArrayType(BADGE)),
        T.StructField("user_color", S),
        T.StructField("user_notice_params", T.MapType(S, S)),
    ]
)

COMMENT = T.StructType(
    [
        T.StructField("_id", S),
        T.StructField("created_at", S),
        T.StructField("updated_at", S),
        T.StructField("channel_id", S),
        T.StructField("content_type", S),
        T.StructField("content_id", S),
        T.StructField("content_offset_seconds", T.DoubleType()),
        T.StructField("commenter", COMMENTER),
        T.StructField("source", S),
        T.StructField("state", S),
        T.StructField("message", MESSAGE),
    ]
)

USER_FIELDS = [
    "id",
    "login",
    "display_name",
    "type",
    "broadcaster_type",
    "description",
    "profile_image_url",
    "offline_image_url",
    "view_count",
    "created_at",
]

USER = T.StructType(
    [T.StructField(f, T.DoubleType() if f == "view_count" else S) for f in USER_FIELDS]
)

VIDEO_FIELDS = [
    "id",
    "stream_id",
    "user_id",
    "user_login",
    "user_name",
    "title",
    "description",
    "created_at",
    "published_at",
    "url",
    "thumbnail_url",
    "viewable",
    "view_count",
    "language",
    "type",
    "duration",
    "muted_segments",
]

VIDEO = T.StructType(
    [T.StructField(f, T.DoubleType() if f == "view_count" else S) for f in VIDEO_FIELDS]
)

# Response envelopes of the three service endpoints.
USER_PAGE = T.StructType([T.StructField("data", T.ArrayType(USER))])
VIDEO_PAGE = T.StructType(
    [
        T.StructField("data", T.ArrayType(VIDEO)),
        T.StructField("pagination", T.StructType([T.StructField("cursor", S)])),
    ]
)
COMMENT_PAGE = T.StructType(
    [T.StructField("comments", T.ArrayType(COMMENT)), T.StructField("_next", S)]
)

# The checkpoint document: {"states": [{"streamer_id": login, "last_vod_id": "123"}]}
MARKS_DOCUMENT = T.StructType(
    [
        T.StructField(
            "states",
            T.ArrayType(
                T.StructType(
                    [T.StructField("streamer_id", S), T.StructField("last_vod_id", S)]
                )
            ),
        )
    ]
)

USER_KEY = ["streamer_id", "vod_id", "vod_title", "user_id", "user_name"]
SCORE_COLUMNS = ["compound", "negative", "neutral", "positive"]

REPORT = T.StructType(
    [T.StructField(c, S) for c in USER_KEY]
    + [T.StructField(f"mean_{s}_sentiment", T.DoubleType()) for s in SCORE_COLUMNS]
)

MARKS = T.StructType([T.StructField("login", S), T.StructField("last_vod_id", T.LongType())])

PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("endpoint", S),
        T.StructField("request_key", S),
        T.StructField("cursor", S),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", S),
    ]
)
WATCHLIST = T.StructType([T.StructField("line", S)])
VOD_MARKS = T.StructType([T.StructField("streamer_id", S), T.StructField("last_vod_id", S)])
LEXICON = T.StructType([T.StructField("token", S), T.StructField("valence", T.DoubleType())])
MODIFIERS = T.StructType([T.StructField("token", S), T.StructField("kind", S)])
ARRIVALS = T.StructType(
    [T.StructField("arrival_id", T.LongType()), T.StructField("comment_id", S), T.StructField("arrived_at", T.TimestampType())]
)
REPLIES = T.StructType(
    [T.StructField("reply_id", T.LongType()), T.StructField("sent_at", T.TimestampType())]
    + [T.StructField(c, S) for c in ("vod_id", "user_id", "to_user_id", "body")]
)

# Declared schema of each input table, so reading a table never infers one.
TABLE_SCHEMAS = {
    "streamers": USER,
    "videos": VIDEO,
    "chat_comments": COMMENT,
    "api_pages": PAGES,
    "watchlist": WATCHLIST,
    "vod_marks": VOD_MARKS,
    "lexicon": LEXICON,
    "modifiers": MODIFIERS,
    "comment_arrivals": ARRIVALS,
    "chat_replies": REPLIES,
}
