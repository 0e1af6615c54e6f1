"""Token statistics, sessions and bursts, sampling and approximate aggregates of chat."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions import text as T
from chatlens.functions.text import tokens_sql
from chatlens.functions.time import instant
from chatlens.operators.activity import comments_once, token_rows, with_channel, with_compound
from chatlens.operators.sessions import gap_sessions
from chatlens.session import written


def known_words(words: DataFrame) -> DataFrame:
    return words.select(F.col("word").alias("token"))


def unscored_tokens(comments: DataFrame, words: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens that are neither lexicon words nor modifiers."""
    c = comments_once(comments, "body").where(F.col("body").isNotNull())
    counts = token_rows(c).groupBy("token").agg(F.count("*").alias("occurrences"))
    unknown = counts.join(known_words(words), "token", "left_anti")
    top = unknown.orderBy(F.col("occurrences").desc(), F.col("token")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("occurrences").desc(), F.col("token"))).alias("rank"),
        "token",
        "occurrences",
    )


def token_valence_estimate(comments: DataFrame, words: DataFrame, min_comments: int = 50) -> DataFrame:
    """A valence for frequent unknown tokens: 4 x the mean compound of the comments that
    use them, clipped to [-4, 4]."""
    c = with_compound(comments_once(comments, "body").where(F.col("body").isNotNull()), words)
    uses = c.select("_id", "compound", F.explode(F.array_distinct(T.lower_tokens(F.col("body")))).alias("token"))
    uses = uses.join(known_words(words), "token", "left_anti")
    per = uses.groupBy("token").agg(F.count("*").alias("comments"), F.avg("compound").alias("mean_compound"))
    per = per.where(F.col("comments") >= min_comments)
    return per.select(
        "token", "comments", "mean_compound",
        F.greatest(F.lit(-4.0), F.least(F.lit(4.0), 4 * F.col("mean_compound"))).alias("estimated_valence"),
    )


def heavy_hitter_tokens(comments: DataFrame, support: float = 0.00075) -> DataFrame:
    """Tokens whose share of all token occurrences exceeds ``support``.

    The comments are read once: the counts per token are written as a table, and both the total
    and the result come from there.
    """
    c = comments_once(comments, "body").where(F.col("body").isNotNull())
    counts = written(token_rows(c).groupBy("token").agg(F.count("*").alias("occurrences")), "token_counts")
    total = counts.agg(F.sum("occurrences")).first()[0] or 0
    return counts.where(F.col("occurrences") > F.lit(float(total) * support)).select("token", "occurrences")


def spam_bursts(comments: DataFrame, gap_seconds: int = 30, min_comments: int = 3) -> DataFrame:
    """Runs of one chatter repeating one exact text in one VOD, each within
    ``gap_seconds`` of the previous, of at least ``min_comments`` comments."""
    c = comments_once(comments, "content_id", "user_id", "body", "created_at", "state")
    c = c.withColumn("ts", instant(F.col("created_at"))).where(
        F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("body").isNotNull()
    )
    runs = gap_sessions(
        c, ["content_id", "user_id", "body"], "ts", gap_seconds,
        {"deleted": (F.col("state") == "deleted").cast("long")},
    )
    return runs.where(F.col("events") >= min_comments).select(
        F.col("content_id").alias("vod_id"), "user_id", "body",
        F.col("start").alias("burst_start"), F.col("end").alias("burst_end"),
        F.col("events").alias("comments"), "deleted",
    )


def chatter_sessions(comments: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Each chatter's activity in a VOD split into sessions by quiet gaps."""
    c = comments_once(comments, "content_id", "user_id", "created_at")
    c = c.withColumn("ts", instant(F.col("created_at"))).where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    s = gap_sessions(c, ["content_id", "user_id"], "ts", gap_seconds)
    return s.select(
        F.col("content_id").alias("vod_id"), "user_id",
        F.col("start").alias("session_start"), F.col("end").alias("session_end"), F.col("events").alias("comments"),
    )


def approx_distinct_chatters(comments: DataFrame, precision: int = 14) -> DataFrame:
    """Exact comment count and an estimate of distinct chatters per VOD.

    One sketch per VOD with ``2**precision`` registers gives the estimate for every audience.
    Sketches are built and merged apart from the exact count, so each task sends one for each
    VOD, not one for each comment."""
    c = comments.select("_id", F.col("content_id").alias("vod_id"), F.col("commenter._id").alias("user_id"))
    exact = c.groupBy("vod_id").agg(F.count_distinct("_id").alias("exact_comments"))
    sketches = c.where(F.col("user_id").isNotNull()).groupBy("vod_id").agg(F.hll_sketch_agg("user_id", precision).alias("_sketch"))
    return exact.join(sketches, "vod_id", "left").select(
        "vod_id", "exact_comments", F.coalesce(F.hll_sketch_estimate("_sketch"), F.lit(0)).cast("double").alias("approx_chatters")
    )


def approx_sentiment_quantiles(comments: DataFrame, videos: DataFrame, words: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of message compound per channel from mergeable
    quantile summaries (rank error at most n / ``accuracy``)."""
    c = comments_once(comments, "content_id", "body").where(F.col("body").isNotNull())
    c = with_channel(with_compound(c, words), videos)
    q = c.groupBy("streamer_id").agg(
        F.count("*").alias("messages"),
        F.percentile_approx("compound", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("streamer_id", "messages", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def sample_comments(comments: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of comments (repeated rows once): a comment is kept
    when the 64-bit hash of its id and the seed falls below ``fraction``, so the sample
    depends only on the comment and the seed, never on partitioning."""
    once = comments.dropDuplicates(["_id"])
    scale = 1 << 20
    keep = F.pmod(F.xxhash64(F.col("_id"), F.lit(seed)), F.lit(scale)) < F.lit(int(fraction * scale))
    return once.where(keep)


# Reference SQL (DuckDB dialect) for the gap-based runs, over the tables as views.
_RUNS_CTE = """
WITH c AS (
  SELECT DISTINCT ON (_id) _id, content_id, created_at, state,
         struct_extract(commenter, '_id') AS user_id, struct_extract(message, 'body') AS body
  FROM chat_comments
),
t AS (
  SELECT *, timezone('UTC', CAST(created_at AS TIMESTAMPTZ)) AS ts FROM c
  WHERE regexp_full_match(created_at, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{3}|\\.\\d{6})?Z')
    AND user_id IS NOT NULL @EXTRA@
),
s AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > @GAP_US@
                 THEN 1 ELSE 0 END AS starts
  FROM t WINDOW w AS (PARTITION BY @GROUP@ ORDER BY ts)
),
n AS (SELECT *, sum(starts) OVER (PARTITION BY @GROUP@ ORDER BY ts, starts DESC ROWS UNBOUNDED PRECEDING) AS sid FROM s)
"""

def _runs(extra: str, gap_us: int, group: str) -> str:
    return _RUNS_CTE.replace("@EXTRA@", extra).replace("@GAP_US@", str(gap_us)).replace("@GROUP@", group)


CHATTER_SESSIONS_SQL = _runs("", 600_000_000, "content_id, user_id") + """
SELECT content_id AS vod_id, user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS comments
FROM n GROUP BY content_id, user_id, sid
"""

SPAM_BURSTS_SQL = _runs("AND body IS NOT NULL", 30_000_000, "content_id, user_id, body") + """
SELECT content_id AS vod_id, user_id, body, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS comments,
       count(*) FILTER (WHERE state = 'deleted') AS deleted
FROM n GROUP BY content_id, user_id, body, sid HAVING count(*) >= 3
"""

TOKEN_ROWS_CTE = """
WITH c AS (
  SELECT DISTINCT ON (_id) _id, content_id, struct_extract(message, 'body') AS body FROM chat_comments
),
tok AS (SELECT _id, content_id, lower(unnest(@TOKENS@)) AS token FROM c WHERE body IS NOT NULL)
""".replace("@TOKENS@", tokens_sql("body"))

UNKNOWN_TOKENS_SQL = TOKEN_ROWS_CTE + """
, known AS (SELECT lower(token) AS token FROM lexicon UNION SELECT lower(token) FROM modifiers),
counts AS (SELECT token, count(*) AS occurrences FROM tok WHERE token NOT IN (SELECT token FROM known) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, token) AS INTEGER) AS rank, token, occurrences
FROM counts ORDER BY rank LIMIT 100
"""

CHANNEL_TOP_TOKENS_SQL = TOKEN_ROWS_CTE + """
, v AS (SELECT DISTINCT id, user_id AS streamer_id FROM videos),
counts AS (SELECT streamer_id, token, count(*) AS occurrences FROM tok JOIN v ON tok.content_id = v.id GROUP BY 1, 2)
SELECT streamer_id, CAST(rnk AS INTEGER) AS rank, token, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY streamer_id ORDER BY occurrences DESC, token) AS rnk FROM counts
) WHERE rnk <= 20
"""

MESSAGE_LENGTHS_SQL = """
WITH c AS (
  SELECT DISTINCT ON (_id) _id, content_id, struct_extract(message, 'body') AS body FROM chat_comments
)
SELECT content_id AS vod_id, count(*) AS messages, avg(length(body)) AS mean_chars,
       CAST(max(length(body)) AS INTEGER) AS max_chars, avg(len(@TOKENS@)) AS mean_tokens
FROM c WHERE body IS NOT NULL GROUP BY 1
""".replace("@TOKENS@", tokens_sql("body"))

MENTION_EDGES_SQL = """
WITH c AS (
  SELECT DISTINCT ON (_id) _id, content_id, struct_extract(commenter, '_id') AS user_id,
         struct_extract(message, 'body') AS body
  FROM chat_comments
),
v AS (SELECT DISTINCT id, user_id AS streamer_id FROM videos),
p AS (SELECT v.streamer_id, c.user_id, unnest(regexp_split_to_array(c.body, '[ \\t\\n\\x0B\\f\\r]+')) AS piece
      FROM c JOIN v ON c.content_id = v.id WHERE c.user_id IS NOT NULL),
m AS (SELECT streamer_id, user_id, lower(regexp_replace(substr(piece, 2), '[[:punct:]]+$', '')) AS mentioned_login
      FROM p WHERE starts_with(piece, '@'))
SELECT streamer_id, user_id, mentioned_login, count(*) AS mentions FROM m
WHERE length(mentioned_login) > 0 GROUP BY 1, 2, 3
"""


def _token_valence_sql() -> str:
    from chatlens.operators.sentiment import scored_texts_cte

    return (
        "WITH cm AS (SELECT DISTINCT ON (_id) _id, struct_extract(message, 'body') AS body FROM chat_comments),"
        + scored_texts_cte("cm")
        + """,
known AS (SELECT lower(token) AS token FROM lexicon UNION SELECT lower(token) FROM modifiers),
uses AS (SELECT DISTINCT _id, body, lower(unnest(@TOKENS@)) AS token FROM cm WHERE body IS NOT NULL),
per AS (
  SELECT token, count(*) AS comments, avg(compound) AS mean_compound
  FROM uses JOIN scores USING (body) WHERE token NOT IN (SELECT token FROM known) GROUP BY 1
)
SELECT token, comments, mean_compound, greatest(-4.0, least(4.0, 4 * mean_compound)) AS estimated_valence
FROM per WHERE comments >= 50
""".replace("@TOKENS@", tokens_sql("body"))
    )


# Reference SQL (DuckDB dialect) for valence estimates of tokens outside the lexicon.
TOKEN_VALENCE_SQL = _token_valence_sql()

FREQUENT_TOKENS_SQL = TOKEN_ROWS_CTE + """
, counts AS (SELECT token, count(*) AS occurrences FROM tok GROUP BY 1)
SELECT token, occurrences FROM counts WHERE occurrences > (SELECT sum(occurrences) FROM counts) * 0.00075
"""
