"""Channels, VODs, watchlist and processing marks as tables.

The watchlist names channels by login; marks store, per lower-cased login, the highest
numeric VOD id already processed. VOD ids are numeric strings longer than 32 bits, so
they are compared as 64-bit integers, never as strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.duration import duration_seconds
from chatlens.functions.time import instant

INTEGER = r"^[+-]?[0-9]+$"


def strict_long(value: Column, what: str) -> Column:
    """``value`` as a bigint; fails the job with a clear message when it is not a base-10
    integer that fits in 64 bits."""
    parsed = value.try_cast("bigint")
    return F.when(
        value.isNull() | ~value.rlike(INTEGER) | parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{what} is not a 64-bit integer: "), F.coalesce(value, F.lit("null")))),
    ).otherwise(parsed)


def watchlist_logins(watchlist: DataFrame) -> DataFrame:
    """Rows ``login``: every comma- or line-separated entry, trimmed and lower-cased,
    without blanks or repeats."""
    pieces = watchlist.select(F.explode(F.split("line", r"[,\r\n]")).alias("piece"))
    login = F.lower(F.regexp_replace("piece", r"^\s+|\s+$", ""))
    return pieces.select(login.alias("login")).where(F.length("login") > 0).distinct()


def resolve_watchlist(watchlist: DataFrame, streamers: DataFrame) -> DataFrame:
    """Rows ``login, channel_id``; the id is null for logins of no known channel."""
    channels = streamers.select(F.lower("login").alias("login"), F.col("id").alias("channel_id"))
    return watchlist_logins(watchlist).join(channels, "login", "left")


def unknown_watchlist_logins(watchlist: DataFrame, streamers: DataFrame) -> DataFrame:
    """Watchlist logins of no known channel, with the number of lines naming each."""
    per_line = watchlist.select(
        F.array_distinct(
            F.filter(
                F.transform(F.split("line", r"[,\r\n]"), lambda p: F.lower(F.regexp_replace(p, r"^\s+|\s+$", ""))),
                lambda s: F.length(s) > 0,
            )
        ).alias("logins")
    )
    counts = per_line.select(F.explode("logins").alias("login")).groupBy("login").agg(F.count("*").alias("lines"))
    unknown = resolve_watchlist(watchlist, streamers).where(F.col("channel_id").isNull()).select("login")
    return unknown.join(counts, "login", "left").select("login", F.coalesce("lines", F.lit(0)).alias("lines"))


def import_marks(vod_marks: DataFrame) -> DataFrame:
    """One row per lower-cased login with the largest of its marks (numeric order)."""
    return vod_marks.groupBy(F.lower("streamer_id").alias("login")).agg(
        F.max(strict_long(F.col("last_vod_id"), "last_vod_id")).alias("last_vod_id")
    )


def marks_conflicts(vod_marks: DataFrame) -> DataFrame:
    """Logins whose mark rows disagree: the distinct marks ascending and the winner."""
    grouped = vod_marks.groupBy(F.lower("streamer_id").alias("login")).agg(
        F.array_sort(F.collect_set(strict_long(F.col("last_vod_id"), "last_vod_id"))).alias("marks")
    )
    return grouped.where(F.size("marks") >= 2).select("login", "marks", F.array_max("marks").alias("chosen"))


def lookup_last_vod(logins: DataFrame, marks: DataFrame) -> DataFrame:
    """Each login's current mark, 0 when it has none; matching ignores case."""
    m = marks.select(F.lower("login").alias("_l"), "last_vod_id")
    return logins.join(m, F.lower(logins["login"]) == m["_l"], "left").select(
        logins["login"], F.coalesce("last_vod_id", F.lit(0).cast("bigint")).alias("last_vod_id")
    )


def distinct_videos(videos: DataFrame) -> DataFrame:
    """The VOD listings with repeated rows once (rows equal in id are copies)."""
    return videos.distinct()


def newest_first(partition_by: list[str] | None = None):
    order = [F.col("_started").desc_nulls_last(), F.col("_number").desc_nulls_last()]
    w = Window.orderBy(*order)
    return Window.partitionBy(*partition_by).orderBy(*order) if partition_by else w


def recent_vods(videos: DataFrame, n: int | None = 10) -> DataFrame:
    """Each channel's ``n`` newest VODs (by creation instant, then larger numeric id),
    ranked from 1; ``n=None`` keeps all. The rank filter becomes a per-partition group
    limit before the sort, so only ``n`` rows per channel leave each map task."""
    v = distinct_videos(videos.select("id", "user_id", "created_at")).select(
        "user_id",
        F.col("id").alias("vod_id"),
        "created_at",
        instant(F.col("created_at")).alias("_started"),
        F.col("id").try_cast("bigint").alias("_number"),
    )
    ranked = v.withColumn("rank", F.row_number().over(newest_first(["user_id"])))
    if n is not None:
        ranked = ranked.where(F.col("rank") <= n)
    return ranked.select("user_id", "vod_id", "created_at", "rank")


def latest_vod_per_streamer(videos: DataFrame) -> DataFrame:
    """Per lower-cased channel login, the highest VOD id by numeric value."""
    v = videos.select(F.lower("user_login").alias("login"), "id", strict_long(F.col("id"), "VOD id").alias("n"))
    return v.groupBy("login").agg(F.max("n").alias("last_vod_id"), F.max_by("id", "n").alias("vod_id"))


def watched_vods(watchlist: DataFrame, streamers: DataFrame, videos: DataFrame) -> DataFrame:
    """Distinct VOD rows of watched channels with their login."""
    watched = resolve_watchlist(watchlist, streamers).where(F.col("channel_id").isNotNull())
    v = distinct_videos(videos.select("id", "user_id", "title", "created_at"))
    return v.join(watched, v["user_id"] == watched["channel_id"], "inner").select(
        "id", "user_id", "title", "created_at", "login"
    )


def select_new_vods(
    watchlist: DataFrame,
    streamers: DataFrame,
    videos: DataFrame,
    marks: DataFrame,
    limit: int | None = 10,
) -> DataFrame:
    """Per watched channel, its ``limit`` newest VODs (``None``: all) whose numeric id is
    strictly above the channel's mark (0 when it has none)."""
    v = watched_vods(watchlist, streamers, videos).select(
        "*",
        instant(F.col("created_at")).alias("_started"),
        strict_long(F.col("id"), "VOD id").alias("_number"),
    )
    if limit is not None:
        v = v.withColumn("_rank", F.row_number().over(newest_first(["user_id"]))).where(F.col("_rank") <= limit)
    m = marks.select(F.lower("login").alias("_l"), F.col("last_vod_id").alias("_mark"))
    v = v.join(m, v["login"] == m["_l"], "left")
    mark = F.coalesce("_mark", F.lit(0).cast("bigint"))
    return v.where(F.col("_number") > mark).select(
        F.col("user_id").alias("streamer_id"),
        "login",
        F.col("id").alias("vod_id"),
        F.col("title").alias("vod_title"),
        "created_at",
        F.col("_number").alias("vod_number"),
        mark.alias("last_vod_id"),
    )


def recent_vods_overall(watchlist: DataFrame, streamers: DataFrame, videos: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest VODs of all watched channels together; a top-k, so each task
    keeps only its ``n`` best rows before the final merge."""
    v = watched_vods(watchlist, streamers, videos).select(
        F.col("id").alias("vod_id"),
        F.col("user_id").alias("streamer_id"),
        "created_at",
        instant(F.col("created_at")).alias("_started"),
        F.col("id").try_cast("bigint").alias("_number"),
    )
    top = v.orderBy(F.col("_started").desc_nulls_last(), F.col("_number").desc_nulls_last()).limit(n)
    return top.select(
        F.row_number().over(newest_first()).alias("rank"), "vod_id", "streamer_id", "created_at"
    )


def advance_marks(marks: DataFrame, new_vods: DataFrame) -> DataFrame:
    """Upsert each login's highest new VOD id, never lowering a mark. Logins without new
    VODs keep their mark; logins without a mark appear."""
    newest = new_vods.groupBy(F.lower("login").alias("login")).agg(F.max("vod_number").alias("_new"))
    old = marks.select(F.lower("login").alias("login"), F.col("last_vod_id").alias("_old"))
    old = old.groupBy("login").agg(F.max("_old").alias("_old"))
    both = old.join(newest, "login", "full_outer")
    return both.select(
        "login",
        F.greatest(F.coalesce("_old", F.lit(0).cast("bigint")), F.coalesce("_new", F.lit(0).cast("bigint"))).alias(
            "last_vod_id"
        ),
    )


def skipped_vods(watched: DataFrame, marks: DataFrame, runs: DataFrame) -> DataFrame:
    """VODs of ``watched`` channels (:func:`watched_vods`) that the marks have passed although no run
    took them, with ``passed_on``, the day of the run that passed them. Ids needn't follow time, so a VOD
    listed late can lie below a mark from the start.

    ``marks`` are those before the first run; ``runs`` are the new VODs of all runs with their ``run_date``."""
    reached = runs.groupBy(F.lower("login").alias("login"), "run_date").agg(F.max("vod_number").alias("_reached"))
    before = marks.groupBy(F.lower("login").alias("login")).agg(F.max("last_vod_id").alias("_before"))
    rest = watched.withColumn("vod_number", strict_long(F.col("id"), "VOD id")).join(runs, F.col("id") == runs["vod_id"], "left_anti")
    rest = rest.join(before, "login", "left").where(F.col("vod_number") > F.coalesce("_before", F.lit(0)))
    passed = rest.join(reached, "login").where(F.col("vod_number") <= F.col("_reached"))
    keys = [F.col("user_id").alias("streamer_id"), "login", F.col("id").alias("vod_id"), F.col("title").alias("vod_title"), "created_at", "vod_number"]
    return passed.groupBy(*keys).agg(F.min("run_date").alias("passed_on"))


def vod_catalog(videos: DataFrame) -> DataFrame:
    """One row per VOD with its numeric id, duration in seconds and start instant."""
    return distinct_videos(videos).select(
        "*",
        F.col("id").try_cast("bigint").alias("vod_number"),
        duration_seconds(F.col("duration")).alias("duration_seconds"),
        instant(F.col("created_at")).alias("started_at"),
    )


# Reference SQL (DuckDB dialect) for the catalog queries, over the tables as views.
WATCHLIST_LOGINS_CTE = """
WITH logins AS (
  SELECT DISTINCT lower(regexp_replace(p, '^\\s+|\\s+$', '', 'g')) AS login
  FROM (SELECT unnest(regexp_split_to_array(line, '[,\\r\\n]')) AS p FROM watchlist)
  WHERE length(regexp_replace(p, '^\\s+|\\s+$', '', 'g')) > 0
)
"""

WATCHLIST_CHANNELS_SQL = WATCHLIST_LOGINS_CTE + """
SELECT l.login, s.id AS channel_id FROM logins l LEFT JOIN streamers s ON lower(s.login) = l.login
"""

MARKS_BY_LOGIN_SQL = """
SELECT lower(streamer_id) AS login, max(CAST(last_vod_id AS BIGINT)) AS last_vod_id
FROM vod_marks GROUP BY 1
"""

DISAGREEING_MARKS_SQL = """
SELECT lower(streamer_id) AS login, list_sort(list(DISTINCT CAST(last_vod_id AS BIGINT))) AS marks,
       max(CAST(last_vod_id AS BIGINT)) AS chosen
FROM vod_marks GROUP BY 1 HAVING count(DISTINCT CAST(last_vod_id AS BIGINT)) >= 2
"""

WATCHED_LOGIN_MARKS_SQL = WATCHLIST_LOGINS_CTE + """
, marks AS (SELECT lower(streamer_id) AS login, max(CAST(last_vod_id AS BIGINT)) AS m FROM vod_marks GROUP BY 1)
SELECT l.login, coalesce(m.m, 0) AS last_vod_id FROM logins l LEFT JOIN marks m USING (login)
"""

HIGHEST_VOD_PER_LOGIN_SQL = """
SELECT lower(user_login) AS login, max(CAST(id AS BIGINT)) AS last_vod_id, arg_max(id, CAST(id AS BIGINT)) AS vod_id
FROM videos GROUP BY 1
"""

NEWEST_VODS_PER_CHANNEL_SQL = """
SELECT user_id, vod_id, created_at, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT user_id, id AS vod_id, created_at,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY CAST(created_at AS TIMESTAMPTZ) DESC, CAST(id AS BIGINT) DESC) AS rnk
  FROM (SELECT DISTINCT id, user_id, created_at FROM videos)
) WHERE rnk <= 10
"""

UNKNOWN_LOGINS_SQL = WATCHLIST_LOGINS_CTE + """
, per_line AS (
  SELECT DISTINCT line_no, lower(regexp_replace(p, '^\\s+|\\s+$', '', 'g')) AS login
  FROM (SELECT row_number() OVER () AS line_no, unnest(regexp_split_to_array(line, '[,\\r\\n]')) AS p FROM watchlist)
)
SELECT l.login, (SELECT count(*) FROM per_line p WHERE p.login = l.login) AS lines
FROM logins l WHERE NOT EXISTS (SELECT 1 FROM streamers s WHERE lower(s.login) = l.login)
"""

NEW_VODS_SQL = WATCHLIST_LOGINS_CTE + """
, watched AS (SELECT l.login, s.id AS channel_id FROM logins l JOIN streamers s ON lower(s.login) = l.login),
marks AS (SELECT lower(streamer_id) AS login, max(CAST(last_vod_id AS BIGINT)) AS m FROM vod_marks GROUP BY 1),
ranked AS (
  SELECT v.*, w.login, row_number() OVER (PARTITION BY v.user_id
           ORDER BY CAST(v.created_at AS TIMESTAMPTZ) DESC, CAST(v.id AS BIGINT) DESC) AS rnk
  FROM (SELECT DISTINCT id, user_id, title, created_at FROM videos) v JOIN watched w ON v.user_id = w.channel_id
)
SELECT r.user_id AS streamer_id, r.login, r.id AS vod_id, r.title AS vod_title, r.created_at,
       CAST(r.id AS BIGINT) AS vod_number, coalesce(m.m, 0) AS last_vod_id
FROM ranked r LEFT JOIN marks m ON m.login = r.login
WHERE r.rnk <= 10 AND CAST(r.id AS BIGINT) > coalesce(m.m, 0)
"""

ADVANCED_MARKS_SQL = NEW_VODS_SQL.replace(
    "SELECT r.user_id AS streamer_id", ", new_vods AS (SELECT r.user_id AS streamer_id", 1
) + """)
, newest AS (SELECT login, max(vod_number) AS n FROM new_vods GROUP BY 1)
SELECT coalesce(m.login, n.login) AS login, greatest(coalesce(m.m, 0), coalesce(n.n, 0)) AS last_vod_id
FROM marks m FULL OUTER JOIN newest n ON m.login = n.login
"""

NEWEST_WATCHED_VODS_SQL = WATCHLIST_LOGINS_CTE + """
, watched AS (SELECT s.id AS channel_id FROM logins l JOIN streamers s ON lower(s.login) = l.login)
SELECT CAST(row_number() OVER (ORDER BY CAST(created_at AS TIMESTAMPTZ) DESC, CAST(id AS BIGINT) DESC) AS INTEGER) AS rank,
       id AS vod_id, user_id AS streamer_id, created_at
FROM (SELECT DISTINCT id, user_id, created_at FROM videos) v JOIN watched w ON v.user_id = w.channel_id
ORDER BY rank LIMIT 10
"""

MARKS_DOCUMENT_STATES_SQL = """
SELECT lower(streamer_id) AS streamer_id, CAST(max(CAST(last_vod_id AS BIGINT)) AS VARCHAR) AS last_vod_id
FROM vod_marks GROUP BY 1
"""
