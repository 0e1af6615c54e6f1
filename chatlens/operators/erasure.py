"""Erasing chatters from stored chat: what they wrote, and their names in others' texts.

Requests are chatter ids (``user_id``). A chatter's logins are all names that their comments
ever carried, compared without case. A mention is a piece between white space that starts with
``@`` and is such a login but for trailing punctuation; only the login is replaced. Erasing
again changes nothing. Null texts stay null, and rows without a chatter id are matched by login.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.text import mentions

#: What stands in a text where the login was.
BLANK = "deleted"
PIECES = r"[^ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+"


def logins_of(comments: DataFrame, requests: DataFrame) -> DataFrame:
    """Every login (``login``, lower-case) that the chatters in ``requests`` ever had."""
    names = comments.select(F.col("commenter._id").alias("user_id"), F.lower("commenter.name").alias("login")).distinct()
    return names.where("login is not null").join(requests.select("user_id"), "user_id", "left_semi").select("login").distinct()


def blanked(text: Column, gone: Column) -> Column:
    """``text`` with the mentions of the logins in the array ``gone`` blanked."""

    def piece(p: Column) -> Column:
        login = F.regexp_replace(F.substring(p, 2, 1 << 30), r"\p{Punct}+$", "")
        hit = F.startswith(p, F.lit("@")) & F.array_contains(gone, F.lower(login))
        return F.when(hit, F.concat(F.lit("@" + BLANK), F.substr(p, F.length(login) + 2))).otherwise(p)

    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(PIECES), 0), piece), "")


def with_gone(rows: DataFrame, key: str, texts: Column, logins: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """``rows`` (unique in ``key``) with ``_gone``: the erased logins that the array ``texts``
    mentions, null where there are none. Only mentions are shuffled by login. They are read from
    ``source``, which has all of ``rows`` and may be cheaper to read again."""
    named = (rows if source is None else source).select(key, F.explode(F.array_distinct(F.flatten(F.transform(texts, mentions)))).alias("login"))
    found = named.join(logins, "login", "left_semi").groupBy(key).agg(F.collect_set("login").alias("_gone"))
    return rows.join(found, key, "left")


def _filled(*texts: Column) -> Column:
    return F.filter(F.concat(*texts), lambda t: t.isNotNull())


def erase_comments(comments: DataFrame, requests: DataFrame) -> DataFrame:
    """Comments, repeated ids once, without those of the chatters in ``requests`` and with
    their logins blanked in bodies and fragments."""
    logins = logins_of(comments, requests)
    # Whole comments are shuffled once, by id; what decides about them is found on narrow rows.
    who = comments.select("_id", F.col("commenter._id").alias("_user"), F.lower("commenter.name").alias("_login"))
    by_id = who.join(requests.select(F.col("user_id").alias("_user")), "_user", "left_semi").select("_id")
    by_name = who.where("_user is null").join(logins.select(F.col("login").alias("_login")), "_login", "left_semi").select("_id")
    once = comments.dropDuplicates(["_id"]).join(by_id.unionByName(by_name), "_id", "left_anti")
    parts = F.coalesce(F.col("message.fragments.text"), F.array().cast("array<string>"))
    kept = with_gone(once, "_id", _filled(F.array("message.body"), parts), logins, comments)
    gone = F.col("_gone")
    clean = F.col("message").withField("body", blanked(F.col("message.body"), gone)).withField(
        "fragments", F.transform("message.fragments", lambda f: f.withField("text", blanked(f["text"], gone)))
    )
    return kept.withColumn("message", F.when(gone.isNotNull(), clean).otherwise(F.col("message"))).select(*comments.columns)


def erase_replies(replies: DataFrame, comments: DataFrame, requests: DataFrame) -> DataFrame:
    """Replies neither from nor to the chatters in ``requests``, their logins blanked."""
    rest = replies
    for side in ("user_id", "to_user_id"):
        rest = rest.join(requests.select(F.col("user_id").alias(side)), side, "left_anti")
    rest = with_gone(rest, "reply_id", _filled(F.array("body")), logins_of(comments, requests))
    body = F.when(F.col("_gone").isNotNull(), blanked(F.col("body"), F.col("_gone"))).otherwise(F.col("body"))
    return rest.withColumn("body", body).select(*replies.columns)
