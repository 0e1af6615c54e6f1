"""Decoding raw service responses (one row per fetch) into typed tables.

A page is *good* when its HTTP status is 200 and its body is valid JSON whose envelope
array (``data`` or ``comments``) is present. Validity is checked with ``try_parse_json``
before the typed ``from_json`` decode, so a truncated body never passes as a partial
record. Fields absent from a record are null; unknown fields are ignored; nested values
of string fields (such as ``muted_segments`` sent as a list) are kept as JSON text.

Comment pages form one cursor chain per VOD: the first page is fetched without cursor,
and each page's ``_next`` is the cursor of the following one. The chain is followed with
pointer doubling over the small (VOD, cursor, next) records, in a logarithmic number of
joins, so neither a long chain nor a huge VOD ever has to fit in one task; page bodies
join back only at the end.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens import schemas
from chatlens.session import written

HEAD = "\u0000first"  # stands for the missing cursor of a chain's first page


def _pages(pages: DataFrame, endpoint: str, envelope: str, schema) -> DataFrame:
    p = pages.where(F.col("endpoint") == endpoint)
    valid = F.try_parse_json(F.col("body"))
    env = F.try_variant_get(valid, f"$.{envelope}", "array<variant>")
    reason = (
        F.when(F.col("status") != 200, F.concat(F.lit("http status "), F.col("status").cast("string")))
        .when(valid.isNull(), F.lit("body is not valid JSON"))
        .when(env.isNull(), F.lit(f"no '{envelope}' array in body"))
    )
    return p.select("*", reason.alias("reason"), F.from_json("body", schema).alias("page"))


def bad_pages(pages: DataFrame, endpoint: str, envelope: str) -> DataFrame:
    """Quarantine rows ``page_id, request_key, cursor, status, reason`` of failed fetches."""
    empty = schemas.COMMENT_PAGE if envelope == "comments" else schemas.USER_PAGE
    return (
        _pages(pages, endpoint, envelope, empty)
        .where(F.col("reason").isNotNull())
        .select("page_id", "request_key", "cursor", "status", "reason")
    )


def _latest(records: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """One record per ``key``: the one from the most recent fetch, ties by larger page id.
    ``max_by`` is combined map-side, so a record repeated on many pages costs no more than
    one row per task."""
    packed = F.struct(*[F.col(f) for f in fields])
    order = F.struct(F.col("fetched_at"), F.col("page_id"))
    best = records.groupBy(key).agg(F.max_by(packed, order).alias("_rec"))
    return best.select(*[F.col(f"_rec.{f}").alias(f) for f in fields])


def decode_user_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(users, quarantine). A user record missing any of its ten fields is quarantined."""
    good = _pages(pages, "api/users", "data", schemas.USER_PAGE).where(F.col("reason").isNull())
    users = good.select("page_id", "fetched_at", F.explode("page.data").alias("u")).select(
        "page_id", "fetched_at", "u.*"
    )
    complete = F.lit(True)
    for f in schemas.USER_FIELDS:
        complete = complete & F.col(f).isNotNull()
    kept = _latest(users.where(complete), "id", schemas.USER_FIELDS)
    incomplete = users.where(~complete).select(
        "page_id",
        F.lit("api/users").alias("request_key"),
        F.lit(None).cast("string").alias("cursor"),
        F.lit(200).alias("status"),
        F.concat(F.lit("incomplete user record "), F.coalesce("id", F.lit("without id"))).alias("reason"),
    )
    return kept, bad_pages(pages, "api/users", "data").unionByName(incomplete)


def decode_video_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(videos, quarantine): one row per VOD id found on good listing pages."""
    good = _pages(pages, "api/videos", "data", schemas.VIDEO_PAGE).where(F.col("reason").isNull())
    videos = good.select("page_id", "fetched_at", F.explode("page.data").alias("v")).select(
        "page_id", "fetched_at", "v.*"
    )
    kept = _latest(videos.where(F.col("id").isNotNull()), "id", schemas.VIDEO_FIELDS)
    return kept, bad_pages(pages, "api/videos", "data")


def comment_page_links(pages: DataFrame) -> DataFrame:
    """One row per good (VOD, cursor) page: ``vod_id, cur, nxt, page_id``.

    Several good fetches of one cursor are one page; the latest fetch stands for it.
    """
    good = _pages(pages, "api/comments", "comments", schemas.COMMENT_PAGE).where(F.col("reason").isNull())
    links = good.select(
        F.col("request_key").alias("vod_id"),
        F.coalesce(F.col("cursor"), F.lit(HEAD)).alias("cur"),
        F.col("page._next").alias("nxt"),
        "page_id",
        "fetched_at",
    )
    best = links.groupBy("vod_id", "cur").agg(
        F.max_by(F.struct("nxt", "page_id"), F.struct("fetched_at", "page_id")).alias("_b")
    )
    return best.select("vod_id", "cur", F.col("_b.nxt").alias("nxt"), F.col("_b.page_id").alias("page_id"))


def _ends(nxt: Column) -> Column:
    return nxt.isNull() | (nxt == "")


def follow_chains(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(positions, verdicts) of the comment chains in ``links``.

    ``positions``: ``vod_id, cur, page_no, page_id`` for every page on the chain of a VOD
    whose chain is complete. ``verdicts``: ``vod_id, chain_ok, reason`` for every VOD.

    Jump tables J_k map a page to the page 2^k steps further; they are built by joining
    J_k with itself. The pages on the chain are then found from the first page by taking,
    for k from the largest down to 0, each known position p to p + 2^k. A page reached at
    two positions means the chain loops; a last page whose ``_next`` names no good page
    means it is broken.
    """
    # The links are read by every round below; keep one parsed copy.
    links = written(links, "links")
    longest = links.groupBy("vod_id").count().agg(F.max("count")).first()[0] or 1
    # Jump tables J_0..J_R reach every position up to 2^(R+1) - 1 >= longest, which also
    # reaches the first repeated position of any loop among a VOD's pages.
    rounds = max(0, math.ceil(math.log2(longest + 1)) - 1)

    nodes = links.select("vod_id", "cur")
    step = links.where(~_ends(F.col("nxt"))).select("vod_id", "cur", F.col("nxt").alias("to"))
    step = step.join(nodes.withColumnRenamed("cur", "to"), ["vod_id", "to"], "left_semi")
    jumps = [written(step, "jumps")]
    for _ in range(rounds):
        j = jumps[-1]
        a, b = j.alias("a"), j.alias("b")
        nxt = a.join(b, (F.col("a.vod_id") == F.col("b.vod_id")) & (F.col("a.to") == F.col("b.cur"))).select(
            F.col("a.vod_id").alias("vod_id"), F.col("a.cur").alias("cur"), F.col("b.to").alias("to")
        )
        jumps.append(written(nxt, "jumps"))

    reached = links.where(F.col("cur") == HEAD).select("vod_id", "cur", F.lit(0).cast("long").alias("page_no"))
    for k in range(len(jumps) - 1, -1, -1):
        moved = reached.join(jumps[k], ["vod_id", "cur"]).select(
            "vod_id", F.col("to").alias("cur"), (F.col("page_no") + (1 << k)).alias("page_no")
        )
        reached = written(reached.unionByName(moved).distinct(), "reached")

    per_page = reached.groupBy("vod_id", "cur").agg(
        F.count("*").alias("_times"), F.min("page_no").alias("page_no")
    )
    last_link = per_page.join(links, ["vod_id", "cur"])
    verdict = last_link.groupBy("vod_id").agg(
        F.max("_times").alias("_times"),
        F.max_by(F.col("nxt"), F.col("page_no")).alias("_last_next"),
        F.max(F.col("page_no")).alias("_last"),
    )
    all_vods = links.select("vod_id").distinct()
    verdict = all_vods.join(verdict, "vod_id", "left")
    reason = (
        F.when(F.col("_times").isNull(), F.lit("no first page"))
        .when(F.col("_times") > 1, F.lit("cursor chain repeats a cursor"))
        .when(~_ends(F.col("_last_next")), F.lit("cursor chain needs a page that was never fetched"))
    )
    verdicts = verdict.select("vod_id", reason.isNull().alias("chain_ok"), reason.alias("reason"))
    ok = verdicts.where("chain_ok").select("vod_id")
    positions = per_page.join(ok, "vod_id", "left_semi").join(links, ["vod_id", "cur"]).select(
        "vod_id", "cur", F.col("page_no").cast("int").alias("page_no"), "page_id"
    )
    return positions, verdicts


def decode_comment_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(comments, quarantine): comment rows of complete chains with ``vod_id, page_no``,
    and the failed pages and failed VODs with a reason."""
    links = comment_page_links(pages)
    positions, verdicts = follow_chains(links)
    bodies = pages.where(F.col("endpoint") == "api/comments").select("page_id", "body")
    chosen = positions.join(bodies, "page_id")
    decoded = chosen.select(
        "vod_id", "page_no", F.from_json("body", schemas.COMMENT_PAGE).alias("page")
    ).select("vod_id", "page_no", F.explode("page.comments").alias("c"))
    comments = decoded.select("vod_id", "page_no", *[F.col(f"c.{f.name}").alias(f.name) for f in schemas.COMMENT])
    failed_vods = verdicts.where(~F.col("chain_ok")).select(
        F.lit(None).cast("long").alias("page_id"),
        F.col("vod_id").alias("request_key"),
        F.lit(None).cast("string").alias("cursor"),
        F.lit(None).cast("int").alias("status"),
        "reason",
    )
    quarantine = bad_pages(pages, "api/comments", "comments").unionByName(failed_vods)
    return comments, quarantine


def page_fetch_report(pages: DataFrame) -> DataFrame:
    """Per VOD: fetches, errors, unreadable pages, refetched pages and chain verdict."""
    p = _pages(pages, "api/comments", "comments", schemas.COMMENT_PAGE)
    good = F.col("reason").isNull()
    counts = p.groupBy(F.col("request_key").alias("vod_id")).agg(
        F.count("*").alias("fetches"),
        F.count(F.when(F.col("status") != 200, 1)).alias("errors"),
        F.count(F.when((F.col("status") == 200) & ~good, 1)).alias("unreadable"),
        F.count(F.when(good, 1)).alias("_good"),
        F.count_distinct(F.when(good, F.coalesce(F.col("cursor"), F.lit(HEAD)))).alias("_cursors"),
    )
    _, verdicts = follow_chains(comment_page_links(pages))
    out = counts.join(verdicts, "vod_id", "left")
    return out.select(
        "vod_id",
        "fetches",
        "errors",
        "unreadable",
        (F.col("_good") - F.col("_cursors")).alias("refetched"),
        F.coalesce("chain_ok", F.lit(False)).alias("chain_ok"),
    )

