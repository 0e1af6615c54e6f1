"""Approximate aggregates and sampling, checked against exact answers within their bounds."""

import math

import pytest
from pyspark.sql import functions as F

from chatlens.functions.text import lower_tokens
from chatlens.operators import tokens
from chatlens.operators.activity import comments_once, token_rows, with_channel, with_compound
from chatlens.operators.sentiment import word_table
from chatlens.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, sf01):
    return Tables(spark, sf01)


def test_distinct_chatters_within_five_percent(t):
    approx = {r.vod_id: r for r in tokens.approx_distinct_chatters(t.chat_comments).collect()}
    exact = {
        r.content_id: r
        for r in t.chat_comments.groupBy("content_id").agg(
            F.count_distinct("_id").alias("n"), F.count_distinct("commenter._id").alias("u")
        ).collect()
    }
    assert set(approx) == set(exact)
    for vod, r in approx.items():
        assert r.exact_comments == exact[vod].n
        assert abs(r.approx_chatters - exact[vod].u) <= 0.05 * exact[vod].u


def test_quantile_ranks_within_one_percent(t):
    words = word_table(t.lexicon, t.modifiers)
    got = {r.streamer_id: r for r in tokens.approx_sentiment_quantiles(t.chat_comments, t.videos, words).collect()}
    c = comments_once(t.chat_comments, "content_id", "body").where(F.col("body").isNotNull())
    scores = with_compound(with_channel(c, t.videos), words).groupBy("streamer_id").agg(
        F.sort_array(F.collect_list("compound")).alias("s")
    )
    for r in scores.collect():
        s, n = r.s, len(r.s)
        q = got[r.streamer_id]
        assert q.messages == n
        for value, p in ((q.p50, 0.5), (q.p90, 0.9)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(s) if x == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_bounds(t):
    got = {r.token: r.occurrences for r in tokens.heavy_hitter_tokens(t.chat_comments).collect()}
    c = comments_once(t.chat_comments, "body").where(F.col("body").isNotNull())
    exact = {r.token: r["count"] for r in token_rows(c).groupBy("token").count().collect()}
    total = sum(exact.values())
    for tok, n in exact.items():
        if n > 0.001 * total:
            assert tok in got
        if n < 0.0005 * total:
            assert tok not in got
    for tok, n in got.items():
        assert abs(n - exact[tok]) <= 0.0001 * total


def test_sample_is_reproducible_and_sized(t):
    a = tokens.sample_comments(t.chat_comments)
    b = tokens.sample_comments(t.chat_comments.repartition(7))
    ids_a = sorted(r._id for r in a.select("_id").collect())
    assert ids_a == sorted(r._id for r in b.select("_id").collect())
    assert len(ids_a) == len(set(ids_a))
    kept = {r.content_id: r["count"] for r in a.groupBy("content_id").count().collect()}
    for r in t.chat_comments.groupBy("content_id").agg(F.count_distinct("_id").alias("n")).collect():
        k = kept.get(r.content_id, 0)
        assert abs(k - 0.01 * r.n) <= 4 * math.sqrt(0.0099 * r.n) + 1
