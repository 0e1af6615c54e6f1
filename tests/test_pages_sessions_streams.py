"""Cursor chains, gap sessions against a brute force, export round trip, and streams."""

import datetime as dt
import json
import random

import pytest

from chatlens.operators import tokens
from chatlens.operators.sessions import gap_sessions
from chatlens.session import run_dir
from chatlens.sources import pages as P
from chatlens.sources.files import read_table, write_table
from chatlens.streaming.chat_stream import ChatStream, View, comment_stream

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def page(pid, vod, cursor, nxt, ids, status=200, body=None):
    # Made-up comment service responses.
    if body is None:
        body = json.dumps({"comments": [{"_id": i, "content_id": vod} for i in ids], "_next": nxt, "extra": 1})
    return (pid, "api/comments", vod, cursor, T0 + dt.timedelta(seconds=pid), status, body)


PAGES = "page_id long, endpoint string, request_key string, cursor string, fetched_at timestamp, status int, body string"


def test_chains(spark):
    rows = [
        page(1, "v1", None, "a", ["1", "2"]),
        page(2, "v1", "a", None, [], status=500, body='{"error":"x"}'),
        page(3, "v1", "a", "b", ["3"]),
        page(4, "v1", "b", "", ["4"]),
        page(5, "v1", "b", "", ["4"]),
        page(6, "v2", None, "a", ["5"]),
        page(7, "v2", "a", "a", ["6"]),
        page(8, "v3", None, "x", ["7"]),
        page(9, "v4", None, None, ["8"], body='{"comments": [{"_id": "8"'),
    ]
    pages = spark.createDataFrame(rows, PAGES)
    comments, bad = P.decode_comment_pages(pages)
    got = sorted((r.vod_id, r.page_no, r._id) for r in comments.collect())
    assert got == [("v1", 0, "1"), ("v1", 0, "2"), ("v1", 1, "3"), ("v1", 2, "4")]
    reasons = {(r.request_key, r.reason) for r in bad.collect()}
    assert ("v2", "cursor chain repeats a cursor") in reasons
    assert ("v3", "cursor chain needs a page that was never fetched") in reasons
    assert ("v4", "body is not valid JSON") in reasons
    report = {r.vod_id: r for r in P.page_fetch_report(pages).collect()}
    assert report["v1"].errors == 1 and report["v1"].refetched == 1 and report["v1"].chain_ok
    assert not report["v2"].chain_ok and report["v4"].unreadable == 1


def brute_sessions(events, gap):
    out = []
    for key in sorted({k for k, _ in events}):
        times = sorted(t for k, t in events if k == key)
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > gap:
                out.append((key, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((key, start, prev, n))
    return sorted(out)


def test_gap_sessions_match_brute_force(spark):
    rnd = random.Random(7)
    events = []
    for key in ["a", "b", "c"]:
        t = T0
        for _ in range(300):
            t += dt.timedelta(seconds=rnd.choice([0, 1, 29, 30, 31, 45, 300, 0.5]))
            events.append((key, t))
    df = spark.createDataFrame(events, "k string, ts timestamp")
    got = sorted((r.k, r.start, r.end, r.events) for r in gap_sessions(df, ["k"], "ts", 30).collect())
    norm = [(k, s.replace(tzinfo=None), e.replace(tzinfo=None), n) for k, s, e, n in brute_sessions(events, 30)]
    assert got == sorted(norm)


def test_csv_round_trip_keeps_odd_strings(spark):
    rows = [("a,b", ""), (None, ' "q" '), ("line\nbreak", "x")]
    df = spark.createDataFrame(rows, "s string, t string")
    out = run_dir(spark, "test-export") + "/t"
    write_table(df, out, files=2)
    back = read_table(spark, out, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    with pytest.raises(Exception):
        write_table(df, out)
    write_table(df, out, mode="overwrite")


def test_stream_equals_batch_and_restarts(spark, sf001):
    src = run_dir(spark, "test-stream-source") + "/files"
    comments = spark.read.parquet(f"{sf001}/chat_comments.parquet")
    comments.repartition(6).write.parquet(src)
    view = View("sessions", tokens.chatter_sessions)
    store = run_dir(spark, "test-stream")
    first = ChatStream(spark, store, [view])
    first.run(comment_stream(spark, src, max_files_per_trigger=2), f"{store}/checkpoint")
    # More files arrive, and the job restarts from its checkpoint.
    comments.limit(50).write.mode("append").parquet(src)
    second = ChatStream(spark, store, [view])
    second.run(comment_stream(spark, src, max_files_per_trigger=2), f"{store}/checkpoint")
    landed = second.landed()
    assert landed.count() == comments.select("_id").distinct().count()
    expected = sorted(map(tuple, tokens.chatter_sessions(comments).collect()))
    assert sorted(map(tuple, second.view(view).select(*tokens.chatter_sessions(comments).columns).collect())) == expected


def test_random_chains_match_a_sequential_walk(spark):
    rnd = random.Random(3)
    rows, expected, pid = [], {}, 0
    for v in range(30):
        vod = f"r{v}"
        n = rnd.randint(1, 40)
        cursors = [None] + [f"{vod}c{i}" for i in range(1, n)]
        nexts = cursors[1:] + [rnd.choice([None, ""])]
        kind = rnd.choice(["ok", "ok", "loop", "gap"])
        if kind == "loop":
            nexts[-1] = rnd.choice(cursors[1:] or [f"{vod}c0"]) if n > 1 else f"{vod}self"
            if n == 1:
                cursors.append(f"{vod}self")
                nexts.append(f"{vod}self")
        missing = rnd.randrange(1, n) if kind == "gap" and n > 1 else None
        for i, (cur, nxt) in enumerate(zip(cursors, nexts)):
            if i == missing:
                continue
            for _ in range(rnd.choice([1, 1, 2])):
                pid += 1
                rows.append(page(pid, vod, cur, nxt, [f"{vod}-{i}"]))
        pid += 1
        rows.append(page(pid, vod, f"{vod}stray", None, [f"{vod}-stray"]))
        # Sequential walk from the first page.
        links = {c: x for c, x in zip(cursors, nexts)}
        if missing is not None:
            links.pop(cursors[missing])
        seen, cur, order, ok = set(), None, [], True
        while True:
            if cur not in links:
                ok = False
                break
            if cur in seen:
                ok = False
                break
            seen.add(cur)
            order.append(cursors.index(cur))
            cur = links[cur]
            if cur is None or cur == "":
                break
        expected[vod] = [(vod, k, f"{vod}-{i}") for k, i in enumerate(order)] if ok else []
    pages = spark.createDataFrame(rows, PAGES)
    comments, _ = P.decode_comment_pages(pages)
    got = sorted((r.vod_id, r.page_no, r._id) for r in comments.collect())
    assert got == sorted(x for rows_ in expected.values() for x in rows_)
