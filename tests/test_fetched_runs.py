"""Runs that fetch chat first: failures, stops and repeats. The comment service and its chat are made up."""

import json
import os

import pandas as pd
import pytest

from chatlens.operators import catalog


def service(log, chains, most=10**9, broken=()):
    """Answers from memory, logs every request to a file, and takes its process down after ``most`` of them."""
    log = str(log)

    def answer(vod, cursor):
        asked = open(log).read().splitlines() if os.path.exists(log) else []
        if len(asked) >= most:
            os._exit(1)
        with open(log, "a") as file:
            file.write(f"{vod} {cursor or 0}\n")
        if vod in broken:
            return 503, "busy", 0.01
        if vod not in chains:
            return 404, "unknown"
        k = int(cursor or 0)
        return 200, json.dumps({"comments": chains[vod][k], "_next": str(k + 1) if k + 1 < len(chains[vod]) else None})

    return answer


def comment(key, text="good day", user="7"):
    return {"_id": key, "created_at": f"2026-03-01T10:00:{int(key[1:]) % 60:02d}Z", "content_id": "other", "news": 1,
            "commenter": {"_id": user, "name": f"u{user}"}, "message": {"body": text, "user_badges": [{"_id": "vip", "version": "1"}]}}


def tables(spark, folder, vods):
    """Tables of one watched channel with ``vods``."""
    rows = [{"id": v, "user_id": "1", "user_login": "ann", "title": f"t{v}", "created_at": f"2026-03-0{k + 1}T00:00:00Z"} for k, v in enumerate(vods)]
    from chatlens import schemas
    from chatlens.sources.tables import TABLE_SCHEMAS

    def save(name, rows):
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

    save("videos", rows)
    save("watchlist", [{"line": "Ann"}])
    save("streamers", [{"id": "1", "login": "ann"}])
    save("vod_marks", [])
    save("lexicon", [{"token": "good", "valence": 1.9}])
    save("modifiers", [])
    save("chat_comments", [{"_id": "c0", "content_id": "10", "state": "kept"}])
    return str(folder)


def plan(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_vods_below_a_mark_that_no_run_took(spark):
    vods = [("5", 1), ("7", 1), ("9", 1), ("6", 2), ("20", 2), ("3", 1), ("30", 1)]
    watched = spark.createDataFrame([(v, "1", "t", "2026", "ann") for v, _ in vods] + [("8", "2", "t", "2026", "bob")], "id string, user_id string, title string, created_at string, login string")
    marks = spark.createDataFrame([("Ann", 4)], "login string, last_vod_id bigint")
    runs = spark.sql("select * from values ('ann', '9', 9L, date'2026-01-01'), ('ann', '20', 20L, date'2026-02-01') t(login, vod_id, vod_number, run_date)")
    rows = catalog.skipped_vods(watched, marks, runs.unionByName(spark.sql("select 'ann' login, '6' vod_id, 6L vod_number, date'2026-01-01' run_date"))).collect()
    assert sorted((r.vod_id, str(r.passed_on)) for r in rows) == [("5", "2026-01-01"), ("7", "2026-01-01")]
