"""Watchlist, marks, VOD selection and the incremental run, on small made-up tables."""

import os

import pytest

from chatlens import schemas
from chatlens.operators import catalog as C


def test_watchlist_normalises(spark):
    wl = spark.createDataFrame([("a, B",), ("c,,a",), ("  ",)], "line string")
    assert sorted(r.login for r in C.watchlist_logins(wl).collect()) == ["a", "b", "c"]


def test_marks_are_numeric_and_case_free(spark):
    marks = spark.createDataFrame([("X", "999999999"), ("x", "1000000003"), ("y", "5")], "streamer_id string, last_vod_id string")
    got = {r.login: r.last_vod_id for r in C.import_marks(marks).collect()}
    assert got == {"x": 1000000003, "y": 5}


def test_bad_mark_fails(spark):
    marks = spark.createDataFrame([("x", "abc")], "streamer_id string, last_vod_id string")
    with pytest.raises(Exception, match="not a 64-bit integer"):
        C.import_marks(marks).collect()


def test_advance_never_lowers(spark):
    marks = spark.createDataFrame([("a", 20), ("b", 7)], "login string, last_vod_id bigint")
    new = spark.createDataFrame([("a", 15), ("c", 1032), ("c", 997)], "login string, vod_number bigint")
    got = {r.login: r.last_vod_id for r in C.advance_marks(marks, new).collect()}
    assert got == {"a": 20, "b": 7, "c": 1032}


def videos(spark, rows):
    return spark.createDataFrame(
        [{"id": i, "user_id": u, "user_login": login, "title": f"VOD {i}", "created_at": t} for i, u, login, t in rows],
        schemas.VIDEO,
    )


def test_newest_n_per_channel_above_mark(spark):
    v = videos(spark, [
        ("5", "1", "a", "2026-01-01T00:00:00Z"), ("3000000000", "1", "a", "2026-01-02T00:00:00Z"),
        ("7", "1", "a", "2026-01-03T00:00:00Z"), ("8", "2", "b", "2026-01-01T00:00:00Z"),
        ("9", "2", "b", "2026-01-02T00:00:00Z"), ("10", "2", "b", "2026-01-03T00:00:00Z"),
    ])
    streamers = spark.createDataFrame([("1", "a"), ("2", "b")], "id string, login string")
    wl = spark.createDataFrame([("A,b",)], "line string")
    marks = spark.createDataFrame([("a", 5)], "login string, last_vod_id bigint")
    got = sorted(r.vod_id for r in C.select_new_vods(wl, streamers, v, marks, limit=2).collect())
    assert got == ["10", "3000000000", "7", "9"]
    assert C.select_new_vods(wl, streamers, v, marks, limit=None).count() == 5
