"""The sentiment report against a plain pandas computation, and its edge cases."""

import math
import os

import pytest

import text_rules as rules
from chatlens import schemas
from chatlens.operators import sentiment
from chatlens.plans import  streams
from chatlens.sources.tables import Tables


def words_dicts(words):
    rows = words.collect()
    return (
        {r["word"]: r["valence"] for r in rows if r["valence"]},
        {r["word"]: r["boost"] for r in rows if r["boost"] is not None},
        {r["word"] for r in rows if r["negates"]},
    )


@pytest.fixture(scope="module")
def odd_tables(spark, data_dir):
    return Tables(spark, f"{data_dir}/odd")


def comment(cid, created, user, name, body, badges, vod="1"):
    # Made-up comments for the edge cases below.
    return {
        "_id": cid, "created_at": created, "updated_at": created, "channel_id": "10", "content_type": "video",
        "content_id": vod, "content_offset_seconds": 1.0,
        "commenter": None if user is None and name is None else {"_id": user, "name": name},
        "source": "chat", "state": "published",
        "message": {"body": body, "user_badges": badges},
    }


def frames(spark, rows):
    comments = spark.createDataFrame(rows, schemas.COMMENT)
    videos = spark.createDataFrame(
        [{"id": "1", "user_id": "10", "user_login": "chan", "title": "t", "created_at": "2026-01-01T00:00:00Z"}],
        schemas.VIDEO,
    )
    lexicon = spark.createDataFrame([("good", 2.0)], "token string, valence double")
    modifiers = spark.createDataFrame([("not", "negator")], "token string, kind string")
    return comments, videos, sentiment.word_table(lexicon, modifiers)


BADGE = [{"_id": "subscriber", "version": "3"}]


def test_stream_job_resumes_in_its_store(spark, data_dir, tmp_path):
    folder, store = os.path.join(data_dir, "sf0.001"), str(tmp_path / "rate")
    first = sorted(streams.stream_chat_rate(spark, folder, store=store).collect())
    assert first
    assert sorted(streams.stream_chat_rate(spark, folder, store=store).collect()) == first
    assert len(list((tmp_path / "rate" / "checkpoint" / "commits").glob("[0-9]*"))) == 1
