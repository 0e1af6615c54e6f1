"""Erased chatters, corrections after late chat, monthly runs and recommended VODs."""

import datetime as dt

from pyspark.sql import functions as F

from chatlens import schemas
from chatlens.operators import erasure, recommend
from chatlens.plans import corrections


def said(_id, user, name, body, parts=None):
    """A comment made up for the test."""
    message = dict(body=body, fragments=None if parts is None else [{"text": p} for p in parts])
    return dict(_id=_id, commenter=dict(_id=user, name=name), message=message)


def test_erased_chatters_disappear_from_texts(spark):
    rows = [
        said("a", "7", "Ann", "hi"), said("b", "7", "annie", "new name"), said("c", None, "ANN", "no id"),
        said("d", "1", "bob", "hey @Ann, and  @annie!! @anna mail@ann", ["hey @Ann,", " and"]),
        said("e", "1", "bob", None), said("e", "1", "bob", None), said("f", None, None, "", []),
    ]
    comments = spark.createDataFrame(rows, schemas.COMMENT)
    requests = spark.createDataFrame([("7",)], "user_id string")
    once = erasure.erase_comments(comments, requests)
    got = {r._id: r.message for r in once.collect()}
    assert sorted(got) == ["d", "e", "f"] and once.count() == 3
    assert got["d"].body == "hey @deleted, and  @deleted!! @anna mail@ann"
    assert [f.text for f in got["d"].fragments] == ["hey @deleted,", " and"]
    assert got["e"].body is None and got["f"].body == "" and got["f"].fragments == []
    again = erasure.erase_comments(once, requests)
    assert sorted(map(str, again.collect())) == sorted(map(str, once.collect()))


def test_recommendations_come_from_the_circle_first(spark):
    # Two made-up circles of three; everyone in a circle replies to the others there.
    rows, at = [], dt.datetime(2026, 1, 1)
    for circle, vods in (("abc", "pqr"), ("xyz", "stu")):
        for k, user in enumerate(circle):
            rows += [(len(rows), at, vod, user, other, None) for other in circle if other != user for vod in (vods[k], vods[0])]
    got = recommend.recommend_vods(spark.createDataFrame(rows, schemas.REPLIES), n=4)
    offers = {}
    for r in got.orderBy("user_id", "rank").collect():
        offers.setdefault(r.user_id, []).append(r.vod_id)
    assert set(offers["a"][:2]) == {"q", "r"} and set(offers["b"][:1]) == {"r"}
    assert "p" not in offers["a"] and all(len(v) == len(set(v)) == 4 for v in offers.values())
    assert recommend.recommend_vods(spark.createDataFrame([], schemas.REPLIES)).count() == 0
